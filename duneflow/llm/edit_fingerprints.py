"""Fingerprints that stay alike while a text is edited, and groups of edits found by them.

A text is seen as its overlapping runs of four characters. A walk reads it: at
each step it gives out the run where it stands, and a random bit, the same for
all texts that show this run at this step, says whether it moves on. Two texts'
walks fall into step again soon after an edit, so that few edits change few of
the steps: edit distance has become Hamming distance, which sampling keeps. A
fingerprint holds 128 sampled steps, a byte each, in two halves.

The first half is sampled from walks that start anew about every 512
characters, so that those of all texts advance together. Sampled steps are
chosen by jumps: as a text grows, a sample stays where it is or moves into what
is new. This half follows edits in place.

The second half is sampled from short walks that start where the text itself
says so: at the twelve characters with the smallest hash among those that fall
to the sample. These places move along with the text, so that this half stands
whole paragraphs put in front. Two texts are as alike as their better half.

Edits of one text are found by bands: texts that agree in any four neighbouring
samples are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from duneflow.llm.near_duplicates import GROUP, _groups, _pairs, _part, _runs, facing
from duneflow.llm.storage import stored
from duneflow.operators.graph import components

#: Samples of each half.
SAMPLES = 64
STRETCH = 512
STEPS = 2 * STRETCH
SEARCHED = 128
RUN = 4
#: Steps of the walks from places that the text chooses, and about how many places each sample chooses among in a long text.
SHORT_STEPS, CHOICE = 16, 16
#: Sampled steps that form one band, and the likeness from which texts count as edits of each other.
BAND = 4
ALIKE = 0.75

_random = np.random.default_rng(77)
_COIN = _random.integers(0, 2**63, STEPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 2**63, RUN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LATER = _random.integers(0, 2, SAMPLES)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _jumps() -> np.ndarray:
    """For each sample, the text lengths less one at which its character changes."""
    at, rows = np.zeros(SAMPLES), [np.zeros(SAMPLES)]
    while at.min() < 2**40:
        at = np.minimum(np.floor((at + 1) / _random.uniform(1e-12, 1, SAMPLES)), 2.0**52)
        rows.append(at)
    return np.stack(rows, axis=1).astype(np.int64)


_JUMPS = _jumps()
_ANCHOR = _random.integers(0, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHORT = _random.integers(0, SHORT_STEPS, SAMPLES)


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the run that starts at each character; ``codes`` ends with three zeros."""
    n = len(codes) - RUN + 1
    mixed = sum((codes[k : n + k] + np.uint64(1)) * _PLACE[k] for k in range(RUN))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def _anchors(hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sample the place in a text of ``n`` characters where its short walk starts, and a hash of what stands there.

    ``hashes`` are those of the text's runs and of ``2 * RUN`` more. A sample to which no place falls shares that of another.
    """
    mixed = sum(hashes[k * RUN : k * RUN + n] * _ANCHOR[k] for k in range(3))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    mixed ^= mixed >> np.uint64(29)
    few = SAMPLES * CHOICE
    near = np.flatnonzero(mixed < np.uint64(2**64 // int(n) * few)) if n > few else np.arange(n)
    if not len(near):
        near = mixed.argmin(keepdims=True)
    near = near[mixed[near].argsort(kind="stable")]
    samples, first = np.unique(mixed[near] % np.uint64(SAMPLES), return_index=True)
    places = near[first[np.searchsorted(samples, np.arange(SAMPLES, dtype=np.uint64)) % len(samples)]]
    return places, mixed[places]


def fingerprints(texts: list[str | None]) -> list[str]:
    """Fingerprints of whole texts as hexadecimal text; null counts as empty."""
    coded = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    lengths = np.array([len(c) for c in coded])
    result = np.zeros((len(texts), 2 * SAMPLES), np.uint8)
    rows = np.flatnonzero(lengths)
    if not len(rows):
        return [r.tobytes().hex() for r in result]
    gap = np.zeros(3 * RUN, np.uint32)
    hashes = _gram_hashes(np.concatenate([x for r in rows for x in (coded[r], gap)]).astype(np.uint64))
    firsts = np.concatenate([[0], (lengths[rows] + len(gap)).cumsum()[:-1]])

    chosen = np.stack([jumps[np.searchsorted(jumps, lengths[rows] - 1, side="right") - 1] for jumps in _JUMPS], axis=1)
    step = 2 * (chosen % STRETCH) + _LATER
    starts = (firsts[:, None] + chosen // STRETCH * STRETCH).ravel()
    walks, walk_of = np.unique(starts, return_inverse=True)
    last = (firsts + lengths[rows])[np.searchsorted(firsts, walks, side="right") - 1]

    order = np.argsort(step.ravel(), kind="stable")
    until = np.searchsorted(step.ravel()[order], np.arange(STEPS + 1))
    near = np.minimum(walks[:, None] + np.arange(SEARCHED), last[:, None] - 1)
    at = near[np.arange(len(near)), hashes[near].argmin(axis=1)]
    taken = np.zeros(order.size, np.uint8)
    for t in range(STEPS):
        here = hashes[at]
        now = order[until[t] : until[t + 1]]
        taken[now] = here[walk_of[now]] >> np.uint64(7)
        at += ((here * _COIN[t]) >> np.uint64(63)).astype(np.int64)
        np.minimum(at, last, out=at)
    result[rows, :SAMPLES] = taken.reshape(len(rows), SAMPLES)

    chosen = [_anchors(hashes[start : start + n + 2 * RUN], n) for start, n in zip(firsts, lengths[rows])]
    at, known = np.stack([c[0] for c in chosen]) + firsts[:, None], np.stack([c[1] for c in chosen])
    last, taken = (firsts + lengths[rows])[:, None], np.zeros(at.shape, np.uint8)
    for t in range(SHORT_STEPS):
        here = hashes[at]
        taken[:, _SHORT == t] = ((here ^ known) >> np.uint64(7))[:, _SHORT == t]
        at = np.minimum(at + ((here * _COIN[t]) >> np.uint64(63)).astype(np.int64), last)
    result[rows, SAMPLES:] = taken
    return [r.tobytes().hex() for r in result]


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([f for start in range(0, len(texts), 256) for f in fingerprints(texts.iloc[start : start + 256].tolist())], dtype=object)


def likeness(one: Column, other: Column) -> Column:
    """Share of the sampled steps, from 0 to 1, in which two fingerprints agree, in the half where more do."""
    def agreeing(first: int) -> Column:
        return F.size(F.filter(F.sequence(F.lit(first), F.lit(first + SAMPLES - 1)), lambda i: F.substr(
            one, 2 * i + 1, F.lit(2)) == F.substr(other, 2 * i + 1, F.lit(2))))

    return F.greatest(agreeing(0), agreeing(SAMPLES)) / F.lit(float(SAMPLES))


def _alike(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Whether a fingerprint, as bytes, is an edit of each of many."""
    return (one == many).reshape(len(many), 2, SAMPLES).sum(axis=2).max(axis=1) >= ALIKE * SAMPLES


def _prints(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), -1)


def _together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join all fingerprints of a group which chains of alike ones can join."""
    keys = ["band", "part"]
    for frame in _groups(frames, keys):
        ids, prints, ones, others = frame["id"].to_numpy(), _prints(frame), [], []
        for start, end in _runs(frame, keys):
            left, reached = np.arange(start, end), []
            while len(left):
                if not reached:
                    reached, left = [left[0]], left[1:]
                at = reached.pop()
                near = _alike(prints[at], prints[left])
                found, left = left[near], left[~near]
                ones.extend([ids[at]] * len(found))
                others.extend(ids[found])
                reached.extend(found)
        yield _pairs(ones, others)


def _apart(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between visitors of a group and its residents from other components, one for each of these."""
    keys = ["band", "part", "visitors"]
    for frame in _groups(frames, keys):
        prints, ids, component = _prints(frame), frame["id"].to_numpy(), frame["component"].to_numpy()
        visits, ones, others = frame["visits"].to_numpy(), [], []
        for start, end in _runs(frame, keys):
            rows = np.arange(start, end)
            residents = rows[~visits[start:end]]
            for at in rows[visits[start:end]]:
                near = residents[component[residents] != component[at]]
                near = near[_alike(prints[at], prints[near])]
                near = near[np.unique(component[near], return_index=True)[1]]
                ones.extend([ids[at]] * len(near))
                others.extend(ids[near])
        yield _pairs(ones, others)


def group_edits(marked: DataFrame) -> DataFrame:
    """Add to rows with a ``doc_id`` and a ``fingerprint``, here as bytes (``unhex``), the ``group_id`` of the texts that are edits of each other.

    Two texts are linked if they are alike by ``ALIKE`` or more and agree in one
    band; nearly all that are alike do. A group is what chains of links join, and is named by its smallest
    ``doc_id``. Equal fingerprints count once. All texts under a band key are
    compared, in groups of bounded size, unless links have joined them already.
    Empty texts are linked with nothing. Rows without an id get the group of the
    others with their fingerprint, or none. Repeated rows repeat in the result,
    and an earlier ``group_id`` is replaced.
    """
    marked = marked.drop("group_id")
    distinct = stored(marked.where((F.col("fingerprint") != F.unhex(F.lit("00" * 2 * SAMPLES))) & F.col("doc_id").isNotNull())
                      .groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("long")).alias("id")), "distinct-fingerprints")
    keys = F.transform(F.sequence(F.lit(0), F.lit(2 * SAMPLES // BAND - 1)), lambda i: F.xxhash64(
        i, F.substr("fingerprint", i * BAND + 1, F.lit(BAND))))
    banded = distinct.select("id", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, "band").join(distinct.select("id", F.col("fingerprint").alias("sketch")), "id"), "shared-bands")
    links = stored(members.select("band", _part(F.ceil(F.col("size") / GROUP)).alias("part"), "id", "sketch")
                   .repartition("band", "part").sortWithinPartitions("band", "part")
                   .mapInPandas(_together, "a long, b long").distinct(), "edit-links")
    joined = components(links, "a", "b")
    places = ["band", "part", "visitors"]
    more = stored(facing(members.where(F.col("size") > GROUP), joined).repartition(*places).sortWithinPartitions(*places)
                  .mapInPandas(_apart, "a long, b long").distinct(), "further-edit-links")
    if not more.isEmpty():
        joined = components(links.unionByName(more), "a", "b")
    groups = distinct.join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("group_id"))
    return marked.join(groups, "fingerprint", "left").withColumn("group_id", F.coalesce("group_id", F.col("doc_id").cast("long")))
