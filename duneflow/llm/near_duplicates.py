"""Near duplicates by MinHash bands, checked with odd sketches and then exactly.

Texts are sets of five-word shingles, and two texts are linked when their sets
have a Jaccard similarity of 0.75 or more. 240 MinHash samples of a set serve
twice: five at a time they form the keys of 48 bands, and all together they are
folded into an odd sketch, a bitmap in which every sample flips one bit. The
population count of two sketches' XOR estimates how many samples differ, and is
most precise where few do, so that 128 bytes decide which texts sharing a band
key are worth comparing. What passes is confirmed on the full sets.

A pair at exactly 0.75 shares no band key with a probability of 2 in a million.

Texts of one group are never paired with each other one by one. Equal sets
count once. Of the texts under a band key a spanning forest of the most similar
pairs is confirmed; only texts that this leaves apart are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duneflow.llm.picking import Ids
from duneflow.llm.shingles import WordHashes, shingle_set
from duneflow.llm.storage import small_batches, stored
from duneflow.operators.graph import components

BANDS, ROWS = 48, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
#: Estimated similarity from which a pair is confirmed exactly: the linking
#: similarity less about five standard errors of the estimate.
WORTH_CHECKING = 0.6
#: Most sketches that one task compares with one another. Larger groups are split.
GROUP = 512

_random = np.random.default_rng(2024)
_FLIP = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_SCALE = _random.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND = _random.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPOT = _random.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the sampling functions over a non-empty set."""
    low = np.full(SAMPLES, 2**32 - 1, np.uint32)
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(halves), 1024):
        np.minimum(low, ((halves[start : start + 1024, None] ^ _FLIP) * _SCALE).min(axis=0), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> bytes:
    """Bitmap of the parity with which the samples fall on each bit."""
    mixed = (samples.astype(np.uint64) + np.uint64(1)) * _SPOT
    spots = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)
    return np.packbits(np.bincount(spots.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def band_keys(samples: np.ndarray) -> np.ndarray:
    mixed = (samples.reshape(BANDS, ROWS).astype(np.uint64) * _BAND).sum(axis=1, dtype=np.uint64)
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches held as rows of unsigned 64-bit words."""
    differing = np.bitwise_count(one ^ many).sum(axis=-1, dtype=np.int64)
    share = np.minimum(2 * differing / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS * np.log1p(-share) / 4 / SAMPLES


_SIGNED = "doc_id long, n_shingles long, set_hash long, bands array<long>, sketch binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in small_batches(batches):
        sizes, digests, bands, sketches = [], [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py(), hashes)
            sizes.append(len(found))
            if len(found):
                samples = minhash(found)
                weights = found * (found | np.uint64(1))
                digests.append(int((weights ^ (weights >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64)))
                bands.append(band_keys(samples))
                sketches.append(odd_sketch(samples))
            else:
                digests.append(None)
                bands.append(None)
                sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "set_hash", "bands", "sketch"])


def _groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys`` again as runs of whole groups, however the rows were batched."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        changes = np.flatnonzero((frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1))
        cut = changes[-1] + 1 if len(changes) else 0
        if cut:
            yield frame.iloc[:cut]
        rest = frame.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


def _runs(frame: pd.DataFrame, keys: list[str]) -> Iterator[tuple[int, int]]:
    values = frame[keys].to_numpy()
    edges = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    yield from zip([0, *edges.tolist()], [*edges.tolist(), len(frame)])


def _sketches(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["sketch"]), np.uint64).reshape(len(frame), -1)


def spanning_forest(sketches: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join all sketches which chains of similar pairs can join, by the most similar pairs."""
    n = len(sketches)
    best, parent, left = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, bool)
    pairs, at = [], 0
    for _ in range(n - 1):
        left[at] = False
        near = similarity(sketches[at], sketches)
        better = left & (near > best)
        best[better], parent[better] = near[better], at
        at = int(np.where(left, best, -2.0).argmax())
        if best[at] >= WORTH_CHECKING:
            pairs.append((int(parent[at]), at))
        else:
            best[left] = -1.0
    return pairs


def _forests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    keys = ["band", "part"]
    for frame in _groups(frames, keys):
        ids, sketches, ones, others = frame["id"].to_numpy(), _sketches(frame), [], []
        for start, end in _runs(frame, keys):
            for a, b in spanning_forest(sketches[start:end]):
                ones.append(ids[start + a])
                others.append(ids[start + b])
        yield _pairs(ones, others)


def _candidates(frame: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Visitors of a group, each with the residents that it is apart from but similar to by their sketches, as row numbers.

    Of two texts outside the main component each visits the other's group; the
    one with the smaller id counts. A pair that meets under several band keys is
    taken up under the first.
    """
    sketches, bands, ids = _sketches(frame), np.stack(frame["bands"].to_numpy()), frame["id"].to_numpy()
    component, main, visits = frame["component"].to_numpy(), frame["main"].to_numpy(), frame["visits"].to_numpy()
    for at in np.flatnonzero(visits):
        near = np.flatnonzero(~visits & (component != component[at]) & (main | (ids > ids[at])))
        near = near[similarity(sketches[at], sketches[near]) >= WORTH_CHECKING]
        met = bands[at][(bands[near] == bands[at]).argmax(axis=1)] == frame["band"].iat[0]
        if met.any():
            yield at, near[met]


def _doubtful(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that have any candidate, without naming the pairs."""
    keys = ["band", "part", "visitors"]
    for frame in _groups(frames, keys):
        marked = np.zeros(len(frame), bool)
        for start, end in _runs(frame, keys):
            for at, near in _candidates(frame.iloc[start:end]):
                marked[start + at] = True
                marked[start + near] = True
        yield frame[marked]


def _links_apart(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Confirm candidates on the full sets, all of one row's at once."""
    keys = ["band", "part", "visitors"]
    for frame in _groups(frames, keys):
        ones, others = [], []
        for start, end in _runs(frame, keys):
            group = frame.iloc[start:end]
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
            sizes = np.array([len(x) for x in sets])
            firsts = np.concatenate([[0], sizes.cumsum()[:-1]])
            values, codes = np.unique(np.concatenate(sets), return_inverse=True)
            ids = group["id"].to_numpy()
            for at, near in _candidates(group):
                held = np.zeros(len(values), bool)
                held[codes[firsts[at] : firsts[at] + sizes[at]]] = True
                shared = np.add.reduceat(held[codes], firsts, dtype=np.int64)[near]
                found = near[100 * shared >= 75 * (sizes[at] + sizes[near] - shared)]
                ones.extend([ids[at]] * len(found))
                others.extend(ids[found])
        yield _pairs(ones, others)


def _pairs(ones: list[int], others: list[int]) -> pd.DataFrame:
    a, b = np.array(ones, np.int64), np.array(others, np.int64)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in small_batches(batches):
        found = [shingle_set(text.as_py(), hashes).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sets share at least three quarters of their union."""
    for batch in small_batches(batches):
        kept = []
        for one, other in zip(batch.column("one"), batch.column("other")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            both = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            kept.append(100 * shared >= 75 * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents whose ``id`` is in ``ids``."""
    wanted = Ids(ids.select(F.col("id").alias("doc_id")), "wanted-ids")
    return stored(wanted.pick(docs, F.col("doc_id")).mapInArrow(_sets, "id long, shingles binary"), "shingle-sets")


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose full sets are similar enough."""
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(_confirm, "a long, b long")


def facing(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Texts under a band key that are still in different components, dealt out to groups that compare them.

    Texts outside a key's largest component visit all others of that key. Each
    text is a resident of one part of its key and is sent there once for each
    block of visitors; as these are few as a rule, mostly once.
    """
    placed = (members.where("size > 2").join(joined.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = (sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("all")).where("all > largest.n")
             .select("band", F.col("largest.component").alias("largest"), F.ceil(F.col("all") / GROUP).alias("parts"),
                     F.ceil((F.col("all") - F.col("largest.n")) / GROUP).alias("blocks")))
    known = placed.join(split, "band").withColumn("main", F.col("component") == F.col("largest"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    columns = ["band", "part", "visitors", "visits", "main", "component", "id", "sketch"]
    residents = known.withColumn("part", _part(F.col("parts"))).withColumn("visitors", every(F.col("blocks"))).withColumn("visits", F.lit(False))
    visitors = (known.where("not main").withColumn("visitors", _part(F.col("blocks"))).withColumn("part", every(F.col("parts")))
                .withColumn("visits", F.lit(True)))
    return residents.select(*columns).unionByName(visitors.select(*columns))


def _links_between(docs: DataFrame, distinct: DataFrame, members: DataFrame, joined: DataFrame) -> DataFrame:
    """Links between texts that share a band key and are still in different components."""
    keys = ["band", "part", "visitors"]
    columns = ("id long, band long, part long, visitors long, visits boolean, main boolean, component long, sketch binary, bands array<long>")
    dealt = facing(members, joined).join(distinct.select("id", "bands"), "id").select(*[c.split()[0] for c in columns.split(", ")])
    doubtful = stored(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_doubtful, columns), "doubtful")
    return (doubtful.join(shingle_sets(docs, doubtful), "id").repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(_links_apart, "a long, b long"))


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("id", "band"), parts).cast("long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) by similar texts.

    Returns one row per document: ``doc_id``, ``n_shingles`` (the size of its
    set), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether that is the document itself). Texts that
    are null, empty or blank have an empty set and are linked with nothing.
    Other columns of ``docs`` are ignored; rows without an id are left out.
    Repeated rows of one id repeat in the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    signed = stored(docs.mapInArrow(_sign, _SIGNED), "signatures")
    distinct = stored(signed.where("set_hash is not null").groupBy("set_hash", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "distinct-sets")

    banded = distinct.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, "band").join(distinct.select("id", "sketch"), "id"), "shared-bands")
    first = stored(members.select("band", _part(F.ceil(F.col("size") / GROUP)).alias("part"), "id", "sketch")
                   .repartition("band", "part").sortWithinPartitions("band", "part")
                   .mapInPandas(_forests, "a long, b long").distinct(), "closest-pairs")
    links = stored(_confirmed(docs, first), "links")
    joined = components(links, "a", "b")
    more = stored(_links_between(docs, distinct, members, joined), "further-links")
    if not more.isEmpty():
        joined = components(links.unionByName(more), "a", "b")

    copies = distinct.select("set_hash", "n_shingles", "id").join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_hash").join(copies, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
