"""A naive Bayes text classifier over pairs of neighbouring bytes.

Pairs are counted over all labelled texts by Spark. The model holds only pairs
that a class has, so that it stays small enough to travel with tasks when there
are many classes with few texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duneflow.llm.storage import small_batches

PAIRS = 65536
#: Bytes of a text that are looked up at once.
SLICE = 1 << 20
#: Classes whose pairs a task counts at once.
HELD = 64
#: What a pair counts for in every class besides the times it was seen.
UNSEEN = 0.5


@dataclass
class PairModel:
    """Class names, log-probabilities by pair and class, and each class's share of the labelled texts.

    Pair ``p`` was seen in the classes ``owners[starts[p]:starts[p + 1]]``. Its
    log-probability there is higher by ``gains`` than that of an ``unseen`` pair.
    """

    classes: list[str]
    starts: np.ndarray
    owners: np.ndarray
    gains: np.ndarray
    unseen: np.ndarray
    shares: np.ndarray


def pairs_of(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint16)
    return data[:-1] * np.uint16(256) + data[1:]


def fit_pairs(docs: DataFrame, label: str) -> PairModel:
    """Count the pairs of all texts by the string column ``label`` of ``docs`` (with ``text``).

    Texts without a label are left out. Every label that a text has is a class, however few have it.
    """
    labelled = docs.select(F.col(label).alias("label"), "text").where("label is not null and text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in small_batches(batches):
            names = np.array(batch.column("label").to_pylist(), dtype=object)
            for name in set(names):
                if name not in counts and len(counts) >= HELD:
                    yield from _counted(counts)
                    counts = {}
                held = counts.setdefault(name, np.zeros(PAIRS, np.int64))
                for k in np.flatnonzero(names == name):
                    held += np.bincount(pairs_of(batch.column("text")[int(k)].as_py()), minlength=PAIRS)
        yield from _counted(counts)

    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    classes = sorted(sizes)
    number = {name: k for k, name in enumerate(classes)}
    unseen = np.full(len(classes), -np.log(PAIRS))
    pairs, owners, gains = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.float32)]
    summed = labelled.mapInArrow(run, "label string, pair int, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    for r in summed.groupBy("label").agg(F.collect_list("pair").alias("pairs"), F.collect_list("n").alias("counts")).toLocalIterator():
        counts = np.array(r.counts, float)
        unseen[number[r.label]] = np.log(UNSEEN / (counts.sum() + UNSEEN * PAIRS))
        pairs.append(np.array(r.pairs, np.int64))
        owners.append(np.full(len(counts), number[r.label], np.int32))
        gains.append(np.log1p(counts / UNSEEN).astype(np.float32))
    pairs = np.concatenate(pairs)
    order = np.argsort(pairs, kind="stable")
    shares = np.array([sizes[name] for name in classes], float)
    return PairModel(classes, np.searchsorted(pairs[order], np.arange(PAIRS + 1)), np.concatenate(owners)[order],
                     np.concatenate(gains)[order], unseen, shares / max(shares.sum(), 1))


def _counted(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for name, n in counts.items():
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held, pa.int32()), pa.array(n[held])],
                                         names=["label", "pair", "n"])


def evidence(text: str | None, model: PairModel, most: int) -> np.ndarray:
    """Log-likelihood of a whole text under each class.

    Neighbouring pairs say much the same, so that a long text counts as
    ``most`` independent pairs, with the mean of all its pairs.
    """
    pairs, counts = pairs_of(text), np.zeros(PAIRS, np.int64)
    for start in range(0, len(pairs), SLICE):
        counts += np.bincount(pairs[start : start + SLICE], minlength=PAIRS)
    held = np.flatnonzero(counts)
    sizes = model.starts[held + 1] - model.starts[held]
    at = np.repeat(model.starts[held] - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())
    gained = np.bincount(model.owners[at], model.gains[at] * np.repeat(counts[held], sizes), len(model.classes))
    return (gained + len(pairs) * model.unseen) * (min(len(pairs), most) / max(len(pairs), 1))


def posterior(logs: np.ndarray) -> np.ndarray:
    chances = np.exp(logs - logs.max())
    return chances / chances.sum()
