"""Drawing the documents that are most like a target collection.

Texts are bags of hashed word runs. How much more common a run is in the target
than in the corpus is its gain, a document's weight is the mean gain of its
runs, and documents are drawn without replacement with chances in proportion to
the exponent of their weight: by the highest sums of weight and a Gumbel-like
draw, which depends on the document's id alone and is thus the same every time.

Runs are found in one scan of a text: once all between words is a single space,
a pattern of so many words that may overlap with its neighbours gives the span
of every run as it stands, ready to be hashed.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duneflow.llm.ordering import numbered
from duneflow.llm.storage import small_batches, stored

#: Most words in a run.
LONGEST_RUN = 1
BUCKETS = 10_000
#: Gains, weights and draws are whole thousandths.
SCALE = 1000
SEED = 2024
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Hundredths of the other documents that are drawn.
DRAWN = 10

_WORD_BYTES = frozenset((string.ascii_lowercase + string.digits).encode()) | frozenset(range(128, 256))
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_PLAIN = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())
_SPACES = regex.compile(rb" {2,}")


class Buckets(dict):
    """The bucket of each run, worked out once while the run stays among those remembered."""

    def __missing__(self, run: bytes) -> int:
        if len(self) >= 1 << 18:
            self.clear()
        self[run] = bucket = zlib.crc32(run) % BUCKETS
        return bucket


def run_patterns(longest: int = LONGEST_RUN) -> list[regex.Pattern]:
    """For each length up to ``longest`` a pattern of so many whole words."""
    return [regex.compile(rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * more) for more in range(longest)]


def features(text: str | None, patterns: list[regex.Pattern], buckets: Buckets) -> tuple[int, np.ndarray]:
    """How many words a text has, and the buckets of all its runs."""
    plain = _SPACES.sub(b" ", (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN))
    found = [np.fromiter((buckets[run[0]] for run in pattern.finditer(plain, overlapped=True)), np.uint16) for pattern in patterns]
    return len(found[0]), np.concatenate(found)


def count_features(texts: DataFrame) -> DataFrame:
    """The runs of every text: ``doc_id``, ``n_words``, and as packed numbers the ``buckets`` it has and how ``often``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, buckets = run_patterns(), Buckets()
        for batch in small_batches(batches):
            words, held, often = [], [], []
            for text in batch.column("text"):
                n, found = features(text.as_py(), patterns, buckets)
                values, counts = np.unique(found, return_counts=True)
                words.append(n)
                held.append(values.tobytes())
                often.append(counts.astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(held, pa.binary()), pa.array(often, pa.binary())],
                                             names=["doc_id", "n_words", "buckets", "often"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, buckets binary, often binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for held, often in zip(batch.column("buckets"), batch.column("often")):
        yield np.frombuffer(held.as_buffer(), np.uint16), np.frombuffer(often.as_buffer(), np.uint32).astype(np.int64)


def bucket_totals(counted: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for held, often in _unpacked(batch):
                totals[held] += often
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(totals[at], pa.int64())], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.select("buckets", "often").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target, as whole thousandths of a logarithm. No bucket counts as empty."""
    above = (target + 1.0) * (corpus.sum() + float(BUCKETS))
    below = (corpus + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(SCALE * np.log(above / below)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Draw the ``docs`` (``doc_id``, ``text``) that are most like the texts of ``target`` (``text``).

    Returns for every document ``doc_id``, ``n_features``, ``weight``,
    ``score`` and, if it is drawn, its ``rank`` from 1. Of the documents with
    ``LEAST_WORDS`` words or more, ``DRAWN`` in a hundred are drawn; ties go to
    the smaller id. A null text is empty, and a text without words weighs 0.
    Repeated rows are documents of their own with equal scores. With an empty
    target all is weighed against even chances. Other columns are ignored.
    """
    counted = stored(count_features(docs), "word-runs")
    gain = gains(bucket_totals(counted), bucket_totals(count_features(target.select(F.lit(0).alias("doc_id"), "text"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [(int(often.sum()), int((gain[held] * often).sum())) for held, often in _unpacked(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([n for n, _ in sums], pa.int64()),
                 pa.array([total // n if n else 0 for n, total in sums], pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    draw = F.floor(-SCALE * F.log(-F.log(chance)))
    scored = counted.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn("score", F.col("weight") + draw)
    # Documents that are too short stand in a group of their own, which nothing is drawn from.
    placed = numbered(scored, F.when(F.col("n_words") >= LEAST_WORDS, "long").otherwise("short"), -F.col("score"), F.col("doc_id"))
    drawn = (F.col("group") == "long") & (F.col("at") < F.floor(F.col("size") * DRAWN / 100))
    return placed.select("row.doc_id", "row.n_features", "row.weight", "row.score", F.when(drawn, F.col("at") + 1).alias("rank"))
