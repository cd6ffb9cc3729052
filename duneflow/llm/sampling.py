"""Training on a bounded sample of labelled documents, in a task of its own."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Model = TypeVar("Model")


def fitted(train: Callable[[list[tuple[str, int]]], Model], docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int) -> Model:
    """What ``train`` makes of texts and labels of up to ``rows`` labelled documents.

    Documents are taken in the order of a hash of their id until their texts
    have ``chars`` characters together; the last may go beyond. Those without
    text or label are passed over. One task trains, and only the model comes to
    the driver. The ids are drawn from the labels alone: as they are few, the
    other texts need no shuffle.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("draw"))
             .orderBy("draw", "doc_id", "label").limit(rows))
    sample = docs.select("doc_id", "text").where("text != ''").join(F.broadcast(drawn), "doc_id")
    order = Window.partitionBy(F.lit(0)).orderBy("draw", "doc_id", "label", "text").rowsBetween(Window.unboundedPreceding, -1)
    taken = (sample.select("text", "label", F.coalesce(F.sum(F.length("text")).over(order), F.lit(0)).alias("before"), F.count("*").over(order).alias("place"))
             .where((F.col("before") < chars) & (F.col("place") < rows)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [pair for batch in batches for pair in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())]
        if samples:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(samples))], pa.binary())], names=["model"])

    found = taken.select("text", "label").mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else train([])
