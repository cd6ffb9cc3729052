"""Text quality by a small convolutional network over bytes, in numpy.

Each filter responds to every run of four bytes. Texts are cut into chunks of
256 runs, which overlap by three bytes so that no run is lost; a chunk keeps
each filter's highest response, and a text the mean and the highest of its
chunks' values. A logistic unit makes one probability of them.

As a filter's response is a sum of one learned value per byte, scoring looks up
bytes two at a time in tables of 65,536 rows and multiplies nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duneflow.llm.sampling import fitted
from duneflow.llm.storage import small_batches

FILTERS, WIDTH, CHUNK = 12, 4, 256
#: Most documents, and most characters of all of them, that the network is fitted to.
TRAINING_ROWS, TRAINING_CHARS = 3000, 8_000_000
EPOCHS, BATCH, RATE = 12, 64, 0.02
#: Bytes of a text that are looked up at once.
SLICE = CHUNK * 256


@dataclass
class Network:
    """Filter values by position in the run and byte; weights of mean and highest response; bias."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def tables(self) -> np.ndarray:
        """Responses to the first and to the last two bytes of a run, by the pair's number."""
        f = self.filters
        return np.stack([(f[k][None, :, :] + f[k + 1][:, None, :]).reshape(65536, FILTERS) for k in (0, 2)])


def chunk_responses(text: str | None, tables: np.ndarray) -> Iterator[np.ndarray]:
    """Responses to all runs of a text, by slices: chunks, runs in a chunk, filters.

    A text is padded with zero bytes to at least one run and to whole chunks;
    runs within the padding repeat the last run of the text.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").ljust(WIDTH, b"\0"), np.uint8).astype(np.int32)
    pairs = data[:-1] + 256 * data[1:]
    runs = len(data) - WIDTH + 1
    for start in range(0, runs, SLICE):
        at = np.arange(start, start + min(SLICE, -(-(runs - start) // CHUNK) * CHUNK))
        np.minimum(at, runs - 1, out=at)
        yield (tables[0].take(pairs[at], axis=0) + tables[1].take(pairs[at + 2], axis=0)).reshape(-1, CHUNK, FILTERS)


def score(text: str | None, network: Network, tables: np.ndarray) -> float:
    total, high, chunks = np.zeros(FILTERS), np.full(FILTERS, -np.inf), 0
    for responses in chunk_responses(text, tables):
        top = np.tanh(responses.max(axis=1))
        total, high, chunks = total + top.sum(axis=0), np.maximum(high, top.max(axis=0)), chunks + len(top)
    z = np.concatenate([total / chunks, high]) @ network.weights + network.bias
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(samples: list[tuple[str, int]]) -> Network:
    """Fit a network to texts and their labels, 0 or 1, by gradient steps.

    Without samples, or with samples of one label, scores are near the labels'
    mean, or near a half.
    """
    rng = np.random.default_rng(5)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.1, 2 * FILTERS), 0.0)
    mean = (sum(y for _, y in samples) + 1) / (len(samples) + 2)
    net.bias = float(np.log(mean / (1 - mean)))
    held = [np.frombuffer(t.encode("utf-8", "surrogatepass").ljust(WIDTH, b"\0"), np.uint8) for t, _ in samples]
    state = [np.zeros_like(net.filters), np.zeros_like(net.weights), 0.0]
    for epoch in range(EPOCHS if len({y for _, y in samples}) == 2 else 0):
        order = rng.permutation(len(samples))
        for start in range(0, len(order), BATCH):
            tables = net.tables()
            steps = [np.zeros_like(net.filters), np.zeros_like(net.weights), 0.0]
            rows = order[start : start + BATCH]
            for row in rows:
                text, label = samples[row]
                responses = np.concatenate(list(chunk_responses(text, tables)))
                runs = responses.argmax(axis=1)
                top = np.tanh(np.take_along_axis(responses, runs[:, None, :], axis=1)[:, 0])
                highest = top.argmax(axis=0)
                features = np.concatenate([top.mean(axis=0), top.max(axis=0)])
                error = 1 / (1 + np.exp(-np.clip(features @ net.weights + net.bias, -30, 30))) - label
                steps[1] += error * features
                steps[2] += error
                slopes = np.tile(error * net.weights[:FILTERS] / len(top), (len(top), 1))
                slopes[highest, np.arange(FILTERS)] += error * net.weights[FILTERS:]
                slopes *= 1 - top**2
                at = np.minimum(runs + CHUNK * np.arange(len(top))[:, None], len(held[row]) - WIDTH)
                for k in range(WIDTH):
                    np.add.at(steps[0][k], (held[row][at + k], np.arange(FILTERS)[None, :]), slopes)
            rate = RATE * (1 - epoch / EPOCHS)
            for k, step in enumerate(steps):
                step = step / len(rows)
                state[k] = 0.98 * state[k] + 0.02 * step**2
                steps[k] = rate * step / (np.sqrt(state[k]) + 1e-4)
            net.filters -= steps[0]
            net.weights -= steps[1]
            net.bias -= float(steps[2])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on a bounded sample of ``docs`` (``doc_id``, ``text``) with a ``quality`` in ``labels``."""
    return fitted(train, docs, labels, "quality", TRAINING_ROWS, TRAINING_CHARS)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score``, from 0 (poor) to 1 (good).

    Null counts as empty, and an empty text is scored like others. Other
    columns are ignored. The network, 50 KB, travels with the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.tables()
        for batch in small_batches(batches):
            scores = [score(text.as_py(), network, tables) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
