"""Toxicity from sentences, learned from labels of whole documents.

A document is toxic if any of its sentences is: its probability is the noisy-or
of theirs. Each sentence has a logistic score of its words and their beginnings,
by which inflected and compound forms are known, fitted through the
noisy-or to the documents' labels, so that no sentence needs a label, and those
that make a document toxic can be pointed out.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duneflow.llm.sampling import fitted
from duneflow.llm.storage import small_batches

#: Most documents, and most characters of all of them, that the weights are fitted to.
TRAINING_ROWS, TRAINING_CHARS = 6000, 12_000_000
#: Lengths of the beginnings that count besides the whole word.
BEGINNINGS = (5, 7)
#: A feature is given a weight if it is in so many of these documents at least.
LEAST_DOCUMENTS = 5
ROUNDS, RATE, SHRINK = 150, 0.2, 1e-4
#: Words whose weights are looked up at once in training.
SLICE = 1 << 19
#: Weights below this are left out: single words that say next to nothing.
LEAST_WEIGHT = 0.25
#: Score from which a sentence is pointed out.
OFFENDING = 0.5

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


def plain(word: str) -> str:
    """A word in lower case. The capital dotted I becomes a plain i, not an i and a second dot."""
    return word.replace("\u0130", "i").lower()


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


class Model:
    """Weights of features, and the score ``bias`` of a sentence whose words have none."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias


class WordWeights(dict):
    """The weight of each word in any case, worked out once while the word stays among those remembered."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= 1 << 16:
            self.clear()
        self[word] = weight = sum(self.model.weights.get(f, 0.0) for f in features(plain(word)))
        return weight


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(samples: list[tuple[str, int]]) -> Model:
    """Fit word weights to texts and their labels, 0 or 1. Without toxic samples every word weighs nothing."""
    words, in_documents = {}, Counter()
    docs, sizes, columns = array("i"), array("i"), array("i")
    for row, (text, _) in enumerate(samples):
        for sentence in SENTENCE.findall(text):
            held = [words.setdefault(plain(w), len(words)) for w in WORD.findall(sentence)]
            docs.append(row)
            sizes.append(len(held))
            columns.extend(held)
        in_documents.update({plain(w) for w in WORD.findall(text)})
    docs, sizes, columns = (np.array(x, np.int32) for x in (docs, sizes, columns))
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    slices = [slice(k, k + SLICE) for k in range(0, len(columns), SLICE)]
    common = Counter()
    for word, n in in_documents.items():
        common.update(dict.fromkeys(features(word), n))
    names = sorted(f for f, n in common.items() if n >= LEAST_DOCUMENTS)
    number = {f: k for k, f in enumerate(names)}
    # The features of each word; those without a weight stand last.
    of_word = np.array([([number.get(f, len(names)) for f in features(w)] + [len(names)] * len(BEGINNINGS))[: 1 + len(BEGINNINGS)]
                        for w in words], np.int64).reshape(-1, 1 + len(BEGINNINGS))
    labels = np.array([y for _, y in samples], bool)
    if not labels.any() or not len(columns):
        return Model({}, -9.0)
    weights, bias = np.zeros(len(names)), -6.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for k in range(1, ROUNDS + 1):
        of_words = np.append(weights, 0.0)[of_word].sum(axis=1)
        z = sum(np.bincount(rows[s], of_words[columns[s]], len(docs)) for s in slices) + bias
        chance = _chance(z)
        clean = np.exp(np.bincount(docs, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(labels)))
        pull = np.where(labels, -clean / np.maximum(1 - clean, 1e-6), 1.0)[docs] * chance
        of_words = sum(np.bincount(columns[s], pull[rows[s]], len(words)) for s in slices)
        slope = np.bincount(of_word.ravel(), np.repeat(of_words, of_word.shape[1]), len(names) + 1)
        slope[-1] = pull.sum()
        slope /= len(labels)
        slope[:-1] += SHRINK * np.sign(weights)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        step = RATE * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-6)
        weights -= step[:-1]
        bias = min(bias - step[-1], -4.0)
    return Model({w: float(x) for w, x in zip(names, weights) if abs(x) >= LEAST_WEIGHT}, float(bias))


def judge(text: str | None, weights: WordWeights) -> tuple[float, list[tuple[int, int, float]]]:
    """A text's score, and start, end and score of its offending sentences."""
    text, clean, offending, bias = text or "", 0.0, [], weights.model.bias
    usual = float(np.log1p(-_chance(np.float64(bias))))
    for sentence in SENTENCE.finditer(text):
        held = [weights[w] for w in WORD.findall(sentence[0])]
        if max(held, default=0.0) <= 0:
            continue
        chance = float(_chance(np.float64(bias + sum(held))))
        clean += np.log1p(-min(chance, 1 - 1e-12)) - usual
        if chance >= OFFENDING:
            offending.append((*sentence.span(), chance))
    return float(-np.expm1(min(clean + usual, 0.0))), offending


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of ``docs`` (``doc_id``, ``text``) with a ``toxic`` in ``labels``."""
    return fitted(train, docs, labels, "toxic", TRAINING_ROWS, TRAINING_CHARS)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text from 0 to 1.

    Returns ``doc_id``, ``score`` and ``offending``, the start, end (in code
    points) and score of the sentences that make it toxic. Sentences without
    any word that counts as toxic add nothing, so that length alone never makes
    a text toxic. Null counts as empty, and an empty text is not toxic. Other
    columns are ignored.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = WordWeights(model)
        for batch in small_batches(batches):
            judged = [judge(text.as_py(), weights) for text in batch.column("text")]
            found = [[dict(zip(("start", "end", "score"), s)) for s in spans_] for _, spans_ in judged]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([j[0] for j in judged], pa.float64()), pa.array(found, spans)],
                names=["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>")
