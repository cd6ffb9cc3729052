"""Passages of benchmark items in training texts.

A run of three words of an item is a seed where it is rare: where words as
common as these would meet in this order less than once in 2**RARITY places.
How common words are is counted over the whole corpus. Where a text has seeds of
an item, the text around them is aligned with the item word by word
(Smith-Waterman), which finds copies with words changed, added or left out.

The items are gone through in blocks of bounded size. A block is sent to all
tasks, so that texts are neither shuffled nor joined.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duneflow.llm.storage import small_batches, stored

SEED = 3
RARITY = 18
#: Alignment score, as a share of an item's best possible, from which a passage counts as a copy.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Most characters of items that are sent to the tasks at once, about.
BLOCK_CHARS = 16_000_000
WORD = re.compile(r"\w+")


@dataclass
class Items:
    """A block of items as lists of word numbers, with their rare seeds.

    Items without any are in ``plain``, by all their words.
    """

    number: dict[str, int]
    words: dict[int, np.ndarray]
    seeds: dict[tuple[int, ...], list[tuple[int, int]]]
    plain: dict[tuple[int, ...], list[int]]

    @cached_property
    def lengths(self) -> set[int]:
        """How many words seeds have: fewer than ``SEED`` in items that have no more."""
        return {len(seed) for seed in self.seeds}


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and the position in ``passage`` where it ends.

    Goes through the item word by word. Gaps in the item are found for all
    positions at once, as a running maximum of scores without their gap costs.
    """
    costs = GAP * np.arange(len(passage) + 1)
    last, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(last)
        row[1:] = np.maximum(last[:-1] + np.where(passage == word, MATCH, MISMATCH), last[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(row - costs) + costs, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
        last = row
    return best, end


def copies(text: str | None, items: Items) -> dict[int, tuple[float, int]]:
    """For each item found in a text its best score, from 0 to 1, and the word after its copy."""
    numbers = [items.number.get(w, -1) for w in tokens(text)]
    places = defaultdict(list)
    for length in items.lengths:
        for at, seed in enumerate(zip(*(numbers[k:] for k in range(length)))):
            for item, offset in items.seeds.get(seed, ()):
                places[item].append(at - offset)
    if len(numbers) < SEED:
        for item in items.plain.get(tuple(numbers), ()):
            places[item].append(0)
    found, coded = {}, np.array(numbers, np.int64)
    for item, starts in places.items():
        words = items.words[item]
        margin = len(words) // 2 + SEED
        # A text that begins inside an item has its start before the text's.
        until = -np.inf
        for start in sorted(set(starts)):
            if start <= until:
                continue
            # All seeds that the next passage covers are dealt with by it.
            until = start + margin // 2
            low = max(0, start - margin)
            score, end = align(words, coded[low : until + len(words) + margin])
            share = score / (MATCH * len(words))
            if share >= LEAST_SCORE and share > found.get(item, (0.0, 0))[0]:
                found[item] = share, low + end
    return found


def _count_words(docs: DataFrame, wanted: frozenset[str]) -> tuple[dict[str, int], int]:
    """How often each wanted word occurs in all texts, and how many words these have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in small_batches(batches):
            for text in batch.column("text"):
                words = tokens(text.as_py())
                total += len(words)
                counts.update(w for w in words if w in wanted)
        yield pa.RecordBatch.from_arrays([pa.array([*counts, None], pa.string()), pa.array([*counts.values(), total], pa.int64())],
                                         names=["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return counts, counts.pop(None, 0) or 0


def _prepare(block: dict[int, list[str]], counts: dict[str, int], total: int) -> Items:
    number = {w: k for k, w in enumerate(sorted({w for words in block.values() for w in words}))}
    bits = {w: np.log2((total + 1) / (counts.get(w, 0) + 1)) for w in number}
    seeds, plain = defaultdict(list), defaultdict(list)
    for item, words in block.items():
        runs = [words[k : k + SEED] for k in range(max(1, len(words) - SEED + 1))]
        # An item of common words alone is sought by all its runs. A run with a word that no text has finds nothing.
        rare = [all(w in counts for w in run) and sum(bits[w] for w in run) >= RARITY for run in runs]
        for offset, run in enumerate(runs):
            if rare[offset] or (len(words) >= SEED and not any(rare)):
                seeds[tuple(number[w] for w in run)].append((item, offset))
        if not any(rare):
            plain[tuple(number[w] for w in words)].append(item)
    return Items(number, {i: np.array([number[w] for w in words]) for i, words in block.items()}, dict(seeds), dict(plain))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find copies of the ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns a row for each document and item found in it: ``doc_id``,
    ``item_id``, ``score`` (from ``LEAST_SCORE`` to 1, a full copy) and
    ``end_word``, the number of words up to the copy's end. Case, punctuation
    and white space make no difference. Items and texts without words are never
    found. An item of one or two words that are no rarer than a seed is found
    only where it is the whole text, as it says nothing within a longer one.
    Repeated items and documents repeat no rows. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    asked = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = -(-chars // BLOCK_CHARS), []
    for k in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        # Items that share an id are told apart here and named by it in the result.
        block = {n: words for n, r in enumerate(rows) if (words := tokens(r.text))}
        counts, total = _count_words(texts, frozenset(w for words in block.values() for w in words))
        held, ids = docs.sparkSession.sparkContext.broadcast(_prepare(block, counts, total)), [r.item_id for r in rows]

        def run(batches: Iterator[pa.RecordBatch], held=held, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                hits = [(doc, ids[item], *what) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                        for item, what in copies(text.as_py(), held.value).items()]
                columns = list(zip(*hits)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                                 names=["doc_id", "item_id", "score", "end_word"])

        found.append(stored(texts.mapInArrow(run, "doc_id long, item_id long, score double, end_word long"), "copies"))
        held.destroy()
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best")).select("doc_id", "item_id", "best.*")
