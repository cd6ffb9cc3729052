"""Resampling against plain Python, word by word."""

from __future__ import annotations

import math
import re
import zlib
from hashlib import sha256

from duneflow.llm import resampling as rs

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text: str | None, longest: int = 1) -> list[str]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def test_overlapping_runs_are_found():
    for text in ("One, two--THREE  four4 five!", "", "  ", "É é ÀB   x", "one"):
        plain = rs._SPACES.sub(b" ", text.encode().translate(rs._PLAIN))
        found = [m[0].decode() for pattern in rs.run_patterns(3) for m in pattern.finditer(plain, overlapped=True)]
        assert found == runs(text, 3)


def test_weights_and_draw_equal_plain_python(spark):
    docs = [(k, f"Word{k % 7} and the{k % 3} É{k} " * (k % 9)) for k in range(200)] + [(900, None), (901, "?!"), (902, "exam question " * 30)]
    target = [("exam question and answer",), (None,), ("exam",)]
    got = rs.resample(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                      spark.createDataFrame(target, "text string")).collect()
    count = lambda texts: [sum(zlib.crc32(r.encode()) % rs.BUCKETS == b for t in texts for r in runs(t)) for b in range(rs.BUCKETS)]
    held = {d: [zlib.crc32(r.encode()) % rs.BUCKETS for r in runs(text)] for d, text in docs}
    corpus, wanted = [0] * rs.BUCKETS, count([t for t, in target])
    for found in held.values():
        for b in found:
            corpus[b] += 1
    s, t = sum(corpus) + rs.BUCKETS, sum(wanted) + rs.BUCKETS
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for found in held.values() for b in found}
    scores = {}
    for d, found in held.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        chance = (int(sha256(f"2024:{d}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scores[d] = weight, weight + math.floor(-1000 * math.log(-math.log(chance)))
    assert {r.doc_id: (r.weight, r.score) for r in got} == scores
    long = sorted((d for d in held if len(held[d]) >= 20), key=lambda d: (-scores[d][1], d))
    assert {r.doc_id: r["rank"] for r in got if r["rank"]} == {d: k + 1 for k, d in enumerate(long[: len(long) // 10])}


def test_nothing_to_draw_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert rs.resample(empty, empty).collect() == []
    one = spark.createDataFrame([(None, "word " * 30), (None, "word " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in rs.resample(one, empty).collect()] == [None, None]
