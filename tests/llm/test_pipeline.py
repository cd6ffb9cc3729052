"""The corpus pipeline's stages on made-up rows without ids and with repeated ones."""

from __future__ import annotations

import random
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from duneflow.llm.storage import BATCH_ROWS, stored

COLUMNS = "doc_id long, text string, lang string"


def sentences(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7))) for _ in range(n))


def left(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_toxic_texts_go_whatever_their_ids(spark, scratch):
    rng = random.Random(1)
    clean = [". ".join(sentences(rng, 8) for _ in range(4)) for _ in range(120)]
    toxic = [t.replace(". ", ". grumblewort ", 1) for t in clean[:60]]
    rows = [(k, t, "en") for k, t in enumerate(clean + toxic)]
    spark.createDataFrame([(k, int(k >= 120)) for k in range(180)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    unsure = [(None, "you grumblewort you", "en"), (None, "a fine day", "en"), (3, "you grumblewort there", "en"), (120, "a fine night", "en"), (None, None, "en")]
    got = left(corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows + unsure, COLUMNS), scratch))
    assert got == Counter([(k, t) for k, t in enumerate(clean)] + [(None, "a fine day"), (120, "a fine night"), (None, None)])


def test_one_row_of_each_group_of_copies_stays(spark, scratch):
    rng = random.Random(2)
    one, two, three, four = (sentences(rng, 60) for _ in range(4))
    rows = [(None, one), (None, one + " more"), (9, two), (4, two), (4, two), (None, two), (4, three), (None, None), (None, None), (7, four), (7, four)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], COLUMNS)
    got = left(corpus_pipeline.drop_near_copies(spark, docs, scratch))
    assert got.pop((None, one), 0) + got.pop((None, one + " more"), 0) == 1
    assert got == Counter([(4, two), (4, three), (None, None), (None, None), (7, four)])


def test_benchmark_copies_go_whatever_their_ids(spark, scratch):
    rng = random.Random(3)
    item, around, other = sentences(rng, 30), sentences(rng, 40), sentences(rng, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"{around} {item}", "en"), (None, around, "en"), (5, f"{item} {other}", "en"), (5, other, "en")]
    got = left(corpus_pipeline.drop_benchmark_copies(spark, spark.createDataFrame(rows, COLUMNS), scratch))
    assert got == Counter([(None, around), (5, other)])


def test_mixing_repeats_rows_by_their_own_text(spark, scratch):
    rng = random.Random(4)
    speak = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(50))
    texts = [(speak("abcde"), "en") for _ in range(60)] + [(speak(x), lang) for x, lang in (("fghij", "de"), ("klmno", "es"), ("pqrst", "fr")) for _ in range(5)]
    rows = [(None if k % 2 else 1, *t) for k, t in enumerate(texts)]
    got = left(corpus_pipeline.mix_to_targets(spark, spark.createDataFrame(rows, COLUMNS), scratch))
    tokens = Counter()
    for doc_id, text, lang in rows:
        assert got[doc_id, text] >= 1
        tokens[lang] += got[doc_id, text]
    assert abs(tokens["en"] / tokens.total() - 0.55) < 0.1


def test_stored_steps_hand_few_rows_at_once_to_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows], pa.int64())})

    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = stored(spark.range(3000).coalesce(1).mapInArrow(sizes, "rows long"), "sizes").agg(F.max("rows"), F.sum("rows")).first()
    assert tuple(found) == (BATCH_ROWS, 3000)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
