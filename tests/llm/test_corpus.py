"""Corpus preparation on small made-up texts, with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from duneflow.llm import (byte_pairs, chat, decontamination, edit_fingerprints, languages, mixture, near_duplicates,
                          personal_data, picking, quality, sampling, shards, toxicity)

DOCS = "doc_id long, text string"


def sentences(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7))) for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for k in rng.sample(range(len(words)), changes):
        words[k] = "".join(rng.choices(string.ascii_lowercase, k=8))
    return " ".join(words)


def small_corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    texts = [None, "", "  \n", "one two", "One  TWO", "one two three four five", "x" * 50_000]
    for size, copies in ((120, 40), (300, 6), (60, 5)):
        base = sentences(rng, size)
        texts += [edited(rng, base, rng.randint(0, size // 25)) for _ in range(copies)]
    texts += [sentences(rng, 80) for _ in range(20)]
    return list(enumerate(texts, 5))


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("group", [near_duplicates.GROUP, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(near_duplicates, "GROUP", group)
    docs = small_corpus()
    sets = {d: shingles(t) for d, t in docs}
    root = {d: d for d, _ in docs}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    rows = spark.createDataFrame([(d, t, 0, "clash") for d, t in docs], DOCS + ", size int, band string")
    got = near_duplicates.near_duplicates(rows).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(d, len(sets[d]), root[d], root[d] == d) for d, _ in docs}
    assert len(got) == len(docs)


def test_odd_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    both, one, other = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    a, b = (np.frombuffer(near_duplicates.odd_sketch(near_duplicates.minhash(np.concatenate([both, x]))), np.uint64) for x in (one, other))
    assert near_duplicates.similarity(a, a) == 1
    assert abs(near_duplicates.similarity(a, b) - 0.8) < 0.12


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.find_contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert quality.score_quality(none, quality.train([])).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train([])).count() == 0
    assert personal_data.personal_data_digests(none).count() == 0
    assert shards.assign_shards(none, 3).count() == 0
    assert mixture.mix(none.withColumn("lang", F.lit(None).cast("string")), "lang", {}).count() == 0
    assert edit_fingerprints.group_edits(none.select("doc_id", F.unhex("text").alias("fingerprint"))).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], f"conv_id long, turn long, role string, parts {chat.PARTS}")).count() == 0


def test_copies_of_items_are_found_and_others_left_alone(spark):
    rng = random.Random(8)
    items = [sentences(rng, 30) for _ in range(6)]
    around = [sentences(rng, 40) for _ in range(12)]
    texts = [f"{around[k]} {item.upper()}, {around[k + 1]}" for k, item in enumerate(items)]
    texts += [f"{around[k]} {edited(rng, item, 5)} {around[k + 1]}" for k, item in enumerate(items)]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(around, 100), (200, None), (201, ""), (0, texts[0])], DOCS)
    asked = spark.createDataFrame([*enumerate(items), (9, None), (10, " ,"), (0, items[0])], "item_id long, text string")
    got = decontamination.find_contamination(docs, asked).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted((k, k % 6) for k in range(12))
    assert all(r.score == 1 for r in got if r.doc_id < 6)
    assert next(r.end_word for r in got if r.doc_id == 0) == 70


@pytest.mark.parametrize("cut", [1, 10])
def test_items_cut_off_by_the_start_of_a_text_are_found(spark, cut):
    rng = random.Random(13)
    item, rest = sentences(rng, 30), sentences(rng, 40)
    docs = spark.createDataFrame([(1, " ".join(item.split()[cut:]) + " " + rest), (2, rest)], DOCS)
    got = decontamination.find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.end_word) for r in got] == [(1, 7, 30 - cut)]


def test_alignment_matches_the_plain_recurrence():
    rng = random.Random(4)
    for _ in range(50):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        score = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                score[i][j] = max(0, score[i - 1][j - 1] + (2 if x == y else -1), score[i - 1][j] - 1, score[i][j - 1] - 1)
        assert decontamination.align(np.array(a), np.array(b))[0] == max(map(max, score))


def test_mixture_meets_its_targets_and_keeps_every_document(spark):
    rng = random.Random(5)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    rows = [(k, speak("abcde", 50), "a") for k in range(60)] + [(k, speak("vwxyz", 50), "b" if k % 2 else None) for k in range(60, 80)]
    rows += [(90, None, "a"), (91, "", None)]
    got = {r.doc_id: r for r in mixture.mix(spark.createDataFrame(rows, DOCS + ", lang string"), "lang", {"a": 1.0, "b": 1.0}).collect()}
    assert len(got) == len(rows) and all(r.rate >= 1 and r.copies >= 1 for r in got.values())
    weight = Counter()
    for r in got.values():
        weight[r.domain] += r.tokens * r.rate
    assert abs(weight["a"] / weight["b"] - 1) < 0.02
    assert {got[k].domain for k in range(60, 80)} == {"b"}


def test_rare_classes_are_known(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "HELD", 2)
    rng = random.Random(14)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    rows = [(k, speak("abcde", 20), "a") for k in range(4000)] + [(5000, speak("vwxyz", 200), "b"), (5001, speak("lmnop", 200), "c")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    model = byte_pairs.fit_pairs(docs, "lang")
    assert model.classes == ["a", "b", "c"]
    for letters, name in (("abcde", "a"), ("vwxyz", "b"), ("lmnop", "c")):
        logs = byte_pairs.evidence(speak(letters, 50), model, 60)
        assert model.classes[int(logs.argmax())] == name
    with pytest.raises(ValueError, match="d, e"):
        mixture.mix(docs, "lang", {"a": 0.5, "e": 0.2, "d": 0.3, "f": 0.0})


def test_conversations_read_back_exactly(spark):
    # Made-up turns, among them control strings and half of them.
    said = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s> \\", "", None, "<", "[", "é\n<image:0>", "[\\INST]"]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(8) for t, role in enumerate(("system", "user", "assistant", None, "assistant"))]
    turns = spark.createDataFrame(rows + [rows[0]], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for c in range(8):
        own = sorted((t, role or "", text or "") for conv, t, role, text in rows + [rows[0]] if conv == c)
        learned = "".join(text for _, role, text in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[c].n_turns == len(own) and got[c].loss_chars == len(learned)
        assert got[c].turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert got[c].loss_sha256 == digest(learned)


def test_attachments_become_numbered_placeholders(spark):
    part = lambda kind, text=None, ref=None, tokens=None: (kind, text, ref, tokens)
    rows = [(1, 0, "user", [part("text", "see "), part("image", ref="a.png", tokens=9), part("text", " and "), part("audio", ref="b.wav")]),
            (1, 1, "assistant", [part("text", "fine"), part("document", ref="c.pdf", tokens=5)]), (1, 2, "user", None)]
    got = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert got.formatted == "[INST]user\nsee <image:0> and <audio:1>[/INST]<s>fine<document:2></s>[INST]user\n[/INST]"
    assert [tuple(a) for a in got.attachments] == [(0, "image", "a.png", 9), (1, "audio", "b.wav", 750), (2, "document", "c.pdf", 5)]
    assert got.attachment_tokens == 764 and [got.formatted[s.start : s.end] for s in got.loss_spans] == ["fine<document:2>"]


def test_fingerprints_follow_edits(spark):
    rng = random.Random(6)
    texts = [sentences(rng, 400) for _ in range(12)]
    near = [edited(rng, t[:700], 2) + "s" + t[700:] for t in texts]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(near, 100), (200, None), (201, ""), (202, "a")], DOCS)
    marked = docs.select("doc_id", edit_fingerprints.fingerprint("text").alias("f"))
    other = marked.select(F.col("doc_id").alias("o"), F.col("f").alias("g"))
    alike = {(r.doc_id, r.o): r.l for r in marked.crossJoin(other).select("doc_id", "o", edit_fingerprints.likeness(F.col("f"), F.col("g")).alias("l")).collect()}
    assert all(alike[k, k] == 1 and alike[k, 100 + k] > 0.3 and alike[k, (k + 1) % 12] < 0.2 for k in range(12))
    assert alike[200, 201] == 1
    groups = edit_fingerprints.group_edits(marked.select("doc_id", F.unhex("f").alias("fingerprint")).withColumn("group_id", F.lit("x"))).collect()
    assert {r.doc_id: r.group_id for r in groups} == {**{k: k for k in (*range(12), 200, 201, 202)}, **{100 + k: k for k in range(12)}}


def agreement(one: str, other: str) -> float:
    halves = np.frombuffer(bytes.fromhex(one), np.uint8).reshape(2, -1) == np.frombuffer(bytes.fromhex(other), np.uint8).reshape(2, -1)
    return halves.mean(axis=1).max()


@pytest.mark.parametrize("added", [50, 150, 300, 3000])
def test_fingerprints_stand_text_put_in_front(added):
    rng = random.Random(added)
    texts = [sentences(rng, n) for n in (300, 1000, 20_000)]
    front = sentences(rng, 1000)[:added]
    for text in texts:
        one, other = edit_fingerprints.fingerprints([text, front + text])
        assert agreement(one, other) > 0.8 * len(text) / (len(text) + added) - 0.1


def test_fingerprints_do_not_depend_on_neighbouring_texts():
    texts = ["a", "ab", "same words", "x" * 50_000, "", None, "\U0001f600 one", sentences(random.Random(4), 900)]
    assert edit_fingerprints.fingerprints(texts) == [edit_fingerprints.fingerprints([t])[0] for t in texts]


@pytest.mark.parametrize("group", [512, 8])
def test_edit_groups_match_all_pairs(spark, monkeypatch, group):
    """Many texts share their first half, so that unlike ones crowd under the same band keys."""
    for module in (edit_fingerprints, near_duplicates):
        monkeypatch.setattr(module, "GROUP", group)
    rng = random.Random(21)
    header, texts = sentences(rng, 60), []
    for _ in range(15):
        base = header + " " + sentences(rng, 80)
        texts += [base, *(edited(rng, base, rng.randint(1, 4)) for _ in range(rng.randint(0, 5)))]
    prints = edit_fingerprints.fingerprints(texts)
    group_of = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if agreement(prints[a], prints[b]) >= edit_fingerprints.ALIKE:
                low, high = sorted((group_of[a], group_of[b]))
                group_of = [low if g == high else g for g in group_of]
    found = edit_fingerprints.group_edits(spark.createDataFrame([(k, bytes.fromhex(p)) for k, p in enumerate(prints)], "doc_id long, fingerprint binary")).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group_of))
    assert 1 < len(set(group_of)) < len(texts)


def test_quality_is_learned_from_bytes():
    rng = random.Random(7)
    clean = [sentences(rng, rng.randint(20, 200)) for _ in range(300)]
    poor = [re.sub(" ", lambda m: rng.choice(["$$$ ", "%%% "]), t) for t in clean[:150]]
    network = quality.train([(t, 1) for t in clean[20:]] + [(t, 0) for t in poor[20:]])
    tables = network.tables()
    assert all(quality.score(t, network, tables) > 0.5 for t in clean[:20])
    assert all(quality.score(t, network, tables) < 0.3 for t in poor[:20])
    assert quality.score(poor[0] + " ", network, tables) < quality.score(clean[0], network, tables)
    assert 0 <= quality.score(None, network, tables) == quality.score("", network, tables) <= 1


def test_toxic_sentences_are_located():
    rng = random.Random(9)
    clean = [". ".join(sentences(rng, 8) for _ in range(6)) for _ in range(200)]
    toxic = [t.replace(". ", ". grumblewort ", 1) for t in clean[:60]]
    model = toxicity.train([(t, 0) for t in clean[10:]] + [(t, 1) for t in toxic[10:]])
    weights = toxicity.WordWeights(model)
    for text in toxic[:10]:
        score, spans = toxicity.judge(text, weights)
        assert score >= 0.7 and [text[a:b].split()[0] for a, b, _ in spans] == ["grumblewort"]
    assert all(toxicity.judge(t, weights)[0] < 0.3 for t in [*clean[:10], " ".join(clean), "", None])


def test_toxic_words_count_in_capitals_beside_a_dotted_capital_i():
    model = toxicity.Model({"grumblewort": 12.0, "izzard": 12.0}, -6.0)
    for word in ("Grumblewort", "GRUMBLEWORT", "\u0130ZZARD"):
        text = f"We met in \u0130stanbul. {word} again."
        score, spans = toxicity.judge(text, toxicity.WordWeights(model))
        assert score >= 0.7 and [text[a:b] for a, b, _ in spans] == [f" {word} again"]


def test_languages_weigh_all_evidence(spark):
    rng = random.Random(10)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    model = byte_pairs.fit_pairs(spark.createDataFrame(
        [(speak("abcde", 60), "aa") for _ in range(30)] + [(speak("vwxyz", 60), "bb") for _ in range(30)] + [(None, "aa"), ("x", None)],
        "text string, lang string"), "lang")
    pages = [(k, f"http://h{k % 2}.example.org/{k}", f'<html lang="{("aa", "bb")[k % 2]}"><p>{speak(("abcde", "vwxyz")[k % 2], 30)}</p>') for k in range(40)]
    pages += [(50, "http://h1.example.org/x", None), (51, None, f'<html lang="aa"><!-- {speak("abcde", 90)} --><p>{speak("vwxyz", 60)}')]
    got = {r.page_id: r.lang for r in languages.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert got == {k: ("aa", "bb")[k % 2] for k in range(40)} | {50: "bb", 51: "bb"}


PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
)


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_matches_plain_patterns(spark):
    # Made-up contact data and near misses.
    pieces = ["a.b@c.de", "@x.y", "a@b", "x@y.z.@q.r", "1.2.3.4", "256.1.1.1", "01.002.3.4.5.6.7.8", "4111 1111-1111 1111", "4111111111111112",
              "+1 (017) 555-7713", "+49", "é", "+12345678901234567", "token", "7" * 40, "1.1", "mail", " ", "\n"]
    rng = random.Random(12)
    texts = [rng.choice(["", " "]).join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(300)] + [None, "", "a@b.cd " * 900]
    got = {r.doc_id: r for r in personal_data.personal_data_digests(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    for k, text in enumerate(texts):
        spans = sorted((m.start(), n, kind, m.end()) for n, (kind, pattern, valid) in enumerate(PATTERNS)
                       for m in re.finditer(pattern, text or "") if valid(m[0]))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert got[k].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text


def test_checksums_and_context_decide(spark):
    # Made-up account numbers and secrets.
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB83 WEST 1234 5698 7654 32 now",
             "token = " + "0a" * 20, "checksum " + "0a" * 20]
    got = [r.spans for r in personal_data.personal_data_digests(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()]
    assert got[0] == "iban:7:34" and "iban" not in got[1] and got[2] == "secret:8:48" and got[3] == ""


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up account numbers with right check digits.
    one, other = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{one} BIC COBADEFF", f"{one} Please pay", f"{one} 12 euros", f"{one} {other} Thanks", f"BE42 {other} X",
             f"{one}X", f"{one[:-1]} Please", f"{one} A {'x' * 30} bank"]
    got = [r.spans for r in personal_data.personal_data_digests(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()]
    accounts = [[s for s in spans.split(",") if s.startswith("iban")] for spans in got]
    assert accounts == [["iban:0:22"], ["iban:0:22"], ["iban:0:22"], ["iban:0:22", "iban:23:50"], ["iban:5:32"], [], [], ["iban:0:22"]]
    likely = personal_data.personal_data_digests(spark.createDataFrame([(1, texts[-1])], DOCS)).first().likely
    assert likely == 1


def test_shards_are_stable_and_slots_gapless(spark, monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_ROWS", 20)
    docs = spark.createDataFrame([(k if k % 50 else None, None if k % 7 == 0 else "é" * k, "old", k) for k in range(1500)], DOCS + ", shard string, block int")
    got = shards.assign_shards(docs, 6).withColumn("grown", shards.jump_shard(F.col("doc_id"), 7)).collect()
    assert sorted(r.block for r in got) == list(range(1500))
    for shard in range(6):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 150
    assert {r.grown for r in got if r.grown != r.shard} == {6}
    assert all(r["size"] == (16 if r.block % 7 == 0 else 2 * r.block + 16) for r in got)


def test_control_strings_spread_over_parts_are_escaped(spark):
    # Made-up turns: every control string in two and in three text parts.
    text = lambda *pieces: [("text", piece, None, None) for piece in pieces]
    marks = ["</s>", "<s>", "[INST]", "[/INST]", "<image:0>", "<\\/s>"]
    split = [text(m[:k], m[k:]) for m in marks for k in range(1, len(m))]
    split += [text(m[:1], m[1:k], m[k:]) for m in marks for k in range(2, len(m))]
    rows = [(1, at, ("user", "assistant")[at % 2], parts) for at, parts in enumerate(split)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    read = formatted.select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [(t.role, t.text) for t in read] == [(role, "".join(p[1] for p in parts)) for _, _, role, parts in rows]


def test_one_text_apart_under_a_crowded_key_is_sent_to_each_part_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 10)
    members = spark.range(1000).select("id", F.lit(7).cast("long").alias("band"), F.lit(1000).cast("long").alias("size"), F.lit(b"").alias("sketch"))
    joined = spark.range(999).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
    dealt = near_duplicates.facing(members, joined)
    assert dealt.count() == 1000 + 100
    assert [r.id for r in dealt.where("visits").select("id").distinct().collect()] == [999]


def test_ids_are_picked_whatever_the_filter_lets_through(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id % 1000 AS key", "id AS doc_id").unionByName(spark.sql("SELECT CAST(NULL AS bigint) AS key, -1L AS doc_id"))
    wanted = spark.range(0, 1000, 7).select(F.col("id").alias("doc_id"))
    for spots in (picking.SPOTS, 1024, 64):
        monkeypatch.setattr(picking, "SPOTS", spots)
        ids = picking.Ids(wanted, "ids")
        assert ids.pick(rows, F.col("key")).count() == 3 * 143
        assert ids.leave_out(rows, F.col("key")).count() == 3001 - 3 * 143
    assert picking.Ids(wanted.limit(0), "none").leave_out(rows, F.col("key")).count() == 3001


def test_long_labelled_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(k, f"{'x' * 50_000} {k}") for k in range(6)] + [(9, ""), (10, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(12)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    learned = lambda rows, chars: sampling.fitted(lambda samples: sorted(int(t[50_000:]) for t, _ in samples), docs, labels, "toxic", rows, chars)
    assert learned(100, 10**6) == list(range(6))
    assert len(learned(100, 1)) == 1 and len(learned(100, 50_003)) == 2
    assert learned(0, 10**6) == []


def test_short_items_are_found_where_they_are_rare(spark):
    docs = [(k, "the cat sat on the mat and the dog " * 300) for k in range(200)] + [(900, "see zyx wvu here"), (901, "the cat"), (902, None)]
    items = [(1, "Zyx wvu"), (2, "the cat"), (3, "zyx"), (4, "")]
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(900, 1), (900, 3), (901, 2)}


def test_a_bare_less_than_sign_is_text():
    assert languages.visible_text("<p>if a < b then <b>c</b></p>").split() == ["if", "a", "<", "b", "then", "c"]
    assert "track" not in languages.visible_text("İ<SCRIPT>track()</SCRIPT>x")
