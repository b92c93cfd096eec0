"""The corpus jobs on small tables, against brute force. All texts are made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    decontaminate, fingerprints, licenses, mixture, near_duplicates, personal_data, repeats, token_counts, token_store, tokenizing, toxicity,
)
from quarry.llm.hashing import run_hashes, word_hashes
from quarry.llm.perfect_hash import PerfectHash
from quarry.llm.tokenizing import TextEncoder
from quarry.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SAID = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"Other{i * 7}" for i in range(80))
# Nulls, empty texts, copies, a near copy, repeated ids, and one very long text.
ROWS = [
    (0, SAID, "en", "a", None), (1, SAID, None, "a", 5), (2, SAID.replace("word3 ", "changed "), "en", "b", 1), (3, OTHER, "en", None, 1),
    (4, None, None, None, None), (5, "", "en", "b", 0), (6, " ...\n", "en", "c", 4), (7, OTHER + " é " + SAID[:250], "fr", "c", 0),
    (8, "Released under the MIT License.", "en", "a", 0), (9, "long " * 30_000 + "tail", "en", "b", 0), (9, "again", "en", "b", 0), (None, "no id", "en", "a", 0),
]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, none):
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect() if r.doc_id not in (9, None)}
    assert found == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (3, 0), 4: (4, 0), 5: (5, 0), 6: (6, 0), 7: (7, 0), 8: (8, 0)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_links_of_a_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    texts = [" ".join(f"w{j if j != 5 * i else 1000 + i}" for j in range(100)) for i in range(15)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    links = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    found = sorted(near_duplicates.near_duplicates(made).collect())
    assert [tuple(r) for r in found] == [(i, 0, n) for i, n in enumerate(links)]


def test_comparisons_of_a_chain_grow_with_its_length(spark):
    n, links = 200, {(i, i + 1) for i in range(199)} | {(a, b) for a in range(300, 312) for b in range(a + 1, 312)}
    rows = [(node, i, 2) for i in range(n - 1) for node in (i, i + 1)] + [(node, 1000, 12) for node in range(300, 312)]
    members = spark.createDataFrame(rows, "node long, bucket long, n long")
    sides = {}
    for r in near_duplicates.meetings(members, 4).collect():
        first, second = sides.setdefault((r.first, r.second), (set(), set()))
        first.update([r.node] * r.in_first)
        second.update([r.node] * r.in_second)
    met = Counter(pair for a, b in sides.values() for pair in {(min(x, y), max(x, y)) for x in a for y in b if x != y})
    assert links <= met.keys() and set(met.values()) == {1} and len(met) < 10 * len(links)


@pytest.mark.parametrize("task_fragments", [repeats.TASK_FRAGMENTS, 1])
def test_repeats(docs, none, monkeypatch, task_fragments):
    monkeypatch.setattr(repeats, "TASK_FRAGMENTS", task_fragments)
    texts = [(r[1] or "").encode() for r in ROWS]
    counts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = []
    for row, text in zip(ROWS, texts):
        until, gone = 0, []
        for i in range(len(text)):
            if i + 200 <= len(text) and counts[text[i : i + 200]] > 1:
                until = i + 200
            gone.append(i < until)
        expected.append((row[0] is None, row[0] or 0, len(text), sum(gone), bytes(b for b, g in zip(text, gone) if not g)))
    found = [(r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert repeats.without_repeats(none).count() == 0


def test_fragments_of_common_anchors_are_read_with_the_others(docs, monkeypatch):
    reads = []
    for task_fragments in (repeats.TASK_FRAGMENTS, 1):
        monkeypatch.setattr(repeats, "TASK_FRAGMENTS", task_fragments)
        reads.append(repeats.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas"))
    assert reads[0] == reads[1]


@pytest.mark.parametrize("n", [2, 50, 400])
def test_slices_hold_every_passage_once(n):
    text = (SAID * 3).encode()
    first, last, *_ = repeats.fragments(text, np.array([len(text)]), 200)
    slices_of = {}
    for begin, end in zip(first, last):
        places = []
        for number, start, data in repeats.slices(text[begin : end + 200], 200, n):
            for p in range(len(data) - 199):
                places.append(start + p)
                slices_of.setdefault(data[p : p + 200], set()).add(number)
        assert places == list(range(end - begin + 1))
    assert all(len(s) == 1 for s in slices_of.values()) and len(set.union(*slices_of.values())) > 1


def test_contamination(spark, docs, none):
    items = spark.createDataFrame([(1, " ".join(SAID.split()[3:20])), (2, "The MIT license"), (3, None), (None, "again"), (1, "")], "item_id long, text string")
    found = {(r.doc_id, r.n_words): (r.n_hit, r.item_ids) for r in decontaminate.contamination(docs, items).collect()}
    assert found[0, 60] == found[1, 60] == (17, ["1"]) and found[2, 60] == (16, ["1"])
    assert found[8, 5] == (3, ["2"]) and found[9, 1] == (1, []) and found[4, 0] == (0, [])
    assert len(found) == len(ROWS) and sum(n > 0 for n, _ in found.values()) == 6
    assert decontaminate.contamination(none, items).count() == 0
    kept = decontaminate.without_benchmark(docs, items.where("item_id = 1"))
    assert kept.columns == docs.columns and {0, 1, 2, 7}.isdisjoint(r.doc_id for r in kept.collect()) and kept.count() == 8


def test_token_store_and_counts(spark, docs, none):
    encoder = TextEncoder(TOKENIZER, by_word=False)
    path = fresh_dir(spark, "store")
    token_store.write_store(docs, path, TOKENIZER, 1, by_word=True)
    found = sorted(token_store.read_documents(spark, path, token_store.keys_of(docs)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *range(10), 9]
    ids = {bytes(encoder.ids([r[1] or ""])[0]) + b"\x01\0\0\0" for r in ROWS}
    assert {bytes(r.ids) for r in found} == ids
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    unknown = spark.createDataFrame([(i, 0) for i in range(100, 400)], "doc_id long, copy long")
    assert token_store.locate(spark, path, unknown).count() == 0
    cache = fresh_dir(spark, "counts")
    for _ in range(2):
        counts = token_counts.token_counts(docs, TOKENIZER, cache, by_word=True).collect()
        assert sorted(r.n_tokens for r in counts) == sorted(len(encoder.ids([r[1] or ""])[0]) // 4 for r in ROWS)
    kept = spark.read.parquet(cache)
    assert kept.count() == kept.select("content").distinct().count()
    assert token_counts.token_counts(none, TOKENIZER, cache).count() == 0


def test_encoding_by_word_is_exact():
    texts = ["It's I'LL, <|endoftext|>. <|ENDOFTEXT|>", "a\x1cb\x85c　d", "İI ΑΣ, é.!? x.,y ...", "é 5,5; 'S", "BİLGİ, İKİ. café, \u092a\u095d, ab\u095c."]
    texts += ["Élan, œuvre ÀÉÎ ß straße STRASSE ªº µ ÿ x\u0301 e\u0301té", "".join(map(chr, range(0xC0, 0x180))), " ".join(map(chr, range(0x21, 0x180)))]
    assert TextEncoder(TOKENIZER, True).ids(texts) == TextEncoder(TOKENIZER, False).ids(texts)


def test_encoder_forgets_older_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "KEPT_WORDS", 10)
    encoder, texts = TextEncoder(TOKENIZER, True), [f"some words and number{i}, {i}" for i in range(40)]
    assert encoder.ids(texts) == TextEncoder(TOKENIZER, False).ids(texts) and len(encoder._words) < 20


def test_perfect_hash_gives_every_key_its_own_slot():
    a, b = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    assert sorted(PerfectHash.build(a, b).slots(a, b)) == list(range(5000))


def test_toxicity_on_held_back_documents(spark, none):
    rows = [(i, f"text {i} of " + ("slurry" + "abcdefgh"[i % 8] if i % 4 == 0 else "calm words") + " here " * (i % 5), int(i % 4 == 0)) for i in range(240)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(made, made.where("doc_id < 160").select("doc_id", "toxic"))
    scored = toxicity.score(made.where("doc_id >= 160"), model).collect()
    assert all((r.toxicity >= 0.7) == (r.toxic == 1) for r in scored)
    alone = toxicity.learn(made, made.limit(0).select("doc_id", "toxic"))
    assert toxicity.score(spark.createDataFrame([(1, "you idiot"), (2, None)], "doc_id long, text string"), alone).where("toxicity > 0.7").count() == 1
    assert toxicity.score(none, alone).count() == 0


def test_personal_data(docs, none):
    text = "a@b.com_x@y.org 10.0.0.256 10.0.0.1, 4111 1111 1111 1111, +1 (555) 010-9999"
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.plain_spans(text)]
    assert found == [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    spelled = ["jane at example dot ru", "jane at mail dot example dot dev", "jane at example dot\ncom"]
    for disguised in ("jane (at) example [dot] org", "jane at mail dot example dot com", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ", *spelled):
        text = f"Write to {disguised} now"
        assert [text[s.start : s.end] for s in personal_data.disguised_spans(text, [])] == [disguised]
    harmless = ["he looked at the dot on the wall", "He aimed at red dot sights", "met at noon dot matrix", "one, two, three, four, five, six, seven"]
    assert [personal_data.disguised_spans(t, []) for t in harmless] == [[]] * 4
    zeros = "0" * 5000 + ".0.0.1"
    assert personal_data.plain_spans(zeros) == [("ip", 0, len(zeros))]
    assert personal_data.find_personal_data(docs).where("spans = ''").count() == len(ROWS)
    assert personal_data.find_personal_data(none).count() == 0


def test_mixture_reaches_its_targets(docs, none):
    rows = mixture.taken_words(docs).collect()
    total = sum(len((r[1] or "").split()) for r in ROWS)
    sources = {(r.source_size, r.target) for r in rows}
    assert sum(r.size for r in rows) == total and len(rows) == len(ROWS)
    for size, target in sources:
        own = [r for r in rows if (r.source_size, r.target) == (size, target)]
        assert abs(sum(r.taken for r in own) - target) <= len(own) and target <= 3 * size
        assert all(r.taken <= 3 * r.size for r in own)
    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixture.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)
    assert mixture.taken_words(none).count() == 0


def test_license_scan(spark, docs, none):
    found = {r.doc_id: r for r in licenses.scan(docs).collect() if r.doc_id is not None}
    assert (found[8].n_base, found[8].first_word, found[8].base_labels, found[8].score) == (1, 3, "mit", 1.0)
    assert found[0].n_words == 60 and found[4].n_words == 0 and found[0].labels == "" and found[0].first_word is None
    notice = "Redistribution and use, in source and binary forms, with or without any modification, are permitted provided that the following conditions are met"
    assert licenses.scan(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first().labels == "bsd"
    assert licenses.scan(spark.createDataFrame([(1, "creative commons " * 6)], "doc_id long, text string")).first().labels == ""
    assert licenses.scan(none).count() == 0


def test_fingerprints(docs, none):
    rows = fingerprints.fingerprint_with_edit(docs).collect()
    assert len(rows) == len(ROWS)
    by_id = {r.doc_id: r for r in rows}
    edited = SAID[: len(SAID) - len(SAID) // 3] + "no id"
    assert by_id[0].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert (by_id[0].high, by_id[0].low) == (by_id[1].high, by_id[1].low) and by_id[1].near_next == 1
    assert fingerprints.fingerprint_with_edit(none).count() == 0


@pytest.mark.parametrize("agree", [1, 2])
def test_radius_search_finds_all(spark, agree):
    random = np.random.default_rng(2)
    base = random.integers(-(2**62), 2**62, (5, 2))
    rows = [(int(h) ^ (1 << int(random.integers(60))), int(l) ^ sum(1 << int(b) for b in random.integers(0, 60, k))) for h, l in base for k in range(9)]
    prints = spark.createDataFrame(rows, "high long, low long")
    far = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    found = {(r.high, r.low): r.n_near for r in fingerprints.count_near(prints, prints, 6, agree).collect()}
    assert found == {a: sum(far(a, b) <= 6 for b in rows) for a in rows}


def test_radius_holds_near_copies(spark):
    random = np.random.default_rng(4)
    texts = [[f"w{w}" for w in random.integers(0, 10**6, 180)] for _ in range(60)]
    # Four words changed in 180: the copies share about four fifths of their runs of five words.
    copies = [[f"new{i}" if i % 45 == 20 else w for i, w in enumerate(t)] for t in texts]
    made = fingerprints.simhash([" ".join(t) for t in texts + copies])
    rows = made.view(np.int64)
    prints = spark.createDataFrame(rows.tolist(), "high long, low long")
    found = {(r.high, r.low): r.n_near for r in fingerprints.count_near(prints, prints, flips=2).collect()}
    distances = np.bitwise_count(made[:, None] ^ made[None]).sum(axis=2)
    assert found == {tuple(a): n for a, n in zip(rows.tolist(), (distances <= fingerprints.RADIUS).sum(axis=1).tolist())}
    assert sum(n == 2 for n in found.values()) >= 0.95 * len(rows)


def test_word_hashes_depend_on_the_word_alone():
    texts = ["", "Ab c", "x ab", "ÀB àb", "..."]
    hashes, sizes = word_hashes(texts)
    assert sizes.tolist() == [len(words(t)) for t in texts] and hashes[0] == hashes[3] == word_hashes(["zz, ab"])[0][1]
    assert len(set(hashes.tolist())) == 5
    assert run_hashes(hashes, sizes, 2)[1].tolist() == [0, 1, 1, 1, 0]
