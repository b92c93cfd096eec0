"""Quality rules, spelling variants and hard negatives against brute force. All rows are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives, quality, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_places(words, length):
    """The places of ``words`` within windows of ``length`` words that stand there twice or more."""
    windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    return {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + length)}


def test_quality(spark):
    random.seed(3)
    syllables = ["aa", "b", "Ca", "d\x85d", "é#", "$", "x y"]
    texts = [None, "", " \n\t", "one", "a b " * 30, "say it again\n" * 4 + "\n \n", "no space" * 9]
    texts += [random.choice(" \n\t").join(random.choices(syllables[: random.randint(1, 7)], k=random.randint(1, 70))) for _ in range(60)]
    # Forty different words, a passage of 51 words twice, and the same with 50.
    many = [f"w{i}" for i in range(600)]
    texts += [" ".join(many[:40]), " ".join(many + many[:51]), " ".join(many + many[:50])]
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit("mine"), "n_words": F.lit(1)})
    found = {r.doc_id: r for r in quality.judge(made.repartition(3)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in rows:
        r, words = found[doc_id], WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        repeated = len(repeated_places(words, 8))
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert (r.n_symbols, r.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text or "")), repeated)
        longest = max((n for n in range(5, len(words)) if repeated_places(words, n)), default=0) if len(words) < 80 else r.longest_repeat
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        covered = len(repeated_places(words, 5))
        assert (r.longest_repeat, r.base_failed) == (longest, failed)
        assert r.kept == (not failed and 100 * covered <= 30 * len(words) and longest <= 50)
    assert [found[len(texts) - i].kept for i in (3, 2, 1)] == [True, False, True]
    assert quality.judge(made.limit(0)).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("task_words", [spelling.TASK_WORDS, 5])
def test_spelling_variants(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    monkeypatch.setattr(spelling, "TASK_LETTERS", 100 * task_words)
    random.seed(5)
    made = {"".join(random.choices("abÉ", k=random.randint(1, 7))): 10 ** random.randint(0, 4) + random.randint(0, 2) for _ in range(300)}
    made |= {"x" * 400: 2, "x" * 401: 20, "x" * 200 + "y" + "x" * 200: 200}
    expected = {}
    for word, n in made.items():
        close = [w for w in made if near(word, w)]
        form = min(close, key=lambda w: (-made[w], w), default=None)
        form = form if form and made[form] >= 10 * n else None
        expected[word] = (form, n, len(close), made.get(form))
    found = spelling.spelling_variants(spark.createDataFrame(list(made.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == expected
    for r in found:
        root = r.word
        while expected[root][0]:
            root = expected[root][0]
        assert r.root == root


def test_vocabulary(spark):
    texts = [(1, "Spelling, spelling-SPELLING été Étés"), (None, "étésété2étésété x"), (3, None), (4, ""), (5, "Spellin")]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {tuple(r) for r in spelling.vocabulary(runs).collect()} == {("spelling", 3), ("étésété", 2)}
    assert spelling.vocabulary(runs, 4, 1).count() == 4
    assert spelling.spelling_variants(spelling.vocabulary(runs).limit(0)).count() == 0


def brute_negatives(rows, anchors):
    """All (anchor, positive, rank, negative, scores), from the full table of scores."""
    ids, labels, vectors = [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows]
    found = []
    for a in anchors:
        at = ids.index(a)
        score = [sum(x * y for x, y in zip(v, vectors[at])) for v in vectors]
        order = sorted(range(len(rows)), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:5]:
            within = [i for i in order if labels[i] != labels[at] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(within[:10])]
    return sorted(found)


@pytest.mark.parametrize("cell_rows", [hard_negatives.CELL_ROWS, 40])
@pytest.mark.parametrize("largest", [9, 2**27])
def test_hard_negatives(spark, monkeypatch, cell_rows, largest):
    for name, value in {"CELL_ROWS": cell_rows, "LEAF_ROWS": 4, "TASK_ANCHORS": 7, "ANCHORS_AT_ONCE": 3}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    numbers = np.random.default_rng(6)
    centres = numbers.integers(-largest, largest, (6, 5))
    # Groups of near and of equal vectors, a zero vector, a shorter one, and a label with one row only.
    vectors = [(centres[i % 6] + (numbers.integers(-2, 3, 5) if i % 3 else 0)).tolist() for i in range(150)]
    rows = [(int(i), int(i) % 4, v) for i, v in enumerate(vectors)] + [(500, 1, [0] * 5), (501, 2, vectors[0][:3]), (502, 9, vectors[1])]
    made = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(5)
    found = hard_negatives.hard_negatives(made, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, [r[0] for r in rows if r[0] % 10 == 0])
    assert hard_negatives.hard_negatives(made.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_only_whole_vectors_are_used(spark):
    rows = [
        (1, 3, [0.5, -0.001]), (1, 2, [0.5, 0.0]), (2, None, [1.0]), (3, 1, None), (4, 1, [None, 1.0]), (5, 1, [float("nan")]),
        (6, 1, [float("-inf")]), (None, 1, [1.0]), (7, 1, []), (8, 1, [-0.5]),
    ]
    made = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = {tuple(map(str, r)) for r in hard_negatives.scaled_vectors(made).collect()}
    assert found == {("1", "2", "[128, 0]"), ("7", "1", "[]"), ("8", "1", "[-128]")}
