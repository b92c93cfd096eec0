"""Benchmark passages with changed words, against a comparison of every place."""

import random

from quarry.llm import decontaminate


def near_words(text, window, start, slack):
    return sum(any(word == w for w in text[max(0, start + i - slack) : max(0, start + i + slack + 1)]) for i, word in enumerate(window))


def closest(texts, items, length, at_least, slack):
    """For each text and item the start with the most near words, by trying all of them."""
    found = {}
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            runs = [item[i : i + length] for i in range(max(1, len(item) - length + 1))] if item else []
            places = [
                (near_words(text, run, start, slack), -start) for run in runs for start in range(-length - slack, len(text) + slack)
            ]
            enough = min(at_least, len(item))
            best = max((p for p in places if p[0] >= enough), default=None)
            if best:
                found[doc_id, item_id] = (-best[1], best[0])
    return found


def test_near_passages_equal_a_comparison_of_every_place(spark):
    rng = random.Random(5)
    common = [f"w{i}" for i in range(12)]
    items = {i: [rng.choice([*common, f"rare{rng.randrange(40)}"]) for _ in range(n)] for i, n in enumerate([14, 10, 11, 4, 0])}
    texts = {}
    for doc_id in range(40):
        passage = list(items[doc_id % 4])
        for _ in range(doc_id % 4):
            at = rng.randrange(len(passage))
            passage[at : at + 1] = rng.choice([[], ["other"], [passage[at], "added"]])
            passage = passage or ["other"]
        around = [rng.choice(common) for _ in range(rng.randrange(30))]
        texts[doc_id] = [*around[:9], *passage, *around[9:]]
    table = lambda rows, name: spark.createDataFrame([*((k, " ".join(v)) for k, v in rows.items()), (99, None)], f"{name} long, text string")
    found = decontaminate.near_passages(table(texts, "doc_id"), table(items, "item_id"), 10, 8, 2).collect()
    assert {(r.doc_id, r.item_id): (r.start, r.n_near) for r in found} == closest(texts, items, 10, 8, 2)
    assert len(found) > 20
