"""Similar movies and top recommendations against brute force."""

import random

import numpy as np
import pytest

from quarry.models import top_items
from tests.conftest import data_dir


def test_best_of_many_items_without_scoring_short_ones(monkeypatch):
    random = np.random.default_rng(5)
    users, items = random.normal(size=(20, 10)), random.normal(size=(30_000, 10)) * random.pareto(2, (30_000, 1)).round(1)
    rated = [random.choice(30_000, n, replace=False) for n in range(0, 2000, 100)]
    scores = sum(users[:, f, None] * items[:, f] for f in range(10))
    scores[np.repeat(np.arange(20), [len(r) for r in rated]), np.concatenate(rated)] = -np.inf
    expected = [(u, i, scores[u, i]) for u in range(20) for i in np.lexsort((np.arange(30_000), -scores[u]))[:10]]
    # Single-precision bounds come from the parts that are scored.
    parts, bound = [], top_items.least_of_best
    monkeypatch.setattr(top_items, "least_of_best", lambda s, k: parts.append(s.shape[1]) or bound(s, k))
    assert list(zip(*top_items.best_of_block(users, items, rated, 10))) == expected
    assert sum(parts) < len(items)


def test_best_of_block_breaks_ties_by_item():
    users, items = np.array([[1.0, 0], [0, 1], [0, 0]]), np.array([[1.0, 5], [2, 5], [2, 5], [0, 1]])
    rated = [np.array([1]), np.array([], int), np.array([0, 1, 2, 3])]
    user, item, score = top_items.best_of_block(users, items, rated, 2)
    assert list(zip(user, item, score)) == [(0, 2, 2.0), (0, 0, 1.0), (1, 0, 5.0), (1, 1, 5.0)]
