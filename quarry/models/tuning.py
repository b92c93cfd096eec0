"""Choosing model settings on a hold-out part of the training rows.

Each candidate is fitted on a seeded share of the training rows and
scored on the rest; the best is refitted on all training rows.  The split
is keyed (see ``splits``), so the same rows are held out on any cluster,
and the training rows stay cached (once) for the many fits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from quarry.models.regression import score_metric
from quarry.models.splits import keyed_split


@dataclass
class SearchResult:
    settings: list[dict]
    scores: list[float]
    best: int
    model: Model


def fit_converged(estimator: Estimator, rows: DataFrame) -> Model:
    """The fitted model; an error if its solver stopped at the iteration limit."""
    model = estimator.fit(rows)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(f"the model did not converge within {estimator.getMaxIter()} iterations")
    return model


def holdout_search(
    train: DataFrame,
    keys: Sequence[str],
    make: Callable[[dict], Estimator],
    settings: Sequence[dict],
    label: str,
    metric: str,
    fit_share: float,
    seed: int,
    tie_break: Callable[[int], object] | None = None,
    parallelism: int = 4,
) -> SearchResult:
    """Score every setting on the hold-out, pick the best and refit it on all of ``train``.

    ``metric`` is 'rmse' (lower wins) or 'r2' (higher wins); ties go to the
    smallest ``tie_break(i)``, by default the earlier setting.  Up to
    ``parallelism`` candidates are fitted at the same time.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Both parts are filters of the cached training rows, so they are not
        # cached again: one copy of the training data is held, not three.
        fit_part, held_part = keyed_split(train, keys, fit_share, seed)

        def score(s: dict) -> float:
            model = fit_converged(make(s), fit_part)
            return score_metric(model.transform(held_part), label, metric)

        # Candidates are independent Spark jobs; submitting a few at once
        # keeps a large cluster busy while each fit waits on its stages.
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            scores = list(pool.map(score, settings))
        sign = 1.0 if metric == "rmse" else -1.0
        tie = tie_break or (lambda i: i)
        best = min(range(len(settings)), key=lambda i: (sign * scores[i], tie(i)))
        model = fit_converged(make(settings[best]), train)
    finally:
        train.unpersist()
    return SearchResult(list(settings), scores, best, model)
