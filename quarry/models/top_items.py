"""The best unrated items of every user under learned factors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.models.recommend import fit_als
from quarry.models.similar import least_of_best

# Users and items scored against each other in one task, and those of them scored at a time.
BLOCK_USERS = 100_000
BLOCK_ITEMS = 500_000
USERS_AT_ONCE = 128
ITEMS_AT_ONCE = 4096


def longest_first(items: np.ndarray) -> np.ndarray:
    """The rows of ``items`` by falling length."""
    return np.argsort(-np.linalg.norm(items, axis=1), kind="stable")


def best_of_block(
    users: np.ndarray, items: np.ndarray, rated: list[np.ndarray], k: int, order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``users``, the ``k`` best rows of ``items`` outside ``rated``: user, item, score.

    Equal scores go by the smaller row of ``items``. A product in single precision tells which items
    can be among the best. Their scores are added factor by factor, so that items with equal factors
    always get equal scores. No score exceeds the product of the two lengths, so the search, which
    takes items in the ``order`` of ``longest_first``, ends where the rest are too short.
    """
    order = longest_first(items) if order is None else order
    position = np.empty(len(items), np.int64)
    position[order] = np.arange(len(items))
    rated_by, rated_at = np.repeat(np.arange(len(users)), [len(r) for r in rated]), position[np.concatenate(rated)]
    by_position = np.argsort(rated_at)
    rated_by, rated_at = rated_by[by_position], rated_at[by_position]
    lengths, single = np.linalg.norm(users, axis=1), users.astype(np.float32)
    least, found = np.full(len(users), -np.inf), []
    # More than single precision can be off, as a share of the two lengths.
    slack = 1e-5 * lengths * np.linalg.norm(items[order[0]])
    space = np.empty(len(users) * min(len(items), ITEMS_AT_ONCE), np.float32)
    for begin in range(0, len(items), ITEMS_AT_ONCE):
        part = order[begin : begin + ITEMS_AT_ONCE]
        if (lengths * np.linalg.norm(items[part[0]]) < least - slack).all():
            break
        scores = np.matmul(single, items[part].astype(np.float32).T, out=space[: len(users) * len(part)].reshape(len(users), -1))
        known = slice(*np.searchsorted(rated_at, [begin, begin + len(part)]))
        scores[rated_by[known], rated_at[known] - begin] = -np.inf
        least = np.maximum(least, least_of_best(scores, k) - slack)
        # Rated items have no finite score.
        enough = np.maximum(least - slack, np.finfo(np.float32).min).astype(np.float32)
        user, item = np.divmod(np.flatnonzero(scores >= enough[:, None]), len(part))
        found.append((user, part[item]))
    user, item = (np.concatenate(f) for f in zip(*found))
    score = np.zeros(len(user))
    for factor in range(users.shape[1]):
        score += users[user, factor] * items[item, factor]
    ranked = np.lexsort((item, -score, user))
    user, item, score = user[ranked], item[ranked], score[ranked]
    first = np.arange(len(user)) - np.searchsorted(user, user) < k
    return user[first], item[first], score[first]


def top_unrated(ratings: DataFrame, user: str, item: str, rating: str, k: int = 10, **als) -> DataFrame:
    """Fit factors on ``ratings`` and give every user their ``k`` best items without a rating: user, rank, item, score.

    ``ratings`` holds one rating per user and item, none of them null; ``als`` are settings of
    ``fit_als``. Users and items are dealt into blocks, each pair of blocks is scored in one task, and
    only the best ``k`` items of a block go on. A user who rated everything has no rows.
    """
    fitted = fit_als(ratings, ratings.limit(0), user, item, rating, **als)
    numbers = fitted.train.select(F.col(user).alias("user"), "_u", F.col(item).alias("item"), "_i").checkpoint()
    factors = lambda table, key: table.select(F.col("id").alias(key), F.col("features").cast("array<double>").alias("factors"))
    users = numbers.select("user", "_u").distinct().join(factors(fitted.model.userFactors, "_u"), "_u").select("user", "factors")
    items = numbers.select("item", "_i").distinct().join(factors(fitted.model.itemFactors, "_i"), "_i").select("item", "factors").checkpoint()

    n_users = numbers.select("user").distinct().count()
    # Enough blocks to keep all cores busy, unless there are few users.
    n_user_blocks = max(n_users // BLOCK_USERS, min(n_users // 1000, 3 * ratings.sparkSession.sparkContext.defaultParallelism)) + 1
    n_item_blocks = items.count() // BLOCK_ITEMS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    # A user's ratings are listed per block of items, so no list outgrows a block.
    rated = numbers.groupBy("user", block("item", n_item_blocks).alias("item_block")).agg(F.collect_list("item").alias("rated"))
    asked = users.withColumn("item_block", every(n_item_blocks)).join(rated, ["user", "item_block"], "left").select(
        "user", "factors", "item_block", F.coalesce("rated", F.array().cast("array<long>")).alias("rated"), block("user", n_user_blocks).alias("user_block")
    )
    offered = items.withColumn("item_block", block("item", n_item_blocks)).withColumn("user_block", every(n_user_blocks))

    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user": [], "item": [], "score": []})]
        items = items.sort_values("item")
        names, vectors = items["item"].to_numpy(), np.array(items["factors"].tolist())
        order = longest_first(vectors) if len(items) else None
        for begin in range(0, len(users) if len(items) else 0, USERS_AT_ONCE):
            part = users.iloc[begin : begin + USERS_AT_ONCE]
            rated = [np.searchsorted(names, r) for r in part["rated"]]
            who, what, scores = best_of_block(np.array(part["factors"].tolist()), vectors, rated, k, order)
            found.append(pd.DataFrame({"user": part["user"].to_numpy()[who], "item": names[what], "score": scores}))
        return pd.concat(found[1:] or found)

    key = ["user_block", "item_block"]
    best = asked.groupBy(key).cogroup(offered.groupBy(key)).applyInPandas(score, "user long, item long, score double")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user", "rank", "item", "score")
