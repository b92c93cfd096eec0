"""Mining hard negatives: rows of another label that look almost as near to an anchor as its own kind.

The score of a row is its inner product with the anchor. Every row gets one more component, so that
all rows have the same norm and a large inner product is the same as a small angle. The rows are
dealt to cells of bounded size, and each cell is ordered as a cover tree: a node's children are
centres that lie apart from each other and cover its rows within a radius. The angle from an anchor
to a centre and the radius bound the scores of all rows below a node. A search visits the
most promising node first, skips nodes whose bounds lie outside what is still wanted, and computes
exact scores at the leaves.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

N_POSITIVES = 5
N_NEGATIVES = 10
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT = 30
MOST_PERCENT = 90
# Rows of a cell, and anchors that search it in one task.
CELL_ROWS = 8192
TASK_ANCHORS = 16384
# Rows of a leaf, children of a node, and anchors searched at a time.
LEAF_ROWS = 64
MAX_CHILDREN = 16
ANCHORS_AT_ONCE = 1024

NODES = "cell long, node int, parent int, centre binary, radius double, ids binary, labels binary, vectors binary"
LOWEST, HIGHEST = -(2**62), 2**62


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Rows (vec_id, label, vector) whose components are multiplied by ``scale`` and rounded down to whole numbers.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out. Of
    rows that share an id one stays, that with the smallest label and vector.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(F.forall("embedding", finite))
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", vector.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The angle between each row of ``a`` and each row of ``b``, all of length 1."""
    return np.arccos(np.clip(a @ b.T, -1, 1))


def cover_tree(points: np.ndarray) -> list[tuple[int, int, float, np.ndarray]]:
    """Nodes over ``points`` of length 1: parent, centre, radius as an angle, and the rows of a leaf.

    A parent stands before its children. A node's centre is also its first child's. The next centre is
    always the row farthest from those before, until they cover the node within half its radius or
    are ``MAX_CHILDREN``, so centres lie at least as far apart as the radius they cover.
    """
    nodes: list[tuple[int, int, float, np.ndarray]] = []
    waiting = [(-1, 0, np.arange(len(points)))]
    while waiting:
        parent, centre, rows = waiting.pop()
        nearest = angles(points[rows], points[[centre]])[:, 0]
        radius = nearest.max()
        is_leaf = len(rows) <= LEAF_ROWS or radius == 0
        nodes.append((parent, centre, radius, rows if is_leaf else rows[:0]))
        if is_leaf:
            continue
        centres, owner = [centre], np.zeros(len(rows), np.int64)
        while nearest.max() > radius / 2 and len(centres) < MAX_CHILDREN:
            centres.append(rows[nearest.argmax()])
            distance = angles(points[rows], points[[centres[-1]]])[:, 0]
            owner[distance < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, distance)
        waiting += [(len(nodes) - 1, c, rows[owner == i]) for i, c in enumerate(centres) if (owner == i).any()]
    return nodes


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The cover tree of one cell, as rows of its nodes."""
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64)
    plain = vectors.astype(float)
    squares = np.square(plain).sum(axis=1)
    norm = np.sqrt(squares.max()) or 1.0
    augmented = np.column_stack([plain, np.sqrt(np.maximum(norm**2 - squares, 0))]) / norm
    ids, labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
    return pd.DataFrame(
        [
            (rows["cell"].iloc[0], i, parent, (augmented[centre] * norm).tobytes(), radius, ids[below].tobytes(), labels[below].tobytes(), vectors[below].tobytes())
            for i, (parent, centre, radius, below) in enumerate(cover_tree(augmented))
        ],
        columns=["cell", "node", "parent", "centre", "radius", "ids", "labels", "vectors"],
    )


class _Best:
    """The best ``k`` rows found so far for each of ``n`` questions: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), LOWEST), np.full((n, k), np.iinfo(np.int64).max)

    def add(self, question: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        asked = np.unique(question)
        question = np.concatenate([question, np.repeat(asked, k)])
        scores = np.concatenate([scores, self.scores[asked].ravel()])
        ids = np.concatenate([ids, self.ids[asked].ravel()])
        order = np.lexsort((ids, -scores, question))
        question = question[order]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        order, question, rank = (x[rank < k] for x in (order, question, rank))
        self.scores[question, rank], self.ids[question, rank] = scores[order], ids[order]


def search(nodes: pd.DataFrame, anchors: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The best ``k`` rows of one cell for each question of each anchor.

    ``anchors`` hold vec_id, label, vector and a list of questions: a number and the least and most
    score wanted. The rows found have the anchor's label, the anchor itself apart, or another one.
    """
    nodes = nodes.sort_values("node")
    vectors = np.stack(anchors["vector"].to_numpy()).astype(np.int64)
    width = anchors["questions"].str.len().max()
    # Where an anchor has fewer questions, the rest ask for an empty range.
    none = {"number": 0, "least": HIGHEST, "most": LOWEST}
    questions = [[*q, *[none] * (width - len(q))] for q in anchors["questions"]]
    number, least, most = (np.array([[q[x] for q in row] for row in questions], np.int64) for x in none)
    ids, labels = anchors["vec_id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)
    centres = np.stack([np.frombuffer(c) for c in nodes["centre"]])
    norm = np.linalg.norm(centres[0]) or 1.0
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    turn = angles(np.column_stack([vectors / np.maximum(lengths, 1)[:, None], np.zeros(len(anchors))]), centres / norm)
    # Bounds of the scores below each node; the slack exceeds what rounding can do to an angle.
    reach, slack = (lengths * norm)[:, None], 1e-6 * (lengths * norm)[:, None] + 1
    radius = nodes["radius"].to_numpy()
    upper = reach * np.cos(np.maximum(turn - radius, 0)) + slack
    lower = reach * np.cos(np.minimum(turn + radius, np.pi)) - slack
    below = [[] for _ in range(len(nodes))]
    for node, parent in enumerate(nodes["parent"]):
        if parent >= 0:
            below[parent].append(node)
    leaves = [[np.frombuffer(x, np.int64) for x in row] for row in nodes[["ids", "labels", "vectors"]].to_numpy()]

    best = _Best(len(anchors) * width, k)
    # Whole numbers up to 2^53 are exact as doubles, which multiply faster.
    largest = max((np.abs(v).max(initial=0) for _, _, v in leaves), default=0)
    exact = np.float64 if float(largest) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2**53 else np.int64
    asked = vectors.astype(exact)
    waiting = [(0.0, 0)]
    while waiting:
        _, node = heapq.heappop(waiting)
        wanted = np.maximum(least, best.scores[:, -1].reshape(least.shape))
        searching = np.flatnonzero(((upper[:, [node]] >= wanted) & (lower[:, [node]] <= most)).any(axis=1))
        if not len(searching):
            continue
        for child in below[node]:
            heapq.heappush(waiting, (-upper[searching, child].max(), child))
        row_ids, row_labels, row_vectors = leaves[node]
        if not len(row_ids):
            continue
        scores = asked[searching] @ row_vectors.reshape(len(row_ids), -1).T.astype(exact)
        alike = labels[searching, None] == row_labels
        allowed = alike & (ids[searching, None] != row_ids) if same_label else ~alike
        for i in range(width):
            a, b = np.nonzero(allowed & (scores >= wanted[searching, i, None]) & (scores <= most[searching, i, None]))
            if len(a):
                best.add(searching[a] * width + i, scores[a, b].astype(np.int64), row_ids[b])
    question, rank = np.nonzero(best.scores > LOWEST)
    return pd.DataFrame(
        {
            "anchor_id": ids[question // width],
            "number": number.ravel()[question],
            "found_id": best.ids[question, rank],
            "score": best.scores[question, rank],
        }
    )


def _best_rows(trees: DataFrame, n_cells: int, anchors: DataFrame, n_anchors: int, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of all cells for each question of each anchor: anchor_id, number, found_id, score, rank."""
    # Every anchor meets every cell. Very many anchors are dealt to several tasks a cell.
    n_parts = n_anchors // TASK_ANCHORS + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("long")
    asked = anchors.select("vec_id", "label", "vector", "questions", part.alias("part"), numbers(n_cells).alias("cell"))
    cells = trees.select("*", numbers(n_parts).alias("part"))

    def search_cell(nodes: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        begins = range(0, len(anchors), ANCHORS_AT_ONCE) if len(nodes) else ()
        found = [search(nodes, anchors.iloc[i : i + ANCHORS_AT_ONCE], k, same_label) for i in begins]
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "number", "found_id", "score"], dtype="int64")

    found = cells.groupBy("cell", "part").cogroup(asked.groupBy("cell", "part")).applyInPandas(
        search_cell, "anchor_id long, number long, found_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _question(number: Column, least: Column, most: Column) -> Column:
    return F.struct(number.cast("long").alias("number"), least.cast("long").alias("least"), most.cast("long").alias("most"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = N_POSITIVES, n_negatives: int = N_NEGATIVES) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label within a range of scores.

    ``vectors`` holds distinct vec_id, label and whole-numbered vector, none of them null;
    ``is_anchor`` chooses the anchors. Positives are the best rows of the anchor's label. Negatives
    score between ``LEAST_PERCENT`` and ``MOST_PERCENT`` of the positive, so a positive below 0 has none.
    Equal scores go by the smaller id. Where vectors differ in length, missing components count as 0.
    Scores must stay below 10^17. Anchors without positives, and positives without negatives, give no rows.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.checkpoint()
    n_rows, size, n_anchors = vectors.agg(F.count("*"), F.max(F.size("vector")), F.count_if(is_anchor)).first()
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(size or 0) - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat("vector", zeros))
    n_cells = n_rows // CELL_ROWS + 1
    cell = F.pmod(F.xxhash64("vec_id"), F.lit(n_cells))
    trees = vectors.withColumn("cell", cell).groupBy("cell").applyInPandas(_build, NODES).checkpoint()

    anchors = vectors.where(is_anchor)
    anywhere = F.array(_question(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    positives = _best_rows(trees, n_cells, anchors.withColumn("questions", anywhere), n_anchors, n_positives, True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()

    score = F.col("positive_score")
    # The whole numbers n for which LEAST_PERCENT * score <= 100 * n <= MOST_PERCENT * score.
    within = _question(score, F.expr(f"({LEAST_PERCENT} * positive_score + 99) DIV 100"), F.expr(f"{MOST_PERCENT} * positive_score DIV 100"))
    asked = positives.where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(within).alias("questions"))
    negatives = _best_rows(trees, n_cells, anchors.join(asked, "vec_id"), n_anchors, n_negatives, False)
    return positives.join(negatives.withColumnRenamed("number", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
