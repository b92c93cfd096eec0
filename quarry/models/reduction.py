"""Principal components on Spark ML, with a fixed sign for each component."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, features: str, k: int, names: Sequence[str]) -> DataFrame:
    """``df`` with the projections of the **uncentred** vectors on the top ``k`` components.

    Spark fits the components from the sample covariance (summed on the
    executors; only the d x d matrix reaches the driver) and projects each
    row without subtracting the mean.  A component's sign is arbitrary, so
    each is flipped where needed to make its entry of largest magnitude
    positive (ties: the lowest position); the projection flips with it.
    """
    model = PCA(k=k, inputCol=features, outputCol="_pcs").fit(df)
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pc[:, j]
        lead = int(np.argmax(np.abs(col)))
        signs.append(-1.0 if col[lead] < 0 else 1.0)
    arr = vector_to_array(F.col("_pcs"))
    out = model.transform(df)
    return out.select(
        *[c for c in df.columns],
        *[(arr[j] * F.lit(signs[j])).alias(names[j]) for j in range(k)],
    )
