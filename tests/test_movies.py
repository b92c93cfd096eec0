import math

import pytest

from quarry.operators.indexing import dense_index
from tests.conftest import data_dir


def test_dense_index_is_dense_and_distinct(spark):
    ids = [2**40 + 7 * i for i in range(1000)] + [None, 2**40, 2**40]
    df = spark.createDataFrame([(v,) for v in ids], "id long")
    out = dense_index(df, "id", "n", partitions=7).collect()
    assert len(out) == 1000
    assert sorted(r.n for r in out) == list(range(1000))
    assert len({r.id for r in out}) == 1000
