"""Expressions and small helpers that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that words are made of: digits, letters, and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rows up to which a table of a few short columns is sent whole to every executor.
BROADCAST_ROWS = 500_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of ``text`` in order, A-Z in lower case; none for null."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def without_rows_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``documents`` whose doc_id is not among ``ids`` (one column, distinct), null being an id like any other.

    All columns are kept, whatever they are called.
    """
    taken, name = {c.lower() for c in documents.columns}, "left_out"
    while name in taken:
        name += "_"
    ids = ids.toDF(name).checkpoint()
    return documents.join(broadcast_if_small(ids, ids.count()), F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")


def broadcast_if_small(table: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if its known number of ``rows`` is within ``limit``.

    Beyond the limit the table is returned as it is and the join shuffles both sides.
    """
    return F.broadcast(table) if rows <= limit else table
