"""Column expressions built only from Spark's built-in functions.

Each function returns a ``Column`` that Spark evaluates inside whole-stage
code generation (or, for the array forms, as a JVM higher-order function);
none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_even(c: Column) -> Column:
    """True for even integers (zero and negative ones included), null for null.

    Tests ``c % 2 == 0``: in Spark the remainder keeps the dividend's sign,
    so an odd negative number gives -1, never 1.
    """
    return c % 2 == 0


def is_prime(c: Column) -> Column:
    """True when ``c`` is a prime: at least 2 with no divisor up to its square root.

    Below 2 nothing is prime; 2 and 3 are; other even numbers are not.  For
    odd n >= 5 the odd candidates 3, 5, ... up to floor(sqrt(n)) + 1 are
    tried with ``exists`` over a ``sequence``; the extra candidate guards
    against the square root rounding down and can only divide a composite.
    """
    n = c.cast("long")
    limit = F.floor(F.sqrt(n.cast("double"))).cast("long") + F.lit(1)
    # Candidates come in blocks, so that a large number never needs one long array.
    width = 1 << 16
    has_odd_divisor = F.exists(
        F.sequence(F.lit(3).cast("long"), limit, F.lit(width).cast("long")),
        lambda start: F.exists(
            F.sequence(start, F.least(start + (width - 2), limit), F.lit(2).cast("long")), lambda d: n % d == 0
        ),
    )
    return (
        F.when(n.isNull(), F.lit(None).cast("boolean"))
        .when(n < 2, F.lit(False))
        .when(n < 4, F.lit(True))
        .when(n % 2 == 0, F.lit(False))
        .when(limit < 3, F.lit(True))
        .otherwise(~has_odd_divisor)
    )


def is_palindrome(c: Column) -> Column:
    """True when a string equals its own reverse, character by character."""
    return c == F.reverse(c)


def recode(c: Column, cases: Sequence[tuple[object, object]], default: object) -> Column:
    """Map values to labels; the first case whose value equals ``c`` wins.

    Matching is exact (case-sensitive, no trimming); anything else,
    null included, gets ``default``.
    """
    expr = None
    for value, label in cases:
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ratio that is null, never an error, on a null or zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def guarded_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both values are present.

    Null when fewer than two such rows exist or either side is constant
    (where ``corr`` would divide by zero); clamped to [-1, 1] against
    rounding in the last bit.
    """
    r = F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))
    # greatest() and least() skip nulls, so an undefined value must not reach them.
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def month_start(c: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")


def wall_clock_hour(ts: Column) -> Column:
    """Hour 0 to 23 of a timestamp without time zone, as stored."""
    return F.hour(ts).cast("int")


def folded_text(c: Column) -> Column:
    """Text with surrounding white space removed and letters in lower case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def percent_of(cond: Column) -> Column:
    """Aggregate: percentage of rows for which ``cond`` is true."""
    return F.lit(100.0) * F.count_if(cond) / F.count(F.lit(1))
