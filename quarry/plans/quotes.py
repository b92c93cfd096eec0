"""Jobs over daily price bars (table ``daily_quotes``).

The table arrives dirty: exact resends, later corrections for the same
ticker and day, late rows, nulls and a few broken bars.  Most summaries
run over the *valid current bars*: for each (ticker, trade_date) the row
that arrived last, kept only if high, low and close are present,
high >= low and close > 0 (an invalid current bar is dropped, and no
earlier row takes its place).  Filters and row-level jobs run over the
rows as stored.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.  The
summary jobs also take ``bars``, the (valid) current bars already
prepared, and ``summaries`` runs them all from one deduplication pass.  A
``*_SQL`` constant beside a job states the same result in plain SQL over
a view named ``daily_quotes``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import (
    guarded_corr,
    is_even,
    month_start,
    percent_of,
    safe_ratio,
)
from quarry.operators.latest import first_per_key, latest_per_key
from quarry.operators.sequences import any_true, balance_point
from quarry.operators.batches import batches_by_time
from quarry.operators.merge import KeyedTable
from quarry.operators.stats import column_profile, schema_rows
from quarry.session import checkpoint_root, fresh_dir
from quarry.sources.csv_io import read_csv_inferred, read_csv_raw, write_csv
from quarry.sources.tables import QUOTE_SCHEMA, read_table, table_path

BAR_KEY = ["ticker", "trade_date"]
BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "loaded_at"]
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_quotes")


def current_bars(quotes: DataFrame) -> DataFrame:
    """For each (ticker, trade_date) the row with the greatest loaded_at."""
    return latest_per_key(quotes, BAR_KEY, "loaded_at")


def is_valid_bar() -> Column:
    high, low, close = F.col("high"), F.col("low"), F.col("close")
    return high.isNotNull() & low.isNotNull() & close.isNotNull() & (high >= low) & (close > 0)


def valid_current_bars(quotes: DataFrame) -> DataFrame:
    return current_bars(quotes).filter(is_valid_bar())


def _year() -> Column:
    return F.year("trade_date").cast("int").alias("year")


CURRENT_BARS_SQL = """
WITH current_bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) AS rn
    FROM daily_quotes) WHERE rn = 1
), valid_bars AS (
  SELECT * FROM current_bars
  WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND high >= low AND close > 0
)
"""


# ---------------------------------------------------------------- calendar summaries


def yearly_close_mean(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Average close per ticker and calendar year."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker", _year()).agg(F.avg("close").alias("avg_close"))


YEARLY_CLOSE_MEAN_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, avg(close) AS avg_close
FROM valid_bars GROUP BY ticker, year(trade_date)
"""


def yearly_close_min(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Lowest close per ticker and calendar year."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker", _year()).agg(F.min("close").alias("min_close"))


YEARLY_CLOSE_MIN_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, min(close) AS min_close
FROM valid_bars GROUP BY ticker, year(trade_date)
"""


def yearly_high_max(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Highest daily high per ticker and calendar year, ordered by ticker and year."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return (
        bars.groupBy("ticker", _year())
        .agg(F.max("high").alias("max_high"))
        .orderBy("ticker", "year")
    )


YEARLY_HIGH_MAX_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, max(high) AS max_high
FROM valid_bars GROUP BY ticker, year(trade_date) ORDER BY ticker, year
"""


def month_of_year_close_mean(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Average close per ticker and calendar month 1-12, pooled over years, in month order."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return (
        bars.groupBy("ticker", F.month("trade_date").cast("int").alias("month"))
        .agg(F.avg("close").alias("avg_close"))
        .orderBy("ticker", "month")
    )


MONTH_OF_YEAR_CLOSE_MEAN_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(month(trade_date) AS INTEGER) AS month, avg(close) AS avg_close
FROM valid_bars GROUP BY ticker, month(trade_date) ORDER BY ticker, month
"""


def yearly_summary(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """One-pass yearly profile per ticker: days, close mean and extremes, top high, mean volume."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker", _year()).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("close").alias("avg_close"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max("high").alias("max_high"),
        F.avg("volume").alias("avg_volume"),
    )


YEARLY_SUMMARY_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_days,
       avg(close) AS avg_close, min(close) AS min_close, max(close) AS max_close,
       max(high) AS max_high, avg(volume) AS avg_volume
FROM valid_bars GROUP BY ticker, year(trade_date)
"""


# ---------------------------------------------------------------- per-ticker summaries


def close_mean(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Mean close per ticker over its valid current bars."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker").agg(F.avg("close").alias("avg_close"))


CLOSE_MEAN_SQL = CURRENT_BARS_SQL + """
SELECT ticker, avg(close) AS avg_close FROM valid_bars GROUP BY ticker
"""


def volume_min_max(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Smallest and largest volume per ticker, in one aggregate."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker").agg(
        F.min("volume").alias("min_volume"), F.max("volume").alias("max_volume")
    )


VOLUME_MIN_MAX_SQL = CURRENT_BARS_SQL + """
SELECT ticker, min(volume) AS min_volume, max(volume) AS max_volume FROM valid_bars GROUP BY ticker
"""


def close_below_count(
    spark: SparkSession, data_dir: str, level: float = 600.0, bars: DataFrame | None = None
) -> DataFrame:
    """Per ticker, the number of days that closed strictly below ``level``."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker").agg(
        F.count_if(F.col("close") < F.lit(level)).alias("days_below"),
        F.count(F.lit(1)).alias("n_days"),
    )


CLOSE_BELOW_COUNT_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(count_if(close < 600) AS BIGINT) AS days_below, count(*) AS n_days
FROM valid_bars GROUP BY ticker
"""


def high_above_percent(
    spark: SparkSession, data_dir: str, level: float = 500.0, bars: DataFrame | None = None
) -> DataFrame:
    """Per ticker, the percentage of days whose high exceeded ``level``."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker").agg(
        percent_of(F.col("high") > F.lit(level)).alias("pct_high_above")
    )


HIGH_ABOVE_PERCENT_SQL = CURRENT_BARS_SQL + """
SELECT ticker, 100.0 * count_if(high > 500) / count(*) AS pct_high_above
FROM valid_bars GROUP BY ticker
"""


def high_low_corr(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Per ticker, the Pearson correlation of high and low (null when undefined)."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker").agg(
        guarded_corr(F.col("high"), F.col("low")).alias("corr_high_low")
    )


HIGH_LOW_CORR_SQL = CURRENT_BARS_SQL + """
SELECT ticker,
  CASE WHEN regr_sxx(high, low) * regr_syy(high, low) > 0
       THEN least(greatest(regr_sxy(high, low) / sqrt(regr_sxx(high, low) * regr_syy(high, low)), -1.0), 1.0)
  END AS corr_high_low
FROM valid_bars GROUP BY ticker
"""


def high_volume_corr(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Per ticker, the Pearson correlation of high and volume over bars with a volume."""
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    return bars.groupBy("ticker").agg(
        guarded_corr(F.col("high"), F.col("volume").cast("double")).alias("corr_high_volume")
    )


HIGH_VOLUME_CORR_SQL = CURRENT_BARS_SQL + """
SELECT ticker,
  CASE WHEN regr_sxx(high, CAST(volume AS DOUBLE)) * regr_syy(high, CAST(volume AS DOUBLE)) > 0
       THEN least(greatest(regr_sxy(high, CAST(volume AS DOUBLE))
            / sqrt(regr_sxx(high, CAST(volume AS DOUBLE)) * regr_syy(high, CAST(volume AS DOUBLE))), -1.0), 1.0)
  END AS corr_high_volume
FROM valid_bars GROUP BY ticker
"""


def peak_high_day(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Per ticker, the whole bar with the largest high (earliest day among ties).

    A top-1 per ticker: Spark limits each map task to one row per ticker
    before the shuffle, so a ticker with a third of all rows still sends
    only one row per task.
    """
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    top = first_per_key(bars, ["ticker"], [F.col("high").desc(), F.col("trade_date").asc()])
    return top.select(*BAR_COLUMNS)


PEAK_HIGH_DAY_SQL = CURRENT_BARS_SQL + """
SELECT ticker, trade_date, open, high, low, close, volume, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY high DESC, trade_date ASC) AS pick
  FROM valid_bars) WHERE pick = 1
"""


# ---------------------------------------------------------------- current-bar row jobs


def high_volume_ratio(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Per current bar, high divided by volume; null on a null or zero volume."""
    bars = (bars if bars is not None else current_bars(load_quotes(spark, data_dir)))
    return bars.select(
        "ticker", "trade_date", "high", "volume",
        safe_ratio(F.col("high"), F.col("volume")).alias("hv_ratio"),
    )


HIGH_VOLUME_RATIO_SQL = CURRENT_BARS_SQL + """
SELECT ticker, trade_date, high, volume,
       CASE WHEN volume <> 0 THEN high / CAST(volume AS DOUBLE) END AS hv_ratio
FROM current_bars
"""


def volume_even_flag(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Per current bar, whether its volume is even."""
    bars = (bars if bars is not None else current_bars(load_quotes(spark, data_dir)))
    return bars.select("ticker", "trade_date", "volume", is_even(F.col("volume")).alias("is_even"))


VOLUME_EVEN_FLAG_SQL = CURRENT_BARS_SQL + """
SELECT ticker, trade_date, volume, volume % 2 = 0 AS is_even FROM current_bars
"""


def month_any_even_volume(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Per ticker and month, whether any current bar had an even volume."""
    bars = (bars if bars is not None else current_bars(load_quotes(spark, data_dir)))
    return bars.groupBy("ticker", month_start(F.col("trade_date")).alias("month_start")).agg(
        any_true(is_even(F.col("volume"))).alias("any_even")
    )


MONTH_ANY_EVEN_VOLUME_SQL = CURRENT_BARS_SQL + """
SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
       bool_or(volume % 2 = 0) AS any_even
FROM current_bars GROUP BY ticker, date_trunc('month', trade_date)
"""


def month_volume_balance(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> DataFrame:
    """Per ticker and month, whether the volumes split in date order into equal halves."""
    bars = (bars if bars is not None else current_bars(load_quotes(spark, data_dir))).withColumn(
        "month_start", month_start(F.col("trade_date"))
    )
    return balance_point(bars, ["ticker", "month_start"], "trade_date", "volume")


MONTH_VOLUME_BALANCE_SQL = CURRENT_BARS_SQL + """
, runs AS (
  SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
         sum(volume) OVER (PARTITION BY ticker, date_trunc('month', trade_date) ORDER BY trade_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(volume) OVER (PARTITION BY ticker, date_trunc('month', trade_date)) AS total
  FROM current_bars WHERE volume IS NOT NULL
)
SELECT ticker, month_start, count(*) AS n_days, bool_or(2 * running = total) AS balances
FROM runs GROUP BY ticker, month_start
"""


def summaries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every current-bar job from one deduplication pass.

    The current bars are written once to the shared checkpoint folder;
    each summary then costs only its own partial aggregate, instead of
    repeating the shuffle that finds the latest arrival per ticker and day.
    """
    checkpoint_root(spark)
    current = current_bars(load_quotes(spark, data_dir)).checkpoint()
    valid = current.filter(is_valid_bar())
    out = {name: job(spark, data_dir, bars=valid) for name, job in VALID_BAR_JOBS.items()}
    out.update({name: job(spark, data_dir, bars=current) for name, job in CURRENT_BAR_JOBS.items()})
    return out


# ---------------------------------------------------------------- stored-row jobs


def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the price table in order, with their SQL type names."""
    quotes = load_quotes(spark, data_dir)
    return spark.createDataFrame(
        schema_rows(quotes), "position INT, column_name STRING, data_type STRING"
    )


SCHEMA_INFO_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'daily_quotes' ORDER BY ordinal_position
"""


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each price column over all stored rows."""
    return column_profile(load_quotes(spark, data_dir), PRICE_COLUMNS)


PROFILE_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min,
       CAST(max({c}) AS DOUBLE) AS max FROM daily_quotes"""
    for c in PRICE_COLUMNS
)


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's own text profile of the stored rows: count, mean, stddev, min and max as strings.

    The console summary of the price table; one aggregate, five rows of
    text (the date and timestamp columns are left out, as Spark does).
    """
    return load_quotes(spark, data_dir).describe()


def filter_equal_high(spark: SparkSession, data_dir: str, value: float = 484.40) -> DataFrame:
    """Stored rows whose high is exactly ``value`` (no tolerance)."""
    return load_quotes(spark, data_dir).filter(F.col("high") == F.lit(value))


FILTER_EQUAL_HIGH_SQL = "SELECT * FROM daily_quotes WHERE high = 484.40::DOUBLE"


def filter_close_above(spark: SparkSession, data_dir: str, level: float = 480.0) -> DataFrame:
    """Stored rows whose close is strictly above ``level``."""
    return load_quotes(spark, data_dir).filter(F.col("close") > F.lit(level))


FILTER_CLOSE_ABOVE_SQL = "SELECT * FROM daily_quotes WHERE close > 480"


def filter_both_below(spark: SparkSession, data_dir: str, level: float = 480.0) -> DataFrame:
    """Stored rows whose close and high are both below ``level``; count them with ``count()``."""
    q = load_quotes(spark, data_dir)
    return q.filter((F.col("close") < F.lit(level)) & (F.col("high") < F.lit(level)))


FILTER_BOTH_BELOW_SQL = "SELECT * FROM daily_quotes WHERE close < 480 AND high < 480"


def filter_or_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with (close > 480 OR volume < 1,000,000) AND NOT (open IS NULL).

    Under three-valued logic a comparison with null is unknown, and a row
    is kept only when the whole predicate is true.
    """
    c, v, o = F.col("close"), F.col("volume"), F.col("open")
    return load_quotes(spark, data_dir).filter(((c > 480) | (v < 1000000)) & ~o.isNull())


FILTER_OR_NOT_SQL = """
SELECT * FROM daily_quotes WHERE (close > 480 OR volume < 1000000) AND NOT (open IS NULL)
"""


# Filters as a user types them, for the job below.
FILTER_TEXTS = ("Close > 480", "Close <480 AND High < 480", "High = 484.40", "Close < 600")


def filter_sql_text(spark: SparkSession, data_dir: str, conditions: Sequence[str] = FILTER_TEXTS) -> DataFrame:
    """Stored rows that meet conditions given as SQL text, once for each condition they meet.

    All conditions are tested in one scan.  An unknown condition, one that compares with null, is
    not met.
    """
    met = F.array_compact(F.array(*[F.when(F.expr(f"({c})"), F.lit(c)) for c in conditions]))
    return load_quotes(spark, data_dir).select(F.explode(met).alias("filter_text"), "*")


FILTER_SQL_TEXT_SQL = """
SELECT 'Close > 480' AS filter_text, * FROM daily_quotes WHERE close > 480
UNION ALL SELECT 'Close <480 AND High < 480', * FROM daily_quotes WHERE close < 480 AND high < 480
UNION ALL SELECT 'High = 484.40', * FROM daily_quotes WHERE high = 484.40::DOUBLE
UNION ALL SELECT 'Close < 600', * FROM daily_quotes WHERE close < 600
"""


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored rows by ticker, trade_date and loaded_at (a distributed top-n)."""
    return load_quotes(spark, data_dir).orderBy("ticker", "trade_date", "loaded_at").limit(n)


HEAD_ROWS_SQL = "SELECT * FROM daily_quotes ORDER BY ticker, trade_date, loaded_at LIMIT 5"


def high_plus_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored row, high + low as ``hpl`` beside the close."""
    q = load_quotes(spark, data_dir)
    return q.select(
        "ticker", "trade_date", "loaded_at",
        (F.col("high") + F.col("low")).alias("hpl"), "close",
    )


HIGH_PLUS_LOW_SQL = "SELECT ticker, trade_date, loaded_at, high + low AS hpl, close FROM daily_quotes"


# ---------------------------------------------------------------- loading and merging


def broken_reason() -> Column:
    """Why a raw bar is broken, or null when it is sound."""
    high, low, close, open_ = F.col("high"), F.col("low"), F.col("close"), F.col("open")
    non_positive = F.lit(False)
    for c in (open_, high, low, close):
        non_positive = non_positive | F.coalesce(c <= 0, F.lit(False))
    return (
        F.when(high.isNull() | low.isNull() | close.isNull(), F.lit("missing high, low or close"))
        .when(high < low, F.lit("high below low"))
        .when(non_positive, F.lit("zero or negative price"))
    )


def ingest_quote_files(
    spark: SparkSession, source_path: str, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Load raw bars into a clean table of one current, sound bar per ticker and day.

    The source is read with the declared schema.  Broken rows are written
    with their reason to ``quarantine_dir`` and never reach the table;
    among the sound rows the latest arrival per (ticker, trade_date) wins
    and is written, unchanged, to ``table_dir``.  Returns the written table.
    """
    raw = spark.read.schema(QUOTE_SCHEMA).parquet(source_path)
    checked = raw.withColumn("reason", broken_reason())
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_dir)
    sound = checked.where(F.col("reason").isNull()).drop("reason")
    current_bars(sound).select(*BAR_COLUMNS).write.mode("errorifexists").parquet(table_dir)
    return spark.read.schema(QUOTE_SCHEMA).parquet(table_dir)


def files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table from one ingest run of the stored price bars."""
    work = fresh_dir(spark, "quote-ingest")
    return ingest_quote_files(
        spark, table_path(data_dir, "daily_quotes"), f"{work}/bars", f"{work}/quarantine"
    )


FILES_INGEST_SQL = """
WITH sound AS (
  SELECT * FROM daily_quotes
  WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND high >= low
    AND coalesce(open > 0, true) AND high > 0 AND low > 0 AND close > 0
)
SELECT ticker, trade_date, open, high, low, close, volume, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) AS rn FROM sound)
WHERE rn = 1
"""


def merge_quote_batches(
    spark: SparkSession, quotes: DataFrame, table_dir: str, n_batches: int = 4
) -> DataFrame:
    """Upsert ``quotes`` in loaded_at order, batch by batch, into a table keyed by ticker and day."""
    # Buckets follow the trade month, so a batch of recent arrivals (with a
    # few late or corrected days) causes only the months it touches to be rewritten.
    table = KeyedTable(spark, table_dir, BAR_KEY, "loaded_at", bucket_of=month_start(F.col("trade_date")))
    for batch in batches_by_time(quotes, "loaded_at", n_batches):
        table.merge(batch)
    return table.read().select(*BAR_COLUMNS)


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored bars merged in arrival batches: the latest row for each ticker and day."""
    return merge_quote_batches(spark, load_quotes(spark, data_dir), fresh_dir(spark, "quote-merge"))


CORRECTIONS_MERGE_SQL = CURRENT_BARS_SQL + """
SELECT ticker, trade_date, open, high, low, close, volume, loaded_at FROM current_bars
"""


CSV_RAW_ROUNDTRIP_SQL = """
SELECT ticker AS _c0, strftime(trade_date, '%Y-%m-%d') AS _c1,
       CAST(open AS VARCHAR) AS _c2, CAST(high AS VARCHAR) AS _c3, CAST(low AS VARCHAR) AS _c4,
       CAST(close AS VARCHAR) AS _c5, CAST(volume AS VARCHAR) AS _c6,
       strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f') AS _c7
FROM daily_quotes
"""


def risk_report(spark: SparkSession, data_dir: str, bars: DataFrame | None = None) -> DataFrame:
    """Per ticker: total return, volatility, deepest fall from a peak, and sensitivity to the market.

    A bar's return is its close over the previous bar's, minus 1. The market's return on a day is the
    mean over all tickers. One ticker's bars are sorted in one task; there is one for each of its days.
    """
    bars = bars if bars is not None else valid_current_bars(load_quotes(spark, data_dir))
    days = Window.partitionBy("ticker").orderBy("trade_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = bars.select(
        "ticker",
        "trade_date",
        "close",
        (F.col("close") / F.lag("close").over(days) - 1).alias("change"),
        (1 - F.col("close") / F.max("close").over(so_far)).alias("fall"),
    )
    market = moves.groupBy("trade_date").agg(F.avg("change").alias("market"))
    own, others = F.col("change"), F.when(F.col("change").isNotNull(), F.col("market"))
    # Equal market returns have no variance, whatever rounding makes of it.
    varied = F.min(others) < F.max(others)
    return moves.join(market, "trade_date").groupBy("ticker").agg(
        F.count(own).alias("n_returns"),
        (F.max_by("close", "trade_date") / F.min_by("close", "trade_date") - 1).alias("total_return"),
        F.stddev_samp(own).alias("volatility"),
        F.max("fall").alias("max_drawdown"),
        F.when(varied, F.try_divide(F.covar_samp(own, others), F.var_samp(others))).alias("beta"),
    )


RISK_REPORT_SQL = CURRENT_BARS_SQL + """
, moves AS (
  SELECT ticker, trade_date, close, close / lag(close) OVER days - 1 AS change,
         1 - close / max(close) OVER (days ROWS UNBOUNDED PRECEDING) AS fall
  FROM valid_bars WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
), market AS (SELECT trade_date, avg(change) AS market FROM moves GROUP BY trade_date
), paired AS (SELECT ticker, change, market FROM moves JOIN market USING (trade_date) WHERE change IS NOT NULL
), betas AS (
  SELECT ticker, CASE WHEN min(market) < max(market) THEN covar_samp(change, market) / var_samp(market) END AS beta
  FROM paired GROUP BY ticker
)
SELECT m.ticker, count(change) AS n_returns, arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS total_return,
       stddev_samp(change) AS volatility, max(fall) AS max_drawdown, any_value(beta) AS beta
FROM moves m LEFT JOIN betas b ON b.ticker = m.ticker GROUP BY m.ticker
"""


def point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ticker and trading day: the latest price known that evening, and the day's final one.

    A price is known from the day it was loaded or traded, whichever is later. Prices and days are put
    in one sequence by that day, and the best price so far is carried forward; no row meets another by
    a range condition. A ticker's sequence has at most two entries a day.
    """
    quotes = load_quotes(spark, data_dir)
    traded, loaded = F.col("trade_date"), F.col("loaded_at")
    price = F.when(F.col("close") > 0, F.struct(traded.alias("known_date"), loaded.alias("loaded_at"), F.col("close").alias("known_close")))
    days = quotes.groupBy("ticker", traded.alias("day")).agg(F.max(price).alias("final"), F.lit(True).alias("asked"))
    news = quotes.groupBy("ticker", F.greatest(traded, loaded.cast("date")).alias("day")).agg(F.max(price).alias("price"))
    so_far = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.join(news, ["ticker", "day"], "full").withColumn("known", F.max("price").over(so_far))
    return known.where("asked").select(
        "ticker", F.col("day").alias("as_of_date"), "known.known_date", "known.known_close", F.col("final.known_close").alias("final_close")
    )


POINT_IN_TIME_SQL = """
WITH prices AS (SELECT DISTINCT ticker, trade_date, loaded_at, close FROM daily_quotes WHERE close > 0
), days AS (SELECT DISTINCT ticker, trade_date AS as_of_date FROM daily_quotes
), known AS (
  SELECT d.ticker, d.as_of_date, p.trade_date, p.close,
         row_number() OVER (PARTITION BY d.ticker, d.as_of_date ORDER BY p.trade_date DESC, p.loaded_at DESC) AS place
  FROM days d JOIN prices p ON p.ticker = d.ticker AND p.trade_date <= d.as_of_date AND p.loaded_at < d.as_of_date + INTERVAL 1 DAY
), final AS (SELECT ticker, trade_date, arg_max(close, loaded_at) AS close FROM prices GROUP BY ticker, trade_date)
SELECT d.ticker, d.as_of_date, k.trade_date AS known_date, k.close AS known_close, f.close AS final_close
FROM days d
LEFT JOIN known k ON k.ticker = d.ticker AND k.as_of_date = d.as_of_date AND k.place = 1
LEFT JOIN final f ON f.ticker = d.ticker AND f.trade_date = d.as_of_date
"""


def csv_raw_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars exported as header-less CSV and read back untyped (strings ``_c0``..``_c7``)."""
    path = f"{fresh_dir(spark, 'quote-csv')}/bars"
    write_csv(load_quotes(spark, data_dir), path, header=False)
    return read_csv_raw(spark, path)


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars exported as CSV with a header and read back with inferred types."""
    path = f"{fresh_dir(spark, 'quote-csv')}/bars"
    write_csv(load_quotes(spark, data_dir), path, header=True)
    bars = read_csv_inferred(spark, path)
    # A column without any value has no type to infer and comes back as text.
    return bars.select(*[F.col(f.name).cast(f.dataType) for f in QUOTE_SCHEMA.fields])


CSV_INFERRED_LOAD_SQL = "SELECT * FROM daily_quotes"


# Jobs over the valid current bars, and over all current bars, by name.
VALID_BAR_JOBS = {
    "yearly_close_mean": yearly_close_mean,
    "yearly_close_min": yearly_close_min,
    "yearly_high_max": yearly_high_max,
    "month_of_year_close_mean": month_of_year_close_mean,
    "yearly_summary": yearly_summary,
    "close_mean": close_mean,
    "volume_min_max": volume_min_max,
    "close_below_count": close_below_count,
    "high_above_percent": high_above_percent,
    "high_low_corr": high_low_corr,
    "high_volume_corr": high_volume_corr,
    "peak_high_day": peak_high_day,
    "risk_report": risk_report,
}
CURRENT_BAR_JOBS = {
    "high_volume_ratio": high_volume_ratio,
    "volume_even_flag": volume_even_flag,
    "month_any_even_volume": month_any_even_volume,
    "month_volume_balance": month_volume_balance,
}
