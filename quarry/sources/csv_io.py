"""CSV export and import.

Files are written in the common dialect: a field holding the delimiter, a
quote or a line break is quoted, a quote inside it is doubled, and a null
is an empty unquoted field.  Timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# An unquoted empty field reads as null anyway; naming no other text keeps a quoted one as ''.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0001"}

CORRUPT_COLUMN = "_malformed_record"


class MalformedCsvError(ValueError):
    """Some records do not have exactly as many fields as the header."""


def write_csv(df: DataFrame, path: str, header: bool) -> None:
    """Write ``df`` as CSV files under ``path`` (which must not exist yet)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", header).csv(path)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read header-less CSV with no schema: every field a string, columns ``_c0``, ``_c1``, ..."""
    return spark.read.options(**READ_OPTIONS).option("header", False).csv(path)


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV with a header under a declared schema, refusing malformed files.

    The header's names are checked against the schema, and every record
    must have exactly as many fields as the header: records are parsed
    with a column that catches malformed ones, and the read fails if any
    is found.  ``multi_line`` keeps quoted line breaks inside one record;
    it must be on when fields hold newlines, and it makes each file one
    task, so it is off by default.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    df = (
        spark.read.options(**READ_OPTIONS)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .schema(with_corrupt)
        .csv(path)
    )
    bad = df.where(F.col(CORRUPT_COLUMN).isNotNull()).select(*schema.fieldNames(), CORRUPT_COLUMN)
    sample = bad.limit(1).collect()
    if sample:
        raise MalformedCsvError(f"record does not match the header: {sample[0][CORRUPT_COLUMN]!r}")
    return df.drop(CORRUPT_COLUMN)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header, inferring types and checking every record's width.

    Whole numbers become BIGINT, and times stay wall-clock times whatever the session's time zone.
    """
    inferred = (
        spark.read.options(**READ_OPTIONS).option("header", True).option("inferSchema", True)
        .option("multiLine", multi_line).csv(path).schema
    )
    wider = {T.IntegerType(): T.LongType(), T.TimestampType(): T.TimestampNTZType()}
    schema = T.StructType([T.StructField(f.name, wider.get(f.dataType, f.dataType)) for f in inferred.fields])
    return read_csv_typed(spark, path, schema, multi_line)


def _header_names(spark: SparkSession, path: str, multi_line: bool) -> list[str]:
    """Names on the header line of the CSV files under ``path``."""
    first = (
        spark.read.options(**READ_OPTIONS).option("header", False).option("multiLine", multi_line)
        .csv(path).limit(1).collect()
    )
    return list(first[0]) if first else []


def _narrowest_types(df: DataFrame) -> T.StructType:
    """Per string column, the narrowest of int, bigint and double that every value casts to.

    One aggregate over all columns: for each candidate type, count the
    values that cast; a column keeps the first type whose count equals
    its count of present values, else stays a string.
    """
    candidates = [T.IntegerType(), T.LongType(), T.DoubleType()]
    aggs = [F.count(c).alias(f"{c}|n") for c in df.columns]
    for c in df.columns:
        for t in candidates:
            aggs.append(F.count(F.col(c).try_cast(t)).alias(f"{c}|{t.simpleString()}"))
    counts = df.agg(*aggs).first().asDict()
    fields = []
    for c in df.columns:
        chosen = next(
            (t for t in candidates if counts[f"{c}|{t.simpleString()}"] == counts[f"{c}|n"]), T.StringType()
        )
        fields.append(T.StructField(c, chosen))
    return T.StructType(fields)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
    leading_index: str | None = None,
) -> DataFrame:
    """Read CSV with a header, typed by ``schema`` or by inference, checking every record's width.

    Some exports carry an unnamed row number before the named fields, so
    each record has one field more than the header.  Read plainly, Spark
    would shift every name onto the wrong column and drop the last field;
    with ``leading_index`` set to a column name, that first field is read
    under this name and the header's names follow.  Inference costs one
    extra pass; pass a schema to skip it.
    """
    if leading_index is None:
        if schema is None:
            schema = (
                spark.read.options(**READ_OPTIONS).option("header", True).option("inferSchema", True)
                .option("multiLine", multi_line).csv(path).schema
            )
        return read_csv_typed(spark, path, schema, multi_line)
    names = [leading_index] + _header_names(spark, path, multi_line)
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (
        spark.read.options(**READ_OPTIONS).option("header", True).option("enforceSchema", True)
        .option("multiLine", multi_line).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .schema(T.StructType(list(as_text.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())]))
        .csv(path)
    )
    bad = raw.where(F.col(CORRUPT_COLUMN).isNotNull()).select(*names, CORRUPT_COLUMN).limit(1).collect()
    if bad:
        raise MalformedCsvError(f"record does not match the header: {bad[0][CORRUPT_COLUMN]!r}")
    text = raw.select(*names)
    target = schema if schema is not None else _narrowest_types(text)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
