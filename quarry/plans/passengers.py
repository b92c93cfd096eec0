"""Jobs over voyage passengers (table ``passengers``).

Besides grouped counts and text checks, this holds the survival
classifier: a seeded 70/30 split, category encoders fitted on the
training part only, and an unpenalised logistic model scored on the
held-out part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import is_palindrome, recode
from quarry.models.classification import confusion_counts, fit_persisted, logistic_pipeline, scored
from quarry.models.splits import keyed_split
from quarry.operators.sequences import weighted_sum
from quarry.sources.tables import read_table

CATEGORY_COLUMNS = ["sex", "embarked"]
SURVIVAL_FEATURES = ["pclass", "sex_vec", "age", "sibsp", "parch", "fare", "embarked_vec"]
SURVIVAL_NEEDED = ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
SPLIT_SEED = 42

# Port labels for the embarkation codes, in the order they are tried.
PORT_LABELS = [("S", "Southport"), ("C", "Cove"), ("Q", "Quay")]


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


# ---------------------------------------------------------------- categories


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column (sex, embarked) and non-null category: its row count and its index.

    Indices run from 0 by count descending, ties by text in code-point
    order, the order Spark's ``StringIndexer`` uses.  The count is a
    partial aggregate; only the small (column, category) table is ranked.
    """
    p = load_passengers(spark, data_dir)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in CATEGORY_COLUMNS])
    )
    counts = (
        p.select(pairs.alias("p"))
        .select("p.column_name", "p.category")
        .where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    rank = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("category"))
    return counts.select(
        "column_name",
        "category",
        (F.row_number().over(rank) - 1).cast("int").alias("category_index"),
        "n_rows",
    )


CATEGORY_INDEX_SQL = """
WITH counts AS (
  SELECT 'sex' AS column_name, sex AS category, count(*) AS n_rows FROM passengers WHERE sex IS NOT NULL GROUP BY sex
  UNION ALL
  SELECT 'embarked', embarked, count(*) FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked
)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1 AS INTEGER) AS category_index,
       n_rows
FROM counts
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index numbers and drop-last indicator lists of sex and port, indexed on the whole table."""
    p = load_passengers(spark, data_dir)
    idx_cols = [f"{c}_index" for c in CATEGORY_COLUMNS]
    vec_cols = [f"{c}_onehot" for c in CATEGORY_COLUMNS]
    encoders = Pipeline(
        stages=[
            StringIndexer(
                inputCols=CATEGORY_COLUMNS, outputCols=idx_cols,
                stringOrderType="frequencyDesc",
            ),
            OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True),
        ]
    )
    model = encoders.fit(p)
    complete = p.where(F.col("sex").isNotNull() & F.col("embarked").isNotNull())
    out = model.transform(complete)
    return out.select(
        "passenger_id",
        F.col("sex_index").cast("int").alias("sex_index"),
        F.col("embarked_index").cast("int").alias("embarked_index"),
        vector_to_array("sex_onehot").alias("sex_vec"),
        vector_to_array("embarked_onehot").alias("embarked_vec"),
    )


ONE_HOT_SQL = """
WITH counts AS (
  SELECT 'sex' AS column_name, sex AS category, count(*) AS n_rows FROM passengers WHERE sex IS NOT NULL GROUP BY sex
  UNION ALL
  SELECT 'embarked', embarked, count(*) FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked
), idx AS (
  SELECT column_name, category, count(*) OVER (PARTITION BY column_name) AS k,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1 AS INTEGER) AS i
  FROM counts
)
SELECT p.passenger_id, s.i AS sex_index, e.i AS embarked_index,
       CAST(list_transform(range(s.k - 1), lambda j: CASE WHEN j = s.i THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS sex_vec,
       CAST(list_transform(range(e.k - 1), lambda j: CASE WHEN j = e.i THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS embarked_vec
FROM passengers p
JOIN idx s ON s.column_name = 'sex' AND s.category = p.sex
JOIN idx e ON e.column_name = 'embarked' AND e.category = p.embarked
"""


# ---------------------------------------------------------------- survival


def survival_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per class and sex."""
    p = load_passengers(spark, data_dir)
    return (
        p.groupBy("pclass", "sex")
        .agg(
            F.count(F.lit(1)).alias("n_passengers"),
            F.count_if(F.col("survived") == 1).alias("n_survived"),
        )
        .withColumn("survival_rate", F.col("n_survived") / F.col("n_passengers"))
    )


SURVIVAL_BY_GROUP_SQL = """
SELECT pclass, sex, count(*) AS n_passengers, CAST(count_if(survived = 1) AS BIGINT) AS n_survived,
       count_if(survived = 1) / count(*) AS survival_rate
FROM passengers GROUP BY pclass, sex
"""


def survival_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Complete passenger rows, split 70/30 by a seeded hash of passenger_id."""
    p = load_passengers(spark, data_dir)
    complete = p.na.drop(subset=SURVIVAL_NEEDED)
    return keyed_split(complete, ["passenger_id"], 0.7, SPLIT_SEED)


def survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out passengers with their survival probability and 0/1 prediction."""
    train, test = survival_split(spark, data_dir)
    pipeline = logistic_pipeline(
        "survived",
        numeric=["pclass", "age", "sibsp", "parch", "fare"],
        categorical=CATEGORY_COLUMNS,
        order=SURVIVAL_FEATURES,
        handle_invalid="skip",
    )
    model = fit_persisted(pipeline, train)
    return scored(model, test, ["passenger_id", "survived"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted survival on the held-out passengers, all four cells."""
    preds = survival_classifier(spark, data_dir)
    return confusion_counts(preds, "survived", "prediction")


# ---------------------------------------------------------------- text and numbers


def port_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's port label; unknown codes, nulls included, get 'unknown'."""
    p = load_passengers(spark, data_dir)
    return p.select("passenger_id", "embarked", recode(F.col("embarked"), PORT_LABELS, "unknown").alias("port_label"))


PORT_RECODE_SQL = """
SELECT passenger_id, embarked,
       CASE WHEN embarked = 'S' THEN 'Southport' WHEN embarked = 'C' THEN 'Cove'
            WHEN embarked = 'Q' THEN 'Quay' ELSE 'unknown' END AS port_label
FROM passengers
"""


def name_prefix(spark: SparkSession, data_dir: str, prefix: str = "J") -> DataFrame:
    """Passengers whose name starts with ``prefix`` (case-sensitive, untrimmed)."""
    p = load_passengers(spark, data_dir)
    return p.where(F.col("name").startswith(prefix)).select("passenger_id", "name")


NAME_PREFIX_SQL = "SELECT passenger_id, name FROM passengers WHERE starts_with(name, 'J')"


def greeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Hello ' followed by the name exactly as stored; null for a null name."""
    p = load_passengers(spark, data_dir)
    text = F.when(F.col("name").isNotNull(), F.format_string("Hello %s", F.col("name")))
    return p.select("passenger_id", text.alias("greeting"))


GREETING_SQL = "SELECT passenger_id, 'Hello ' || name AS greeting FROM passengers"


def ticket_palindrome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ticket reads the same backwards."""
    p = load_passengers(spark, data_dir)
    return p.select("passenger_id", "ticket", is_palindrome(F.col("ticket")).alias("is_palindrome"))


TICKET_PALINDROME_SQL = "SELECT passenger_id, ticket, ticket = reverse(ticket) AS is_palindrome FROM passengers"


def family_lucky_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per port, the sum of family sizes in which a family of seven counts twice."""
    p = load_passengers(spark, data_dir)
    family = (F.col("sibsp") + F.col("parch")).cast("long")
    return p.groupBy("embarked").agg(
        F.count(F.lit(1)).alias("n_passengers"),
        weighted_sum(family, 7, 2).cast("long").alias("lucky_sum"),
    )


FAMILY_LUCKY_SUM_SQL = """
SELECT embarked, count(*) AS n_passengers,
       CAST(sum(CASE WHEN sibsp + parch = 7 THEN 14 ELSE sibsp + parch END) AS BIGINT) AS lucky_sum
FROM passengers GROUP BY embarked
"""
