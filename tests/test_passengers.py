import numpy as np
import pytest

from quarry.plans import passengers
from tests.conftest import data_dir
from tests.mle import indicators, logistic_mle, sigmoid
from tests.oracle import assert_same_rows, duckdb_rows

ORACLE_CASES = [
    (passengers.category_index, passengers.CATEGORY_INDEX_SQL),
    (passengers.survival_by_group, passengers.SURVIVAL_BY_GROUP_SQL),
    (passengers.port_recode, passengers.PORT_RECODE_SQL),
    (passengers.name_prefix, passengers.NAME_PREFIX_SQL),
    (passengers.greeting, passengers.GREETING_SQL),
    (passengers.ticket_palindrome, passengers.TICKET_PALINDROME_SQL),
    (passengers.family_lucky_sum, passengers.FAMILY_LUCKY_SUM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_hot_agrees_with_index(spark, scale):
    d = data_dir(scale)
    index = {(r.column_name, r.category): r.category_index for r in passengers.category_index(spark, d).collect()}
    k = {c: sum(1 for (col, _) in index if col == c) for c in ("sex", "embarked")}
    _, rows = duckdb_rows(
        "SELECT passenger_id, sex, embarked FROM passengers WHERE sex IS NOT NULL AND embarked IS NOT NULL", d
    )
    raw = {r[0]: r for r in rows}
    out = passengers.one_hot(spark, d).collect()
    assert len(out) == len(raw)
    for r in out:
        _, sex, port = raw[r.passenger_id]
        assert r.sex_index == index[("sex", sex)]
        assert r.embarked_index == index[("embarked", port)]
        assert len(r.sex_vec) == k["sex"] - 1 and len(r.embarked_vec) == k["embarked"] - 1
        for vec, i in ((r.sex_vec, r.sex_index), (r.embarked_vec, r.embarked_index)):
            assert vec == [1.0 if j == i else 0.0 for j in range(len(vec))]


def _design(rows, sex_levels, port_levels):
    num = np.array([[r[2], r[4], r[5], r[6], r[7]] for r in rows], dtype=float)
    sex = indicators([r[3] for r in rows], sex_levels)
    port = indicators([r[8] for r in rows], port_levels)
    return np.column_stack([np.ones(len(rows)), num, sex, port])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_classifier_is_the_likelihood_maximum(spark, scale):
    d = data_dir(scale)
    preds = {r.passenger_id: r for r in passengers.survival_classifier(spark, d).collect()}
    _, rows = duckdb_rows(
        """SELECT passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked FROM passengers
           WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
             AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND embarked IS NOT NULL""",
        d,
    )
    train = [r for r in rows if r[0] not in preds]
    test = [r for r in rows if r[0] in preds]
    assert 0.27 < len(test) / len(rows) < 0.33
    sex_levels = sorted({r[3] for r in train})
    port_levels = sorted({r[8] for r in train})
    w = logistic_mle(_design(train, sex_levels, port_levels), np.array([r[1] for r in train], float))
    p = sigmoid(_design(test, sex_levels, port_levels) @ w)
    got = np.array([preds[r[0]].probability for r in test])
    assert np.max(np.abs(got - p)) < 1e-4
    y = np.array([r[1] for r in test])
    acc = np.mean((got > 0.5) == (y == 1))
    majority = max(np.mean([r[1] for r in train]), 1 - np.mean([r[1] for r in train]))
    assert acc > (np.mean(y == 1) if majority == np.mean([r[1] for r in train]) else np.mean(y == 0))


def test_confusion_matrix_has_four_cells(spark):
    d = data_dir("sf0.01")
    cm = passengers.confusion_matrix(spark, d).collect()
    preds = passengers.survival_classifier(spark, d).collect()
    assert sorted((r.label, r.prediction) for r in cm) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert sum(r.n for r in cm) == len(preds)
    assert sum(r.n for r in cm if r.label == 1) == sum(1 for r in preds if r.survived == 1)
    for r in cm:
        assert r.n == sum(1 for p in preds if p.survived == r.label and p.prediction == r.prediction)


def test_unseen_categories_fail_or_are_left_out(spark):
    from quarry.models.classification import logistic_pipeline, scored

    # made-up rows: port 'Z' appears only in the scored part
    train = spark.createDataFrame(
        [(i, i % 2, float(i % 5), "S" if i % 3 else "C") for i in range(40)], "id long, y int, x double, port string"
    )
    test = spark.createDataFrame([(100, 1, 2.0, "S"), (101, 0, 1.0, "Z")], "id long, y int, x double, port string")
    skip = logistic_pipeline("y", ["x"], ["port"], handle_invalid="skip").fit(train)
    assert [r.id for r in scored(skip, test, ["id"]).collect()] == [100]
    strict = logistic_pipeline("y", ["x"], ["port"]).fit(train)
    with pytest.raises(Exception):
        scored(strict, test, ["id"]).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_hot_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(passengers.one_hot(spark, d), passengers.ONE_HOT_SQL, d)
