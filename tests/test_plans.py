"""The physical plans keep the shape that lets the jobs scale."""

import contextlib
import inspect
import io

import pytest

from quarry.plans import housing, points, quotes, sales, shop, tumour
from tests.conftest import data_dir
SKIP = {
    "files_ingest", "corrections_merge", "csv_raw_roundtrip", "latest_upsert", "ratings_als",
    "als_error_summary", "survival_classifier", "confusion_matrix", "click_classifier",
    "click_confusion_matrix", "kmeans_segments", "kmeans_centers", "one_hot", "fill_mean",
    "schema_info", "summaries",
}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", list(quotes.VALID_BAR_JOBS.values()) + list(quotes.CURRENT_BAR_JOBS.values()))
def test_deduplication_is_limited_before_the_shuffle(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_vectors_are_built_without_python(spark):
    assert "Python" not in plan_of(points.collection_vectors(spark, data_dir("sf0.001"), "digits"))


def test_filters_and_columns_reach_the_scan(spark):
    d = data_dir("sf0.001")
    plan = plan_of(quotes.filter_equal_high(spark, d))
    assert "EqualTo(high,484.4)" in plan
    plan = plan_of(sales.group_mean(spark, d))
    assert "ReadSchema: struct<company:string,sales:double>" in plan
    plan = plan_of(tumour.standard_scale(spark, d))
    assert "CartesianProduct" not in plan
    for job in (housing.price_residuals, shop.spend_summary):
        assert "BroadcastNestedLoopJoin" not in plan_of(job(spark, d))
