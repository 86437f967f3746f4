"""Group statistics and rankings against DuckDB SQL."""

from __future__ import annotations

import pytest

from marquee.operators import analytics
from tests.conftest import scale_dir
from tests.oracle import assert_same_rows

CASES = [
    (analytics.run_row_count, analytics.ROW_COUNT_SQL),
    (analytics.run_null_audit, analytics.NULL_AUDIT_SQL),
    (analytics.run_distinct_labels, analytics.DISTINCT_LABELS_SQL),
    (analytics.run_dept_stats, analytics.DEPT_STATS_SQL),
    (analytics.run_gender_distribution, analytics.GENDER_DISTRIBUTION_SQL),
    (analytics.run_top3_by_dept, analytics.TOP3_BY_DEPT_SQL),
    (analytics.run_ordered_reports, analytics.ORDERED_REPORTS_SQL),
    (analytics.run_top5_departments, analytics.TOP5_DEPARTMENTS_SQL),
    (analytics.run_report_totals, analytics.REPORT_TOTALS_SQL),
    (analytics.run_weighted_mean, analytics.WEIGHTED_MEAN_SQL),
    (analytics.run_dept_tier_matrix, analytics.DEPT_TIER_MATRIX_SQL),
    (analytics.run_gender_by_department, analytics.GENDER_BY_DEPARTMENT_SQL),
    (analytics.run_dept_popularity_quantiles, analytics.DEPT_POPULARITY_QUANTILES_SQL),
    (analytics.run_global_top_people, analytics.GLOBAL_TOP_PEOPLE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, run, sql, scale):
    root = scale_dir(scale)
    assert_same_rows(run(spark, root), root, sql)


def test_ranking_plans_a_partial_group_limit(spark, sf001):
    plan = analytics.run_top3_by_dept(spark, sf001)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "WindowGroupLimit" in text


def test_empty_input_totals(spark):
    from marquee.operators.cleaning import clean_people
    empty = spark.createDataFrame([], "name string, gender int, known_for_department string, "
                                      "original_name string, popularity double")
    stats = analytics.dept_stats(clean_people(empty))
    assert analytics.report_totals(stats).first().asDict() == {"total_rows": 0,
                                                               "total_popularity_count": 0}
    assert analytics.weighted_mean(stats).first().avg_popularity == 0.0
