"""The outlier analyses against their DuckDB statements, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from runlens.plans import outliers as q
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = [
    ("profile_quartiles", q.profile_quartiles, q.PROFILE_QUARTILES_SQL, False),
    ("profile_median", q.profile_median, q.PROFILE_MEDIAN_SQL, False),
    ("zscore_outliers", q.zscore_outliers, q.ZSCORE_OUTLIERS_SQL, True),
    ("iqr_bounds", q.iqr_bounds, q.IQR_BOUNDS_SQL, False),
    ("iqr_outliers", q.iqr_outliers, q.IQR_OUTLIERS_SQL, True),
    ("percentile_bounds", q.percentile_bounds, q.PERCENTILE_BOUNDS_SQL, False),
    ("percentile_outliers", q.percentile_outliers, q.PERCENTILE_OUTLIERS_SQL, True),
    ("rule_flags", q.rule_flags, q.RULE_FLAGS_SQL, False),
    ("outlier_score", q.outlier_score, q.OUTLIER_SCORE_SQL, False),
    ("likely_cause", q.likely_cause, q.LIKELY_CAUSE_SQL, False),
    ("combined_outliers", q.combined_outliers, q.COMBINED_OUTLIERS_SQL, True),
    ("combined_top30", q.combined_top30, q.COMBINED_TOP30_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql, ordered, which):
    root = sf001 if which == "sf0.01" else odd
    got = rows_of_spark(job(spark, root))
    want = rows_of_duck(duck_for(root), sql)
    assert_same_rows(got, want, ordered=ordered)
