"""Check that sketch-based queries stay within their error bounds of the exact results."""

import numpy as np
import pytest

from gridcast.queries.accuracy import approx_residual_quantiles
from gridcast.queries.quality import approx_coverage
from gridcast.queries.shared_sql import FORECAST_PAIRS
from tests.compare import run_sql

EXACT_COVERAGE_SQL = """
    SELECT ['source_month', NULL, 'month', 'total'][grouping(source, year_month) + 1] AS level, source, year_month,
        count(*) AS row_count, count(DISTINCT (area_id, date_trunc('hour', datetime))) AS area_hours,
        count(DISTINCT area_id) AS areas
    FROM (SELECT *, strftime(datetime, '%Y-%m') AS year_month FROM stg_load)
    GROUP BY GROUPING SETS ((source, year_month), (year_month), ())"""


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_coverage_is_within_tolerance(spark, data_dir):
    exact = {
        tuple(row.values())[:3]: row
        for row in run_sql(EXACT_COVERAGE_SQL, data_dir).to_pylist()
    }
    estimated = {row[:3]: row for row in approx_coverage(spark, data_dir).collect()}
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key].row_count == row["row_count"]
        assert estimated[key][4:] == pytest.approx(
            (row["area_hours"], row["areas"]), rel=0.05, abs=2
        )


def test_approx_residual_quantiles_are_within_rank_tolerance(spark, data_dir):
    pairs = run_sql(f"FROM {FORECAST_PAIRS}", data_dir).to_pandas()
    exact = {
        key: np.sort(group.miss)
        for key, group in pairs.groupby(["area_id", "forecast_horizon"])
    }
    estimated = {
        row[:2]: row[2:] for row in approx_residual_quantiles(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (count, *quantiles) in estimated.items():
        assert count == len(exact[key]) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            ranks = np.flatnonzero(exact[key] == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1
