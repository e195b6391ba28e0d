"""Tests that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from kerbstone.catalog import QUERIES
from kerbstone.crosscheck import prepend_ctes
from tests.comparing import run_sql

RANK_ERROR = 0.005


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def paired(spark, request):
    """Return a function that pairs approximate query rows with exact SQL results by key columns."""
    folder = request.getfixturevalue(request.param)

    def pair_rows(name, keys, statement):
        sort_keys = [(key, "ascending") for key in keys]
        tables = (
            QUERIES[name](spark, folder).toArrow(),
            run_sql(folder, prepend_ctes(statement)),
        )
        pairs = list(
            zip(
                *(table.sort_by(sort_keys).to_pylist() for table in tables), strict=True
            )
        )
        assert all(
            estimate[key] == exact[key] for estimate, exact in pairs for key in keys
        )
        return pairs

    return pair_rows


def assert_percentiles(estimate, values, percentiles):
    for percentile in percentiles:
        value = estimate[f"p{percentile}_ms"]
        quantile = percentile / 100
        assert value in values
        assert bisect_left(values, value) <= (quantile + RANK_ERROR) * len(values)
        assert bisect_right(values, value) >= (quantile - RANK_ERROR) * len(values)


def test_lap_percentiles(paired):
    statement = """
        SELECT circuit_id, year, list(milliseconds ORDER BY milliseconds) AS times
        FROM current_laps JOIN current_races USING (race_id) GROUP BY ALL
    """
    for estimate, exact in paired(
        "approx_lap_percentiles", ["circuit_id", "year"], statement
    ):
        assert estimate["laps_count"] == len(exact["times"])
        assert_percentiles(estimate, exact["times"], (10, 50, 90, 99))


def test_batch_duration_percentiles(paired):
    statement = """
        SELECT target_table, period, list(duration_ms ORDER BY duration_ms) AS times
        FROM (SELECT *, unnest([strftime(started_at, '%Y-%m-%d'), 'all']) AS period
              FROM load_batches WHERE status = 'success')
        GROUP BY ALL
    """
    keys = ["target_table", "period"]
    for estimate, exact in paired("approx_batch_duration_percentiles", keys, statement):
        assert estimate["batches_count"] == len(exact["times"])
        assert estimate["max_ms"] == exact["times"][-1]
        assert_percentiles(estimate, exact["times"], (50, 95, 99))


def test_season_participants(paired):
    statement = """
        SELECT grain, period_start, count(*) AS entries, count(DISTINCT driver_id) AS drivers,
               count(DISTINCT constructor_id) AS constructors
        FROM (SELECT *, unnest(['season', 'decade', 'all']) AS grain,
                     unnest([year, year // 10 * 10, 0]) AS period_start
              FROM season_results)
        GROUP BY ALL
    """
    keys = ["grain", "period_start"]
    for estimate, exact in paired("approx_season_participants", keys, statement):
        assert estimate["entries"] == exact["entries"]
        for metric in ("drivers", "constructors"):
            assert estimate[f"{metric}_estimate"] == pytest.approx(
                exact[metric], rel=0.05, abs=2
            )


def test_superseded_rows(paired):
    statement = """
        SELECT 'raw_' || target_table AS table_name, rows_in_raw,
               count(DISTINCT business_key) AS keys
        FROM stored_counts LEFT JOIN stored_rows s ON s.table_name = 'raw_' || target_table
        GROUP BY 1, 2
    """
    for estimate, exact in paired("approx_superseded_rows", ["table_name"], statement):
        assert estimate["rows_count"] == exact["rows_in_raw"]
        assert estimate["keys_estimate"] == pytest.approx(
            exact["keys"], rel=0.03, abs=2
        )
        superseded = estimate["rows_count"] - estimate["keys_estimate"]
        assert estimate["superseded_estimate"] == superseded >= 0
