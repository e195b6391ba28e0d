"""Tests that partition listing uses few tasks and leaves the session config unchanged."""

from kerbstone.plans.sql_access import compute_mart_totals, register_views
from kerbstone.schema import PIT_STOPS
from kerbstone.session import default_setting
from tests.comparing import settings, get_max_stage_tasks
from tests.samples import make_df


def test_registering_and_reading_views_uses_fewer_tasks_than_partitions(
    spark, warehouse
):
    num_partitions = 33 + spark.sparkContext.defaultParallelism
    stops = make_df(
        spark, "raw_pit_stops", *({"race_id": 100 * n} for n in range(num_partitions))
    )
    warehouse.table(PIT_STOPS.raw).append(stops)
    assert (
        get_max_stage_tasks(spark, lambda: register_views(warehouse, "wide_"))
        < num_partitions
    )
    assert (
        get_max_stage_tasks(spark, lambda: compute_mart_totals(spark, "wide_"))
        < num_partitions
    )
    assert get_max_stage_tasks(spark, lambda: warehouse.raw(PIT_STOPS)) < num_partitions


def test_default_setting_is_reentrant_and_respects_user_config(spark):
    key = "spark.sql.files.openCostInBytes"
    with default_setting(spark, key, 5):
        with default_setting(spark, key, 5):
            assert spark.conf.get(key) == "5"
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
    with settings(spark, {key: "7"}):
        with default_setting(spark, key, 5):
            assert spark.conf.get(key) == "7"
        assert spark.conf.get(key) == "7"
