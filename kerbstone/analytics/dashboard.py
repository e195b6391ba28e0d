"""Refresh the six business dashboard panels from the materialised marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.analytics import leaderboards
from kerbstone.operators.frames import union_all
from kerbstone.operators.ranking import top_n
from kerbstone.plans.models import stored
from kerbstone.schema import TableSpec
from kerbstone.sources.warehouse import Warehouse

PANEL_VALUES = TableSpec(
    "dashboards/analytics_values",
    "panel string, place int, label string, measure string, value double",
    sort_by=("panel", "place", "measure"),
)

_LABEL_COLUMNS = ("year", "race_name", "circuit_name", "country", "driver_name")


def refresh_dashboard(
    warehouse: Warehouse, count: int = leaderboards.DEFAULT_TOP_N
) -> DataFrame:
    """Write and return one row per dashboard value, using the most recently built marts.

    The season panel lists every year in order; the other five list their top ``count`` rows. All
    panels are updated atomically because they are written in a single snapshot.
    """
    drivers = stored(warehouse, "mart_driver_performance")
    teams = stored(warehouse, "mart_constructor_performance")
    seasons = stored(warehouse, "mart_season_summary")
    stops = stored(warehouse, "mart_pit_stop_efficiency").filter(
        "fastest_pit_stop_seconds > 0"
    )
    laps = stored(warehouse, "mart_lap_time_analysis").filter("best_lap_seconds > 0")
    measures = ["total_points", "wins", "podiums", "race_entries"]
    panels = {
        "top_drivers": _unpivot_measures(
            leaderboards.top_drivers(drivers, count), "driver_name", measures
        ),
        "top_constructors": _unpivot_measures(
            leaderboards.top_constructors(teams, count), "constructor_name", measures
        ),
        "season_trends": _unpivot_measures(
            seasons.withColumn("place", F.row_number().over(Window.orderBy("year"))),
            F.col("year").cast("string"),
            seasons.drop("year").columns,
        ),
        "wins_and_podiums": _unpivot_measures(
            top_n(drivers, count, F.desc("wins"), F.desc("podiums"), "driver_id"),
            "driver_name",
            ["wins", "podiums"],
        ),
        "pit_stops": _fastest_times_panel(stops, "avg_pit_stop_seconds", count),
        "best_laps": _fastest_times_panel(laps, "best_lap_seconds", count),
    }
    values = union_all(
        df.withColumn("panel", F.lit(name)) for name, df in panels.items()
    )
    return warehouse.table(PANEL_VALUES).replace(values)


def _fastest_times_panel(mart: DataFrame, seconds_col: str, count: int) -> DataFrame:
    label = F.format_string("%s, %d %s", "driver_name", "year", "race_name")
    return _unpivot_measures(
        top_n(mart, count, seconds_col, *_LABEL_COLUMNS),
        label,
        mart.drop(*_LABEL_COLUMNS).columns,
    )


def _unpivot_measures(
    df: DataFrame, label: Column | str, measures: Sequence[str]
) -> DataFrame:
    wide_df = df.select("place", label, *measures).toDF("place", "label", *measures)
    return wide_df.unpivot(["place", "label"], list(measures), "measure", "value")
