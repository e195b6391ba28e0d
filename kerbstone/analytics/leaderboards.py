"""All-time leaderboards built from the performance marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import round_hundredths
from kerbstone.operators.ranking import top_n

DEFAULT_TOP_N = 10


def top_drivers(mart: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top drivers in ``mart_driver_performance`` by points."""
    return _top_by_points(mart, "driver_id", "driver_name", count)


def top_constructors(mart: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top constructors in ``mart_constructor_performance`` by points."""
    return _top_by_points(mart, "constructor_id", "constructor_name", count)


def _top_by_points(
    mart: DataFrame, id_col: str, name_col: str, count: int
) -> DataFrame:
    """Rank by points rounded to two decimals, as displayed; ties go to the lower id."""
    points = round_hundredths(F.col("total_points")).alias("total_points")
    totals = mart.select(id_col, name_col, points, "wins", "podiums", "race_entries")
    return top_n(totals, count, F.desc("total_points"), id_col)
