"""Lap time analytics: track records, lap time percentiles and race traces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.numbers import approximate_percentiles
from kerbstone.functions.times import parse_lap_time
from kerbstone.operators.joins import join_dimension, join_dimension_with_defaults
from kerbstone.operators.ordered import first, previous, scan_blocks
from kerbstone.operators.versions import first_per_key
from kerbstone.plans.star import join_races, with_driver_name
from kerbstone.schema import RACE_DRIVER_KEY, LAP_TIMES

_CROSSING_BLOCK_MS = 5000


def circuit_best_laps(
    laps: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return the best lap per circuit and season, along with the previous track record.

    Ties go to the lap that was set first.
    """
    timed_laps = laps.filter("milliseconds > 0").selectExpr(
        *LAP_TIMES.key, "milliseconds AS best_lap_ms"
    )
    best_per_race = first_per_key(
        timed_laps, ["race_id"], ["best_lap_ms", "lap", "driver_id"]
    )
    best_per_season = first_per_key(
        join_races(best_per_race, races, "circuit_id", "year", "race_date"),
        ["circuit_id", "year"],
        ["best_lap_ms", "race_date", "race_id"],
    )
    prior_years_window = (
        Window.partitionBy("circuit_id")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    records = best_per_season.withColumn(
        "previous_record_ms", F.min("best_lap_ms").over(prior_years_window)
    )
    enriched = join_dimension_with_defaults(
        records, circuits, ["circuit_id"], {"circuit_name": ""}
    )
    return with_driver_name(enriched, drivers).selectExpr(
        "circuit_id",
        "year",
        "circuit_name",
        "race_id",
        "driver_id",
        "driver_name",
        "lap",
        "best_lap_ms",
        "previous_record_ms",
        "coalesce(best_lap_ms < previous_record_ms, true) AS is_record",
    )


def lap_percentiles(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate lap time percentiles per circuit and season using mergeable sketches."""
    return (
        join_races(laps, races, "circuit_id", "year")
        .groupBy("circuit_id", "year")
        .agg(
            F.count("*").alias("laps_count"),
            *approximate_percentiles("milliseconds", (10, 50, 90, 99), "p{}_ms"),
        )
    )


def race_trace(
    laps: DataFrame, versions: DataFrame | None = None, crowded_race: int = 100_000
) -> DataFrame:
    """Compute each car's elapsed time, gaps and positions gained after every lap.

    Elapsed time is null from a car's first missing lap onwards. Those rows have null gaps and do
    not affect the gaps of other cars.

    The optional arguments only tune skew handling. Races with more than ``crowded_race`` rows are
    scanned in blocks. Row counts come from the stored lap ``versions`` if given, which is cheaper.
    """
    row_counts = (laps if versions is None else versions).groupBy("race_id").count()
    # There is at most one id per ``crowded_race`` rows, so this is small enough to broadcast.
    skewed_race_ids = (
        row_counts.filter(F.col("count") > crowded_race)
        .select("race_id")
        .hint("broadcast")
    )
    regular_laps, skewed_laps = (
        _with_elapsed_time(laps.join(skewed_race_ids, "race_id", how))
        for how in ("anti", "semi")
    )
    partition_cols = ["race_id", "lap"]
    order_cols = ["elapsed_ms", "driver_id"]
    scans = {"leader": first("elapsed_ms"), "ahead": previous("elapsed_ms")}
    lap_window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.asc_nulls_last, order_cols)
    )
    regular_trace = regular_laps.withColumns(
        {name: s.over(s.column, lap_window) for name, s in scans.items()}
    )
    # A union keeps the aliases of its left side. Re-alias so both sides can reuse one shuffle.
    regular_trace = regular_trace.toDF(*regular_trace.columns)
    # Split skewed partitions into blocks by elapsed time. Rows with a null elapsed time sort
    # last, in arbitrary order.
    block_id = F.expr(
        f"coalesce(elapsed_ms div {_CROSSING_BLOCK_MS}, {2**62} + driver_id % 64)"
    )
    return regular_trace.unionByName(
        scan_blocks(skewed_laps, partition_cols, order_cols, block_id, **scans)
    ).selectExpr(
        *LAP_TIMES.key,
        "elapsed_ms",
        "elapsed_ms - leader AS gap_ms",
        "elapsed_ms - ahead AS interval_ms",
        "places_gained",
    )


def _with_elapsed_time(laps: DataFrame) -> DataFrame:
    """Compute each car's cumulative elapsed time and positions gained on each lap."""
    driver_window = Window.partitionBy(*RACE_DRIVER_KEY).orderBy("lap")
    cumulative_window = driver_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lap = F.col("lap")
    has_all_laps = F.row_number().over(driver_window) == lap
    has_previous_lap = F.lag(lap).over(driver_window) == lap - 1
    places_gained = F.lag("position").over(driver_window).cast("int") - F.col(
        "position"
    )
    return laps.filter("lap >= 1 AND race_id IS NOT NULL").select(
        *LAP_TIMES.key,
        F.when(has_all_laps, F.sum("milliseconds").over(cumulative_window)).alias(
            "elapsed_ms"
        ),
        F.when(has_previous_lap, places_gained).alias("places_gained"),
    )


def qualifying_to_finish(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Return each qualifying entry's best time, gap to the fastest, and race positions gained."""
    best_time = F.least(
        *(parse_lap_time(F.col(session)) for session in ("q1", "q2", "q3"))
    )
    entries = qualifying.select(
        "qualify_id", *RACE_DRIVER_KEY, "position", best_time.alias("best_ms")
    )
    poles = entries.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    finishes = (
        results.filter("position_order > 0")
        .groupBy(*RACE_DRIVER_KEY)
        .agg(F.min("position_order").alias("finish_position"))
    )
    return join_dimension(
        join_dimension(entries, poles, ["race_id"]), finishes, RACE_DRIVER_KEY, "left"
    ).selectExpr(
        *entries.columns,
        "best_ms - pole_ms AS gap_ms",
        "finish_position",
        "int(position) - finish_position AS places_gained",
    )
