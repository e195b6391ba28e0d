"""Predicts a car's next lap time from its earlier laps in the race and its pit stops.

The baseline is the car's recent racing pace or, while the race is neutralised, the previous lap
time. The model learns a correction for each situation, such as a pit stop, fresh tyres or the end
of the first lap. It uses medians, which minimise absolute error and are robust to red-flag laps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.analytics.pit_stops import with_stop_laps
from kerbstone.operators.joins import join_dimension
from kerbstone.operators.ranking import order_statistics
from kerbstone.operators.versions import get_latest_versions
from kerbstone.schema import RACE_DRIVER_KEY, LAP_TIMES, TableSpec

_RECENT_LAPS = 8

SITUATION_FEATURES = {
    "stopping": "array_contains(stop_laps, lap)",
    "just_stopped": "array_contains(stop_laps, lap - 1)",
    "pace_known": "pace_ms IS NOT NULL",
    "neutralised": "coalesce(last_racing_ms BETWEEN 1.15d * pace_ms AND 2 * pace_ms, false)",
}

MODEL_TABLE = TableSpec(
    "models/lap_time",
    ", ".join(f"{name} boolean" for name in SITUATION_FEATURES)
    + ", correction_ms double",
)


def split_at_year(
    lap_versions: DataFrame, races: DataFrame, year: int
) -> tuple[DataFrame, DataFrame]:
    """Return the latest version of each lap, split into seasons before ``year`` and all others."""

    def get_latest_laps(selected_races: DataFrame) -> DataFrame:
        return get_latest_versions(
            join_dimension(lap_versions, selected_races, ["race_id"], "left_semi"),
            LAP_TIMES,
        )

    return get_latest_laps(races.filter(F.col("year") < year)), get_latest_laps(
        races.filter(F.col("year") >= year)
    )


def build_examples(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Build features for each lap with a recorded previous lap, using only earlier laps and stops so far."""
    lap_window = Window.partitionBy(*RACE_DRIVER_KEY).orderBy("lap")
    racing_ms = F.expr(
        "if(lap <= 1 OR array_contains(stop_laps, lap), NULL, milliseconds)"
    )
    return (
        with_stop_laps(laps, stops)
        .withColumns(
            {
                "previous_lap": F.lag("lap").over(lap_window),
                "previous_ms": F.lag("milliseconds").over(lap_window),
                "last_racing_ms": F.lag(racing_ms).over(lap_window),
                "pace_ms": F.min(racing_ms).over(
                    lap_window.rowsBetween(-_RECENT_LAPS, -1)
                ),
            }
        )
        .filter("previous_lap = lap - 1")
        .selectExpr(
            *RACE_DRIVER_KEY,
            "lap",
            "milliseconds AS actual_ms",
            "previous_ms",
            *(f"{sql} AS {name}" for name, sql in SITUATION_FEATURES.items()),
            "if(pace_known AND NOT neutralised, pace_ms, previous_ms) AS baseline_ms",
        )
    )


def train(examples: DataFrame) -> DataFrame:
    """Compute the exact median correction to the baseline for each situation."""
    errors = examples.withColumn("error", F.col("actual_ms") - F.col("baseline_ms"))
    medians = order_statistics(errors, list(SITUATION_FEATURES), "error")
    return medians.selectExpr(*SITUATION_FEATURES, "median AS correction_ms")


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_ms``. The model has at most 16 rows; unseen situations get no correction."""
    return examples.join(
        F.broadcast(model), list(SITUATION_FEATURES), "left"
    ).selectExpr(
        *RACE_DRIVER_KEY,
        "lap",
        "actual_ms",
        "previous_ms",
        "greatest(baseline_ms + coalesce(correction_ms, 0), 0) AS predicted_ms",
    )
