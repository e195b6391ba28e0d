"""Duration percentiles and outlier detection for successful batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import approximate_percentiles
from kerbstone.functions.times import utc_date
from kerbstone.monitoring.rollup import SUCCEEDED
from kerbstone.operators.joins import join_dimension

SLOW_FACTOR = 4.0


def compute_percentiles(batches: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles per table, daily and overall (period ``all``)."""
    periods = F.array(utc_date("started_at").cast("string"), F.lit("all"))
    return (
        batches.filter(SUCCEEDED)
        .withColumn("period", F.explode(periods))
        .groupBy("target_table", "period")
        .agg(
            F.count("*").alias("batches_count"),
            F.max("duration_ms").alias("max_ms"),
            *approximate_percentiles("duration_ms", (50, 95, 99), "p{}_ms"),
        )
    )


def flag_slow_batches(batches: DataFrame, factor: float = SLOW_FACTOR) -> DataFrame:
    """Regress duration on size per table, and flag batches over ``factor`` times the prediction.

    The regression is log-log to limit the influence of outliers. If all of a table's batches
    have the same size, the slope is zero.
    """
    points = batches.filter(SUCCEEDED).withColumns(
        {"x": F.log1p("rows_loaded"), "y": F.log1p("duration_ms")}
    )
    regression_params = points.groupBy("target_table").agg(
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.expr("if(min(x) = max(x), 0, regr_slope(y, x)) AS slope"),
    )
    expected_ms = F.expr("expm1(mean_y + slope * (x - mean_x))")
    return join_dimension(points, regression_params, ["target_table"]).select(
        "batch_id",
        "target_table",
        "rows_loaded",
        "duration_ms",
        expected_ms.alias("expected_ms"),
        (F.col("duration_ms") + 1.0 > factor * (expected_ms + 1)).alias("is_slow"),
    )
