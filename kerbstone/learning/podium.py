"""Predicts each starter's podium probability from features known at the start of the race."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.frames import create_literal_df
from kerbstone.operators.joins import join_dimension
from kerbstone.plans.star import join_races
from kerbstone.schema import TableSpec
from kerbstone.sources.scratch import checkpoint_reliably

MODEL = TableSpec("models/podium", "feature string, weight double")

FEATURES = {
    "log_start": "ln(start)",
    "inverse_start": "1 / start",
    "start_share": "least(start / field, 1)",
    "log_field": "ln(field)",
    "driver_form": "driver_id_form",
    "team_form": "constructor_id_form",
}

_INTERCEPT = "intercept"

# Fallback when the training data lacks either class: odds of about three to the number of cars.
_DEFAULT_WEIGHTS = {_INTERCEPT: 1.1, "log_field": -1.0}


def starters(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return one row per result of a known race, with ``year``, features and ``podium`` label."""
    entries = checkpoint_reliably(
        join_races(results, races, "year", "race_date").selectExpr(
            "result_id",
            "race_id",
            "driver_id",
            "constructor_id",
            "year",
            "race_date",
            "grid",
            "position_order BETWEEN 1 AND 3 AS podium",
        )
    )
    field_sizes = entries.groupBy("race_id").agg(F.count("*").alias("field"))
    enriched = join_dimension(entries, field_sizes, ["race_id"])
    for competitor_col in ("driver_id", "constructor_id"):
        enriched = join_dimension(
            enriched, _form(entries, competitor_col), [competitor_col, "race_date"]
        )
    return enriched.withColumn(
        "start", F.expr("if(grid > 0, grid, field + 1)")
    ).selectExpr(
        "result_id",
        "race_id",
        "driver_id",
        "year",
        "podium",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )


def _form(entries: DataFrame, competitor_col: str) -> DataFrame:
    """Compute smoothed podium log odds over all earlier dates. The window has one row per date."""
    history_window = (
        Window.partitionBy(competitor_col)
        .orderBy("race_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = entries.groupBy(competitor_col, "race_date").agg(
        F.expr("count_if(podium) AS hits"), F.expr("count_if(NOT podium) AS misses")
    )
    podiums, non_podiums = (
        F.zeroifnull(F.sum(name).over(history_window)) for name in ("hits", "misses")
    )
    log_odds = F.ln((podiums + 1) / (non_podiums + 3))
    return daily_counts.select(
        competitor_col, "race_date", log_odds.alias(f"{competitor_col}_form")
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression and return it as a table of weights."""
    weights = _DEFAULT_WEIGHTS
    if examples.select("podium").distinct().count() == 2:
        labelled = examples.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.expr("double(podium) AS label"),
        )
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5).fit(labelled)
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients)),
        }
    # Round for reproducibility: the last digits depend on the summation order across tasks.
    rows = (
        {"feature": name, "weight": round(float(value), 5)}
        for name, value in weights.items()
    )
    return create_literal_df(examples.sparkSession, rows, MODEL.columns)


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the podium ``probability`` for each starter."""
    weights = dict(model.collect())
    log_odds = F.lit(weights.pop(_INTERCEPT))
    for name, weight in sorted(weights.items()):
        log_odds += weight * F.col(name)
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return examples.select("result_id", "race_id", "driver_id", "podium", probability)
