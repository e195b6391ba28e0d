"""Materialised lap summary per race and driver, refreshed incrementally by race."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import epoch_micros
from kerbstone.operators.versions import get_latest_versions
from kerbstone.schema import RACE_DRIVER_KEY, LAP_TIMES, TableSpec
from kerbstone.sources.scratch import ScratchSpace
from kerbstone.sources.tables import WriterProgress
from kerbstone.sources.warehouse import Warehouse

MEASURES = ("laps_count", "best_lap_ms", "total_ms", "slowest_lap_ms")

LAP_SUMMARY = TableSpec(
    "marts/lap_summary",
    ", ".join(f"{name} bigint" for name in RACE_DRIVER_KEY + MEASURES),
    upsert_key=RACE_DRIVER_KEY,
)

# The summary covers laps that were loaded before the watermark (in epoch microseconds) and
# that were present in the recorded version of the raw table.
_LOADED_BEFORE_KEY = "loaded_before"
_RAW_VERSION_KEY = "raw_version"


def summarise(versions: DataFrame) -> DataFrame:
    """Aggregate the current laps into a count and lap time statistics per race and driver."""
    return (
        get_latest_versions(versions, LAP_TIMES)
        .groupBy(*RACE_DRIVER_KEY)
        .agg(
            F.count("*"),
            F.min("milliseconds"),
            F.sum("milliseconds"),
            F.max("milliseconds"),
        )
        .toDF(*RACE_DRIVER_KEY, *MEASURES)
    )


def refresh(warehouse: Warehouse, until: datetime | None = None) -> DataFrame:
    """Refresh the summary with the laps loaded before ``until`` (default: all), and return it.

    A correction can make a best lap slower, so the aggregates are not additive. Instead, races
    with newly loaded laps are recomputed and upserted; other races are not shuffled.
    Late-arriving laps, whose load time is before the watermark, also count as new.
    """
    summary = warehouse.table(LAP_SUMMARY)
    laps = warehouse.table(LAP_TIMES.raw)
    watermark = summary.position(_LOADED_BEFORE_KEY)
    snapshot = laps.snapshot()
    pending_laps = laps.read(snapshot=snapshot)
    if watermark is not None:
        appended_laps = laps.added_since(
            summary.position(_RAW_VERSION_KEY) or 0, snapshot
        )
        pending_laps = pending_laps.filter(~_loaded_before(watermark)).union(
            appended_laps
        )
    if until:
        cutoff = epoch_micros(until)
    else:
        cutoff = pending_laps.agg(F.unix_micros(F.max("loaded_at")) + 1).first()[0]
    cutoff = max(
        (micros for micros in (cutoff, watermark) if micros is not None), default=None
    )
    progress = WriterProgress(_LOADED_BEFORE_KEY, cutoff), WriterProgress(
        _RAW_VERSION_KEY, snapshot.version
    )
    if cutoff is None or all(map(summary.reached, progress)):
        return summary.read()
    with ScratchSpace(warehouse.spark) as scratch:
        if watermark is not None:
            affected_races = scratch.save(
                pending_laps.filter(_loaded_before(cutoff)).select("race_id").distinct()
            )
            pending_laps = laps.matching(affected_races, ["race_id"])
        summary.append(
            summarise(pending_laps.filter(_loaded_before(cutoff))), *progress
        )
    return summary.read()


def retract_laps(
    warehouse: Warehouse, retracted_laps: DataFrame, remains: Column
) -> None:
    """Recompute the affected keys from laps satisfying ``remains``; drop keys with none left."""
    summary = warehouse.table(LAP_SUMMARY)
    affected_keys = retracted_laps.select(*RACE_DRIVER_KEY).distinct()
    if (watermark := summary.position(_LOADED_BEFORE_KEY)) is not None:
        laps = warehouse.table(LAP_TIMES.raw).matching(affected_keys, RACE_DRIVER_KEY)
        recomputed = summarise(laps.filter(remains & _loaded_before(watermark)))
        summary.rewrite(
            lambda df: df.join(
                affected_keys, list(RACE_DRIVER_KEY), "left_anti"
            ).unionByName(recomputed)
        )


def _loaded_before(micros: int) -> Column:
    return F.col("loaded_at") < F.timestamp_micros(F.lit(micros))
