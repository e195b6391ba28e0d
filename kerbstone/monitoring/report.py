"""Post-load report covering raw row counts, reconciliation, leaderboards and loader metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.analytics import leaderboards
from kerbstone.integrity import reconcile
from kerbstone.monitoring import panels
from kerbstone.operators.frames import union_all
from kerbstone.operators.ranking import top_n
from kerbstone.plans.models import view
from kerbstone.schema import ENTITIES, EVENTS, LOAD_BATCHES
from kerbstone.sources.files import Location
from kerbstone.sources.scratch import checkpoint_reliably
from kerbstone.sources.warehouse import Warehouse

SECTIONS = {
    "raw_counts": "Rows in the raw tables",
    "verification": "Rows published minus rows stored",
    "top_drivers": "Drivers with the most points",
    "top_constructors": "Teams with the most points",
    "latest_batches": "Rows in the newest batches",
    "summary": "Loader totals",
}

_LATEST_BATCHES_LIMIT = 10


def write_report(warehouse: Warehouse, destination: Location) -> DataFrame:
    """Write the report to a new text file and return its lines. No table is modified."""
    lines = checkpoint_reliably(build_report_lines(warehouse))
    destination.publish_text(render(lines))
    return lines


def build_report_lines(warehouse: Warehouse) -> DataFrame:
    """Build a few dozen rows of ``section``, ``line_no``, ``label``, ``value`` and ``remark``."""
    raw_dfs = {entity: warehouse.raw(entity) for entity in ENTITIES}
    batches = warehouse.read(LOAD_BATCHES)
    stats_remark = F.format_string(
        "%d wins, %d podiums, %d entries", "wins", "podiums", "race_entries"
    )
    drivers = leaderboards.top_drivers(view(warehouse, "mart_driver_performance"))
    teams = leaderboards.top_constructors(
        view(warehouse, "mart_constructor_performance")
    )
    sections = {
        "raw_counts": _to_report_lines(
            reconcile.raw_row_counts(raw_dfs),
            "sort_order",
            F.substring_index("table_name", ".", -1),
            "rows_count",
        ),
        "verification": _to_report_lines(
            top_n(
                reconcile.reconcile_published_with_raw(batches, raw_dfs),
                len(EVENTS),
                reconcile.load_order(),
            ),
            "place",
            "target_table",
            F.expr("rows_published - rows_in_raw"),
            F.format_string("%d published, %d stored", "rows_published", "rows_in_raw"),
        ),
        "top_drivers": _to_report_lines(
            drivers, "place", "driver_name", "total_points", stats_remark
        ),
        "top_constructors": _to_report_lines(
            teams, "place", "constructor_name", "total_points", stats_remark
        ),
        "latest_batches": _to_report_lines(
            panels.latest_batches(batches, _LATEST_BATCHES_LIMIT),
            "place",
            "source_name",
            "rows_loaded",
            F.format_string("%s, %d ms, %s", "started_text", "duration_ms", "status"),
        ),
        "summary": _to_report_lines(
            _unpivot_columns(panels.producer_summary(batches)), "no", "name", "value"
        ),
    }
    return union_all(
        lines.select(F.lit(name).alias("section"), "*")
        for name, lines in sections.items()
    )


def _to_report_lines(
    df: DataFrame,
    line_no_col: str,
    label_col: Column | str,
    value_col: Column | str,
    remark: Column | str = "",
) -> DataFrame:
    lines = df.select(line_no_col, label_col, value_col, F.lit(remark))
    return lines.toDF("line_no", "label", "value", "remark")


def _unpivot_columns(df: DataFrame) -> DataFrame:
    position = F.array_position(F.lit(df.columns), F.col("name")).cast("int")
    return df.unpivot([], None, "name", "value").withColumn("no", position)


def render(lines: DataFrame) -> str:
    """Render report lines as plain text, grouped by section."""
    rows = sorted(lines.collect(), key=lambda row: row.line_no)
    paragraphs = []
    for section, title in SECTIONS.items():
        body = [
            f"{row.line_no:>3}  {row.label:<32} {_format_number(row.value):>14}  {row.remark}".rstrip()
            for row in rows
            if row.section == section
        ]
        paragraphs.append(
            "\n".join([title, "-" * len(title), *(body or ["(nothing)"])])
        )
    return "\n\n".join(paragraphs) + "\n"


def _format_number(value: float | None) -> str:
    return "-" if value is None else f"{value:,.2f}".removesuffix(".00")
