"""SQL access to a warehouse: temporary views for a session and persistent views for BI tools.

A catalog can only store a view as SQL text, so the models' joins and aggregations are
reimplemented here in SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.frames import create_literal_df, union_all
from kerbstone.plans import marts, staging, star
from kerbstone.plans.models import MODELS, RAW_TABLES, STAGING, Model, view
from kerbstone.schema import (
    ENTITIES,
    LOAD_BATCHES,
    LOAD_ERRORS,
    LOADER_STATS,
    LOADER_STATUS,
    QUARANTINE,
    Entity,
)
from kerbstone.session import bulk_file_listing
from kerbstone.sources.warehouse import Warehouse

# The column summed as a control total to reconcile two copies of each mart.
CONTROL_TOTALS = {
    "mart_driver_performance": "total_points",
    "mart_constructor_performance": "total_points",
    "mart_lap_time_analysis": "best_lap_seconds",
    "mart_pit_stop_efficiency": "fastest_pit_stop_seconds",
    "mart_season_summary": "total_points_awarded",
}


def create_session_views(warehouse: Warehouse) -> None:
    """Create temporary views over the current state of the raw tables, logs and models.

    Models are computed from the raw tables at query time, so they need not be built first.
    """
    for name in (*RAW_TABLES, *MODELS):
        view(warehouse, name).createOrReplaceTempView(name)
    for log_spec in (
        LOAD_BATCHES,
        LOAD_ERRORS,
        LOADER_STATUS,
        LOADER_STATS,
        QUARANTINE,
    ):
        warehouse.read(log_spec).createOrReplaceTempView(log_spec.name)


def register_views(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the raw tables and all models as catalog views, such as ``dwh.dim_races``.

    The views resolve the latest raw table snapshots at query time, so they reflect any job's later
    loads, compactions and rollbacks without being registered again. ``prefix`` is prepended to the
    schema names ``raw``, ``dwh`` and ``marts``, so that warehouses can share a catalog.
    """
    spark, view_names = warehouse.spark, {}

    def create_view(schema: str, name: str, query: str) -> None:
        uri = _quote_literal((warehouse.root / "catalog" / schema).qualified())
        view_names[name] = f"{_quote_identifier(prefix + schema)}.{name}"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(prefix + schema)} LOCATION {uri}"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {view_names[name]} AS {query}")

    # Resolve model columns against an empty warehouse to avoid listing any directories.
    empty = Warehouse(spark, (warehouse.root / "catalog").path)
    with bulk_file_listing(spark):
        for entity in ENTITIES:
            create_view("raw", entity.raw.name, _latest_snapshot_sql(warehouse, entity))
        for name, model in MODELS.items():
            inputs = [view_names[source] for source in model.inputs]
            create_view(
                model.schema_name,
                name,
                _model_sql(model, view(empty, name).columns, inputs),
            )


def compute_mart_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return each mart's current row count and control total, queried through its catalog view."""
    with bulk_file_listing(spark):
        return union_all(
            spark.sql(
                f"SELECT '{name}' AS model, count(*) AS rows_count,"
                f" zeroifnull(sum({column})) AS total FROM {_quote_identifier(prefix + 'marts')}.{name}"
            )
            for name, column in CONTROL_TOTALS.items()
        )


def _latest_snapshot_sql(warehouse: Warehouse, entity: Entity) -> str:
    """Build SQL that prunes a raw table's directories to its latest snapshot at query time."""
    table = warehouse.table(entity.raw)
    columns = ", ".join([*entity.columns, "loaded_at"])
    path_exprs = ["'part=' || part"]
    empty_dir = table.data / "part=empty"
    if partitioning := entity.partitioning:
        path_exprs.append(
            f"'part=' || part || '/{partitioning.name}=' || {partitioning.name}"
        )
        empty_dir /= f"{partitioning.name}=0"
    # Even an empty table needs a snapshot to resolve and a Parquet file for schema inference.
    if not table.snapshot().version:
        table.advance()
    create_literal_df(warehouse.spark, [], entity.raw.columns).write.parquet(
        empty_dir.path, mode="ignore"
    )

    def in_snapshot_sql(field: str, expr: str) -> str:
        return f"array_contains((SELECT snapshot.{field} FROM newest), {expr})"

    filters = {
        table.data.qualified(): " OR ".join(
            in_snapshot_sql("parts", expr) for expr in path_exprs
        )
    }
    filters |= {
        link: in_snapshot_sql("links", _quote_literal(link))
        for link in table.snapshot().links
    }
    selects = (
        f"SELECT {columns} FROM parquet.{_quote_identifier(uri)} WHERE {filters[uri]}"
        for uri in filters
    )
    return f"""
        WITH newest AS (
            SELECT max(from_json(value, 'version long, parts array<string>, links array<string>'))
                   AS snapshot
            FROM text.{_quote_identifier(table.history.qualified() + "/*.json")})
        {" UNION ALL ".join(selects)}
    """


def _model_sql(model: Model, columns: list[str], inputs: list[str]) -> str:
    if model in STAGING:
        return _staging_sql(RAW_TABLES[model.inputs[0]], columns, *inputs)
    if model.projection:
        return f"SELECT {', '.join(columns)} FROM {inputs[0]}"
    return _SQL_BUILDERS[model.define](columns, *inputs)


def _staging_sql(entity: Entity, columns: list[str], raw_view: str) -> str:
    order_by = ", ".join(f"{name} DESC" for name in ("loaded_at", *entity.attributes))
    return f"""
        SELECT {", ".join(f"{staging.DERIVED.get(name, name)} AS {name}" for name in columns)}
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY {", ".join(entity.key)} ORDER BY {order_by}) AS precedence
              FROM {raw_view})
        WHERE precedence = 1
    """


def _dim_races_sql(columns: list[str], races: str, circuits: str) -> str:
    select_list = ", ".join(
        _coalesce_sql(name, star.UNKNOWN_CIRCUIT.get(name)) for name in columns
    )
    return f"SELECT {select_list} FROM {races} LEFT JOIN {circuits} USING (circuit_id)"


def _performance_sql(columns: list[str], results: str, dimension: str) -> str:
    key, name, nationality, *measures = columns
    aggs = ", ".join(
        f"{marts.PERFORMANCE_MEASURES[measure]} AS {measure}" for measure in measures
    )
    return f"""
        SELECT {key}, {_coalesce_sql(name, "")}, {_coalesce_sql(nationality, "")}, {", ".join(measures)}
        FROM (SELECT {key}, {aggs} FROM {results} GROUP BY {key})
        LEFT JOIN {dimension} USING ({key})
    """


def _timings_sql(columns: list[str], timed: str, races: str, drivers: str) -> str:
    *group_cols, count_col, min_col, avg_col, max_col = columns
    return f"""
        SELECT {", ".join(_coalesce_sql(name, marts.UNKNOWN_RACE.get(name, "")) for name in group_cols)},
               sum(times) AS {count_col}, min(least) / 1000 AS {min_col},
               sum(total) / sum(times) / 1000 AS {avg_col}, max(greatest) / 1000 AS {max_col}
        FROM (SELECT race_id, driver_id, count(*) AS times, min(milliseconds) AS least,
                     sum(milliseconds) AS total, max(milliseconds) AS greatest
              FROM {timed} GROUP BY race_id, driver_id)
        LEFT JOIN {races} USING (race_id)
        LEFT JOIN {drivers} USING (driver_id)
        GROUP BY ALL
    """


def _season_summary_sql(columns: list[str], races: str, results: str) -> str:
    return f"""
        SELECT year, count(DISTINCT race_id) AS races_count,
               count(DISTINCT zeroifnull(driver_id)) AS drivers_count,
               count(DISTINCT zeroifnull(constructor_id)) AS constructors_count,
               zeroifnull(sum(points)) AS total_points_awarded,
               count_if({marts.WIN}) AS wins_count,
               count_if(position_order IS NULL OR {marts.PODIUM}) AS podiums_count
        FROM {races} LEFT JOIN {results} USING (race_id)
        GROUP BY year
    """


_SQL_BUILDERS = {
    star.dim_races: _dim_races_sql,
    marts.mart_driver_performance: _performance_sql,
    marts.mart_constructor_performance: _performance_sql,
    marts.mart_lap_time_analysis: _timings_sql,
    marts.mart_pit_stop_efficiency: _timings_sql,
    marts.mart_season_summary: _season_summary_sql,
}


def _coalesce_sql(name: str, default: object) -> str:
    return name if default is None else f"coalesce({name}, {default!r}) AS {name}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
