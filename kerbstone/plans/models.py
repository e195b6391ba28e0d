"""Registry of the nineteen warehouse models and their dependencies."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from kerbstone.plans import marts, staging, star
from kerbstone.schema import (
    BY_RACE_BUCKET,
    RACE_DRIVER_KEY,
    ENTITIES,
    RESULTS,
    Entity,
    Partitioning,
    TableSpec,
)
from kerbstone.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A model, named after its ``define`` function. A ``projection`` only selects input columns.

    ``reads_through`` maps raw entities to the last column the model needs, for column pruning.
    """

    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    schema_name: str = "dwh"
    projection: bool = False
    reads_through: Mapping[Entity, str] = field(default_factory=dict)
    partitioning: Partitioning | None = None

    @property
    def name(self) -> str:
        return self.define.__name__

    @property
    def table(self) -> TableSpec:
        # Clustering rows by race and driver lets readers pre-aggregate them before a shuffle.
        sort_cols = RACE_DRIVER_KEY if self.partitioning else ()
        return TableSpec(
            f"{self.schema_name}/{self.name}", None, self.partitioning, sort_cols
        )


STAGING = (
    Model(staging.stg_lap_times, ("raw_lap_times",), partitioning=BY_RACE_BUCKET),
    Model(staging.stg_pit_stops, ("raw_pit_stops",), partitioning=BY_RACE_BUCKET),
    Model(staging.stg_results, ("raw_results",)),
    Model(staging.stg_qualifying, ("raw_qualifying",)),
    Model(staging.stg_races, ("raw_races",)),
    Model(staging.stg_drivers, ("raw_drivers",)),
    Model(staging.stg_constructors, ("raw_constructors",)),
    Model(staging.stg_circuits, ("raw_circuits",)),
)

STAR = (
    Model(star.dim_drivers, ("stg_drivers",), projection=True),
    Model(star.dim_constructors, ("stg_constructors",), projection=True),
    Model(star.dim_races, ("stg_races", "stg_circuits")),
    Model(star.fact_race_results, ("stg_results",), projection=True),
    Model(
        star.fact_lap_times,
        ("stg_lap_times",),
        projection=True,
        partitioning=BY_RACE_BUCKET,
    ),
    Model(
        star.fact_pit_stops,
        ("stg_pit_stops",),
        projection=True,
        partitioning=BY_RACE_BUCKET,
    ),
)

_mart = partial(Model, schema_name="marts", reads_through={RESULTS: "points"})

MARTS = (
    _mart(marts.mart_driver_performance, ("fact_race_results", "dim_drivers")),
    _mart(
        marts.mart_constructor_performance, ("fact_race_results", "dim_constructors")
    ),
    _mart(marts.mart_lap_time_analysis, ("fact_lap_times", "dim_races", "dim_drivers")),
    _mart(
        marts.mart_pit_stop_efficiency, ("fact_pit_stops", "dim_races", "dim_drivers")
    ),
    _mart(marts.mart_season_summary, ("dim_races", "fact_race_results")),
)

# Each layer depends only on the previous layer.
LAYERS = (STAGING, STAR, MARTS)
MODELS = {model.name: model for layer in LAYERS for model in layer}
RAW_TABLES = {entity.raw.name: entity for entity in ENTITIES}


def view(warehouse: Warehouse, name: str) -> DataFrame:
    """Build a model as a single logical plan over the raw tables, so it is never stale."""
    reads_through = MODELS[name].reads_through if name in MODELS else {}

    def build_plan(node: str) -> DataFrame:
        if node in MODELS:
            return MODELS[node].define(*map(build_plan, MODELS[node].inputs))
        return warehouse.raw(RAW_TABLES[node], reads_through.get(RAW_TABLES[node]))

    return build_plan(name)


def stored(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a model's materialized table from the most recent build."""
    model = MODELS[name]
    return warehouse.table(model.table).read(
        model.partitioning and model.partitioning.in_place()
    )


def with_ancestors(names: Iterable[str]) -> set[str]:
    """Return the names of the given models and all their upstream models."""
    selected = set()
    for name in names:
        if name not in RAW_TABLES:
            selected |= {name, *with_ancestors(MODELS[name].inputs)}
    return selected
