"""Tests for loading synthetic, partly malformed CSV files into a warehouse."""

import json

import pytest
from kerbstone.loading.upsert import upsert_from_files
from kerbstone.monitoring.runs import run_history
from kerbstone.schema import (
    CIRCUITS,
    CONSTRUCTORS,
    CSV_LINES,
    DRIVERS,
    LAP_TIMES,
    LOAD_BATCHES,
    LOADER_STATS,
    LOADER_STATUS,
    QUALIFYING,
    RACES,
    RESULTS,
    TOPIC_MESSAGES,
)
from kerbstone.sources.tables import Table
from kerbstone.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows_of

BATCH_COLUMNS = ("delivery_id", "target_table", "batch_number", "status", "rows_loaded")


@pytest.fixture
def source(tmp_path):
    return tmp_path / "incoming"


def history(warehouse):
    return run_history(warehouse.read(LOADER_STATUS), warehouse.read(LOAD_BATCHES))


def test_upsert_from_files_is_idempotent(spark, sample_tables):
    warehouse = Warehouse(spark, sample_tables).branch()
    first, second = (
        upsert_from_files(warehouse, warehouse.read(CSV_LINES), DRIVERS)
        for _ in range(2)
    )
    assert not first.filter("change = 'updated'").isEmpty()
    assert second.filter("change IN ('inserted', 'updated')").isEmpty()
    assert_same_rows(second.drop("change"), first.drop("change"))
