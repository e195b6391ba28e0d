"""Tests that delivered keys are reconciled with stored keys without shuffling one row per key."""

from kerbstone.integrity.queries import ingestion_completeness
from kerbstone.schema import LAP_TIMES
from tests.comparing import rows_of, get_shuffle_row_counts
from tests.samples import make_csv_lines, write_tables


def test_grouping_lap_keys_limits_shuffle_and_keeps_counts_exact(spark, tmp_path):
    stored = [{"lap": lap} for lap in range(2000) if lap not in (63, 64)]
    delivered = [{"lap": lap} for lap in (0, 62, 63, 63, 64, 127, 2000, "bad")]
    lines = [
        {"file_name": LAP_TIMES.file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(
            make_csv_lines(LAP_TIMES, *delivered, {"driver_id": 2})
        )
    ]
    folder = write_tables(tmp_path, csv_lines=lines, raw_lap_times=stored)
    report = ingestion_completeness(spark, folder)
    assert max(get_shuffle_row_counts(report)) < 100
    assert rows_of(report.filter("rows_expected > 0")) == [
        ("lap_times", 9, 1998, True, 7, 4)
    ]
