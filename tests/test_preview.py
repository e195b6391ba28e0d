"""A load preview shuffles only the stored versions relevant to the incoming data."""

from kerbstone.loading import preview
from kerbstone.operators.joins import prefilter_by_bitmap
from kerbstone.schema import LAP_TIMES
from tests.comparing import rows_of


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, 10)
    filtered_rows = rows_of(prefilter_by_bitmap(df, keys_df.union(keys_df), "id"))
    assert set(rows_of(keys_df)) <= set(filtered_rows) and len(filtered_rows) < 10_200
