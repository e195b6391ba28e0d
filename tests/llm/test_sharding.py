"""Tests for sharding: balanced shards, contiguous slots, and hot keys split only when needed."""

import pytest
from pyspark.sql import functions as F

from kerbstone.llm.queries import document_shards
from kerbstone.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows


def run_sharding(spark, key, size, rows=6000, num_shards=8, doc_id="id"):
    records = spark.range(rows).selectExpr(
        f"{doc_id} AS doc_id", f"{key} AS k", f"{size} AS bytes"
    )
    pdf = assign_shards(records, num_shards, F.col("k"), F.col("bytes")).toPandas()
    assert len(pdf) == rows and pdf.shard.between(0, num_shards - 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )
    return pdf


def skew_ratio(pdf, column="bytes"):
    sizes = pdf.groupby("shard")[column].sum()
    return sizes.max() / sizes.min()


def test_shards_are_balanced_key_ranges(spark):
    pdf = run_sharding(spark, key="md5(string(id))", size="1 + id % 100")
    assert pdf.shard.nunique() == 8 and skew_ratio(pdf) < 1.06
    assert pdf.sort_values(["shard", "slot"]).k.is_monotonic_increasing


@pytest.mark.parametrize("crowd", ["7L", "NULL"])
def test_hot_key_with_duplicate_ids_is_split_across_shards(spark, crowd):
    key = f"if(id % 3 = 0, {crowd}, xxhash64(id))"
    pdf = run_sharding(spark, key, size="10", doc_id="if(id % 3 = 0, 0, id)")
    assert skew_ratio(pdf) < 1.06


def test_key_group_that_fits_in_one_shard_is_not_split(spark):
    pdf = run_sharding(spark, key="if(id BETWEEN 500 AND 1000, 500, id)", size="10")
    assert pdf[pdf.k == 500].shard.nunique() == 1 and skew_ratio(pdf) < 1.06


def test_oversized_record_gets_own_shard_and_others_stay_balanced(spark):
    pdf = run_sharding(spark, key="id", size="if(id = 5000, 1000000, 10)")
    (oversized_shard,) = pdf[pdf.doc_id == 5000].shard
    others = pdf[pdf.shard != oversized_shard]
    assert (
        len(others) == 5999 and others.shard.nunique() == 7 and skew_ratio(others) < 1.3
    )


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_fewer_rows_than_shards(spark, rows):
    assert (
        run_sharding(spark, key="id", size="int(NULL)", rows=rows).shard.nunique()
        == rows
    )


def test_shards_are_written_in_slot_order(spark, tmp_path, sample_tables):
    assigned = document_shards(spark, sample_tables)
    assert skew_ratio(assigned.toPandas(), "size") < 1.06
    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=40)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select(assigned.columns), assigned)
    first_file = spark.read.parquet(str(tmp_path / "shards" / "shard=3" / "part=0"))
    assert [row.slot for row in first_file.collect()] == list(range(40))
