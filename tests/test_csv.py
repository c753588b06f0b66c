"""Inventory stored as CSV chunks. The odd texts are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from coldchain import config
from coldchain.plans import feeds
from coldchain.sources.files import read_chunks
from tests.conftest import data_dir


def test_odd_texts_survive_csv_and_no_perishables_give_no_chunks(spark, tmp_path):
    inventory = spark.read.parquet(f"{data_dir('sf0.001')}/store_inventory.parquet").where("category = 'Dairy'").limit(6)
    odd = F.array(*map(F.lit, ['a "b", c', " padded ", "two\nlines", "back\\", "", 'x"']))
    rows = inventory.withColumn("region", odd[F.monotonically_increasing_id().cast("int") % 6])
    rows.coalesce(1).write.parquet(str(tmp_path / "feeds/store_inventory.parquet"))
    found = feeds.inventory_chunk_round_trip(spark, str(tmp_path / "feeds"), str(tmp_path / "store")).collect()
    assert sum(r.source_rows for r in found) == sum(r.stored_rows for r in found) == 6
    assert all(r.missing_rows == r.extra_rows == 0 for r in found)
    rows.where("false").write.parquet(str(tmp_path / "none/store_inventory.parquet"))
    assert feeds.inventory_chunk_round_trip(spark, str(tmp_path / "none"), str(tmp_path / "other")).count() == 0


def test_a_missing_required_dataset_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_chunks(spark, str(tmp_path), "*.csv", "a string")


def test_rows_are_compared_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "ROWS_COMPARED_AT_ONCE", 10)
    found = feeds.inventory_chunk_round_trip(spark, data_dir("sf0.001"), str(tmp_path))
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/store_inventory.parquet").where(
        F.col("category").isin(list(config.PERISHABLE_CATEGORIES))).count()
    assert f", {-(-rows // 10)}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.agg(F.sum("source_rows"), F.sum("missing_rows"), F.sum("extra_rows")).first()[:] == (rows, 0, 0)
