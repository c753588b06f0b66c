"""The incremental refresh against reference SQL and against full rebuilds."""

import pytest

from coldchain.functions.dates import parse_iso_date
from coldchain.plans import star
from coldchain.plans.incremental import CHANGED_REORDERS_SQL, incremental_refresh, refreshed_store
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def _assert_tables_equal_a_rebuild(spark, folder, store):
    refreshed = refreshed_store(spark, folder, store)
    assert_same_rows(refreshed.read("fact_inventory"), star.FACT_INVENTORY_SQL, folder)
    assert_same_rows(refreshed.read("reorders"), star.RECOMMENDED_REORDERS_SQL, folder)
    assert_same_rows(refreshed.read("alerts"), star.ALERTS_SQL, folder)
    return refreshed.version()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_newest_day_is_added_once(spark, store, scale):
    folder = data_dir(scale)
    assert_same_rows(incremental_refresh(spark, folder, store), CHANGED_REORDERS_SQL, folder)
    version = _assert_tables_equal_a_rebuild(spark, folder, store)
    assert_same_rows(incremental_refresh(spark, folder, store), CHANGED_REORDERS_SQL, folder)
    assert _assert_tables_equal_a_rebuild(spark, folder, store) == version


def test_days_that_were_missed_are_made_up_for(spark, store, tmp_path):
    """Feeds as they were at the end of three days, the last one days after the others."""
    source = data_dir("sf0.001")
    for until in ("2023-06-01", "2023-06-02", "2023-06-20"):
        folder = tmp_path / until
        folder.mkdir()
        for feed in ("grocery_sales", "weather_readings"):
            (folder / f"{feed}.parquet").symlink_to(f"{source}/{feed}.parquet")
        readings = spark.read.parquet(f"{source}/store_inventory.parquet").toPandas()
        readings[readings.file_name.str[-14:-4] <= until].to_parquet(folder / "store_inventory.parquet")
        assert_same_rows(incremental_refresh(spark, str(folder), store), CHANGED_REORDERS_SQL, str(folder))
        _assert_tables_equal_a_rebuild(spark, str(folder), store)


def test_files_without_a_day_are_loaded_and_change_nothing(spark, store, tmp_path):
    source = data_dir("sf0.001")
    for feed in ("grocery_sales", "weather_readings"):
        (tmp_path / f"{feed}.parquet").symlink_to(f"{source}/{feed}.parquet")
    readings = spark.read.parquet(f"{source}/store_inventory.parquet").toPandas()
    readings.assign(file_name="readings.csv").to_parquet(tmp_path / "store_inventory.parquet")
    assert incremental_refresh(spark, str(tmp_path), store).count() == 0
    _assert_tables_equal_a_rebuild(spark, str(tmp_path), store)


def test_days_are_parsed_without_a_formatter(spark):
    """Every reading's day is parsed, and a formatter takes four times as long."""
    texts = ["2024-02-29", "2023-02-29", "2023-13-01", " 2023-01-01", "2023-1-1", "2023-01-01T00", "", None]
    days = spark.createDataFrame([(t,) for t in texts], "day string").select(parse_iso_date("day").alias("day"))
    assert [r.day and str(r.day) for r in days.collect()] == ["2024-02-29", *[None] * 7]
    assert "gettimestamp" not in days._jdf.queryExecution().optimizedPlan().toString()
