"""Streaming jobs: results against reference SQL, and restarts add nothing."""

import pytest

from coldchain.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    ("events", jobs.stream_inventory_drops, jobs.CHUNK_EVENTS_SQL),
    ("lines", jobs.parse_inventory_drops, jobs.PARSED_LINES_SQL),
    ("units", jobs.stream_units_by_store_day, jobs.UNITS_BY_STORE_DAY_SQL),
    ("late", jobs.stream_late_lines, jobs.LATE_LINES_SQL),
    ("alerts", jobs.stream_fact_alerts, jobs.STREAM_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_and_restart_adds_nothing(spark, store, scale, name, job, sql):
    folder = data_dir(scale)
    first = job(spark, folder, store)
    assert_same_rows(first, sql, folder)
    again = job(spark, folder, store)
    assert again.count() == first.count()


def test_quarantine_keeps_bad_lines_with_reason(spark, store):
    folder = data_dir("sf0.01")
    jobs.parse_inventory_drops(spark, folder, store)
    bad = jobs.quarantine(spark, folder, store)
    assert bad.count() > 0
    assert bad.where("reason IS NULL OR line IS NULL OR line_number < 2").count() == 0


HEADER = ("Date,Store_ID,Product ID,Category,Region,Inventory Level,Units Sold,Units Ordered,Demand Forecast,"
          "Price,Discount,Weather Condition,Holiday/Promotion,Competitor Pricing,Other Name")
LINE = "2023-01-02,S1,P1,Dairy,East,{},1,2,{},1.0,0,Sunny,0,,Winter{}"


def _land(spark, folder, name, lines):
    body = "\n".join([HEADER, *lines])
    spark.sql(f"SELECT '{name}' file_name, timestamp_ntz'2023-01-03 00:00:00' landed_at").selectExpr(
        "*", f"'{body}' body").write.mode("append").parquet(f"{folder}/inventory_drops.parquet")


def test_table_folder_of_part_files_is_read_incrementally(spark, store, tmp_path):
    # Chunk lines made up for this test.
    folder = str(tmp_path)
    _land(spark, folder, "inventory_chunk_1_2023-01-02.csv", [LINE.format(5, "1e3", "")])
    _land(spark, folder, "other.csv", [LINE.format("9" * 25, 1, ""), LINE.format(1, 1, ",x"), LINE.format("", "", "")])
    assert jobs.stream_inventory_drops(spark, folder, store).count() == 1
    rows = jobs.parse_inventory_drops(spark, folder, store)
    assert sorted((r.file_name, r.line_number, r.demand_forecast) for r in rows.collect()) == [
        ("inventory_chunk_1_2023-01-02.csv", 2, 1000.0), ("other.csv", 4, None)]
    bad = jobs.quarantine(spark, folder, store)
    assert sorted((r.line_number, r.reason) for r in bad.collect()) == [
        (2, "not_integer:inventory_level"), (3, "field_count")]
    _land(spark, folder, "inventory_chunk_2_2023-01-03.csv", [LINE.format(5, 1, "")])
    assert jobs.stream_inventory_drops(spark, folder, store).count() == 2
    assert jobs.parse_inventory_drops(spark, folder, store).count() == 3
    assert jobs.stream_units_by_store_day(spark, folder, store).first().lines == 3
    assert jobs.stream_late_lines(spark, folder, store).count() == 3
    _land(spark, folder, "inventory_chunk_2_2023-01-03.csv", [LINE.format(5, 1, "")])  # delivered again
    _land(spark, folder, "inventory_chunk_3_2023-01-09.csv", [])
    late = {r.file_name: (r.lines, r.late_lines, r.max_days_late) for r in jobs.stream_late_lines(spark, folder, store).collect()}
    assert late == {"inventory_chunk_1_2023-01-02.csv": (1, 0, None), "other.csv": (1, 0, None),
                    "inventory_chunk_2_2023-01-03.csv": (1, 1, 1), "inventory_chunk_3_2023-01-09.csv": (0, 0, None)}
