"""Whole runs against reference SQL, and reruns leave the same tables."""

import pytest

from coldchain.plans import daily
from coldchain.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    ("daily_insights", daily.daily_insights, daily.DAILY_INSIGHTS_SQL),
    ("export", daily.export_result_bundle, daily.EXPORTED_BUNDLE_SQL),
    ("nightly", daily.nightly_refresh, daily.NIGHTLY_REFRESH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, store, name, job, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(job(spark, folder, store), sql, folder)


def test_daily_insights_rerun_adds_no_rows(spark, store):
    folder = data_dir("sf0.01")
    first = [tuple(r) for r in daily.daily_insights(spark, folder, store).collect()]
    sizes = {t: read_table(spark, f"{store}/{t}").count() for t in ("optimized_reorders", "alerts", "quality_report")}
    second = [tuple(r) for r in daily.daily_insights(spark, folder, store).collect()]
    assert first == second
    assert sizes == {t: read_table(spark, f"{store}/{t}").count() for t in sizes}


def test_ingest_and_reorder_without_stored_fact(spark, store):
    rows = {r["step"]: r["row_count"] for r in daily.ingest_and_reorder(spark, data_dir("sf0.001"), store).collect()}
    assert rows["recommend_reorders"] == 0
    assert rows["stream_inventory_drops"] > 0


def test_export_fallback_when_inputs_absent(spark, store, tmp_path):
    empty = tmp_path / "feeds"
    empty.mkdir()
    row = daily.export_result_bundle(spark, str(empty), store).first()
    assert row["status"] == "fallback" and row["fact_records"] == 0


def test_export_requires_input_folder(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        daily.export_result_bundle(spark, str(tmp_path / "missing"), store)
