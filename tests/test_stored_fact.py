"""The quality gate opens the stored fact, and chunk folders read back when empty or missing."""

import pytest

from coldchain.operators.quality import QualityCheckFailed
from coldchain.plans import star
from coldchain.sources.files import read_chunks, write_csv
from tests.conftest import data_dir


def test_gate_fails_on_a_stored_fact_without_product_id(spark, store):
    spark.sql("SELECT 5L stock_quantity").write.parquet(f"{store}/fact_inventory")
    report = star.validate_fact(spark, data_dir("sf0.001"), store).collect()
    assert [(r.unexpected_count, r.success) for r in report] == [(1, False), (0, True)]
    with pytest.raises(QualityCheckFailed):
        star.validate_fact(spark, data_dir("sf0.001"), store, raise_on_failure=True)


def test_chunks_read_back_and_missing_ones_are_told_apart(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path / "chunks"))
    assert read_chunks(spark, str(tmp_path / "chunks"), "*.csv", "id long").count() == 3
    with pytest.raises(FileNotFoundError):
        read_chunks(spark, str(tmp_path / "chunks"), "none*.csv", "id long")
    assert read_chunks(spark, str(tmp_path / "chunks"), "none*.csv", "id long", required=False).count() == 0


def test_reorder_cost_adds_up_over_categories(spark):
    folder = data_dir("sf0.01")
    by_category = star.reorder_cost_by_category(spark, folder).selectExpr(
        "sum(products) n", "sum(reorder_cost) cost").first()
    total = star.recommend_reorders(spark, folder).selectExpr(
        "count(*) n", "sum(if(reorder_status = 'optimal', recommended_reorder * mean_temp, 0)) cost").first()
    assert by_category.n == total.n
    assert by_category.cost == pytest.approx(total.cost)
