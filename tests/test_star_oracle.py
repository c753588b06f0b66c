"""Star-schema jobs against their reference SQL at sf0.01."""

import pytest

from coldchain.plans import star
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    ("fact", lambda s, d, st: star.build_star_schema(s, d, st), star.FACT_INVENTORY_SQL),
    ("stock_only", lambda s, d, st: star.stock_only_risk(s, d), star.STOCK_ONLY_FACT_SQL),
    ("dim_products", lambda s, d, st: star.dim_products(s, d, st), star.DIM_PRODUCTS_SQL),
    ("dim_dates", lambda s, d, st: star.dim_dates(s, d, st), star.DIM_DATES_SQL),
    ("unit_totals", lambda s, d, st: star.product_unit_totals(s, d, st), star.PRODUCT_UNIT_TOTALS_SQL),
    ("reorders", lambda s, d, st: star.recommend_reorders(s, d, st), star.RECOMMENDED_REORDERS_SQL),
    ("alerts", lambda s, d, st: star.refresh_alerts(s, d, st), star.ALERTS_SQL),
    ("quality", lambda s, d, st: star.validate_fact(s, d, st), star.FACT_QUALITY_REPORT_SQL),
    ("category_risk", lambda s, d, st: star.category_risk_summary(s, d), star.CATEGORY_RISK_SUMMARY_SQL),
    ("risk_mix", lambda s, d, st: star.risk_mix_by_day(s, d), star.RISK_MIX_BY_DAY_SQL),
    ("no_weather", lambda s, d, st: star.products_without_weather(s, d), star.PRODUCTS_WITHOUT_WEATHER_SQL),
    ("dashboard", lambda s, d, st: star.inventory_dashboard_view(s, d), star.INVENTORY_DASHBOARD_VIEW_SQL),
    ("kpis", lambda s, d, st: star.inventory_kpis(s, d), star.INVENTORY_KPIS_SQL),
    ("reorder_view", lambda s, d, st: star.reorder_view(s, d), star.REORDER_VIEW_SQL),
    ("reorder_chart", lambda s, d, st: star.reorder_chart_data(s, d), star.REORDER_CHART_DATA_SQL),
    ("alerts_view", lambda s, d, st: star.alerts_view(s, d), star.ALERTS_VIEW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, store, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder, store), sql, folder)
