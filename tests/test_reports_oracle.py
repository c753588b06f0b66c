"""Feed-cleaning jobs and inventory reports against their reference SQL."""

import pytest

from coldchain.plans import feeds, reports
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    ("perishable_sales", lambda s, d, st: feeds.perishable_sales(s, d, st), feeds.PERISHABLE_SALES_SQL),
    ("chunks", lambda s, d, st: feeds.daily_inventory_chunks(s, d, st), feeds.INVENTORY_ROWS_PER_DAY_SQL),
    ("round_trip", lambda s, d, st: feeds.inventory_chunk_round_trip(s, d, st), feeds.INVENTORY_CHUNK_ROUND_TRIP_SQL),
    ("clean_weather", lambda s, d, st: feeds.clean_weather(s, d, st), feeds.CLEAN_WEATHER_SQL),
    ("combine_weather", lambda s, d, st: feeds.combine_weather_files(s, d, st), feeds.COMBINED_WEATHER_SQL),
    ("promotions", lambda s, d, st: feeds.promotions_by_tenure_bin(s, d, st), feeds.PROMOTIONS_BY_TENURE_BIN_SQL),
    ("response", lambda s, d, st: feeds.promotion_response_by_group(s, d), feeds.PROMOTION_RESPONSE_BY_GROUP_SQL),
    ("load_counts", lambda s, d, st: feeds.load_counts(s, d), feeds.LOAD_COUNTS_SQL),
    ("preprocess", lambda s, d, st: feeds.preprocess_feeds(s, d, st), feeds.PREPROCESS_FEEDS_SQL),
    ("publish", lambda s, d, st: feeds.publish_raw_tables(s, d, st), feeds.PUBLISHED_TABLES_SQL),
    ("store_daily", lambda s, d, st: reports.store_daily_units(s, d), reports.STORE_DAILY_UNITS_SQL),
    ("sell_through", lambda s, d, st: reports.product_sell_through(s, d), reports.PRODUCT_SELL_THROUGH_SQL),
    ("forecast_error", lambda s, d, st: reports.forecast_error_by_product(s, d), reports.FORECAST_ERROR_SQL),
    ("store_forecast_error", lambda s, d, st: reports.forecast_error_by_store(s, d), reports.FORECAST_ERROR_BY_STORE_SQL),
    ("late_rows", lambda s, d, st: reports.late_inventory_rows(s, d), reports.LATE_INVENTORY_ROWS_SQL),
    ("conflicts", lambda s, d, st: reports.conflicting_inventory_readings(s, d), reports.CONFLICTING_READINGS_SQL),
    ("current_stock", lambda s, d, st: reports.current_store_stock(s, d, st), reports.CURRENT_STORE_STOCK_SQL),
    ("top_products", lambda s, d, st: reports.top_inventory_products(s, d), reports.TOP_INVENTORY_PRODUCTS_SQL),
    ("date_quality", lambda s, d, st: reports.sales_date_quality(s, d), reports.SALES_DATE_QUALITY_SQL),
    ("weather_gaps", lambda s, d, st: reports.weather_gaps(s, d), reports.WEATHER_GAPS_SQL),
    ("unmatched", lambda s, d, st: reports.unmatched_inventory_products(s, d), reports.UNMATCHED_INVENTORY_PRODUCTS_SQL),
    ("mismatch", lambda s, d, st: reports.category_mismatch(s, d), reports.CATEGORY_MISMATCH_SQL),
    ("weekly", lambda s, d, st: reports.weekly_category_units(s, d), reports.WEEKLY_CATEGORY_UNITS_SQL),
    ("smoothed", lambda s, d, st: reports.smoothed_demand_forecast(s, d), reports.SMOOTHED_DEMAND_FORECAST_SQL),
    ("arrival_lag", lambda s, d, st: reports.drop_arrival_lag(s, d), reports.DROP_ARRIVAL_LAG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, store, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder, store), sql, folder)
