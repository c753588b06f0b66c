"""Business rules on small hand-made rows, including odd ones (nulls, NaN,
impossible dates, repeated keys), checked against expected values, brute force,
pandas.cut and pandas ffill."""

import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from coldchain.functions.bins import equal_width_bin
from coldchain.functions.dates import parse_mdy_date
from coldchain.functions.risk import stock_risk, waste_risk
from coldchain.functions.text import blank_nulls
from coldchain.operators import clean, quality, reorder, star
from coldchain.sources.lake import append_table, replace_table
from coldchain.sources.tables import read_table


def test_waste_risk_bounds_are_strict(spark):
    rows = [(26.0, 81.0), (25.0, 81.0), (26.0, 80.0), (21.0, 71.0), (20.0, 90.0), (30.0, 70.0),
            (None, 90.0), (float("nan"), 90.0)]
    df = spark.createDataFrame(rows, "t double, h double")
    got = [r[0] for r in df.select(waste_risk("t", "h")).collect()]
    assert got == ["High", "Medium", "Medium", "Medium", "Low", "Low", "Low", "Low"]


def test_stock_only_risk(spark):
    df = spark.createDataFrame([(0,), (4,), (5,), (None,)], "s bigint")
    assert [r[0] for r in df.select(stock_risk("s")).collect()] == ["High", "High", "Low", "Low"]


def test_alerts_need_low_stock_and_high_risk(spark):
    df = spark.createDataFrame([(49, "High"), (50, "High"), (1, "Medium"), (None, "High")],
                               "stock_quantity bigint, predicted_waste_risk string")
    assert [tuple(r) for r in star.low_stock_alerts(df).collect()] == [(49, "High")]


def test_perishable_filter_is_exact(spark):
    df = spark.createDataFrame([("Dairy",), ("dairy",), ("Bakery",), (None,), ("Dairy ",)], "category string")
    assert [r[0] for r in clean.filter_perishables(df).collect()] == ["Dairy"]


def test_month_day_year_dates(spark):
    rows = [("8/6/2024",), ("08/06/2024",), ("2/30/2024",), ("n/a",), (" 7/4/2022",), ("2023-05-04",),
            ("008/06/2024",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_mdy_date("s")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-08-06", "2024-08-06"] + [None] * 6


def test_bins_examples(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (11.0,), (100.0,), (None,)], "x double")
    got = [r[0] for r in df.select(equal_width_bin("x", F.lit(0.0), F.lit(100.0))).collect()]
    assert got == [1, 1, 2, 10, None]
    same = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r[0] for r in same.select(equal_width_bin("x", F.lit(5.0), F.lit(5.0))).collect()] == [5, 5]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=600, allow_nan=False).map(lambda v: round(v, 1)),
                min_size=2, max_size=30))
def test_bins_match_pandas_cut(spark, values):
    lo, hi = min(values), max(values)
    if lo == hi:
        return
    expected = list(pd.cut(pd.Series(values), bins=10, labels=False, include_lowest=True) + 1)
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(equal_width_bin("x", F.lit(lo), F.lit(hi))).collect()]
    assert got == expected


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=40))
def test_forward_fill_matches_pandas(spark, values):
    rows = [(i, i // 4, None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "pos int, bucket int, v double")
    filled = clean.forward_fill(df, ["pos"], ["v"], F.col("bucket"))
    got = [r.v for r in filled.orderBy("pos").collect()]
    expected = pd.Series([None if v is None else float(v) for v in values], dtype="float64").ffill()
    assert [None if (g is None) else g for g in got] == [None if math.isnan(e) else e for e in expected]


def test_forward_fill_example(spark):
    df = spark.createDataFrame([(1, None), (2, 1.0), (3, None), (4, None), (5, 4.0)], "pos int, v double")
    got = [r.v for r in clean.forward_fill(df, ["pos"], ["v"], F.col("pos")).orderBy("pos").collect()]
    assert got == [None, 1.0, 1.0, 1.0, 4.0]


def _fact(spark, rows):
    return spark.createDataFrame(rows, "product_id string, stock_quantity bigint, units_sold bigint, "
                                       "weather_temp double")


def test_reorder_cases(spark):
    rows = [("a", 10, 12, 20.0), ("a", 10, 13, 20.0),           # mean demand 12.5 -> 3
            ("b", 10, 10, 20.0), ("c", 10, 3, 20.0),
            ("d", 1, 2, 20.0), ("d", 1, 2, 20.0), ("d", 2, 3, 20.0),  # 7/3 - 4/3 -> 1, not 2
            ("e", 10, 12, -1.0), ("f", 10, 12, None), ("g", None, 12, 20.0)]
    got = {r.product_id: (r.recommended_reorder, r.reorder_status)
           for r in reorder.recommend_reorders(_fact(spark, rows)).collect()}
    assert got == {"a": (3, "optimal"), "b": (0, "optimal"), "c": (0, "optimal"), "d": (1, "optimal"),
                   "e": (2, "unbounded"), "f": (2, "no_cost"), "g": (None, "no_data")}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 80)), min_size=1, max_size=8))
def test_reorder_is_least_feasible_quantity(spark, pairs):
    rows = [("p", s, d, 20.0) for s, d in pairs]
    q = reorder.recommend_reorders(_fact(spark, rows)).first().recommended_reorder
    mean_s = sum(s for s, _ in pairs)
    mean_d = sum(d for _, d in pairs)
    n = len(pairs)
    brute = next(x for x in range(0, 100) if (x * n + mean_s) >= mean_d)   # q + S >= D on integers
    assert q == brute


def test_fact_join_fans_out_and_weather_repeats(spark):
    sales = spark.createDataFrame(
        [("p", "Dairy", "2024-01-01", 3), ("p", "Dairy", "2024-01-02", 4), ("q", "Dairy", None, 1)],
        "product_id string, category string, date_received string, stock_quantity bigint"
    ).withColumn("date_received", F.to_date("date_received"))
    inventory = spark.createDataFrame([("p", 1), ("p", 2), ("p", 3), ("q", 5)], "product_id string, units_sold bigint")
    weather = spark.createDataFrame([("2024-01-01", 30.0, 90.0), ("2024-01-01", 10.0, 10.0)],
                                    "date string, meantemp double, humidity double"
                                    ).withColumn("date", F.to_date("date"))
    sw = star.sales_with_weather(sales, weather)
    fact = star.fact_inventory(sw, inventory)
    # 2 weather rows x 3 inventory rows for the first receipt, 1 x 3 for the
    # second (no weather), 1 x 1 for q (null date).
    assert fact.count() == 6 + 3 + 1
    weighted = star.weighted_reorder_inputs(star.weighted_fact(sw, inventory)).orderBy("product_id").collect()
    direct = star.fact_reorder_inputs(fact).orderBy("product_id").collect()
    assert [tuple(r) for r in weighted] == [tuple(r) for r in direct]


def test_dim_products_keeps_two_prices(spark):
    sales = spark.createDataFrame([("p", "Milk", "Dairy", "$1.00"), ("p", "Milk", "Dairy", "$1.20"),
                                   ("p", "Milk", "Dairy", "$1.00")],
                                  "product_id string, product_name string, category string, unit_price string")
    assert star.dim_products(sales).count() == 2


def test_quality_gate(spark):
    empty = spark.createDataFrame([], "product_id string, stock_quantity bigint")
    assert quality.verdict(quality.validate_fact(empty))
    one_null = spark.createDataFrame([("p", None), ("q", 3)], "product_id string, stock_quantity bigint")
    assert not quality.verdict(quality.validate_fact(one_null))
    no_id = spark.createDataFrame([(3,)], "stock_quantity bigint")
    assert not quality.verdict(quality.validate_fact(no_id))


def test_replace_with_empty_leaves_readable_table(spark, tmp_path):
    path = str(tmp_path / "alerts")
    replace_table(spark.createDataFrame([(1,)], "a int"), path)
    replace_table(spark.createDataFrame([], "a int"), path)
    assert read_table(spark, path).count() == 0


def test_appended_rows_add_up(spark, tmp_path):
    path = str(tmp_path / "log")
    for _ in range(2):
        append_table(spark.createDataFrame([(1,), (2,)], "a int"), path)
    assert sorted(r.a for r in read_table(spark, path).collect()) == [1, 1, 2, 2]


def test_blank_nulls_writes_missing_values_as_empty_text(spark):
    df = spark.createDataFrame([(None, None, None), (1, " x", 2.5)], "a int, b string, c double")
    assert [tuple(r) for r in blank_nulls(df).collect()] == [("", "", ""), ("1", " x", "2.5")]
    assert [tuple(r) for r in blank_nulls(df, ["b"]).collect()] == [(None, "", None), (1, " x", 2.5)]


def test_available_columns_are_selected_and_missing_ones_fail_when_strict(spark):
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    assert clean.select_available(df, ["a", "b", "c"]).columns == ["a", "b"]
    with pytest.raises(AnalysisException):
        clean.select_available(df, ["a", "c"], strict=True)
