"""Global row numbers: exact order, a permutation of 1..N, independent of the
input partitioning; and the positional joins."""

import pytest

from coldchain.operators.ordering import leading_rows, position_aligned_pairs, with_row_id
from coldchain.plans import reports
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_global_row_numbers_match_reference(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(reports.global_row_numbers(spark, folder), reports.GLOBAL_ROW_NUMBERS_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_position_aligned_join_matches_reference(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(reports.position_aligned_join(spark, folder), reports.POSITION_ALIGNED_SQL, folder)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_row_ids_do_not_depend_on_partitioning(spark, partitions):
    rows = [(k % 5, None if k % 7 == 0 else f"v{k % 3}") for k in range(200)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(partitions)
    got = sorted((r.row_id, r.k, r.v) for r in with_row_id(df, ["k", "v"], partitions=partitions).collect())
    assert [g[0] for g in got] == list(range(1, 201))
    keys = [(g[1], g[2] is not None, g[2] or "") for g in got]
    assert keys == sorted(keys)


def test_identical_rows_spread_over_partitions(spark):
    # One repeated row makes up most of the table.
    df = spark.createDataFrame([(1, "same")] * 500 + [(k, "x") for k in range(50)], "k int, v string")
    numbered = with_row_id(df, ["k", "v"], partitions=8)
    assert sorted(r.row_id for r in numbered.collect()) == list(range(1, 551))


def test_position_pairs_cut_to_shorter_side(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "a int")
    right = spark.createDataFrame([(10,), (20,)], "a int")
    rows = sorted(tuple(r) for r in position_aligned_pairs(left, right).collect())
    assert rows == [(1, 1, 10), (2, 2, 20)]


def test_only_rows_that_can_find_a_partner_are_sorted(spark):
    many = spark.createDataFrame([(None, 0), *[(f"file {k // 10}", k) for k in range(100)]], "name string, k int")
    assert sorted(r.k for r in leading_rows(many, "name", 12).collect()) == [0, *range(20)]
    assert [leading_rows(many, "name", n).count() for n in (0, 1, 11, 101, 102)] == [1, 1, 11, 101, 101]
    few = spark.createDataFrame([(k,) for k in range(12)], "a int")
    assert sorted(tuple(r) for r in position_aligned_pairs(few, many).collect()) == [
        (1, 0, None, 0), *[(k + 2, k + 1, f"file {k // 10}", k) for k in range(11)]]


def test_rank_aligned_join_pairs_each_rank_once(spark):
    from coldchain.operators import clean
    from coldchain.plans.context import context
    folder = data_dir("sf0.001")
    ctx = context(spark, folder)
    sales = clean.perishable_sales(ctx.sales()).count()
    inventory = clean.perishable_inventory(ctx.inventory()).count()
    df = reports.rank_aligned_join(spark, folder)
    ids = sorted(r.row_id for r in df.select("row_id").collect())
    assert ids == list(range(1, min(sales, inventory) + 1))
