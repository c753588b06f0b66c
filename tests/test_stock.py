"""Decisions about stock: reference SQL, and lots against a day-by-day simulation."""

import random

import duckdb
import pytest

from coldchain.operators import stock as operators
from coldchain.plans import stock
from coldchain.plans.reference_sql import SALES_CTE, iso_date, mdy_date
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    ("replenishment", stock.store_replenishment, stock.STORE_REPLENISHMENT_SQL),
    ("transfers", stock.store_transfers, stock.STORE_TRANSFERS_SQL),
    ("spells", stock.low_stock_spells, stock.LOW_STOCK_SPELLS_SQL),
    ("history", stock.product_history, stock.PRODUCT_HISTORY_SQL),
    ("orders", stock.supplier_orders, stock.SUPPLIER_ORDERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def simulate(lots, demand):
    """Take each day's units one lot after another. Lots are (received, expires, stock)."""
    left = {lot: lot[2] for lot in lots}
    for day in sorted(demand):
        wanted = demand[day]
        for lot in sorted(lots, key=lambda lot: (lot[1], lot[0])):
            if lot[0] <= day <= lot[1]:
                units = min(wanted, left[lot])
                left[lot] -= units
                wanted -= units
    return left


def test_random_lots_match_a_daily_simulation():
    rng = random.Random(2)
    for _ in range(300):
        demand = {day: rng.randint(1, 9) for day in rng.sample(range(30), rng.randint(0, 20))}
        lots = {(a := rng.randint(0, 30), a + rng.randint(-3, 15)): rng.randint(0, 40) for _ in range(rng.randint(1, 8))}
        lots = sorted(((*dates, units) for dates, units in lots.items()), key=lambda lot: (lot[1], lot[0]))
        days = sorted(demand)
        taken = operators.units_taken(*([lot[i] for lot in lots] for i in range(3)), days, [demand[d] for d in days])
        assert [lot[2] - n for lot, n in zip(lots, taken)] == list(simulate(lots, demand).values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lots_of_the_feeds_match_a_daily_simulation(spark, scale):
    folder, demand, lots = data_dir(scale), {}, {}
    con = duckdb.connect()
    for table in ("grocery_sales", "store_inventory"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    for product, day, units in con.execute(f"""SELECT product_id, {iso_date('date')} AS day, sum(greatest(coalesce(units_sold, 0), 0))
            FROM store_inventory WHERE day IS NOT NULL GROUP BY ALL""").fetchall():
        demand.setdefault(product, {})[day] = units
    for product, *lot in con.execute(f"""WITH {SALES_CTE}
            SELECT product_id, date_received, {mdy_date('expiration_date')} AS expires, sum(greatest(coalesce(stock_quantity, 0), 0))
            FROM sales WHERE date_received IS NOT NULL AND expires IS NOT NULL GROUP BY ALL""").fetchall():
        lots.setdefault(product, []).append(tuple(lot))
    last = max(day for days in demand.values() for day in days)
    expected = {(product, *lot, lot[2] - left, left, lot[1] <= last)
                for product, held in lots.items() for lot, left in simulate(held, demand.get(product, {})).items()}
    found = stock.spoilage_by_lot(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(r.units_taken for r in found)
