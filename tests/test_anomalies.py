"""Numbers outside the usual range of their column."""

import json

import pytest

from coldchain.operators.anomalies import usual_ranges
from coldchain.plans.anomalies import FEED_ANOMALIES_SQL, feed_anomalies
from coldchain.sources.versions import VersionedStore
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql_and_keeps_the_rows(spark, scale, store):
    found = feed_anomalies(spark, data_dir(scale), store)
    assert_same_rows(found, FEED_ANOMALIES_SQL, data_dir(scale))
    rows = VersionedStore(spark, f"{store}/anomalies").read("rows").collect()
    assert len(rows) == sum(r.anomalies for r in found.collect())
    assert all(float(json.loads(r.row)[r.column_name]) == r.value for r in rows)


@pytest.mark.parametrize("values,low,high", [([5], 5, 5), ([1, 2], 1, 2), ([4, 3, 2, 1], 1, 3), ([1, 1, 1, 1, 9], 1, 1)])
def test_quartiles_are_values_of_the_column(spark, values, low, high):
    frame = spark.createDataFrame([("a", float(v)) for v in values] + [("a", None), ("b", 7.0), ("c", None)], "k string, value double")
    rows = {r.k: r for r in usual_ranges(frame, ["k"]).collect()}
    assert (rows["a"].value_count, rows["a"].lower_quartile, rows["a"].upper_quartile) == (len(values), low, high)
    assert rows["b"].lower_quartile == 7 and set(rows) == {"a", "b"}
