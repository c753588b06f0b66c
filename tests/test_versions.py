"""Stored tables with versions: merges by key, stopped writes, and the way back."""

import os

import pytest

from coldchain.sources.versions import VersionedStore


def rows(store, version=None):
    return sorted(tuple(r) for r in store.read("t", version).collect())


def files(root):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(f"{root}/data") for name in names if name.startswith("part-")}


def test_merge_replaces_keys_and_leaves_other_parts_alone(spark, store):
    tables = VersionedStore(spark, store, parts=8)
    first = spark.createDataFrame([(f"k{i}", i) for i in range(40)], "key string, value int")
    tables.merge(first.select("key"), {"t": first})
    before = files(store)
    again = spark.createDataFrame([("k3", 100), ("k3", 100)], "key string, value int")
    assert tables.merge(again.select("key").distinct(), {"t": again}) == 2
    assert rows(tables) == sorted([(f"k{i}", i) for i in range(40) if i != 3] + [("k3", 100)] * 2)
    assert rows(tables, 1) == sorted((f"k{i}", i) for i in range(40))
    # The new version uses all old folders but one, and no file of those has changed.
    old, new = (set(tables.tables(v)["t"].folders) for v in (1, 2))
    assert len(new - old) == 1 and before.items() <= files(store).items()
    # A key without new rows is gone.
    tables.merge(first.select("key"), {"t": first.where("false")})
    assert rows(tables) == [] and tables.read("t").columns == ["key", "value"]


def test_stopped_write_leaves_the_last_version_readable(spark, store):
    tables = VersionedStore(spark, store)
    tables.replace({"t": spark.range(3), "u": spark.range(1)})
    broken = spark.range(100).selectExpr("if(id = 77, raise_error('stopped'), id) as id")
    with pytest.raises(Exception, match="stopped"):
        tables.replace({"u": spark.range(5), "t": broken})
    assert rows(tables) == [(0,), (1,), (2,)] and tables.read("u").count() == 1 and tables.version() == 1


def test_earlier_version_becomes_current_again(spark, store):
    tables = VersionedStore(spark, store)
    for n in (1, 2, 0):
        tables.replace({"t": spark.range(n)})
    assert rows(tables) == [] and tables.restore(2) == 4
    assert rows(tables) == [(0,), (1,)] and rows(tables, 3) == []
    with pytest.raises(ValueError):
        tables.read("t", 9)
