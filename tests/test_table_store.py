"""Tables that change together, also when a job stops in between."""

from __future__ import annotations

import pytest

from staffscope.sources.table_store import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_versions_show_all_tables_at_once(spark, tmp_path):
    store = TableStore(f"{tmp_path}/tables")
    assert store.read(spark, "a") is None
    pairs = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "n long, kind string")
    a, b = store.write_by(pairs, "a", "kind"), store.write(pairs, "b")
    assert set(a) == {"x", "y"} and store.read(spark, "a") is None
    assert store.commit(spark, {"a": a, "b": b}) == 1
    assert rows(store.read(spark, "a")) == rows(store.read(spark, "b")) == [(1, "x"), (2, "x"), (3, "y")]
    earlier = store.read(spark, "a")
    store.commit(spark, {"a": store.write_by(pairs.where("n = 1"), "a", "kind")})
    assert rows(store.read(spark, "a")) == [(1, "x"), (3, "y")] and rows(store.read(spark, "a", lambda part: part == "y")) == [(3, "y")]
    assert rows(earlier) == [(1, "x"), (2, "x"), (3, "y")]  # readers keep the version they began with
    store.commit(spark, {"a": store.write(pairs.where("n = 9"), "a")}, replace=True)
    assert store.read(spark, "a").columns == ["n", "kind"] and rows(store.read(spark, "a")) == []
    assert len(rows(store.read(spark, "b"))) == 3


def test_a_second_writer_cannot_take_the_same_version(spark, tmp_path, monkeypatch):
    store = TableStore(str(tmp_path))
    part = store.write(spark.range(3), "a")
    store.commit(spark, {"a": part})
    monkeypatch.setattr(TableStore, "_latest", lambda self, spark: (0, {}))
    with pytest.raises(Exception, match="exist"):
        store.commit(spark, {"a": part})
