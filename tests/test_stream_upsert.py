"""Streamed versions that arrive late, twice, without a key or after a stop, and tables continued from a stored one."""

from __future__ import annotations

import pytest

from shopflow.streaming import upsert

SCHEMA = "id long, changed long, value string"


@pytest.fixture
def load(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema

    def run(rows=None, target="target", base=None):
        if rows is not None:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/incoming")
        table = upsert.incremental_ingest(spark, f"{tmp_path}/incoming", f"{tmp_path}/{target}", f"{tmp_path}/{target}_position", schema,
                                          "id", "changed", base)
        return table, sorted(tuple(row) for row in table.collect())

    return run


def test_newest_version_wins_in_any_order(load):
    first = [(k, 1, "old") for k in range(50)]
    assert load(first)[1] == first
    update = [(7, 2, "new"), (8, 0, "late"), (60, None, "untimed"), (None, 3, "no key")]
    want = sorted([*(row for row in first if row[0] != 7), (7, 2, "new"), (60, None, "untimed")])
    assert load(update)[1] == want
    assert load(update)[1] == want
    assert load()[1] == want


def test_a_stopped_load_resumes(load, monkeypatch):
    """A load that stops after storing its versions, but before answering, stores none of them twice."""
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped after the append")
        patch.setattr(upsert, "newest_versions", stop)
        with pytest.raises(RuntimeError):
            load([(1, 1, "a"), (2, 1, "b")])
    assert load([(2, 2, "c")])[1] == [(1, 1, "a"), (2, 2, "c")]


def test_a_stored_table_is_continued_in_a_new_folder(spark, load, tmp_path):
    load([(1, 5, "a"), (2, 5, "b")])[0].write.parquet(f"{tmp_path}/stored")
    base = spark.read.parquet(f"{tmp_path}/stored")
    assert load([(1, 4, "late"), (2, 5, "tie"), (3, 1, "c")], "later", base)[1] == [(1, 5, "a"), (2, 5, "b"), (3, 1, "c")]


def test_nothing_stored_and_nothing_incoming(load):
    assert load([])[1] == []
