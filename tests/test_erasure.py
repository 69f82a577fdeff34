"""Erasure from small made-up stored tables, a stop in between, and a repeated request."""

from __future__ import annotations

import pytest

from cohortscope.plans.erasure import erase_students
from cohortscope.sources.store import VersionedTable


@pytest.fixture
def store(spark, tmp_path):
    for name, ids in {"a": [1, 1, 2, 3, None], "b": [2, 4], "c": [5]}.items():
        rows = spark.createDataFrame([(i, name) for i in ids], "id_student bigint, x string")
        VersionedTable(spark, f"{tmp_path}/{name}").commit(rows, "loaded")
    return str(tmp_path)


def counts(df) -> dict:
    return {row.table_name: tuple(row)[1:] for row in df.collect()}


def test_requested_students_go_from_every_version(spark, store):
    requests = spark.createDataFrame([(1,), (1,), (2,), (99,), (None,)], "id_student bigint")
    assert counts(erase_students(spark, store, ["a", "b", "c"], requests)) == {
        "a": (5, 3, 2), "b": (2, 1, 1), "c": (1, 0, 1)}
    left = spark.read.option("recursiveFileLookup", "true").parquet(store)  # old versions too
    assert sorted(r.id_student or 0 for r in left.collect()) == [0, 3, 4, 5]
    assert counts(erase_students(spark, store, ["a", "b", "c"], requests)) == {
        "a": (2, 0, 2), "b": (1, 0, 1), "c": (1, 0, 1)}


def test_a_stopped_run_leaves_whole_tables_and_is_finished_by_the_next(spark, store, monkeypatch):
    requests = spark.createDataFrame([(1,), (2,)], "id_student bigint")

    def stop(self):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "empty_old_versions", stop)
        erase_students(spark, store, ["a", "b"], requests)
    assert VersionedTable(spark, f"{store}/a").current().count() == 2
    assert VersionedTable(spark, f"{store}/b").current().count() == 2
    erase_students(spark, store, ["a", "b"], requests)
    left = spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/a", f"{store}/b")
    assert sorted(r.id_student or 0 for r in left.collect()) == [0, 3, 4]
