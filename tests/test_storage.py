"""Storage steps: write-once tables, CSV round trips and the batch job."""

from __future__ import annotations

import os

import pytest

from cohortscope.plans import storage
from cohortscope.session import output_dir
from cohortscope.sources.store import VersionedTable, write_once
from tests.conftest import assert_same_rows, copy_of, data_dir
from tests.queries import query_function


def test_write_once_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "t")
    assert write_once(spark.range(3), path)
    assert not write_once(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_versioned_table_skips_applied_change(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"))
    assert table.commit(spark.range(2), "a")
    assert not table.commit(spark.range(9), "a")
    assert table.commit(spark.range(4), "b")
    assert table.applied() == ["a", "b"] and table.current().count() == 4


def total_clicks(spark, out: str) -> int:
    return storage.read_exports(spark, storage.latest_exports(spark, out))["student_risk"].agg(
        {"early_total_clicks": "sum"}).first()[0]


def test_batch_job_derives_anew_for_other_inputs(spark, tmp_path):
    folder, out = copy_of("sf0.001", str(tmp_path / "in")), str(tmp_path / "job")
    storage.run_early_alert_job(spark, folder, out, cutoff_day=30)
    month, derived = total_clicks(spark, out), os.listdir(f"{out}/derived")
    storage.run_early_alert_job(spark, folder, out, cutoff_day=30)
    assert os.listdir(f"{out}/derived") == derived  # unchanged: reused
    storage.run_early_alert_job(spark, folder, out, cutoff_day=7)
    assert total_clicks(spark, out) < month
    clicks = spark.read.parquet(f"{folder}/student_vle.parquet").limit(100).toPandas()
    clicks.to_parquet(f"{folder}/student_vle.parquet")
    storage.run_early_alert_job(spark, folder, out, cutoff_day=30)
    assert total_clicks(spark, out) < month


@pytest.fixture(scope="module")
def finished_job(spark, tmp_path_factory):
    """A job's output folder after one good run, and what the run returned."""
    out = str(tmp_path_factory.mktemp("finished"))
    return out, storage.run_early_alert_job(spark, data_dir("sf0.001"), out).collect()


@pytest.mark.parametrize("step, broken", [
    ("load", "register_inputs"), ("derive", "store_derived"), ("score", "is_complete"),
    ("export", "read_exports"), ("validate", "validation_reports"), ("release", "mark_complete")])
def test_failed_batch_job_leaves_earlier_exports(spark, monkeypatch, finished_job, step, broken):
    def fail(*args, **kwargs):
        raise ValueError("stopped by the test")

    out, _ = finished_job
    exports, clicks = storage.latest_exports(spark, out), total_clicks(spark, out)
    monkeypatch.setattr(storage, broken, fail)
    with pytest.raises(storage.JobFailed, match=step):
        storage.run_early_alert_job(spark, data_dir("sf0.001"), out)
    monkeypatch.undo()
    assert storage.latest_exports(spark, out) == exports and total_clicks(spark, out) == clicks
    for run in os.listdir(f"{out}/exports"):  # nothing of the failed run claims to be complete
        marks = [name for name, _, files in os.walk(f"{out}/exports/{run}") if "_SUCCESS" in files]
        assert marks == ([exports] if exports.endswith(run) else [])


def test_batch_job_exports_the_products(spark, finished_job):
    out, returned = finished_job
    latest = storage.latest_exports(spark, out)
    exports = storage.read_exports(spark, latest)
    found = {row.output_name: tuple(row)[1:] for row in returned}
    for name in storage.EXPORTS:
        want = query_function(name)(spark, data_dir("sf0.001"))
        assert_same_rows(exports[name].collect(), want.collect())
        cells = [value for row in want.collect() for value in row]
        assert found[name] == (want.count(), len(want.columns), cells.count(None))
    reports = f"{out}/reports/{os.path.basename(latest)}"
    for name in os.listdir(reports):
        want = query_function(name)(spark, data_dir("sf0.001"))
        assert_same_rows(spark.read.parquet(f"{reports}/{name}").collect(),
                         want.collect())


def test_stored_tables_are_reused_and_missing_ones_added(spark, tmp_path):
    folder = copy_of("sf0.001", str(tmp_path / "in"))
    first = storage.materialize_derived_tables(spark, folder).collect()
    assert {row.table_name: row.n_rows for row in first} == {
        name: query_function(name)(spark, folder).count() for name in storage.DERIVED_TABLES}
    assert all(row.written for row in first)
    target = storage.derived_dir(spark, f"{output_dir(spark)}/derived",
                                 storage.parquet_paths(folder))
    os.remove(f"{target}/cohort_trends/_SUCCESS")  # as if the run had stopped while writing it
    for missing in ({"cohort_trends"}, set()):
        again = storage.materialize_derived_tables(spark, folder).collect()
        assert [tuple(row)[:2] for row in again] == [tuple(row)[:2] for row in first]
        assert {row.table_name for row in again if row.written} == missing


def test_write_once_replaces_what_a_stopped_run_left(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    os.remove(f"{path}/_SUCCESS")
    assert write_once(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_batch_job_reports_failure(spark, tmp_path):
    with pytest.raises(storage.JobFailed) as err:
        storage.run_early_alert_job(spark, str(tmp_path / "missing"), str(tmp_path / "o"))
    assert err.value.step == "load"
