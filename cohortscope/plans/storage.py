"""Loading, storing and exporting: the batch job and its storage steps.

``run_early_alert_job`` is the whole batch run: raw course tables in, the six derived tables
stored (reusing any already stored), every enrolment scored, four dashboard CSV exports and
the validation reports out.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope import __version__
from cohortscope.config import EARLY_CUTOFF_DAY
from cohortscope.operators import funnel, reports, scoring
from cohortscope.plans.ingest import csv_paths, ingest_csv_tables, null_cells
from cohortscope.plans.products import (DERIVED_TABLES, build_assessment_summary,
                                        build_cohort_trends, build_derived, build_funnel_summary,
                                        build_scores, risk_from_derived)
from cohortscope.schemas import DERIVED_SCHEMAS, EXPORT_SCHEMAS, INPUT_SCHEMAS
from cohortscope.session import checkpoint_dir, output_dir, stable_dir
from cohortscope.sources.csv import read_csv_export, same_rows, write_csv
from cohortscope.sources.store import (fingerprint, is_complete, list_tables, mark_complete,
                                       write_once)
from cohortscope.sources.tables import Inputs, load_inputs, register_inputs, table_path

EXPORTS = ("student_risk", "funnel_summary", "cohort_trends", "assessment_summary")


# Jobs that one step submits together; tasks of one fill the cores that another leaves idle.
JOBS_AT_ONCE = 4


class JobFailed(RuntimeError):
    """A step of the batch job failed; nothing the step wrote is reported as done."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step


def _together(step: Callable, names: Iterable[str]) -> list:
    """The results of ``step`` for each name, a few at a time; the first failure is raised."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return list(pool.map(step, names))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven inputs with their declared schemas, register each under its name
    (replacing an earlier table of that name) and report rows and columns per table."""
    inputs = load_inputs(spark, data_dir)
    register_inputs(spark, inputs)
    return _union([
        spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(INPUT_SCHEMAS[name].fields)).cast("int").alias("n_columns"))
        for name in INPUT_SCHEMAS])


def store_derived(t: Inputs, target: str, cutoff_day: int = EARLY_CUTOFF_DAY) -> dict[str, bool]:
    """Store the six derived tables under ``target``, skipping any already stored in full.

    A rerun after a stop writes only the missing ones. Use :func:`derived_dir` for a target that
    belongs to these inputs and this cutoff alone.
    """
    derived = build_derived(t, cutoff_day)
    return dict(zip(DERIVED_TABLES, _together(
        lambda name: write_once(derived[name], f"{target}/{name}"), DERIVED_TABLES)))


def derived_dir(spark: SparkSession, folder: str, input_paths: list[str],
                cutoff_day: int = EARLY_CUTOFF_DAY) -> str:
    """The place under ``folder`` for tables derived from these very input files and cutoff.

    Other inputs, changed or added files, another cutoff or another version of this package
    lead to another place, so stored tables are never reused for what they were not made from.
    """
    return f"{folder}/{fingerprint(spark, input_paths, cutoff_day, __version__)}"


def parquet_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in INPUT_SCHEMAS]


def read_stored(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return {name: spark.read.schema(DERIVED_SCHEMAS[name]).parquet(f"{target}/{name}")
            for name in DERIVED_TABLES}


def materialize_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the six derived tables durably; per table its stored rows and whether this run
    wrote it. The location belongs to the input files, so a second run writes nothing."""
    target = derived_dir(spark, f"{output_dir(spark)}/derived", parquet_paths(data_dir))
    written = store_derived(load_inputs(spark, data_dir), target)
    stored = read_stored(spark, target)
    return _union([
        stored[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(written[name]).alias("written"))
        for name in DERIVED_TABLES])


def write_exports(products: dict[str, DataFrame], target: str, mark: bool = True) -> None:
    """Write each product as a headed CSV folder under ``target``, replacing an earlier one,
    with columns in the export schema's order. Without ``mark`` no folder says that it is
    complete."""
    _together(lambda name: write_csv(
        products[name].select(*[f.name for f in EXPORT_SCHEMAS[name].fields]),
        f"{target}/{name}", mark=mark), products)


def read_exports(spark: SparkSession, target: str, names=EXPORTS) -> dict[str, DataFrame]:
    return {name: read_csv_export(spark, f"{target}/{name}", EXPORT_SCHEMAS[name])
            for name in names}


def export_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard products as CSV and confirm them by reading them back."""
    checkpoint_dir(spark)
    t = load_inputs(spark, data_dir)
    # Stored once: the export and the comparison with it read the same rows.
    summary = build_assessment_summary(t).checkpoint()
    products = {
        "student_risk": scoring.student_risk(build_scores(t), summary).checkpoint(),
        "funnel_summary": build_funnel_summary(t).checkpoint(),
        "cohort_trends": build_cohort_trends(t).checkpoint(),
        "assessment_summary": summary,
    }
    target = stable_dir(spark, "exports", data_dir)
    write_exports(products, target)
    back = read_exports(spark, target)
    return _union([
        back[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("output_name"), "n_rows",
            F.lit(len(back[name].columns)).cast("int").alias("n_columns"),
            same_rows(back[name], products[name]).scalar().alias("round_trip"))
        for name in EXPORTS])


def validation_reports(
    inputs: dict[str, DataFrame], derived: dict[str, DataFrame], risk: DataFrame
) -> dict[str, DataFrame]:
    """The run's validation reports, by name."""
    return {
        "table_shapes": reports.table_shapes({**inputs, **derived, "student_risk": risk}),
        "score_summary": reports.score_summary(risk),
        "null_counts": reports.null_counts(risk),
        "coverage_counts": reports.coverage_counts(risk),
        "tier_distribution": reports.tier_distribution(risk),
        "outcome_by_tier": reports.outcome_by_tier(risk),
        "funnel_violations": funnel.funnel_violations(derived["funnel_summary"]),
    }


def latest_exports(spark: SparkSession, output_dir: str) -> str | None:
    """The folder of the newest finished run's exports under a job's ``output_dir``."""
    exports = f"{output_dir.rstrip('/')}/exports"
    finished = list_tables(spark, exports)
    return f"{exports}/{max(finished)}" if finished else None


def _confirm(spark: SparkSession, written: dict[str, DataFrame], target: str) -> list[tuple]:
    """Name, rows, columns and missing cells of each export as read back, once its rows are found to
    be as many as those it was written from."""
    exports = read_exports(spark, target)

    def confirm(name: str) -> tuple:
        df = exports[name]
        n_rows, n_nulls = df.agg(F.count(F.lit(1)), null_cells(df)).first()
        expected = written[name].count()
        if n_rows != expected:
            raise ValueError(f"{name}: {n_rows} rows read back, {expected} written")
        return name, n_rows, len(df.columns), n_nulls

    return _together(confirm, EXPORTS)


def run_early_alert_job(
    spark: SparkSession, input_dir: str, output_dir: str, cutoff_day: int = EARLY_CUTOFF_DAY,
    from_csv: bool = False,
) -> DataFrame:
    """The whole batch run.

    1. load the seven inputs by name with declared schemas, from Parquet or, with ``from_csv``,
       from headed CSV files, which are stored as typed tables first;
    2. store the six derived tables under ``output_dir/derived``, reusing those stored from the
       same input files with the same cutoff;
    3. score and tier every enrolment from the stored tables, and store the scores beside them;
    4. write the four exports into a folder of this run, ``output_dir/exports/<run>``, and read
       them back;
    5. write the validation reports under ``output_dir/reports/<run>``;
    6. mark the run's exports as complete, which makes them those of :func:`latest_exports`.

    Exports of earlier runs stay readable all the while and afterwards. Returns one row per export
    as read back, with its missing cells. A failing step raises :class:`JobFailed` naming the step,
    and no export of this run is marked as complete.
    """
    output_dir = output_dir.rstrip("/")
    run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    export_dir = f"{output_dir}/exports/{run}"
    step = "load"
    try:
        if from_csv:
            paths = list(csv_paths(spark, input_dir).values())
            typed = derived_dir(spark, f"{output_dir}/inputs", paths)
            for name, df in ingest_csv_tables(spark, input_dir).items():
                write_once(df, table_path(typed, name))
            inputs = load_inputs(spark, typed)
        else:
            paths = parquet_paths(input_dir)
            inputs = load_inputs(spark, input_dir)
        register_inputs(spark, inputs)
        step = "derive"
        stored_dir = derived_dir(spark, f"{output_dir}/derived", paths, cutoff_day)
        store_derived(inputs, stored_dir, cutoff_day)
        stored = read_stored(spark, stored_dir)
        step = "score"
        risk_path = f"{stored_dir}/student_risk"
        if not is_complete(spark, risk_path):
            write_once(risk_from_derived(stored), risk_path)
        risk = spark.read.schema(EXPORT_SCHEMAS["student_risk"]).parquet(risk_path)
        step = "export"
        products = {"student_risk": risk} | {name: stored[name] for name in EXPORTS[1:]}
        write_exports(products, export_dir, mark=False)
        found = _confirm(spark, products, export_dir)
        step = "validate"
        found_reports = validation_reports(inputs.as_dict(), stored, risk)
        _together(lambda name: found_reports[name].write.mode("error").parquet(
            f"{output_dir}/reports/{run}/{name}"), found_reports)
        step = "release"
        mark_complete(spark, export_dir)
    except Exception as exc:
        raise JobFailed(step, exc) from exc
    return spark.createDataFrame(
        found, "output_name string, n_rows bigint, n_columns int, n_null_cells bigint")


def early_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run over ``data_dir`` with the default day-30 cutoff, writing under the
    session's output folder (stable per input folder, so a rerun reuses stored tables)."""
    return run_early_alert_job(spark, data_dir, stable_dir(spark, "early_alert", data_dir)).drop(
        "n_null_cells")
