"""Data-quality queries over a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators import quality
from cohortscope.session import fresh_dir
from cohortscope.sources.tables import load_inputs


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input column: missing, distinct and repeated-row counts."""
    return quality.input_quality_report(load_inputs(spark, data_dir).as_dict())


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose parent enrolment, assessment or resource is missing."""
    t = load_inputs(spark, data_dir)
    return quality.orphan_records(t.student_info, t.student_registration, t.student_assessment,
                                  t.assessments, t.student_vle, t.vle)


def write_quarantine(split: dict[str, DataFrame], target: str) -> None:
    """Write each fact table once, its rows in one folder per reason: the clean copy is
    ``<target>/<table>/reason=clean``, all other folders are quarantine."""
    for name, df in split.items():
        df.write.mode("error").partitionBy("reason").parquet(f"{target}/{name}")


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fact tables into clean and quarantined rows; rows per table and reason.

    The tables are written under a new folder of the output location; the counts are read back
    from what was written.
    """
    t = load_inputs(spark, data_dir)
    split = quality.quarantine_split(t.student_info, t.student_registration,
                                     t.student_assessment, t.assessments, t.student_vle, t.vle)
    target = fresh_dir(spark, "quarantine")
    write_quarantine(split, target)
    out = None
    for name, df in split.items():
        stored = spark.read.schema(df.schema).parquet(f"{target}/{name}")
        part = stored.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "reason", "n_rows")
        out = part if out is None else out.unionByName(part)
    return out
