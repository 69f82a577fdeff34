"""Data-quality checks: column profiles, orphan rows and a clean / quarantine split.

Existence checks join fact rows to distinct parent keys. Where only counts are needed, facts
are first counted per key, so a key holding many rows costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.config import COHORT, ENROLMENT
from cohortscope.operators.joins import broadcast_if_small


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, NULL cells, distinct non-NULL values, repeated rows.

    Rows are first grouped as wholes, which gives the repeated ones; the columns are then
    profiled in one aggregation over the groups, weighted by their copies.
    """
    cols = df.columns
    aggs = [F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_groups")]
    for i, column in enumerate(cols):
        c = F.col(f"`{column}`")
        aggs += [F.sum(F.when(c.isNull(), F.col("_copies")).otherwise(0)).alias(f"_null{i}"),
                 F.count_distinct(c).alias(f"_dist{i}")]
    rows = F.coalesce("_rows", F.lit(0))
    per_column = F.explode(F.array(*[
        F.struct(F.lit(column).alias("column_name"),
                 F.coalesce(f"_null{i}", F.lit(0)).alias("n_null"),
                 F.col(f"_dist{i}").alias("n_distinct"))
        for i, column in enumerate(cols)])).alias("_c")
    return row_groups(df).agg(*aggs).select(rows.alias("_rows"), "_groups", per_column).select(
        F.lit(name).alias("table_name"), F.col("_c.column_name").alias("column_name"),
        F.col("_rows").alias("n_rows"), F.col("_c.n_null").alias("n_null"),
        F.col("_c.n_distinct").alias("n_distinct"),
        (F.col("_rows") - F.col("_groups")).alias("n_repeated_rows"))


def input_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of every input table, unioned."""
    parts = [column_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_unmatched(facts: DataFrame, keys: list[str], parents: DataFrame) -> Column:
    """Scalar subquery: fact rows whose ``keys`` match no row of ``parents``."""
    per_key = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_key.join(parents.select(*keys).distinct(), keys, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long")).scalar()


def _rows_per_enrolment(tables: dict[str, DataFrame]) -> DataFrame:
    """Per enrolment, how many rows each table has, in a column named after the table.

    All tables go into one aggregation, so a task holds each of its enrolments once, and nothing is
    sorted for a join.
    """
    rows = None
    for name, df in tables.items():
        part = df.select(*ENROLMENT, *[F.lit(int(other == name)).cast("long").alias(other)
                                       for other in tables])
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy(*ENROLMENT).agg(*[F.sum(name).alias(name) for name in tables])


def orphan_records(
    student_info: DataFrame,
    student_registration: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
) -> DataFrame:
    """Per (table, parent kind): rows whose parent enrolment, assessment or site is missing."""
    known = broadcast_if_small(assessments.select("id_assessment", *COHORT))
    per_enrolment = _rows_per_enrolment({
        "student_info": student_info, "student_registration": student_registration,
        "student_vle": student_vle,
        "student_assessment": student_assessment.join(known, "id_assessment", "inner")})
    no_key = F.lit(False)
    for key in ENROLMENT:
        no_key = no_key | F.col(key).isNull()

    def n_rows(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    checks = [("student_registration", "enrolment", "student_info", student_registration),
              ("student_vle", "enrolment", "student_info", student_vle),
              ("student_assessment", "enrolment", "student_info", student_assessment),
              ("student_info", "registration", "student_registration", student_info)]
    orphans = per_enrolment.agg(*[
        F.coalesce(F.sum(F.when(no_key | (F.col(parent) == 0), F.col(table))), F.lit(0))
        .alias(f"{table}_orphans") for table, _, parent, _ in checks])
    by_enrolment = orphans.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(kind).alias("parent"),
                 F.col(f"{table}_orphans").alias("n_orphans"), n_rows(df).alias("n_rows"))
        for table, kind, _, df in checks])))
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table_name"), F.lit(kind).alias("parent"),
        _count_unmatched(df, [key], parents).alias("n_orphans"), "n_rows")
        for table, kind, key, df, parents in [
            ("student_vle", "resource", "id_site", student_vle, vle),
            ("student_assessment", "assessment", "id_assessment", student_assessment, assessments)]]
    return by_enrolment.unionByName(parts[0]).unionByName(parts[1])


# Copies of a row that one task writes; a larger group of copies is spread over several.
COPIES_PER_TASK = 10_000


def _flag_unknown(groups: DataFrame, facts: DataFrame, parents: DataFrame, keys: list[str],
                  flag: str) -> DataFrame:
    """Add ``flag``: whether the row's ``keys`` match no row of ``parents``.

    Few keys are unknown. They are found from the distinct keys and sent to the rows, so the fact
    rows themselves are not moved by key.
    """
    unknown = (facts.select(*keys).distinct().join(parents.select(*keys), keys, "left_anti")
               .dropna().withColumn(flag, F.lit(True)))
    missing = F.lit(False)
    for key in keys:
        missing = missing | F.col(key).isNull()
    return groups.join(broadcast_if_small(unknown), keys, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)) | missing)


def row_groups(df: DataFrame) -> DataFrame:
    """Each distinct row with its number of copies ``_copies``."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_copies"))


def classify_rows(groups: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """All rows of the groups, each with the ``reason`` why it is quarantined or ``clean``.

    ``checks`` are (reason, condition that fails) in priority order and may use helper columns
    whose names start with ``_``. Of rows that pass, one copy is clean and the others are a
    ``repeated_row``.
    """
    why = F.lit(None).cast("string")
    for reason, failing in reversed(checks):
        why = F.when(failing, F.lit(reason)).otherwise(why)
    # Columns of their own make both parts below read the groups alike, so these are shuffled once.
    data = [F.col(f"`{c}`").alias(c) for c in groups.columns if not c.startswith("_")]
    copies = F.col("_copies").cast("int")
    few = groups.where(F.col("_copies") <= COPIES_PER_TASK).select(*data, F.explode(
        F.when(why.isNotNull(), F.array_repeat(why, copies)).otherwise(
            F.concat(F.array(F.lit("clean")), F.array_repeat(F.lit("repeated_row"), copies - 1)))
    ).alias("reason"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES_PER_TASK)
                        .cast("long"))
    many = (groups.where(F.col("_copies") > COPIES_PER_TASK)
            .select(*data, "_copies", why.alias("_why"), F.explode(starts).alias("_start"))
            .repartition("_start")
            .withColumn("_number", F.explode(F.sequence(
                F.col("_start"),
                F.least(F.col("_start") + COPIES_PER_TASK, F.col("_copies")) - 1)))
            .select(*data, F.coalesce("_why", F.when(F.col("_number") == 0, "clean").otherwise(
                "repeated_row")).alias("reason")))
    return few.unionByName(many)


def quarantine_split(
    student_info: DataFrame,
    student_registration: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
) -> dict[str, DataFrame]:
    """Every row of the four fact tables with the reason it is quarantined, or ``clean``.

    Each table is moved once, as its distinct rows.
    """
    cohorts = broadcast_if_small(assessments.select(
        F.col("id_assessment").alias("_assessment"), *COHORT).distinct())

    def with_cohort(df: DataFrame) -> DataFrame:
        return df.join(cohorts, F.col("id_assessment") == F.col("_assessment"), "left")

    registrations = _flag_unknown(row_groups(student_registration), student_registration,
                                  student_info, ENROLMENT, "_stranger")
    submissions = _flag_unknown(
        with_cohort(row_groups(student_assessment)),
        with_cohort(student_assessment.select("id_assessment", "id_student").distinct()),
        student_info, ENROLMENT, "_stranger").drop(*COHORT)
    clicks = _flag_unknown(row_groups(student_vle), student_vle, student_info, ENROLMENT,
                           "_stranger")
    clicks = _flag_unknown(clicks, student_vle, vle, ["id_site"], "_no_site")
    stranger = ("unknown_enrolment", F.col("_stranger"))
    split = {
        "student_info": (student_info, row_groups(student_info), []),
        "student_registration": (student_registration, registrations, [stranger]),
        "student_assessment": (student_assessment, submissions, [
            ("unknown_assessment", F.col("_assessment").isNull()),
            ("null_banked", F.col("is_banked").isNull()), stranger]),
        "student_vle": (student_vle, clicks, [stranger, ("unknown_site", F.col("_no_site"))]),
    }
    return {name: classify_rows(groups, checks).select(*df.columns, "reason")
            for name, (df, groups, checks) in split.items()}
