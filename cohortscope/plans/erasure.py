"""Erasing students from stored tables at their request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.joins import broadcast_if_small
from cohortscope.sources.store import VersionedTable


def erase_students(spark: SparkSession, store: str, tables: list[str],
                   requests: DataFrame) -> DataFrame:
    """Remove every row of the requested students from the versioned ``tables`` under ``store``.

    ``requests`` has a column ``id_student``; repeated and unknown ones are fine. A table without
    a requested row stays as it is. Otherwise its erased form becomes the next version, and only
    then are earlier versions emptied, so a table is whole at any moment and a stopped run is
    finished by the next. Returns rows before, removed and left per table, and fails if a
    requested student is left in any.
    """
    wanted = broadcast_if_small(requests.select("id_student").dropna().distinct())
    counts = []
    for name in tables:
        table = VersionedTable(spark, f"{store.rstrip('/')}/{name}")
        rows = table.current()
        before = rows.count()
        removed = rows.join(wanted, "id_student", "left_semi").count()
        if removed:
            table.commit(rows.join(wanted, "id_student", "left_anti").select(*rows.columns),
                         f"erasure-{len(table.applied()) + 1}")
        table.empty_old_versions()
        left = table.current()
        if not left.join(wanted, "id_student", "left_semi").isEmpty():
            raise RuntimeError(f"requested students are left in {name}")
        counts.append((name, before, removed, left.count()))
    return spark.createDataFrame(
        counts, "table_name string, n_before bigint, n_removed bigint, n_left bigint")
