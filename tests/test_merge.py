"""Keyed upsert: column order, replacement, insertion and idempotence."""

from __future__ import annotations

from cohortscope.config import ENROLMENT
from cohortscope.operators.merge import upsert

COLS = ("code_module string, code_presentation string, id_student long, "
        "date_registration long, date_unregistration long")


def test_upsert_replaces_inserts_and_keeps_column_order(spark):
    target = spark.createDataFrame(
        [("AAA", "2013J", 1, -10, None), ("AAA", "2013J", 2, -5, None),
         ("BBB", "2014B", 1, 0, 20)], COLS)
    changes = spark.createDataFrame(
        [("AAA", "2013J", 2, -5, 45), ("AAA", "2013J", 2, -5, 45),  # repeated change row
         ("CCC", "2014J", 9, None, None)], COLS)
    merged = upsert(target, changes, ENROLMENT)
    assert merged.columns == target.columns
    rows = sorted(map(tuple, merged.collect()), key=str)
    assert rows == sorted([("AAA", "2013J", 1, -10, None), ("AAA", "2013J", 2, -5, 45),
                           ("BBB", "2014B", 1, 0, 20), ("CCC", "2014J", 9, None, None)], key=str)
    again = sorted(map(tuple, upsert(merged, changes, ENROLMENT).collect()), key=str)
    assert again == rows
