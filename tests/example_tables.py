"""A tiny hand-worked course run (module AAA, presentation 2013J) written as Parquet inputs.

The expected results in the tests were worked out by hand from the rules of each product.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from cohortscope.schemas import INPUT_SCHEMAS

_ARROW = {"StringType()": pa.string(), "LongType()": pa.int64(), "DoubleType()": pa.float64()}


def _arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[str(f.dataType)]) for f in INPUT_SCHEMAS[name].fields])


def write_tables(folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows (tuples in declared column order) as ``<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name in INPUT_SCHEMAS:
        schema = _arrow_schema(name)
        rows = tables.get(name, [])
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)},
                         schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def _info(student, band, prev, result):
    return ("AAA", "2013J", student, "F", "North", "HE Qualification", band, "0-35", prev, 60,
            "N", result)


WORKED = {
    "courses": [("AAA", "2013J", 268)],
    "assessments": [
        ("AAA", "2013J", 10, "TMA", 19, 10.0),
        ("AAA", "2013J", 11, "CMA", 25, None),
        ("AAA", "2013J", 12, "Exam", None, 100.0),
    ],
    "vle": [(100, "AAA", "2013J", "homepage", None, None),
            (101, "AAA", "2013J", "content", 1, 2)],
    "student_info": [
        _info(1, "10-20", 0, "Pass"),
        _info(2, " 90-100% ", 1, "Withdrawn"),
        _info(3, None, 0, "Distinction"),
        _info(4, "50-60%", 0, "Deferred"),
    ],
    "student_registration": [
        ("AAA", "2013J", 1, -100, None),
        ("AAA", "2013J", 2, -20, 30),
        ("AAA", "2013J", 3, None, None),
        ("AAA", "2013J", 4, 0, -1),
    ],
    "student_assessment": [
        (10, 1, 17, 0, 80.0), (11, 1, 30, 0, None), (12, 1, 230, 0, 60.0),
        (10, 2, 29, 0, 39.0), (10, 3, 5, 1, 90.0), (12, 4, 30, 0, 40.0),
    ],
    "student_vle": [
        ("AAA", "2013J", 1, 100, -12, 10), ("AAA", "2013J", 1, 100, 0, 20),
        ("AAA", "2013J", 1, 101, 30, 70), ("AAA", "2013J", 2, 100, 1, 20),
        ("AAA", "2013J", 2, 101, 1, 5), ("AAA", "2013J", 3, 100, 31, 9),
        ("AAA", "2013J", 4, 100, -13, 0),
    ],
}
