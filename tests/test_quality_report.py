"""The input quality report against a brute-force profile of the Parquet files in pandas."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from cohortscope.plans import quality
from cohortscope.schemas import INPUT_SCHEMAS
from tests.conftest import data_dir


def brute_profile(folder: str) -> set[tuple]:
    rows = set()
    for name, schema in INPUT_SCHEMAS.items():
        pdf = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
        pdf.columns = [c.strip() for c in pdf.columns]
        pdf = pdf[[f.name for f in schema.fields]]
        repeated = len(pdf) - len(pdf.drop_duplicates())
        for column in pdf.columns:
            values = pdf[column]
            rows.add((name, column, len(pdf), int(values.isna().sum()),
                      int(values.dropna().nunique()), repeated))
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_profile_matches_brute_force(spark, folder):
    path = data_dir(folder)
    got = quality.input_quality_report(spark, path)
    assert got.columns == ["table_name", "column_name", "n_rows", "n_null", "n_distinct",
                           "n_repeated_rows"]
    assert {tuple(r) for r in got.collect()} == brute_profile(path)
