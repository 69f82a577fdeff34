"""Reading the seven input tables by name with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.schemas import INPUT_SCHEMAS, INPUT_TABLES


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by (trimmed) name, not position, and cast them to the declared types.

    Columns the schema does not name are dropped; a missing declared column is an error.
    """
    df = trim_headers(df)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (Parquet) from ``data_dir``; known tables get their schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = INPUT_SCHEMAS.get(name)
    return bind_schema(df, schema) if schema is not None else trim_headers(df)


class Inputs:
    """The seven raw inputs of one folder as lazy DataFrames.

    Each table is bound (path resolved, schema read and checked) the first time it is used,
    so a job touching two tables does not open the other five; nothing is read until an
    action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._bound: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._bound:
            self._bound[name] = read_input(self._spark, self._data_dir, name)
        return self._bound[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in INPUT_TABLES}


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The seven inputs of ``data_dir`` (one ``<name>.parquet`` per table), bound on use."""
    return Inputs(spark, data_dir)


def register_inputs(spark: SparkSession, inputs: Inputs) -> None:
    """Make every input queryable by its name, replacing a view of the same name."""
    for name, df in inputs.as_dict().items():
        df.createOrReplaceTempView(name)
