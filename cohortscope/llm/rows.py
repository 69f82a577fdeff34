"""Running text functions over a table's rows in Arrow batches.

Every operator of this package names the columns it needs and returns a table of its own, so
further columns of the input, whatever they are called, never meet its result columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortscope.operators.joins import broadcast_if_small
from cohortscope.session import checkpoint_dir

# Texts handled at once; bounds a task's memory when an Arrow batch holds many long texts.
SLICE_BYTES = 4 << 20
# Tables of up to so many rows (of a few numbers each) are sent to all executors instead of moving
# the texts.
BROADCAST_ROWS = 1_000_000


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def join_on_id(df: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``df`` with a table of ids; missing ids match one another. The ids are
    stored, and sent to the rows unless they are very many, so the texts stay where they are."""
    checkpoint_dir(df.sparkSession)
    name = free_name(df, "wanted_id")
    wanted = broadcast_if_small(ids.toDF(name).distinct().checkpoint(), BROADCAST_ROWS)
    return df.join(wanted, column(id_col).eqNullSafe(column(name)), how)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``SLICE_BYTES`` (one row at least)."""
    start, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch[text]).to_pylist()):
        if held and held + (size or 0) > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    function: Callable[[list], list[list]],
    result: str,
    as_bytes: bool = False,
) -> DataFrame:
    """One row per input row: its id, then the columns ``function`` makes of the texts.

    ``function`` takes a list of texts (``str``, or UTF-8 ``bytes`` with ``as_bytes``; a missing
    text is empty) and returns one list per column of the DDL string ``result``.
    """
    kind = "binary" if as_bytes else "string"
    source = df.select(
        column(id_col).alias("id"),
        F.coalesce(column(text_col).cast("string"), F.lit("")).cast(kind).alias("text"))
    fields = T.StructType([T.StructField(id_col, df.schema[id_col].dataType)]
                          + T.StructType.fromDDL(result).fields)
    types = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = function(part["text"].to_pylist())
                columns = [part["id"].cast(types[0].type)] + [
                    x if isinstance(x, pa.Array) else pa.array(x, field.type)
                    for x, field in zip(made, list(types)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=types)

    return source.mapInArrow(run, fields)
