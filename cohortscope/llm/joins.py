"""Joining many rows to a table of keys when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is common if it has more than this share of all rows, so at most a thousand keys are.
COMMON_SHARE = 0.001


def join_common(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key.

    The few keys that many rows share are broadcast, so their rows stay in the tasks that hold them;
    only the others are shuffled. ``rows`` is read three times: pass a stored table. Null keys
    match nothing.
    """
    common = (rows.groupBy(*keys).count().where(F.col("count") > COMMON_SHARE * rows.count())
              .select(*keys).checkpoint())
    few = F.broadcast(table.join(F.broadcast(common), keys, "left_semi"))
    rare = rows.join(F.broadcast(common), keys, "left_anti").join(table, keys)
    return rows.join(few, keys).unionByName(rare)
