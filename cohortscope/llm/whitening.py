"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The centred vectors are never gathered. Shifted CholeskyQR makes them orthogonal in passes: each
sums the Gram matrix of the rows, solved by the triangular factor known so far, over all
tasks and multiplies its Cholesky factor into that factor. As the rows grow orthogonal, later passes
take away the rounding errors of the first. The singular values and vectors of the small triangular
factor are those of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortscope.llm.rows import column

PASSES = 3
# Directions whose spread is below this share of the largest are rounding errors.
LEAST_SPREAD = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` vectors with ``sums`` by dimension. Row by row,
    ``components`` are directions of unit length, ``variances`` and ``explained`` (shares of the
    total variance) belong to them, and ``identity_error`` is the largest absolute entry by which
    the covariance of the whitened vectors differs from the identity."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The whitened form of each row."""
        return (rows - self.sums / self.count) @ self.components.T / np.sqrt(self.variances)


def usable(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is there, not empty, and holds finite numbers only."""
    vector = column(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"),
                                                   F.lit(False)))
    return df.where(vector.isNotNull() & (F.size(vector) > 0) & finite)


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    values = batch[name].flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1).astype(float)


def _task_sums(vectors: DataFrame, made: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Per task the sum over its batches of the matrix that ``made`` gives for the rows of one, as
    numbered matrix rows ``sums``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = made(_matrix(batch, "vector"))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()),
                                              "sums": pa.array(list(total))})

    return vectors.mapInArrow(run, "row int, sums array<double>")


def _summed(vectors: DataFrame, made: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the matrix that ``made`` gives for the rows of one, up to
    rounding: Spark's summarizer keeps running means."""
    rows = (_task_sums(vectors, made).groupBy("row")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect())
    return np.array([row.sums for row in sorted(rows)])


def _dimension_sums(vectors: DataFrame) -> np.ndarray:
    """The sum of each dimension by plain additions, so sums of whole numbers are exact."""
    sums = (_task_sums(vectors, lambda rows: rows.sum(0, keepdims=True))
            .select(F.posexplode("sums").alias("dimension", "own"))
            .groupBy("dimension").agg(F.sum("own").alias("total")).collect())
    return np.array([row.total for row in sorted(sums)])


def fit(df: DataFrame, vector_col: str = "embedding", n_components: int = 8) -> Whitening:
    """Learn the ``n_components`` whitening components of all usable vectors of a table.

    Where vectors differ in length, those of the most frequent length count (of the greater one, if
    two are as frequent). There are fewer components if the vectors spread in fewer directions, and
    none for an empty table or one vector.
    """
    vectors = usable(df, vector_col).select(column(vector_col).alias("vector"))
    common = (vectors.groupBy(F.size("vector").alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    size, count = common
    vectors = vectors.where(F.size("vector") == size)
    sums = _dimension_sums(vectors)

    factor, unit = np.eye(size), np.eye(size)
    for number in range(PASSES):

        def gram(rows: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            solved = np.linalg.solve(factor.T, (rows - sums / count).T)
            return solved @ solved.T

        found = _summed(vectors, gram)
        shift = np.finfo(float).eps * size * np.trace(found)
        if shift == 0:  # no spread at all
            factor = np.zeros((size, size))
            break
        try:
            upper = np.linalg.cholesky(found + (number == 0) * shift * unit).T
        except np.linalg.LinAlgError:  # directions without spread
            upper = np.linalg.cholesky(found + shift * unit).T
        factor = upper @ factor

    _, spread, directions = np.linalg.svd(factor)
    kept = (spread > LEAST_SPREAD * spread[0])[:n_components].sum()
    variances = spread**2 / count
    model = Whitening(count, sums, directions[:kept], variances[:kept],
                      variances[:kept] / max(variances.sum(), np.finfo(float).tiny), 0.0)
    if not kept:
        return model

    def moments(rows: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(rows)), model.apply(rows)])
        return white.T @ white

    means = _summed(vectors, moments) / count
    error = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(kept)
    return Whitening(*list(vars(model).values())[:-1], float(np.abs(error).max()))


def whiten(df: DataFrame, model: Whitening, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The id and the ``whitened`` vector of each usable row of the length that ``model`` was
    learned from. Repeated rows are kept."""
    schema = (T.StructType().add(id_col, df.schema[id_col].dataType)
              .add("whitened", T.ArrayType(T.DoubleType())))
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = model.apply(_matrix(batch, "vector"))
                ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].cast(types[0].type),
                     pa.ListArray.from_arrays(ends, white.ravel())], schema=types)

    return (usable(df, vector_col).where(F.size(column(vector_col)) == len(model.sums))
            .select(column(id_col).alias("id"), column(vector_col).alias("vector"))
            .mapInArrow(run, schema))
