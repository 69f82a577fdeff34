"""Packing documents into training sequences of a fixed number of tokens, as few as it can.

Documents are range-sorted by length. Round by round, from the longest to the shortest, all
documents of one length go to the open sequences with the smallest gap that still holds them, and
their gaps shrink; new sequences open for what fits nowhere. Documents of one length are told apart
by their rank alone, as are sequences with equal gaps, so a round needs only the number of documents
of each length. The rows stay where they are and learn their place from their rank.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortscope.llm import tokens
from cohortscope.llm.rows import column, slices
from cohortscope.session import checkpoint_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
# Words remembered per Python worker, in each of two generations; a forgotten word is encoded again.
MAX_WORDS = 400_000


class WordIds(tokens.WordIds):
    """Token ids of texts, put together from those of words."""

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text in UTF-8."""
        words = [text.split() for text in texts]
        self.learn_words(set(chain.from_iterable(words)), MAX_WORDS)
        return [b"".join(map(self.words.__getitem__, own)) for own in words]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, cut only where they exceed one sequence.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers; with ``keep_ids``
    also ``token_ids``. A missing or empty text is its end mark alone.
    """
    source = df.select(column(id_col).alias("id"),
                       F.coalesce(column(text_col).cast("string"), F.lit("")).cast("binary")
                       .alias("text"))
    schema = (T.StructType().add(id_col, df.schema[id_col].dataType).add("piece", "integer")
              .add("start", "long").add("length", "long").add("ids_crc32", "long"))
    if keep_ids:
        schema = schema.add("token_ids", T.ArrayType(T.IntegerType()))
    types = to_arrow_schema(schema)
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = _word_ids(tokenizer_path).encode(part["text"].to_pylist())
                pieces = [(row, start, ids[4 * start:4 * (start + sequence_tokens)])
                          for row, ids in enumerate(text + end for text in texts)
                          for start in range(0, len(ids) // 4, sequence_tokens)]
                rows, starts, ids = zip(*pieces)
                starts, sizes = np.array(starts), np.array([len(x) // 4 for x in ids])
                columns = [part["id"].take(pa.array(rows)).cast(types[0].type),
                           pa.array((starts // sequence_tokens).astype(np.int32)),
                           pa.array(starts), pa.array(sizes),
                           pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                        np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(columns, schema=types)

    return source.mapInArrow(run, schema)


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where ``counts`` documents of each length go if every length is one round of best fit.

    With all documents numbered from 0, longest first, row ``(first, sequence, each, offset)`` says
    that the documents from ``first`` on, up to the next row's, fill the sequences from ``sequence``
    on from ``offset``, ``each`` of them in one sequence.
    """
    gaps = [[] for _ in range(capacity + 1)]  # sequences (first, number) by gap
    filled = bytearray(capacity + 1)  # which of these lists hold any
    runs, first, opened = [], 0, 0

    def put(gap: int, sequence: int, number: int) -> None:
        if number:
            gaps[gap].append((sequence, number))
            filled[gap] = 1

    for length in sorted(counts, reverse=True):
        waiting = counts[length]
        while waiting:
            gap = filled.find(1, length)
            if gap < 0:
                gap, number = capacity, -(-waiting // (capacity // length))
                put(gap, opened, number)
                opened += number
            sequence, number = gaps[gap].pop()
            filled[gap] = bool(gaps[gap])
            each = min(gap // length, waiting)
            taking = min(number, waiting // each)
            runs.append((first, sequence, each, capacity - gap))
            first += taking * each
            waiting -= taking * each
            put(gap - each * length, sequence, taking)
            put(gap, sequence + taking, number - taking)
    return np.array(runs, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (any table with a ``length`` from 1 to ``capacity``) with ``sequence_id``, numbers
    from 0, and ``offset``, the piece's place in its sequence; every sequence is filled without
    holes from 0. Columns of these names are replaced.

    Rows of one length are interchangeable, so which of them stands where is arbitrary.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()  # sorting reads them twice
    spread = F.rand(7)  # so that a length which many rows share is dealt out evenly
    ranked = (pieces.repartitionByRange(F.col("length").desc(), spread)
              .sortWithinPartitions(F.col("length").desc())
              .select("*", F.spark_partition_id().alias("sorted_part")).checkpoint())
    parts = dict(ranked.groupBy("sorted_part").count().collect())
    before, rows = {}, 0
    for part in sorted(parts):
        before[part], rows = rows, rows + parts[part]
    counts = dict(ranked.groupBy("length").count().collect())
    runs = best_fit_runs(counts, capacity)
    schema = T.StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = None
        for batch in batches:
            if batch.num_rows:
                rank = before[batch["sorted_part"][0].as_py()] if rank is None else rank
                own = np.arange(rank, rank + batch.num_rows)
                rank += batch.num_rows
                first, sequence, each, offset = runs[
                    np.searchsorted(runs[:, 0], own, "right") - 1].T
                place = own - first
                yield pa.RecordBatch.from_arrays([
                    *(batch[name] for name in types.names[:-2]),
                    pa.array(sequence + place // each),
                    pa.array(offset + place % each * batch["length"].to_numpy())], schema=types)

    return ranked.mapInArrow(run, schema)


def packed_documents(df: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """The pieces of all documents (see ``token_pieces`` for them and the options), each with its
    ``sequence_id`` and ``offset``."""
    return pack(token_pieces(df, tokenizer_path, **options),
                options.get("sequence_tokens", SEQUENCE_TOKENS))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, ``sequence_id`` and ``token_ids``, of pieces that keep their
    ids."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(pieces["token_ids"]).alias("token_ids"))
