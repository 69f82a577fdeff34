"""Benchmark passages in training texts, found through a stored positional index.

The index is cut into segments of some megabytes of text. A segment lists, for every word it
holds, the places where the word stands. To find a passage, the places of its rarest word are
shifted by the word's offset and intersected with the shifted places of the next rarest, and so
on, so common words are only looked up where everything rarer already fits. The index is built
once and searched for any number of passages, which are handed to the segments in blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from cohortscope.llm.rows import column, join_on_id, slices
from cohortscope.llm.words import plain_words
from cohortscope.session import checkpoint_dir, fresh_dir
from cohortscope.sources.store import discard

# Words that must stand together, and by how many places each may be off in a proximity match.
WINDOW = 13
SLACK = 2
# A document is contaminated if one in so many of its words lies in a benchmark passage.
WORDS_PER_HIT = 20
# Long items are searched in pieces of so many words; a block holds about so many bytes of them.
PIECE_WORDS = 1000
BLOCK_BYTES = 16 << 20


def build_index(df: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Store the positional index of all texts at ``path``; a missing text has no words."""
    source = df.select(column(id_col).alias("id"), F.coalesce(
        column(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType().add("segment", "long").add(
        "ids", T.ArrayType(source.schema["id"].dataType)).add(
        "n_words", T.ArrayType(T.IntegerType())).add(
        "words", "binary").add("ends", "binary").add("places", "binary")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                places, lengths = [], []
                for text in part["text"]:
                    own = plain_words(text.as_py())
                    places += own
                    places += [b""] * (SLACK + 1)  # no match reaches from text to text
                    lengths.append(len(own))
                coded = pa.array(places, pa.binary()).dictionary_encode()
                codes = coded.indices.to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment]),
                    pa.ListArray.from_arrays([0, part.num_rows], part["id"]).cast(arrow[1].type),
                    pa.array([lengths], arrow[2].type),
                    pa.array([b" ".join(coded.dictionary.to_pylist())]),
                    pa.array([np.bincount(codes).cumsum().astype(np.int32).tobytes()]),
                    pa.array([codes.argsort(kind="stable").astype(np.int32).tobytes()]),
                ], schema=arrow)
                segment += 1

    # Small row groups keep the segments that a writer or reader holds at once few. The writer looks
    # at a group's size after every row, as a hundred segments would be far above it.
    (source.mapInArrow(run, schema).write.option("parquet.block.size", 32 << 20)
     .option("parquet.page.size.row.check.min", 1).option("parquet.page.size.row.check.max", 1)
     .option("compression", "zstd").parquet(path))


def item_pieces(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The items' words in pieces (``item``, ``words``) that overlap by one word less than a
    window, so that each window lies in a piece; equal pieces of an item come once."""
    source = benchmark.where(column(text_col).isNotNull()).select(
        column(id_col).cast("string").alias("item"),
        column(text_col).cast("string").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words = plain_words(text)
                for start in range(0, max(len(words) - WINDOW + 1, min(len(words), 1)),
                                   PIECE_WORDS):
                    rows.append((item, b" ".join(words[start:start + PIECE_WORDS + WINDOW - 1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.binary())], ["item", "words"])

    return source.mapInArrow(run, "item string, words binary").distinct()


class Segment:
    """One segment of the index, opened for the words of some passages."""

    def __init__(self, row: Row, vocabulary: set[bytes]):
        ends = np.frombuffer(row["ends"], np.int32)
        places = np.frombuffer(row["places"], np.int32)
        self.places = {
            word: places[ends[at - 1] if at else 0:ends[at]]
            for at, word in enumerate(bytes(row["words"]).split(b" ")) if word in vocabulary}
        lengths = np.array(row["n_words"], np.int64)
        self.starts = np.concatenate([[0], (lengths + SLACK + 1).cumsum()[:-1]])
        self.ends = self.starts + lengths

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where all words stand within ``SLACK`` places of their order, and which of these
        places hold them exactly; all words must be in the segment."""
        by_rarity = sorted(range(len(words)), key=lambda i: len(self.places[words[i]]))
        found = self.places[words[by_rarity[0]]] - by_rarity[0]
        exact = np.ones(len(found), bool)
        for offset in by_rarity[1:]:
            own, target = self.places[words[offset]], found + offset
            near = own[np.minimum(own.searchsorted(target - SLACK), len(own) - 1)]
            fits = (near >= target - SLACK) & (near <= target + SLACK)
            same = own[np.minimum(own.searchsorted(target), len(own) - 1)] == target
            found, exact = found[fits], (exact & same)[fits]
            if not len(found):
                break
        text = self.starts.searchsorted(found, "right") - 1
        inside = (text >= 0) & (found + len(words) <= self.ends[text])
        return found[inside], exact[inside]


def find_pieces(index: DataFrame, pieces: list[tuple[str | None, bytes]]) -> DataFrame:
    """Matches of a block of item pieces: the text (``segment``, ``row``), the item, whether the
    match is exact, and its first and last word (exact matches of an item that touch are one).

    Segments are large, and an Arrow batch would hold all those of a task. Plain rows reach Python
    in batches of a few megabytes.
    """
    vocabulary = {word for _, words in pieces for word in words.split()}

    def search(stored: Row) -> Iterator[tuple]:
        segment = Segment(stored, vocabulary)
        for item, piece in pieces:
            words, hits, open_from = piece.split(), {True: [], False: []}, 0
            size = min(WINDOW, len(words))
            for at, word in enumerate(words):
                if word not in segment.places:
                    open_from = at + 1
                elif at + 1 - open_from >= size:
                    found, exact = segment.find(words[at + 1 - size:at + 1])
                    hits[True].append(found[exact])
                    hits[False].append(found[~exact])
            for exact, lists in hits.items():
                starts = np.unique(np.concatenate(lists)) if lists else np.empty(0, int)
                text = segment.starts.searchsorted(starts, "right") - 1
                new = (np.diff(starts, prepend=-size - 1) > size) | (
                    np.diff(text, prepend=-1) > 0)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(starts))[:len(first)] - 1
                begin = segment.starts[text[first]]
                yield from zip([stored["segment"]] * len(first), text[first].tolist(),
                               [item] * len(first), [exact] * len(first),
                               (starts[first] - begin).tolist(),
                               (starts[last] - begin + size - 1).tolist())

    found = index.select("segment", "n_words", "words", "ends", "places").rdd.flatMap(search)
    return index.sparkSession.createDataFrame(
        found, "segment bigint, row int, item string, exact boolean, first bigint, last bigint",
        verifySchema=False)


def find_passages(index: DataFrame, benchmark: DataFrame, item_id_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """All exact and proximity matches of the items' windows in an index, block by block."""
    pieces = item_pieces(benchmark, item_id_col, item_text_col).checkpoint()
    size = pieces.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = None
    for block in range(blocks):
        rows = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        own = find_pieces(index, [(r["item"], bytes(r["words"])) for r in rows])
        found = own if found is None else found.unionByName(own)
    return found


def contamination(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Per row of ``df`` its id, ``n_words``, ``n_hit`` (words lying in an exact match),
    ``n_items`` and the digest of the items matched exactly, ``contaminated``, and
    ``n_near_items``, the items that match by proximity only.

    Items shorter than a window match as a whole; texts and items without words match nothing.
    An item without an id adds to the hits but is not counted. Repeated rows are each judged.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = fresh_dir(spark, "word-index")
    build_index(df, path, id_col, text_col)
    index = spark.read.parquet(path)
    matches = find_passages(index, benchmark, item_id_col, item_text_col).checkpoint()
    texts = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words"))
                         .alias("row", "text")).select(
        "segment", "row", F.col("text.ids").alias("id"),
        F.col("text.n_words").cast("long").alias("n_words")).checkpoint()
    discard(spark, path)

    before = Window.partitionBy("segment", "row").orderBy("first", "last").rowsBetween(
        Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(before), F.lit(-1))
    hits = (matches.where("exact")
            .withColumn("new", F.greatest(F.col("last") - F.greatest(reached, F.col("first") - 1),
                                          F.lit(0)))
            .groupBy("segment", "row")
            .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")))
    near = matches.where("NOT exact").groupBy("segment", "row").agg(
        F.collect_set("item").alias("near_items"))
    none = F.array().cast("array<string>")
    items = F.coalesce("items", none)
    n_hit = F.coalesce("n_hit", F.lit(0))
    result = (texts.join(hits, ["segment", "row"], "left").join(near, ["segment", "row"], "left")
              .select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
                      F.size(items).cast("long").alias("n_items"),
                      F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                      ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words")))
                      .alias("contaminated"),
                      F.size(F.array_except(F.coalesce("near_items", none), items)).cast("long")
                      .alias("n_near_items")))
    return result


def drop_contaminated(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that are not contaminated, all columns kept; rows that share an id,
    a missing one included, go together."""
    found = contamination(df, benchmark, id_col, text_col).where("contaminated")
    return join_on_id(df, id_col, found.select(column(id_col)), "left_anti")
