"""Removing lines that documents share, also where a few words differ.

A line is known by the set of its five-character shingles. Minimum hashes of the set, put together
in bands, bring lines with much in common under the same index entry; the exact Jaccard similarity
of their sets then decides. Every line of an entry is compared with the entry's first one. Only
lines that are unlike it are compared with the others, so an entry with very many copies of one line
costs no more than their number. Two bits of every minimum hash, kept as a line's sketch, tell most
unlike lines apart before their texts are moved. Of each group of linked lines, the first one stays
in its document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortscope.llm.components import connected_components
from cohortscope.llm.joins import join_common
from cohortscope.llm.rows import BROADCAST_ROWS, column, free_name, slices
from cohortscope.operators.joins import broadcast_if_small
from cohortscope.session import checkpoint_dir, fresh_dir
from cohortscope.sources.store import discard

SIMILARITY = 0.8
_WORD = re.compile(r"[^\W_]")
# Characters (UTF-16 units) of a shingle. One changed letter costs five shingles, so lines from 50
# characters on stay linked; shorter shingles are common to so many lines that most would have to be
# compared.
SHINGLE = 5
# Of lines at the similarity above, 1 in 80 shares no band; at 0.9, 1 in 30,000.
BANDS, BAND_HASHES = 11, 5
# Texts are only compared if so many of the 55 minimum hashes at most differ in their sketches. Of
# lines at the similarity above that share a band, 1 in 3,000 differs in more.
SKETCH_DIFFERENCES = 17
SKETCH = ["sketch_low", "sketch_high"]
_EVEN_BITS = 0x5555555555555555
# Of an entry's lines that are unlike its first one, and of those they are compared with, so many go
# into one list; larger entries make several lists for several tasks.
PART_SIZE = 128
# Lines that one task compares with the first line of an entry.
FIRST_PARTS = 4096
# Bytes of lines whose hashes are computed at once; they fit into a core's own cache, which is twice
# as fast as larger portions and takes little memory.
PORTION = 1 << 17

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * BAND_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, BANDS * BAND_HASHES, np.uint32)
_MIXERS = _RANDOM.integers(0, 2**63, (BANDS, BAND_HASHES), np.uint64) * np.uint64(2) + np.uint64(1)


def plain_line(line: bytes) -> bytes:
    """A line in small letters with single spaces, the form in which lines are compared."""
    return b" ".join(line.lower().split())


def shingles(data: bytes) -> np.ndarray:
    """All runs of five characters of ``data`` (in UTF-8), as integers."""
    return _runs(_wide(data))


def _distinct(data: bytes) -> np.ndarray:
    """The shingles of ``data`` in order, each once."""
    found = np.sort(shingles(data))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def _wide(data: bytes) -> bytes:
    """UTF-16, filled up to one shingle, so that the shortest lines are compared as a whole."""
    return data.decode("utf-8", "replace").encode("utf-16-le").ljust(2 * SHINGLE, b"\0")


def _runs(wide: bytes) -> np.ndarray:
    fours = np.ndarray(len(wide) // 2 - SHINGLE + 2, "<u8", wide, strides=(2,))
    return fours[:-1] * np.uint64(0xD6E8FEB86659FD93) + fours[1:]


def band_codes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row of band codes for each plain line, and one of its sketch. Each band mixes its hashes
    in its own way, so codes of different bands do not meet."""
    portion = np.cumsum([len(line) for line in lines]) // PORTION
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(lines)]
    codes, sketches = zip(*(_band_codes(lines[start:end]) for start, end in zip(cuts, cuts[1:])))
    return np.concatenate(codes), np.concatenate(sketches)


def _band_codes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    wide = [_wide(line) for line in lines]
    lengths = np.array([len(line) // 2 for line in wide])
    runs = _runs(b"".join(wide))
    inside = np.ones(len(runs), bool)
    for reach in range(1, SHINGLE):  # runs that reach into the next line
        inside[np.cumsum(lengths)[:-1] - reach] = False
    hashes = (runs[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(lengths - SHINGLE + 1)[:-1]])
    least = np.array([np.minimum.reduceat(hashes * factor ^ shift, starts)
                      for factor, shift in zip(_FACTORS, _SHIFTS)], np.uint64)
    mixed = (least.reshape(BANDS, BAND_HASHES, -1) * _MIXERS[..., None]).sum(1, np.uint64)
    places = 2 * np.arange(32, dtype=np.uint64)[:, None]
    sketch = np.stack([((half & np.uint64(3)) << places[:len(half)]).sum(0, np.uint64)
                       for half in (least[:32], least[32:])], 1)
    return (mixed ^ mixed >> np.uint64(29)).T.view(np.int64), sketch.view(np.int64)


def _close_sketches() -> Column:
    """Whether a line's sketch is close to that of its entry's first line."""
    def differences(name: str) -> Column:
        apart = F.col(name).bitwiseXOR(F.col(f"first.{name}"))
        return F.bit_count(apart.bitwiseOR(F.shiftrightunsigned(apart, 1))
                           .bitwiseAND(F.lit(_EVEN_BITS)))

    return sum((differences(name) for name in SKETCH), F.lit(0)) <= SKETCH_DIFFERENCES


def _keep_close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each list that an ``unlike`` line must be compared with, and these lines."""
    for batch in batches:
        kept = []
        for number, members in zip(batch["list"].to_pylist(), batch["lines"].to_pylist()):
            unlike = np.array([row["unlike"] for row in members])
            differences = np.zeros((len(members), len(members)), np.int64)
            for name in SKETCH:
                half = np.array([row[name] for row in members], np.int64).view(np.uint64)
                apart = half[:, None] ^ half
                differences += np.bitwise_count((apart | apart >> np.uint64(1))
                                                & np.uint64(_EVEN_BITS))
            close = (differences <= SKETCH_DIFFERENCES) & (unlike[:, None] | unlike)
            np.fill_diagonal(close, False)
            kept += [(number, members[i]["line"], members[i]["unlike"])
                     for i in np.flatnonzero(close.any(1))]
        columns = list(zip(*kept)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.bool_())], ["list", "line", "unlike"])


def find_lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with a letter or digit: where it stands (``id``, ``text_hash``,
    ``number``), its code ``line``, its plain form, its ``bands`` and its sketch."""
    source = df.where(column(text_col).isNotNull()).select(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("text_hash"),
        column(text_col).cast("string").cast("binary").alias("text"))
    schema = (T.StructType().add("id", source.schema["id"].dataType).add("text_hash", "long")
              .add("number", "integer").add("line", "long").add("plain", "binary")
              .add("bands", T.ArrayType(T.LongType())).add(SKETCH[0], "long")
              .add(SKETCH[1], "long"))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for part in slices(batch, "text"):
                row, number, lines = [], [], []
                for at, text in enumerate(part["text"].to_pylist()):
                    for i, line in enumerate(text.split(b"\n")):
                        plain = plain_line(line)
                        if _WORD.search(plain.decode("utf-8", "replace")):
                            row.append(at)
                            number.append(i)
                            lines.append(plain)
                if lines:
                    codes, sketch = band_codes(lines)
                    codes = np.ascontiguousarray(codes).ravel()
                    where = part.select(["id", "text_hash"]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([
                        where["id"].cast(arrow[0].type), where["text_hash"],
                        pa.array(number, pa.int32()),
                        pa.array(np.array([xxhash.xxh64_intdigest(x) for x in lines],
                                          np.uint64).view(np.int64)),
                        pa.array(lines, pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(0, len(codes) + 1, BANDS, dtype=np.int32), codes),
                        *(pa.array(np.ascontiguousarray(half)) for half in sketch.T),
                    ], schema=arrow)

    return source.mapInArrow(run, schema)


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles (sorted, without repeats) are similar enough."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared >= SIMILARITY * (len(a) + len(b) - shared)


def _judge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each line is ``alike`` its ``first`` one, which stands ahead of it."""
    own = None
    for batch in batches:
        firsts, lines, found = [], [], []
        for first, line, plain in zip(*(batch[name].to_pylist()
                                        for name in ("first", "line", "plain"))):
            if line == first:
                own = _distinct(plain)
            else:
                firsts.append(first)
                lines.append(line)
                found.append(alike(own, _distinct(plain)))
        yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(lines, pa.int64()),
                                          pa.array(found, pa.bool_())], ["first", "line", "alike"])


def _compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the ``unlike`` lines of each list to its other lines, one at most to each group
    that is not linked yet. All lines that are not ``unlike`` are in one group."""
    for batch in batches:
        a, b = [], []
        for members in batch["members"].to_pylist():
            lines = [row["line"] for row in members]
            sets = [_distinct(row["plain"]) for row in members]
            sizes = np.array(list(map(len, sets)))
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            values, codes = np.unique(np.concatenate(sets), return_inverse=True)
            unlike = np.array([row["unlike"] for row in members])
            group = np.where(unlike, np.arange(len(lines)), -1)
            for i in np.flatnonzero(unlike):
                own = np.zeros(len(values), bool)
                own[codes[starts[i]:starts[i] + sizes[i]]] = True
                shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
                similar = shared >= SIMILARITY * (sizes + sizes[i] - shared)
                for j in np.flatnonzero(similar & (group != group[i])):
                    if group[j] != group[i]:
                        a.append(lines[i])
                        b.append(lines[j])
                        group[group == group[i]] = group[j]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                         ["a", "b"])


def _lists_of_unlike(entries: DataFrame) -> DataFrame:
    """Lists of lines still to compare, of an entry's ``line`` values and whether each is ``unlike``
    the first one: every unlike line meets every other line of its entry in a list."""
    sizes = (entries.groupBy("code").agg(F.count("*").alias("size"),
                                         F.count_if("unlike").alias("n_unlike"))
             .where("n_unlike > 0 AND size > 1")
             .select("code", F.ceil(F.col("size") / PART_SIZE).alias("parts"),
                     F.ceil(F.col("n_unlike") / PART_SIZE).alias("unlike_parts")))
    rows = entries.join(sizes, "code").withColumn("own", F.xxhash64("line"))

    def dealt(part: str, parts: str, other: str, others: str) -> DataFrame:
        return rows.select("code", "line", "unlike", *SKETCH,
                           F.pmod("own", F.col(parts)).alias(part),
                           F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other))

    by_unlike = dealt("left", "unlike_parts", "right", "parts").where("unlike")
    by_all = dealt("right", "parts", "left", "unlike_parts")
    return (by_unlike.unionByName(by_all).groupBy("code", "left", "right")
            .agg(F.array_sort(F.collect_set(F.struct("line", "unlike", *SKETCH))).alias("lines"))
            .select("lines").distinct())


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted``, with one row per ``line``, and the ``plain`` form of each. Of equal lines, only
    one is ever moved."""
    place = F.struct("id", "text_hash", "number")
    one = (lines.join(broadcast_if_small(wanted.select("line"), BROADCAST_ROWS), "line")
           .groupBy("line").agg(F.min(place).alias("place")))
    wanted = wanted.join(one, "line").checkpoint()
    return (lines.select("line", "plain", place.alias("own_place"))
            .join(broadcast_if_small(wanted, BROADCAST_ROWS), "line")
            .where(F.col("own_place").eqNullSafe(F.col("place"))).drop("own_place", "place"))


def _judged(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (``first``, ``line``) and whether their lines are ``alike``."""
    # A line that many are compared with goes to several tasks, each with a part of them.
    parts = pairs.groupBy("first").agg(F.ceil(F.count("*") / FIRST_PARTS).alias("parts"))
    goals = pairs.join(parts, "first").select(
        "line", F.struct("first", F.pmod(F.xxhash64("line"), "parts").alias("part")).alias("goal"))
    own = parts.select(F.col("first").alias("line"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")).select(
        "line", F.struct(F.col("line").alias("first"), "part").alias("goal"))
    wanted = (goals.unionByName(own).groupBy("line").agg(F.collect_list("goal").alias("goals"))
              .checkpoint())
    return (_texts(lines, wanted).select("line", "plain", F.explode("goals").alias("goal"))
            .select("goal.*", "line", "plain").repartition("first", "part")
            .sortWithinPartitions("first", "part", F.col("line") != F.col("first"))
            .mapInArrow(_judge_pairs, "first bigint, line bigint, alike boolean"))


def similar_lines(lines: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every line (by its code) that is similar to another one."""
    postings = lines.select("line", *SKETCH, F.explode("bands").alias("code"))
    # Most codes belong to one line only; without them, little is left to shuffle. Two lines are
    # told apart by the last 16 bits of their codes, so one in 65,536 shared codes is overlooked.
    short = F.col("line").bitwiseAND(65535).cast("int")
    shared = (postings.groupBy("code").agg(F.min(short).alias("least"), F.max(short).alias("most"))
              .where("least <> most").select("code").checkpoint())
    found = (postings.join(broadcast_if_small(shared, BROADCAST_ROWS), "code").distinct()
             .checkpoint())
    firsts = found.groupBy("code").agg(F.min(F.struct("line", *SKETCH)).alias("first"))
    entries = (found.join(firsts, "code").where("line <> first.line")
               .select("code", "line", *SKETCH, F.col("first.line").alias("first"),
                       _close_sketches().alias("close")).checkpoint())
    judged = _judged(lines, entries.where("close").select("first", "line").distinct()
                     .checkpoint()).checkpoint()
    compared = entries.join(judged, ["first", "line"], "left").select(
        "code", "line", *SKETCH, (~F.coalesce("alike", F.lit(False))).alias("unlike"))
    lists = (_lists_of_unlike(compared).select(F.xxhash64("lines").alias("list"), "lines")
             .mapInArrow(_keep_close, "list bigint, line bigint, unlike boolean").checkpoint())
    members = (lists.join(_texts(lines, lists.select("line").distinct().checkpoint()), "line")
               .groupBy("list")
               .agg(F.collect_list(F.struct("line", "unlike", "plain")).alias("members")))
    return connected_components(
        judged.where("alike").select(F.col("first").alias("a"), F.col("line").alias("b"))
        .unionByName(members.select("members").mapInArrow(_compare_lists, "a bigint, b bigint")))


def repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to take out: ``id``, ``text_hash`` and their ``numbers`` in each text."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = fresh_dir(spark, "lines")
    find_lines(df, id_col, text_col).write.option("compression", "zstd").parquet(path)
    lines = spark.read.parquet(path)
    place = F.struct("id", "text_hash", "number")
    groups = (lines.groupBy("line").agg(F.count("*").alias("n"))
              .join(similar_lines(lines).withColumnRenamed("node", "line"), "line", "left")
              .where("n > 1 OR component IS NOT NULL")
              .select("line", F.coalesce("component", "line").alias("component")).checkpoint())
    found = lines.select("line", place.alias("place")).join(groups, "line").checkpoint()
    first = found.groupBy("component").agg(F.min("place").alias("first"))
    repeated = (join_common(found, first, ["component"]).where("place <> first").select("place.*")
                .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("number"))
                                                .alias("numbers")).checkpoint())
    discard(spark, path)
    return repeated


def dedup_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                removed_col: str | None = "removed_lines") -> DataFrame:
    """``df`` without its repeated lines: all rows and columns, the text shortened, and
    ``removed_col`` with the numbers (from 0) of the lines taken out, in place of a column of that
    name; without ``removed_col``, the columns of ``df`` alone.

    Lines of any length count if they hold a letter or digit; others (brackets, rules) give a text
    its form and stay. The first line of a group, by id and then by place, stays. Missing and empty
    texts stay as they are. Rows that share id and text count as one row, so none of them loses
    lines to the other. A text can become empty.
    """
    names = [free_name(df, name) for name in ("line_id", "line_text_hash", "line_numbers")]
    repeated = broadcast_if_small(repeated_lines(df, id_col, text_col).toDF(*names),
                                  BROADCAST_ROWS)
    numbers = column(names[2])
    text = F.when(numbers.isNull(), column(text_col)).otherwise(F.array_join(F.filter(
        F.split(column(text_col), "\n", -1),
        lambda line, at: ~F.array_contains(numbers, at)), "\n"))
    same = (column(id_col).eqNullSafe(column(names[0]))
            & (F.xxhash64(column(text_col)) == column(names[1])))
    removed = F.coalesce(numbers, F.array().cast("array<int>"))
    return df.join(repeated, same, "left").select(
        *[text.alias(name) if name == text_col else column(name) for name in df.columns
          if name != removed_col], *([removed.alias(removed_col)] if removed_col else []))
