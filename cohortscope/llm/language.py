"""The language of each document, from its text and from what is known about where it stands.

Four kinds of evidence are combined by Bayes' rule: how likely the text's letter triples are in
each language, which language the document declares, the suffix of its host name, and what the
host's other documents are written in. Hosts with few documents lean on their suffix, and suffixes
on the whole corpus. All rates are counted over the whole corpus.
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

from cohortscope.llm.rows import column, join_on_id, slices
from cohortscope.session import checkpoint_dir

# Triples of letters fall into so many bins.
BINS = 8192
# Declared languages with at least so many triples (about a page of text) are told apart.
MIN_TRIPLES = 2000
UNKNOWN = "und"
# Triples overlap and words repeat, so a text counts as if it had one triple in so many.
TRIPLES_PER_EVIDENCE = 5
# Documents that a suffix's, or a host's, own rates must outweigh.
SUFFIX_WEIGHT, HOST_WEIGHT = 100.0, 10.0
# Share of texts expected in none of the languages, in which all bins are equally likely.
UNKNOWN_SHARE = 0.001
MIN_CONFIDENCE = 0.5
# The documents of a host are spread over so many parts when they meet the host's rates.
SALTS = 16

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32
                 for c in range(256))


# Codes, numbers and addresses are in no language.
_CODES = re.compile(rb"(?<!\S)[^\s0-9@]*[0-9@]\S*")


def markup_language(html: Column) -> Column:
    """The main part (``en`` of ``en-GB``) of the language that a page's html tag declares."""
    found = F.regexp_extract(html, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    return F.when(found != "", F.lower(found))


def triples(data: bytes) -> np.ndarray:
    """Bins of the letter triples of a text in UTF-8; words are joined by one space, and those
    with a digit or @ are left out."""
    text = b" ".join(_CODES.sub(b" ", data).translate(_LETTERS).split())
    codes = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    if not text:
        return codes[:0]
    mixed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435769)
    return mixed >> np.uint32(32 - BINS.bit_length() + 1)


def triple_counts(source: DataFrame) -> DataFrame:
    """``declared``, ``bin`` and ``n`` over all texts that declare a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                for declared, text in zip(part["declared"].to_pylist(), part["text"].to_pylist()):
                    own = counts.setdefault(declared, np.zeros(BINS, np.int64))
                    own += np.bincount(triples(text), minlength=BINS)
        for declared, own in counts.items():
            bins = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([declared] * len(bins), pa.string()), pa.array(bins.astype(np.int32)),
                 pa.array(own[bins])], ["declared", "bin", "n"])

    return (source.where("declared IS NOT NULL").select("declared", "text")
            .mapInArrow(run, "declared string, bin int, n bigint")
            .groupBy("declared", "bin").agg(F.sum("n").alias("n")))


def learn_triples(source: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and, for each and for the unknown one, the log rate of every bin."""
    counts = triple_counts(source).checkpoint()
    sizes = counts.groupBy("declared").agg(F.sum("n").alias("size"))
    languages = sorted(row.declared for row in
                       sizes.where(F.col("size") >= MIN_TRIPLES).collect())
    rates = np.full((len(languages) + 1, BINS), 0.5)
    places = {name: at for at, name in enumerate(languages)}
    for part in counts.where(F.col("declared").isin(languages)).toArrow().to_batches():
        own = [places[name] for name in part["declared"].to_pylist()]
        rates[own, part["bin"].to_numpy()] += part["n"].to_numpy()
    return languages, np.log(rates / rates.sum(axis=1, keepdims=True))


def identify(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str = "lang",
    host_col: str = "source",
) -> DataFrame:
    """Per row its id, ``language``, ``confidence`` (0 to 1) and ``kept``.

    ``kept`` is false for texts without a plain word, missing ones included (their language is
    ``und``), for texts in none of the corpus's languages and for undecided ones. A declared
    language with too little text to be told apart is taken at its word: its texts are kept, and
    those that read as none of the others are said to be in it. A missing declaration, host or
    suffix is no evidence. Without any declared language in the corpus, all
    is unknown and nothing is rejected but texts without a word. Repeated rows are each judged.
    """
    checkpoint_dir(df.sparkSession)
    host = column(host_col).cast("string")
    source = df.select(
        column(id_col).alias("id"), column(declared_col).cast("string").alias("declared"),
        host.alias("host"),
        F.when(host.contains("."), F.substring_index(host, ".", -1)).alias("suffix"),
        F.coalesce(column(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    languages, rates = learn_triples(source)
    n, names = len(languages) + 1, [*languages, UNKNOWN]

    known = T.StructType(source.schema.fields[:4])
    read = T.StructType(known.fields + T.StructType.fromDDL("best int, likelihood array<double>")
                        .fields)
    read_types = to_arrow_schema(read)

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.full((part.num_rows, n), np.nan)
                for at, text in enumerate(part["text"].to_pylist()):
                    if len(own := triples(text)):
                        found[at] = rates @ np.bincount(own, minlength=BINS) / TRIPLES_PER_EVIDENCE
                best = np.where(np.isnan(found[:, 0]), -1, np.nan_to_num(found).argmax(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [part[i].cast(read_types[i].type) for i in range(4)] + [
                        pa.array(best.astype(np.int32)),
                        pa.ListArray.from_arrays(
                            np.arange(0, found.size + 1, n, dtype=np.int32), found.ravel())
                        .cast(read_types[5].type)], schema=read_types)

    docs = source.mapInArrow(read_texts, read).checkpoint()

    def counts_by(*keys: str) -> DataFrame:
        """How many texts read as each language, per value of the keys."""
        return docs.where("best >= 0").groupBy(*keys).agg(
            F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(n)])
            .alias("counts"))

    overall = np.array(counts_by().first()[0]) + 0.5
    overall[-1] = UNKNOWN_SHARE * overall[:-1].sum() if languages else 1.0
    overall /= overall.sum()
    said = {row.declared: np.array(row.counts) for row in
            counts_by("declared").where(F.col("declared").isin(languages)).collect()}
    said_rates = {name: np.log((said.get(name, np.zeros(n)) + 0.5) / (
        sum(said.values(), np.zeros(n)) + 0.5 * n)) for name in languages}

    by_host = (counts_by("host", "suffix").where("host IS NOT NULL")
               .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    by_suffix = counts_by("suffix").where("suffix IS NOT NULL").select(
        "suffix", F.col("counts").alias("suffix_counts"))
    placed = (docs.withColumn("salt", F.pmod(F.xxhash64("id", "likelihood"), F.lit(SALTS))
                              .cast("int"))
              .join(by_host.join(by_suffix, "suffix", "left").select(
                  "host", "salt", F.col("counts").alias("host_counts"), "suffix_counts"),
                  ["host", "salt"], "left")
              .select("id", "declared", "likelihood", "host_counts", "suffix_counts"))

    result = (T.StructType().add(id_col, source.schema["id"].dataType).add("language", "string")
              .add("confidence", "double").add("kept", "boolean"))
    result_types = to_arrow_schema(result)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(values: pa.Array) -> np.ndarray:
            return np.array([x or [0.0] * n for x in values.to_pylist()]).reshape(-1, n)

        for batch in batches:
            suffixes, hosts = matrix(batch["suffix_counts"]), matrix(batch["host_counts"])
            prior = (suffixes + SUFFIX_WEIGHT * overall) / (
                suffixes.sum(1, keepdims=True) + SUFFIX_WEIGHT)
            prior = (hosts + HOST_WEIGHT * prior) / (hosts.sum(1, keepdims=True) + HOST_WEIGHT)
            score = matrix(batch["likelihood"]) + np.log(prior)
            said_to_be = batch["declared"].to_pylist()
            for at, declared in enumerate(said_to_be):
                if declared in said_rates:
                    score[at] += said_rates[declared]
            rare = np.array([x is not None and x not in said_rates for x in said_to_be], bool)
            readable = ~np.isnan(score[:, 0])
            score = np.where(readable[:, None], score, 0.0)
            share = np.exp(score - score.max(1, keepdims=True))
            share /= share.sum(1, keepdims=True)
            best = np.where(readable, share.argmax(1), n - 1)
            confidence = np.where(readable, share.max(1), 0.0)
            kept = readable & (rare | (confidence >= MIN_CONFIDENCE) & ((best < n - 1) | (n == 1)))
            named = [declared if own and i == n - 1 else names[i] for declared, own, i in
                     zip(said_to_be, rare & readable, best)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].cast(result_types[0].type), pa.array(named, pa.string()),
                 pa.array(confidence), pa.array(kept)], schema=result_types)

    return placed.mapInArrow(weigh, result)


def keep_identified(df: DataFrame, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The rows of ``df`` whose language is known, all columns kept. Of rows that share an id, a
    missing one included, all stay if one does."""
    kept = identify(df, id_col, **columns).where("kept").select(column(id_col))
    return join_on_id(df, id_col, kept, "left_semi")
