"""Rules that tell prose from junk: repetition counts and distance from each language's habits.

Documents of a language use its kinds of characters and its common words at steady rates.
Both histograms are summed over the whole corpus per declared language; a document whose own
histograms lie far from those of every language (Jensen-Shannon distance) is not prose. Short
texts have unsteady histograms, so each comparison asks for a minimum length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortscope.llm.rows import column, map_texts, slices

SYMBOLS = "#*$%&|<>"
# A text must have so many words, and at most this percentage of them in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# So many of a language's most frequent words become bins of its histogram.
COMMON_WORDS = 40
# A task hands its counts on when it holds so many.
HELD_COUNTS = 200_000
# Languages with at least so many counted words get a reference; with fewer, chance alone would
# drive the common words apart.
MIN_LANGUAGE_WORDS = 2000
# Greatest distances from the nearest language, and the words that each comparison needs. The
# fewer words, the farther chance alone drives common words apart, which widens their limit.
MAX_CHARACTER_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.30
MIN_WORDS_FOR_CHARACTERS = 50
MIN_WORDS_FOR_WORDS = 50

# Kinds of bytes: small and capital letters, digits, blanks, line ends, sentence marks, other
# marks, and the bytes of characters beyond ASCII.
_KINDS = np.select(
    [[chr(b) in kind for b in range(256)] for kind in (
        "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t",
        "\n\r\v\f", ".,;:!?'\"()-")] + [[b >= 128 for b in range(256)]],
    [0, 1, 2, 3, 4, 5, 7], 6)
N_KINDS = 8
_KIND_OF = np.eye(N_KINDS, dtype=np.int64)[_KINDS]


def character_kinds(data: bytes) -> np.ndarray:
    """How many bytes of each kind a text has."""
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_OF


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of a histogram to each row of ``b``."""
    p, q = a / a.sum(), b / b.sum(axis=1, keepdims=True)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


@dataclass
class References:
    """Per language a histogram over kinds of bytes, and one over its common words whose last
    bin holds all other words; ``words`` maps each language's common words to their bins."""

    languages: list[str]
    kinds: np.ndarray
    words: list[dict[bytes, int]]
    counts: np.ndarray

    def distances(self, kinds: np.ndarray, words: Counter, n_words: int) -> tuple[float, float]:
        """Least distance to any language by kinds of characters and by common words."""
        if not len(self.kinds) or not n_words:
            return 0.0, 0.0
        by_word = []
        for bins, reference in zip(self.words, self.counts):
            own = np.zeros(COMMON_WORDS + 1)
            for word, at in bins.items():
                own[at] = words.get(word, 0)
            own[-1] = n_words - own.sum()
            by_word.append(distance(own, reference[None])[0])
        return float(distance(kinds, self.kinds).min()), float(min(by_word))


def language_counts(df: DataFrame, text_col: str, language_col: str) -> DataFrame:
    """Per language: bytes by kind (``kind`` 0 to 7), its words (``kind`` -1) and each different
    word (``kind`` -2), counted over all rows with a language."""
    source = df.where(column(language_col).isNotNull() & column(text_col).isNotNull()).select(
        column(language_col).cast("string").alias("language"),
        column(text_col).cast("string").cast("binary").alias("text"))

    def table(counts: Counter) -> pa.RecordBatch:
        languages, kinds, words = zip(*counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(languages), pa.array(kinds, pa.int32()), pa.array(words, pa.binary()),
             pa.array(counts.values(), pa.int64())], ["language", "kind", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                texts: dict[str, list[bytes]] = {}
                for language, text in zip(part["language"].to_pylist(), part["text"].to_pylist()):
                    texts.setdefault(language, []).append(text)
                for language, own in texts.items():
                    whole = b"\n".join(own)
                    words = whole.lower().split()
                    counts[language, -1, b""] += len(words)
                    for kind, n in enumerate(character_kinds(whole).tolist()):
                        counts[language, kind, b""] += n
                    for word, n in Counter(words).items():
                        counts[language, -2, word] += n
                if len(counts) > HELD_COUNTS:
                    yield table(counts)
                    counts = Counter()
        if counts:
            yield table(counts)

    return (source.mapInArrow(run, "language string, kind int, word binary, n bigint")
            .groupBy("language", "kind", "word").agg(F.sum("n").alias("n")))


def learn_references(df: DataFrame, text_col: str = "text",
                     language_col: str = "lang") -> References:
    """The languages' histograms over the whole corpus; for each, ``COMMON_WORDS`` and a few more
    rows are collected. The ranking is filtered at once, so Spark drops rarer words before it
    brings those of a language together."""
    counts = language_counts(df, text_col, language_col)
    per_language = Window.partitionBy("language")
    order = per_language.orderBy(F.when(F.col("kind") == -2, F.col("n")).desc_nulls_first(),
                                 "word")
    ranked = (counts.withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= COMMON_WORDS + N_KINDS + 1)
              .withColumn("n_words", F.max(F.when(F.col("kind") == -1, F.col("n")))
                          .over(per_language)))
    rows = (ranked.where(F.col("n_words") >= MIN_LANGUAGE_WORDS)
            .select("language", "kind", "word", "n").collect())
    languages = sorted({row.language for row in rows})
    kinds = np.zeros((len(languages), N_KINDS))
    counted = np.zeros((len(languages), COMMON_WORDS + 1))
    words: list[dict[bytes, int]] = [{} for _ in languages]
    for row in sorted(rows, key=lambda r: (r.language, r.kind, r.word)):
        at = languages.index(row.language)
        if row.kind >= 0:
            kinds[at, row.kind] = row.n
        elif row.kind == -1:
            counted[at, -1] += row.n
        else:
            counted[at, len(words[at])] = row.n
            counted[at, -1] -= row.n
            words[at][bytes(row.word)] = len(words[at])
    return References(languages, kinds, words, counted)


def word_limit(n_words: int) -> float:
    """Greatest word distance of a text with so many words: the expected sampling noise of a
    histogram, (bins - 1) / (8 n ln 2), adds to the squared limit."""
    return (MAX_WORD_DISTANCE**2 + COMMON_WORDS / (8 * log(2) * n_words)) ** 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a 3-word window that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if count[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def quality_rules(df: DataFrame, references: References, id_col: str = "doc_id",
                  text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Per row its id, the counts of the rules, the distances from the nearest language,
    ``base_failed`` (too short or too repetitive) and ``kept``.

    A missing or empty text has no words and fails. Without any reference, the distances are 0
    and only the fixed rules decide; so they do for a text whose declared language has none.
    Repeated rows are each judged.
    """

    def judge(text: str) -> tuple:
        data = text.encode()
        words = data.split()
        n_words, n_repeated = len(words), repeated_words(words)
        failed = n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        by_kind, by_word = references.distances(
            character_kinds(data), Counter(data.lower().split()), n_words)
        far = (n_words >= MIN_WORDS_FOR_CHARACTERS and by_kind > MAX_CHARACTER_DISTANCE
               or n_words >= MIN_WORDS_FOR_WORDS and by_word > word_limit(n_words))
        return (n_words, len(text) - sum(map(text.count, " \t\n\v\f\r")),
                sum(map(text.count, SYMBOLS)), repeated_lines(data), n_repeated, by_kind, by_word,
                failed, not failed and not far)

    language = column(language_col).cast("string")
    rows = df.select(
        F.struct(column(id_col).alias("id"), (language.isNotNull() & ~language.isin(
            references.languages)).alias("rare")).alias("row"), column(text_col).alias("text"))
    judged = map_texts(
        rows, "row", "text", lambda texts: [list(x) for x in zip(*map(judge, texts))],
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, character_distance double, word_distance double, "
        "base_failed boolean, kept boolean")
    return judged.select(
        F.col("row.id").alias(id_col), *judged.columns[1:-1],
        (F.col("kept") | F.col("row.rare") & ~F.col("base_failed")).alias("kept"))
