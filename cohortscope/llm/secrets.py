"""Finding credentials in whole texts: fixed patterns, and values that are hard to guess.

What stands behind a word such as *password* may be a placeholder or a real secret. The number of
guesses an attacker would need tells them apart: the cheapest way to build the value from common
words, dates, repeats, keyboard walks and blind spans, found by dynamic programming.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.rows import column, map_texts, slices
from cohortscope.llm.spans import Spans
from cohortscope.session import checkpoint_dir

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_LETTERS = re.compile(rb"(?<![a-z])[a-z]{3,20}(?![a-z])")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")

# Words that announce a credential, and how its value may follow: up to the closing quote, if it is
# quoted. What follows "is" must hold more than letters, as sentences go on with words.
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "api", "credential", "login")
_CONTEXT = re.compile(
    r"(?<![A-Za-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_ -]?key|credentials?|"
    r"login)[\"']?(?:\x20{0,3}[:=]\x20{0,3}|\x20is\x20)"
    r"(?:\"([!#-~]{4,})\"|'([!-&(-~]{4,})'|[\"']?([!-~]{4,}))",
    re.ASCII | re.IGNORECASE)
# Values needing at least so many guesses (as a power of ten) count as secrets.
MIN_GUESSES = 8.0
# Longest unit whose repeats are looked for. Once so many places in a row cost MIN_GUESSES, no
# longer value can cost less: a repeat, walk, word or date over them costs as much at one of them.
MAX_UNIT = 32
# Up to this length a value's exact cost is told, and a keyboard walk is taken as one.
EXACT_LENGTH = 64

# Words that people choose or leave as placeholders, most common first.
COMMON_WORDS = (
    "password pass admin welcome qwerty letmein login master hello secret change changeme user "
    "test example dummy sample default guest root token key your yourpassword here value none "
    "null true false string insert replace enter monkey dragon football baseball sunshine "
    "princess shadow superman michael jordan summer winter spring autumn love money house "
    "computer internet server database service account access private public company office "
    "january february march april june july august september october november december monday "
    "friday sunday flower orange banana cookie cheese coffee pepper ginger silver golden purple "
    "yellow black white green blue the and for you not are with this that have from they will "
    "what there when make like time just know take people into year good some could them other "
    "than then look only come over think also back after use two how our work first well way "
    "even new want because any these give day most").split()
_RANKS = {word: log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
# Words of the corpus that count as known: the most frequent of those in several documents.
MAX_WORDS, LEAST_DOCUMENTS, LONGEST = 50_000, 5, 20
_LOOK_ALIKES = str.maketrans("013457@$!", "oleastasi")
_DATE = re.compile(
    r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
    r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d", re.ASCII)
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in _ROWS for a, b in zip(row, row[1:])}
_NEXT |= {pair[::-1] for pair in _NEXT}


def _blind_cost(char: str) -> float:
    """Power of ten of the characters to try for one of this kind."""
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def guess_cost(value: str, ranks: dict[str, float] = _RANKS) -> float:
    """Guesses needed for a value, as a power of ten: the minimum over all its segmentations, with
    ``ranks`` as the cost of each known word. For a value of over ``EXACT_LENGTH`` characters that
    is certain to be hard, a lower bound."""
    low = value.lower()
    plain = low.translate(_LOOK_ALIKES)
    dates = {}
    for start in range(len(value)):
        if hit := _DATE.match(value, start):
            dates.setdefault(hit.end(), []).append(start)
    best = [0.0]
    same = [0] * (MAX_UNIT + 1)  # characters up to here that equal the one so many places before
    for end in range(1, len(value) + 1):
        if end > EXACT_LENGTH and (least := min(best[-MAX_UNIT:])) >= MIN_GUESSES:
            return least
        options = [best[end - 1] + _blind_cost(value[end - 1])]
        for start in range(max(0, end - LONGEST), end - 2):
            if (rank := ranks.get(low[start:end])) is not None:
                shifted = 0.0 if value[start:end] in (low[start:end], low[start:end].upper()) \
                    else log10(2)
                options.append(best[start] + rank + shifted)
            elif (rank := ranks.get(plain[start:end])) is not None:
                options.append(best[start] + rank + 1.0)
        for start in dates.get(end, ()):
            options.append(best[start] + log10(366 * 120))
        start = end - 1
        while (start and end - start < EXACT_LENGTH
               and low[start - 1:start + 1] in _NEXT):  # a walk over neighbouring keys
            start -= 1
            if end - start > 2:
                options.append(best[start] + log10(47 * (end - start)))
        for width in range(1, min(end - 1, MAX_UNIT) + 1):  # the span before, repeated
            same[width] = same[width] + 1 if value[end - 1] == value[end - 1 - width] else 0
            start = end - width - same[width] // width * width
            if start < end - width and end - start > 2:
                unit = min(best[start + width] - best[start],
                           sum(map(_blind_cost, value[end - width:end])))
                options.append(best[start] + max(unit, 0.0) + log10((end - start) // width))
        best.append(min(options))
    return best[-1]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of the fixed patterns' matches, in order."""
    low = text.lower()
    found = []
    if any(word in low for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def guarded_values(text: str, taken: list[tuple[int, int, int]],
                   ranks: dict[str, float] = _RANKS) -> list[tuple[int, int, float]]:
    """Start, end and guess cost of hard values in credential contexts, whole, unless a
    span of ``taken`` covers them."""
    low = text.lower()
    if not any(word in low for word in _CONTEXT_WORDS):
        return []
    found, known = [], Spans((start, end) for start, _, end in taken)
    for m in _CONTEXT.finditer(text):
        value = m[m.lastindex] if m.lastindex < 3 else m[3].rstrip("\"',;.)]}>")
        start, end = m.start(m.lastindex), m.start(m.lastindex) + len(value)
        sentence = value.isalpha() and " is " in text[m.start():start].lower()
        if not sentence and not known.cover(start, end):
            cost = guess_cost(value, ranks)
            if cost >= MIN_GUESSES:
                found.append((start, end, cost))
    return found


def word_ranks(df: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Cost of the words of a corpus in guesses, as a power of ten: common ones come first.

    Words are runs of 3 to 20 letters a-z in either case, counted once per document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part["text"].to_pylist():
                    seen.update(set(_LETTERS.findall(text.lower())))
                if len(seen) > 1_000_000:  # bounds a task's memory; Spark adds the counts up
                    yield made(seen)
                    seen.clear()
        yield made(seen)

    def made(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([word.decode() for word in seen], pa.string()),
            pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    texts = df.where(column(text_col).isNotNull()).select(
        column(text_col).cast("string").cast("binary").alias("text"))
    checkpoint_dir(df.sparkSession)
    words = (texts.mapInArrow(count, "word string, n bigint").groupBy("word")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
             .withColumn("level", F.floor(8 * F.log2("n"))).checkpoint())
    least, kept = None, 0  # the lowest level of frequency down to which there are few enough
    for level, number in sorted(words.groupBy("level").count().collect(), reverse=True):
        kept += number
        if kept > MAX_WORDS:
            break
        least = level
    common = words.where(F.col("level") >= least).collect() if least is not None else []
    common.sort(key=lambda row: (-row.n, row.word))
    found = {row.word: log10(rank + 1) for rank, row in enumerate(common, 1)}
    return found | {word: min(cost, found.get(word, cost)) for word, cost in _RANKS.items()}


def scan_text(text: str, ranks: dict[str, float] = _RANKS) -> tuple:
    base = base_spans(text)
    named = [(start, end, KINDS[kind]) for start, kind, end in base]
    hard = guarded_values(text, base, ranks)
    said = ",".join(f"{kind}:{start}:{end}" for start, end, kind in named)
    every = sorted(named + [(start, end, "value") for start, end, _ in hard], key=lambda x: x[0])
    counts = [sum(kind == name for _, _, kind in named) for name in KINDS]
    return (*counts, hashlib.sha256(said.encode()).hexdigest(),
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in every),
            max((cost for *_, cost in hard), default=None))


def secret_scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                ranks: dict[str, float] | None = None) -> DataFrame:
    """Per row its id, the number of matches of each fixed pattern, a digest of their spans, all
    ``spans`` (``kind:start:end`` in characters, end exclusive) and the greatest guess cost
    among the added ``value`` spans. ``ranks`` are the words known to be guessed, by default a
    short list; :func:`word_ranks` learns those of a corpus.

    A missing or empty text has no spans. Repeated rows are each scanned.
    """
    return map_texts(
        df, id_col, text_col, lambda texts: [list(x) for x in zip(*(scan_text(text, ranks or _RANKS)
                                                                   for text in texts))],
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
        "hardest_value double")
