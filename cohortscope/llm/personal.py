"""Finding personal data in whole texts: fixed patterns, and a sequence model for the rest.

Addresses of mail and machines, card numbers and international phone numbers have fixed forms.
Other personal data shows in the form of a word together with its neighbours: national phone and
identity numbers, dates of birth, accounts and names behind a title. A linear-chain conditional
random field learns these forms from a small table of marked sentences.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from cohortscope.llm.rows import map_texts
from cohortscope.llm.spans import Spans

KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's first digit has none before it, so long digit runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# The model's sequences: the words within so many places of a digit or a title.
REACH = 6
# Longer stretches are read in pieces, so that a text full of numbers needs no endless sequence.
LONGEST = 200
# Words that a piece reads beyond its own on either side, so that no border hides a neighbour.
MARGIN = 3 * REACH
_CUE = re.compile(r"[0-9]|\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme)\b", re.ASCII)
# Words that the model sees as such; of all others it sees the form only.
CUE_WORDS = frozenset(
    "mr mrs ms dr herr frau mme phone tel telefon fax mobile call ring number ssn security tax "
    "passport card id born dob birth né geboren iban account version license page".split())
PENALTY = 0.05
STEPS = 300


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of ``local@domain``, found from each @ outwards."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, domain.end()))
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return found


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the fixed patterns' matches, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


@lru_cache(maxsize=100_000)
def word_shape(word: str) -> str:
    """The form of a word: X and x for runs of capitals and small letters, digits counted."""
    word = word.rstrip(".,;:!?\"'")
    word = re.sub(r"[^\W\d_]+", lambda m: re.sub("x+", "x", re.sub("X+", "X", "".join(
        "X" if c.isupper() else "x" for c in m[0]))), word[:40])
    return re.sub(r"[0-9]+", lambda m: f"{{{min(len(m[0]), 12)}}}", word)


def features(words: list[str]) -> list[list[str]]:
    """Per word its own form and those of both neighbours, and the cue words among them."""
    shapes = ["<", *map(word_shape, words), ">"]
    names = [w.lower().rstrip(".,;:") for w in words]
    cues = ["", "", *(w if w in CUE_WORDS else "" for w in names), ""]
    return [["one", f"0{shapes[i + 1]}", f"-{shapes[i]}", f"+{shapes[i + 2]}",
             f"-+{shapes[i]} {shapes[i + 1]}", f"w{cues[i + 2]}", f"v{cues[i + 1]}",
             f"u{cues[i]}"] for i in range(len(words))]


class WordFormModel:
    """A linear-chain conditional random field over the features of words."""

    def __init__(self, labels: list[str], feature_ids: dict[str, int]):
        self.labels, self.feature_ids = labels, feature_ids
        self.weights = np.zeros((len(feature_ids) + 1, len(labels)))  # the last row stays 0
        self.moves = np.zeros((len(labels), len(labels)))

    def padded(self, sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers by sequence, place and feature, and the sequences' lengths."""
        lengths = np.array([len(s) for s in sequences])
        width = max(len(f) for s in sequences for f in s)
        ids = np.full((len(sequences), lengths.max(), width), len(self.feature_ids))
        for row, sequence in enumerate(sequences):
            for place, names in enumerate(sequence):
                ids[row, place, :len(names)] = [
                    self.feature_ids.get(name, len(self.feature_ids)) for name in names]
        return ids, lengths

    def fit(self, sequences: list[list[list[str]]], labels: list[list[int]]) -> None:
        """Maximise the penalised likelihood by gradient steps of adapted length."""
        ids, lengths = self.padded(sequences)
        n, longest, _ = ids.shape
        inside = np.arange(longest) < lengths[:, None]
        truth = np.zeros((n, longest, len(self.labels)))
        moved = np.zeros_like(self.moves)
        for row, own in enumerate(labels):
            truth[row, np.arange(len(own)), own] = 1
            np.add.at(moved, (own[:-1], own[1:]), 1)
        squares = [np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)]
        for _ in range(STEPS):
            score = self.weights[ids].sum(2)
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1)
                ahead[:, t] = np.where(inside[:, t, None], step + score[:, t], ahead[:, t - 1])
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(
                    self.moves + (score[:, t + 1] + back[:, t + 1])[:, None], axis=2)
                back[:, t] = np.where(inside[:, t + 1, None], step, 0)
            share = np.exp(ahead + back - total[:, None]) * inside[..., None]
            pairs = np.zeros_like(self.moves)
            for t in range(1, longest):
                joint = (ahead[:, t - 1, :, None] + self.moves
                         + (score[:, t] + back[:, t])[:, None] - total[..., None])
                pairs += (np.exp(joint) * inside[:, t, None, None]).sum(0)
            uphill = np.zeros_like(self.weights)
            np.add.at(uphill, ids, (truth - share)[:, :, None])
            uphill[-1] = 0
            for values, slope, square in ((self.weights, uphill, squares[0]),
                                          (self.moves, moved - pairs, squares[1])):
                slope = slope - PENALTY * values
                square += slope**2
                values += 0.5 * slope / np.sqrt(square)

    def decode(self, sequences: list[list[list[str]]]) -> list[list[str]]:
        """The likeliest labels of each sequence (Viterbi), all sequences at once."""
        ids, lengths = self.padded(sequences)
        score = self.weights[ids].sum(2)
        best, origin = score[:, 0], np.zeros(score.shape, int)
        for t in range(1, score.shape[1]):
            step = best[:, :, None] + self.moves
            inside = (t < lengths)[:, None]
            origin[:, t] = np.where(inside, step.argmax(1), np.arange(len(self.labels)))
            best = np.where(inside, step.max(1) + score[:, t], best)
        path = np.empty(score.shape[:2], int)
        path[:, -1] = best.argmax(1)
        for t in range(score.shape[1] - 1, 0, -1):
            path[:, t - 1] = origin[np.arange(len(path)), t, path[:, t]]
        return [[self.labels[i] for i in row[:n]] for row, n in zip(path, lengths)]


def parse_sentence(line: str) -> tuple[list[str], list[str]]:
    """Words and labels of a sentence whose personal data is marked as ``{kind words}``."""
    words, labels, label = [], [], ""
    for word in line.replace("}", " } ").split():
        if word.startswith("{"):
            label = word[1:]
        elif word == "}":
            label = ""
        elif not label and words and labels[-1] and not any(c.isalnum() for c in word):
            words[-1] += word  # a mark behind the closing brace belongs to the word before
        else:
            words.append(word)
            labels.append(label)
    return words, labels


@lru_cache(maxsize=1)
def learn_model(path: str | None = None) -> WordFormModel:
    """The model learned from a table of marked sentences (by default that of this package)."""
    lines = Path(path or Path(__file__).with_name("personal_sentences.txt")).read_text("utf-8")
    rows = [parse_sentence(line) for line in lines.splitlines() if line.strip()]
    labels = sorted({label for _, own in rows for label in own})
    sequences = [features(words) for words, _ in rows]
    names = dict.fromkeys(name for s in sequences for word in s for name in word)
    model = WordFormModel(labels, {name: i for i, name in enumerate(names)})
    model.fit(sequences, [[labels.index(x) for x in own] for _, own in rows])
    return model


def cue_sequences(text: str) -> list[tuple[list[re.Match], int, int]]:
    """The stretches of words that lie within ``REACH`` words of a digit or a title, in pieces:
    the words to read, and from where to where they are the piece's own."""
    if not _CUE.search(text):
        return []
    words = list(re.finditer(r"\S+", text))
    stretches, end = [], 0
    for at, word in enumerate(words):
        if _CUE.search(text, *word.span()):
            start = max(at - REACH, 0)
            if not stretches or start > end:
                stretches.append([start, start])
            end = stretches[-1][1] = min(at + REACH + 1, len(words))
    pieces = []
    for a, b in stretches:
        for at in range(a, b, LONGEST):
            start, stop = max(at - MARGIN, a), min(at + LONGEST, b)
            pieces.append((words[start:min(stop + MARGIN, b)], at - start, stop - start))
    return pieces


def model_spans(texts: list[str], model: WordFormModel) -> list[list[tuple[str, int, int]]]:
    """Kind, start and end of what the model finds in each text."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    labelled: list[list[tuple[re.Match, str]]] = [[] for _ in texts]
    sequences = [(i, *piece) for i, text in enumerate(texts) for piece in cue_sequences(text)]
    sequences.sort(key=lambda x: len(x[1]))
    start = 0
    while start < len(sequences):  # sequences of like length together, 100,000 words at most
        end = start + 1
        while end < len(sequences) and len(sequences[end][1]) * (end + 1 - start) <= 100_000:
            end += 1
        part = sequences[start:end]
        decoded = model.decode([features([w[0] for w in words]) for _, words, _, _ in part])
        for (i, words, first, stop), labels in zip(part, decoded):
            labelled[i] += [x for x in zip(words[first:stop], labels[first:stop]) if x[1]]
        start = end
    for text, own, spans in zip(texts, labelled, found):
        before, last = "", 0
        for word, label in sorted(own, key=lambda x: x[0].start()):
            stop = word.start() + len(word[0].rstrip(".,;:!?\"'"))
            if label == before and text[last:word.start()].isspace():  # the very next word
                spans[-1] = (label, spans[-1][1], stop)
            else:
                spans.append((label, word.start(), stop))
            before, last = label, word.end()
    return found


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  model: WordFormModel | None = None) -> DataFrame:
    """Per row its id, the number of matches of each fixed pattern, a digest of their spans,
    all ``spans`` (``kind:start:end`` in characters, end exclusive) and ``n_model``, how many of
    them the model added.

    A missing or empty text has no spans. The model's spans never replace a pattern's match:
    one that overlaps a match is left out. Repeated rows are each searched.
    """
    learned = model or learn_model()

    def run(texts: list[str]) -> list[list]:
        rows = []
        for text, added in zip(texts, model_spans(texts, learned)):
            base = base_spans(text)
            matches = Spans((start, end) for _, start, end in base)
            added = [x for x in added if x[1] < x[2] and not matches.overlap(*x[1:])]
            said = [f"{kind}:{start}:{end}" for kind, start, end in base]
            rows.append((*(sum(x[0] == kind for x in base) for kind in KINDS),
                         hashlib.sha256(",".join(said).encode()).hexdigest(),
                         ",".join(said + [f"{k}:{a}:{b}" for k, a, b in sorted(added)]),
                         len(added)))
        return [list(x) for x in zip(*rows)]

    return map_texts(
        df, id_col, text_col, run,
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
        "spans string, n_model bigint")
