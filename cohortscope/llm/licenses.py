"""Finding licence notices, also misspelt ones, in whole texts.

A short notice that allows ``k`` edits is cut into ``k + 1`` pieces. Wherever the notice stands
with at most ``k`` edits, one piece is untouched, so an exact search for all pieces at once finds
every candidate place; bounded-error matching around it then decides and gives the span.
"""

from __future__ import annotations

from bisect import bisect
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame

from cohortscope.llm.rows import map_texts
from cohortscope.llm.words import plain_words

# Phrases that count wherever their words stand together, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices in plain lower-case words, by the label they give.
NOTICES = {
    "apache": ["licensed under the apache license version 2 0",
               "the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification"],
    "cc-by": ["licensed under a creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0"],
    "cc-by-sa": ["licensed under cc by sa 4 0"],
    "gpl": ["this program is free software you can redistribute it and or modify it",
            "gnu general public license version"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy",
            "released under the mit license"],
    "mpl": ["subject to the terms of the mozilla public license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}

# One edit (a letter put in, left out or replaced) is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 12


@lru_cache(maxsize=1)
def _search():
    """The automaton over all pieces and, per notice, its label, length, edits and pattern."""
    import ahocorasick
    import regex

    seeds, notices = {}, []
    for label, texts in NOTICES.items():
        for text in texts:
            edits = len(text) // CHARACTERS_PER_EDIT
            pattern = regex.compile(f"(?b)(?:{regex.escape(text)}){{e<={edits}}}")
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(text[start:end], []).append((len(notices), end))
            notices.append((label, len(text), edits, pattern))
    automaton = ahocorasick.Automaton()
    for seed, places in seeds.items():
        automaton.add_word(seed, places)
    automaton.make_automaton()
    return automaton, notices


def find_notices(text: str) -> list[tuple[str, int, int, int]]:
    """Label, start, end and edits of the notices in a text of plain words joined by spaces."""
    automaton, notices = _search()
    found, searched = [], {}
    for last, places in automaton.iter(text):
        for notice, seed_end in places:
            label, length, edits, pattern = notices[notice]
            start = last + 1 - seed_end
            free = searched.get(notice, 0)
            if last < free:  # an earlier piece has led here already
                continue
            low, high = max(free, start - edits), start + length + edits
            if hit := pattern.search(text, low, high):
                found.append((label, hit.start(), hit.end(), sum(hit.fuzzy_counts)))
                searched[notice] = hit.end()
    kept = []  # of notices that overlap, the one with fewest edits, then the longest
    for hit in sorted(found, key=lambda x: (x[3], x[1] - x[2], x[0])):
        at = bisect(kept, (hit[1],))  # those kept do not overlap, so only two can meet this one
        near = kept[max(at - 1, 0):at + 1]
        if not any(hit[1] < end and start < hit[2] for start, end, *_ in near):
            kept.insert(at, (hit[1], hit[2], hit[0], hit[3]))
    return [(label, start, end, edits) for start, end, label, edits in kept]


def scan_text(data: bytes) -> tuple:
    """Word count, phrase count, first and last phrase start, labels and notices of a text."""
    words = plain_words(data)
    text = b" ".join(words).decode()
    padded = f" {text} "
    places, base, labels, score = [], set(), set(), 0.0
    notices = find_notices(text)
    starts: list[int] = []  # where each word starts, once anything is found

    def word_at(place: int) -> int:
        if not starts:
            starts.extend(accumulate((len(word) + 1 for word in text.split(" ")), initial=0))
        return bisect(starts, place) - 1

    for phrase, label in PHRASES.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            places.append(word_at(at))
            base.add(label)
            at = padded.find(f" {phrase} ", at + 1)
    spans = []
    for label, start, end, edits in notices:
        labels.add(label)
        score = max(score, 1 - edits / (end - start))
        first = word_at(start + (text[start] == " "))
        last = word_at(end - 1 - (text[end - 1] == " "))
        spans.append({"label": label, "first_word": first, "last_word": last, "edits": edits})
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if base else score, spans)


def license_scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_words``, the count and the first and last start (in words from 0) of
    the phrases, ``base_labels`` of the phrases, ``labels`` of phrases and notices, a ``score``
    (1 for a phrase, else the share of a notice's characters that needed no edit, else 0) and
    the ``notices`` with their spans in words and their edits.

    A missing or empty text has no words, no labels and score 0. Repeated rows are each scanned.
    """
    return map_texts(
        df, id_col, text_col, lambda texts: [list(x) for x in zip(*map(scan_text, texts))],
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, notices array<struct<label string, first_word bigint, "
        "last_word bigint, edits bigint>>", as_bytes=True)
