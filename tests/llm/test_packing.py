"""Packed sequences: whole token ids, no holes, and as few sequences as best fit gives."""

import random
import zlib

import numpy as np
import pytest

from cohortscope.llm import packing, queries
from tests.conftest import data_dir
from tests.llm.odd import no_documents, odd_documents


def best_fit(lengths, capacity) -> int:
    """Sequences that plain best fit opens when it places one document after the other."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - length)
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(30))
def test_rounds_place_documents_as_plain_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 40, 100])
    lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 3)]))
               for _ in range(rng.randrange(1, 200))]
    counts = {length: lengths.count(length) for length in lengths}
    runs = packing.best_fit_runs(counts, capacity)
    used = {}
    for place, length in enumerate(sorted(lengths, reverse=True)):
        first, sequence, each, offset = runs[np.searchsorted(runs[:, 0], place, "right") - 1]
        at = place - first
        used.setdefault(sequence + at // each, []).append((offset + at % each * length, length))
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(used) == best_fit(lengths, capacity)


def library_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.word_vocabulary())
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_give_the_ids_of_the_whole_text(monkeypatch):
    monkeypatch.setattr(packing, "MAX_WORDS", 40)
    texts = ["It's here. Isn't it, é. É., 5. x_. a.b. ́. é, Ünter uns. ",
             "<|endoftext|>. <|ENDOFTEXT|> Don'T İ. 日本語. .,. ... मा. ½. _. Å.",
             *(" ".join(f"Word{i}x{j}." for j in range(20)) for i in range(9)), ""]
    own = packing.WordIds(queries.word_vocabulary())
    for _ in range(2):
        for text, want in zip(texts, library_ids(texts)):
            assert np.frombuffer(own.encode([text.encode()])[0], np.int32).tolist() == want


def check_packed(df, capacity):
    rows = packing.packed_documents(df, queries.word_vocabulary(), sequence_tokens=capacity,
                                    keep_ids=True).checkpoint()
    by_sequence, by_text = {}, {}
    for row in rows.collect():
        by_sequence.setdefault(row.sequence_id, []).append(row)
        by_text.setdefault(row.doc_id, []).append(row)
        assert row.length == len(row.token_ids) and row.start == row.piece * capacity
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
    sequences = {r.sequence_id: r.token_ids for r in packing.packed_sequences(rows).collect()}
    for number, pieces in by_sequence.items():
        pieces.sort(key=lambda row: row.offset)
        assert sequences[number] == [i for row in pieces for i in row.token_ids]
        assert len(sequences[number]) <= capacity
        assert [row.offset for row in pieces] == [
            sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    assert set(sequences) == set(range(len(by_sequence)))
    lengths = [row.length for pieces in by_sequence.values() for row in pieces]
    assert len(sequences) == best_fit(lengths, capacity)
    return by_text


def test_packed_documents_hold_all_ids(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    found = check_packed(docs, 512)
    texts = dict(docs.select("doc_id", "text").collect())
    assert found.keys() == texts.keys()
    for doc, ids in zip(texts, library_ids([text or "" for text in texts.values()])):
        pieces = sorted(found[doc], key=lambda row: row.piece)
        assert [i for row in pieces for i in row.token_ids] == [*ids, packing.END_ID]


def test_odd_and_empty_tables(spark):
    found = check_packed(odd_documents(spark), 100_000)
    assert {row.length for row in found[0] + found[1]} == {1}
    assert packing.packed_documents(no_documents(spark), queries.word_vocabulary()).count() == 0
