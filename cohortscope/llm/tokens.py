"""Encoding texts to subword ids and back, reusing the encodings of repeated chunks.

A rolling hash over the bytes cuts every text into chunks whose borders depend on nearby
content alone, so a passage that several documents share falls into the same chunks wherever it
stands, and is encoded once. A border may cut a word. The words cut by a border are put together
and encoded anew, which gives the ids of the whole text: the vocabularies meant here split at white
space first, so no token and no normalisation reaches across it. New chunks are put together from
the ids of their words, which are remembered, too.
"""

from __future__ import annotations

import hashlib
import os
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortscope.llm.rows import map_texts

# Bytes under the rolling hash, and the mean length of a chunk in bytes (a power of two).
HASH_WINDOW = 16
CHUNK_BYTES = 512
# Words (in each of two generations) and chunks remembered per Python worker; what is forgotten is
# encoded again, with the same result.
MAX_WORDS = 150_000
MAX_CHUNKS = 10_000
# Words given to the tokenizer at once. What it returns for a word takes far more memory than the
# ids, and a worker keeps for later tasks what it once took.
WORDS_AT_ONCE = 5_000

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint32)


def chunk_borders(data: bytes, mean_bytes: int = CHUNK_BYTES) -> list[int]:
    """End positions of the content-defined chunks of ``data``, the last one its length."""
    if len(data) <= HASH_WINDOW:
        return [len(data)]
    sums = np.cumsum(_BYTE_VALUES[np.frombuffer(data, np.uint8)], dtype=np.uint32)
    rolled = (sums[HASH_WINDOW:] - sums[:-HASH_WINDOW]) * np.uint32(2654435769)
    ends = np.flatnonzero(rolled < 2**32 // mean_bytes) + HASH_WINDOW + 1
    borders = ends.tolist()
    if not borders or borders[-1] != len(data):
        borders.append(len(data))
    return borders


class WordIds:
    """Token ids of words as little-endian 32-bit integers, remembered for later texts.

    For vocabularies that split at white space. Most words are letters, often with signs behind
    them. Where the vocabulary keeps the two apart, the letters go straight to its model, which
    takes a fraction of the time that the whole tokenizer needs for a short text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.normalizer, self.splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        # Added tokens are found inside words, too.
        self.by_letters = self.splitter is not None and not any(
            token.content[:1].isalpha() for token in added)
        self.signs = "".join(sign for sign in string.punctuation if self.by_letters
                             and len(self._pieces(f"a{sign}")) == 2)
        # Whether the model sees words of ASCII letters as they are, but for capitals.
        self.lowers = self.by_letters and all(self._pieces(x) == [string.ascii_lowercase] for x in
                                              (string.ascii_lowercase, string.ascii_uppercase))
        self.words: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}

    def learn_words(self, words: set[bytes], max_words: int) -> None:
        """Bring all ``words`` into memory. Beyond ``max_words``, those not met since the last time
        this happened are forgotten."""
        if len(self.words) > max_words:
            self.words, self.older = {b"": b""}, self.words
        self._learn(words)

    def _learn(self, words: set[bytes]) -> None:
        new = words.difference(self.words)
        known = new.intersection(self.older)
        self.words.update((word, self.older[word]) for word in known)
        plain, letters, others = [], [], []
        made, bases, ends = [], [], []  # words put together from a base and signs
        for word in new.difference(known):
            text = word.decode()
            stem = text.rstrip(self.signs)
            if not (self.by_letters and stem.isalpha()):
                others.append(text)
                continue
            ascii = stem.isascii()
            base = stem.lower() if ascii and self.lowers else stem
            if base != text:
                made.append(word)
                bases.append(base.encode())
                ends.append(text[len(stem):].encode())
            elif ascii and self.lowers:
                plain.append(text)
            else:
                letters.append(text)
        self._encode(plain, self._model_ids)
        self._encode(letters, self._letter_ids)
        self._encode(others, self._whole_ids)
        if made:
            self._learn({*bases, *ends})
            ids = self.words.__getitem__
            self.words.update(zip(made, map(add, map(ids, bases), map(ids, ends))))

    def _encode(self, words: list[str], encode) -> None:
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start:start + WORDS_AT_ONCE]
            self.words.update((word.encode(), array("I", ids).tobytes())
                              for word, ids in zip(part, encode(part)))

    def _whole_ids(self, words: list[str]) -> Iterable[list[int]]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return (x.ids for x in found)

    def _letter_ids(self, words: list[str]) -> Iterable[list[int]]:
        """Ids of words that the vocabulary does not split before its model sees them."""
        pieces = self._pieces(" ".join(words))
        return self._model_ids(pieces) if len(pieces) == len(words) else self._whole_ids(words)

    def _model_ids(self, pieces: list[str]) -> Iterable[list[int]]:
        return ([token.id for token in self.model.tokenize(piece)] for piece in pieces)

    def _pieces(self, text: str) -> list[str]:
        """What the vocabulary's model gets to see of a text."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]


class ChunkEncoder(WordIds):
    """Encodes texts with a tokenizer file, keeping the ids of words and chunks seen before."""

    def __init__(self, path: str):
        super().__init__(path)
        # By chunk: what is left of a cut word in front, the ids of the whole words, and what is
        # left behind; ids are None where the chunk lies within one word.
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.numbers = [str(i) for i in range(size)]
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    @staticmethod
    def _parts(chunk: bytes) -> tuple[bytes, list[bytes] | None, bytes]:
        """The cut word in front, the whole words and the cut word behind."""
        words = chunk.split()
        head = words.pop(0) if words and not chunk[:1].isspace() else b""
        if head == chunk:
            return chunk, None, b""
        return head, words, words.pop() if words and not chunk[-1:].isspace() else b""

    def learn(self, texts: list[bytes]) -> list[tuple[list[bytes], list[bytes]]]:
        """Encode what was not seen before, many words at once. Returns for each text its chunks
        and the words between them (the first before the first chunk, and so on), which are empty
        where a border cuts no word."""
        if len(self.chunks) > MAX_CHUNKS:
            self.chunks.clear()
        new, wanted, cut = {}, set(), []
        for text in texts:
            chunks, between, open_word, start = [], [], b"", 0
            for end in chunk_borders(text):
                chunk = text[start:end]
                start = end
                found = self.chunks.get(chunk) or new.get(chunk)
                if found is None:
                    found = new[chunk] = self._parts(chunk)
                    wanted.update(found[1] or ())
                head, inner, tail = found
                open_word += head
                if inner is not None:
                    chunks.append(chunk)
                    between.append(open_word)
                    open_word = tail
            between.append(open_word)
            wanted.update(between)
            cut.append((chunks, between))
        self.learn_words(wanted, MAX_WORDS)
        ids = self.words.__getitem__
        self.chunks.update(
            (chunk, (head, None if inner is None else b"".join(map(ids, inner)), tail))
            for chunk, (head, inner, tail) in new.items())
        return cut

    def encode_texts(self, texts: list[bytes]) -> list[bytes]:
        """Ids of texts in UTF-8, as the tokenizer gives them for the whole texts, each as
        little-endian 32-bit integers."""
        encoded = []
        for chunks, between in self.learn(texts):
            ids = [self.words[between[0]]]
            for chunk, word in zip(chunks, between[1:]):
                ids += self.chunks[chunk][1], self.words[word]
            encoded.append(b"".join(ids))
        return encoded

    def encode(self, data: bytes) -> list[int]:
        """Ids of one text."""
        return array("I", self.encode_texts([data])[0]).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text the tokenizer decodes ids to, special tokens kept."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.names.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """The encoder of a tokenizer file, one per Python worker."""
    return ChunkEncoder(path)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row its id, ``token_ids`` of its whole text, their number, and ``decoded_sha256`` of
    the text they decode to, by which a later reader can tell that nothing was lost.

    A missing or empty text has no ids. Repeated rows are each encoded. The tokenizer file must
    be readable under its path on every executor.
    """

    def run(texts: list[bytes]) -> list:
        own = encoder(tokenizer_path)
        ids = own.encode_texts(texts)
        sizes = [len(x) // 4 for x in ids]
        return [sizes, pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32),
                                                np.frombuffer(b"".join(ids), np.int32)),
                [_sha256(own.decode(array("I", x).tolist())) for x in ids]]

    return map_texts(df, id_col, text_col, run,
                     "n_tokens bigint, token_ids array<int>, decoded_sha256 string", as_bytes=True)


def round_trip_digests(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row the number of ids, the SHA-256 of the ids written in decimal and joined by
    spaces, and that of the text they decode to; a missing text counts as empty."""

    def run(texts: list[bytes]) -> list:
        own = encoder(tokenizer_path)
        rows = []
        for text in own.encode_texts(texts):
            ids = array("I", text).tolist()
            rows.append((len(ids), _sha256(" ".join(map(own.numbers.__getitem__, ids))),
                         _sha256(own.decode(ids))))
        return [list(x) for x in zip(*rows)]

    return map_texts(df, id_col, text_col, run,
                     "n_tokens bigint, ids_sha256 string, decoded_sha256 string", as_bytes=True)
