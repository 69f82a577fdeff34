"""Encoding by words: the ids of whole texts, with bounded memory."""

import numpy as np
import pytest

from cohortscope.llm import packing, queries, tokens


class Watched:
    """A tokenizer that notes how many words it is given at once."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.sizes = []

    def encode_batch_fast(self, words, **options):
        self.sizes.append(len(words))
        return self.tokenizer.encode_batch_fast(words, **options)


def test_many_new_words_are_encoded_in_portions():
    own = tokens.ChunkEncoder(queries.word_vocabulary())
    whole = own.tokenizer
    own.tokenizer = Watched(whole)
    text = " ".join(f"word{i}" for i in range(12_345))
    own.learn([text.encode()])
    assert sum(own.tokenizer.sizes) == 12_345
    assert max(own.tokenizer.sizes) <= 5_000
    assert own.encode(text.encode()) == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("kind", [tokens.ChunkEncoder, packing.WordIds])
def test_letters_need_the_model_alone_and_other_words_come_in_portions(kind):
    own = kind(queries.word_vocabulary())
    whole = own.tokenizer
    own.tokenizer = Watched(whole)

    def ids(text):
        found = own.encode(text.encode() if kind is tokens.ChunkEncoder else [text.encode()])
        return found if kind is tokens.ChunkEncoder else np.frombuffer(found[0], np.int32).tolist()

    # Made-up words. A mark below H has a composed form with h alone.
    plain = "Éclair größer THE Σίσυφος 日本語 end " * 90
    signed = "Stop. (so), don't H\u0331 h\u0331 E\u0301a! x<|endoftext|>. <|endoftext|>, "
    assert ids(plain) == whole.encode(plain, add_special_tokens=False).ids
    assert own.tokenizer.sizes == []
    assert ids(signed) == whole.encode(signed, add_special_tokens=False).ids
    many = " ".join(f"{i}x" for i in range(12_345))
    assert ids(many) == whole.encode(many, add_special_tokens=False).ids
    assert max(own.tokenizer.sizes) <= 5_000
