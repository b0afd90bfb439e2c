"""Byte-level tokens against the tiktoken library, and the round trip back to the text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from relaylog.llm import byte_pairs


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def library(path):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})


def test_random_texts_match_the_library(vocabulary):
    rng, expected, encoder = random.Random(1), library(vocabulary), byte_pairs.encoder_for(vocabulary)
    characters = "aaabbeinrst  \n\tÄñ😀\x1c\x85 ²½Ⅷ0123'.,-==x_é漢字かな"
    for _ in range(5000):
        text = "".join(rng.choice(characters) for _ in range(rng.randint(1, 60)))
        assert encoder.encode(text) == expected.encode_ordinary(text)


def test_characters_of_the_fast_split_are_split_alike(vocabulary):
    expected, encoder = library(vocabulary), byte_pairs.encoder_for(vocabulary)
    for code in [*range(0x300), *range(0x2000, 0x2070), *range(0x3040, 0x3100), *range(0x4E00, 0x9FF0, 97)]:
        text = f"a{chr(code)}b 1{chr(code)}1 . {chr(code)}{chr(code)}. "
        assert encoder.encode(text) == expected.encode_ordinary(text)


def test_documents_round_trip(make_documents, odd_texts, vocabulary):
    texts = [*odd_texts, "ab" * 20_000, " " * 5_000, "<|endoftext|>"]
    encoded = byte_pairs.encode_documents(make_documents(texts).repartition(3), vocabulary)
    rows = {r.doc_id: r for r in byte_pairs.decode_documents(encoded, vocabulary).collect()}
    expected = library(vocabulary)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].ids == expected.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_empty_table(make_documents):
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(make_documents([]))).count() == 0
