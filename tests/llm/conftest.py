"""Small documents for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """A documents table from a list of texts, numbered from 0."""
    def make(texts, first=0):
        return spark.createDataFrame([(first + i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    rng = random.Random(5)
    vocabulary = ["Ärger", "naïve", "tree,", "Tree", "of", "the", "a", "\u2003wide", "x\x1cy", "\x85", "emoji😀", "#*$%&|<>", "<|endoftext|>", "don't", "Ab12."]
    gaps = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b"]
    texts = [None, "", " ", "\n \n", "one", "one two three", " lead and trail ", "same line\nsame line\n\nsame line \n"]
    texts += ["".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(n)) for n in (5, 40, 90, 400, 4000)]
    return texts + ["loop the loop " * 60, "x" * 300_000, "a b c d e " * 11]
