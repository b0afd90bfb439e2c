"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from relaylog.llm import ranked_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def score_all(documents, items, top):
    counted = [(i, Counter(terms(t))) for i, t in documents]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding, asked, rows = Counter(w for _, c in counted for w in c), {}, []
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    for item, words in asked.items():
        found = []
        for i, c in counted:
            scale = 50 + 50 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * scale)) for w in words if c[w])
            if score > 0:
                found.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    made = [" ".join(rng.choices(words, k=rng.choice([3, 20, 60, 300]))) for _ in range(1500)]
    # Copies tie with each other, and long lists of them share one block.
    return made + [made[7]] * 120 + [made[9] + " Tail"] * 60


@pytest.mark.parametrize("top", [1, 10, 50])
def test_equals_scoring_every_document(spark, monkeypatch, make_documents, odd_texts, texts, top):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 20)
    texts = texts + odd_texts
    rng = random.Random(3)
    items = [(i, " ".join(rng.sample(t.split(), min(12, len(t.split()))))) for i, t in enumerate(rng.sample(texts[:1500], 40))]
    items += [(100, texts[7]), (101, "W1 w2 w1"), (102, None), (103, ""), (104, "nowhere"), (None, "w1"), (105, "w3"), (105, "w4"), (106, "naïve tree")]
    found = ranked_search.search(make_documents(texts).repartition(3), spark.createDataFrame(items, "item_id long, text string"), top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == score_all(list(enumerate(texts)), items, top)


def test_nothing_is_scored_below_the_limit(texts):
    import numpy as np

    questions = ranked_search.Questions([(0, texts[7]), (1, texts[9])])
    best = ranked_search.Best(questions, 5)
    best.limit[:] = 10**12
    scored = []
    best.add = lambda q, d, s: scored.extend(d)
    ranked_search.search_group(best, np.arange(3), np.array([0, 1, 2]), np.array([0, 1, 0]), np.array([5, 6, 7]))
    assert not scored


def test_nothing_to_search(spark, make_documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(make_documents([]), items).count() == 0
    assert ranked_search.search(make_documents(["a b"]), items.limit(0)).count() == 0
    assert ranked_search.search(make_documents([None, ""]), items).count() == 0
