"""The near-duplicate join against comparing every pair in plain Python."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from relaylog.llm import near_duplicates
from relaylog.llm.components import components
from relaylog.llm.storage import store


def plain_set(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_components(texts, size=4, percent=85):
    sets = [plain_set(t, size) for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [(i, len(s), r, n) for i, (s, r, n) in enumerate(zip(sets, root, links))]


def edited(rng, words, share):
    return " ".join(rng.choice("qwertyuiop") * 3 if rng.random() < share else w for w in words)


@pytest.fixture(scope="module")
def similar_texts(odd_texts):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(900)]
    passage = rng.choices(vocabulary, k=70)
    texts = list(odd_texts)
    for size in (5, 8, 12, 20, 45, 100, 300, 900):
        words = rng.choices(vocabulary, k=size)
        texts += [" ".join(words), " ".join(words).upper(), "  " + "\n".join(words)]
        texts += [edited(rng, words, share) for share in (0.005, 0.01, 0.015, 0.02, 0.03, 0.04, 0.05, 0.08) for _ in range(6)]
        texts += [" ".join(words[k:]) for k in range(0, size // 4 + 1, max(1, size // 20))]
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.randrange(5, 60))) for _ in range(40)]
    return texts


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 900])
def test_links_and_components(monkeypatch, make_documents, similar_texts, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    found = near_duplicates.link_documents(make_documents(similar_texts).repartition(5)).collect()
    assert sorted(tuple(r) for r in found) == plain_components(similar_texts)


def test_five_words_and_a_lower_limit(make_documents, similar_texts):
    found = near_duplicates.link_documents(make_documents(similar_texts), words=5, percent=80).collect()
    assert sorted(tuple(r) for r in found) == plain_components(similar_texts, 5, 80)


def test_repeated_rows(make_documents):
    text = " ".join(f"word{i}" for i in range(60))
    documents = make_documents([text, text + " end"])
    repeated = documents.unionAll(documents.where("doc_id = 0")).unionAll(documents.where("doc_id = 0"))
    found = near_duplicates.link_documents(repeated.repartition(4)).collect()
    assert sorted(tuple(r) for r in found) == [(0, 57, 0, 3)] * 3 + [(1, 58, 0, 3)]


@pytest.mark.parametrize(("size", "percent"), [(30, 80), (90, 80), (400, 80), (400, 85), (3000, 80), (3000, 95)])
def test_similar_sets_share_a_signature(size, percent):
    """Pairs at the limit, made up of random numbers."""
    rng = np.random.default_rng(size)
    for _ in range(60):
        one = np.unique(rng.integers(0, 2**64, size, np.uint64))
        changed = int(len(one) * (100 - percent) / (100 + percent))
        other = np.unique(np.concatenate([rng.permutation(one)[changed:], rng.integers(0, 2**64, changed, np.uint64)]))
        bands = [near_duplicates.band_of(len(s), percent) for s in (one, other)]
        signed = [np.concatenate([near_duplicates.signatures(s, b + k, percent) for k in (0, 1)]) for s, b in zip((one, other), bands)]
        assert len(np.intersect1d(*signed))


def test_no_documents(make_documents):
    assert near_duplicates.link_documents(make_documents([None]).limit(0)).count() == 0
    assert [tuple(r) for r in near_duplicates.link_documents(make_documents([None, "a b"])).orderBy("doc_id").collect()] == [(0, 0, 0, 0), (1, 1, 1, 0)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(1000, 1300)] + [(1299, 7), (7, 7), (900, 900)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in [7, *range(1000, 1300)]}}


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    names = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before = names()
    store(spark.range(1000).repartition(7, "id"), "shuffled")
    for _ in range(50):
        if not names() - before:
            return
        time.sleep(0.1)
    pytest.fail("shuffle files stay")


def test_a_pass_moves_no_more_text_than_there_is(monkeypatch, make_documents):
    rng, moved, compare = random.Random(4), [], near_duplicates.Workspace.store
    words = [f"w{i}" for i in range(60)]
    texts = [edited(rng, words, 0.03) for _ in range(200)]

    def stored(self, table, purpose):
        if purpose == "near-duplicate-links":
            moved.append(purpose)
        return compare(self, table, purpose)

    monkeypatch.setattr(near_duplicates.Workspace, "store", stored)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 70)
    monkeypatch.setattr(near_duplicates, "PASS_SHINGLES", 1)
    found = near_duplicates.link_documents(make_documents(texts)).collect()
    assert sorted(tuple(r) for r in found) == plain_components(texts)
    assert len(moved) >= 3


def test_texts_with_a_common_passage_are_not_compared(monkeypatch, make_documents):
    """Made-up texts that have a third of their words in common, and one near copy."""
    rng, placed, keep = random.Random(9), [], near_duplicates.Workspace.store
    passage = [f"common{i}" for i in range(50)]
    texts = [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(100)]) for _ in range(300)]
    texts.append(texts[0] + " end")

    def stored(self, table, purpose):
        result = keep(self, table, purpose)
        if purpose == "near-duplicate-blocks":
            placed.append(result.count())
        return result

    monkeypatch.setattr(near_duplicates.Workspace, "store", stored)
    found = near_duplicates.link_documents(make_documents(texts), words=5, percent=80).collect()
    assert sorted(tuple(r) for r in found) == plain_components(texts, 5, 80)
    assert placed[0] < 20


def test_large_blocks_need_little_memory():
    """Two sides of a cluster with 1000 short texts each."""
    rng, words = random.Random(6), [f"w{i}" for i in range(40)]
    texts = pa.array([edited(rng, words, 0.02) for _ in range(2000)])
    keys = [near_duplicates.set_key(s) for s in near_duplicates.shingle_sets(texts)]
    same, count = pa.array([1] * 2000), pa.array(range(2000))
    batch = pa.RecordBatch.from_arrays([same, count, same, pa.array([True] * 2000), pa.array([-1, 1] * 1000), pa.array(keys), texts],
                                       ["block", "node", "copies", "native", "side", "set_key", "text"])
    tracemalloc.start()
    try:
        linked = sum(b.num_rows for b in near_duplicates.compare_blocks(iter([batch]), 4, 85))
        assert linked > 1000 and tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
