"""Packing, quality, toxicity, sharding, URL and license operators against plain Python."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from relaylog.llm import licenses, packing, quality, sharding, toxicity, urls


def test_packing_round_trip(make_documents, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    whole = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in odd_texts]
    rows = packing.pack(make_documents(odd_texts).repartition(3)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = whole[r.doc_id][r.start: r.start + r.length]
        assert zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) == r.ids_crc32 and r.doc_tokens == len(whole[r.doc_id])
        assert r.ids == ids
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert {d: len(w) for d, w in enumerate(whole)} == {d: sum(n for _, n in p) for d, p in by_doc.items()}
    for pieces in [*by_doc.values(), *by_sequence.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at and length > 0
            at += length
    totals = sorted(sum(n for _, n in p) for p in by_sequence.values())
    assert totals[-1] <= 2048 and sum(totals) > 0.97 * 2048 * (len(totals) - 3)


@pytest.mark.parametrize("length", [1, 2, 45, 700, 1024, 1500, 2047, 2048, 9999])
def test_cut_lengths_fit_their_class(length):
    pieces = packing.cut_lengths(length, 2048, 0.02)
    assert sum(n for n, _ in pieces) == length and all(n * k <= 2048 for n, k in pieces)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(make_documents, odd_texts):
    documents = make_documents(odd_texts)
    found = {r.doc_id: r for r in quality.judge_documents(documents, documents.where("doc_id = 10")).collect()}
    assert len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        n = plain_counts(text)
        assert tuple(found[i][c] for c in quality.COUNTS) == n
        assert found[i].base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
    assert quality.judge_documents(documents.limit(0), documents).count() == 0


def test_quality_tells_trusted_text_from_junk(make_documents):
    rng = np.random.default_rng(1)
    plain = [" ".join(rng.choice(["river", "stone", "light", "winter", "garden"], 80) + np.arange(80).astype(str)) for _ in range(40)]
    junk = [" ".join(rng.choice(["@@~~", "^^==", "~~^^"], 80) + np.arange(80).astype(str)) for _ in range(20)]
    documents = make_documents(plain + junk)
    kept = {r.doc_id for r in quality.judge_documents(documents, documents.where("doc_id < 20")).where("kept").collect()}
    assert kept == set(range(40))


def test_toxicity_on_held_out_texts(spark, make_documents):
    rng = np.random.default_rng(2)
    plain = ["tree", "house", "walk", "green", "over", "slow", "paper"]
    texts = [" ".join(rng.choice(plain, rng.integers(5, 200))) + (" Grumblefoot." if i % 4 == 0 else "") for i in range(400)]
    documents = make_documents([*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(7, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    rows = toxicity.score_documents(documents.withColumn("score", documents.n_chars), model).collect()
    assert all((r.predicted == 1) == (r.doc_id % 4 == 0) for r in rows if r.doc_id < 400)
    assert all(0 <= r.score < 0.5 for r in rows if r.doc_id >= 400) and len(rows) == 402
    nothing = toxicity.train(documents.limit(0), labels)
    assert {r.predicted for r in toxicity.score_documents(documents, nothing).collect()} == {0}


def test_sharding_is_even_and_steady(spark):
    names = [f"shard-{i}" for i in range(7)]
    table = sharding.lookup_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 6) < 0.25 * 1009
    rows = spark.range(5000).selectExpr("if(id = 0, null, id % 2500) as doc_id", "'x' as shard")
    placed = sharding.place(rows, names, size=1009).collect()
    assert len(placed) == 5000 and len({(r.doc_id, r.shard) for r in placed}) == 2501
    assert all(names[table[r.slot]] == r.shard for r in placed)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_urls_against_plain_reading(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "example.org/one.html": "block"}
    samples = [None, "", "no-scheme/net/", "http://a.NET/x", "http://net", "https://net/", "ftp://m.example.net/en/5?x=/fr/", "http://example.net/en",
               "http://myexample.net/en/1", "http://example.com/de/#a", "http://example.com/de", "http://b.org/fr/1", "http://borg/fr/1",
               "http://example.org/one.html?q", "http://example.org/one.html/", "x://y://net/", "http://é.net/" + "a/" * 3000, "http://a.net?u=/x", "http://a.net/x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(samples)], "page_id long, url string, rule string")
    table = spark.createDataFrame([*rules.items(), (None, "block")], "listed string, verdict string")
    found = {r.page_id: r for r in urls.judge_urls(pages, table, blocks=64).collect()}
    assert len(found) == len(samples)
    for i, url in enumerate(samples):
        rest = url.partition("://")[2] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0].lower()
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [r for r in rules for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h))
                and (path.startswith("/" + p) if r.endswith("/") else path == "/" + p)]
        rule = max(fits, key=len, default=None)
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, rules.get(rule, "allow")), url
    assert {r.verdict for r in urls.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def plain_phrases(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = [(i, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()]
            for i in range(len(words)) if words[i: i + len(p)] == p]
    return (len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None, ",".join(sorted({x for _, x in hits})))


def test_licenses_against_plain_reading(make_documents, odd_texts):
    texts = odd_texts + ["MIT License", "See the mit\nlicense; (MIT--License). cc-by, CC BY cc by", "commit license xmit license mit licenses éMIT license",
                         "\x01GNU General\tPublic license" + " word" * 500 + " apache license.", "Licensed version 2.0, under Apache the license",
                         "Redistribution in source and binary forms, with or without any modification, are permitted"]
    found = {r.doc_id: r for r in licenses.scan_licenses(make_documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_phrases(text), repr(text)[:80]
        best = {}
        for label, template in licenses.TEMPLATES.items():
            want = set(licenses.template_words(template))
            share = max(len(want & set(re.findall("[a-z0-9]+", line.lower()))) / len(want) for line in (text or "").split("\n"))
            if share >= licenses.CONTAINMENT - 1e-9:
                best[label] = share
        assert r.labels == ",".join(sorted({*best, *filter(None, r.base_labels.split(","))}))
        assert r.score == pytest.approx(1.0 if r.n_base else max(best.values(), default=0.0))


def test_notices_over_several_lines(make_documents):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    narrow = "\n".join(f" * {w}" for w in licenses.TEMPLATES["mit-grant"].split())
    apart = "Redistribution and use in source and binary forms\n#\nwith or without modification, are permitted"
    found = licenses.match_templates(make_documents([f"Copyright\n\n{bsd}", f"/*\n{narrow}\n */", apart])).collect()
    assert {(r.doc_id, r.label, r.score) for r in found} == {(0, "bsd-notice", 1.0), (1, "mit-grant", 1.0)}


def test_each_notice_has_its_own_label(make_documents):
    others = ["Licensed under CC BY 4.0", "Released under the BSD License", "Licensed under the Mozilla License, Version 2.0",
              "This work is licensed under the Mozilla Public License, version 3"]
    found = licenses.match_templates(make_documents([*licenses.TEMPLATES.values(), *others])).collect()
    assert {(r.doc_id, r.label) for r in found} == set(enumerate(licenses.TEMPLATES))


def test_licenses_of_texts_with_one_id(spark):
    rows = [(5, "Released under the MIT Lizense for all"), (5, "Nothing of that kind"), (None, "Released under MIT License"), (None, "x")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), r.n_words, r.labels) for r in found.collect()) == [
        ("5", 4, ""), ("5", 7, "mit-notice"), ("None", 1, ""), ("None", 4, "mit,mit-notice")]
