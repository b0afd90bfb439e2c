"""Personal data against Python's reading of the plain patterns. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from relaylog.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    tests = {"email": lambda f: True, "ip": lambda f: all(int(p) <= 255 for p in f.split(".")),
             "card": lambda f: 14 <= len(re.sub(r"\D", "", f)) <= 19 and luhn(re.sub(r"\D", "", f)),
             "phone": lambda f: 10 <= len(re.sub(r"\D", "", f)) <= 15}
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if tests[k](m[0])]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


@pytest.fixture(scope="module")
def personal_texts(odd_texts):
    rng = random.Random(9)
    parts = ["ann.b@mail.example.com", "a@b.c_d@e.f", "@x.y", "x@y", "é@ex.org", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.02.3.0255",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "0" * 16, "+1 (017) 555-7713", "+44 20 7946 0958 ", "+((", "+1.", "12", "😀", "word", "\n", ".", " ", " "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(300)]
    return odd_texts + texts + ["9" * 40_000, "a." * 40_000, "1 " * 20_000, "+" + "1(" * 20_000]


def test_exact_finds(make_documents, personal_texts):
    found = {r.doc_id: r for r in personal_data.report_personal_data(make_documents(personal_texts)).collect()}
    assert len(found) == len(personal_texts)
    for i, text in enumerate(personal_texts):
        spans = plain_spans(text)
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text[:200]
        assert set(spans) <= set(found[i].spans.split(",")) | {""}
        assert [found[i][f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in spans) for k in PLAIN]


def test_discovers_by_context_and_masks(make_documents):
    texts = [f"Please call me on +1 (017) 555-77{i:02} today." for i in range(10)] + ["They call me on 555-0133 now.", "Page count 555-0199 here.", None, ""]
    texts.append("Write to ann@example.com, from 10.0.0.1.")
    documents = make_documents(texts)
    spans = {r.doc_id: r.spans for r in personal_data.report_personal_data(documents).collect()}
    assert spans[10] == "phone:16:24" and spans[11] == ""
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(documents).collect()}
    assert masked[10].text == "They call me on [PHONE] now." and masked[0].text == "Please call me on [PHONE] today."
    assert masked[14].text == "Write to [EMAIL], from [IP]." and masked[14].n_chars == len(masked[14].text)
    assert masked[12].text is None and masked[13].text == "" and masked[11].text == texts[11] and masked[11].n_chars == len(texts[11])
    assert personal_data.report_personal_data(documents.limit(0)).count() == 0


def test_shared_and_missing_ids(spark):
    """Each text is masked by its own finds only, whatever columns there are."""
    calls = [f"Please call me on +1 (017) 555-77{i:02} today." for i in range(10)]
    texts = ["They call me on 555-0133 now.", "A quite different text that holds no number.", "Nobody. They call me on 555-0144 again."]
    rows = [(i, t, 42) for i, t in enumerate(calls)] + [(50, texts[0], 1), (50, texts[1], 2), (None, texts[2], 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key int").selectExpr("*", "'a' as `row`", "7 as added", "8 as _spans", "'x' as `odd.name`")
    masked = personal_data.mask_personal_data(documents)
    assert masked.columns == documents.columns
    found = {r.key: r for r in masked.where("key < 42").collect()}
    assert found[1].text == "They call me on [PHONE] now." and found[2].text == texts[1] and found[3].text == "Nobody. They call me on [PHONE] again."
    assert {(r.added, r.row, r["odd.name"]) for r in found.values()} == {(7, "a", "x")}
    reported = {(r.doc_id, r.spans) for r in personal_data.report_personal_data(documents).collect()}
    assert {(50, "phone:16:24"), (50, ""), (None, "phone:24:32")} <= reported


def test_many_finds_in_one_text(make_documents):
    text = "write to someone@example.com or é " * 8_000
    documents = make_documents([text])
    assert personal_data.report_personal_data(documents).first().n_email == 8_000
    assert personal_data.mask_personal_data(documents).first().text == text.replace("someone@example.com", "[EMAIL]")
