"""Decontamination and secret scans on texts, passages and credentials made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from relaylog.llm import decontamination, secrets


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b, 1):
            new.append(row[j - 1] + 1 if x == y else max(row[j], new[-1]))
        row = new
    return row[-1]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices("abcde", k=rng.randrange(1, 40)) for _ in range(2))
        assert decontamination.common_subsequence(a, b) == longest_common(a, b)


def test_finds_passages_and_leaves_clean_texts(spark, make_documents, odd_texts):
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in", "is"]
    rare = [f"{a}{b}{c}" for a in "bdfgklmn" for b in ("ando", "irel", "osta", "umer") for c in ("x", "th", "na", "ble", "sk")]
    sentence = lambda n: " ".join(rng.choice(common if rng.random() < 0.5 else rare) + str(rng.randrange(30)) for _ in range(n))
    items = [sentence(rng.randrange(12, 70)) for _ in range(30)]
    texts, expected = list(odd_texts), set()
    for i, item in enumerate(items[:20]):
        expected.add((len(texts), i))
        texts.append(f"{sentence(rng.randrange(300))}. {item.capitalize()}! {sentence(rng.randrange(300))}")
        words = item.split()
        for k in range(3, len(words), 7):  # a light rewording
            words[k] = "other"
        expected.add((len(texts), i))
        texts.append(f"{sentence(100)} {' '.join(words)} {sentence(30)}")
    texts += [sentence(400) for _ in range(100)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (0, items[0])], "item_id long, text string")
    documents = make_documents(texts).repartition(4)
    rows = decontamination.find_contamination(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert decontamination.find_contamination(documents, benchmark.limit(0)).count() == 0
    assert decontamination.find_contamination(documents.limit(0), benchmark).count() == 0


def test_every_passage_of_a_large_benchmark_lies_in_its_space(spark, make_documents):
    rng = random.Random(12)
    items = [" ".join(f"w{int(9000 * rng.random() ** 2)}" for _ in range(rng.randrange(1, 300))) for _ in range(700)]
    rows = list(enumerate([*items, items[0].upper()]))
    passages = decontamination.Passages(rows)
    weights = decontamination.word_weights(make_documents(items[:100]), passages)
    spaces = decontamination.latent_spaces(spark.createDataFrame(rows, "item_id long, text string"), passages, weights)
    assert len(spaces) > 3 and {i for _, owners in spaces for i in owners} == set(range(701))
    parts = {g: [p for _, p in passages.parts if passages.space_of[p.tobytes()] == g] for g in range(len(spaces))}
    for g, (space, _) in enumerate(spaces):
        for target, part in zip(space.targets.T, parts[g], strict=True):
            codes, times = np.unique(passages.codes(part), return_counts=True)
            whole = np.sum((times * weights[codes]) ** 2) / np.sum(times * weights[codes] ** 2)
            assert abs(np.sum(target**2) - whole) < 1e-3


def test_a_benchmark_may_take_several_passes(spark, make_documents, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_CHARACTERS", 1500)
    rng = random.Random(13)
    items = [" ".join(f"w{rng.randrange(3000)}" for _ in range(30)) for _ in range(40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_contamination(make_documents([f"before {item} after" for item in items]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, i) for i in range(40)]


def test_finds_every_copy_of_a_large_benchmark(spark, make_documents):
    rng = random.Random(9)
    sentence = lambda n: " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{int(9000 * rng.random() ** 2)}" for _ in range(n))
    items = [sentence(rng.randrange(15, 60)) for _ in range(1200)]
    texts = [f"{sentence(rng.randrange(60))} {item} {sentence(rng.randrange(60))}" for item in items] + [sentence(200) for _ in range(50)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_contamination(make_documents(texts).repartition(4), benchmark).collect()
    assert {(i, i) for i in range(len(items))} <= {(r.doc_id, r.item_id) for r in rows}
    assert not [r for r in rows if r.doc_id >= len(items)]


def test_finds_long_passages(spark, make_documents):
    rng = random.Random(10)
    sentence = lambda n: " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{int(9000 * rng.random() ** 2)}" for _ in range(n))
    items = [sentence(n) for n in (64, 65, 70, 200, 400, 600, 900, 1500, 1500, 3000)]
    reworded = [" ".join("other" if k % 5 == 3 else w for k, w in enumerate(item.split())) for item in items]
    texts = [f"{sentence(90)} {item} {sentence(90)}" for item in items + reworded] + [sentence(2000) for _ in range(10)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_contamination(make_documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i % len(items)) for i in range(2 * len(items))}


def test_secrets_against_false_alarms(make_documents, odd_texts):
    rng = random.Random(6)
    random_key = lambda n=40: "".join(rng.choices("0123456789abcdef", k=n))
    texts = list(odd_texts)
    held = []
    for _ in range(40):
        held.append(len(texts))
        texts.append(f'We set token = "{random_key()}" in the settings.')
        texts.append(f"See revision {random_key()} of the file, page 0{rng.randrange(10**17, 10**18)}.")
        texts.append("password = the-example-password-for-testing-1")
    found = secrets.scan_secrets(make_documents(texts)).collect()
    assert {r.doc_id for r in found} == set(held) and all(texts[r.doc_id][r.start: r.end].isalnum() for r in found)
    assert secrets.scan_secrets(make_documents([None, ""])).count() == 0


def test_secrets_in_settings_and_addresses(make_documents):
    """The keys are made up for the test."""
    rng = random.Random(7)
    forms = ["API_KEY={}", "export PAYMENT_SERVICE_SECRET_KEY={}\nDEBUG=1", "see https://example.com/list?page=2&token={}&sort=up", 'token = "{}"',
             'PAYMENT_SERVICE_SECRET_KEY = "{}"']
    keys = ["".join(rng.choices("0123456789abcdef", k=24)) for _ in range(100)]
    texts = [forms[i % len(forms)].format(key) for i, key in enumerate(keys)]
    texts += [f"Page 0{rng.randrange(10**17, 10**18)} follows." for _ in range(40)]
    found = secrets.scan_secrets(make_documents(texts)).collect()
    assert sorted((r.doc_id, texts[r.doc_id][r.start: r.end]) for r in found) == list(enumerate(keys))


def test_secrets_without_a_name(make_documents):
    """The credentials are made up for the test."""
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    draw = lambda n, of: "".join(rng.choices(of, k=n))
    texts = [f'token = "{draw(40, "0123456789abcdef")}"' for _ in range(60)] + [f'password = "{draw(30, letters)}"' for _ in range(20)]
    texts += [f"Use AKIA{draw(16, 'ABCDEFGHJKLMNPQRSTUVWXYZ234567')} there.", f"- ghp_{draw(36, letters + '0123456789')}\n- second"]
    held = len(texts)
    texts += [f"See revision {draw(40, '0123456789abcdef')} and internationalisation, page 0{rng.randrange(10**17, 10**18)}." for _ in range(60)]
    assert {r.doc_id for r in secrets.scan_secrets(make_documents(texts)).collect()} == set(range(held))
