"""Frequent journeys against counting every list of steps. The tables are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from relaylog.operators import journeys
from tests.tables import messages, statuses


def test_equals_counting_every_list(spark):
    rng = random.Random(7)
    kinds = {f"m{i}": rng.choice(["text", "image", None]) for i in range(12)}
    rows = [{"id": 1, "uuid": u, "message_type": t} for u, t in kinds.items()] + [{"id": 2, "uuid": u, "message_type": "video"} for u in ("m1", "m2")]
    log, steps = [], {}
    for contact in range(30):
        for u in rng.sample(sorted(kinds), 6):
            minute, was_read = rng.randrange(60), rng.random() < 0.5
            log.append({"number_id": contact, "message_uuid": u, "status": "sent", "timestamp": f"2024-03-01 10:{minute:02}:00"})
            log += [{"number_id": contact, "message_uuid": u, "status": "read", "timestamp": "2024-03-01 11:00:00"}] * was_read
            types = [t for t in (kinds[u], "video" if u in ("m1", "m2") else None) if t]
            if types:
                steps.setdefault(contact, []).append((minute, u, min(types) + " read" * was_read))
    log += [{"number_id": 99, "message_uuid": "m0", "status": "read", "timestamp": "bad"}, {"number_id": 98, "message_uuid": "other", "timestamp": "2024-03-01 10:00:00"}]
    counts = Counter()
    for found in steps.values():
        labels = [x[2] for x in sorted(found)]
        counts.update({c for n in range(2, 7) for c in combinations(labels, n)})
    expected = {(j, n) for j, n in counts.items() if n >= 0.2 * len(steps)}
    result = journeys.frequent_journeys(messages(spark, rows), statuses(spark, log), 0.2).collect()
    assert len(expected) > 10 and {(tuple(r.journey), r.contacts) for r in result} == expected and len(result) == len(expected)
    assert all(r.share == r.contacts / len(steps) for r in result)
