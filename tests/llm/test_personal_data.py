"""Personal data: fixed patterns against Python's own matching, candidates on made-up texts."""

import collections
import hashlib
import random
import re

from panelstack.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def fixed_columns(text: str | None) -> tuple:
    spans = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, pattern) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text or "") if passes(kind, m.group())
    ]
    counts = collections.Counter(order for _, order, _ in spans)
    return (*[counts[order] for order in range(4)], hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest())


def test_fixed_kinds_equal_plain_matching(spark):
    # The texts are made up for this test.
    parts = ["1", "23", "4111 1111-1111 1111", ".", " ", "-", "+", "a@b", "c.de", "@", "_", "é😀", "(", "300", "5.6.7.8", "+49 30 1234567", "x.y@z.w-"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(2000)]
    rows = [*enumerate([*texts, None, "", "a.b@c.d " * 3000]), (0, texts[0]), (None, "5.6.7.8")]
    found = personal_data.summarise_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert collections.Counter(tuple(r)[:6] for r in found) == collections.Counter((i, *fixed_columns(text)) for i, text in rows)


def test_long_runs_stay_linear(spark):
    texts = ["1" * 100_000, "a" * 200_000, "1-" * 50_000, "+" + "1 " * 40_000, "@" * 5_000]
    found = personal_data.summarise_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.spans for r in found] == [""] * len(texts)


def test_candidates_are_judged_by_their_votes(spark):
    # All names, numbers and addresses are made up for this test.
    rng = random.Random(2)
    rows = []
    for i in range(200):
        area, line = rng.randint(200, 700), rng.randint(1000, 9999)
        rows.append((i, f"Call Anna Smith, phone (0{area}) 555-{line}, or mail anna{i}@gmail.com today."))
        rows.append((1000 + i, f"The total price was {rng.randint(10, 99)} {area} 000 in order {rng.randint(10, 99)} {area} 100 of 2019."))
    rows.append((5000, "Please mail peter (at) gmail (dot) com or ask Mr. Peter Jones."))
    found = {r.doc_id: r.spans for r in personal_data.summarise_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = dict(rows)
    for i in range(200):
        kinds = {(kind, text[i][int(start):int(end)]) for kind, start, end in (span.split(":") for span in found[i].split(","))}
        assert {kind for kind, _ in kinds} == {"name", "number", "email"} and ("name", "Anna Smith") in kinds
        assert found[1000 + i] == ""
    assert "address:12:38" in found[5000] and "name" in found[5000]


def test_reliable_labelers_are_told_from_noise():
    rng = random.Random(3)
    counts = collections.Counter()
    for _ in range(20_000):
        personal = rng.random() < 0.3
        good = personal if rng.random() < 0.95 else not personal
        fair = personal if rng.random() < 0.85 else not personal
        counts[f"0 {good:d} {fair:d} {rng.choice(['0', '1', '-1'])}"] += 1
    likely = personal_data.estimate_likelihoods(counts)
    assert likely["0 1 1 0"] > 0.95 and likely["0 0 0 1"] < 0.05
    assert likely["0 1 0 0"] > likely["0 0 1 1"]


def test_empty_table(spark):
    assert personal_data.summarise_personal_data(spark.createDataFrame([], "doc_id long, text string, kind string")).count() == 0
