"""Personal data in texts, against plain patterns and on unseen notations.

All addresses, cards and numbers here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from zaisan.llm import personal_data as pii
from zaisan.llm.tagger import SIZE, Tagger

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(digits[::-1])) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"),
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def test_rules_like_plain_patterns():
    random.seed(1)
    parts = ["a", "@", ".", "1", "25", "+", "-", " ", "(", "é", "_", "4111111111111111", "b.c", "a@b.c", "0", "999"]
    for _ in range(20_000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 14)))
        assert pii.rule_spans(text) == plain_spans(text), text
    assert pii.rule_spans("7" * 300_000 + "x" * 300_000 + "@") == []  # quick on long words


def test_slopes_of_the_tagger():
    tagger, draw = Tagger(("a", "b"), hidden=3, seed=3), np.random.default_rng(0)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    codes, tags = draw.integers(0, SIZE, (5, 2)), np.array([[0, 3], [1, 4], [2, 4], [2, 0], [0, 1]])
    _, slopes = tagger.gradients(codes, tags)
    for name, weight in tagger.weights.items():
        for _ in range(5):
            at = tuple(draw.integers(0, n) for n in weight.shape)
            if name == "step" and tagger.blocked[at]:
                continue
            old, loss = weight[at], []
            for move in (0.001, -0.001):
                weight[at] = old + move
                loss.append(tagger.gradients(codes, tags)[0])
            weight[at] = old
            assert (loss[0] - loss[1]) / 0.002 == pytest.approx(slopes[name][at], abs=3e-3)


def test_reconciled_spans_never_overlap():
    text = "call 030 1234567 or 030 7654321 now"
    tagged = [(5.0, ("phone", 5, 16)), (2.0, ("phone", 9, 16)), (4.0, ("phone", 19, 31)), (9.0, ("card", 5, 31)),
              (1.0, ("phone", 20, 31))]
    assert sorted(pii.reconcile(text, [], tagged)) == [("phone", 5, 16), ("phone", 20, 31)]
    assert pii.reconcile(text, [("phone", 8, 10)], tagged[:3]) == [("phone", 20, 31)]
    assert pii.reconcile(text, [], []) == []


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(3)
    words = "the of and to call mail from order see about house river stone".split()
    text = lambda: " ".join(random.choices(words, k=40))
    rows = [(k, f"{text()} +1 (555) 010-{k:04d} {text()}") for k in range(300)]
    rows += [(904, "room 12 of 14"), (900, None), (901, ""), (902, "no numbers"), (902, "no numbers"), (903, "word " * 60_000 + "me@mail.example 7" + " 12" * 60_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as spans", "1 as kind", "2 as id")


def test_tagger_finds_what_the_rules_miss(docs):
    tagger = pii.learn_tagger(pii.rule_labelled(docs), most=3000)
    draw, right, wrong, sought, clean = np.random.default_rng(77), 0, 0, 0, 0
    cases = [pii.with_value("see the house by the river and call or mail about the order of stone", [], draw) for _ in range(1500)]
    for (_, want), found in zip(cases, pii.all_spans([t for t, _ in cases], tagger)):
        sought, right = sought + len(want), right + sum(s in [f[:3] for f in found] for s in want)
        clean, wrong = clean + (not want), wrong + (not want and any(not f[3] for f in found))
    assert right > 0.85 * sought and wrong < 0.02 * clean
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_personal_data(docs, tagger).collect()}
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all([s[:3] for s in found[k] if s[3]] == pii.rule_spans(t) for k, t in rows.items())
    assert found[900] == found[901] == found[902] == [] and found[903][0] == ("email", 300_000, 300_015, True)
    digests = pii.span_digests(pii.find_personal_data(docs, tagger))
    assert digests.count() == docs.count()
    assert tuple(digests.where("doc_id = 0").first())[:5] == (0, 0, 0, 0, 1)


def test_empty_table(docs):
    none = docs.where("false")
    tagger = pii.learn_tagger(pii.rule_labelled(none), most=64, rounds=2)
    assert pii.find_personal_data(none, tagger).count() == 0
