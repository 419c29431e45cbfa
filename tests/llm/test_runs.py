"""Runs of repeated words against a plain search, on made-up texts."""

import random

import numpy as np

from zaisan.llm import runs


def plain_runs(words, min_length=6, min_repeats=4):
    """All stretches of equal distance, the smallest period first."""
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(min_length, min_repeats * period):
                found.setdefault((i, length), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_like_a_plain_search():
    random.seed(2)
    for k in range(1500):
        words = [random.randrange(1 + k % 4) for _ in range(random.randint(0, 50))]
        words += (words[:random.randint(1, 6)] * 12)[:random.randint(0, 40)] + words[::k % 2 + 1]
        rule = random.choice([(6, 4), (1, 2), (3, 2), (10, 3)])
        assert sorted(runs.find_runs(np.array(words, np.int64), *rule)) == plain_runs(words, *rule), (words, rule)


def test_texts_lose_their_repeats(spark):
    texts = {0: None, 1: "", 2: " \n\t", 3: "no no no no no no", 4: "a  b\ta b a b a b a b c", 5: "x y z " * 3,
             6: "word " * 150_000, 7: "one " + "é\x0b　ü " * 5 + "two"}
    docs = spark.createDataFrame([*texts.items(), (3, texts[3])], "doc_id long, text string") \
        .selectExpr("*", "1 as runs", "'c' as collapsed")
    found = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in runs.repeats(docs).collect()}
    assert found == {
        0: ("", []), 1: ("", []), 2: ("", []), 3: ("no", [(0, 6, 1)]), 4: ("a b c", [(0, 10, 2)]),
        5: ("x y z x y z x y z", []), 6: ("word", [(0, 150_000, 1)]),
        7: ("one é 　ü two", [(1, 10, 2)])}
    digests = runs.run_digests(docs).where("doc_id in (2, 4)").orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in digests] == [(2, 0, None, None, None, None), (4, 1, 0, 10, 2, 5000)]
    assert runs.run_digests(docs).count() == len(texts) + 1
    assert runs.run_digests(docs.where("false")).count() == 0
