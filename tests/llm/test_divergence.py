"""Differences between sources against a dense calculation on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from zaisan.llm import divergence

SPLIT = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs=3, top=200):
    """Every term of every source, absent ones included, in exact whole numbers."""
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in SPLIT.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = []
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in counts if g == lang)

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(o, sum(f(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(own[s][t], whole[t])) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(found[:most], 1)]
    return sorted(out)


def test_differences_like_a_dense_calculation(spark):
    random.seed(4)
    words = ["The", "the", "Élan", "élan", "naïve", "x1y", "日本", "a_b", "don't", "\U0001f642", "\x1cz", "ﬀ"] + \
        [chr(97 + i) * 3 for i in range(20)]
    rows = [(random.choice(["en", "fr", None]), random.choice(["a", "b", "c", None]),
             " ".join(random.choices(words[k % 5:], k=random.randint(0, 12)))) for k in range(300)]
    rows += [("en", "no terms", "12 3!"), ("xx", "alone", "once"), ("yy", "p", None), ("yy", "q", ""), ("en", "b", "long " * 40_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as n", "2 as term")
    found = divergence.source_divergence(docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows)
    few = divergence.source_divergence(docs, min_docs=1, top=2)
    assert sorted(map(tuple, few.collect())) == plain(rows, 1, 2)
    assert divergence.source_divergence(docs.where("false")).count() == 0
