"""Text preparation jobs against plain versions on small built rows.

All texts, ids and labels here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from zaisan.llm import bpe, language, mixture, pages, simhash, token_counts, token_files, toxicity

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Odd texts: null, empty, blank, odd white space, special strings, a very long word, repeats.
TEXTS = [None, "", " \n\t", "Hello,  World! it's 2024\x1c\x85ok", "a<|endoftext|>b </w>", "Σίσυφος ΟΔΟΣ İstanbul",
         "x" * 5000, "the cat sat on the mat " * 300, "the cat sat on the mat " * 300, "é 가 日本語 🙂"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_automaton_encodes_and_decodes_like_the_library(spark, docs, empty):
    library = Tokenizer.from_file(WORD_FILE)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id, len(ids), digest(" ".join(map(str, ids))),
                     digest(library.decode(ids, skip_special_tokens=False))))
    assert rows_of(bpe.round_trip_digests(docs, WORD_FILE)) == sorted(want)
    assert bpe.round_trip_digests(empty, WORD_FILE).count() == 0
    with open(WORD_FILE, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    random.seed(1)
    for _ in range(2000):
        text = "".join(random.choice("abcdeth 10<|>/'sweÉßΣ\n") for _ in range(random.randint(0, 30)))
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids, text


def test_words_encoded_together_have_the_ids_of_each_alone():
    # Random chunks made up for the test: words with signs, accents, contractions, digits, special strings.
    pick = random.Random(1)
    signs = [*"abcdeiorstnhABESTÀÉßÿøµªİΣΩ가🙂'<>|!,.;:-_[]()^`~*%$0129/\\×÷", "\u0301", "\x1f", "\x01", "'s", "<|endoftext|>", "</w>"]
    chunks = {"".join(pick.choices(signs[:pick.choice([20, 60, 70])], k=pick.randint(1, 9))) for _ in range(20_000)}
    chunks |= {"ab" * 20, "ab" * 20 + "c", "a" + "!" * 40, "a" + "!" * 41, "y" * 3000 + "."}
    with open(WORD_FILE, encoding="utf-8") as file:
        encoder = token_files.LibraryEncoder(file.read())
    assert encoder.words is not None
    texts = sorted(chunks)
    library = Tokenizer.from_file(WORD_FILE)
    for some in (texts[::2], texts, [" ".join(texts), None, ""]):
        want = [library.encode(t or "", add_special_tokens=False).ids for t in some]
        assert [ids.tolist() for ids in encoder.encode(some)] == want
    assert max(map(len, encoder.chunks)) <= bpe.LONGEST_CACHED


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    library, start, want = Tokenizer.from_file(WORD_FILE), 0, []
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id, r.text or "")):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        want.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    manifest = token_files.write_token_files(docs, WORD_FILE, str(tmp_path), length=16)
    assert rows_of(token_files.read_documents(spark, manifest)) == sorted(want)
    file = token_files.TokenFile(manifest.first()["file"])
    ids, mask = file.sequence(0)
    assert len(ids) == len(mask) == 16 and not ids.flags.owndata
    assert rows_of(token_files.read_documents(spark, token_files.write_token_files(empty, WORD_FILE))) == []


def test_token_counts_like_the_library(docs, empty):
    library = Tokenizer.from_file(BYTE_FILE)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    want = [(r.doc_id, len((r.text or "").encode()), count(r.text), count(r.text) > 512) for r in docs.collect()]
    assert rows_of(token_counts.token_counts(docs, BYTE_FILE)) == sorted(want)
    assert token_counts.token_counts(empty, BYTE_FILE).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_texts_against_all_pairs(spark, docs, empty):
    random.seed(3)
    base = [random.choice(["alpha", "beta", "gamma", "delta", "eps", "zeta"]) + str(random.randint(0, 99)) for _ in range(300)]
    texts = {i: " ".join(base[:300 - i % 9]) if i % 2 else " ".join(random.sample(base, 40)) for i in range(100, 220)}
    texts |= {i: t for i, t in enumerate(TEXTS)}
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:  # the smallest id spreads over the links
        new = {i: min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if new == root:
            break
        root = new
    assert rows_of(simhash.near_duplicates(made)) == sorted((i, f"{prints[i]:016x}", root[i]) for i in texts)
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.without_near_duplicates(made).count() == len(set(root.values()))


def test_fingerprints_that_share_half_their_bits_with_many(spark):
    random = np.random.default_rng(8)
    halves = [int(x) for x in random.integers(0, 1 << 31, 30)]
    prints = {h << 32 | 77 for h in halves} | {(h ^ 0b1011) << 32 | 76 for h in halves[:5]} | {h << 32 | h for h in halves[5:8]}
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(sorted(prints))], "print long, node long")
    near = [(a, b) for a, p in enumerate(sorted(prints)) for b, q in enumerate(sorted(prints)) if a > b and (p ^ q).bit_count() <= 4]
    assert len(near) == 5 and rows_of(simhash.links(rows)) == near


def test_mix_reaches_its_targets(spark, empty):
    random.seed(5)
    rows = [(i, "w " * random.randint(0, 40), random.choice([None, "a", "b", "b", "b", "c"])) for i in range(900)]
    made = spark.createDataFrame([*rows, (900, None, "d")], "doc_id long, text string, source string")
    source = {i: s for i, _, s in [*rows, (900, None, "d")]}
    taken, target = Counter(), {}
    found = mixture.mix_sources(made).collect()
    for row in found:
        assert row["taken"] <= 3 * row["size"] and (row["size"] == 0 or row["taken"] % row["size"] == 0)
        taken[source[row["doc_id"]]] += row["taken"]
        target[source[row["doc_id"]]] = row["target"]
    assert abs(sum(target.values()) - sum(r["size"] for r in found)) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    assert rows_of(mixture.mix_sources(made.repartition(7))) == sorted(map(tuple, found))
    assert mixture.mixed_documents(made).columns == made.columns
    assert mixture.mix_sources(empty).count() == 0


def test_languages_are_told_apart(spark, empty):
    words = {"aa": "shing thed onre wath erly".split(), "bb": "zuck leich unger heit schon".split()}
    random.seed(7)
    text = lambda lang, n=60: " ".join(random.choice(words[lang]) for _ in range(n))
    made = spark.createDataFrame([(text(k), k) for k in words for _ in range(30)], "text string, lang string")
    model = language.learn_languages(made)
    assert model.predict(text("aa")) == ("aa", 1.0)
    lang, share = model.predict(text("bb", 90) + " " + text("aa", 30))
    assert lang == "bb" and 0.6 < share < 0.9
    assert [model.predict(t) for t in (None, "", "12 3.!")] == [("und", 0.0)] * 3
    assert language.learn_languages(made.where("false")).predict("any") == ("und", 0.0)
    other = " ".join(random.choices("přiš kůže dvacet żółw čtyř běžel".split(), k=60))
    texts = [text("aa"), text("bb") + text("aa"), text("bb", 2), other, other[:30], None, "1 2", "shing thed unger " * 30_000]
    mixed = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, lang_pred string")
    assert [r.doc_id for r in language.with_known_language(mixed, model).collect()] == [0, 1, 2, 7]
    assert language.identify_languages(empty, model).count() == 0


def test_toxicity_on_unseen_texts(spark, empty):
    random.seed(9)
    word = lambda: "".join(random.choice(["on", "re", "th", "ing", "sa", "ler", "mo"]) for _ in range(3))

    def text(toxic):
        found = [word() for _ in range(60)]
        for _ in range(3 * toxic):  # made-up insults
            found.insert(random.randrange(60), random.choice(["blorkhead", "zugface", "quimwit"]))
        return " ".join(found)

    made = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, toxic int")
    model = toxicity.learn_toxicity(made)
    assert np.mean([model.score(text(True)) >= 0.7 for _ in range(100)]) > 0.9
    assert np.mean([model.score(text(False)) >= 0.7 for _ in range(100)]) < 0.03
    assert 0 <= model.score(None) == model.score("") < 0.5
    assert toxicity.learn_toxicity(made.where("toxic = 0")).score("any text") < 0.5
    rows = made.selectExpr("monotonically_increasing_id() as doc_id", "*").collect()
    docs = spark.createDataFrame([(r.doc_id, r.text) for r in rows] + [(-1, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(r.doc_id, r.toxic) for r in rows] + [(-1, 1), (-2, 0), (None, 1), (rows[0].doc_id, None)],
                                   "doc_id long, toxic int")
    apart = toxicity.learn_from_labels(docs, labels)
    assert [apart.score(r.text) for r in rows[:20]] == pytest.approx([model.score(r.text) for r in rows[:20]], abs=0.02)
    assert len(set(apart.contents)) == 2  # either dictionary has words of its own
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_toxic_words_made_of_ordinary_parts(spark):
    random.seed(11)
    parts = ["lich", "keit", "ach", "erung", "heit", "schaft"]
    insults = ["achlichkeit", "heitachlich", "schaftkeitach"]  # made up, of parts that all texts have

    def word():
        while (found := "".join(random.choices(parts, k=random.randint(2, 4)))) in insults:
            pass
        return found

    def text(toxic):
        return " ".join(random.sample([word() for _ in range(60)] + random.choices(insults, k=3 * toxic), 60 + 3 * toxic))

    made = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, toxic int")
    model = toxicity.learn_toxicity(made)
    assert np.mean([model.score(text(True)) >= 0.7 for _ in range(100)]) > 0.9
    assert np.mean([model.score(text(False)) >= 0.7 for _ in range(100)]) < 0.03


def test_pages_lose_all_but_the_article(spark):
    def page(i):
        items = "".join(f"<li><a href=/{k}>menu {k}</a></li>" for k in range(i % 4 + 1))
        body = "".join(f"<p>Part {k} of <i>{i}</i> &amp; more<br>text" + "</p>" * (k % 2) for k in range(i % 5 + 1))
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul>{items}</ul></nav>"
                f"<div class='cookie-notice'>Accept</div><article><h1>Title {i}</h1>{body}"
                f"<section id=comments><p>nice</p></section></article><footer>f</footer></body>")

    want = {i: "\n".join([f"Title {i}", *(f"Part {k} of {i} & more text" for k in range(i % 5 + 1))]) for i in range(40)}
    made = [(i, f"http://h{i % 3}.example/{i}", page(i)) for i in range(40)] + [(90, None, None), (91, "x", ""), (92, "x", "a < b")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in pages.extract_pages(
        spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    want |= {90: "", 91: "", 92: "a < b"}
    assert found == {i: (t, len(t)) for i, t in want.items()}


def test_class_words_never_leave_out_a_whole_page():
    body = "<body class='single right-sidebar'><{0} class='post social'><p>Story</p><div class=social>Like</div></{0}></body>"
    for tag in ("article", "main"):
        assert pages.Page(body.format(tag)).blocks() == ["Story"]


def test_lines_that_all_articles_share_stay(spark):
    body = "<article><h1>Weather report</h1><p>Day {0} was dry.</p><p>No storms.</p></article>"
    made = [(i, "http://one.example/", body.format(i)) for i in range(4)]
    found = {r["page_id"]: r["text"] for r in pages.extract_pages(
        spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Weather report\nDay {i} was dry.\nNo storms." for i in range(4)}


def test_wrapper_of_a_host(spark):
    page = ("<body><div class='card{0} wide'>Home</div><section>" + "<ul class=facts><li>{0}</li></ul>" * 2
            + "</section>{1}</body>")
    made = [("h", pages.Page(page.format(i, "<div id=x>Extra</div>" * (i % 2))).aligned()[1]) for i in (1, 2, 3, 3)]
    found = pages.infer_wrappers(spark.createDataFrame(
        made, "host string, parts array<struct<part: bigint, name: string, text: bigint>>"))
    assert {r["name"]: (r["pages"], r["optional"], r["repeated"], r["slot"]) for r in found.collect()} == {
        "page": (3, False, False, True), "div.card#.wide": (3, False, False, False), "section.": (3, False, False, True),
        "ul.facts": (3, False, True, True), "div.": (2, True, False, False)}


def test_very_long_page_with_clashing_columns(spark):
    made = [(1, "u", "<article>" + "<div><p>word</p>" * 3000 + "</article>", "x", 1)]
    row = pages.extract_pages(spark.createDataFrame(
        made, "page_id long, url string, html string, text string, host int")).first()
    assert row["text"] == "\n".join(["word"] * 3000)


def test_blocks_that_a_host_repeats_are_left_out(spark):
    def page(i):
        story = "<p>Often said</p>" * (i % 3 == 0) + f"<p>Story {i}</p>"
        story = f"<div class=topbar>Latest offers</div>{story}<div class=replies>Write a reply</div>"
        return f"<body><article>{story}</article></body>" if i % 2 else f"<body><div>{story}</div></body>"

    made = [(i, "http://one.example/", page(i) if i != 7 else "<p>Odd page</p>") for i in range(60)]
    found = {r["page_id"]: r["text"] for r in pages.extract_pages(
        spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: "Odd page" if i == 7 else "Often said\n" * (i % 3 == 0) + f"Story {i}" for i in range(60)}
