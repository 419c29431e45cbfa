"""Personal data in texts: email and network addresses, card and phone numbers.

Fixed rules find the usual notations.  A character tagger, learned from labelled spans,
adds those that the rules miss, such as phone numbers without a country code or
addresses written to escape collectors.  It reads overlapping windows; what they find is
reconciled over the whole text, so that the spans of a text never overlap across kinds
unless the rules themselves say so.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaisan.llm.tagger import AT, DIGIT, Tagger, classes_of

KINDS = ("email", "ip", "card", "phone")
HALF = 40  # windows start at every multiple of this and are twice as long
WINDOWS = 1024  # windows tagged at once
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is only tried from its first digit, which keeps long numbers cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HIDDEN_AT = re.compile(r"[(\[]at[)\]]", re.I)
EMAIL_LIKE = re.compile(r"[^\s@]+ ?(?:@|[(\[]at[)\]]) ?[^\s@]+(?:\.|[(\[](?:dot|\.)[)\]])[^\s@]+", re.I)

#: Dates and spans of years are written like short phone numbers.
DATE = re.compile(r"[0-9]{4}[-./][0-9]{2}[-./][0-9]{2}|[0-9]{1,2}[-./][0-9]{1,2}[-./][0-9]{4}|[0-9]{4}-[0-9]{4}")

Span = tuple[str, int, int]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right is doubled, and all digits sum to a multiple of ten."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by kind and start; ends are exclusive, places count code points."""
    found, end, before = [], 0, 0
    if "@" in text:
        for host in HOST.finditer(text):
            at = host.start()
            before = max(end, text.rfind("@", end, at) + 1)
            start = before + len(text[before:at].rstrip(LOCAL))
            if start < at:
                end = host.end()
                found.append(("email", start, end))
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]


def plausible(kind: str, value: str) -> bool:
    """Whether a tagged value can be of its kind at all."""
    digits = digits_of(value)
    if kind == "email":
        return EMAIL_LIKE.fullmatch(value) is not None
    if kind == "ip":
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(p) < 4 and int(p) <= 255 for p in parts)
    if re.search(r"[^\W\d_]", value):
        return False
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 7 <= len(digits) <= 15 and len(digits) < len(value) and not DATE.fullmatch(value)


def reconcile(text: str, rules: list[Span], tagged: list[tuple[float, Span]]) -> list[Span]:
    """The tagged spans to add to those of the rules.

    Of all ways to choose plausible spans that overlap neither each other nor a
    span of the rules, the one with the greatest total score.
    """
    taken = sorted((s, e) for _, s, e in rules)
    free: dict[Span, float] = {}
    starts = [s for s, _ in taken]
    reach = np.maximum.accumulate([e for _, e in taken]).tolist() if taken else []
    for score, (kind, start, end) in tagged:
        value = text[start:end]
        start, end = start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())
        at = bisect_right(starts, end - 1)
        whole = not (digits_of(text[max(start - 1, 0):start]) or digits_of(text[end:end + 1]))  # no part of a number
        if score > 0 and whole and (not at or reach[at - 1] <= start) and plausible(kind, text[start:end]):
            free[kind, start, end] = free.get((kind, start, end), 0) + score
    ordered = sorted(free, key=lambda s: (s[2], s[1], s[0]))
    ends, best = [s[2] for s in ordered], [(0.0, None, 0)]  # total, last span, where the rest lies
    for k, span in enumerate(ordered):
        rest = bisect_right(ends, span[1], 0, k)
        best.append(max(best[-1][:1] + (None, k), (best[rest][0] + free[span], span, rest), key=lambda b: b[0]))
    chosen, k = [], len(ordered)
    while k:
        _, span, k = best[k]
        if span:
            chosen.append(span)
    return chosen


def window_starts(text: str, codes: np.ndarray) -> np.ndarray:
    """Starts of all windows that can hold a span: each kind has a digit or an at sign in it.

    A span of up to 41 characters lies in one of them as a whole.
    """
    places = np.flatnonzero((codes == DIGIT) | (codes == AT)) // HALF
    hidden = [m.start() // HALF for m in HIDDEN_AT.finditer(text)]
    cells = np.unique(np.r_[places, np.array(hidden, places.dtype)])
    return np.unique(np.r_[cells - 1, cells]) * HALF


def cut(codes: np.ndarray, start: int) -> np.ndarray:
    """The classes in one window, with 0 beyond the text."""
    window = np.zeros(2 * HALF, np.uint8)
    part = codes[max(start, 0):start + 2 * HALF]
    window[max(-start, 0):max(-start, 0) + len(part)] = part
    return window


def all_spans(texts: list[str], tagger: Tagger | None) -> list[list[tuple[str, int, int, bool]]]:
    """Spans of each text by kind and start, with whether the rules found them."""
    rules = [rule_spans(t) for t in texts]
    tagged: list[list[tuple[float, Span]]] = [[] for _ in texts]
    held: list[tuple[int, int, np.ndarray]] = []

    def tag() -> None:
        for window, a, b, kind, score in tagger.spans(np.stack([w for _, _, w in held], 1)) if held else ():
            text, start, _ = held[window]
            tagged[text].append((score, (kind, start + a, start + b)))
        held.clear()

    for k, text in enumerate(texts):
        codes = classes_of(text)
        for start in window_starts(text, codes).tolist() if tagger else ():
            held.append((k, start, cut(codes, start)))
            if len(held) == WINDOWS:
                tag()
    if tagger:
        tag()
    return [sorted([(*s, True) for s in found] + [(*s, False) for s in reconcile(text, found, more)],
                   key=lambda s: (KINDS.index(s[0]), s[1]))
            for text, found, more in zip(texts, rules, tagged)]


def invent(random: np.random.Generator) -> tuple[str | None, str]:
    """A made-up value in one of many notations, with its kind; None for numbers that are no personal data."""
    pick = lambda *options: options[random.integers(len(options))]
    fill = lambda form: "".join(str(random.integers(10)) if c == "#" else c for c in form)
    word = lambda: "".join(random.choice(list("abcdefghijklmnoprstuvw"), random.integers(2, 9)))
    kind = pick(*KINDS, None, None, None)
    if kind == "email":
        name = word() + pick("", ".", "_", "-") + pick("", word(), fill("##"))
        return kind, name.strip("._-") + pick("@", "@", " @ ", "(at)", " (at) ", "[at]") + word() + \
            pick("", "-" + word(), fill("#")) + pick(".", ".", "[.]", "(dot)") + pick("com", "org", "de", "example.com", "co.uk")
    if kind == "ip":
        return kind, pick(".", ".", "[.]", " . ").join(str(random.integers(256)) for _ in range(4))
    if kind == "card":
        digits = fill("#" * 15)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return kind, pick("", " ", "-", ".", "/").join(digits[k:k + 4] for k in range(0, 16, 4))
    if kind == "phone":
        return kind, fill(pick("+# (###) ###-####", "+## ### #######", "+## ## ## ## ##", "(###) ###-####", "###-###-####",
                               "###.###.####", "0## ########", "0###/######", "00## ### #######", "(0##) ### ## ##"))
    return None, pick(
        fill(pick("20##-0#-1#", "1#.0#.19##", "0#/1#/20##", "1#:3#:4#", "#,###,###.##", "##.## EUR", "#.##.#", "19##", "@",
                  "19##-20##", "#.#####", "AB-20##-######", "##%", "# ### ###", "########", "############", "v#.#.#", "§ ###",
                  "################", "##.####, #.####", "#####################")),
        "".join(random.choice(list("0123456789abcdef"), random.integers(8, 41))), "@" + word())


def lay(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    """One window of training text as classes and tags."""
    codes, tags = cut(classes_of(text), 0), np.zeros(2 * HALF, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start:start + 1] -= 1
    return codes, tags


def draw() -> Column:
    """A number from 0 to 1 that depends on the text alone."""
    return F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)


def learn_tagger(labelled: DataFrame, text_col: str = "text", spans_col: str = "spans", most: int = 6000,
                 rounds: int = 600) -> Tagger:
    """A tagger learned from texts with labelled spans, ``array<struct<kind, start, end>>``.

    Takes one window from each of at most about ``most`` texts, chosen by a hash of
    their content: around a labelled span if there is one, else around a number.
    ``most`` more windows have a made-up value written into them, for notations
    that the labelled texts lack.  Null texts are left out; without any text only
    made-up values are learned.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(spans_col).alias("spans")).where("text is not null")
    total = rows.count()
    size = 2 * HALF
    # The window starts up to half its length before the span or first number, depending on the text.
    centre = F.coalesce(F.expr("get(spans, 0).start"), F.length(F.regexp_extract("text", "(?s)^[^0-9@]*", 0)))
    start = F.greatest(F.lit(0), (F.least(centre, F.length("text") - 1) - F.pmod(F.xxhash64("text"), F.lit(HALF))).cast("int"))
    chosen = rows.where(draw() < most / max(total, 1)).withColumn("at", start).select(
        F.expr(f"substring(text, at + 1, {size})").alias("text"),
        F.expr(f"transform(filter(spans, s -> s.end > at and s.start < at + {size}), s -> struct(s.kind as kind, "
               f"greatest(s.start - at, 0) as start, least(s.end - at, {size}) as end))").alias("spans"))
    blank = labelled.sparkSession.range(1).select(
        F.repeat(F.lit(" "), F.lit(size)).alias("text"), F.lit(None).cast(chosen.schema["spans"].dataType).alias("spans"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = sorted((r["text"], [(s["kind"], s["start"], s["end"]) for s in r["spans"] or ()])
                         for batch in batches for r in batch.to_pylist())
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train_tagger(windows, most, rounds))]})

    # One task trains, on the few windows chosen above: workers calculate with one thread.
    return pickle.loads(chosen.unionByName(blank).repartition(1).mapInArrow(train, "model binary").first()["model"])


def train_tagger(windows: list[tuple[str, list[Span]]], invented: int, rounds: int) -> Tagger:
    """A tagger learned from pieces of text with their spans, and from made-up values between their words."""
    tagger, shown = Tagger(KINDS), [lay(*w) for w in windows]
    for text, spans in (windows * -(-invented // len(windows)))[:invented]:
        shown.append(lay(*with_value(text, spans, tagger.random)))
    tagger.fit(np.stack([c for c, _ in shown], 1), np.stack([t for _, t in shown], 1), rounds)
    return tagger


def with_value(text: str, spans: list[Span], random: np.random.Generator) -> tuple[str, list[Span]]:
    """The text up to its first span, with a made-up value between two words, and that value's span."""
    kind, value = invent(random)
    limit = max(0, min([s for _, s, _ in spans] + [2 * HALF - len(value)]))
    at = text.find(" ", int(random.integers(0, max(limit, 1)))) + 1
    mark = ("", "", "", ",", ".", ";", ")")[random.integers(7)]
    return text[:at] + value + mark + " " + text[at:max(at, limit)], [(kind, at, at + len(value))] if kind else []


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Personal data in every whole text: ``(doc_id, spans)``.

    ``spans`` holds ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``by_rule``, by kind and start.  Without a tagger only the rules apply.  Null
    and empty texts have no spans; repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tagger)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                spans = all_spans([t or "" for t in part.column(1).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([[dict(zip(("kind", "start", "end", "by_rule"), s)) for s in found]
                                               for found in spans], kind)], names=[id_col, "spans"])

    return chosen.mapInArrow(work, f"`{id_col}` {chosen.schema['id'].dataType.simpleString()}, "
                             "spans array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>")


def rule_labelled(docs: DataFrame, text_col: str = "text", most: int = 6000) -> DataFrame:
    """About ``most`` texts that hold a digit or at sign, with the spans that the rules find: ``(text, spans)``."""
    texts = docs.select(F.col(text_col).alias("text")).where("text rlike '[0-9@]'")
    chosen = texts.where(draw() < most / max(texts.count(), 1)).withColumn("id", F.col("text"))
    return find_personal_data(chosen, None, "id").withColumnRenamed("id", "text")


def span_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Spans of the rules counted by kind, their digest, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    ruled = F.filter("spans", lambda s: s["by_rule"])
    return found.select(
        id_col, *(F.expr(f"cast(size(filter(spans, s -> s.by_rule and s.kind = '{k}')) as long) as n_{k}") for k in KINDS),
        F.sha2(joined(ruled), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
