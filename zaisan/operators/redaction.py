"""Masking of personal data in free-text notes.

Patterns are applied in a fixed order because shorter digit patterns match
inside longer ones: an email first, then a 16-digit card number, a 12-digit
ID number, a phone number and a date; then, where asked for, addresses and the
names of relatives; last, the customer's own surname.  Every
token written contains no digits and no ``@``, so redacting twice changes
nothing.  The patterns avoid look-around so the same rules run in Java and in
RE2-based engines.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaisan.functions.columns import BLANKS

#: Personal-data patterns and their tokens, in the order they are applied.
REDACTION_RULES: tuple[tuple[str, str], ...] = (
    ("[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}", "[EMAIL]"),
    ("[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{16}", "[CARD]"),
    ("[0-9]{12}", "[ID]"),
    ("0[0-9]{1,4}-[0-9]{1,4}-[0-9]{4}", "[PHONE]"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "[DATE]"),
)
NAME_TOKEN = "[NAME]"
ADDRESS_TOKEN = "[ADDRESS]"
#: Most place names that one pattern is built from; a country has some thousand municipalities.
MAX_PLACES = 100_000


def prefix_pattern(names: Collection[str]) -> str:
    """A regular expression for any of the names, the longest first, as a tree of their common beginnings.

    Matching takes one step per character, however many names there are.
    """
    branches: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        if name:
            branches.setdefault(name[0], []).append(name)
    options = []
    for group in branches.values():
        shared = os.path.commonprefix(group)
        rest = [n[len(shared):] for n in group]
        options.append("".join(c if c.isalnum() else "\\" + c for c in shared) + (prefix_pattern(rest) if any(rest) else ""))
    return f"(?:{'|'.join(options)})" + ("?" if "" in names else "")


def place_names(customers: DataFrame) -> list[str]:
    """Every prefecture with a city that customers live in, written together."""
    places = customers.filter((F.length("prefecture") > 0) & (F.length("city") > 0)) \
        .select(F.concat("prefecture", "city")).distinct().limit(MAX_PLACES + 1).collect()
    if len(places) > MAX_PLACES:
        raise ValueError(f"more than {MAX_PLACES} different places")
    return [r[0] for r in places]


def redact_notes(df: DataFrame, text: str = "notes", name: str = "customer_name", rules=REDACTION_RULES,
                 places: Collection[str] = (), relatives: str | None = None) -> DataFrame:
    """Add ``redacted_notes`` and ``redactions`` (the number of replacements made).

    With ``places``, an address is one of them and all that follows up to the
    next white space or Japanese comma or stop.  ``relatives`` names a column with
    a list of further names to mask, the longest first.
    """
    t = F.col(text)
    count = F.lit(0)
    if places:
        rules = [*rules, (f"{prefix_pattern(places)}[^{BLANKS}。、]*", ADDRESS_TOKEN)]
    for pattern, token in rules:
        count = count + F.regexp_count(t, F.lit(pattern))
        t = F.regexp_replace(t, pattern, token)
    df = df.withColumn("_masked", F.struct(t.alias("text"), count.cast("int").alias("n")))
    if relatives:
        names = F.filter(F.array_distinct(relatives), lambda n: F.length(n) >= 2)
        names = F.array_sort(F.transform(names, lambda n: F.struct((-F.length(n)).alias("order"), n.alias("name"))))
        df = df.withColumn("_masked", F.aggregate(
            F.coalesce(names, F.array().cast("array<struct<order: int, name: string>>")), F.col("_masked"),
            lambda done, n: _mask_name(done["text"], done["n"], n["name"])))
    surname = F.regexp_extract(F.col(name), "^([^ 　]*)", 1)
    done = F.when(F.length(surname) >= 2, _mask_name(F.col("_masked.text"), F.col("_masked.n"), surname)) \
        .otherwise(F.col("_masked"))
    return df.withColumn("_masked", done).withColumn("redacted_notes", F.col("_masked.text")) \
        .withColumn("redactions", F.col("_masked.n")).drop("_masked")


def _mask_name(text: Column, count: Column, name: Column) -> Column:
    """Text and number of replacements after every occurrence of ``name`` is masked."""
    found = F.floor((F.length(text) - F.length(F.replace(text, name, F.lit("")))) / F.length(name))
    return F.struct(F.replace(text, name, F.lit(NAME_TOKEN)).alias("text"), (count + found).cast("int").alias("n"))
