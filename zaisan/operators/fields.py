"""Fields that a caller defines by keywords, filled in one pass over the text.

All keywords of all fields form one prefix tree, so the time for a text doesn't grow
with the number of fields.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaisan.functions.text import normalized
from zaisan.operators.redaction import prefix_pattern


@dataclass(frozen=True)
class Field:
    name: str
    #: Keywords and the value each stands for, the most important first.
    rules: Sequence[tuple[str, str]]
    default: str | None = None
    #: Whether to list the values of all keywords found instead of the first one's.
    many: bool = False


def _plain(word: str) -> str:
    return unicodedata.normalize("NFKC", word).lower()


def found_words(text: Column, words: Sequence[str]) -> Column:
    """The distinct ``words`` that occur in a text, overlapping ones included."""
    words = sorted({w for w in words if w})
    if not words:
        return F.array().cast("array<string>")
    # The longest word at each place; the shorter ones it begins with are there as well.
    longest = F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?=({prefix_pattern(words)}))"), 1))
    begun = {w: [v for v in (w[:n] for n in range(1, len(w))) if v in set(words)] for w in words}
    if not any(begun.values()):
        return longest
    pairs = [F.lit(w) for w in words]
    inner = F.map_from_arrays(F.array(*pairs), F.array(*[F.array(*map(F.lit, [w, *begun[w]])) for w in words]))
    return F.array_distinct(F.flatten(F.transform(longest, lambda w: inner[w])))


def extract_fields(df: DataFrame, text: Column, fields: Sequence[Field]) -> DataFrame:
    """``df`` with a column for each field, by NFKC and lower-cased text.

    A text without any of a field's keywords, or a NULL one, has the field's
    default, or an empty list.
    """
    words = found_words(F.coalesce(normalized(text), F.lit("")), [_plain(w) for f in fields for w, _ in f.rules])
    df = df.withColumn("_words", words)
    for field in fields:
        rules = F.array(*[F.struct(F.lit(_plain(w)).alias("word"), F.lit(v).alias("value")) for w, v in field.rules])
        hits = F.transform(F.filter(rules, lambda r: F.array_contains("_words", r["word"])), lambda r: r["value"])
        df = df.withColumn(field.name, F.array_distinct(hits) if field.many
                           else F.coalesce(F.get(hits, F.lit(0)), F.lit(field.default)))
    return df.drop("_words")
