"""Text normalisation and term extraction.

The corpus is Japanese, written without spaces.  A *term* is

* a run of letters or digits outside CJK, lower-cased, or
* each overlapping two-character piece of a run of kanji or kana (a
  one-character run is itself a term),

after Unicode NFKC normalisation.  Spark has no NFKC function, so that one
step runs as an Arrow-batched pandas UDF; the rest are JVM-side regular
expressions and array functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from zaisan.functions.columns import col_of

#: Characters counted as kanji or kana: Han ideographs, hiragana, katakana,
#: the prolonged-sound mark and the ideographic iteration mark.
CJK_CLASS = "[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}ー々]"
#: Letters and digits.
WORD_CLASS = "[\\p{L}\\p{N}]"


def _nfkc_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFKC", t) if isinstance(t, str) else None)


_NFKC_UDF = None


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC normal form of a string column."""
    global _NFKC_UDF
    if _NFKC_UDF is None:
        _NFKC_UDF = pandas_udf(_nfkc_batch, "string")
    return _NFKC_UDF(col_of(c))


def normalized(c: Column | str) -> Column:
    """NFKC and lower case: the form terms and keyword rules are matched in."""
    return F.lower(nfkc(c))


def _bigrams(run: Column) -> Column:
    n = F.length(run)
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                         lambda i: F.substring(run, i, 2))
    return F.when(n <= 1, F.array(run)).otherwise(pieces)


def terms(c: Column | str, already_normalized: bool = False) -> Column:
    """All terms of a text, in order, repeats kept (NULL text gives an empty list)."""
    text = col_of(c) if already_normalized else normalized(c)
    text = F.coalesce(text, F.lit(""))
    latin = F.regexp_extract_all(F.regexp_replace(text, CJK_CLASS, " "), F.lit(f"{WORD_CLASS}+"), 0)
    cjk_runs = F.regexp_extract_all(text, F.lit(f"{CJK_CLASS}+"), 0)
    cjk = F.flatten(F.transform(cjk_runs, _bigrams))
    return F.concat(latin, cjk)


def strip_html(c: Column | str) -> Column:
    """Text of an HTML page: scripts and styles dropped, tags removed."""
    text = F.regexp_replace(col_of(c), "(?is)<(script|style)\\b.*?</\\1\\s*>", "")
    return F.regexp_replace(text, "<[^>]*>", "")
