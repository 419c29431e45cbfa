"""Column expressions shared by the jobs.

Money is ``decimal(18,0)`` yen and must never pass through a double.  Spark's
decimal division keeps only six fractional digits, so a ratio rounded again to
two digits can be rounded twice.  :func:`ratio_half_up` divides integer-valued
decimals exactly and rounds half away from zero in one step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blank characters trimmed from names and statuses: ASCII white space and the
#: ideographic space U+3000.
BLANKS = "\\s\u3000"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, y: Column) -> Column:
    """Exact ``floor(x / y)`` for integer-valued decimals with ``x >= 0, y > 0``."""
    return ((x - x % y) / y).cast("decimal(38,0)")


def ratio_half_up(num: Column | str, den: Column | str, digits: int,
                  precision: int = 38) -> Column:
    """``round(num / den, digits)`` half away from zero, computed exactly.

    Both operands must hold whole numbers (decimal scale 0 values or integers).
    NULL when either side is NULL or the denominator is 0.
    """
    n = col_of(num).cast("decimal(38,0)")
    d = col_of(den).cast("decimal(38,0)")
    scale = F.lit(10 ** digits).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    q = floor_div(two * F.abs(n) * scale + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / scale).cast(f"decimal({precision},{digits})")
    return F.when(d != 0, value)


def round_half_up(x: Column | str, digits: int = 0) -> Column:
    """Half-away-from-zero rounding of a decimal column (Spark's decimal round)."""
    return F.round(col_of(x), digits)


def trim_blanks(c: Column | str) -> Column:
    """Trim ASCII and ideographic white space at both ends."""
    return F.regexp_replace(col_of(c), f"^[{BLANKS}]+|[{BLANKS}]+$", "")


def clean_name(c: Column | str) -> Column:
    """Trim a name and turn inner ideographic spaces into ASCII spaces."""
    return F.regexp_replace(trim_blanks(c), "\u3000", " ")


def split_codes(c: Column | str) -> Column:
    """Split a comma list (ASCII ``,`` or ``、``) into trimmed, non-empty pieces."""
    pieces = F.split(col_of(c), "[,、]")
    trimmed = F.transform(pieces, lambda p: trim_blanks(p))
    return F.filter(trimmed, lambda p: F.length(p) > 0)


#: Ordinal of the three-step importance and urgency scale (high, medium, low).
IMPORTANCE_ORDINAL = {"高": 3, "中": 2, "低": 1}


def importance_ordinal(c: Column | str) -> Column:
    """Map 高/中/低 to 3/2/1 and anything else (NULL included) to 0."""
    c = col_of(c)
    expr = F.lit(0)
    for label, value in sorted(IMPORTANCE_ORDINAL.items(), key=lambda kv: kv[1]):
        expr = F.when(c == label, F.lit(value)).otherwise(expr)
    return expr


#: Steps of the five-step analyst rating scale, from sell (1) to buy (5).
RATING_STEPS = {"売り": 1, "やや売り": 2, "中立": 3, "やや買い": 4, "買い": 5}


def rating_step(c: Column | str) -> Column:
    """Map a rating to its step 1..5 (sell .. buy); anything else, NULL included, to NULL."""
    c = col_of(c)
    expr = F.lit(None).cast("int")
    for label, value in RATING_STEPS.items():
        expr = F.when(c == label, F.lit(value)).otherwise(expr)
    return expr


def sql_rating_step(c: str) -> str:
    """The DuckDB spelling of :func:`rating_step`."""
    return "CASE " + " ".join(f"WHEN {c} = '{k}' THEN {v}" for k, v in RATING_STEPS.items()) + " END"


def sql_ratio_half_up(num: str, den: str, digits: int, precision: int = 38) -> str:
    """The DuckDB spelling of :func:`ratio_half_up`, for reference queries."""
    scale = 10 ** digits
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DOUBLE) / {scale} "
            f"AS DECIMAL({precision},{digits})) END)")


def utc_day(instant: str) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant)) / 86400).cast("int"))
