"""Named metrics over the customer star, without double counting.

The star has one parent (the current customers) and children that reference
it by ``customer_id``: relatives, life events, lots and trades.  A caller names
metrics and dimensions; each metric is computed on its own table at that
table's grain and only then placed beside the others on the shared
dimensions.  Joining two children before aggregating would multiply rows and
inflate every sum, so that never happens.

* A parent dimension (segment, manager, ...) reaches a child through the
  child's ``customer_id``.
* A child dimension (asset class, trade type, ...) groups that child's own
  metrics; parent metrics grouped by it count each customer once per group in
  which the customer has a child row.
* Grouping a child's metric by a dimension of a sibling is an error.
* A filter on a child keeps the parents that have a matching row, and that
  child's matching rows only.  It reaches the other tables as a semi-join, so
  a parent with many matching rows still counts once.

A :class:`Star` names the parent, its key, the metrics and the dimensions; the
functions work on customers unless another star is given.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaisan.functions.columns import ratio_half_up


@dataclass(frozen=True)
class Metric:
    table: str
    #: Builds the aggregate expression (columns need a running session).
    expr: Callable[[], Column] | None = None
    #: Derived metrics divide two others, rounded half up to a whole number.
    ratio_of: tuple[str, str] | None = None


PARENT = "customers"

METRICS: dict[str, Metric] = {
    "customer_count": Metric(PARENT, lambda: F.count(F.lit(1))),
    "total_assets": Metric(PARENT, lambda: F.sum("total_assets").cast("decimal(28,0)")),
    "mean_assets": Metric(PARENT, ratio_of=("total_assets", "customer_count")),
    "total_market_value": Metric("lots", lambda: F.sum("market_value").cast("decimal(28,0)")),
    "market_value": Metric("lots", lambda: F.sum("market_value").cast("decimal(28,0)")),
    "total_gain": Metric("lots", lambda: F.sum("unrealized_gain").cast("decimal(28,0)")),
    "lot_count": Metric("lots", lambda: F.count(F.lit(1))),
    "trade_count": Metric("trades", lambda: F.count(F.lit(1))),
    "trade_amount": Metric("trades", lambda: F.sum("amount").cast("decimal(28,0)")),
    "total_tax": Metric("trades", lambda: F.sum("tax").cast("decimal(28,0)")),
    "heir_count": Metric("family", lambda: F.count_if(F.col("is_heir"))),
    "family_count": Metric("family", lambda: F.count(F.lit(1))),
    "event_count": Metric("events", lambda: F.count(F.lit(1))),
    "event_amount": Metric("events", lambda: F.sum("estimated_amount").cast("decimal(28,0)")),
    "inheritance_tax": Metric("estates", lambda: F.sum("estimated_tax").cast("decimal(28,2)")),
}

#: Dimensions and the table that owns each.
DIMENSIONS: dict[str, tuple[str, ...]] = {
    "segment": (PARENT,), "rm_name": (PARENT,), "prefecture": (PARENT,), "risk_tolerance": (PARENT,),
    "investment_purpose": (PARENT,), "gender": (PARENT,), "annual_income_band": (PARENT,),
    "asset_class": ("lots", "trades"), "currency": ("lots",), "account_type": ("lots", "trades"),
    "security_code": ("lots", "trades"), "transaction_type": ("trades",), "order_channel": ("trades",),
    "relationship": ("family",), "event_type": ("events",), "urgency": ("events",),
}

#: Counts are 0, not NULL, for a group the table has no rows in.
_COUNTS = {"customer_count", "lot_count", "trade_count", "heir_count", "family_count", "event_count",
           "product_count", "rule_count"}


@dataclass(frozen=True)
class Star:
    parent: str
    key: str
    metrics: Mapping[str, Metric]
    dimensions: Mapping[str, tuple[str, ...]]


CUSTOMER_STAR = Star(PARENT, "customer_id", METRICS, DIMENSIONS)
PRODUCT_STAR = Star("products", "product_id", {
    "product_count": Metric("products", lambda: F.count(F.lit(1))),
    "rule_count": Metric("rules", lambda: F.count(F.lit(1))),
}, {"product_category": ("products",), "target_life_event": ("rules",)})


@dataclass(frozen=True)
class Request:
    """A business question: metrics by one dimension, with filters on any table."""
    name: str
    #: Name in the answer and metric of the star.
    metrics: Mapping[str, str]
    dimension: str
    where: Mapping[str, Mapping[str, object]]
    star: str = "customers"


def matching(tables: Mapping[str, DataFrame], where: Mapping[str, Mapping[str, object]],
             star: Star = CUSTOMER_STAR) -> dict[str, DataFrame]:
    """The star cut down to parents with a row in every filtered table that meets all its conditions.

    ``where`` maps a table to the exact values of its columns; ``None`` asks for
    NULL.  The filtered tables keep only the rows that meet the conditions.
    """
    out = dict(tables)
    for name, conditions in where.items():
        if name not in tables:
            raise ValueError(f"unknown table: {name}")
        unknown = [c for c in conditions if c not in tables[name].columns]
        if unknown:
            raise ValueError(f"no such columns in {name}: {unknown}")
        for column, value in conditions.items():
            out[name] = out[name].filter(F.col(column).eqNullSafe(F.lit(value)))
    parent = out[star.parent]
    for name in where:
        if name != star.parent:
            parent = parent.join(out[name].select(star.key), star.key, "left_semi")
    out[star.parent] = parent
    return out


def _null_safe_full_join(frames: Sequence[DataFrame], dims: Sequence[str]) -> DataFrame:
    if not dims:
        # Global totals: one row each, joined on a constant key.
        keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
        return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")

    def join(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.select(*[F.col(d).alias(f"_r_{d}") for d in dims],
                     *[c for c in b.columns if c not in dims])
        cond = [a[d].eqNullSafe(b[f"_r_{d}"]) for d in dims]
        out = a.join(b, cond, "full")
        for d in dims:
            out = out.withColumn(d, F.coalesce(a[d], b[f"_r_{d}"])).drop(f"_r_{d}")
        return out

    return reduce(join, frames)


def star_metrics(tables: Mapping[str, DataFrame], metrics: Sequence[str], dims: Sequence[str],
                 where: Mapping[str, Mapping[str, object]] | None = None, star: Star = CUSTOMER_STAR) -> DataFrame:
    """``metrics`` grouped by ``dims`` over the star ``tables`` (keyed by table name).

    ``where`` filters any of the tables (see :func:`matching`).
    """
    if where:
        tables = matching(tables, where, star)
    unknown = [m for m in metrics if m not in star.metrics] + [d for d in dims if d not in star.dimensions]
    if unknown:
        raise ValueError(f"unknown metrics or dimensions: {unknown}")
    parent_dims = [d for d in dims if star.parent in star.dimensions[d]]
    child_dims = [d for d in dims if star.parent not in star.dimensions[d]]
    base = [m for m in metrics if star.metrics[m].ratio_of is None]
    for m in metrics:
        if star.metrics[m].ratio_of:
            base += [x for x in star.metrics[m].ratio_of if x not in base]
    by_table: dict[str, list[str]] = {}
    for m in base:
        by_table.setdefault(star.metrics[m].table, []).append(m)
    for t in by_table:
        if t != star.parent:
            bad = [d for d in child_dims if t not in star.dimensions[d]]
            if bad:
                raise ValueError(f"metrics of {t} cannot be grouped by {bad}")
    parent = tables[star.parent]
    parent_keys = parent.select(star.key, *parent_dims)
    frames = []
    for t, names in by_table.items():
        aggs = [star.metrics[m].expr().alias(m) for m in names]
        if t == star.parent:
            if child_dims:
                owners = [c for c in tables if c != star.parent and all(c in star.dimensions[d] for d in child_dims)]
                if not owners:
                    raise ValueError(f"no child table has all of {child_dims}")
                present = reduce(DataFrame.unionByName,
                                 [tables[c].select(star.key, *child_dims) for c in owners]).distinct()
                rows = parent.join(present, star.key)
            else:
                rows = parent
        else:
            # Summed up per customer first, so a busy customer's rows never meet in the join.
            rows = tables[t].groupBy(star.key, *child_dims).agg(*aggs).join(parent_keys, star.key)
            types = dict(rows.dtypes)
            aggs = [F.sum(m).cast(types[m]).alias(m) for m in names]
        frames.append(rows.groupBy(*dims).agg(*aggs))
    out = _null_safe_full_join(frames, list(dims))
    for m in metrics:
        spec = star.metrics[m]
        if spec.ratio_of:
            num, den = spec.ratio_of
            out = out.withColumn(m, ratio_half_up(F.col(num), F.col(den), 0, 28))
    for m in metrics:
        if m in _COUNTS:
            out = out.withColumn(m, F.coalesce(F.col(m), F.lit(0)).cast("bigint"))
    return out.select(*dims, *metrics)


def answer_requests(requests: Sequence[Request], stars: Mapping[str, tuple[Star, Mapping[str, DataFrame]]]) -> DataFrame:
    """``(request, grp, metric, value)``: every requested metric of every group that has a parent left.

    A group without rows for a metric has the value 0.
    """
    parts = []
    for r in requests:
        star, tables = stars[r.star]
        # The parent's count finds the groups that no requested metric has rows in.
        count = next(m for m, spec in star.metrics.items() if spec.table == star.parent and m in _COUNTS)
        found = star_metrics(tables, list(dict.fromkeys([count, *r.metrics.values()])), [r.dimension], r.where, star)
        values = F.array(*[F.struct(F.lit(name).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("decimal(28,2)")
                                    .alias("value")) for name, m in r.metrics.items()])
        parts.append(found.select(F.lit(r.name).alias("request"), F.col(r.dimension).cast("string").alias("grp"),
                                  F.inline(values)))
    return reduce(DataFrame.unionByName, parts)
