"""Table census, declared-constraint audit and the validated load of the wealth tables.

All three are driven by the declared table specs in
:mod:`zaisan.sources.tables`, so a new column or rule is declared once.
Checks on one table are folded into a single aggregation pass; duplicate keys
and orphans need one shuffle each (a group-by on the key, an anti join on the
parent key).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zaisan.sources.tables import TABLES, TableSpec, read_raw, read_table, table_path, typed

AUDIT_COLUMNS = ("table_name", "rule", "column_name", "violations")

def parents_of(spec: TableSpec) -> dict[str, str]:
    """Parent table checked for each referencing column (customers and products)."""
    refs = dict(spec.parents)
    if "product_id" in spec.columns and spec.name != "dim_trust_product":
        refs.setdefault("product_id", "dim_trust_product")
    return refs


def census(spark: SparkSession, base: str, names: Sequence[str]) -> DataFrame:
    """Row count and distinct first-column values of each table."""
    parts = []
    for name in names:
        df = read_raw(spark, base, name)
        key = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    return reduce(DataFrame.unionByName, parts)


def _stack(table_name: str, checks: list[tuple[str, str, Column]], df: DataFrame) -> DataFrame:
    """One aggregation pass over ``df`` producing a row per (rule, column) check."""
    cols = [F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                     F.col(f"_c{i}").cast("bigint").alias("violations"))
            for i, (rule, col, _) in enumerate(checks)]
    wide = df.agg(*[c.alias(f"_c{i}") for i, (_, _, c) in enumerate(checks)])
    return (wide.select(F.explode(F.array(*cols)).alias("x"))
            .select(F.lit(table_name).alias("table_name"), "x.rule", "x.column_name", "x.violations"))


def constraint_audit(spark: SparkSession, base: str, names: Sequence[str]) -> DataFrame:
    """Duplicate keys, missing required values, orphans and over-long strings per table and column."""
    parts = []
    for name in names:
        spec = TABLES[name]
        df = read_table(spark, base, name)
        key = spec.key
        checks: list[tuple[str, str, Column]] = []
        for col in [key] + [c for c in spec.required if c != key]:
            checks.append(("null_required", col, F.count_if(F.col(col).isNull())))
        for col, limit in spec.lengths.items():
            checks.append(("too_long", col, F.count_if(F.length(col) > limit)))
        parts.append(_stack(name, checks, df))
        dup = (df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
               .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations")))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                                F.lit(key).alias("column_name"), "violations"))
        for col, parent in parents_of(spec).items():
            parent_keys = read_table(spark, base, parent).select(F.col(TABLES[parent].key).alias(col)).distinct()
            orphans = df.filter(F.col(col).isNotNull()).join(parent_keys, col, "left_anti")
            parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit("orphan").alias("rule"), F.lit(col).alias("column_name"),
                "violations"))
    return reduce(DataFrame.unionByName, parts)


def constraint_audit_sql(names: Sequence[str]) -> str:
    """The DuckDB spelling of :func:`constraint_audit` for the same declared specs."""
    parts = []
    for name in names:
        spec = TABLES[name]
        key = spec.key
        for col in [key] + [c for c in spec.required if c != key]:
            parts.append(f"SELECT '{name}' AS table_name, 'null_required' AS rule, '{col}' AS column_name, "
                         f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {name}")
        for col, limit in spec.lengths.items():
            parts.append(f"SELECT '{name}', 'too_long', '{col}', count(*) FILTER (WHERE length({col}) > {limit}) "
                         f"FROM {name}")
        parts.append(f"SELECT '{name}', 'duplicate_key', '{key}', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
                     f"(SELECT count(*) AS n FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
        for col, parent in parents_of(spec).items():
            pkey = TABLES[parent].key
            parts.append(f"SELECT '{name}', 'orphan', '{col}', count(*) FROM {name} WHERE {col} IS NOT NULL "
                         f"AND {col} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


# ---------------------------------------------------------------------------
# Validated load

#: Load order: parents before children, so references check against kept rows.
LOAD_ORDER = ("dim_customer", "dim_trust_product", "dim_family", "dim_life_event", "fact_portfolio",
              "fact_transaction", "dim_product_recommendation")


def _with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    for col, value in spec.defaults.items():
        df = df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return df


def load_wealth_tables(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Validate and write the clean customer-book tables below ``out_dir``.

    Exact repeats are dropped (for customers, older versions too); rows with a
    NULL key or required value, or naming a parent that was not kept, go to
    ``quarantine/<table>`` with a reason.  Each run overwrites its outputs, so
    a rerun never appends twice.  Returns the per-table counts, for which
    ``rows_in = rows_out + duplicates_dropped + rejected``.
    """
    from zaisan.operators.customers import latest_rows

    kept: dict[str, DataFrame] = {}
    counts = []
    for name in LOAD_ORDER:
        spec = TABLES[name]
        raw = read_table(spark, base, name)
        unique = raw.distinct()
        if name == "dim_customer":
            unique = latest_rows(unique, "customer_id", "updated_at")
        unique = _with_defaults(unique, spec)
        reasons = [F.when(F.col(spec.key).isNull(), F.lit(f"{spec.key} is NULL"))]
        reasons += [F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")) for c in spec.required if c != spec.key]
        checked = unique
        for col, parent in parents_of(spec).items():
            if parent in kept:
                pkeys = kept[parent].select(F.col(TABLES[parent].key).alias(col), F.lit(True).alias(f"_has_{col}"))
                checked = checked.join(pkeys, col, "left")
                reasons.append(F.when(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull(),
                                      F.lit(f"{col} names no {parent} row")))
        checked = checked.withColumn("_reason", F.coalesce(*reasons))
        clean = checked.filter(F.col("_reason").isNull()).select(*spec.columns)
        bad = checked.filter(F.col("_reason").isNotNull()).select(*spec.columns, F.col("_reason").alias("reason"))
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        written = spark.read.schema(spec.schema).parquet(f"{out_dir}/clean/{name}")
        kept[name] = written
        n_in = raw.count()
        n_out = written.count()
        n_bad = spark.read.parquet(f"{out_dir}/quarantine/{name}").count()
        counts.append((name, n_in, n_in - n_out - n_bad, n_bad, n_out))
    # One row per table: a seven-row result built from counted values.
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, duplicates_dropped bigint, "
                                         "rejected bigint, rows_out bigint")


def load_wealth_tables_sql() -> str:
    """Reference SQL for the counts of :func:`load_wealth_tables`."""
    ctes, selects = [], []
    for name in LOAD_ORDER:
        spec = TABLES[name]
        if name == "dim_customer":
            uniq = (f"SELECT * FROM (SELECT DISTINCT * FROM {name}) "
                    f"QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1")
        else:
            uniq = f"SELECT DISTINCT * FROM {name}"
        conds = [f"{spec.key} IS NOT NULL"] + [f"{c} IS NOT NULL" for c in spec.required if c != spec.key]
        for col, parent in parents_of(spec).items():
            conds.append(f"({col} IS NULL OR {col} IN (SELECT {TABLES[parent].key} FROM k_{parent}))")
        ctes.append(f"u_{name} AS ({uniq})")
        ctes.append(f"k_{name} AS (SELECT * FROM u_{name} WHERE {' AND '.join(conds)})")
        selects.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM u_{name}) AS duplicates_dropped, "
            f"(SELECT count(*) FROM u_{name}) - (SELECT count(*) FROM k_{name}) AS rejected, "
            f"(SELECT count(*) FROM k_{name}) AS rows_out")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)
