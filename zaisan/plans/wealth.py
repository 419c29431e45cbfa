"""Customer, holdings and inheritance-tax jobs over the customer book.

Every job reads a folder of raw tables (``base``) and returns a lazy DataFrame.
Child tables are aggregated to the customer grain before they are joined, so
no customer's rows multiply, and all customers are processed, not a sample.
Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
tables registered as views under their names.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zaisan.functions.columns import ratio_half_up, sql_ratio_half_up, trim_blanks
from zaisan.operators import portfolio, products
from zaisan.operators.customers import merge_into
from zaisan.operators.ranking import global_row_number, row_number_within, top_k, top_k_per_group
from zaisan.operators.tax import inheritance_tax as tax_frame
from zaisan.plans.common import LATEST_CUSTOMER_SQL, TAX_SQL, customers, table
from zaisan.session import fresh_work_dir

AS_OF = dt.date(2026, 3, 31)


# ---------------------------------------------------------------------------
# Customer book

def current_customers_job(spark: SparkSession, base: str, batches: int = 2) -> DataFrame:
    """One current row per customer, with a cleaned name and its version count.

    The versions are merged batch by batch into a table below the shared folder, as
    they would arrive from day to day.
    """
    columns = ["customer_id", "customer_name", "total_assets", "last_contact_date", "updated_at"]
    versions, folder = table(spark, base, "dim_customer").select(*columns), fresh_work_dir(spark, "current-customers")
    for k in range(batches):
        current = merge_into(versions.filter(F.pmod(F.xxhash64("customer_id", "updated_at"), F.lit(batches)) == k), folder)
    return current.select(*columns, "version_count")


CURRENT_CUSTOMERS_SQL = """
SELECT customer_id,
       replace(regexp_replace(customer_name, '^[\\s　]+|[\\s　]+$', '', 'g'), '　', ' ')
         AS customer_name,
       total_assets, last_contact_date, updated_at, CAST(version_count AS BIGINT) AS version_count
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count,
             row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
      FROM dim_customer)
WHERE rn = 1
"""


def inheritance_tax(spark: SparkSession, base: str) -> DataFrame:
    """Inheritance-tax estimate per current customer with positive assets."""
    return tax_frame(customers(spark, base), table(spark, base, "dim_family"))


INHERITANCE_TAX_SQL = f"""
SELECT customer_id, customer_name, total_assets, heir_count, basic_deduction, taxable_estate,
       estimated_tax, flat_rate_pct
FROM ({TAX_SQL})
"""


def tax_exposure(spark: SparkSession, base: str, min_tax: int = 100_000_000, k: int = 10) -> DataFrame:
    """Top ``k`` customers by estimated tax of at least ``min_tax``, with tax share of assets."""
    cust = customers(spark, base)
    tax = tax_frame(cust, table(spark, base, "dim_family"))
    big = (tax.filter(F.col("estimated_tax") >= F.lit(Decimal(min_tax)))
           .join(cust.select("customer_id", "rm_name"), "customer_id"))
    ranked = top_k(big, [F.col("estimated_tax").desc(), F.col("customer_id")], k)
    share = ratio_half_up(F.col("estimated_tax") * 100, F.col("total_assets"), 1, 10)
    return ranked.select("rank", "customer_id", "customer_name", "rm_name", "total_assets",
                         "estimated_tax", share.alias("tax_share_pct"))


TAX_EXPOSURE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY estimated_tax DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, rm_name, total_assets, estimated_tax,
       {sql_ratio_half_up('estimated_tax * 100', 'total_assets', 1, 10)} AS tax_share_pct
FROM ({TAX_SQL})
WHERE estimated_tax >= 100000000
ORDER BY estimated_tax DESC, customer_id
LIMIT 10
"""


def tax_by_age_band(spark: SparkSession, base: str, min_tax: int = 100_000_000,
                    width: int = 10) -> DataFrame:
    """Customers with estimated tax above ``min_tax`` per age band of ``width`` years."""
    cust = customers(spark, base)
    tax = tax_frame(cust, table(spark, base, "dim_family"))
    big = (tax.filter(F.col("estimated_tax") > F.lit(Decimal(min_tax)))
           .join(cust.select("customer_id", "age"), "customer_id"))
    band = (F.floor(F.col("age") / width) * width).cast("int")
    return (big.groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("estimated_tax").cast("decimal(30,2)").alias("total_tax")))


TAX_BY_AGE_BAND_SQL = f"""
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS customer_count,
       CAST(sum(estimated_tax) AS DECIMAL(30,2)) AS total_tax
FROM ({TAX_SQL})
WHERE estimated_tax > 100000000
GROUP BY 1
"""


def top_customers(spark: SparkSession, base: str, min_assets: int = 500_000_000,
                  k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest assets at or above ``min_assets``."""
    cust = customers(spark, base).filter(F.col("total_assets") >= F.lit(Decimal(min_assets)))
    ranked = top_k(cust, [F.col("total_assets").desc(), F.col("customer_id")], k)
    return ranked.select("rank", "customer_id", "customer_name", "segment", "total_assets", "rm_name")


TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_assets DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, segment, total_assets, rm_name
FROM ({LATEST_CUSTOMER_SQL})
WHERE total_assets >= 500000000
ORDER BY total_assets DESC, customer_id
LIMIT 10
"""


def aum_by_segment(spark: SparkSession, base: str, min_assets: int = 500_000_000) -> DataFrame:
    """Count, total and mean assets per segment for customers at or above ``min_assets``."""
    cust = customers(spark, base).filter(F.col("total_assets") >= F.lit(Decimal(min_assets)))
    agg = cust.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"),
                                      F.sum("total_assets").alias("total_assets"))
    return agg.select("segment", "customer_count",
                      F.col("total_assets").cast("decimal(28,0)").alias("total_assets"),
                      ratio_half_up("total_assets", "customer_count", 0, 28).alias("mean_assets"))


AUM_BY_SEGMENT_SQL = f"""
SELECT segment, count(*) AS customer_count, CAST(sum(total_assets) AS DECIMAL(28,0)) AS total_assets,
       {sql_ratio_half_up('sum(total_assets)', 'count(*)', 0, 28)} AS mean_assets
FROM ({LATEST_CUSTOMER_SQL})
WHERE total_assets >= 500000000
GROUP BY segment
"""


def aum_by_manager(spark: SparkSession, base: str) -> DataFrame:
    """Customer count and total, mean and largest assets per relationship manager."""
    agg = customers(spark, base).groupBy("rm_name").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_assets").cast("decimal(28,0)").alias("total_assets"),
        F.count("total_assets").alias("_n"),
        F.max("total_assets").alias("max_assets"))
    return agg.select("rm_name", "customer_count", "total_assets",
                      ratio_half_up("total_assets", "_n", 0, 28).alias("mean_assets"), "max_assets")


AUM_BY_MANAGER_SQL = f"""
SELECT rm_name, count(*) AS customer_count, CAST(sum(total_assets) AS DECIMAL(28,0)) AS total_assets,
       {sql_ratio_half_up('sum(total_assets)', 'count(total_assets)', 0, 28)} AS mean_assets,
       max(total_assets) AS max_assets
FROM ({LATEST_CUSTOMER_SQL})
GROUP BY rm_name
"""


def stale_contacts(spark: SparkSession, base: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Customers not contacted within ``days`` of ``as_of`` (never contacted included)."""
    cutoff = F.date_sub(F.lit(as_of), days)
    cust = customers(spark, base).filter(F.col("last_contact_date").isNull()
                                         | (F.col("last_contact_date") < cutoff))
    return cust.select("rm_id", "rm_name", "customer_id", "customer_name", "last_contact_date",
                       F.datediff(F.lit(as_of), F.col("last_contact_date")).cast("int").alias("days_since"))


STALE_CONTACTS_SQL = f"""
SELECT rm_id, rm_name, customer_id, customer_name, last_contact_date,
       CAST(DATE '2026-03-31' - last_contact_date AS INTEGER) AS days_since
FROM ({LATEST_CUSTOMER_SQL})
WHERE last_contact_date IS NULL OR last_contact_date < DATE '2026-03-31' - INTERVAL 30 DAY
"""


def anonymous_breakdown(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Asset totals overall, by segment and by purpose, plus an anonymous top-``k`` list.

    The three groupings come from one scan with grouping sets; the top list
    carries only the customer id and amounts, never names, addresses or notes.
    """
    cust = customers(spark, base).select("customer_id", "segment", "investment_purpose", "total_assets")
    sets = cust.groupingSets([[], ["segment"], ["investment_purpose"]], "segment", "investment_purpose").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_assets").cast("decimal(28,0)").alias("total_assets"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 3, F.lit("total"))
             .when(F.col("_gid") == 1, F.lit("segment"))
             .otherwise(F.lit("purpose")))
    grp = (F.when(F.col("_gid") == 1, F.col("segment"))
           .when(F.col("_gid") == 2, F.col("investment_purpose")))
    groups = sets.select(level.alias("level"), grp.alias("grp"), F.lit(None).cast("int").alias("ordinal"),
                         "customer_count", "total_assets")
    best = top_k(cust.filter(F.col("total_assets").isNotNull()),
                 [F.col("total_assets").desc(), F.col("customer_id")], k, "ordinal")
    tops = best.select(F.lit("top").alias("level"), F.col("customer_id").alias("grp"), "ordinal",
                       F.lit(1).cast("bigint").alias("customer_count"),
                       F.col("total_assets").cast("decimal(28,0)").alias("total_assets"))
    return groups.unionByName(tops)


ANONYMOUS_BREAKDOWN_SQL = f"""
WITH c AS ({LATEST_CUSTOMER_SQL})
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS grp, CAST(NULL AS INTEGER) AS ordinal,
       count(*) AS customer_count, CAST(sum(total_assets) AS DECIMAL(28,0)) AS total_assets FROM c
UNION ALL
SELECT 'segment', segment, NULL, count(*), CAST(sum(total_assets) AS DECIMAL(28,0)) FROM c GROUP BY segment
UNION ALL
SELECT 'purpose', investment_purpose, NULL, count(*), CAST(sum(total_assets) AS DECIMAL(28,0))
FROM c GROUP BY investment_purpose
UNION ALL
SELECT * FROM (
  SELECT 'top', customer_id,
         CAST(row_number() OVER (ORDER BY total_assets DESC, customer_id) AS INTEGER), 1,
         CAST(total_assets AS DECIMAL(28,0))
  FROM c WHERE total_assets IS NOT NULL ORDER BY total_assets DESC, customer_id LIMIT 10)
"""


def book_kpis(spark: SparkSession, base: str) -> DataFrame:
    """AUM, customers, segment share and open life events per segment and in total."""
    cust = customers(spark, base).select("customer_id", "segment", "total_assets")
    status = trim_blanks("status")
    open_events = (table(spark, base, "dim_life_event")
                   .filter(~status.isin("完了", "確定"))
                   .groupBy("customer_id").agg(F.count(F.lit(1)).alias("open_events")))
    per_customer = cust.join(open_events, "customer_id", "left")
    rolled = per_customer.rollup("segment").agg(
        F.sum("total_assets").cast("decimal(28,0)").alias("aum"),
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum("open_events"), F.lit(0)).cast("bigint").alias("open_events"),
        F.grouping_id().alias("_gid"))
    # One row per segment plus the total: a small table, so a window over it is cheap.
    total_aum = F.max(F.when(F.col("_gid") == 1, F.col("aum"))).over(Window.partitionBy())
    share = F.when(F.col("_gid") == 1, F.lit(Decimal("100.00")).cast("decimal(10,2)")) \
        .otherwise(ratio_half_up(F.col("aum") * 100, total_aum, 2, 10))
    return rolled.select("segment", (F.col("_gid") == 1).alias("is_total"), "aum", "customer_count",
                         share.alias("share_pct"), "open_events")


BOOK_KPIS_SQL = f"""
WITH c AS ({LATEST_CUSTOMER_SQL}),
e AS (SELECT customer_id, count(*) AS n FROM dim_life_event
      WHERE trim(status) NOT IN ('完了', '確定') GROUP BY customer_id),
pc AS (SELECT c.segment, c.total_assets, coalesce(e.n, 0) AS n FROM c LEFT JOIN e USING (customer_id)),
t AS (SELECT sum(total_assets) AS aum FROM pc)
SELECT segment, false AS is_total, CAST(sum(total_assets) AS DECIMAL(28,0)) AS aum,
       count(*) AS customer_count,
       {sql_ratio_half_up('sum(total_assets) * 100', '(SELECT aum FROM t)', 2, 10)} AS share_pct,
       CAST(sum(n) AS BIGINT) AS open_events
FROM pc GROUP BY segment
UNION ALL
SELECT NULL, true, CAST(sum(total_assets) AS DECIMAL(28,0)), count(*), CAST(100.00 AS DECIMAL(10,2)),
       CAST(sum(n) AS BIGINT)
FROM pc
"""


# ---------------------------------------------------------------------------
# Holdings

def holdings_statement(spark: SparkSession, base: str) -> DataFrame:
    """Every lot with value, gain and gain percent, numbered largest first per customer."""
    lots = table(spark, base, "fact_portfolio")
    numbered = row_number_within(lots, ["customer_id"],
                                 [F.col("market_value").desc_nulls_last(), F.col("portfolio_id")],
                                 "position")
    return numbered.select("customer_id", "position", "portfolio_id", "security_code", "security_name",
                           "asset_class", "quantity", "market_value", "unrealized_gain",
                           F.round("unrealized_gain_pct", 1).cast("decimal(10,1)").alias("gain_pct_1dp"))


HOLDINGS_STATEMENT_SQL = """
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY market_value DESC NULLS LAST, portfolio_id) AS INTEGER) AS position,
       portfolio_id, security_code, security_name, asset_class, quantity, market_value, unrealized_gain,
       CAST(round(unrealized_gain_pct, 1) AS DECIMAL(10,1)) AS gain_pct_1dp
FROM fact_portfolio
"""


def portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    """Value, allocation, gain and return per customer and asset class."""
    lots = table(spark, base, "fact_portfolio")
    per_class = portfolio.class_totals(lots, ["customer_id", "asset_class"])
    cust = customers(spark, base).select("customer_id", "customer_name", "total_assets")
    joined = per_class.join(cust, "customer_id")
    return joined.select(
        "customer_id", "customer_name", "asset_class", "lot_count", "market_value", "unrealized_gain",
        F.when(F.col("total_assets") != 0,
               ratio_half_up(F.col("market_value") * 100, F.col("total_assets"), 2, 10)).alias("allocation_pct"),
        portfolio.return_pct().alias("return_pct"))


PORTFOLIO_SUMMARY_SQL = f"""
WITH l AS (
  SELECT customer_id, asset_class, count(*) AS lot_count,
         CAST(sum(market_value) AS DECIMAL(28,0)) AS market_value,
         CAST(sum(unrealized_gain) AS DECIMAL(28,0)) AS unrealized_gain,
         sum(CASE WHEN unrealized_gain IS NOT NULL THEN market_value - unrealized_gain END) AS gain_base
  FROM fact_portfolio GROUP BY customer_id, asset_class)
SELECT l.customer_id, c.customer_name, l.asset_class, l.lot_count, l.market_value, l.unrealized_gain,
       {sql_ratio_half_up('l.market_value * 100', 'c.total_assets', 2, 10)} AS allocation_pct,
       {sql_ratio_half_up('l.unrealized_gain * 100', 'l.gain_base', 2, 10)} AS return_pct
FROM l JOIN ({LATEST_CUSTOMER_SQL}) c USING (customer_id)
"""


def risk_return(spark: SparkSession, base: str) -> DataFrame:
    """Holdings-based return, concentration (sum of squared class weights) and top class per customer."""
    lots = table(spark, base, "fact_portfolio")
    per_class = portfolio.class_totals(lots, ["customer_id", "asset_class"])
    per_customer = per_class.groupBy("customer_id").agg(
        F.sum("market_value").cast("decimal(28,0)").alias("total_value"),
        F.sum("unrealized_gain").cast("decimal(28,0)").alias("unrealized_gain"),
        F.sum("gain_base").alias("gain_base"),
        F.collect_list(F.struct("asset_class", "market_value")).alias("_classes"),
        F.min_by("asset_class", F.struct(F.col("market_value").isNull(), -F.col("market_value"),
                                         F.col("asset_class"))).alias("top_class"))
    total = F.col("total_value").cast("double")
    concentration = F.aggregate(
        F.col("_classes"), F.lit(0.0),
        lambda acc, x: acc + F.pow(F.coalesce(x["market_value"].cast("double"), F.lit(0.0)) / total, 2))
    return per_customer.select(
        "customer_id", "total_value", portfolio.return_pct().alias("return_pct"),
        F.when(F.col("total_value") != 0, concentration).alias("concentration"), "top_class")


RISK_RETURN_SQL = f"""
WITH k AS (
  SELECT customer_id, asset_class, sum(market_value) AS v, sum(unrealized_gain) AS g,
         sum(CASE WHEN unrealized_gain IS NOT NULL THEN market_value - unrealized_gain END) AS b
  FROM fact_portfolio GROUP BY customer_id, asset_class),
t AS (SELECT customer_id, sum(v) AS tv, sum(g) AS tg, sum(b) AS tb FROM k GROUP BY customer_id)
SELECT t.customer_id, CAST(t.tv AS DECIMAL(28,0)) AS total_value,
       {sql_ratio_half_up('t.tg * 100', 't.tb', 2, 10)} AS return_pct,
       CASE WHEN t.tv <> 0 THEN (SELECT sum(power(coalesce(k.v, 0)::DOUBLE / t.tv::DOUBLE, 2))
                                 FROM k WHERE k.customer_id = t.customer_id) END AS concentration,
       (SELECT asset_class FROM k WHERE k.customer_id = t.customer_id
        ORDER BY v DESC NULLS LAST, asset_class LIMIT 1) AS top_class
FROM t
"""


def gain_ranking(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` holders of each security by unrealized gain summed over their lots."""
    lots = table(spark, base, "fact_portfolio").filter(F.col("security_code").isNotNull())
    pairs = (lots.groupBy("security_code", "customer_id")
             .agg(F.sum("unrealized_gain").cast("decimal(28,0)").alias("total_gain"),
                  F.sum("market_value").cast("decimal(28,0)").alias("market_value"))
             .filter(F.col("total_gain").isNotNull()))
    best = top_k_per_group(pairs, ["security_code"], [F.col("total_gain").desc(), F.col("customer_id")], k)
    return best.select("security_code", "rank", "customer_id", "total_gain", "market_value")


GAIN_RANKING_SQL = """
SELECT security_code, CAST(rn AS INTEGER) AS rank, customer_id, total_gain, market_value FROM (
  SELECT *, row_number() OVER (PARTITION BY security_code ORDER BY total_gain DESC, customer_id) AS rn
  FROM (SELECT security_code, customer_id, CAST(sum(unrealized_gain) AS DECIMAL(28,0)) AS total_gain,
               CAST(sum(market_value) AS DECIMAL(28,0)) AS market_value
        FROM fact_portfolio WHERE security_code IS NOT NULL GROUP BY security_code, customer_id)
  WHERE total_gain IS NOT NULL)
WHERE rn <= 10
"""


def most_held_code(lots: DataFrame) -> DataFrame:
    """One row: the security code with the most lots (ties: smallest code)."""
    counts = lots.filter(F.col("security_code").isNotNull()).groupBy("security_code").count()
    return counts.orderBy(F.col("count").desc(), F.col("security_code")).limit(1).select("security_code")


def large_holders(spark: SparkSession, base: str, security_code: str | None = None,
                  min_value: int = 100_000_000) -> DataFrame:
    """Lots of one security worth at least ``min_value``, each tested on its own, with owners."""
    lots = table(spark, base, "fact_portfolio")
    if security_code is None:
        wanted = most_held_code(lots)
    else:
        wanted = spark.createDataFrame([(security_code,)], "security_code string")
    big = lots.filter(F.col("market_value") >= F.lit(Decimal(min_value)))
    # ``wanted`` has exactly one row, so broadcasting it is bounded.
    chosen = big.join(F.broadcast(wanted), "security_code")
    cust = customers(spark, base).select("customer_id", "customer_name")
    return chosen.join(cust, "customer_id").select(
        "portfolio_id", "customer_id", "customer_name", "security_code", "quantity", "market_value",
        "unrealized_gain")


LARGE_HOLDERS_SQL = f"""
WITH code AS (SELECT security_code FROM fact_portfolio WHERE security_code IS NOT NULL
              GROUP BY security_code ORDER BY count(*) DESC, security_code LIMIT 1)
SELECT p.portfolio_id, p.customer_id, c.customer_name, p.security_code, p.quantity, p.market_value,
       p.unrealized_gain
FROM fact_portfolio p JOIN code USING (security_code) JOIN ({LATEST_CUSTOMER_SQL}) c USING (customer_id)
WHERE p.market_value >= 100000000
"""


def urgent_life_events(spark: SparkSession, base: str, kind: str = "教育", urgency: str = "高") -> DataFrame:
    """Life events of a kind and urgency for known customers, soonest first."""
    events = table(spark, base, "dim_life_event").filter(
        F.col("event_type").contains(kind) & (trim_blanks("urgency") == urgency))
    cust = customers(spark, base).select("customer_id", "customer_name", "rm_name")
    joined = events.join(cust, "customer_id")
    numbered = global_row_number(joined, [F.col("expected_date").asc_nulls_last(), F.col("event_id")],
                                 "order_no")
    return numbered.select(F.col("order_no").cast("int").alias("order_no"), "event_id", "customer_id",
                           "customer_name", "event_type", "expected_date", "estimated_amount", "status",
                           "rm_name")


URGENT_LIFE_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY e.expected_date ASC NULLS LAST, e.event_id) AS INTEGER) AS order_no,
       e.event_id, e.customer_id, c.customer_name, e.event_type, e.expected_date, e.estimated_amount,
       e.status, c.rm_name
FROM dim_life_event e JOIN ({LATEST_CUSTOMER_SQL}) c USING (customer_id)
WHERE contains(e.event_type, '教育') AND trim(e.urgency) = '高'
"""


def customer_360(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One wide row per customer: family, pending needs, holdings, this year's trades, tax."""
    cust = customers(spark, base)
    family = table(spark, base, "dim_family").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("family_count"),
        F.count_if(F.col("is_heir")).alias("heir_count"))
    pending = (table(spark, base, "dim_life_event")
               .filter(trim_blanks("status").isin("相談中", "計画中", "予定"))
               .groupBy("customer_id").agg(
                   F.count(F.lit(1)).alias("pending_events"),
                   F.sum("estimated_amount").cast("decimal(28,0)").alias("pending_amount"),
                   F.min("expected_date").alias("next_event_date")))
    holdings = table(spark, base, "fact_portfolio").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("holding_count"),
        F.sum("market_value").cast("decimal(28,0)").alias("market_value"),
        F.sum("unrealized_gain").cast("decimal(28,0)").alias("unrealized_gain"),
        F.min_by("security_name", F.struct(F.col("market_value").isNull(), -F.col("market_value"),
                                           F.col("portfolio_id"))).alias("top_holding"))
    year_start = dt.date(as_of.year, 1, 1)
    trades = (table(spark, base, "fact_transaction")
              .filter(F.col("transaction_date").between(F.lit(year_start), F.lit(as_of)))
              .select("transaction_id", "customer_id", "amount", "transaction_date")
              .dropDuplicates(["transaction_id"])
              .groupBy("customer_id").agg(
                  F.count(F.lit(1)).alias("trade_count_ytd"),
                  F.sum("amount").cast("decimal(28,0)").alias("trade_volume_ytd"),
                  F.max("transaction_date").alias("last_trade_date")))
    tax = tax_frame(cust, table(spark, base, "dim_family")).select(
        "customer_id", "estimated_tax", "flat_rate_pct")
    wide = (cust.select("customer_id", "customer_name", "segment", "rm_name", "total_assets")
            .join(family, "customer_id", "left")
            .join(pending, "customer_id", "left")
            .join(holdings, "customer_id", "left")
            .join(trades, "customer_id", "left")
            .join(tax, "customer_id", "left"))
    return wide.select("customer_id", "customer_name", "segment", "rm_name", "total_assets",
                       "family_count", "heir_count", "pending_events", "pending_amount", "next_event_date",
                       "holding_count", "market_value", "unrealized_gain", "top_holding", "trade_count_ytd",
                       "trade_volume_ytd", "last_trade_date", "estimated_tax", "flat_rate_pct")


CUSTOMER_360_SQL = f"""
WITH c AS ({LATEST_CUSTOMER_SQL}),
f AS (SELECT customer_id, count(*) AS family_count, count(*) FILTER (WHERE is_heir) AS heir_count
      FROM dim_family GROUP BY customer_id),
e AS (SELECT customer_id, count(*) AS pending_events,
             CAST(sum(estimated_amount) AS DECIMAL(28,0)) AS pending_amount, min(expected_date) AS next_event_date
      FROM dim_life_event WHERE trim(status) IN ('相談中', '計画中', '予定') GROUP BY customer_id),
h AS (SELECT customer_id, count(*) AS holding_count, CAST(sum(market_value) AS DECIMAL(28,0)) AS market_value,
             CAST(sum(unrealized_gain) AS DECIMAL(28,0)) AS unrealized_gain
      FROM fact_portfolio GROUP BY customer_id),
top AS (SELECT customer_id, security_name AS top_holding FROM fact_portfolio
        QUALIFY row_number() OVER (PARTITION BY customer_id
                                   ORDER BY market_value DESC NULLS LAST, portfolio_id) = 1),
t AS (SELECT customer_id, count(*) AS trade_count_ytd, CAST(sum(amount) AS DECIMAL(28,0)) AS trade_volume_ytd,
             max(transaction_date) AS last_trade_date
      FROM (SELECT DISTINCT * FROM fact_transaction
            WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31')
      GROUP BY customer_id),
x AS ({TAX_SQL})
SELECT c.customer_id, c.customer_name, c.segment, c.rm_name, c.total_assets, f.family_count, f.heir_count,
       e.pending_events, e.pending_amount, e.next_event_date, h.holding_count, h.market_value,
       h.unrealized_gain, top.top_holding, t.trade_count_ytd, t.trade_volume_ytd, t.last_trade_date,
       x.estimated_tax, x.flat_rate_pct
FROM c LEFT JOIN f USING (customer_id) LEFT JOIN e USING (customer_id) LEFT JOIN h USING (customer_id)
LEFT JOIN top USING (customer_id) LEFT JOIN t USING (customer_id) LEFT JOIN x USING (customer_id)
"""


# ---------------------------------------------------------------------------
# Products

def match_products(spark: SparkSession, base: str) -> DataFrame:
    """Active products whose rule admits a customer's age and minimum assets."""
    rules = products.active_rules(table(spark, base, "dim_product_recommendation"),
                                  table(spark, base, "dim_trust_product"))
    cust = customers(spark, base).select("customer_id", "age", "total_assets")
    pairs = products.band_match(cust, rules)
    return pairs.select("customer_id", "recommendation_id", "product_id", "product_name", "priority")


MATCH_PRODUCTS_SQL = f"""
SELECT c.customer_id, r.recommendation_id, r.product_id, p.product_name, r.priority
FROM ({LATEST_CUSTOMER_SQL}) c
JOIN dim_product_recommendation r
  ON (r.target_age_min IS NULL OR c.age >= r.target_age_min)
 AND (r.target_age_max IS NULL OR c.age <= r.target_age_max)
 AND (r.target_assets_min IS NULL OR c.total_assets >= r.target_assets_min)
JOIN dim_trust_product p ON p.product_id = r.product_id
WHERE r.is_active AND p.is_active
"""


def recommend_products(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Up to ``k`` products per customer using every rule condition, best rule per product."""
    rules = products.active_rules(table(spark, base, "dim_product_recommendation"),
                                  table(spark, base, "dim_trust_product"))
    cust = customers(spark, base).select("customer_id", "age", "total_assets", "risk_tolerance", "segment")
    events = table(spark, base, "dim_life_event")
    picks = products.recommend(cust, rules, events, k)
    return picks.select("customer_id", "rank", "product_id", "product_name", "recommendation_id", "priority")


RECOMMEND_PRODUCTS_SQL = f"""
WITH c AS ({LATEST_CUSTOMER_SQL}),
ev AS (SELECT DISTINCT customer_id, event_type FROM dim_life_event WHERE trim(status) <> '完了'),
m AS (
  SELECT c.customer_id, r.recommendation_id, r.product_id, p.product_name, r.priority
  FROM c JOIN dim_product_recommendation r
    ON (r.target_age_min IS NULL OR c.age >= r.target_age_min)
   AND (r.target_age_max IS NULL OR c.age <= r.target_age_max)
   AND (r.target_assets_min IS NULL OR c.total_assets >= r.target_assets_min)
   AND (r.target_assets_max IS NULL OR c.total_assets <= r.target_assets_max)
   AND (r.target_risk_tolerance IS NULL OR c.risk_tolerance = r.target_risk_tolerance)
   AND (r.target_segment IS NULL OR c.segment = r.target_segment)
  JOIN dim_trust_product p ON p.product_id = r.product_id
  WHERE r.is_active AND p.is_active
    AND (r.target_life_event IS NULL OR EXISTS (
         SELECT 1 FROM ev WHERE ev.customer_id = c.customer_id AND ev.event_type = r.target_life_event))),
b AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY customer_id, product_id
                                                 ORDER BY priority, recommendation_id) = 1)
SELECT customer_id, CAST(rn AS INTEGER) AS rank, product_id, product_name, recommendation_id, priority
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY priority, recommendation_id) AS rn FROM b)
WHERE rn <= 3
"""


def product_terms(spark: SparkSession, base: str, event: str = "教育資金") -> DataFrame:
    """Rates, amounts, terms and reasons of active products serving a life event."""
    rules = products.active_rules(table(spark, base, "dim_product_recommendation"),
                                  table(spark, base, "dim_trust_product"))
    return rules.filter(F.col("target_life_event") == event).select(
        "recommendation_id", "product_id", "product_name", "interest_rate_min", "interest_rate_max",
        "min_amount", "max_amount", "term_min_months", "term_max_months", "recommendation_reason", "priority")


PRODUCT_TERMS_SQL = """
SELECT r.recommendation_id, r.product_id, p.product_name, p.interest_rate_min, p.interest_rate_max,
       p.min_amount, p.max_amount, p.term_min_months, p.term_max_months, r.recommendation_reason, r.priority
FROM dim_product_recommendation r JOIN dim_trust_product p USING (product_id)
WHERE r.is_active AND p.is_active AND r.target_life_event = '教育資金'
"""


# ---------------------------------------------------------------------------
# Funding needs

def sell_or_borrow(spark: SparkSession, base: str) -> DataFrame:
    """Per open funding need and JPY lot: smallest covering sale against a secured loan's cost."""
    pairs = portfolio.sell_or_borrow(table(spark, base, "dim_life_event"), table(spark, base, "fact_portfolio"))
    return pairs.select("event_id", "portfolio_id", "need", "shares_needed", "feasible", "sale_tax",
                        "loan_cost_low", "loan_cost_high")


def _sell_or_borrow_sql() -> str:
    pps = "(p.current_price * 0.999 - 0.20 * greatest(p.current_price - p.acquisition_price, 0))"
    # Integer arithmetic at 10^7 keeps the ceiling exact.
    num = "CAST(e.estimated_amount AS HUGEINT) * 10000000"
    den = f"CAST({pps} * 10000000 AS HUGEINT)"
    shares = f"(({num} + {den} - 1) // {den})"
    return f"""
SELECT event_id, portfolio_id, need, shares_needed,
       shares_needed <= quantity AS feasible,
       CAST(round(0.20 * greatest(current_price - acquisition_price, 0) * shares_needed, 0)
            AS DECIMAL(28,0)) AS sale_tax,
       CAST(need * 0.020 AS DECIMAL(28,2)) AS loan_cost_low,
       CAST(need * 0.035 AS DECIMAL(28,2)) AS loan_cost_high
FROM (
  SELECT e.event_id, p.portfolio_id, e.estimated_amount AS need, p.quantity, p.current_price,
         p.acquisition_price,
         CASE WHEN p.acquisition_price IS NOT NULL THEN CAST({shares} AS BIGINT) END AS shares_needed
  FROM dim_life_event e JOIN fact_portfolio p USING (customer_id)
  WHERE e.estimated_amount > 0 AND trim(e.status) <> '完了' AND p.currency = 'JPY' AND p.current_price > 0)
"""


SELL_OR_BORROW_SQL = _sell_or_borrow_sql()


def loan_prospects(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Customers with an open need covered by collateral, ranked by the tax a loan avoids."""
    events = table(spark, base, "dim_life_event")
    lots = table(spark, base, "fact_portfolio")
    prospects = portfolio.loan_prospects(events, lots)
    ranked = top_k(prospects, [F.col("tax_avoided").desc_nulls_last(), F.col("customer_id")], k)
    return ranked.select("rank", "customer_id", "need", "collateral", "tax_avoided")


LOAN_PROSPECTS_SQL = f"""
WITH col AS (SELECT customer_id, CAST(sum(market_value) AS DECIMAL(28,0)) AS collateral FROM fact_portfolio
             WHERE currency = 'JPY' AND asset_class IN ('国内株式', '外国株式', '投資信託', 'REIT')
             GROUP BY customer_id),
nd AS (SELECT customer_id, CAST(sum(estimated_amount) AS DECIMAL(28,0)) AS need FROM dim_life_event
       WHERE trim(status) <> '完了' GROUP BY customer_id),
sb AS (SELECT e.customer_id, min(s.sale_tax) AS tax_avoided
       FROM ({SELL_OR_BORROW_SQL}) s JOIN dim_life_event e USING (event_id)
       WHERE s.feasible GROUP BY e.customer_id)
SELECT CAST(row_number() OVER (ORDER BY sb.tax_avoided DESC NULLS LAST, nd.customer_id) AS INTEGER) AS rank,
       nd.customer_id, nd.need, col.collateral, CAST(sb.tax_avoided AS DECIMAL(28,0)) AS tax_avoided
FROM nd JOIN col USING (customer_id) LEFT JOIN sb USING (customer_id)
WHERE nd.need >= 5000000 AND nd.need <= 0.5 * col.collateral
ORDER BY sb.tax_avoided DESC NULLS LAST, nd.customer_id
LIMIT 20
"""


# ---------------------------------------------------------------------------
# Research on holdings

def latest_ratings(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Newest analyst rating, its change, target price and upside for each held security."""
    held = (table(spark, base, "fact_portfolio").filter(F.col("security_code").isNotNull())
            .groupBy("security_code").agg(F.count_distinct("customer_id").alias("holder_count")))
    reports = table(spark, base, "analyst_reports").filter(
        (F.col("publish_date") <= F.lit(as_of)) & F.col("security_code").isNotNull())
    newest = reports.groupBy("security_code").agg(F.max_by(
        F.struct("report_id", "publish_date", "rating", "previous_rating", "target_price", "upside_pct"),
        F.struct("publish_date", "report_id")).alias("r")).select("security_code", "r.*")
    changed = F.when(F.col("previous_rating").isNotNull(), F.col("previous_rating") != F.col("rating"))
    return held.join(newest, "security_code").select(
        "security_code", "report_id", "publish_date", "rating", "previous_rating", changed.alias("rating_changed"),
        "target_price", "upside_pct", "holder_count")


LATEST_RATINGS_SQL = """
WITH h AS (SELECT security_code, count(DISTINCT customer_id) AS holder_count FROM fact_portfolio
           WHERE security_code IS NOT NULL GROUP BY security_code),
r AS (SELECT * FROM analyst_reports WHERE publish_date <= DATE '2026-03-31' AND security_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY security_code ORDER BY publish_date DESC, report_id DESC) = 1)
SELECT r.security_code, r.report_id, r.publish_date, r.rating, r.previous_rating,
       CASE WHEN r.previous_rating IS NOT NULL THEN r.previous_rating <> r.rating END AS rating_changed,
       r.target_price, r.upside_pct, h.holder_count
FROM h JOIN r USING (security_code)
"""


# ---------------------------------------------------------------------------
# Customer timeline

#: Kind of each timeline entry, by the table it comes from.
TIMELINE_KINDS = ("contact", "life_event", "transaction")


def customer_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Trades, planned life events and the last contact of every customer as one dated timeline.

    Each entry keeps its date, kind, type, a short detail (security, event
    detail or manager), the amount and the id of its source row; ``seq``
    numbers a customer's entries by date (undated life events last), then
    kind and source id.  Re-sent trade copies count once.  Trades are the
    bulk and are skewed towards some customers, so the numbering is the
    range-partitioned one: a customer with a third of all trades is still
    spread over tasks.
    """
    trades = (table(spark, base, "fact_transaction").dropDuplicates(["transaction_id"])
              .select("customer_id", F.col("transaction_date").alias("event_date"),
                      F.lit("transaction").alias("kind"), F.col("transaction_type").alias("event_type"),
                      F.col("security_name").alias("detail"), F.lit(None).cast("string").alias("status"),
                      F.col("net_amount").alias("amount"), F.col("transaction_id").alias("source_id")))
    events = table(spark, base, "dim_life_event").select(
        "customer_id", F.col("expected_date").alias("event_date"), F.lit("life_event").alias("kind"),
        "event_type", F.col("event_detail").alias("detail"), trim_blanks("status").alias("status"),
        F.col("estimated_amount").alias("amount"), F.col("event_id").alias("source_id"))
    contacts = customers(spark, base).filter(F.col("last_contact_date").isNotNull()).select(
        "customer_id", F.col("last_contact_date").alias("event_date"), F.lit("contact").alias("kind"),
        F.lit("last_contact").alias("event_type"), F.col("rm_name").alias("detail"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("decimal(18,0)").alias("amount"),
        F.col("customer_id").alias("source_id"))
    entries = trades.unionByName(events).unionByName(contacts)
    numbered = row_number_within(entries, ["customer_id"],
                                 [F.col("event_date").asc_nulls_last(), F.col("kind"), F.col("source_id")], "seq")
    return numbered.select("customer_id", "seq", "event_date", "kind", "event_type", "detail", "status",
                           "amount", "source_id")


CUSTOMER_TIMELINE_SQL = f"""
WITH e AS (
  SELECT customer_id, transaction_date AS event_date, 'transaction' AS kind, transaction_type AS event_type,
         security_name AS detail, CAST(NULL AS VARCHAR) AS status, net_amount AS amount, transaction_id AS source_id
  FROM (SELECT DISTINCT * FROM fact_transaction)
  UNION ALL
  SELECT customer_id, expected_date, 'life_event', event_type, event_detail,
         regexp_replace(status, '^[\\s　]+|[\\s　]+$', '', 'g'), estimated_amount, event_id
  FROM dim_life_event
  UNION ALL
  SELECT customer_id, last_contact_date, 'contact', 'last_contact', rm_name, NULL, NULL, customer_id
  FROM ({LATEST_CUSTOMER_SQL}) WHERE last_contact_date IS NOT NULL)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY event_date ASC NULLS LAST, kind, source_id)
            AS INTEGER) AS seq,
       event_date, kind, event_type, detail, status, amount, source_id
FROM e
"""
