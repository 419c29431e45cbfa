"""Pieces shared by the named jobs and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaisan.operators.customers import latest_customers
from zaisan.operators.tax import TAX_BRACKETS, BASE_DEDUCTION, DEDUCTION_PER_HEIR
from zaisan.functions.columns import sql_ratio_half_up
from zaisan.sources.tables import read_table


def customers(spark: SparkSession, base: str) -> DataFrame:
    """Current customer rows of the folder ``base``."""
    return latest_customers(read_table(spark, base, "dim_customer"))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---------------------------------------------------------------------------
# Reference SQL fragments (DuckDB), with the raw tables registered as views.

LATEST_CUSTOMER_SQL = """
SELECT * FROM dim_customer
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
"""


def tax_case_sql(col: str) -> str:
    *bounded, (_, top_rate, top_deduction) = TAX_BRACKETS
    parts = [f"WHEN {col} <= {upper} THEN {col} * {rate} - {deduction}"
             for upper, rate, deduction in bounded]
    return ("CAST(CASE " + " ".join(parts) +
            f" ELSE {col} * {top_rate} - {top_deduction} END AS DECIMAL(20,2))")


#: Tax estimate per current customer with positive assets, keeping the
#: customer's other columns.
TAX_SQL = f"""
SELECT *, {tax_case_sql('taxable_estate')} AS estimated_tax,
       {sql_ratio_half_up('taxable_estate * 30', 'total_assets', 2, 10)} AS flat_rate_pct
FROM (
  SELECT *, CAST(greatest(total_assets - basic_deduction, 0) AS DECIMAL(18,0)) AS taxable_estate
  FROM (
    SELECT c.*, CAST(hc AS BIGINT) AS heir_count,
           CAST({BASE_DEDUCTION} + {DEDUCTION_PER_HEIR} * hc AS DECIMAL(18,0)) AS basic_deduction
    FROM (
      SELECT c.*, CASE WHEN coalesce(h.heirs, 0) = 0 THEN 1 ELSE h.heirs END AS hc
      FROM ({LATEST_CUSTOMER_SQL}) c
      LEFT JOIN (SELECT customer_id, count(*) AS heirs FROM dim_family WHERE is_heir GROUP BY customer_id) h
        USING (customer_id)
      WHERE c.total_assets > 0
    ) c
  )
)
"""
