"""Declared schemas of the raw tables and a typed reader.

Each table is declared once: column types, which columns are required, the
declared maximum length of string columns, defaults and foreign keys.  The
loader, the constraint audit and every job read through :func:`read_table`, so
a job sees the declared types whatever the files store, and Catalyst still
prunes columns and pushes filters into the Parquet scan (the cast is a
projection above the scan).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one table: first column is the key."""

    name: str
    ddl: str
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def columns(self) -> list[str]:
        # Names only, read without a session: each "name type" pair starts the
        # DDL or follows a top-level comma.
        return re.findall(r"(?:^|,)\s*(\w+) ", self.ddl)


TABLES: dict[str, TableSpec] = {}


def _declare(spec: TableSpec) -> TableSpec:
    TABLES[spec.name] = spec
    return spec


DIM_CUSTOMER = _declare(TableSpec(
    "dim_customer",
    "customer_id string, customer_name string, customer_name_kana string, age int, gender string, "
    "birth_date date, occupation string, company_name string, position string, prefecture string, "
    "city string, annual_income_band string, total_assets decimal(18,0), liquid_assets decimal(18,0), "
    "risk_tolerance string, investment_purpose string, investment_experience_years int, segment string, "
    "rm_id string, rm_name string, account_open_date date, last_contact_date date, has_nisa boolean, "
    "has_ideco boolean, has_trust_account boolean, notes string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    required=("customer_name",),
    lengths={"customer_id": 20, "customer_name": 100, "customer_name_kana": 100, "gender": 10,
             "occupation": 100, "company_name": 200, "position": 100, "prefecture": 50, "city": 100,
             "annual_income_band": 50, "risk_tolerance": 30, "investment_purpose": 50, "segment": 50,
             "rm_id": 20, "rm_name": 100},
    defaults={"has_nisa": False, "has_ideco": False, "has_trust_account": False},
))

DIM_FAMILY = _declare(TableSpec(
    "dim_family",
    "family_id string, customer_id string, relationship string, family_name string, family_age int, "
    "family_occupation string, is_heir boolean, heir_priority int, notes string, created_at timestamp_ntz",
    required=("customer_id", "relationship"),
    lengths={"family_id": 20, "customer_id": 20, "relationship": 30, "family_name": 100,
             "family_occupation": 100},
    defaults={"is_heir": False},
    parents={"customer_id": "dim_customer"},
))

DIM_LIFE_EVENT = _declare(TableSpec(
    "dim_life_event",
    "event_id string, customer_id string, event_type string, event_detail string, expected_date date, "
    "estimated_amount decimal(18,0), urgency string, status string, related_family_id string, "
    "created_date date, updated_date date, notes string",
    required=("customer_id", "event_type"),
    lengths={"event_id": 20, "customer_id": 20, "event_type": 50, "urgency": 20, "status": 30,
             "related_family_id": 20},
    parents={"customer_id": "dim_customer"},
))

FACT_PORTFOLIO = _declare(TableSpec(
    "fact_portfolio",
    "portfolio_id string, customer_id string, asset_class string, security_code string, "
    "security_name string, quantity decimal(18,4), acquisition_price decimal(18,4), acquisition_date date, "
    "current_price decimal(18,4), market_value decimal(18,0), unrealized_gain decimal(18,0), "
    "unrealized_gain_pct decimal(10,2), account_type string, currency string, as_of_date date",
    required=("customer_id", "asset_class", "security_name"),
    lengths={"portfolio_id": 20, "customer_id": 20, "asset_class": 50, "security_code": 20,
             "security_name": 200, "account_type": 30, "currency": 10},
    defaults={"currency": "JPY"},
    parents={"customer_id": "dim_customer"},
))

FACT_TRANSACTION = _declare(TableSpec(
    "fact_transaction",
    "transaction_id string, customer_id string, transaction_date date, settlement_date date, "
    "transaction_type string, asset_class string, security_code string, security_name string, "
    "quantity decimal(18,4), price decimal(18,4), amount decimal(18,0), fee decimal(18,0), "
    "tax decimal(18,0), net_amount decimal(18,0), account_type string, order_channel string, "
    "rm_id string, notes string",
    required=("customer_id", "transaction_date", "transaction_type"),
    lengths={"transaction_id": 20, "customer_id": 20, "transaction_type": 20, "asset_class": 50,
             "security_code": 20, "security_name": 200, "account_type": 30, "order_channel": 30,
             "rm_id": 20},
    parents={"customer_id": "dim_customer"},
))

DIM_TRUST_PRODUCT = _declare(TableSpec(
    "dim_trust_product",
    "product_id string, product_name string, product_name_en string, product_category string, "
    "product_subcategory string, description string, min_amount decimal(18,0), max_amount decimal(18,0), "
    "interest_rate_min decimal(5,2), interest_rate_max decimal(5,2), term_min_months int, "
    "term_max_months int, eligible_segment string, eligible_assets_min decimal(18,0), tax_benefit string, "
    "risks string, is_active boolean, launch_date date, provider string",
    required=("product_name", "product_category"),
    lengths={"product_id": 20, "product_name": 200, "product_name_en": 200, "product_category": 50,
             "product_subcategory": 50, "eligible_segment": 100, "provider": 100},
    defaults={"is_active": True},
))

DIM_PRODUCT_RECOMMENDATION = _declare(TableSpec(
    "dim_product_recommendation",
    "recommendation_id string, product_id string, target_life_event string, target_age_min int, "
    "target_age_max int, target_assets_min decimal(18,0), target_assets_max decimal(18,0), "
    "target_risk_tolerance string, target_segment string, recommendation_reason string, "
    "benefit_description string, comparison_with_alternative string, priority int, is_active boolean",
    required=("product_id",),
    lengths={"recommendation_id": 20, "product_id": 20, "target_life_event": 50,
             "target_risk_tolerance": 30, "target_segment": 50},
    defaults={"priority": 5, "is_active": True},
    parents={"product_id": "dim_trust_product"},
))

NEWS_ARTICLES = _declare(TableSpec(
    "news_articles",
    "news_id string, publish_date date, publish_datetime timestamp_ntz, source string, category string, "
    "title string, content string, summary string, related_securities string, sentiment string, "
    "importance string, tags string",
    required=("publish_date", "title", "content"),
    lengths={"news_id": 20, "source": 100, "category": 50, "title": 500, "related_securities": 500,
             "sentiment": 20, "importance": 10, "tags": 500},
))

LOAN_PRODUCT_DOCS = _declare(TableSpec(
    "loan_product_docs",
    "doc_id string, product_id string, doc_type string, section string, title string, content string, "
    "page_number int, chunk_index int, created_at timestamp_ntz",
    required=("content",),
    lengths={"doc_id": 20, "product_id": 20, "doc_type": 50, "section": 100, "title": 200},
))

ANALYST_REPORTS = _declare(TableSpec(
    "analyst_reports",
    "report_id string, publish_date date, security_code string, security_name string, analyst_name string, "
    "analyst_team string, rating string, previous_rating string, target_price decimal(18,0), "
    "previous_target_price decimal(18,0), current_price decimal(18,0), upside_pct decimal(10,2), "
    "report_title string, executive_summary string, investment_thesis string, key_risks string, "
    "earnings_forecast string, content string",
    required=("publish_date",),
    lengths={"report_id": 20, "security_code": 20, "security_name": 200, "analyst_name": 100,
             "analyst_team": 100, "rating": 20, "previous_rating": 20, "report_title": 500},
))

FUND_FILES = _declare(TableSpec(
    "fund_files",
    "relative_path string, size bigint, last_modified timestamp, content binary",
    required=("size", "last_modified", "content"),
))

FUND_REPORT_SERIES = _declare(TableSpec(
    "fund_report_series",
    "relative_path string, size bigint, last_modified timestamp, content binary",
    required=("size", "last_modified", "content"),
))

AGENT_USAGE = _declare(TableSpec(
    "agent_usage",
    "request_id string, start_time timestamp, end_time timestamp, ingested_at timestamp, surface string, "
    "application_name string, user_name string, agent_name string, model_name string, region string, "
    "tokens bigint, token_credits decimal(18,9), question string, metadata string",
    required=("start_time", "ingested_at", "surface", "user_name", "agent_name", "tokens",
              "token_credits"),
))

#: The ten tables of the customer book and research texts that carry declared
#: constraints (the usage log and landed files carry none).
CONSTRAINED_TABLES = (
    "dim_customer", "dim_family", "dim_life_event", "fact_portfolio", "fact_transaction",
    "dim_trust_product", "dim_product_recommendation", "news_articles", "loan_product_docs",
    "analyst_reports",
)

#: Every raw input table of the assistant.
INPUT_TABLES = CONSTRAINED_TABLES + ("fund_files", "agent_usage")


def table_path(base: str, name: str) -> str:
    """Location of a table in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project a frame onto the declared columns and types of ``spec``."""
    present = set(df.columns)
    cols: list[Column] = []
    for fld in spec.schema.fields:
        if fld.name in present:
            cols.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
        else:
            default = spec.defaults.get(fld.name)
            cols.append(F.lit(default).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table under its declared types."""
    spec = TABLES[name]
    return typed(spark.read.parquet(table_path(base, name)), spec)


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table exactly as stored."""
    return spark.read.parquet(table_path(base, name))
