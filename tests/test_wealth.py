"""Wealth jobs against their reference SQL, on the regular and the dirty table sets."""

from __future__ import annotations

import pytest

from zaisan.plans import wealth
from conftest import assert_same_rows, data_set

CASES = [
    (wealth.current_customers_job, wealth.CURRENT_CUSTOMERS_SQL),
    (wealth.inheritance_tax, wealth.INHERITANCE_TAX_SQL),
    (wealth.tax_exposure, wealth.TAX_EXPOSURE_SQL),
    (wealth.tax_by_age_band, wealth.TAX_BY_AGE_BAND_SQL),
    (wealth.top_customers, wealth.TOP_CUSTOMERS_SQL),
    (wealth.aum_by_segment, wealth.AUM_BY_SEGMENT_SQL),
    (wealth.aum_by_manager, wealth.AUM_BY_MANAGER_SQL),
    (wealth.stale_contacts, wealth.STALE_CONTACTS_SQL),
    (wealth.anonymous_breakdown, wealth.ANONYMOUS_BREAKDOWN_SQL),
    (wealth.book_kpis, wealth.BOOK_KPIS_SQL),
    (wealth.holdings_statement, wealth.HOLDINGS_STATEMENT_SQL),
    (wealth.portfolio_summary, wealth.PORTFOLIO_SUMMARY_SQL),
    (wealth.risk_return, wealth.RISK_RETURN_SQL),
    (wealth.gain_ranking, wealth.GAIN_RANKING_SQL),
    (wealth.large_holders, wealth.LARGE_HOLDERS_SQL),
    (wealth.urgent_life_events, wealth.URGENT_LIFE_EVENTS_SQL),
    (wealth.customer_360, wealth.CUSTOMER_360_SQL),
    (wealth.match_products, wealth.MATCH_PRODUCTS_SQL),
    (wealth.recommend_products, wealth.RECOMMEND_PRODUCTS_SQL),
    (wealth.product_terms, wealth.PRODUCT_TERMS_SQL),
    (wealth.sell_or_borrow, wealth.SELL_OR_BORROW_SQL),
    (wealth.loan_prospects, wealth.LOAN_PROSPECTS_SQL),
    (wealth.latest_ratings, wealth.LATEST_RATINGS_SQL),
    (wealth.customer_timeline, wealth.CUSTOMER_TIMELINE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, dataset):
    base = data_set(dataset)
    assert_same_rows(job(spark, base), sql, base)
