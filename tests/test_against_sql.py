"""Each query compared with its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from shopflow.plans import analysis_jobs as A
from shopflow.plans import analysis_sql as AS
from shopflow.plans import warehouse_jobs as W
from shopflow.plans import warehouse_sql as WS
from tests.conftest import assert_same_rows, data_root, duck_over

CASES = {
    "mart": (A.mart, AS.MART_SQL),
    "sales_monthly": (A.sales_monthly, AS.SALES_MONTHLY_SQL),
    "sales_weekly": (A.sales_weekly, AS.SALES_WEEKLY_SQL),
    "sales_by_weekday": (A.sales_by_weekday, AS.SALES_BY_WEEKDAY_SQL),
    "product_sales": (A.product_sales, AS.PRODUCT_SALES_SQL),
    "distinct_counts": (A.distinct_counts, AS.DISTINCT_COUNTS_SQL),
    "gender_distribution": (A.gender_distribution, AS.GENDER_DISTRIBUTION_SQL),
    "order_total_by_gender": (A.order_total_by_gender, AS.ORDER_TOTAL_BY_GENDER_SQL),
    "order_sizes": (A.order_sizes, AS.ORDER_SIZES_SQL),
    "order_size_by_gender": (A.order_size_by_gender, AS.ORDER_SIZE_BY_GENDER_SQL),
    "order_size_by_weekday": (A.order_size_by_weekday, AS.ORDER_SIZE_BY_WEEKDAY_SQL),
    "nonzero_rows": (A.nonzero_mart_rows, AS.NONZERO_ROWS_SQL),
    "describe_numeric": (A.describe_numeric, AS.DESCRIBE_NUMERIC_SQL),
    "top_email_domains": (A.top_email_domains, AS.TOP_EMAIL_DOMAINS_SQL),
    "rfm_base": (A.rfm_base, AS.RFM_BASE_SQL),
    "quantile_bins": (A.quantile_bins, AS.QUANTILE_BINS_SQL),
    "customer_rfm": (A.customer_rfm, AS.CUSTOMER_RFM_SQL),
    "segment_counts": (A.segment_counts, AS.SEGMENT_COUNTS_SQL),
    "top_customers": (A.top_customers, AS.TOP_CUSTOMERS_SQL),
    "top_products": (A.top_products, AS.TOP_PRODUCTS_SQL),
    "segment_monthly_sales": (A.segment_monthly_sales, AS.SEGMENT_MONTHLY_SALES_SQL),
    "daily_sales": (A.daily_sales, AS.DAILY_SALES_SQL),
    "daily_sales_rolling": (A.daily_sales_rolling, AS.DAILY_SALES_ROLLING_SQL),
    "weekly_sales_rolling": (A.weekly_sales_rolling, AS.WEEKLY_SALES_ROLLING_SQL),
    "order_size_rolling": (A.order_size_rolling, AS.ORDER_SIZE_ROLLING_SQL),
    "product_daily_rolling": (A.product_daily_rolling, AS.PRODUCT_DAILY_ROLLING_SQL),
    "histogram": (A.histogram, AS.HISTOGRAM_SQL),
    "box_stats": (A.box_stats, AS.BOX_STATS_SQL),
    "density": (A.density, AS.DENSITY_SQL),
    "corr_matrix": (A.corr_matrix, AS.CORR_MATRIX_SQL),
    "ols_predict": (A.ols_predict, AS.OLS_PREDICT_SQL),
    "mart_feature_export": (A.mart_feature_export, AS.MART_FEATURE_EXPORT_SQL),
    "summary_publish": (A.summary_publish, AS.SUMMARY_PUBLISH_SQL),
}
CASES.update({name: (getattr(W, fn), getattr(WS, const)) for name, fn, const in WS.CASES})


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(name, spark, sf001, duck):
    job, sql = CASES[name]
    df = job(spark, sf001)
    rows = df.collect()
    expected = duck.execute(sql).fetchall()
    assert_same_rows(rows, expected, df.columns, rel=1e-7, abs_=1e-6)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_over(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    """The same comparison over tables with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    assert_same_rows(df.collect(), duck_odd.execute(sql).fetchall(), df.columns, rel=1e-7, abs_=1e-6)
