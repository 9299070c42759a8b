"""The merging loads, the first load, reconciliation and restatement stated in plain SQL (DuckDB dialect)."""

import re

from shopflow.plans.store import MART_WITH_SQL
from shopflow.plans.warehouse_sql import CUSTOMER_CSV_INGEST_SQL, WAREHOUSE_LOAD_SQL
from shopflow.schemas import MART_COLUMNS

_VALUES = MART_COLUMNS[2:]

MART_LOAD_MERGE_SQL = f"""
SELECT item_id, order_id, {", ".join(f"CASE WHEN u.order_number IS NULL THEN t.{c} ELSE u.{c} END AS {c}" for c in _VALUES)},
  CASE WHEN t.order_number IS NULL THEN 'insert' WHEN u.order_number IS NULL THEN 'unchanged'
       WHEN {" OR ".join(f"t.{c} IS DISTINCT FROM u.{c}" for c in _VALUES)} THEN 'update' ELSE 'unchanged' END AS action
FROM mart_snapshot t FULL OUTER JOIN ({WAREHOUSE_LOAD_SQL}) u USING (item_id, order_id)"""


def _day_sql(day: int) -> str:
    """The mart rows of one day of November 2023."""
    moved = re.sub("2023-11-(24|25) 00", lambda m: f"2023-11-{day + int(m[1]) - 24} 00", WAREHOUSE_LOAD_SQL)
    return f"SELECT *, DATE '2023-11-{day}' AS loaded_day FROM ({moved})"


WAREHOUSE_CATCH_UP_SQL = f"""
SELECT * FROM (SELECT *, CAST(NULL AS DATE) AS loaded_day FROM mart_snapshot
  UNION ALL {" UNION ALL ".join(_day_sql(day) for day in range(20, 27))})
QUALIFY row_number() OVER (PARTITION BY item_id, order_id ORDER BY loaded_day DESC NULLS LAST) = 1"""

_ALL_CUSTOMERS = f"""all_customers AS (SELECT * FROM shop_customer UNION ALL
  SELECT id, first_name, last_name, gender, email, billing_address, shipping_address FROM ({CUSTOMER_CSV_INGEST_SQL})),"""

WAREHOUSE_INITIAL_LOAD_SQL = (MART_WITH_SQL.replace("FROM shop_customer\n", "FROM all_customers\n").replace("WITH\n", f"WITH {_ALL_CUSTOMERS}\n", 1)
                              + "SELECT * REPLACE (order_created_at - INTERVAL 4 HOUR AS order_created_at) FROM mart")

MART_RECONCILIATION_SQL = MART_WITH_SQL + """
SELECT s.item_id, i.order_id, CASE
    WHEN i.item_id IS NULL THEN 'invalid_item'
    WHEN NOT EXISTS (SELECT 1 FROM salesorder o WHERE o.id = i.order_id) THEN 'unknown_order'
    WHEN NOT EXISTS (SELECT 1 FROM order_valid o WHERE o.id = i.order_id) THEN 'invalid_order'
    WHEN o.id IS NULL THEN 'order_replaced'
    WHEN NOT EXISTS (SELECT 1 FROM shop_customer c WHERE c.id = o.customer_id) THEN 'unknown_customer'
    WHEN NOT EXISTS (SELECT 1 FROM ods_customer c WHERE c.id = o.customer_id) THEN 'invalid_customer'
    WHEN NOT EXISTS (SELECT 1 FROM product_valid p WHERE p.product_id = i.product_id) THEN 'invalid_product'
    WHEN NOT EXISTS (SELECT 1 FROM ods_product p WHERE p.product_id = i.product_id) THEN 'product_replaced'
    ELSE 'in_mart' END AS outcome, i.line_total AS amount
FROM (SELECT DISTINCT item_id FROM salesorderitem WHERE item_id IS NOT NULL) s
LEFT JOIN ods_item i ON i.item_id = s.item_id LEFT JOIN ods_order o ON o.id = i.order_id"""


def _months_sql(mart: str, more: str = "") -> str:
    return f"""SELECT strftime(order_created_at, '%Y-%m') AS month, CAST(SUM(CAST(item_unit_total AS DECIMAL(18, 2))) AS DOUBLE) AS sales,
  COUNT(DISTINCT order_id) AS orders, CAST(SUM(item_qty_order) AS BIGINT) AS qty{more} FROM {mart} GROUP BY 1"""


SUMMARY_RESTATEMENT_SQL = f"""
SELECT month, COALESCE(o.sales, 0) AS old_sales, COALESCE(o.orders, 0) AS old_orders, COALESCE(o.qty, 0) AS old_qty,
  COALESCE(n.sales, 0) AS total_sales, COALESCE(n.orders, 0) AS total_orders, COALESCE(n.qty, 0) AS total_qty,
  COALESCE(n.restated_rows, 0) AS restated_rows
FROM ({_months_sql("mart_snapshot")}) o FULL OUTER JOIN
  ({_months_sql(f"({MART_LOAD_MERGE_SQL})", ", COUNT(*) FILTER (action <> 'unchanged') AS restated_rows")}) n USING (month)"""
