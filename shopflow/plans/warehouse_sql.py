"""The warehouse queries stated in plain SQL (DuckDB dialect) over the source tables.

Statements reuse the mart's WITH clause, whose views (``cust_valid``,
``ods_order``, ``ods_item`` ...) are the validation and deduplication steps.
``CASES`` lists (query, job function, constant) for the tests.
"""

from shopflow.plans.store import MART_WITH_SQL

_M = MART_WITH_SQL
_JUNK = r"'[\x00-\x1F\x7F-\x9F\xA0\xC2]'"
START = "TIMESTAMP '2023-11-24 00:00:00'"
END = "TIMESTAMP '2023-11-25 00:00:00'"


def _clean(col: str) -> str:
    return f"trim(regexp_replace({col}, {_JUNK}, '', 'g'))"


def _in(alias: str, start: str = START, end: str = END) -> str:
    return f"({alias}.modified_at >= {start} AND {alias}.modified_at < {end})"


_CUSTOMER_COLS = ["first_name", "last_name", "gender", "email", "billing_address", "shipping_address"]
_ITEM_COLS = ["item_id", "order_id", "product_id", "product_sku", "product_name", "qty_ordered", "price",
              "line_total", "created_at", "modified_at"]
_ORDER_COLS = ["id", "customer_id", "order_number", "created_at", "modified_at", "order_total", "total_qty_ordered"]

CLEAN_TEXT_SQL = "SELECT id, " + ", ".join(f"{_clean(c)} AS {c}" for c in _CUSTOMER_COLS) + " FROM shop_customer"
VALID_CUSTOMERS_SQL = _M + "SELECT * FROM cust_valid"
VALID_ORDERS_SQL = _M + "SELECT * FROM order_valid"
VALID_ITEMS_SQL = _M + "SELECT * FROM item_valid"
VALID_PRODUCTS_SQL = _M + "SELECT * FROM product_valid"
DROP_INCOMPLETE_SQL = ("SELECT * FROM salesorderitem "
                       "WHERE qty_ordered IS NOT NULL AND price IS NOT NULL AND line_total IS NOT NULL")
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM salesorderitem"
ODS_CUSTOMER_SQL = _M + "SELECT * FROM ods_customer"
ODS_ORDER_SQL = _M + "SELECT * FROM ods_order"
ODS_PRODUCT_SQL = _M + "SELECT * FROM ods_product"
ODS_ITEM_SQL = _M + "SELECT * FROM ods_item"

LATEST_PER_COLUMN_SQL = """
SELECT item_id, order_id, product_id, qty_ordered, price, line_total, created_at, max_mod AS modified_at
FROM (SELECT *, MAX(modified_at) OVER (PARTITION BY item_id) AS max_mod,
        row_number() OVER (PARTITION BY item_id ORDER BY modified_at DESC NULLS FIRST, qty_ordered DESC NULLS LAST,
          line_total DESC NULLS LAST, price DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
          created_at DESC NULLS LAST) AS rn
      FROM salesorderitem WHERE item_id IS NOT NULL)
WHERE rn = 1"""

MIN_PER_COLUMN_SQL = _M + "SELECT id, " + ", ".join(f"MIN({c}) AS {c}" for c in _CUSTOMER_COLS) + \
    " FROM cust_valid GROUP BY id"

_PRUNED = """,
pruned_orders AS (SELECT * FROM ods_order WHERE customer_id IN (SELECT id FROM ods_customer)),
pruned_items AS (SELECT * FROM ods_item WHERE order_id IN (SELECT id FROM pruned_orders)
                   AND product_id IN (SELECT product_id FROM ods_product))
"""
PRUNE_ORPHAN_ORDERS_SQL = _M + _PRUNED + "SELECT * FROM pruned_orders"
PRUNE_ORPHAN_ITEMS_SQL = _M + _PRUNED + "SELECT * FROM pruned_items"

RESOLVE_PRODUCT_KEYS_SQL = _M + f""",
items AS (SELECT item_id, substr({_clean('product_sku')}, 1, 50) AS sku FROM salesorderitem
          WHERE item_id IS NOT NULL AND substr({_clean('product_sku')}, 1, 50) <> ''),
new_skus AS (SELECT DISTINCT sku FROM items WHERE sku NOT IN (SELECT product_sku FROM ods_product)),
numbered AS (SELECT sku, (SELECT COALESCE(MAX(product_id), 0) FROM ods_product) + row_number() OVER (ORDER BY sku)
               AS pid FROM new_skus),
mapping AS (SELECT product_sku AS sku, product_id AS pid FROM ods_product UNION ALL SELECT sku, pid FROM numbered)
SELECT i.item_id, i.sku AS product_sku, CAST(m.pid AS BIGINT) AS resolved_product_id
FROM items i JOIN mapping m USING (sku)"""

TIMESTAMP_MISMATCH_SQL = """
SELECT i.item_id, i.order_id, i.created_at AS item_created_at, s.created_at AS order_created_at,
  i.modified_at AS item_modified_at, s.modified_at AS order_modified_at
FROM salesorderitem i JOIN salesorder s ON s.id = i.order_id
WHERE COALESCE(i.created_at <> s.created_at OR i.modified_at <> s.modified_at, FALSE)"""

LINE_TOTAL_MISMATCH_SQL = "SELECT * FROM salesorderitem WHERE qty_ordered * price <> line_total"

WINDOW_FILTER_SQL = f"SELECT * FROM salesorderitem i WHERE {_in('i')}"


def changed_items_sql(start: str = START, end: str = END, table: str = "salesorderitem") -> str:
    return (f"SELECT DISTINCT i.* FROM {table} i WHERE EXISTS (SELECT 1 FROM salesorder s "
            f"WHERE s.id = i.order_id AND ({_in('i', start, end)} OR {_in('s', start, end)}))")


def changed_orders_sql(start: str = START, end: str = END) -> str:
    return (f"SELECT DISTINCT s.* FROM salesorder s WHERE EXISTS (SELECT 1 FROM salesorderitem i "
            f"WHERE i.order_id = s.id AND ({_in('s', start, end)} OR {_in('i', start, end)}))")


def changed_customers_sql(start: str = START, end: str = END) -> str:
    return (f"SELECT DISTINCT c.* FROM shop_customer c WHERE EXISTS (SELECT 1 FROM salesorder s "
            f"JOIN salesorderitem i ON i.order_id = s.id "
            f"WHERE s.customer_id = c.id AND ({_in('s', start, end)} OR {_in('i', start, end)}))")


CHANGED_ITEMS_SQL = changed_items_sql()
CHANGED_ORDERS_SQL = changed_orders_sql()
CHANGED_CUSTOMERS_SQL = changed_customers_sql()

EXTRACT_BOUNDS_SQL = f"""
SELECT 'salesorderitem' AS table_name, COUNT(*) AS row_count, MIN(item_id) AS min_key, MAX(item_id) AS max_key,
  MIN(modified_at) AS min_modified, MAX(modified_at) AS max_modified FROM ({CHANGED_ITEMS_SQL})
UNION ALL
SELECT 'salesorder', COUNT(*), MIN(id), MAX(id), MIN(modified_at), MAX(modified_at) FROM ({CHANGED_ORDERS_SQL})
UNION ALL
SELECT 'customer', COUNT(*), MIN(id), MAX(id), CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP)
FROM ({CHANGED_CUSTOMERS_SQL})"""

CREATED_BEFORE_SQL = "SELECT * FROM salesorder WHERE CAST(created_at AS DATE) <= DATE '2023-11-30'"

TOUCHED_ORDER_IDS_SQL = f"""
SELECT id AS order_id FROM salesorder s WHERE {_in('s')} AND id IS NOT NULL
UNION
SELECT order_id FROM salesorderitem i WHERE {_in('i')} AND order_id IS NOT NULL"""

KEY_RANGE_CHUNKS_SQL = """
WITH b AS (SELECT MIN(item_id) AS lo, MAX(item_id) + 1 AS hi FROM salesorderitem),
w AS (SELECT lo, hi, CASE WHEN hi - lo <= 1000 THEN hi - lo ELSE (hi - lo - 1) // 4 + 1 END AS w FROM b),
chunks AS (SELECT CAST(k.range AS INTEGER) AS chunk_id, lo + k.range * w AS start_key,
             LEAST(lo + (k.range + 1) * w, hi) AS end_key FROM w, range(0, (hi - lo - 1) // w + 1) k)
SELECT chunk_id, start_key, end_key,
  (SELECT COUNT(*) FROM salesorderitem WHERE item_id >= start_key AND item_id < end_key) AS row_count
FROM chunks"""

TIME_SLICE_CHUNKS_SQL = f"""
WITH slices AS (SELECT CAST(k.range AS INTEGER) AS slice_id, {START} + k.range * INTERVAL 360 MINUTE AS slice_start,
                  LEAST({START} + (k.range + 1) * INTERVAL 360 MINUTE, {END}) AS slice_end FROM range(4) k)
SELECT slice_id, slice_start, slice_end,
  (SELECT COUNT(*) FROM salesorderitem WHERE modified_at >= slice_start AND modified_at < slice_end) AS row_count
FROM slices"""

_ITEM_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _ITEM_COLS)
OFFSET_PAGES_SQL = f"""
SELECT CAST(r // 10000 AS BIGINT) AS page_no, CAST(r % 10000 AS BIGINT) AS page_pos, {', '.join(_ITEM_COLS)}
FROM (SELECT *, row_number() OVER (ORDER BY {_ITEM_ORDER}) - 1 AS r FROM ({CHANGED_ITEMS_SQL}))"""

_SLICES = "\nUNION ALL\n".join(
    changed_items_sql(f"TIMESTAMP '2023-11-24 {h:02d}:00:00'",
                      END if h == 18 else f"TIMESTAMP '2023-11-24 {h + 6:02d}:00:00'")
    for h in (0, 6, 12, 18))
TABLE_DIFF_SQL = f"""
WITH a AS ({CHANGED_ITEMS_SQL}), b AS ({_SLICES})
SELECT 'a_only' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'b_only' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)"""

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ["shop_customer", "customer_csv_lines", "salesorder", "salesorderitem", "order_snapshot", "load_audit"])

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in [("shop_customer", ["id"] + _CUSTOMER_COLS), ("salesorder", _ORDER_COLS),
                    ("salesorderitem", _ITEM_COLS)] for c in cols)

NEGATIVE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} < 0) AS negative_count FROM {t}"
    for t, c in [("salesorder", "order_total"), ("salesorder", "total_qty_ordered"), ("salesorderitem", "qty_ordered"),
                 ("salesorderitem", "price"), ("salesorderitem", "line_total")])

ORPHAN_COUNTS_SQL = """
SELECT 'salesorder.customer_id' AS check_name, COUNT(*) AS orphan_count FROM salesorder s
WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customer c WHERE c.id = s.customer_id)
UNION ALL
SELECT 'salesorderitem.order_id', COUNT(*) FROM salesorderitem i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM salesorder s WHERE s.id = i.order_id)"""

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS key_name, CAST({expr} AS VARCHAR) AS key_value, COUNT(*) AS occurrences FROM {t} "
    f"WHERE {expr} IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1"
    for name, t, expr in [("shop_customer.id", "shop_customer", "id"), ("salesorder.id", "salesorder", "id"),
                          ("salesorder.order_number", "salesorder", _clean("order_number")),
                          ("salesorderitem.item_id", "salesorderitem", "item_id")])

CONSTRAINT_CHECK_SQL = _M + """,
o AS (SELECT *, COUNT(*) OVER (PARTITION BY id) AS id_n, COUNT(*) OVER (PARTITION BY order_number) AS no_n
      FROM order_snapshot)
SELECT rule, violations FROM (SELECT
  COUNT(*) FILTER (WHERE id IS NULL OR id_n > 1) AS pk_id,
  COUNT(*) FILTER (WHERE order_number IS NOT NULL AND no_n > 1) AS unique_order_number,
""" + ",\n".join(f"  COUNT(*) FILTER (WHERE {c} IS NULL) AS not_null_{c}" for c in _ORDER_COLS) + """,
  COUNT(*) FILTER (WHERE order_total < 0) AS check_order_total,
  COUNT(*) FILTER (WHERE total_qty_ordered < 0) AS check_total_qty,
  COUNT(*) FILTER (WHERE modified_at < created_at) AS check_modified_after_created,
  COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM ods_customer))
    AS fk_customer_id
FROM o) UNPIVOT (violations FOR rule IN (COLUMNS(*)))"""

_MART_NOT_NULL = ["item_id", "order_id", "order_number", "order_created_at", "order_total", "total_qty_ordered",
                  "customer_id", "customer_name", "customer_email", "product_id", "product_sku", "product_name",
                  "item_price", "item_qty_order", "item_unit_total"]
VALIDATE_MART_SQL = """
WITH flat AS (
  SELECT i.item_id, i.order_id, s.order_number, s.created_at AS order_created_at, s.order_total, s.total_qty_ordered,
    s.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.gender AS customer_gender,
    c.email AS customer_email, i.product_id, i.product_sku, i.product_name, i.price AS item_price,
    i.qty_ordered AS item_qty_order, i.line_total AS item_unit_total
  FROM salesorderitem i JOIN salesorder s ON s.id = i.order_id JOIN shop_customer c ON c.id = s.customer_id)
SELECT rule, violations FROM (SELECT
""" + ",\n".join(f"  COUNT(*) FILTER (WHERE {c} IS NULL) AS not_null_{c}" for c in _MART_NOT_NULL) + ",\n" + \
    ",\n".join(f"  COUNT(*) FILTER (WHERE {c} < 0) AS non_negative_{c}"
               for c in ["order_total", "total_qty_ordered", "item_price", "item_unit_total"]) + """,
  COUNT(*) FILTER (WHERE customer_gender IS NOT NULL AND customer_gender NOT IN ('Female', 'Male')) AS gender_domain,
  COUNT(*) FILTER (WHERE customer_email IS NULL OR NOT regexp_full_match(customer_email,
    '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')) AS email_pattern
FROM flat) UNPIVOT (violations FOR rule IN (COLUMNS(*)))"""

REJECTED_ROWS_SQL = _M + """
SELECT 'customer' AS table_name, id AS row_key, COUNT(*) AS rejected FROM (
  SELECT id FROM shop_customer EXCEPT ALL SELECT id FROM cust_valid) GROUP BY 1, 2
UNION ALL
SELECT 'salesorder', id, COUNT(*) FROM (SELECT id FROM salesorder EXCEPT ALL SELECT id FROM order_valid) GROUP BY 1, 2
UNION ALL
SELECT 'salesorderitem', item_id, COUNT(*) FROM (
  SELECT item_id FROM salesorderitem EXCEPT ALL SELECT item_id FROM item_valid) GROUP BY 1, 2"""

ODS_LOAD_SQL = _M + _PRUNED + """
SELECT 'customer' AS table_name, COUNT(*) AS row_count FROM ods_customer
UNION ALL SELECT 'salesorder', COUNT(*) FROM pruned_orders
UNION ALL SELECT 'product', COUNT(*) FROM ods_product
UNION ALL SELECT 'salesorderitem', COUNT(*) FROM pruned_items"""

LANDING_LOAD_SQL = f"""
SELECT 'salesorderitem' AS table_name, COUNT(*) AS row_count FROM ({CHANGED_ITEMS_SQL})
UNION ALL SELECT 'salesorder', COUNT(*) FROM ({CHANGED_ORDERS_SQL})
UNION ALL SELECT 'customer', COUNT(*) FROM ({CHANGED_CUSTOMERS_SQL})"""

MART_LOAD_SQL = _M + "SELECT * FROM mart"


def _over_landing(sql: str) -> str:
    """The mart statement with the source tables replaced by the window's landing rows."""
    body = sql.split("WITH", 1)[1]
    for src, lz in [("shop_customer", "lz_customer"), ("salesorderitem", "lz_item"), ("salesorder", "lz_order")]:
        body = body.replace(f"FROM {src}\n", f"FROM {lz}\n").replace(f"FROM {src} ", f"FROM {lz} ")
    return (f"WITH lz_item AS ({CHANGED_ITEMS_SQL}), lz_order AS ({CHANGED_ORDERS_SQL}), "
            f"lz_customer AS ({CHANGED_CUSTOMERS_SQL}),\n" + body)


WAREHOUSE_LOAD_SQL = _over_landing(_M) + "SELECT * FROM mart"

LOAD_AUDIT_UPSERT_SQL = _M + _PRUNED + """,
counts AS (
  SELECT 'ods.customer' AS table_name, COUNT(*) AS n FROM ods_customer
  UNION ALL SELECT 'ods.salesorder', COUNT(*) FROM pruned_orders
  UNION ALL SELECT 'ods.product', COUNT(*) FROM ods_product
  UNION ALL SELECT 'ods.salesorderitem', COUNT(*) FROM pruned_items),
new_rows AS (SELECT table_name, TIMESTAMP '2024-01-02 03:00:00' AS last_loaded,
               '{"row_count": ' || CAST(n AS VARCHAR) || '}' AS data_quality FROM counts)
SELECT COALESCE(n.table_name, a.table_name) AS table_name,
  CASE WHEN n.table_name IS NULL THEN a.last_loaded ELSE n.last_loaded END AS last_loaded,
  CASE WHEN n.table_name IS NULL THEN a.data_quality ELSE n.data_quality END AS data_quality
FROM load_audit a FULL OUTER JOIN new_rows n USING (table_name)"""

ORDER_UPSERT_SQL = _M + """
SELECT COALESCE(u.id, t.id) AS id,
""" + ",\n".join(f"  CASE WHEN u.id IS NOT NULL THEN u.{c} ELSE t.{c} END AS {c}" for c in _ORDER_COLS[1:]) + """,
  CASE WHEN t.id IS NULL THEN 'insert' WHEN u.id IS NULL THEN 'unchanged'
       WHEN """ + " OR ".join(f"t.{c} IS DISTINCT FROM u.{c}" for c in _ORDER_COLS[1:]) + """ THEN 'update'
       ELSE 'unchanged' END AS action
FROM order_snapshot t FULL OUTER JOIN ods_order u ON t.id = u.id"""

HASH_BUCKET_TABLE_SQL = MART_LOAD_SQL
CONSOLIDATE_TABLE_SQL = MART_LOAD_SQL
TABLE_SNAPSHOT_SQL = CHANGED_ITEMS_SQL

_FIELD = '"(?:[^"]|"")*"|[^,"][^,]*|'
CUSTOMER_CSV_INGEST_SQL = f"""
WITH recs AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS rec FROM customer_csv_lines WHERE line_no <> 1),
split AS (
  SELECT file_name, line_no, regexp_full_match(rec, '(?:{_FIELD})(?:,(?:{_FIELD}))*') AS ok,
    regexp_extract_all(rec, '(?:^|,)({_FIELD})', 1) AS f FROM recs),
unq AS (
  SELECT file_name, line_no, ok, len(f) AS nf,
    list_transform(f, lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"')
                                THEN replace(x[2:-2], '""', '"') ELSE x END) AS v FROM split)
SELECT file_name, line_no, TRY_CAST(v[1] AS BIGINT) AS id, v[2] AS first_name, v[3] AS last_name, v[4] AS gender,
  v[5] AS email, v[6] AS billing_address, v[7] AS shipping_address
FROM unq WHERE ok AND nf = 7 AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL"""

LANDING_BACKFILL_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2023-11-30', INTERVAL 1 DAY))
                AS DATE) AS d)
SELECT d AS day, 'salesorderitem' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT i.* FROM salesorderitem i
  WHERE EXISTS (SELECT 1 FROM salesorder s WHERE s.id = i.order_id
    AND (CAST(i.modified_at AS DATE) = d OR CAST(s.modified_at AS DATE) = d)))) AS row_count FROM days
UNION ALL
SELECT d, 'salesorder', (SELECT COUNT(*) FROM (SELECT DISTINCT s.* FROM salesorder s
  WHERE EXISTS (SELECT 1 FROM salesorderitem i WHERE i.order_id = s.id
    AND (CAST(s.modified_at AS DATE) = d OR CAST(i.modified_at AS DATE) = d)))) FROM days
UNION ALL
SELECT d, 'customer', (SELECT COUNT(*) FROM (SELECT DISTINCT c.* FROM shop_customer c
  WHERE EXISTS (SELECT 1 FROM salesorder s JOIN salesorderitem i ON i.order_id = s.id WHERE s.customer_id = c.id
    AND (CAST(s.modified_at AS DATE) = d OR CAST(i.modified_at AS DATE) = d)))) FROM days"""

# (query, job function in warehouse_jobs, constant here)
CASES = [
    ("clean_text", "clean_customer_text", "CLEAN_TEXT_SQL"),
    ("valid_customers", "valid_customers", "VALID_CUSTOMERS_SQL"),
    ("valid_orders", "valid_orders", "VALID_ORDERS_SQL"),
    ("valid_items", "valid_items", "VALID_ITEMS_SQL"),
    ("valid_products", "valid_products", "VALID_PRODUCTS_SQL"),
    ("drop_incomplete", "drop_incomplete_items", "DROP_INCOMPLETE_SQL"),
    ("distinct_rows", "distinct_items", "DISTINCT_ROWS_SQL"),
    ("ods_customer", "ods_customer", "ODS_CUSTOMER_SQL"),
    ("ods_order", "ods_order", "ODS_ORDER_SQL"),
    ("ods_product", "ods_product", "ODS_PRODUCT_SQL"),
    ("ods_item", "ods_item", "ODS_ITEM_SQL"),
    ("latest_per_column", "latest_per_column", "LATEST_PER_COLUMN_SQL"),
    ("min_per_column", "min_per_column", "MIN_PER_COLUMN_SQL"),
    ("prune_orphan_orders", "prune_orphan_orders", "PRUNE_ORPHAN_ORDERS_SQL"),
    ("prune_orphan_items", "prune_orphan_items", "PRUNE_ORPHAN_ITEMS_SQL"),
    ("resolve_product_keys", "resolve_product_keys", "RESOLVE_PRODUCT_KEYS_SQL"),
    ("timestamp_mismatch", "timestamp_mismatch", "TIMESTAMP_MISMATCH_SQL"),
    ("line_total_mismatch", "line_total_mismatch", "LINE_TOTAL_MISMATCH_SQL"),
    ("window_filter", "window_filter", "WINDOW_FILTER_SQL"),
    ("changed_items", "changed_items", "CHANGED_ITEMS_SQL"),
    ("changed_orders", "changed_orders", "CHANGED_ORDERS_SQL"),
    ("changed_customers", "changed_customers", "CHANGED_CUSTOMERS_SQL"),
    ("extract_bounds", "extract_bounds", "EXTRACT_BOUNDS_SQL"),
    ("created_before", "created_before", "CREATED_BEFORE_SQL"),
    ("touched_order_ids", "touched_order_ids", "TOUCHED_ORDER_IDS_SQL"),
    ("key_range_chunks", "key_range_chunks", "KEY_RANGE_CHUNKS_SQL"),
    ("time_slice_chunks", "time_slice_chunks", "TIME_SLICE_CHUNKS_SQL"),
    ("offset_pages", "offset_pages", "OFFSET_PAGES_SQL"),
    ("table_diff", "table_diff", "TABLE_DIFF_SQL"),
    ("row_counts", "row_counts", "ROW_COUNTS_SQL"),
    ("null_counts", "null_counts", "NULL_COUNTS_SQL"),
    ("negative_counts", "negative_counts", "NEGATIVE_COUNTS_SQL"),
    ("orphan_counts", "orphan_counts", "ORPHAN_COUNTS_SQL"),
    ("duplicate_keys", "duplicate_keys", "DUPLICATE_KEYS_SQL"),
    ("constraint_check", "constraint_check", "CONSTRAINT_CHECK_SQL"),
    ("validate_mart", "validate_mart_report", "VALIDATE_MART_SQL"),
    ("rejected_rows", "rejected_rows", "REJECTED_ROWS_SQL"),
    ("ods_load", "ods_load", "ODS_LOAD_SQL"),
    ("landing_load", "landing_load", "LANDING_LOAD_SQL"),
    ("mart_load", "mart_load", "MART_LOAD_SQL"),
    ("warehouse_load", "warehouse_load", "WAREHOUSE_LOAD_SQL"),
    ("load_audit_upsert", "load_audit_upsert", "LOAD_AUDIT_UPSERT_SQL"),
    ("order_upsert", "order_upsert", "ORDER_UPSERT_SQL"),
    ("hash_bucket_table", "hash_bucket_table", "HASH_BUCKET_TABLE_SQL"),
    ("consolidate_table", "consolidate_table", "CONSOLIDATE_TABLE_SQL"),
    ("table_snapshot", "table_snapshot", "TABLE_SNAPSHOT_SQL"),
    ("customer_csv_ingest", "customer_csv_ingest", "CUSTOMER_CSV_INGEST_SQL"),
    ("landing_backfill", "landing_backfill", "LANDING_BACKFILL_SQL"),
]
