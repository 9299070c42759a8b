"""The analysis queries stated in plain SQL (DuckDB dialect) over the source tables.

Each constant is a complete statement: the mart's WITH clause followed by
the query.  Tests run them with DuckDB and compare with the Spark jobs.
Forecasts, p-values, approximate scores and random samples have no SQL
statement here; their tests use known answers instead.
"""

from shopflow.plans.store import MART_WITH_SQL

_M = MART_WITH_SQL
_MONEY = "CAST(SUM(CAST(item_unit_total AS DECIMAL(18,2))) AS DOUBLE)"
_WEEK = "CAST(date_trunc('week', order_created_at) AS DATE)"

MART_SQL = _M + "SELECT * FROM mart"

SALES_MONTHLY_SQL = _M + f"""
SELECT strftime(order_created_at, '%Y-%m') AS order_month, {_MONEY} AS total_sales,
  COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(item_qty_order) AS BIGINT) AS total_qty,
  CAST(date_trunc('month', order_created_at) AS DATE) AS order_month_ts
FROM mart GROUP BY 1, 5"""

SALES_WEEKLY_SQL = _M + f"""
SELECT strftime({_WEEK}, '%Y-%m-%d') || '/' || strftime({_WEEK} + 6, '%Y-%m-%d') AS order_week,
  {_MONEY} AS total_sales, COUNT(DISTINCT order_id) AS total_orders,
  CAST(SUM(item_qty_order) AS BIGINT) AS total_qty, {_WEEK} AS order_week_start
FROM mart GROUP BY {_WEEK}"""

SALES_BY_WEEKDAY_SQL = _M + f"""
SELECT dayname(order_created_at) AS order_day_of_week, CAST(isodow(order_created_at) - 1 AS INTEGER) AS day_index,
  {_MONEY} AS total_sales, COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(item_qty_order) AS BIGINT) AS total_qty
FROM mart GROUP BY 1, 2"""

PRODUCT_SALES_SQL = _M + f"""
SELECT product_id, product_name, CAST(SUM(item_qty_order) AS BIGINT) AS total_qty_sold, {_MONEY} AS total_revenue
FROM mart GROUP BY 1, 2"""

DISTINCT_COUNTS_SQL = _M + """
SELECT COUNT(DISTINCT order_id) AS n_orders, COUNT(DISTINCT customer_id) AS n_customers,
  COUNT(DISTINCT product_id) AS n_products FROM mart"""

GENDER_DISTRIBUTION_SQL = _M + """
SELECT customer_gender AS gender, COUNT(*) AS item_rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM mart WHERE customer_gender IS NOT NULL GROUP BY 1"""

ORDER_TOTAL_BY_GENDER_SQL = _M + """
SELECT customer_gender, AVG(order_total) AS avg_order_total, COUNT(DISTINCT order_id) AS count_orders
FROM mart WHERE customer_gender IS NOT NULL GROUP BY 1"""

_ORDER_SIZES = """,
order_sizes AS (
  SELECT order_id, CAST(MIN(order_created_at) AS DATE) AS order_date, CAST(SUM(item_qty_order) AS BIGINT) AS order_size,
    MIN(customer_gender) AS customer_gender, MIN(dayname(order_created_at)) AS order_day_of_week
  FROM mart GROUP BY order_id)
"""

ORDER_SIZES_SQL = _M + _ORDER_SIZES + "SELECT * FROM order_sizes"

ORDER_SIZE_BY_GENDER_SQL = _M + _ORDER_SIZES + """
SELECT customer_gender, AVG(order_size) AS avg_order_size FROM order_sizes
WHERE customer_gender IS NOT NULL GROUP BY 1"""

_DAYS = ("(VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3), ('Friday', 4), "
         "('Saturday', 5), ('Sunday', 6)) AS d(order_day_of_week, day_index)")

ORDER_SIZE_BY_WEEKDAY_SQL = _M + _ORDER_SIZES + f"""
SELECT d.order_day_of_week, CAST(d.day_index AS INTEGER) AS day_index, a.avg_order_size
FROM {_DAYS}
LEFT JOIN (SELECT order_day_of_week, AVG(order_size) AS avg_order_size FROM order_sizes GROUP BY 1) a
  USING (order_day_of_week)"""

_MEASURES = ["order_total", "total_qty_ordered", "item_price", "item_qty_order", "item_unit_total"]
_NONZERO = " AND ".join(f"{m} IS DISTINCT FROM 0" for m in _MEASURES)

NONZERO_ROWS_SQL = _M + f"SELECT * FROM mart WHERE {_NONZERO}"

DESCRIBE_NUMERIC_SQL = _M + """,
stacked AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS subset, '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM mart{w}"
    for s, w in [("all", ""), ("nonzero", f" WHERE {_NONZERO}")] for m in _MEASURES) + """)
SELECT subset, measure, COUNT(v) AS n, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, MAX(v) AS max
FROM stacked GROUP BY 1, 2"""

TOP_EMAIL_DOMAINS_SQL = _M + """
SELECT CAST(row_number() OVER (ORDER BY item_rows DESC, email_domain) AS INTEGER) AS rank, email_domain, item_rows
FROM (SELECT lower(regexp_extract(customer_email, '[^@]*$')) AS email_domain, COUNT(*) AS item_rows
      FROM mart GROUP BY 1)
QUALIFY rank <= 10"""

_RFM_BASE = f""",
rfm_base AS (
  SELECT customer_id, customer_name, MAX(order_created_at) AS last_order_date,
    COUNT(DISTINCT order_id) AS frequency, {_MONEY} AS monetary,
    CAST(date_diff('day', CAST(MAX(order_created_at) AS DATE),
                   (SELECT CAST(MAX(order_created_at) AS DATE) FROM mart)) AS INTEGER) AS recency_days
  FROM mart GROUP BY 1, 2)
"""

RFM_BASE_SQL = _M + _RFM_BASE + "SELECT * FROM rfm_base"


def _bin(col: str) -> str:
    return (f"GREATEST(len(list_filter(list_distinct(e.{col}_edges), lambda x: x < CAST(r.{col} AS DOUBLE))) - 1, 0)")


_EDGES = """,
edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1]) AS recency_days_edges,
    quantile_cont(CAST(frequency AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1]) AS frequency_edges,
    quantile_cont(monetary, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS monetary_edges
  FROM rfm_base)
"""

_CUSTOMER_RFM = _RFM_BASE + _EDGES + f""",
scored AS (
  SELECT r.*, CAST(5 - {_bin('recency_days')} AS INTEGER) AS R_score,
    CAST({_bin('frequency')} + 1 AS INTEGER) AS F_score, CAST({_bin('monetary')} + 1 AS INTEGER) AS M_score
  FROM rfm_base r, edges e),
customer_rfm AS (
  SELECT customer_id, customer_name, last_order_date, frequency, monetary, recency_days, R_score, F_score, M_score,
    CAST(100 * R_score + 10 * F_score + M_score AS INTEGER) AS RFM_score,
    CASE WHEN 100 * R_score + 10 * F_score + M_score <= 100 THEN 'At Risk'
         WHEN 100 * R_score + 10 * F_score + M_score <= 200 THEN 'Needs Attention'
         WHEN 100 * R_score + 10 * F_score + M_score <= 400 THEN 'Potential Loyalist'
         WHEN 100 * R_score + 10 * F_score + M_score <= 500 THEN 'Loyal Customers'
         ELSE 'Champions' END AS segment,
    monetary / frequency AS avg_order_value, monetary / frequency * frequency AS cltv_score
  FROM scored)
"""

CUSTOMER_RFM_SQL = _M + _CUSTOMER_RFM + "SELECT * FROM customer_rfm"

QUANTILE_BINS_SQL = _M + _RFM_BASE + _EDGES + f"""
SELECT r.customer_id, r.monetary, CAST({_bin('monetary')} AS INTEGER) AS bin FROM rfm_base r, edges e"""

SEGMENT_COUNTS_SQL = _M + _CUSTOMER_RFM + """
SELECT s.segment, CAST(s.segment_order AS INTEGER) AS segment_order, CAST(COUNT(c.customer_id) AS BIGINT) AS customers
FROM (VALUES ('Champions', 1), ('Loyal Customers', 2), ('Potential Loyalist', 3), ('Needs Attention', 4),
             ('At Risk', 5)) AS s(segment, segment_order)
LEFT JOIN customer_rfm c USING (segment) GROUP BY 1, 2"""

TOP_CUSTOMERS_SQL = _M + _CUSTOMER_RFM + "\n" + "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{name}' AS ranking,
  CAST(row_number() OVER (ORDER BY {col} DESC, customer_id) AS INTEGER) AS rank, customer_id, customer_name,
  CAST({col} AS DOUBLE) AS value FROM customer_rfm) WHERE rank <= {n}"""
    for name, col, n in [("frequency", "frequency", 10), ("monetary", "monetary", 10), ("cltv", "cltv_score", 5)])

_PRODUCT_SALES = f""",
product_sales AS (
  SELECT product_id, product_name, CAST(SUM(item_qty_order) AS BIGINT) AS total_qty_sold, {_MONEY} AS total_revenue
  FROM mart GROUP BY 1, 2)
"""

TOP_PRODUCTS_SQL = _M + _PRODUCT_SALES + "\n" + "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{name}' AS ranking,
  CAST(row_number() OVER (ORDER BY {col} DESC, product_id, product_name) AS INTEGER) AS rank, product_id,
  product_name, total_qty_sold, total_revenue FROM product_sales) WHERE rank <= 10"""
    for name, col in [("quantity", "total_qty_sold"), ("revenue", "total_revenue")])

SEGMENT_MONTHLY_SALES_SQL = _M + _CUSTOMER_RFM + f"""
SELECT c.segment, strftime(m.order_created_at, '%Y-%m') AS order_month, {_MONEY} AS total_sales,
  COUNT(DISTINCT m.order_id) AS total_orders, COUNT(DISTINCT m.customer_id) AS customers
FROM mart m JOIN customer_rfm c USING (customer_id) GROUP BY 1, 2"""

_DAILY = f""",
daily AS (SELECT CAST(order_created_at AS DATE) AS day, {_MONEY} AS daily_sales FROM mart GROUP BY 1),
calendar AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP), CAST(MAX(day) AS TIMESTAMP), INTERVAL 1 DAY))
    AS DATE) AS day FROM daily),
daily_sales AS (SELECT c.day, COALESCE(d.daily_sales, 0.0) AS daily_sales FROM calendar c LEFT JOIN daily d USING (day))
"""

DAILY_SALES_SQL = _M + _DAILY + "SELECT * FROM daily_sales"

DAILY_SALES_ROLLING_SQL = _M + _DAILY + """
SELECT day, daily_sales, AVG(daily_sales) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_7d
FROM daily_sales"""

WEEKLY_SALES_ROLLING_SQL = _M + f"""
SELECT order_week_start, total_sales,
  AVG(total_sales) OVER (ORDER BY order_week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS roll_4w
FROM (SELECT {_WEEK} AS order_week_start, {_MONEY} AS total_sales FROM mart GROUP BY 1)"""

ORDER_SIZE_ROLLING_SQL = _M + _ORDER_SIZES + """,
daily AS (SELECT order_date AS day, AVG(order_size) AS avg_order_size FROM order_sizes GROUP BY 1),
calendar AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP), CAST(MAX(day) AS TIMESTAMP), INTERVAL 1 DAY))
    AS DATE) AS day FROM daily),
filled AS (SELECT c.day, COALESCE(d.avg_order_size, 0.0) AS avg_order_size FROM calendar c LEFT JOIN daily d USING (day))
SELECT day, avg_order_size,
  AVG(avg_order_size) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_7d,
  AVG(avg_order_size) OVER (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS roll_30d
FROM filled"""

PRODUCT_DAILY_ROLLING_SQL = _M + f""",
daily AS (SELECT product_id, CAST(order_created_at AS DATE) AS day, {_MONEY} AS daily_sales FROM mart GROUP BY 1, 2),
calendar AS (
  SELECT product_id, CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP), CAST(MAX(day) AS TIMESTAMP),
    INTERVAL 1 DAY)) AS DATE) AS day FROM daily GROUP BY product_id),
filled AS (SELECT c.product_id, c.day, COALESCE(d.daily_sales, 0.0) AS daily_sales
           FROM calendar c LEFT JOIN daily d USING (product_id, day))
SELECT product_id, day, daily_sales,
  AVG(daily_sales) OVER (PARTITION BY product_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_7d
FROM filled"""

_TOP100 = """,
vals AS (SELECT {col} AS v FROM mart WHERE {col} IS NOT NULL ORDER BY {col} DESC LIMIT 100)
"""

HISTOGRAM_SQL = _M + _TOP100.format(col="item_unit_total") + """,
rng AS (SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
               CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi FROM vals),
binned AS (SELECT LEAST(CAST(floor((v - lo) / ((hi - lo) / 50)) AS INTEGER), 49) AS bin FROM vals, rng)
SELECT CAST(b.range AS INTEGER) AS bin, lo + b.range * (hi - lo) / 50 AS bin_start,
  lo + (b.range + 1) * (hi - lo) / 50 AS bin_end,
  CAST((SELECT COUNT(*) FROM binned WHERE binned.bin = b.range) AS BIGINT) AS count
FROM range(50) b, rng"""

BOX_STATS_SQL = _M + _TOP100.format(col="item_price") + """,
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
        COUNT(*) AS n, AVG(v) AS mean FROM vals),
w AS (SELECT q.*, q3 - q1 AS iqr,
        (SELECT MIN(v) FROM vals WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        (SELECT MAX(v) FROM vals WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
SELECT n, mean, q1, median, q3, iqr, lower_whisker, upper_whisker,
  (SELECT COUNT(*) FROM vals WHERE v < lower_whisker OR v > upper_whisker) AS outliers FROM w"""

DENSITY_SQL = _M + _TOP100.format(col="item_unit_total") + """,
st AS (SELECT COUNT(*) AS n, STDDEV_SAMP(v) AS s, MIN(v) AS mn, MAX(v) AS mx,
         STDDEV_SAMP(v) * pow(COUNT(*), -0.2) AS h FROM vals),
grid AS (SELECT CAST(g.range AS INTEGER) AS point,
           (mn - 3 * h) + ((mx + 3 * h) - (mn - 3 * h)) * g.range / 199 AS x, n, h FROM range(200) g, st WHERE s > 0)
SELECT point, x, SUM(exp(-pow((x - v) / h, 2) / 2)) / sqrt(2 * pi()) / (h * n) AS density
FROM grid, vals GROUP BY point, x, n, h"""

CORR_MATRIX_SQL = _M + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, corr(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) AS r FROM mart"
    for x in _MEASURES for y in _MEASURES)

OLS_PREDICT_SQL = _M + """,
fit AS (SELECT regr_intercept(item_unit_total, item_price) AS c, regr_slope(item_unit_total, item_price) AS m,
          MIN(item_price) AS lo, MAX(item_price) AS hi FROM mart)
SELECT CAST(g.range AS INTEGER) AS point, lo + (hi - lo) * g.range / 99 AS item_price,
  c + m * (lo + (hi - lo) * g.range / 99) AS predicted
FROM range(100) g, fit"""

SUMMARY_PUBLISH_SQL = _M + f"""
SELECT strftime(order_created_at, '%Y-%m') AS month, {_MONEY} AS total_sales,
  COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(item_qty_order) AS BIGINT) AS total_qty
FROM mart GROUP BY 1"""

MART_FEATURE_EXPORT_SQL = _M + """,
labels AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS gender_encoded
           FROM (SELECT DISTINCT COALESCE(customer_gender, 'Unknown') AS label FROM mart))
SELECT m.*, CAST(order_created_at AS DATE) AS order_date, strftime(order_created_at, '%Y-%m') AS order_month,
  dayname(order_created_at) AS order_day_of_week, CAST(hour(order_created_at) AS INTEGER) AS order_hour,
  item_unit_total > (SELECT quantile_cont(item_unit_total, 0.8) FROM mart) AS high_value_item,
  lower(regexp_extract(customer_email, '[^@]*$')) AS email_domain, l.gender_encoded
FROM mart m JOIN labels l ON COALESCE(m.customer_gender, 'Unknown') = l.label"""
