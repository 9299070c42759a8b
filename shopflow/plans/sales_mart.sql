-- The flat sales mart, stated in plain SQL over the three source tables
-- (shop_customer, salesorder, salesorderitem).  Used by the tests as an
-- independent statement of the validation, deduplication and join rules.
WITH
cust_valid AS (
  SELECT id,
    substr(trim(regexp_replace(first_name, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 100) AS first_name,
    substr(trim(regexp_replace(last_name, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 100) AS last_name,
    CASE lower(trim(regexp_replace(gender, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')))
      WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' END AS gender,
    substr(lower(trim(regexp_replace(email, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g'))), 1, 255) AS email,
    trim(regexp_replace(billing_address, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')) AS billing_address,
    trim(regexp_replace(shipping_address, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')) AS shipping_address
  FROM shop_customer
  WHERE id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND email IS NOT NULL AND shipping_address IS NOT NULL
    AND trim(regexp_replace(first_name, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')) <> ''
    AND trim(regexp_replace(last_name, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')) <> ''
    AND trim(regexp_replace(shipping_address, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')) <> ''
    AND regexp_full_match(substr(trim(regexp_replace(email, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 255),
                          '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', 'i')
    AND (gender IS NULL OR lower(trim(regexp_replace(gender, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g'))) IN ('female', 'male'))
),
ods_customer AS (
  SELECT * FROM cust_valid
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
    gender ASC NULLS FIRST, email ASC NULLS FIRST, billing_address ASC NULLS FIRST, shipping_address ASC NULLS FIRST) = 1
),
order_valid AS (
  SELECT id, customer_id,
    substr(trim(regexp_replace(order_number, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 50) AS order_number,
    created_at, modified_at, order_total, total_qty_ordered
  FROM salesorder
  WHERE id IS NOT NULL AND customer_id IS NOT NULL AND order_number IS NOT NULL AND created_at IS NOT NULL
    AND modified_at IS NOT NULL AND order_total IS NOT NULL AND total_qty_ordered IS NOT NULL
    AND modified_at >= created_at AND order_total >= 0 AND total_qty_ordered >= 0
    AND substr(trim(regexp_replace(order_number, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 50) <> ''
),
order_by_id AS (
  SELECT * FROM order_valid
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, order_total DESC, total_qty_ordered DESC,
    created_at DESC, customer_id DESC, order_number DESC) = 1
),
ods_order AS (
  SELECT * FROM order_by_id
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY modified_at DESC, id DESC) = 1
),
product_valid AS (
  SELECT product_id,
    substr(trim(regexp_replace(product_sku, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 50) AS product_sku,
    substr(trim(regexp_replace(product_name, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 255) AS product_name,
    modified_at, item_id
  FROM salesorderitem
  WHERE product_id IS NOT NULL AND product_sku IS NOT NULL AND product_name IS NOT NULL
    AND substr(trim(regexp_replace(product_sku, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 50) <> ''
    AND substr(trim(regexp_replace(product_name, '[\x00-\x1F\x7F-\x9F\xA0\xC2]', '', 'g')), 1, 255) <> ''
),
product_by_id AS (
  SELECT * FROM product_valid
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS FIRST, item_id ASC NULLS LAST,
    product_sku, product_name) = 1
),
ods_product AS (
  SELECT product_id, product_sku, product_name FROM product_by_id
  QUALIFY row_number() OVER (PARTITION BY product_sku ORDER BY modified_at DESC NULLS FIRST, item_id ASC NULLS LAST,
    product_sku, product_name) = 1
),
item_valid AS (
  SELECT * FROM salesorderitem
  WHERE item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND qty_ordered IS NOT NULL
    AND price IS NOT NULL AND line_total IS NOT NULL AND created_at IS NOT NULL AND modified_at IS NOT NULL
    AND qty_ordered >= 0 AND price >= 0 AND line_total >= 0 AND modified_at >= created_at
),
ods_item AS (
  SELECT item_id, order_id, product_id, qty_ordered, price, line_total, created_at, modified_at FROM item_valid
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY modified_at DESC, qty_ordered DESC, line_total DESC,
    price DESC, order_id DESC, product_id DESC, created_at DESC) = 1
),
mart AS (
  SELECT i.item_id, i.order_id, o.order_number, o.created_at AS order_created_at,
    CAST(o.order_total AS DOUBLE) AS order_total, o.total_qty_ordered, o.customer_id,
    substr(c.first_name || ' ' || c.last_name, 1, 200) AS customer_name, c.gender AS customer_gender,
    c.email AS customer_email, p.product_id, p.product_sku, p.product_name,
    CAST(i.price AS DOUBLE) AS item_price, i.qty_ordered AS item_qty_order,
    CAST(i.line_total AS DOUBLE) AS item_unit_total
  FROM ods_item i
  JOIN ods_order o ON i.order_id = o.id
  JOIN ods_customer c ON o.customer_id = c.id
  JOIN ods_product p ON i.product_id = p.product_id
)
