"""Explicit schemas of the source, operational and mart tables."""

from pyspark.sql import types as T

_L, _I, _S, _NTZ, _D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER = _struct(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S), ("email", _S),
    ("billing_address", _S), ("shipping_address", _S),
)

ORDER = _struct(
    ("id", _L), ("customer_id", _L), ("order_number", _S), ("created_at", _NTZ), ("modified_at", _NTZ),
    ("order_total", T.DecimalType(10, 2)), ("total_qty_ordered", _I),
)

ITEM = _struct(
    ("item_id", _L), ("order_id", _L), ("product_id", _L), ("product_sku", _S), ("product_name", _S),
    ("qty_ordered", _I), ("price", T.DecimalType(10, 2)), ("line_total", T.DecimalType(12, 2)),
    ("created_at", _NTZ), ("modified_at", _NTZ),
)

CSV_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))

LOAD_AUDIT = _struct(("table_name", _S), ("last_loaded", _NTZ), ("data_quality", _S))

ODS_PRODUCT = _struct(("product_id", _L), ("product_sku", _S), ("product_name", _S))

ODS_ITEM = _struct(
    ("item_id", _L), ("order_id", _L), ("product_id", _L), ("qty_ordered", _I),
    ("price", T.DecimalType(10, 2)), ("line_total", T.DecimalType(12, 2)),
    ("created_at", _NTZ), ("modified_at", _NTZ),
)

MART = _struct(
    ("item_id", _L), ("order_id", _L), ("order_number", _S), ("order_created_at", _NTZ),
    ("order_total", _D), ("total_qty_ordered", _I), ("customer_id", _L), ("customer_name", _S),
    ("customer_gender", _S), ("customer_email", _S), ("product_id", _L), ("product_sku", _S),
    ("product_name", _S), ("item_price", _D), ("item_qty_order", _I), ("item_unit_total", _D),
)

MART_COLUMNS = [f.name for f in MART.fields]
ITEM_COLUMNS = [f.name for f in ITEM.fields]
ORDER_COLUMNS = [f.name for f in ORDER.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER.fields]
ODS_ITEM_COLUMNS = [f.name for f in ODS_ITEM.fields]

# The five numeric measures of the mart, in the order reports list them.
MEASURES = ["order_total", "total_qty_ordered", "item_price", "item_qty_order", "item_unit_total"]

# Source table name -> schema, as they arrive from the shop database.
SOURCE_SCHEMAS = {
    "shop_customer": CUSTOMER,
    "salesorder": ORDER,
    "salesorderitem": ITEM,
    "order_snapshot": ORDER,
    "load_audit": LOAD_AUDIT,
    "customer_csv_lines": CSV_LINES,
}
