"""Declared schemas of the seven marketplace tables.

Keys are strings, money is ``decimal(18,2)``, times are zoneless timestamps. Column order
is the declared order; readers select by name, never by position.
"""

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_M = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _I),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "shop_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("product_id", _S),
        ("price", _M),
        ("freight_value", _M),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_value", _M),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_creation_date", _TS),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
    ),
    "category_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}

# Alternative spellings accepted on input, mapped to the declared name: older exports
# name the freight column and the translation table this way.
COLUMN_ALIASES: dict[str, str] = {"frieght_value": "freight_value"}
TABLE_ALIASES: dict[str, str] = {"category_transalation": "category_translation"}

# Primary keys, foreign keys (child column -> parent table, parent column) and
# not-null rules that the model declares but no reader enforces.
PRIMARY_KEYS: list[tuple[str, str]] = [
    ("customers", "customer_id"),
    ("shop_orders", "order_id"),
    ("order_reviews", "review_id"),
    ("products", "product_id"),
    ("category_translation", "product_category_name"),
]
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
]
NOT_NULL: list[tuple[str, str]] = [("customers", "customer_unique_id")]
