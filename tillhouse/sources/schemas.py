"""Schemas, keys and constraints for the source tables and their change feeds."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
INTEGER = IntegerType()
FLAG = BooleanType()
PRICE = DecimalType(10, 2)
LOCAL_TIME = TimestampNTZType()


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def _table(*fields: StructField) -> StructType:
    return StructType(list(fields))


SOURCE_SCHEMAS = {
    "retail_regions": _table(_required("region_id", ID), _required("name", TEXT)),
    "retail_categories": _table(
        _required("category_id", ID), _required("category_name", TEXT)
    ),
    "retail_branches": _table(
        _required("branch_id", ID), _required("city", TEXT), _required("region_id", ID)
    ),
    "retail_employees": _table(
        _required("employee_id", ID),
        _required("first_name", TEXT),
        _required("last_name", TEXT),
        _required("email", TEXT),
        _optional("branch_id", ID),
    ),
    "retail_products": _table(
        _required("product_id", ID),
        _required("category_id", ID),
        _required("name", TEXT),
        _required("price", PRICE),
    ),
    "retail_customers": _table(
        _required("customer_id", ID),
        _required("first_name", TEXT),
        _required("last_name", TEXT),
        _required("phone", TEXT),
        _required("email", TEXT),
        _optional("address", TEXT),
    ),
    "retail_orders": _table(
        _required("order_id", ID),
        _required("customer_id", ID),
        _optional("order_timestamp", LOCAL_TIME),
        _required("branch_id", ID),
        _optional("employee_id", ID),
    ),
    "retail_order_items": _table(
        _required("order_id", ID),
        _required("product_id", ID),
        _required("quantity", INTEGER),
        _required("unit_price", PRICE),
    ),
}

# Feeds have at-least-once delivery: rows with the same value in the first column are duplicates.
FEED_SCHEMAS = {
    "product_updates": _table(
        _required("update_id", ID),
        _optional("product_id", ID),
        _optional("category_id", ID),
        _optional("category_name", TEXT),
        _optional("name", TEXT),
        _optional("price", PRICE),
        _required("changed_at", LOCAL_TIME),
    ),
    "incoming_customers": _table(
        _required("record_id", ID),
        _optional("customer_id", ID),
        _optional("first_name", TEXT),
        _optional("last_name", TEXT),
        _optional("phone", TEXT),
        _optional("email", TEXT),
        _optional("address", TEXT),
        _required("sent_at", LOCAL_TIME),
    ),
    "incoming_orders": _table(
        _required("order_id", ID),
        _optional("customer_id", ID),
        _optional("order_timestamp", LOCAL_TIME),
        _optional("branch_id", ID),
        _optional("employee_id", ID),
        _required("timestamp_omitted", FLAG),
        _required("sent_at", LOCAL_TIME),
    ),
    "incoming_order_items": _table(
        _required("line_id", ID),
        _optional("order_id", ID),
        _optional("product_id", ID),
        _optional("quantity", INTEGER),
        _optional("unit_price", DecimalType(12, 2)),
        _required("sent_at", LOCAL_TIME),
    ),
}

SCHEMAS = SOURCE_SCHEMAS | FEED_SCHEMAS

ITEM_KEY = ["order_id", "product_id"]
PRIMARY_KEYS = {name: schema.names[:1] for name, schema in SOURCE_SCHEMAS.items()} | {
    "retail_order_items": ITEM_KEY
}

# The column with a unique constraint in each table, in addition to the primary key.
UNIQUE_COLUMNS = {
    "retail_regions": "name",
    "retail_categories": "category_name",
    "retail_employees": "email",
    "retail_products": "name",
    "retail_customers": "email",
}

CUSTOMER_DETAILS = ["first_name", "last_name", "phone", "email", "address"]

# Maximum text column lengths in the source database, in characters.
TEXT_LIMITS = {
    "retail_regions": {"name": 100},
    "retail_categories": {"category_name": 100},
    "retail_branches": {"city": 100},
    "retail_employees": {"first_name": 255, "last_name": 255, "email": 100},
    "retail_products": {"name": 255},
    "retail_customers": {
        "first_name": 255,
        "last_name": 255,
        "phone": 30,
        "email": 100,
        "address": 255,
    },
}


def required_columns(table_name: str) -> list[str]:
    """Return the names of the table's non-nullable columns."""
    return [field.name for field in SCHEMAS[table_name] if not field.nullable]
