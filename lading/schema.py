"""Schemas for the order-line export and the seven warehouse tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
MOMENT = TimestampNTZType()

# Placeholder for a missing location or name.
UNKNOWN = "Unknown"

# A line's unique sequence number in arrival order. "First" always means the lowest value.
ROW_SEQ = "row_seq"
SOURCE_FILE = "source_file"
LANDED_AT = "landed_at"
LINEAGE_COLUMNS = (ROW_SEQ, SOURCE_FILE, LANDED_AT)

# Distinguishes staged files that arrived with the same name.
DELIVERY = "delivery"

GEOGRAPHY_KEY = "geography_key"
GEOGRAPHY_COLUMNS = (
    "market",
    "order_region",
    "order_country",
    "order_state",
    "order_city",
)

# No job writes these columns, regardless of its settings.
PII_COLUMNS = ("customer_email", "customer_password", "customer_street")

# Source columns in their default export order.
SOURCE_TYPES = {
    "payment_type": TEXT,
    "days_real": WHOLE,
    "days_scheduled": WHOLE,
    "sales_per_customer": REAL,
    "delivery_status": TEXT,
    "late_delivery_risk": WHOLE,
    "category_id": WHOLE,
    "category_name": TEXT,
    "customer_city": TEXT,
    "customer_country": TEXT,
    "customer_fname": TEXT,
    "customer_id": WHOLE,
    "customer_lname": TEXT,
    "customer_segment": TEXT,
    "customer_state": TEXT,
    "customer_zipcode": TEXT,
    "department_id": WHOLE,
    "department_name": TEXT,
    "latitude": REAL,
    "longitude": REAL,
    "order_customer_id": WHOLE,
    "order_date": TEXT,
    "order_id": WHOLE,
    "order_item_cardprod_id": WHOLE,
    "order_item_discount": REAL,
    "order_item_discount_rate": REAL,
    "order_item_id": WHOLE,
    "order_item_profit_ratio": REAL,
    "order_item_quantity": WHOLE,
    "gross_sales": REAL,
    "order_profit_per_order": REAL,
    "order_status": TEXT,
    "product_card_id": WHOLE,
    "product_category_id": WHOLE,
    "product_name": TEXT,
    "product_price": REAL,
    "shipping_date": TEXT,
    "shipping_mode": TEXT,
    "market": TEXT,
    "order_region": TEXT,
    "order_country": TEXT,
    "order_state": TEXT,
    "order_city": TEXT,
    "product_description": TEXT,
    "order_zipcode": REAL,
    "customer_email": TEXT,
    "customer_password": TEXT,
    "product_image": TEXT,
    "customer_street": TEXT,
    "benefit_per_order": REAL,
    "product_status": WHOLE,
    "order_item_total": REAL,
    "order_item_product_price": REAL,
}

# Every column that a warehouse table may declare, with its type after cleaning.
WAREHOUSE_TYPES = {
    **{name: dtype for name, dtype in SOURCE_TYPES.items() if name not in PII_COLUMNS},
    "order_date": MOMENT,
    "shipping_date": MOMENT,
    "order_zipcode": TEXT,
    "lead_time_deviation": WHOLE,
    GEOGRAPHY_KEY: WHOLE,
}

# CSV headers whose column names can't be derived by converting to snake_case.
HEADER_ALIASES = {
    "Type": "payment_type",
    "Sales": "gross_sales",
    "Days for shipping (real)": "days_real",
    "Days for shipment (scheduled)": "days_scheduled",
    "order date (DateOrders)": "order_date",
    "shipping date (DateOrders)": "shipping_date",
}

DIM_CATEGORY = "dim_product_category"
DIM_DEPARTMENT = "dim_product_department"
DIM_GEOGRAPHY = "dim_geography"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
FACT_HEADER = "fact_order_header"
FACT_LINEITEM = "fact_order_lineitem"

TABLE_COLUMNS = {
    DIM_CATEGORY: ("category_id", "category_name"),
    DIM_DEPARTMENT: ("department_id", "department_name"),
    DIM_GEOGRAPHY: (GEOGRAPHY_KEY, *GEOGRAPHY_COLUMNS, "order_zipcode"),
    DIM_CUSTOMER: (
        "customer_id",
        "customer_segment",
        "customer_fname",
        "customer_lname",
        "customer_zipcode",
        "customer_city",
        "customer_state",
        "customer_country",
        "latitude",
        "longitude",
    ),
    DIM_PRODUCT: (
        "product_card_id",
        "product_category_id",
        "department_id",
        "product_name",
        "product_price",
    ),
    FACT_HEADER: (
        "order_id",
        "order_customer_id",
        GEOGRAPHY_KEY,
        "payment_type",
        "order_profit_per_order",
        "shipping_mode",
        "days_real",
        "days_scheduled",
        "lead_time_deviation",
        "order_date",
        "shipping_date",
        "delivery_status",
        "order_status",
        "late_delivery_risk",
        "sales_per_customer",
    ),
    FACT_LINEITEM: (
        "order_item_id",
        "order_id",
        "order_item_cardprod_id",
        "order_item_quantity",
        "product_price",
        "order_item_discount_rate",
        "order_item_discount",
        "gross_sales",
        "order_item_profit_ratio",
    ),
}

PRIMARY_KEYS = {
    DIM_CATEGORY: "category_id",
    DIM_DEPARTMENT: "department_id",
    DIM_GEOGRAPHY: GEOGRAPHY_KEY,
    DIM_CUSTOMER: "customer_id",
    DIM_PRODUCT: "product_card_id",
    FACT_HEADER: "order_id",
    FACT_LINEITEM: "order_item_id",
}

# Each entry is (child table, child column, parent table).
FOREIGN_KEYS = (
    (DIM_PRODUCT, "product_category_id", DIM_CATEGORY),
    (DIM_PRODUCT, "department_id", DIM_DEPARTMENT),
    (FACT_HEADER, "order_customer_id", DIM_CUSTOMER),
    (FACT_HEADER, GEOGRAPHY_KEY, DIM_GEOGRAPHY),
    (FACT_LINEITEM, "order_id", FACT_HEADER),
    (FACT_LINEITEM, "order_item_cardprod_id", DIM_PRODUCT),
)

# Primary keys that come from the source data, by table. The geography key is a surrogate key.
NATURAL_KEYS = {
    table: key for table, key in PRIMARY_KEYS.items() if key in SOURCE_TYPES
}

# Three IDs appear twice in each line: as a foreign key and as the primary key it should reference.
LINE_FOREIGN_KEYS = {
    "order_customer_id": "customer_id",
    "order_item_cardprod_id": "product_card_id",
    "product_category_id": "category_id",
}


def warehouse_schema(
    columns: Iterable[str], types: Mapping[str, DataType] = WAREHOUSE_TYPES
) -> StructType:
    """Build the schema for a warehouse table with the given columns."""
    return StructType([StructField(name, types[name]) for name in columns])
