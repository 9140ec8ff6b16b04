"""Declared schemas, text length limits and defaults of the sales tables.

Every batch job reads its tables with these schemas; a stored file whose
columns or types differ fails the job instead of being read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)       # prices and costs
AMOUNT = T.DecimalType(12, 2)      # revenue, profit, targets
RATE = T.DecimalType(5, 2)         # discount as a fraction, 0.10 = 10%


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


PRODUCTS = _fields(
    ("product_id", T.LongType()), ("product_name", T.StringType()),
    ("category", T.StringType()), ("sub_category", T.StringType()),
    ("unit_price", MONEY), ("cost_price", MONEY),
    ("is_active", T.BooleanType()), ("created_at", T.TimestampNTZType()),
)

CUSTOMERS = _fields(
    ("customer_id", T.LongType()), ("customer_name", T.StringType()),
    ("email", T.StringType()), ("city", T.StringType()), ("state", T.StringType()),
    ("region", T.StringType()), ("segment", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

SALES_REPS = _fields(
    ("rep_id", T.LongType()), ("rep_name", T.StringType()),
    ("department", T.StringType()), ("manager_name", T.StringType()),
    ("region", T.StringType()), ("is_active", T.BooleanType()),
)

TARGETS = _fields(
    ("target_id", T.LongType()), ("rep_id", T.LongType()),
    ("target_month", T.DateType()), ("revenue_target", AMOUNT),
    ("unit_target", T.IntegerType()),
)

REP_QUOTAS = _fields(
    ("rep_id", T.LongType()), ("revenue_target", AMOUNT), ("unit_target", T.IntegerType()),
)

PRODUCT_INTAKE = _fields(
    ("intake_id", T.LongType()), ("load_id", T.LongType()),
    ("product_name", T.StringType()), ("category", T.StringType()),
    ("sub_category", T.StringType()), ("unit_price", T.DoubleType()),
    ("cost_price", T.DoubleType()), ("is_active", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
)

SALE_HISTORY = _fields(
    ("sale_id", T.LongType()), ("sale_ts", T.TimestampNTZType()),
    ("customer_id", T.LongType()), ("product_id", T.LongType()), ("rep_id", T.LongType()),
    ("quantity", T.IntegerType()), ("unit_price", MONEY), ("discount", RATE),
    ("cost_price", MONEY), ("status", T.StringType()), ("channel", T.StringType()),
)

SALE_FEED = _fields(
    ("batch_id", T.LongType()), ("line_no", T.IntegerType()),
    ("received_at", T.TimestampNTZType()), ("sale_ts", T.StringType()),
    ("customer_id", T.LongType()), ("product_id", T.LongType()), ("rep_id", T.LongType()),
    ("quantity", T.IntegerType()), ("unit_price", T.DoubleType()),
    ("discount", T.DoubleType()), ("cost_price", T.DoubleType()),
    ("status", T.StringType()), ("channel", T.StringType()),
)

# Stored sales with the derived money columns and the day they fall on.
SALES_STORE = _fields(
    ("sale_id", T.LongType()), ("sale_ts", T.TimestampNTZType()), ("sale_day", T.DateType()),
    ("customer_id", T.LongType()), ("product_id", T.LongType()), ("rep_id", T.LongType()),
    ("quantity", T.IntegerType()), ("unit_price", MONEY), ("discount", RATE),
    ("revenue", AMOUNT), ("cost_price", MONEY), ("profit", AMOUNT),
    ("status", T.StringType()), ("channel", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales_reps": SALES_REPS,
    "targets": TARGETS,
    "rep_quotas": REP_QUOTAS,
    "product_intake": PRODUCT_INTAKE,
    "sale_history": SALE_HISTORY,
    "sale_feed": SALE_FEED,
}

# Longest text each column may hold, in characters (blanks count).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "products": {"product_name": 100, "category": 50, "sub_category": 50},
    "customers": {"customer_name": 150, "email": 150, "city": 100, "state": 50,
                  "region": 50, "segment": 50},
    "sales_reps": {"rep_name": 100, "department": 50, "manager_name": 100, "region": 50},
    "sales": {"status": 20, "channel": 30},
}

# Values the store fills in for columns a new sale leaves out.
SALE_DEFAULTS = {"discount": "0.00", "status": "Completed", "channel": "Direct"}

# Date and time layout of the raw feed's sale_ts.
FEED_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Columns that must hold a value in each stored table, after defaults are applied.
REQUIRED: dict[str, list[str]] = {
    "products": ["product_id", "product_name", "category", "unit_price", "cost_price",
                 "is_active", "created_at"],
    "customers": ["customer_id", "customer_name", "city", "state", "region", "segment",
                  "created_at"],
    "sales_reps": ["rep_id", "rep_name", "department", "region", "is_active"],
    "targets": ["target_id", "rep_id", "target_month", "revenue_target", "unit_target"],
    "sale_history": ["sale_id", "sale_ts", "customer_id", "product_id", "rep_id", "quantity",
                     "unit_price", "discount", "cost_price", "status", "channel"],
}

# Values the tables fill in for columns a new row leaves out; "now" is the load time.
TABLE_DEFAULTS: dict[str, dict[str, object]] = {
    "products": {"is_active": True, "created_at": "now"},
    "customers": {"created_at": "now"},
    "sales_reps": {"is_active": True},
    "sale_history": {"discount": "0.00", "status": "Completed", "channel": "Direct",
                     "sale_ts": "now"},
}
