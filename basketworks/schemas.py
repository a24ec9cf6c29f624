"""Schema definitions and column lists shared by every layer."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()


def build_nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Order line schema. Column order matches the sellers' source files.
RETAIL_SCHEMA = build_nullable_struct(
    order_id=TEXT,
    order_date=TEXT,
    ship_date=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    segment=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    category=TEXT,
    sub_category=TEXT,
    product_name=TEXT,
    list_price=DOUBLE,
    discount=DOUBLE,
    quantity=IntegerType(),
    sales=DOUBLE,
    profit=DOUBLE,
    payment_mode=TEXT,
    returned_status=TEXT,
)
RETAIL_COLUMNS = tuple(RETAIL_SCHEMA.names)
LINE_KEY_COLUMNS = ("order_id", "product_name")
LINE_VALUE_COLUMNS = tuple(
    name for name in RETAIL_COLUMNS if name not in LINE_KEY_COLUMNS
)

# Order lines as delivered, each with its landing timestamp.
DELIVERY_SCHEMA = StructType(
    [*RETAIL_SCHEMA, StructField("landed_at", TimestampNTZType())]
)

# The columns that Silver adds to Bronze.
EXTRACTED_COLUMNS = (
    "extracted_brand",
    "extracted_product_type",
    "extracted_attributes",
)

# Gold columns: the two sides of a rule, followed by its eight metrics.
RULE_SIDE_COLUMNS = ("antecedents", "consequents")
RULE_METRIC_COLUMNS = (
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
    "zhangs_metric",
)
GOLD_COLUMNS = RULE_SIDE_COLUMNS + RULE_METRIC_COLUMNS

# One row per job run. Entries are in logging order; the last entry for a key takes precedence.
RUN_LOG_SCHEMA = build_nullable_struct(
    run_id=TEXT,
    experiment=TEXT,
    run_name=TEXT,
    status=TEXT,
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
    params=ArrayType(build_nullable_struct(key=TEXT, value=TEXT)),
    metrics=ArrayType(build_nullable_struct(key=TEXT, value=DOUBLE)),
    tags=ArrayType(build_nullable_struct(key=TEXT, value=TEXT)),
)
