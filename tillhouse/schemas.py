"""Schemas for the data lake's input and published tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
MONEY = DecimalType(38, 2)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns`."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, raising `SchemaError` on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df if df.columns == schema.names else df.select(schema.names)


# Partition values are strings without zero padding, e.g. year=2024/month=1.
YEAR_MONTH = build_schema(year=STRING, month=STRING)

SOURCE_CUSTOMERS = build_schema(
    customer_id=BIGINT,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    phone=STRING,
    country=STRING,
    customer_segment=STRING,
    lifetime_value=DecimalType(18, 2),
    created_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
)
CUSTOMER_EXTRACTS = build_schema(SOURCE_CUSTOMERS, extracted_at=TIMESTAMP_NTZ)
LAKE_CUSTOMERS = build_schema(SOURCE_CUSTOMERS, processed_at=TIMESTAMP_NTZ)
INGESTED_CUSTOMERS = build_schema(
    SOURCE_CUSTOMERS,
    full_name=STRING,
    is_premium=BOOLEAN,
    processed_at=TIMESTAMP_NTZ,
    year=STRING,
    month=STRING,
)

INGEST_RUNS = build_schema(
    job_name=STRING,
    run_id=STRING,
    last_run_timestamp=STRING,
    status=STRING,
    records_processed=BIGINT,
    error_message=STRING,
)

# The 18 fields of a customer delivery, ordered to match the raw columns col0 to col17.
DELIVERY_FIELDS = build_schema(
    c_customer_sk=BIGINT,
    c_customer_id=STRING,
    c_current_cdemo_sk=BIGINT,
    c_current_hdemo_sk=BIGINT,
    c_current_addr_sk=BIGINT,
    c_first_shipto_date_sk=BIGINT,
    c_first_sales_date_sk=BIGINT,
    c_salutation=STRING,
    c_first_name=STRING,
    c_last_name=STRING,
    c_preferred_cust_flag=STRING,
    c_birth_day=STRING,
    c_birth_month=STRING,
    c_birth_year=STRING,
    c_birth_country=STRING,
    c_login=STRING,
    c_email_address=STRING,
    c_last_review_date_sk=BIGINT,
)
POSITIONAL_FIELDS = build_schema(
    **{f"col{index}": field.dataType for index, field in enumerate(DELIVERY_FIELDS)}
)
RAW_CUSTOMERS = build_schema(POSITIONAL_FIELDS, YEAR_MONTH)
CUSTOMER_FILE_LINES = build_schema(
    line_id=BIGINT, line=STRING, year=STRING, month=STRING
)

PROCESSED_CUSTOMERS = build_schema(
    StructType([field for field in DELIVERY_FIELDS if field.name != "c_login"]),
    c_full_name=STRING,
    c_birth_date=DATE,
    c_age=BIGINT,
    has_missing_email=BOOLEAN,
    processed_at=TIMESTAMP_NTZ,
    year=STRING,
    month=STRING,
)

PRODUCTS = build_schema(
    i_item_sk=BIGINT,
    i_category=STRING,
    i_product_name=STRING,
    i_current_price=PRICE,
    i_wholesale_cost=PRICE,
    i_margin=PRICE,
    i_margin_pct=DecimalType(7, 2),
    is_active=BOOLEAN,
)

# Order line fields recorded at the point of sale; the nightly load adds processed_at.
TILL_FIELDS = build_schema(
    ss_customer_sk=BIGINT,
    ss_item_sk=BIGINT,
    ss_ticket_number=BIGINT,
    ss_sold_date_sk=INT,
    ss_quantity=INT,
    ss_sales_price=PRICE,
    ss_net_paid=PRICE,
    ss_discount_pct=DecimalType(5, 2),
    is_profitable=BOOLEAN,
    has_missing_customer=BOOLEAN,
)
ORDER_LINES = build_schema(TILL_FIELDS, processed_at=TIMESTAMP_NTZ)

CUSTOMER_PROFILE = build_schema(
    c_customer_sk=BIGINT,
    c_customer_id=STRING,
    c_full_name=STRING,
    c_email_address=STRING,
    c_birth_country=STRING,
    c_age=BIGINT,
    c_birth_date=DATE,
    c_preferred_cust_flag=STRING,
)
CUSTOMER_360 = build_schema(
    CUSTOMER_PROFILE,
    total_orders=BIGINT,
    total_spend=MONEY,
    avg_order_value=DOUBLE,
    total_items_bought=BIGINT,
    total_gross_profit=MONEY,
    unique_categories=BIGINT,
    unprofitable_orders=BIGINT,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_score=INT,
    rfm_segment=STRING,
    revenue_rank=INT,
    revenue_percentile=DOUBLE,
    preferred_category=STRING,
    preferred_category_spend=MONEY,
    curated_at=TIMESTAMP_NTZ,
)

PRODUCT_METRICS = build_schema(
    ss_item_sk=BIGINT,
    i_product_name=STRING,
    i_category=STRING,
    i_current_price=PRICE,
    i_wholesale_cost=PRICE,
    total_sales=BIGINT,
    total_units_sold=BIGINT,
    total_revenue=MONEY,
    total_profit=MONEY,
    avg_selling_price=DOUBLE,
    avg_discount_pct=DOUBLE,
    unique_customers=BIGINT,
    profit_margin_pct=MONEY,
    curated_at=TIMESTAMP_NTZ,
    category_rank=INT,
    is_top_10_in_category=BOOLEAN,
)

INPUT_TABLES = {
    "source_customers": SOURCE_CUSTOMERS,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "lake_customers": LAKE_CUSTOMERS,
    "ingest_runs": INGEST_RUNS,
    "raw_customers": RAW_CUSTOMERS,
    "customer_file_lines": CUSTOMER_FILE_LINES,
    "products": PRODUCTS,
    "order_lines": ORDER_LINES,
}
