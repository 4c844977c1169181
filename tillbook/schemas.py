"""Schemas for the inputs and warehouse tables, with columns in output order."""

LEDGER_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"
)
FEED_SCHEMA = f"message_id bigint, sent_at timestamp_ntz, {LEDGER_SCHEMA}"
REVISIONS_SCHEMA = (
    "revision_id bigint, revised_at timestamp_ntz, revision_kind string, invoice_no string, "
    "invoice_date timestamp_ntz, customer_id bigint, country string, new_lines "
    "array<struct<stock_code:string,description:string,quantity:bigint,unit_price:double>>"
)
LANDED_FILES_SCHEMA = "file_id bigint, file_name string, file_format string, landed_at timestamp_ntz, body string"
TYPED_LINE_SCHEMA = (
    "invoice_id string, product_id string, description string, quantity double, "
    "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"
)

STAR_SCHEMAS = {
    "raw_transactions": (
        f"{TYPED_LINE_SCHEMA}, is_cancelled boolean, is_sale boolean, is_return boolean, "
        "line_value double, sales_revenue double, return_value double"
    ),
    "dim_date": (
        "date_key int, calendar_date date, year int, quarter int, month int, month_name string, "
        "year_month string, weekday_number int, weekday_name string, is_weekend boolean"
    ),
    "dim_customer": (
        "customer_id bigint, first_seen_date date, last_seen_date date, primary_country string"
    ),
    "dim_product": (
        "product_id string, product_description string, median_unit_price double, "
        "product_type string"
    ),
    "dim_country": "country_key bigint, country string, market_type string",
    "fact_transactions": (
        "transaction_line_id bigint, invoice_id string, date_key int, invoice_date timestamp_ntz, "
        "customer_id bigint, product_id string, country_key bigint, quantity double, "
        "unit_price double, line_value double, sales_revenue double, return_value double, "
        "is_sale boolean, is_return boolean, is_cancelled boolean"
    ),
}

MART_SCHEMAS = {
    "kpi_summary": (
        "revenue double, orders bigint, customers bigint, average_order_value double, "
        "units_sold bigint, return_value double, return_value_rate double, start_date date, "
        "end_date date"
    ),
    "monthly_performance": (
        "month date, revenue double, orders bigint, active_customers bigint, units_sold bigint, "
        "average_order_value double"
    ),
    "country_performance": (
        "country string, market_type string, revenue double, orders bigint, customers bigint, "
        "average_order_value double, revenue_share double"
    ),
    "product_performance": (
        "product_id string, product_description string, units_sold bigint, revenue double, "
        "orders bigint, customers bigint"
    ),
    "rfm_segments": (
        "customer_id bigint, recency_days bigint, frequency bigint, monetary_value double, "
        "r_score bigint, f_score bigint, m_score bigint, rfm_score string, segment string"
    ),
    "cohort_retention": (
        "cohort_month date, order_month date, cohort_index bigint, cohort_size bigint, "
        "active_customers bigint, retention_rate double"
    ),
    "data_quality": "check_name string, check_value double",
}

TABLE_SCHEMAS = STAR_SCHEMAS | MART_SCHEMAS


def column_types(schema: str) -> dict[str, str]:
    """Map each column to its type. Nested types must be written without spaces."""
    return dict(column.split() for column in schema.split(", "))


def column_names(schema: str) -> list[str]:
    """List the columns of a schema."""
    return list(column_types(schema))


LINE_COLUMNS = column_names(TYPED_LINE_SCHEMA)
