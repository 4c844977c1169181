"""DuckDB SQL fragments shared by the queries."""

LEDGER_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM invoice_feed)"
LEDGER_AND_MESSAGES = f"""(
    SELECT {LEDGER_COLUMNS} FROM invoice_lines UNION ALL SELECT {LEDGER_COLUMNS} FROM {MESSAGES}
)"""


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def round_money_sql(amount: str) -> str:
    """Return SQL that rounds a decimal amount to two places and casts it to DOUBLE."""
    return f"round({amount}, 2)::DOUBLE"


def rounded_divide_sql(numerator: str, denominator: str, scale: int = 4) -> str:
    """Return SQL for an exactly rounded division, using integer operands scaled by 10^6."""
    dividend, divisor = (
        f"(({term}) * 1000000)::HUGEINT" for term in (numerator, denominator)
    )
    abs_quotient = (
        f"(2 * abs({dividend}) * {10**scale} + {divisor}) // nullif(2 * {divisor}, 0)"
    )
    return f"(sign({dividend}) * ({abs_quotient}))::DOUBLE / {10**scale}"


def build_line_ctes(source: str = "invoice_lines") -> str:
    """Build a WITH clause defining ``raw``, ``fact``, ``sales`` and ``goods`` over ``source``."""
    return f"""
WITH typed AS (
    SELECT * EXCLUDE (invoice_no, stock_code) REPLACE (
            {strip_whitespace_sql("description")} AS description,
            {strip_whitespace_sql("country")} AS country,
            quantity::DOUBLE AS quantity,
            if(isfinite(unit_price), unit_price, NULL) AS unit_price),
        invoice_no AS invoice_id, stock_code AS product_id
    FROM {source}
), raw AS (
    SELECT *,
        coalesce(invoice_id LIKE 'C%', false) AS is_cancelled,
        coalesce(quantity > 0 AND unit_price > 0, false) AND NOT is_cancelled AS is_sale,
        coalesce(quantity < 0, false) OR is_cancelled AS is_return,
        quantity * unit_price + 0.0 AS line_value,
        if(is_sale, line_value, 0) AS sales_revenue,
        CASE WHEN NOT is_return THEN 0 WHEN line_value < 0 THEN -line_value
            WHEN line_value >= 0 THEN 0 END AS return_value,
        regexp_matches(product_id, '^[0-9]') AS is_merchandise,
        invoice_id IS NOT NULL AND invoice_date IS NOT NULL AS is_fact,
        invoice_date::DATE AS day,
        date_trunc('month', invoice_date)::DATE AS month,
        sales_revenue::DECIMAL(30,6) AS amount,
        return_value::DECIMAL(30,6) AS refund
    FROM typed
), fact AS (SELECT * FROM raw WHERE is_fact),
sales AS (SELECT * FROM fact WHERE is_sale),
goods AS (SELECT * FROM sales WHERE is_merchandise)"""


LINE_CTES = build_line_ctes()
