"""Business rules for parsing and classifying invoice lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from tillbook.functions.expressions import literal

MERCHANDISE = "Merchandise"
SERVICE = "Service or adjustment"
DOMESTIC = "Domestic"
INTERNATIONAL = "International"

DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy H:mm",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-ddTHH:mm",
    "yyyy-MM-dd",
)

_LEADING_DIGIT = "^[0-9]"


@dataclass(frozen=True)
class TradingRules:
    """Configurable business rules. The properties are Spark SQL expressions.

    Attributes:
        home_country: country name that identifies the domestic market.
        cancel_prefix: case-sensitive invoice ID prefix that marks a cancellation.
        merchandise_pattern: regular expression that matches merchandise product codes, but not
            codes for postage, fees and accounting adjustments.
        date_formats: date formats for text sources; each value is parsed with the first match.
            A single M, d or H matches one or two digits; any other pattern letter matches one.
    """

    home_country: str = "United Kingdom"
    cancel_prefix: str = "C"
    merchandise_pattern: str = _LEADING_DIGIT
    date_formats: Sequence[str] = DATE_FORMATS

    def __post_init__(self):
        object.__setattr__(self, "date_formats", tuple(self.date_formats))

    @property
    def is_cancelled(self) -> str:
        return f"(invoice_id IS NOT NULL AND startswith(invoice_id, {literal(self.cancel_prefix)}))"

    @property
    def is_merchandise(self) -> str:
        if self.merchandise_pattern == _LEADING_DIGIT:
            # A range predicate avoids the regex and can be pushed down to the Parquet scan.
            return "(product_id >= '0' AND product_id < ':')"
        return f"(product_id RLIKE {literal(self.merchandise_pattern)})"

    @property
    def product_type(self) -> str:
        return f"if({self.is_merchandise}, '{MERCHANDISE}', '{SERVICE}')"

    @property
    def market_type(self) -> str:
        return f"if(country = {literal(self.home_country)}, '{DOMESTIC}', '{INTERNATIONAL}')"


DEFAULT_RULES = TradingRules()
