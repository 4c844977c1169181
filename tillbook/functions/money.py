"""Exact decimal arithmetic for monetary amounts and quantities.

Floating-point sums depend on row order, and therefore on partitioning. A one-penny error can move
a customer into another quintile, so amounts are summed as decimals and rounded once, at the end.
Values that overflow are never skipped: they fail the job with ``OUT_OF_RANGE`` in the message.
"""

from typing import NamedTuple

AMOUNT_TYPE = "DECIMAL(38,6)"
UNITS_TYPE = "DECIMAL(38,12)"
MONEY_PLACES = 2
RATE_PLACES = 4
OUT_OF_RANGE = "TILLBOOK_VALUE_OUT_OF_RANGE"


class Parts(NamedTuple):
    """An exact amount split into separately summed components, because wide decimal sums are slow.

    The fast path uses two integers, ``whole`` (below 1e7) and ``millionths``, which can be summed
    over 900 billion rows without overflow. Other amounts fall back to a decimal in ``rest``.
    Unused components are null.
    """

    whole: str
    rest: str
    millionths: str | None = None

    def columns(self, prefix: str) -> dict[str, str]:
        """Map prefixed column names to components, for passing them between aggregations."""
        return {
            f"{prefix}_{field}": sql for field, sql in self._asdict().items() if sql
        }

    def carried(self, prefix: str) -> "Parts":
        """Return components that reference the column names generated by ``columns``."""
        return Parts(
            **{
                field: f"{prefix}_{field}"
                for field, sql in self._asdict().items()
                if sql
            }
        )

    def summed(self) -> "Parts":
        """Wrap each component in a ``sum`` aggregate."""
        return Parts(*(sql and f"sum({sql})" for sql in self))

    def joined(self, data_type: str) -> str:
        """Combine the components into one decimal of ``data_type``, or null if all are null."""
        fraction = f" + {self.millionths} * 0.000001BD" if self.millionths else ""
        fast_value = f"CAST({self.whole}{fraction} AS {data_type})"
        return f"if({self.rest} IS NULL, {fast_value}, {_add_decimals(fast_value, self.rest, data_type)})"


def exact(value: str) -> str:
    """Cast an amount to a decimal with scale 6. Its magnitude must be below 1e32."""
    return _cast_or_raise(value, AMOUNT_TYPE)


def exact_line_value(value: str) -> str:
    """Apply ``exact`` to a per-row double, avoiding Spark's slow string-based cast where possible.

    Typical values are close to an integer number of millionths, which gives the same result faster.
    """
    millionths, use_fast_path = _to_millionths(value)
    fast_value = f"CAST(CAST({millionths} AS BIGINT) * 0.000001BD AS {AMOUNT_TYPE})"
    return f"if({use_fast_path}, {fast_value}, {exact(value)})"


def line_value_parts(value: str) -> Parts:
    """Return ``exact_line_value`` as ``Parts`` for faster aggregation."""
    millionths, use_fast_path = _to_millionths(value)
    scaled = f"CAST(if({use_fast_path}, {millionths}, NULL) AS BIGINT)"
    fallback = f"if({use_fast_path}, NULL, {exact(value)})"
    return Parts(f"{scaled} div 1000000", fallback, f"{scaled} % 1000000")


def exact_units(quantity: str) -> str:
    """Cast a possibly fractional quantity to a decimal so it can be summed exactly."""
    return _cast_or_raise(quantity, UNITS_TYPE)


def exact_multiple(value: str, count: str) -> str:
    """Multiply a double's ``exact_units`` by ``count``, which must be below 1e13.

    Spark reduces a product of wide decimals to scale 6. Only doubles below 1e12 need a larger scale.
    """
    amount = exact_units(value)
    narrow_product = (
        f"try_cast({amount} AS DECIMAL(24,12)) * CAST({count} AS DECIMAL(13,0))"
    )
    return f"coalesce({narrow_product}, {exact_units(f'{amount} * {count}')})"


def exact_line_units(quantity: str) -> str:
    """Apply ``exact_units`` to a per-row double. Most are integers and skip the string-based cast."""
    is_integer = f"abs({quantity}) < 1e15 AND {quantity} = rint({quantity})"
    return f"if({is_integer}, CAST(CAST({quantity} AS BIGINT) AS {UNITS_TYPE}), {exact_units(quantity)})"


def line_units_parts(quantity: str) -> Parts:
    """Return ``exact_line_units`` as ``Parts`` for faster aggregation."""
    use_fast_path = f"abs({quantity}) < 1e7 AND {quantity} = rint({quantity})"
    fallback = f"if({use_fast_path}, NULL, {exact_line_units(quantity)})"
    return Parts(f"CAST(if({use_fast_path}, {quantity}, NULL) AS BIGINT)", fallback)


def round_money(amount: str) -> str:
    """Round an exact amount to two decimal places for reporting, with ties away from zero."""
    return f"CAST(round({amount}, {MONEY_PLACES}) AS DOUBLE)"


def round_units(units: str) -> str:
    """Round an exact quantity to an integer for reporting, with ties to even."""
    return _cast_or_raise(f"bround({units})", "BIGINT")


def total(value: str) -> str:
    """Sum the values, returning 0 for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"


def ratio(numerator: str, denominator: str, places: int = RATE_PLACES) -> str:
    """Divide and round exactly, with ties away from zero. Return null if the denominator is 0.

    Dividing first would round the quotient to six decimals, which can turn 0.1234499 into a tie.
    Falls back to doubles only on decimal overflow. The denominator must not be negative.
    """
    dividend, divisor = (
        f"try_cast({operand} AS {AMOUNT_TYPE})" for operand in (numerator, denominator)
    )
    scale = 10**places
    step = f"try_multiply(2, {divisor})"
    adjusted = f"try_add(try_multiply({dividend}, {2 * scale}), if({dividend} < 0, -{divisor}, {divisor}))"
    scaled_quotient = f"try_divide({adjusted} - try_mod({adjusted}, {step}), {step})"
    fallback = (
        f"round(try_divide(double({numerator}), double({denominator})), {places})"
    )
    return f"coalesce(CAST({scaled_quotient} / {scale} AS DOUBLE), {fallback})"


def money_per(amount: str, count: str) -> str:
    """Divide an exact amount by a count, rounding to two decimal places."""
    return ratio(amount, count, MONEY_PLACES)


def _to_millionths(value: str) -> tuple[str, str]:
    millionths = f"rint({value} * 1e6)"
    return (
        millionths,
        f"abs({value}) < 1e7 AND abs({value} * 1e6 - {millionths}) < 0.25",
    )


def _add_decimals(fast_value: str, fallback: str, data_type: str) -> str:
    """Add decimals at precision 37 if possible; at 38, Spark cuts the scale to 6 to fit a carry."""
    sums = (
        f"CAST(CAST(coalesce({fast_value}, 0) AS {operand_type}) + try_cast({fallback} AS {operand_type}) AS {data_type})"
        for operand_type in (data_type.replace("38", "37"), data_type)
    )
    return f"coalesce({', '.join(sums)})"


def _cast_or_raise(value: str, data_type: str) -> str:
    error_message = (
        f"concat('{OUT_OF_RANGE}: ', string({value}), ' does not fit {data_type}')"
    )
    raise_expr = f"if(({value}) IS NULL, NULL, raise_error({error_message}))"
    return f"coalesce(try_cast({value} AS {data_type}), {raise_expr})"
