"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""


def to_day(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def month_start(timestamp: str) -> str:
    """Return the first day of the calendar month."""
    return f"trunc({to_day(timestamp)}, 'month')"


def date_key(timestamp: str) -> str:
    """Return the date as a yyyyMMdd integer key."""
    return f"(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}))"


def year_month(date: str) -> str:
    """Format a date as yyyy-MM."""
    return f"substring_index(CAST({date} AS STRING), '-', 2)"


def month_diff(start: str, end: str) -> str:
    """Count calendar months between two dates; 31 January and 1 February are one month apart."""
    return f"((year({end}) - year({start})) * 12L + month({end}) - month({start}))"


def day_diff(start: str, end: str) -> str:
    """Count calendar days between two dates or timestamps."""
    return f"CAST(datediff({end}, {start}) AS BIGINT)"


def day_sequence(start: str, end: str) -> str:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    return (
        f"transform(sequence(0, datediff({end}, {start})), n -> date_add({start}, n))"
    )


def month_sequence(start: str, end: str, step: int = 1) -> str:
    """Return an array of month start dates from ``start`` up to ``end``, ``step`` months apart."""
    num_months = f"CAST({month_diff(start, end)} AS INT)"
    return f"transform(sequence(0, {num_months}, {step}), n -> add_months({start}, n))"
