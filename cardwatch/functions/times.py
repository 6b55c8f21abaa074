"""SQL expressions for dates and timestamps without a time zone (TIMESTAMP_NTZ).

Values are never converted to time-zone-aware timestamps, so results do not depend on the session
time zone or its daylight-saving gaps.
"""

from collections.abc import Iterable
from datetime import date

SECONDS_PER_HOUR = 3600
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
OPEN_END = "TIMESTAMP_NTZ'2999-12-31 00:00:00'"

# yyyy-MM-dd and HH:mm:ss. Calendar validity is checked by the cast.
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_time(expr: str) -> str:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if it is invalid."""
    return rf"if({expr} RLIKE r'\A{DAY_PATTERN} {TIME_PATTERN}\z', try_cast({expr} AS timestamp_ntz), NULL)"


def parse_day(expr: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return rf"if({expr} RLIKE r'\A{DAY_PATTERN}\z', try_cast({expr} AS date), NULL)"


def format_time(timestamp: str) -> str:
    return f"left(CAST({timestamp} AS string), 19)"


def seconds_between(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS bigint)"


def epoch_seconds(timestamp: str) -> str:
    return seconds_between(EPOCH, timestamp)


def epoch_hour(timestamp: str, offset_seconds: int = 0) -> str:
    """Return the hours since the Unix epoch, rounded down, for `timestamp` plus `offset_seconds`."""
    return (
        f"floor(({epoch_seconds(timestamp)} + {offset_seconds}) / {SECONDS_PER_HOUR})"
    )


def epoch_hour_to_date(hour: str) -> str:
    """Convert an `epoch_hour` value to a date."""
    return f"date_from_unix_date(CAST(floor({hour} / 24) AS int))"


def day_literal(day: date) -> str:
    return f"DATE'{day}'"


def day_array(days: Iterable[date]) -> str:
    return f"CAST(array({', '.join(map(day_literal, days))}) AS array<date>)"


def midnight(day: date) -> str:
    return f"TIMESTAMP_NTZ'{day} 00:00:00'"
