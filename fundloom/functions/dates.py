"""Calendar names, date keys and month indexes. All are independent of the session time zone."""

from __future__ import annotations

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(date: str) -> str:
    """Convert a date to a YYYYMMDD integer key."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def year_from_date_key(key: str) -> str:
    """Extract the year from a YYYYMMDD key."""
    return f"int({key} DIV 10000)"


def month_from_date_key(key: str) -> str:
    """Extract the month (1 to 12) from a YYYYMMDD key."""
    return f"int({key} DIV 100 % 100)"


def date_from_key(key: str) -> str:
    """Convert a YYYYMMDD key to a date."""
    return (
        f"make_date({year_from_date_key(key)}, {month_from_date_key(key)}, {key} % 100)"
    )


def month_index(date: str) -> str:
    """Return a sequential month index; consecutive months differ by 1, even across year boundaries."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_start(index: str) -> str:
    """Return the first day of the month with the given `month_index`."""
    return f"make_date(int(({index}) DIV 12), ({index}) % 12 + 1, 1)"
