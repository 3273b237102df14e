"""SQL expressions for forecast timestamps.

All timestamps use ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` are avoided
because they convert through the session time zone and shift timestamps that fall in a daylight saving gap.
"""

from collections.abc import Collection

from skyferry.functions.sql import join_with_commas, matches_regex
from skyferry.schemas import TIME_COLUMNS

_MIDNIGHT = "CASE WHEN aar BETWEEN 1 AND 9999 THEN try_make_timestamp_ntz(aar, mnd, dag, 0, 0, 0) END"
_ANY_MISSING = " OR ".join(f"{column} IS NULL" for column in TIME_COLUMNS)

# Error code for a source row's five time columns, or null if they are valid. Hour 24 is midnight of the next day.
TIME_ERROR = f"""CASE WHEN {_ANY_MISSING} THEN 'missing_field'
                      WHEN {_MIDNIGHT} IS NULL THEN 'no_such_date'
                      WHEN tim NOT BETWEEN 0 AND 24 THEN 'bad_hour' END"""

# Null if and only if TIME_ERROR is not null.
VALID_TIME = f"CASE WHEN tim BETWEEN 0 AND 24 AND prog IS NOT NULL THEN {_MIDNIGHT} + tim * INTERVAL 1 HOUR END"

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
UTC_TIME_PATTERN = DATE_PATTERN + "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][+]00"


def hours_between(start: str, end: str) -> str:
    """Compute the whole hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"(({end} - {start}) DIV INTERVAL 1 HOUR)"


LEAD_HOURS = hours_between("reference_time", "valid_from")
VALID_YEAR = "year(valid_from)"


def year_start(year: int) -> str:
    return f"make_timestamp_ntz({year:d}, 1, 1, 0, 0, 0)"


def valid_in_years(first_year: int, last_year: int) -> str:
    return f"valid_from >= {year_start(first_year)} AND valid_from < {year_start(last_year + 1)}"


def consecutive_year_ranges(years: Collection[int]) -> list[tuple[int, int]]:
    """Group consecutive years into inclusive ``(start, end)`` ranges."""
    years = set(years)
    starts, ends = (
        sorted(year for year in years if year + step not in years) for step in (-1, 1)
    )
    return list(zip(starts, ends, strict=True))


def format_iso_time(timestamp: str) -> str:
    """Format a timestamp as ISO 8601, e.g. ``2004-03-09T06:00:00``."""
    return f"replace(substring_index(CAST({timestamp} AS string), '.', 1), ' ', 'T')"


def format_utc_time(timestamp: str) -> str:
    """A time written like ``2004-03-09T06:00:00+00``."""
    return f"{format_iso_time(timestamp)} || '+00'"


def parse_utc_time(text: str) -> str:
    """Parse a string already known to match ``UTC_TIME_PATTERN``, returning null if the date is invalid."""
    return f"try_cast(left({text}, 19) AS timestamp_ntz)"


def parse_date(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date, returning null for any other input."""
    return f"CASE WHEN {matches_regex(text, DATE_PATTERN)} THEN try_cast({text} AS date) END"


def matches_month_day(
    month_expr: str, day_expr: str, month_days: Collection[tuple[int, int]]
) -> str:
    """Build a predicate matching any of the ``(month, day)`` pairs, in SQL portable across Spark and databases."""
    predicates = (
        f"({month_expr} = {month} AND {day_expr} IN ({join_with_commas(sorted(d for m, d in month_days if m == month))}))"
        for month in sorted({m for m, _ in month_days})
    )
    return f"({' OR '.join(predicates) or '1 = 0'})"
