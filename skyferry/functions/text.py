"""SQL expressions for parsing and formatting numbers and tokens in text files, where ``NA`` represents null."""

from skyferry.functions.sql import matches_regex

# Possessive quantifiers prevent backtracking, so a long non-matching line fails in linear time.
DECIMAL_PATTERN = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)"
NUMBER_PATTERN = DECIMAL_PATTERN + "(?:[eE][+-]?+[0-9]++)?+"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing spaces and tabs."""
    return rf"btrim({text}, ' \t')"


def split_tokens(text: str) -> str:
    """Split a string on spaces and tabs into an array of tokens."""
    return rf"regexp_extract_all({text}, '[^ \t]++', 0)"


def is_finite(number: str) -> str:
    return f"abs({number}) < double('inf')"


def parse_number(text: str, pattern: str = NUMBER_PATTERN) -> str:
    """Parse a finite number matching ``pattern``, or return null. A plain cast would accept ``1d`` and ``NaN``."""
    number = f"try_cast({text} AS double)"
    return f"CASE WHEN {matches_regex(text, pattern)} AND {is_finite(number)} THEN {number} END"


def parse_nullable_number(text: str) -> str:
    """Parse a field already known to be a number or ``NA``, mapping ``NA`` to null."""
    return f"CASE WHEN {text} != 'NA' THEN try_cast({text} AS double) END"


def parse_integer(text: str) -> str:
    """Parse a known numeric or ``NA`` field as an int (``6`` or ``6.00``); null on ``NA``, fractions or overflow."""
    number = parse_nullable_number(text)
    return f"coalesce(try_cast({text} AS int), CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS int) END)"


def format_two_decimals(number: str) -> str:
    """Format a double of any magnitude to two decimals, rounding its shortest decimal form half away from zero."""
    return f"""CASE WHEN abs({number}) < 1e30 THEN CAST(try_cast({number} AS decimal(38, 2)) AS string)
                    WHEN {number} IS NOT NULL THEN format_string('%.2f', {number}) END"""


def format_or_na(value: str) -> str:
    """Cast a value to a string, using ``NA`` for null."""
    return f"coalesce(CAST({value} AS string), 'NA')"
