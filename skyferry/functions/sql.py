"""Helpers for safely quoting literals and identifiers in SQL expressions."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote a SQL string literal. Dollar signs are escaped because Spark substitutes ``${...}`` before parsing."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def join_with_commas(parts: Iterable[object]) -> str:
    return ", ".join(map(str, parts))


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({join_with_commas(map(literal, values))}) AS array<string>)"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate. Return ``false`` for empty ``values`` to avoid a syntax error."""
    in_list = join_with_commas(
        literal(value) if isinstance(value, str) else value for value in values
    )
    return f"({expression} IN ({in_list}))" if in_list else "false"


def matches_regex(expression: str, pattern: str) -> str:
    """Build a predicate that checks whether the entire string matches ``pattern``."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({expression} RLIKE {anchored_pattern})"
