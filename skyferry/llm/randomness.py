"""Statistical tests that distinguish random tokens from words, names and paths, using built-in Spark expressions."""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyferry.functions.sql import literal
from skyferry.operators.relational import add_columns_without_inlining


class Encoding(NamedTuple):
    """An alphabet split into two character classes.

    Natural text stays within the ``plain`` class, and the runs test counts transitions between the two.
    """

    name: str
    plain: str
    others: str


# Order matters: a token is assigned the first encoding that contains all its characters.
ENCODINGS = (
    Encoding("decimal", "01234", "56789"),
    Encoding("hex", "abcdef", digits),
    Encoding("upper_hex", "ABCDEF", digits),
    Encoding("base32", ascii_uppercase, "234567"),
    Encoding("base36", ascii_lowercase, digits),
    Encoding("upper_base36", ascii_uppercase, digits),
    Encoding("base62", ascii_lowercase, ascii_uppercase + digits),
    Encoding("base64", ascii_lowercase, ascii_uppercase + digits + "+/"),
    Encoding("base64url", ascii_lowercase, ascii_uppercase + digits + "-_"),
    Encoding("mixed", ascii_lowercase, ascii_uppercase + digits + "+/-_"),
)

# Combined z-score exceeded by about 0.1% of random tokens.
RANDOM_Z_THRESHOLD = 4.2

# Natural-text tokens have a combined z-score of at least this factor times sqrt(length), plus or minus one.
NATURAL_TEXT_DEVIATION = 0.9


def with_randomness_test(df: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding`` and a ``p_value`` that is small for random tokens.

    Tokens must have at least two characters. Three z-scores measure the deviation from uniform sampling of the
    alphabet: a chi-squared test on character counts, a runs test, and a lag-1 serial correlation test. The p-value is
    the probability that a natural-text token of the same length deviates this little, so a short token that passes is
    weaker evidence than a long one. Tokens scoring above ``RANDOM_Z_THRESHOLD`` get 1, and null tokens get nulls.
    """
    when_clauses = " ".join(
        f"WHEN translate(token, {literal(plain + others)}, '') = ''"
        f" THEN struct('{name}' AS name, {literal(plain + others)} AS symbols, {len(plain)} AS plain)"
        for name, plain, others in ENCODINGS
    )
    alphabet_df = add_columns_without_inlining(
        df, f"CASE {when_clauses} END AS alphabet"
    )
    decoded_df = add_columns_without_inlining(
        alphabet_df,
        "transform(regexp_extract_all(token, '.', 0), symbol -> instr(alphabet.symbols, symbol) - 1) AS codes",
        "double(length(token)) AS n",
        "double(length(alphabet.symbols)) AS k",
    )
    combined_z = f"sqrt(pow(greatest({_uniformity_z_score()}, 0), 2) + pow({_runs_z_score()}, 2) + pow({_serial_correlation_z_score()}, 2))"
    scored_df = add_columns_without_inlining(decoded_df, f"{combined_z} AS departure")
    p_value = _normal_cdf(f"departure - {NATURAL_TEXT_DEVIATION}d * sqrt(n)")
    return scored_df.selectExpr(
        *df.columns,
        "alphabet.name AS encoding",
        f"if(departure > {RANDOM_Z_THRESHOLD}d, 1d, {p_value}) AS p_value",
    )


def _uniformity_z_score() -> str:
    """Return SQL for the chi-squared statistic (k - 1 degrees of freedom) as a Wilson-Hilferty z-score."""
    count = "n - octet_length(replace(token, symbol))"
    sum_sq = f"aggregate(regexp_extract_all(alphabet.symbols, '.', 0), 0d, (total, symbol) -> total + pow({count}, 2))"
    variance = "(2 / (9 * (k - 1)))"
    return (
        f"(cbrt((k * {sum_sq} / n - n) / (k - 1)) - 1 + {variance}) / sqrt({variance})"
    )


def _runs_z_score() -> str:
    """Return SQL for the z-score of the number of character class transitions, assuming independent draws."""
    transitions = _sum_over_adjacent_pairs(
        "int((codes[at - 1] < alphabet.plain) != (codes[at] < alphabet.plain))"
    )
    probability = "(2 * alphabet.plain / k * (1 - alphabet.plain / k))"
    return f"({transitions} - (n - 1) * {probability}) / sqrt({probability} * (2 * n - 3 - {probability} * (3 * n - 5)))"


def _serial_correlation_z_score() -> str:
    products = _sum_over_adjacent_pairs(
        "(codes[at - 1] - (k - 1) / 2) * (codes[at] - (k - 1) / 2)"
    )
    return f"{products} / ((k * k - 1) / 12 * sqrt(n - 1))"


def _sum_over_adjacent_pairs(term: str) -> str:
    return f"aggregate(sequence(1, int(n) - 1), 0d, (total, at) -> total + {term})"


def _normal_cdf(z: str) -> str:
    """Approximate the normal CDF with the logistic formula of Bowling et al. (2009), as Spark has no error function."""
    return f"1 / (1 + exp(-1.5976d * ({z}) - 0.07056d * pow({z}, 3)))"
