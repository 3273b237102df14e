"""Tests that secret detection matches Python regexes and distinguishes random tokens from human-written ones.

All credentials in this module are fake.
"""

import math
import random
import re
from collections import defaultdict
from itertools import pairwise
from statistics import NormalDist, mean, pvariance

import pytest

from skyferry.llm.randomness import (
    ENCODINGS,
    RANDOM_Z_THRESHOLD,
    NATURAL_TEXT_DEVIATION,
    with_randomness_test,
)
from skyferry.llm.secrets import find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, sort_rows, assign_random_ids

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
NAME_PARTS = "get user account manager default request handler factory service index name value read file".split()


def find_secrets_by_regex(text, whole_matches=False):
    matches = (
        (
            match.start(0 if whole_matches else group),
            pattern_index,
            kind,
            match.end(group),
        )
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, stop) for start, _, kind, stop in sorted(matches)]


def generate_random_token(rng, encoding, length):
    return "".join(rng.choices(encoding.plain + encoding.others, k=length))


def generate_identifier(rng):
    parts = rng.choices(NAME_PARTS, k=rng.randrange(6, 9))
    return rng.choice(
        [
            "".join(parts),
            "".join(map(str.title, parts)),
            "_".join(parts).upper(),
            "/".join(parts),
        ]
    )


def test_pattern_based_spans_match_regex_reference(spark):
    rng = random.Random(7)
    fragments = [
        *[
            "token",
            "PassWord",
            "api_key",
            "apikey",
            "secret",
            "ſecret",
            "toKen",
            "=",
            ": ",
            " ",
            '"',
            "'",
            "\n",
        ],
        *["AKIA", "MADEUP1", "0123abcd", "deadbee", "f", "x.y-z_+/", "é", "\U0001f511"],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        "token: secret: made-up-value-1",
        "token=" + "a" * 11,
        "token=" + "a" * 12,
    ]
    texts += ["AKIA" + "A" * 13, "AKIA" + "A" * 14]
    rows = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *texts,
            "\U0001f600 0123456789abcdef " * 5000,
            "f" * 100_000,
        ],
    )
    rows += [(None, texts[-1]), (rows[-1][0], texts[-3])]
    scanned_rows = find_secrets(create_df(spark, rows + rows[-9:])).collect()
    actual = (
        (
            row.doc_id,
            [tuple(secret[:3]) for secret in row.secrets if secret.kind != "random"],
        )
        for row in scanned_rows
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_secrets_by_regex(text)) for doc_id, text in rows
    )


def test_detects_random_tokens_and_ignores_human_written_tokens(spark):
    rng = random.Random(8)
    random_tokens = [
        generate_random_token(rng, encoding, rng.randrange(32, 65))
        for encoding in ENCODINGS
        for _ in range(20)
    ]
    nonrandom_tokens = [generate_identifier(rng) for _ in range(600)]
    nonrandom_tokens += ["abcdefghijklmnopqrstuvwxyz0123456789", "ab12" * 10, "0" * 40]
    rows = [
        (doc_id, f"é {token}, and more")
        for doc_id, token in enumerate(random_tokens + nonrandom_tokens)
    ]
    flagged = {
        row.doc_id: (secret.start, secret.stop)
        for row in find_secrets(create_df(spark, rows)).collect()
        for secret in row.secrets
        if secret.kind == "random"
    }
    true_positives = [
        doc_id
        for doc_id, token in enumerate(random_tokens)
        if flagged.get(doc_id) == (2, 2 + len(token))
    ]
    assert len(true_positives) >= 0.9 * len(random_tokens)
    assert len(flagged) - len(true_positives) <= 0.05 * len(flagged)


def test_infers_encoding_and_gives_longer_tokens_lower_p_values(spark):
    rng = random.Random(9)
    rows = [
        (encoding.name, generate_random_token(rng, encoding, 600))
        for encoding in ENCODINGS
    ]
    rows += [("short", rows[6][1][:20]), ("none", None)]
    tokens_df = spark.createDataFrame(rows, "name string, token string")
    results = {row.name: row for row in with_randomness_test(tokens_df).collect()}
    assert all(
        results[name].encoding == name and results[name].p_value < 1e-20
        for name, _, _ in ENCODINGS
    )
    assert results["short"].p_value > 1e-6
    assert results["none"].encoding is results["none"].p_value is None


def test_multiple_testing_correction_is_applied_per_length_bucket(spark):
    short_token, long_token = (
        generate_random_token(random.Random(length), ENCODINGS[6], length)
        for length in (20, 40)
    )

    def get_detected_lengths(word_count):
        scanned_df = find_secrets(
            create_df(
                spark,
                [
                    (1, f"{short_token} {long_token}"),
                    (2, "internationalization " * word_count),
                ],
            )
        )
        return [
            secret.stop - secret.start
            for row in scanned_df.collect()
            for secret in row.secrets
        ]

    assert get_detected_lengths(0) == [20, 40]
    assert get_detected_lengths(3000) == [40]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_df(spark, [])).collect() == []


def p_value_from_the_definitions(token):
    encoding = next(
        encoding
        for encoding in ENCODINGS
        if set(token) <= set(encoding.plain + encoding.others)
    )
    alphabet = encoding.plain + encoding.others
    n = len(token)
    expected = n / len(alphabet)
    dof = len(alphabet) - 1
    chi_squared = sum(
        (token.count(symbol) - expected) ** 2 / expected for symbol in alphabet
    )
    wilson_hilferty = NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))
    uniformity_z = wilson_hilferty.zscore(math.cbrt(chi_squared / dof))

    p_plain = len(encoding.plain) / len(alphabet)
    p_transition = 2 * p_plain * (1 - p_plain)
    p_two_transitions = p_plain * (1 - p_plain)
    variance = (n - 1) * p_transition * (1 - p_transition) + 2 * (n - 2) * (
        p_two_transitions - p_transition**2
    )
    transitions = sum(
        (a in encoding.plain) != (b in encoding.plain) for a, b in pairwise(token)
    )
    runs_z = NormalDist((n - 1) * p_transition, math.sqrt(variance)).zscore(transitions)

    codes = range(len(alphabet))
    centred = [alphabet.index(symbol) - mean(codes) for symbol in token]
    correlation = mean(a * b for a, b in pairwise(centred)) / pvariance(codes)
    combined_z = math.hypot(
        max(uniformity_z, 0), runs_z, correlation * math.sqrt(n - 1)
    )
    return (
        1.0
        if combined_z > RANDOM_Z_THRESHOLD
        else NormalDist(NATURAL_TEXT_DEVIATION * math.sqrt(n)).cdf(combined_z)
    )


def test_p_values_and_detections_match_reference(spark):
    rng, fdr = random.Random(10), 0.05
    random_tokens = [
        generate_random_token(rng, rng.choice(ENCODINGS), rng.randrange(20, 70))
        for _ in range(200)
    ]
    mixed_tokens = [
        generate_identifier(rng)[: rng.randrange(14, 24)]
        + token[: rng.randrange(6, 20)]
        for token in random_tokens
    ]
    tokens = (
        random_tokens + mixed_tokens + [generate_identifier(rng) for _ in range(600)]
    )
    scored_rows = with_randomness_test(
        spark.createDataFrame(list(enumerate(tokens)), "doc_id long, token string")
    ).collect()
    assert [row.p_value for row in scored_rows] == pytest.approx(
        list(map(p_value_from_the_definitions, tokens)), abs=2e-4
    )

    length_buckets = defaultdict(list)
    expected_ids = set()
    for row in scored_rows:
        rounded_p_value = 10 ** (
            -math.floor(-20 * math.log10(row.p_value + 1e-50)) / 20
        )
        length_buckets[int(2 * math.log2(len(row.token)))].append(
            (rounded_p_value, row.doc_id)
        )
    for ranked in map(sorted, length_buckets.values()):
        significant_ranks = [
            rank
            for rank, (p_value, _) in enumerate(ranked, 1)
            if p_value <= fdr * rank / len(ranked)
        ]
        expected_ids.update(
            doc_id for _, doc_id in ranked[: max(significant_ranks, default=0)]
        )
    flagged_df = find_secrets(create_df(spark, enumerate(tokens)), fdr).where(
        "exists(secrets, it -> it.kind = 'random')"
    )
    assert {row.doc_id for row in flagged_df.collect()} == expected_ids
    assert 0 < len(expected_ids) < sum(row.p_value <= fdr for row in scored_rows)
