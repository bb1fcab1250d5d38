"""Secret detection and redaction using only built-in Spark functions, with no shuffle.

Three regex patterns detect secrets with a recognizable format. Randomness tests detect the rest: each long token is
interpreted in the smallest encoding that contains all its characters, then tested for uniformity over that alphabet
(chi-squared), runs above and below the alphabet's midpoint, and serial correlation. The statistics are combined into
the token's distance from random text. For ordinary text this distance grows with length, so a small distance is
evidence against the null hypothesis that the token is ordinary text, especially for a long token. The
Benjamini-Hochberg procedure is applied to the resulting p-values within each document, weighted by token length
(Genovese, Roeder and Wasserman, Biometrika 2006).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.corpus import null_as_empty

FALSE_DISCOVERY_RATE = 0.05
MIN_TOKEN_CHARS = 20
PLACEHOLDER = "[SECRET]"
RANDOM_KIND = "random"


class SecretPattern(NamedTuple):
    """A regex whose first group captures the secret and ends the match. Secrets shorter than `min_chars` are ignored."""

    regex: str
    min_chars: int = 1


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": SecretPattern(r"(AKIA[A-Z0-9]{16,})"),
    "hex": SecretPattern(r"([0-9a-f]{24,})"),
}
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)


class Encoding(NamedTuple):
    """An alphabet in which ordinary text of length n has a distance from random of about `text_distance` * sqrt(n)."""

    alphabet: str
    text_distance: float


# Ordered by alphabet size. Digits are placed between the uppercase and lowercase letters so that the runs test detects
# how rarely ordinary text changes case.
ENCODINGS = {
    "hex": Encoding(digits + "abcdef", 0.8),
    "upper hex": Encoding(digits + "ABCDEF", 0.8),
    "base32": Encoding(ascii_uppercase + "234567", 0.7),
    "base36": Encoding(digits + ascii_lowercase, 0.7),
    "upper base36": Encoding(digits + ascii_uppercase, 0.7),
    "base62": Encoding(ascii_uppercase + digits + ascii_lowercase, 0.85),
    "base64": Encoding(ascii_uppercase + "+" + digits + "/" + ascii_lowercase, 0.85),
    "base64url": Encoding(ascii_uppercase + "-" + digits + "_" + ascii_lowercase, 0.85),
}

# Fewer than 0.1% of random tokens exceed this distance. Above it, a token gets a p-value of 1 regardless of length.
_MAX_RANDOM_DISTANCE = 4.5

# Uppercase, lowercase and camel-case words and plain numbers are not treated as encoded data.
_PLAIN_TOKEN_PATTERN = r"^(?:[A-Z]++|[0-9]++|[a-z]*+(?:[A-Z][a-z]++){0,40})$"

_PREFIX_SUM_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


def find_secret_spans(
    text: Column | str,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> Column:
    """Return an array of (kind, start, end), sorted by start and then in `SECRET_KINDS` order; empty for null text.

    Offsets are zero-based and in code points, with exclusive ends. Each pattern yields its leftmost non-overlapping
    matches, but spans of different kinds may overlap. A random token is omitted if a pattern matched the same span.
    An assignment's span covers only its value, the part to redact. With `whole_matches`, it starts at the key name.
    """
    text = null_as_empty(text)

    def to_sortable_spans(kind: str, matches: Column) -> Column:
        order = F.lit(SECRET_KINDS.index(kind)).alias("order")
        return F.transform(
            matches,
            lambda match: F.struct(
                match["start"].alias("start"), order, match["end"].alias("end")
            ),
        )

    def resolve_kind(span: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), span["order"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def drop_duplicate_random_spans(sorted_spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            preceding = [
                F.get(sorted_spans, index - lag) for lag in range(1, len(SECRET_KINDS))
            ]
            is_duplicate = F.greatest(
                *(
                    (prev["start"] == span["start"]) & (prev["end"] == span["end"])
                    for prev in preceding
                )
            )
            return (
                span["order"] < SECRET_KINDS.index(RANDOM_KIND)
            ) | ~is_duplicate.eqNullSafe(True)

        return F.filter(sorted_spans, should_keep)

    span_arrays = [
        to_sortable_spans(kind, _find_pattern_matches(text, pattern, whole_matches))
        for kind, pattern in SECRET_PATTERNS.items()
    ]
    span_arrays.append(
        to_sortable_spans(RANDOM_KIND, _find_random_tokens(text, false_discovery_rate))
    )
    return F.transform(
        _let(F.sort_array(F.concat(*span_arrays)), drop_duplicate_random_spans),
        resolve_kind,
    )


def redact_spans(
    text: Column | str, spans: Column, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each group of overlapping or adjacent spans with a single `placeholder`. Null text stays null."""
    text = F.col(text) if isinstance(text, str) else text

    def join_gaps(layout: Column) -> Column:
        # With span starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
        def extract_gap(start: Column, index: Column) -> Column:
            length = F.get(layout["ends"], index) - start
            gap_bytes = F.concat(
                F.lit(_BYTE_ORDER_MARK),
                F.substring(layout["points"], 4 * start + 1, 4 * length),
            )
            is_first_or_last = (index == 0) | (index == F.size(layout["ends"]) - 1)
            return F.when(
                is_first_or_last | (length > 0), F.decode(gap_bytes, "UTF-32")
            )

        return F.array_join(F.transform(layout["starts"], extract_gap), placeholder)

    def replace_spans(bound_spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so a substring can be sliced without scanning the preceding text.
        layout = F.struct(
            F.encode(text, "UTF-32").alias("points"),
            F.array_prepend(F.sort_array(bound_spans["end"]), 0).alias("starts"),
            F.array_append(F.sort_array(bound_spans["start"]), F.length(text)).alias(
                "ends"
            ),
        )
        return F.when(F.size(bound_spans) > 0, _let(layout, join_gaps)).otherwise(text)

    return _let(spans, replace_spans)


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace every secret in `text` with a placeholder. Rows with no secrets or with null text are unchanged."""
    return docs.withColumn(
        "text", redact_spans("text", find_secret_spans("text", false_discovery_rate))
    )


def randomness_tests(token: Column) -> Column:
    """Return a struct with the token's encoding and three statistics that are roughly standard normal if it is random.

    The token must have at least two characters. All fields are null if it matches no encoding.
    """
    encoding_candidates = (
        F.when(
            token.rlike(rf"^[{re.escape(alphabet)}]++\z"),
            F.struct(
                F.lit(name).alias("name"),
                F.lit(alphabet).alias("alphabet"),
                F.lit(distance).alias("distance"),
            ),
        )
        for name, (alphabet, distance) in ENCODINGS.items()
    )

    def compute_statistics(encoding: Column, values: Column) -> Column:
        n_chars = F.size(values)
        alphabet_size = F.length(encoding["alphabet"])
        lag_products = F.zip_with(
            F.slice(values, 1, n_chars - 1),
            F.slice(values, 2, n_chars - 1),
            lambda a, b: a * b,
        )
        sign_changes = F.size(F.filter(lag_products, lambda product: product < 0))
        squared_counts = F.transform(
            F.split(encoding["alphabet"], ""),
            lambda char: F.pow(n_chars - F.octet_length(F.replace(token, char)), 2),
        )
        chi_squared = _array_sum(squared_counts) * alphabet_size / n_chars - n_chars
        variance = 2 / (9 * (alphabet_size - 1))
        return F.struct(
            encoding["name"].alias("encoding"),
            (encoding["distance"] * F.sqrt(n_chars)).alias("text_distance"),
            # The cube root makes a chi-squared statistic approximately normal (Wilson and Hilferty, 1931).
            (
                (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance)
                / F.sqrt(variance)
            ).alias("uniformity"),
            F.when(
                encoding.isNotNull(),
                (2 * sign_changes - (n_chars - 1)) / F.sqrt(n_chars - 1),
            ).alias("runs"),
            (
                _array_sum(lag_products)
                / ((alphabet_size * alphabet_size - 1) / 12)
                / F.sqrt(n_chars - 1)
            ).alias("serial"),
        )

    def to_centered_values(encoding: Column) -> Column:
        midpoint = (F.length(encoding["alphabet"]) + 1) / 2
        return F.transform(
            F.split(token, ""),
            lambda char: F.position(char, encoding["alphabet"]) - midpoint,
        )

    return _let(
        F.coalesce(*encoding_candidates),
        lambda encoding: _let(
            to_centered_values(encoding),
            lambda values: compute_statistics(encoding, values),
        ),
    )


def _find_random_tokens(text: Column, false_discovery_rate: float) -> Column:
    """Return the long tokens that the randomness tests classify as random at the given false discovery rate."""
    tokens = _find_pattern_matches(
        text, SecretPattern(rf"([A-Za-z0-9+/_-]{{{MIN_TOKEN_CHARS},}})")
    )
    candidates = F.filter(
        tokens, lambda token: ~token["value"].rlike(_PLAIN_TOKEN_PATTERN)
    )

    def score_token(token: Column) -> Column:
        p_per_char = _let(randomness_tests(token["value"]), _ordinary_text_p_value) / (
            token["end"] - token["start"]
        )
        return F.struct(
            p_per_char.alias("p_per_char"),
            token["start"].alias("start"),
            token["end"].alias("end"),
        )

    def apply_benjamini_hochberg(ranked: Column) -> Column:
        # With weights proportional to length, p / weight <= rank * rate / n_tests reduces to the comparison below.
        def find_significant_ranks(n_chars: Column) -> Column:
            threshold = false_discovery_rate / n_chars
            return F.transform(
                ranked,
                lambda token, index: F.when(
                    token["p_per_char"] <= (index + 1) * threshold, index + 1
                ),
            )

        total_chars = _array_sum(
            F.transform(ranked, lambda token: token["end"] - token["start"])
        )
        return F.slice(
            ranked,
            1,
            F.coalesce(
                F.array_max(_let(total_chars, find_significant_ranks)), F.lit(0)
            ),
        )

    return _let(
        F.sort_array(F.transform(candidates, score_token)), apply_benjamini_hochberg
    )


def _ordinary_text_p_value(tests: Column) -> Column:
    """Return the probability that ordinary text of the same length and encoding is at least this close to random."""
    distance = F.hypot(
        F.greatest(tests["uniformity"], F.lit(0.0)),
        F.hypot(tests["runs"], tests["serial"]),
    )
    z = F.greatest(distance - tests["text_distance"], F.lit(-20.0))
    # Logistic approximation of the normal CDF, accurate to four decimal places (Bowling et al., 2009).
    p_value = 1 / (1 + F.exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))
    return F.when(distance <= _MAX_RANDOM_DISTANCE, p_value).otherwise(1.0)


def _find_pattern_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return an array of (value, start, end) for a pattern's secrets. With `whole_matches`, spans cover the full match."""
    regex = F.lit(pattern.regex)

    def to_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern.regex, 1)
        start = end - F.length(match if whole_matches else value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches,
            F.when(F.size(matches) > 0, _prefix_sums(offset_deltas)).otherwise(
                F.array()
            ),
            to_span,
        )

    spans = _let(F.regexp_extract_all(text, regex, 0), locate_matches)
    return F.filter(spans, lambda span: F.length(span["value"]) >= pattern.min_chars)


def _prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array. Each append copies the array, so long inputs are summed in blocks."""

    def scan(block: Column, offset: Column) -> Column:
        return F.aggregate(
            block,
            F.array().cast("array<int>"),
            lambda acc, x: F.array_append(
                acc, F.coalesce(F.try_element_at(acc, F.lit(-1)), offset) + x
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_with_offsets(running_totals: Column) -> Column:
            return F.zip_with(
                blocks,
                F.slice(F.array_prepend(running_totals, 0), 1, F.size(blocks)),
                scan,
            )

        return F.flatten(
            _let(
                scan(
                    F.transform(blocks, lambda block: _array_sum(block).cast("int")),
                    F.lit(0),
                ),
                scan_with_offsets,
            )
        )

    return _let(_let(numbers, split_into_blocks), scan_blocks)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
