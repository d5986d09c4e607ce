"""Spark expressions that test whether a token was drawn uniformly from the alphabet of its encoding.

The three tests come from Knuth, The Art of Computer Programming, volume 2, section 3.3.2. A small p-value indicates
a structured token, such as a word, name or path, rather than a randomly generated key.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.llm.expressions import index_range, let, total

# (pattern, alphabet) pairs; the first match wins. The single-case alphanumeric patterns require a digit, so that a
# plain word is tested against a larger alphabet of which it uses only a small subset.
ENCODINGS = (
    ("[0-9]+", digits),
    ("[0-9a-f]+", digits + "abcdef"),
    ("[0-9A-F]+", digits + "ABCDEF"),
    ("[A-Z]*+[A-Z2-7]+", ascii_uppercase + "234567"),
    ("[a-z]*+[a-z0-9]+", digits + ascii_lowercase),
    ("[A-Z]*+[A-Z0-9]+", digits + ascii_uppercase),
    ("[A-Za-z0-9]+", ascii_uppercase + ascii_lowercase + digits),
    (".+", ascii_uppercase + ascii_lowercase + digits + "+/"),
)

# The frequencies of these classes identify natural text even in tokens too short for a per-symbol histogram.
CHARACTER_CLASSES = ("[aeiou]", "[b-df-hj-np-tv-z]", "[A-Z]", "[^A-Za-z]")

# Normal tail approximation from Abramowitz and Stegun, formula 26.2.16.
_TAIL_SCALE = 0.33267
_TAIL_COEFFICIENTS = (0.4361836, -0.1201676, 0.9372980)

MIN_P_VALUE = 1e-30


def randomness_p_value(token: Column) -> Column:
    """Return the combined p-value of all tests: the probability that a random token is at least this structured.

    The runs and serial correlation tests are dependent, so the smaller of their p-values is doubled (Bonferroni
    correction). Fisher's method then combines it with the p-values of the two uniformity tests.
    """

    def combine_p_values(p_values: Column) -> Column:
        order_p_value = F.least(
            F.lit(1.0), 2 * F.least(p_values["runs"], p_values["serial"])
        )
        product = F.greatest(
            p_values["symbols"] * p_values["classes"] * order_p_value,
            F.lit(MIN_P_VALUE),
        )
        return let(
            -F.log(product),
            lambda x: F.least(F.lit(1.0), F.exp(-x) * (1 + x + x * x / 2)),
        )

    return let(run_randomness_tests(token), combine_p_values)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of ``symbols``, ``classes``, ``runs`` and ``serial`` p-values. Requires at least two symbols."""

    def run_tests(chars: Column, alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet)
        return let(
            F.transform(
                F.split(chars, ""),
                lambda symbol: F.position(symbol, alphabet) - (alphabet_size + 1) / 2,
            ),
            lambda centred: F.struct(
                _symbol_uniformity_test(centred, alphabet_size).alias("symbols"),
                _class_uniformity_test(chars, alphabet).alias("classes"),
                _runs_test(centred).alias("runs"),
                _serial_correlation_test(centred, alphabet_size).alias("serial"),
            ),
        )

    # Convert URL-safe base64 to standard base64 and strip the padding, which carries no information.
    normalised = F.translate(token, "-_=", "+/")
    return let(
        normalised,
        lambda chars: let(
            infer_alphabet(chars), lambda alphabet: run_tests(chars, alphabet)
        ),
    )


def infer_alphabet(token: Column) -> Column:
    """Return the alphabet of the narrowest encoding that could have produced the token."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^{pattern}$"), alphabet)
            for pattern, alphabet in ENCODINGS
        )
    )


def _symbol_uniformity_test(values: Column, alphabet_size: Column) -> Column:
    """Run Pearson's chi-squared test on symbol counts. Two-sided, since overly even counts are also non-random."""
    counts = F.transform(
        F.array_distinct(values),
        lambda symbol: F.size(F.filter(values, lambda x: x == symbol)),
    )
    sum_squares = total(F.transform(counts, lambda count: F.pow(count, 2)), 0.0)
    upper_tail = _chi_squared_tail(
        sum_squares * alphabet_size / F.size(values) - F.size(values), alphabet_size - 1
    )
    return let(upper_tail, lambda tail: 2 * F.least(tail, 1 - tail))


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on the counts of each character class present in the alphabet."""

    def compute_term(char_class: str) -> Column:
        expected = (
            F.regexp_count(alphabet, F.lit(char_class))
            / F.length(alphabet)
            * F.length(token)
        )
        return F.try_divide(
            F.pow(F.regexp_count(token, F.lit(char_class)) - expected, 2), expected
        )

    def compute_p_value(terms: Column) -> Column:
        return F.when(
            F.size(terms) > 1, _chi_squared_tail(total(terms, 0.0), F.size(terms) - 1)
        ).otherwise(1.0)

    return let(
        F.array_compact(F.array(*map(compute_term, CHARACTER_CLASSES))), compute_p_value
    )


def _runs_test(centred: Column) -> Column:
    """Test runs above and below the alphabet midpoint. In a random token, each step ends a run with probability 1/2."""
    n_pairs = F.size(centred) - 1
    sign_changes = F.size(
        F.filter(index_range(n_pairs), lambda i: centred[i] * centred[i + 1] < 0)
    )
    return F.least(
        F.lit(1.0),
        2
        * _normal_tail((F.abs(sign_changes - n_pairs / 2) - 0.5) / F.sqrt(n_pairs / 4)),
    )


def _serial_correlation_test(centred: Column, alphabet_size: Column) -> Column:
    """Test the lag-1 autocorrelation of the symbols, using the mean and variance of the alphabet."""
    n_pairs = F.size(centred) - 1
    sum_products = total(
        F.transform(index_range(n_pairs), lambda i: centred[i] * centred[i + 1]), 0.0
    )
    return 2 * _normal_tail(
        F.abs(sum_products)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / F.sqrt(n_pairs)
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the cube-root normal approximation (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        a1, a2, a3 = _TAIL_COEFFICIENTS
        tail_probability = (
            F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * t * (a1 + t * (a2 + t * a3))
        )
        return F.abs((z < 0).cast("double") - tail_probability)

    return let(z_score, approximate_tail)
