"""A battery of randomness tests for encoded strings, in built-in column functions alone.

Each test asks how likely a string's statistic would be if its symbols were drawn independently and uniformly from the
alphabet of its encoding. Keys and tokens are made that way; words, paths and identifiers are not.
"""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.llm.spans import let

# The alphabets of the encodings, the narrowest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# The three classes of symbols: capitals, small letters and the rest.
_CHAR_CLASS_PATTERNS = ("[A-Z]", "[a-z]", "[^A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """The narrowest encoding whose alphabet has all symbols of ``token``, or null."""
    fits = (
        F.when(F.btrim(token, F.lit(alphabet)) == "", name)
        for name, alphabet in ALPHABETS.items()
    )
    return F.coalesce(*fits)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """The p-value of ``token`` under the whole battery: about uniform if it is random, and near 0 if it is structured.

    The four tests are combined by Fisher's method, whose chi-squared tail has a closed form.
    """

    def fisher(half: Column) -> Column:
        return F.exp(-half) * (1 + half * (1 + half / 2 * (1 + half / 3)))

    def battery(alphabet: Column) -> Column:
        tests = [
            symbol_uniformity_p_value(token, alphabet.symbols),
            class_uniformity_p_value(token, alphabet.shares),
            runs_test_p_value(token),
            serial_correlation_p_value(token, alphabet.symbols),
        ]
        return let(
            -sum(F.log(F.greatest(p_value, F.lit(1e-100))) for p_value in tests), fisher
        )

    def described(symbols: str) -> Column:
        shares = [
            len(re.findall(pattern, symbols)) / len(symbols)
            for pattern in _CHAR_CLASS_PATTERNS
        ]
        return F.struct(F.lit(symbols).alias("symbols"), F.lit(shares).alias("shares"))

    return let(
        F.coalesce(
            *(
                F.when(encoding == name, described(ALPHABETS[name]))
                for name in ALPHABETS
            )
        ),
        battery,
    )


def symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """The p-value of Pearson's chi-squared test that all symbols of ``alphabet`` are equally frequent."""
    n, k = _length(token), _length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""), lambda symbol: n - _length(F.replace(token, symbol))
    )
    return _chi_squared_tail(k / n * _power_sum(counts, 2) - n, k - 1)


def class_uniformity_p_value(token: Column, shares: Column) -> Column:
    """The same test with the symbols pooled into classes, which has far more power on short strings."""

    def term(count: Column, share: Column) -> Column:
        return F.zeroifnull(
            F.try_divide(
                F.pow(count - _length(token) * share, 2), _length(token) * share
            )
        )

    statistic = _power_sum(F.zip_with(_count_char_classes(token), shares, term), 1)
    return _chi_squared_tail(statistic, F.size(F.array_remove(shares, 0.0)) - 1)


def runs_test_p_value(token: Column) -> Column:
    """The two-sided p-value of the Wald-Wolfowitz test on runs of one class, given how often each class occurs."""
    n = _length(token)
    runs = F.regexp_count(
        token, F.lit("|".join(f"{pattern}+" for pattern in _CHAR_CLASS_PATTERNS))
    )

    def p_value(counts: Column) -> Column:
        squares = _power_sum(counts, 2)
        cubes = _power_sum(counts, 3)
        variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n * n * n) / (
            n * n * (n - 1)
        )
        deviations = F.try_divide(
            F.abs(runs - (n + 1 - squares / n)), F.sqrt(F.abs(variance))
        )
        return 2 * _normal_tail(F.zeroifnull(deviations))

    return let(_count_char_classes(token), p_value)


def serial_correlation_p_value(token: Column, alphabet: Column) -> Column:
    """The two-sided p-value of the correlation between the values of neighbouring symbols."""
    k = _length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda values: F.transform(
            values, lambda value, at: value * F.get(values, at + 1)
        ),
    )
    total = _power_sum(F.array_compact(products), 1)
    return 2 * _normal_tail(
        F.abs(total) / ((k * k - 1) / 12 * F.sqrt(_length(token) - 1))
    )


def _length(ascii_text: Column) -> Column:
    return F.octet_length(ascii_text).cast("double")


def _count_char_classes(token: Column) -> Column:
    return F.array(
        *(F.regexp_count(token, F.lit(pattern)) for pattern in _CHAR_CLASS_PATTERNS)
    )


def _power_sum(values: Column, power: int) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda total, value: total + F.pow(value, power)
    )


def _normal_tail(deviations: Column) -> Column:
    """The logistic approximation of Bowling et al., 2009, which errs by less than 0.0002."""
    return let(deviations, lambda z: 1 / (1 + F.exp(z * (1.5976 + 0.07056 * z * z))))


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """Closed forms for one and two degrees of freedom, and the Wilson-Hilferty approximation for more."""

    def tail(value: Column) -> Column:
        variance = 2 / (9 * freedom)
        general = _normal_tail(
            (F.cbrt(value / freedom) - 1 + variance) / F.sqrt(variance)
        )
        closed = F.when(freedom == 1, 2 * _normal_tail(F.sqrt(value))).when(
            freedom == 2, F.exp(-value / 2)
        )
        return closed.otherwise(general)

    return let(statistic, tail)
