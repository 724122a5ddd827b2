"""Scalar column expressions: whitespace trimming, strict number parsing, label cleaning and
partition-independent seeded randomness. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A decimal integer: optional sign and digits only.
DECIMAL_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike SQL trim)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_finite_double(c) -> Column:
    """Trimmed text parsed as a finite decimal number, else null (hex, words, NaN, empty fail)."""
    s = strip_ws(c)
    parsed = F.when(s.rlike(DECIMAL_NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(parsed) < F.lit(float("inf")), parsed)


def parse_decimal_long(c) -> Column:
    """Trimmed text parsed as a decimal integer, else null (hex such as 0x000b fails)."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_INTEGER_PATTERN), s.try_cast("bigint"))


def flag_label(c) -> Column:
    """A 0/1 label from a textual or numeric flag: 1 when it parses to exactly 1, else 0."""
    v = parse_finite_double(_col(c).cast("string"))
    return F.when(v == 1.0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def clean_attack_name(c) -> Column:
    """Trim, remove every trailing dot, trim again and lower-case an attack name."""
    return F.lower(strip_ws(F.regexp_replace(strip_ws(c), r"\.+$", "")))


def seeded_uniform(seed, purpose: str, *keys) -> Column:
    """A uniform draw in [0, 1) from md5(seed:purpose:key...), identical on any partitioning.

    The first 13 hex digits of the digest (52 bits) are divided by 2^52."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(2 ** 52))


def safe_div(num, den, default=0.0) -> Column:
    """num / den, or the default when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(_col(num), _col(den)), F.lit(default))


def clip01(c) -> Column:
    """Clip to [0, 1]."""
    return F.least(F.greatest(_col(c), F.lit(0.0)), F.lit(1.0))
