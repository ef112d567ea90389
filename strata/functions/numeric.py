"""Column expressions for parsing published numbers, ratios, rounding and labels.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after commas and outer white space are removed: optional sign,
# digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Text that reads as a number: a decimal with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# (?U) counts no-break and other Unicode spaces too
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer(col: Column) -> Column:
    """Remove leading and trailing white space (any kind, not only blanks)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def clean_number_text(col: Column) -> Column:
    """Published text with every comma and then outer white space removed."""
    return strip_outer(F.regexp_replace(col, ",", ""))


def parse_number(col: Column, strict: bool = False) -> Column:
    """Parse published text such as ``" 1,200.5 "`` to a double.

    Null stays null; text that is not a decimal number after cleaning, such as
    ``(D)``, ``(NA)`` or an empty cell, becomes null, or with ``strict`` fails the query.
    """
    cleaned = clean_number_text(col)
    parsed = F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.cast("double"))
    if strict:
        bad = col.isNotNull() & ~cleaned.rlike(DECIMAL_PATTERN)
        parsed = F.when(bad, F.raise_error(F.concat(F.lit("not a number: "), col))).otherwise(parsed)
    return parsed


def is_unparsable(col: Column) -> Column:
    """True for a non-null cell that does not parse as a decimal number."""
    return col.isNotNull() & ~clean_number_text(col).rlike(DECIMAL_PATTERN)


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when either side is null or the divisor is zero."""
    return F.try_divide(num, den)


def relative_gap(a: Column, b: Column) -> Column:
    """``(a - b) / a``, null on a zero or null ``a``."""
    return F.try_divide(a - b, a)


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even, as NumPy and pandas do.

    ``F.round`` rounds ties away from zero, so it would change rounded features that
    later steps build on.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def threshold_flag(col: Column, threshold: float = 0.0) -> Column:
    """1 when ``col < threshold``, else 0; a null value gives 0."""
    return F.when(col < F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def safe_log(col: Column) -> Column:
    """Natural log; null for null, zero or negative input."""
    return F.when(col > 0, F.ln(col))


def direction(residual: Column) -> Column:
    """'under' when the model under-predicted (residual >= 0), else 'over'."""
    return F.when(residual >= 0, F.lit("under")).when(residual < 0, F.lit("over"))


def signed_label(col: Column, decimals: int = 4) -> Column:
    """Signed fixed-point text such as ``+0.0123`` or ``-0.0040``."""
    return F.format_string(f"%+.{decimals}f", col)


def sex_code(col: Column) -> Column:
    """Numeric sex code used by the height models.

    Exactly ``M`` is 0 and exactly ``F`` is 1 (case and spaces matter); other text
    that reads as a number after trimming outer white space is that number; anything
    else, and null, is null.
    """
    trimmed = strip_outer(col)
    return (
        F.when(col == F.lit("M"), F.lit(0.0))
        .when(col == F.lit("F"), F.lit(1.0))
        .when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))
    )
