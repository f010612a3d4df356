"""Column expressions that clean and type raw feed text.

Every feed arrives as text. These helpers turn that text into typed values with
built-in Spark expressions only, so they run inside whole-stage codegen and give
the same answer with ANSI mode on or off: anything that cannot be typed becomes
NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and ASCII digits, nothing else.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+$"
# Lenient integer text: optional spaces, optional sign, digits, optional '.' and
# digits, optional spaces. Group 1 is the integer part.
LENIENT_INT_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *$"
# Decimal text: optional spaces, optional sign, digits, optional fraction, optional spaces.
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *$"
# Date text: year-month-day (month and day may have one digit), optionally followed by a time.
DATE_PATTERN = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T][0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2}(?:\.[0-9]+)?)?)?$"

# Flag words, compared after lower-casing and trimming spaces.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL, as an empty CSV field does."""
    return F.nullif(_col(c), F.lit(""))


def digits_only(c: Column | str) -> Column:
    """Delete every character outside ASCII 0-9; NULL stays NULL.

    Signs and decimal points are lost ('-15' -> '15', '12.50' -> '1250'),
    leading zeros stay, and text without digits becomes the empty string.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "")


def title_case(c: Column | str) -> Column:
    """Lower-case everything, then upper-case each letter at the start or after a space.

    A hyphen, apostrophe or tab starts no word, and spaces are kept as they are.
    """
    return F.initcap(_col(c))


def strict_int(c: Column | str) -> Column:
    """The 32-bit integer written as optional sign and digits only, else NULL.

    ' 7', '#8', '1.5' and '3000000000' are NULL.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def lenient_int(c: Column | str) -> Column:
    """Integer part of a number written with optional spaces, sign and fraction, else NULL.

    '007', ' 12', '+7' and '1.5' give 7, 12, 7 and 1; '7x', '1e3', '' and values
    outside the 32-bit range give NULL.
    """
    return F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1).try_cast("int")


def digits_to_int(c: Column | str) -> Column:
    """Repair a noisy key: keep its digits, then read them as a 32-bit integer.

    '#8' gives 8; 'n/a' (no digits) and overflowing digits give NULL.
    """
    return digits_only(c).try_cast("int")


def digits_to_long(c: Column | str) -> Column:
    """Keep the digits of a count and read them as a 64-bit integer; empty gives NULL."""
    return digits_only(c).try_cast("bigint")


def parse_date(c: Column | str) -> Column:
    """The calendar day written as year-month-day, optionally followed by a time, else NULL.

    Month and day may have one digit. Days that do not exist ('2021-02-30'),
    other layouts ('03/04/2021') and words give NULL.
    """
    return F.regexp_extract(_col(c), DATE_PATTERN, 1).try_cast("date")


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 3) -> Column:
    """Decimal number text, outer spaces ignored, rounded half up to `scale` places.

    Text that is not a plain decimal number ('many', '1e3', '4,5') or does not fit
    the precision gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (the form `parse_decimal` reads)."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_flag(c: Column | str) -> Column:
    """true/t/yes/y/1 -> True, false/f/no/n/0 -> False, case and outer spaces ignored; else NULL."""
    word = F.lower(F.trim(_col(c)))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def parse_bit(c: Column | str) -> Column:
    """'1' -> True, '0' -> False, anything else NULL (for digit-only staged flags)."""
    c = _col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def parse_true_false(c: Column | str) -> Column:
    """'true' in any case -> True, 'false' in any case -> False, else NULL."""
    word = F.lower(_col(c))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))


def priority_rank(c: Column | str, ordered_labels: tuple[str, ...]) -> Column:
    """Rank of a label by its position in `ordered_labels` (1-based); other values rank last.

    Labels match exactly, so a different case, extra spaces or NULL rank
    len(ordered_labels) + 1.
    """
    c = _col(c)
    expr = None
    for i, label in enumerate(ordered_labels, start=1):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr.otherwise(F.lit(len(ordered_labels) + 1))


def same_text(a: Column | str, b: Column | str) -> Column:
    """Null-safe equality: two NULLs are equal."""
    return _col(a).eqNullSafe(_col(b))
