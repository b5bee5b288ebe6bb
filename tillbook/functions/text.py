"""Padding, trimming and numeric validation for string codes from POS terminals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_chars(text: Column, count: int) -> Column:
    """Return the last ``count`` characters, or the whole string if it is shorter."""
    return F.substring(text, -count, count)


def zero_pad(text: Column, width: int) -> Column:
    """Pad with zeros and keep the rightmost characters; ``lpad`` would keep the leftmost."""
    return last_chars(F.concat(F.lit("0" * width), text), width)


def strip_leading_zeros(text: Column) -> Column:
    """Strip leading zeros. An all-zero string becomes empty."""
    return F.ltrim(text, F.lit("0"))


def product_join_key(code: Column) -> Column:
    """Normalize a product code for joins: uppercase it and trim trailing spaces. Keep accents."""
    return F.upper(F.rtrim(code))


def has_non_digit(text: Column) -> Column:
    """Return whether the string contains anything other than 0-9 after trimming spaces."""
    return F.trim(text).rlike("[^0-9]")


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint, returning null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def exceeds_length(text: Column, max_length: int) -> Column:
    """Return whether the string is longer than ``max_length``, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > max_length


def fingerprint(text: Column) -> Column:
    """Return the full string's SHA-256 digest, to compare long strings without shuffling them."""
    return F.unhex(F.sha2(text, 256))
