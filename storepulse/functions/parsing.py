"""Strict parsers for log fields. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last second of 2099; later timestamps are treated as clock or unit errors.
MAX_EPOCH_SECONDS = 4_102_444_799

_YEAR_AND_TIME_PATTERN = (
    "(19[7-9][0-9]|20[0-9]{2}):([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DATETIME_PATTERN = rf"\A[0-9][0-9]/[0-9][0-9]/{_YEAR_AND_TIME_PATTERN}\z"

# Fast-path patterns for common values that a regex alone can validate: too short to overflow, and no leap days.
SIMPLE_INTEGER_PATTERN = "-?[0-9]{1,18}"
SIMPLE_EPOCH_PATTERN = "[0-3][0-9]{9}"
SIMPLE_DATETIME_PATTERN = f"(?!29/02|30/02|31/(0[2469]|11))(0[1-9]|[12][0-9]|3[01])/(0[1-9]|1[0-2])/{_YEAR_AND_TIME_PATTERN}"


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. A plain cast would also accept padded text."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds as a timestamp between 1970 and 2099."""
    seconds = parse_long(text)
    return F.timestamp_seconds(F.when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))


def parse_datetime(text: Column, zone: str = "UTC") -> Column:
    """Parse a valid ``dd/MM/yyyy:HH:mm:ss`` datetime between 1970 and 2099, interpreted in ``zone``."""
    zoned_text = F.when(
        text.rlike(_DATETIME_PATTERN), F.concat(text, F.lit(f" {zone}"))
    )
    return F.try_to_timestamp(zoned_text, F.lit("dd/MM/yyyy:HH:mm:ss VV"))


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value)
