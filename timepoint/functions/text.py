"""Parse feed string fields into typed values. Malformed input yields null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    timestamp_seconds,
    translate,
    try_add,
    try_multiply,
    unix_date,
    when,
    zip_with,
)

from timepoint.functions.clock import DAY_SECS, HOUR_SECS

# Valid timestamp range in epoch seconds: 0001-01-01 00:00:00 to 9999-12-31 23:59:59.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799

_SPACE = r"\p{IsWhite_Space}"
_PADDING = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_VISIBLE_ASCII = r"\A[!-~]*+\z"
_UNSIGNED = "[0-9]++"
_INTEGER = "[+-]?[0-9]++"
_DECIMAL = rf"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE]{_INTEGER})?"
_STRICT_TIME_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TIME_PART_PATTERN = f"{_SPACE}*+({_INTEGER}){_SPACE}*+"
_LENIENT_TIME_PATTERN = (
    rf"\A{_TIME_PART_PATTERN}:{_TIME_PART_PATTERN}:{_TIME_PART_PATTERN}(?::|\z)"
)


def strip(col_name: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # Most fields have no whitespace, and checking for it is several times faster than replacing.
    is_visible_ascii = col(col_name).rlike(_VISIBLE_ASCII)
    return when(is_visible_ascii, col(col_name)).otherwise(
        regexp_replace(col_name, _PADDING, "")
    )


def parse_integer(col_name: str) -> Column:
    """Parse a 32-bit integer from an optional sign followed by ASCII digits."""
    return _extract_if_matches(col_name, _INTEGER).try_cast("int")


def parse_position(col_name: str) -> Column:
    """Parse a position within a trip from unsigned ASCII digits."""
    return _extract_if_matches(col_name, _UNSIGNED).try_cast("int")


def parse_stop_sequence(col_name: str) -> Column:
    """Parse a stop sequence as stored in arrivals, defaulting to 0 if it is invalid."""
    return coalesce(parse_position(col_name), lit(0))


def parse_coordinate(col_name: str) -> Column:
    """Parse decimal degrees, rounded exactly to six places; null unless abs(result) < 10,000."""
    number = _extract_if_matches(col_name, _DECIMAL)
    # The double only filters out extreme exponents, which a decimal cast would expand in full.
    magnitude = F.abs(number.try_cast("double"))
    return (
        when(magnitude < 1e-8, "0")
        .when(magnitude < 1e5, number)
        .try_cast("decimal(10,6)")
    )


def parse_compact_date(col_name: str) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    iso_date = regexp_replace(col_name, r"\A(.{4})(.{2})", "$1-$2-")
    return when(col(col_name).rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_service_time(col_name: str) -> Column:
    """Parse ``H:M:S`` into seconds since midnight of the service day.

    Parts may be signed, padded or out of range, so ``25:10:00`` falls on the next day. Extra parts
    are ignored. The common ``HH:MM:SS`` format skips the arbitrary-precision arithmetic.
    """
    time_str = col(col_name)
    hours, minutes, seconds = (
        time_str.substr(start, 2).cast("bigint") for start in (1, 4, 7)
    )
    return when(
        time_str.rlike(_STRICT_TIME_PATTERN), hours * HOUR_SECS + minutes * 60 + seconds
    ).when(
        time_str.rlike(_LENIENT_TIME_PATTERN), _parse_arbitrary_precision_time(time_str)
    )


def _parse_arbitrary_precision_time(time_str: Column) -> Column:
    """Sum the three parts digit by digit, most significant first, so large values cancel exactly.

    Once the sum overflows 64 bits it stays null, since later digits cannot bring it back in range.
    """
    parts = [
        regexp_extract(time_str, _LENIENT_TIME_PATTERN, group) for group in (1, 2, 3)
    ]

    def to_digit_seconds(part: Column, unit: int) -> Column:
        digits = split(lpad(translate(part, "+-", ""), length(time_str), "0"), "")
        units = array_repeat(
            when(part.startswith("-"), -unit).otherwise(unit), length(time_str)
        )
        return zip_with(
            digits, units, lambda digit, signed_unit: digit.cast("int") * signed_unit
        )

    def accumulate(acc: Column, terms: Column) -> Column:
        return try_add(try_multiply(acc, lit(10)), terms["0"] + terms["1"] + terms["2"])

    digit_terms = arrays_zip(*map(to_digit_seconds, parts, (HOUR_SECS, 60, 1)))
    return aggregate(digit_terms, lit(0).cast("bigint"), accumulate)


def service_time_to_timestamp(service_date: Column, offset_secs: Column) -> Column:
    """Return the timestamp ``offset_secs`` after midnight UTC; null outside years 1 to 9999."""
    midnight = unix_date(service_date).cast("bigint") * DAY_SECS
    in_range = offset_secs.between(
        FIRST_EPOCH_SECOND - midnight, LAST_EPOCH_SECOND - midnight
    )
    return when(in_range, timestamp_seconds(midnight + offset_secs))


def _extract_if_matches(col_name: str, pattern: str) -> Column:
    """Return the trimmed value if it fully matches ``pattern``, else null. Stricter than a cast."""
    extracted = regexp_extract(col_name, rf"\A{_SPACE}*+({pattern}){_SPACE}*+\z", 1)
    return nullif(extracted, lit(""))
