"""Column expressions that split and type the fields of a raw ping line.

Everything here is a built-in Spark expression, so typing stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time a ping was received: yyyy/M/d H:mm, with 1-2 digit month, day and
# hour and a 2-digit minute.
RECEIVED_TIME_PATTERN = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2})\z"

# An ISO minute as written in message payloads: yyyy-MM-ddTHH:mm.
ISO_MINUTE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})\z"


def split_fields(line: Column) -> Column:
    """Split a line on every comma, without quoting, dropping trailing empty fields."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def field(fields: Column, position: int) -> Column:
    """The field at ``position`` (0-based), or null when the line is shorter."""
    return F.get(fields, position)


# Characters a decimal number may hold apart from the words NaN and Infinity:
# digits, point, exponent mark, signs and white space.
_NUMBER_CHARS = "0123456789.eE+- \t\n\r\f\u000b"


def _number_words(text: Column) -> Column:
    """What is left of ``text`` once the characters of a plain decimal number are removed."""
    return F.translate(text, _NUMBER_CHARS, "")


def decimal_value(text: Column) -> Column:
    """Parse a decimal number (exponent, NaN and Infinity allowed); null if it is not one.

    ``try_cast`` checks the syntax; the character test rejects the extra forms
    it would accept (``inf``, ``nan``, a ``d`` or ``f`` suffix). Both are cheap
    per-character scans, unlike a regular expression.
    """
    return F.when(_number_words(text).isin("", "NaN", "Infinity"), text.try_cast("double"))


def finite_decimal_value(text: Column) -> Column:
    """Parse a finite decimal number; null for anything else, NaN and Infinity included."""
    value = F.when(_number_words(text) == "", text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def integer_value(text: Column) -> Column:
    """Parse a 32-bit whole number with optional sign and surrounding white space; null otherwise."""
    return text.try_cast("int")


def received_time(text: Column) -> Column:
    """Parse ``yyyy/M/d H:mm`` into a zone-less timestamp; null unless a real calendar time."""
    return _pattern_time(text, RECEIVED_TIME_PATTERN)


def iso_minute_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` into a zone-less timestamp; null unless a real calendar time."""
    return _pattern_time(text, ISO_MINUTE_PATTERN)


def _pattern_time(text: Column, pattern: str) -> Column:
    # One cast reads the whole time; taking it apart first would split the text anew for each of its parts.
    return F.when(text.rlike(pattern), F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))


def clock_seconds(ts: Column) -> Column:
    """Whole seconds of a zone-less timestamp since 1970, for differences that no time zone can bend."""
    return F.unix_date(ts.cast("date")).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def iso_minute_text(ts: Column) -> Column:
    """Write a zone-less timestamp as ``yyyy-MM-ddTHH:mm``.

    Casting a zone-less timestamp to text never consults the session time zone,
    so the result is the same in every session.
    """
    return F.replace(F.substring(ts.cast("string"), 1, 16), F.lit(" "), F.lit("T"))


def number_text(value: Column) -> Column:
    """Decimal text of a double, as stored in the serving table."""
    return value.cast("string")
