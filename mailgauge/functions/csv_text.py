"""Strict parsing of single CSV lines (RFC 4180).

Spark's ``from_csv`` requires one schema for all rows and tolerates malformed quoting. Raw files need
a schema per file and validation of every line.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of line length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def lower_case(text: Column) -> Column:
    """Lowercase text with an ASCII fast path.

    The first call to ``lower`` on each executor spends seconds loading Unicode tables that ASCII text does not need.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER)


def to_number(text: Column) -> Column:
    """Parse a decimal number (exponent optional) or ``NaN``. Return null for other formats, even castable ones."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format. Return null for anything else."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))
