"""ZIP codes and their rural flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailgauge.functions import as_column

# The publisher's sentinel for an unknown ZIP, the two flag values in the ZIP list, and their display labels.
UNKNOWN_ZIP = "-1"
RURAL, URBAN = "Yes", "No"
RURAL_LABEL, URBAN_LABEL = "Rural", "Urban"


def pad_zip(code: Column | str) -> Column:
    """Left-pad a ZIP of one to four digits with zeros. Leave other values unchanged."""
    code = as_column(code)
    # The length check short-circuits the regex for nearly every row.
    needs_padding = (F.octet_length(code) < 5) & code.rlike(r"\A[0-9]+\z")
    return F.when(needs_padding, F.lpad(code, 5, "0")).otherwise(code)


def is_known_zip(code: Column | str) -> Column:
    """Return false for ``UNKNOWN_ZIP`` and null for null input, so a filter drops both."""
    return as_column(code) != UNKNOWN_ZIP


def is_five_digits(code: Column | str) -> Column:
    return as_column(code).rlike(r"\A[0-9]{5}\z")


def is_rural(flag: Column | str = "rural_urban") -> Column:
    return as_column(flag) == RURAL


def is_urban(flag: Column | str = "rural_urban") -> Column:
    return as_column(flag) == URBAN


def is_classified(flag: Column | str = "rural_urban") -> Column:
    """Check whether the flag is exactly rural or urban, as opposed to missing or misspelt."""
    return as_column(flag).isin(RURAL, URBAN)


def label_of(flag: Column | str) -> Column:
    """Map a rural or urban flag to its display label. Return null for any other value."""
    return F.when(is_rural(flag), RURAL_LABEL).when(is_urban(flag), URBAN_LABEL)


def label_to_flag(label: Column | str) -> Column:
    label = as_column(label)
    return F.when(label == RURAL_LABEL, RURAL).when(label == URBAN_LABEL, URBAN)


def zones_crossed(origin: Column | str, destination: Column | str) -> Column:
    """Approximate distance as the absolute difference between the first digits of two ZIPs.

    The first digit increases from coast to coast. Return null if either ZIP does not start with a digit.
    """

    def get_zone(code: Column | str) -> Column:
        # A cast would throw and catch an exception for every ZIP that starts with a non-digit.
        digit = F.ascii(pad_zip(code)) - ord("0")
        return F.when(digit.between(0, 9), digit)

    return F.abs(get_zone(origin) - get_zone(destination))
