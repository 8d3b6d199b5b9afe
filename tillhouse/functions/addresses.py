"""Column expressions for postal and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    upper,
    when,
)

# Domain for derived emails, accepted province spellings, and apartment or suite designators.
EMAIL_DOMAIN = "@email.com"
PROVINCE_NAMES = ("Québec", "QC")
UNIT_DESIGNATORS = ("Suite", "Apt.")

_TRAILING_POSTAL_CODE = r"([A-Za-z][0-9][A-Za-z] ?[0-9][A-Za-z][0-9]) *\z"


def derive_email(name: Column) -> Column:
    """Build an email address by removing all Unicode whitespace from the name and appending `EMAIL_DOMAIN`."""
    return concat(regexp_replace(name, r"\p{IsWhite_Space}+", ""), lit(EMAIL_DOMAIN))


def street_address(address: Column) -> Column:
    """Return the address on one line if it is in Québec (exact spelling) and has no unit designator, else null."""
    is_accepted = _contains_any(address, PROVINCE_NAMES) & ~_contains_any(
        address, UNIT_DESIGNATORS
    )
    return when(is_accepted, replace(address, lit("\n"), lit(", ")))


def postal_code(address: Column) -> Column:
    """Extract the trailing postal code, uppercased and without spaces, or null if there is none."""
    return upper(replace(regexp_substr(address, lit(_TRAILING_POSTAL_CODE)), lit(" ")))


def house_number(address: Column) -> Column:
    """Extract the leading digits of the address, or null if there are none."""
    return regexp_substr(address, lit("^[0-9]+"))


def _contains_any(text: Column, substrings: tuple[str, ...]) -> Column:
    has_match = lit(False)
    for substring in substrings:
        has_match |= text.contains(substring)
    return has_match
