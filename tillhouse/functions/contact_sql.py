"""Name and phone parsing for the customer dimension.

Each function takes and returns a SQL expression string, so the same logic is shared by
`selectExpr` in the jobs and the catalog view definitions. All expressions propagate nulls.
"""


def first_name(name: str) -> str:
    """Extract the text before the first space."""
    return f"split_part({name}, ' ', 1)"


def last_name(name: str) -> str:
    """Extract the second space-delimited token, or '' for a single-word name."""
    return f"split_part({name}, ' ', 2)"


def extract_digits(text: str) -> str:
    """Remove all characters except 0-9."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def digits_before_extension(phone: str) -> str:
    """Extract the digits before the extension marker (a lowercase x), or all digits if there is no marker."""
    return extract_digits(f"substring_index({phone}, 'x', 1)")


def extract_extension(phone: str) -> str:
    """Extract the text after the first extension marker, or null if there is no marker."""
    return f"substring({phone}, nullif(instr({phone}, 'x'), 0) + 1)"


def phone_from_digits(digits: str) -> str:
    """Format the last ten digits as AAA-EEE-LLLL. Shorter input yields overlapping groups; empty input yields '--'."""
    area, exchange, line = (f"substring({digits}, -{length})" for length in (10, 7, 4))
    return f"concat(left({area}, 3), '-', left({exchange}, 3), '-', {line})"


def phone_with_extension(phone: str) -> str:
    """Format the number before the extension marker. Return '--' if there is no marker."""
    return phone_from_digits(extract_digits(f"left({phone}, instr({phone}, 'x'))"))


def phone_without_extension(phone: str) -> str:
    """Format the phone number, assuming it has no extension."""
    return phone_from_digits(extract_digits(phone))


def format_phone(phone: str) -> str:
    """Format the phone number, ignoring any extension."""
    return phone_from_digits(digits_before_extension(phone))


def phone_extension(phone: str) -> str:
    """Return the extension unchanged if it has at least two characters, else null."""
    return f"CASE WHEN length({extract_extension(phone)}) >= 2 THEN {extract_extension(phone)} END"
