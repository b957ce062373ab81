"""Standardization of names, contact details, addresses and codes. Empty results become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    upper,
    when,
)

from kinfold.functions.text import (
    ColumnOrName,
    normalize_nfkc,
    empty_to_null,
    normalize_whitespace,
    title_case,
    trim,
)

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"\+?[1-9][0-9]{1,14}"

# Legal entity suffixes that may end a company name.
LEGAL_SUFFIXES = "INC CORP CORPORATION LTD LIMITED LLC LP LLP PLC PTY SA AG GMBH BV NV CO COMPANY".split()

# Street types and their abbreviations. Expanded only at the end of a line, since "St" elsewhere
# may mean "Saint".
STREET_TYPES = {
    "Street": ("St", "Str"),
    "Avenue": ("Av", "Ave"),
    "Road": ("Rd",),
    "Boulevard": ("Blv", "Blvd"),
    "Drive": ("Dr",),
    "Lane": ("Ln",),
}

# Unit designators and their abbreviations, expanded anywhere in a line.
UNIT_TYPES = {"Apartment": ("Apt",), "Suite": ("Ste",), "Floor": ("Fl", "Flr")}

# Calling codes for countries whose national numbers start with the trunk prefix 0.
TRUNK_PREFIX_CALLING_CODES = {"ZA": "27"}


def normalize_person_name(*parts: ColumnOrName) -> Column:
    """Join name parts with single spaces, preserving case."""
    return empty_to_null(normalize_whitespace(concat_ws(" ", *parts)))


def format_display_name(*parts: ColumnOrName) -> Column:
    """Format a name for display using Unicode normalization and title case."""
    return empty_to_null(
        title_case(normalize_whitespace(normalize_nfkc(concat_ws(" ", *parts))))
    )


def company_name(name: ColumnOrName) -> Column:
    """Uppercase a company name and strip punctuation and one trailing legal suffix."""
    cleaned = normalize_whitespace(translate(upper(name), ".,;:", ""))
    return empty_to_null(
        regexp_replace(cleaned, rf"(?:\A| )(?:{'|'.join(LEGAL_SUFFIXES)})\z", "")
    )


def email(address: ColumnOrName) -> Column:
    """Trim and lowercase an email address."""
    return empty_to_null(lower(trim(address)))


def phone(number: ColumnOrName, calling_code: str = "1") -> Column:
    """Strip punctuation and convert ten-digit national numbers to international format.

    Eleven-digit numbers starting with 1 get a leading "+"; other numbers get no prefix.
    """
    cleaned = regexp_replace(number, "[^0-9+]", "")
    prefix = (
        when(cleaned.startswith("+"), "")
        .when(length(cleaned) == 10, f"+{calling_code}")
        .when((length(cleaned) == 11) & cleaned.startswith("1"), "+")
        .otherwise("")
    )
    return empty_to_null(concat(prefix, cleaned))


def normalize_trunk_phone(number: ColumnOrName, calling_code: str) -> Column:
    """Convert a number to international format, replacing a leading 0 with the calling code."""
    digits = empty_to_null(regexp_replace(number, "[^0-9]", ""))
    return concat(lit("+"), regexp_replace(digits, r"\A0", calling_code))


def normalize_phone_for_country(number: ColumnOrName, country: Column) -> Column:
    """Convert a number to international format using the dialling rules of each row's country."""
    result = phone(number)
    for country_code, calling_code in TRUNK_PREFIX_CALLING_CODES.items():
        result = when(
            country == country_code, normalize_trunk_phone(number, calling_code)
        ).otherwise(result)
    return result


def label(text: ColumnOrName) -> Column:
    """Normalize whitespace and uppercase a street, city, product name or manufacturer."""
    return empty_to_null(upper(normalize_whitespace(text)))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a code such as a ticker or SKU."""
    return empty_to_null(upper(trim(text)))


def normalize_alphanumeric_code(text: ColumnOrName) -> Column:
    """Strip non-alphanumeric characters and uppercase, for codes with inconsistent separators."""
    return empty_to_null(upper(regexp_replace(text, r"[^\p{L}\p{N}]", "")))


def normalize_identifier(text: ColumnOrName) -> Column:
    """Trim an identifier, preserving case and leading zeros."""
    return empty_to_null(trim(text))


def region(text: ColumnOrName) -> Column:
    """Trim a state or country, and uppercase it if it is a two-letter code."""
    trimmed = trim(text)
    return empty_to_null(when(length(trimmed) == 2, upper(trimmed)).otherwise(trimmed))


def extract_zip5(postal_code: ColumnOrName) -> Column:
    """Extract the first five consecutive digits of a postal code."""
    return empty_to_null(regexp_extract(postal_code, "[0-9]{5}", 0))


def format_display_street(street: ColumnOrName) -> Column:
    """Format a street address for display by normalizing Unicode and expanding abbreviations."""
    word_char = r"[\p{L}\p{N}_]"
    line = normalize_whitespace(normalize_nfkc(street))
    for abbreviation_map, anchor in ((STREET_TYPES, r"\z"), (UNIT_TYPES, "")):
        for word, abbreviations in abbreviation_map.items():
            # Put the initial before the lookbehind so the regex rejects most positions quickly.
            initial = word[0]
            suffixes = "|".join(abbr[1:] for abbr in abbreviations)
            pattern = (
                rf"{initial}(?<!{word_char}{initial})(?:{suffixes})(?!{word_char})"
            )
            line = regexp_replace(line, rf"{pattern}\.?{anchor}", word)
    return empty_to_null(line)
