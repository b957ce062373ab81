"""Configuration shared across entity types."""

from datetime import datetime

from pyspark.sql import Column

from kinfold.entities.spec import KeyBlocking
from kinfold.functions import forms
from kinfold.operators import quality
from kinfold.operators.quality import Rule
from kinfold.operators.survivorship import SurvivorshipRule

ADDRESS_COLUMNS = (
    "address_street",
    "address_city",
    "address_state",
    "address_zip5",
    "address_country",
)

POSTAL_AREA_BLOCKING = KeyBlocking(("address_zip5", "address_state"))


def standardized_address_columns() -> dict[str, Column]:
    """Return the standardization expressions for `ADDRESS_COLUMNS`."""
    return {
        "address_street": forms.label("address"),
        "address_city": forms.label("city"),
        "address_state": forms.region("state"),
        "address_zip5": forms.extract_zip5("postal_code"),
        "address_country": forms.region("country"),
    }


def id_rules() -> list[Rule]:
    """Return rules requiring a non-null, non-blank id."""
    return [
        quality.not_null("id_not_null", "id"),
        quality.not_blank("id_not_blank", "id"),
    ]


def record_rules(now: datetime) -> list[Rule]:
    """Return rules requiring an id and, if present, a valid creation date not in the future."""
    return [
        *id_rules(),
        quality.past_date("created_date_valid", "created_date", now.date()),
    ]


def name_rules(name: Column) -> list[Rule]:
    """Return warning rules for names that are null or too short to match on."""
    rules = (
        quality.not_null("name_not_null", name),
        quality.min_length("name_min_length", name, 2),
    )
    return [rule.as_warning() for rule in rules]


def most_frequent_rules(*attributes: str) -> list[SurvivorshipRule]:
    """Return survivorship rules that select each attribute's most frequent value."""
    return [SurvivorshipRule(attribute, "most_frequent") for attribute in attributes]
