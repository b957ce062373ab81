"""Supplier entity configuration: organisations ingested as JSON and matched on contact person."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from kinfold.entities import common
from kinfold.entities.spec import EntitySpec
from kinfold.functions import forms
from kinfold.functions.text import is_not_blank
from kinfold.operators.fuzzy import MatchRule
from kinfold.operators.survivorship import SurvivorshipRule

# Expected keys in a supplier message. All values are strings.
MESSAGE_FIELDS = (
    "id company_name ticker duns_number sic_code naics_code address city state postal_code "
    "country website contact_name contact_email contact_phone created_date updated_at"
).split()

SURVIVORSHIP = (
    SurvivorshipRule("company_name_std", "longest"),
    SurvivorshipRule("full_name_std", "longest"),
    SurvivorshipRule("email_std", "most_recent"),
    SurvivorshipRule("phone_std", "most_recent"),
)


def message_checks() -> dict[str, Column]:
    """Return the ordered validation checks for a parsed message, keyed by failure reason."""
    return {
        "malformed": ~col("_malformed"),
        "missing_id": is_not_blank("id"),
        "missing_name": isnotnull("company_name"),
    }


def build_spec() -> EntitySpec:
    """Build the entity resolution spec for suppliers."""
    return EntitySpec(
        name="supplier",
        schema=StructType.fromDDL("id string not null, updated_at timestamp"),
        quality_rules=[
            *common.id_rules(),
            *common.name_rules(forms.label("company_name")),
        ],
        forms={
            "company_name_std": forms.company_name("company_name"),
            "full_name_std": forms.normalize_person_name("contact_name"),
            "email_std": forms.email("contact_email"),
            "phone_std": forms.phone("contact_phone"),
            **common.standardized_address_columns(),
        },
        blocking=common.POSTAL_AREA_BLOCKING,
        match_rule=MatchRule(("full_name_std", "email_std"), 0.85),
        survivorship=SURVIVORSHIP,
        row_key="message_id",
    )
