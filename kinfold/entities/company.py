"""Company entity configuration: organisations matched on name, street and postal code."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, lower, substring
from pyspark.sql.types import StructType

from kinfold.entities import common
from kinfold.entities.spec import EntitySpec, SortedNeighborhoodBlocking
from kinfold.functions import forms
from kinfold.functions.similarity import soundex
from kinfold.operators.blocking import block_key
from kinfold.operators.dedup import DedupKey
from kinfold.operators.enrichment import Lookup
from kinfold.operators.features import Feature
from kinfold.operators.fuzzy import MatchRule
from kinfold.operators.survivorship import SurvivorshipRule

SCHEMA = "id string not null, company_name string not null, created_date date, updated_at timestamp"

IDENTIFIERS = ("duns_number", "sic_code", "naics_code", "website")
SILVER_COLUMNS = (
    "id",
    "row_no",
    "company_name_std",
    "ticker_std",
    *IDENTIFIERS,
    *common.ADDRESS_COLUMNS,
    "updated_at",
)

NAME_NEIGHBORHOOD_BLOCKING = SortedNeighborhoodBlocking("company_name_std", window=200)
MATCH_RULE = MatchRule(
    ("company_name_std", "address_street", "address_zip5"), 0.90, (0.5, 0.3, 0.2)
)

FEATURES = (
    Feature("string", "company_name_std", "name_"),
    Feature("phonetic", "company_name_std", "name_"),
    Feature("string", "address_street", "street_"),
    Feature("categorical", "address_state", "state_"),
    Feature("categorical", "address_zip5", "zip_"),
    Feature("categorical", "sic_code", "sic_"),
    Feature("categorical", "duns_number", "duns_"),
)

# When classifier predictions drive merges, missing values must not count as agreement.
CONSERVATIVE_FEATURES = (
    Feature("optional_string", "company_name_std", "name_"),
    Feature("optional_string", "address_street", "street_"),
    Feature("digits", "address_street", "house_"),
    *(
        Feature("optional_code", name, f"{name}_")
        for name in (*IDENTIFIERS, "ticker_std", "address_zip5", "address_state")
    ),
)

# Fields shown to a match judge, and fields used to build embeddings.
DISPLAY_FIELDS = ("company_name_std", "address_street", "address_zip5", "duns_number")
EMBEDDING_FIELDS = ("company_name_std", "address_street")

SURVIVORSHIP = (
    SurvivorshipRule("company_name_std", "longest"),
    SurvivorshipRule("ticker_std", "most_recent"),
    SurvivorshipRule("duns_number", "most_recent"),
    SurvivorshipRule("website", "most_recent"),
    SurvivorshipRule("sic_code", "most_frequent"),
    SurvivorshipRule("address_street", "most_complete", completeness_of=SILVER_COLUMNS),
    *common.most_frequent_rules("address_city", "address_state", "address_country"),
)


def standardized_columns() -> dict[str, Column]:
    """Return the standardization expressions for raw company records."""
    return {
        "company_name_std": forms.company_name("company_name"),
        "ticker_std": forms.normalize_code("ticker"),
        **{name: forms.normalize_identifier(name) for name in IDENTIFIERS},
        **common.standardized_address_columns(),
    }


def sort_keys() -> list[Column]:
    """Return sort keys for standardized companies; duplicates should sort close on at least one."""
    address = concat("address_zip5", lit(" "), "address_street")
    return [col("company_name_std"), col("duns_number"), lower("website"), address]


def blocking_passes() -> dict[str, Column]:
    """Return three blocking keys, so a match missed by one pass can be found by another."""
    return {
        "zip": block_key("address_zip5"),
        "prefix": block_key("address_state", substring("company_name_std", 1, 3)),
        "soundex": block_key("address_state", soundex("company_name_std")),
    }


def build_lookups(industry_codes: DataFrame, firmographics: DataFrame) -> list[Lookup]:
    """Build lookups for SIC and NAICS descriptions and each company's latest firmographics."""
    return [
        Lookup(
            "sic",
            industry_codes,
            "sic_code",
            "sic_code",
            ("sic_description", "sic_sector"),
        ),
        Lookup(
            "naics", industry_codes, "naics_code", "naics_code", ("naics_description",)
        ),
        Lookup(
            "firmographics",
            firmographics,
            "duns_number",
            "duns_number",
            ("revenue", "employee_count", "industry_segment"),
            latest_by=("updated_at", "received_at", "report_id"),
        ),
    ]


def build_spec(now: datetime, lookups: Sequence[Lookup] = ()) -> EntitySpec:
    """Build the entity resolution spec for companies."""
    return EntitySpec(
        name="company",
        schema=StructType.fromDDL(SCHEMA),
        quality_rules=[
            *common.record_rules(now),
            *common.name_rules(forms.label("company_name")),
        ],
        forms=standardized_columns(),
        lookups=lookups,
        dedup_keys=[DedupKey(("duns_number", "ticker_std"))],
        dedup_keep="least_id",
        blocking=NAME_NEIGHBORHOOD_BLOCKING,
        match_rule=MATCH_RULE,
        survivorship=SURVIVORSHIP,
    )
