"""Customer entity configuration: people matched on name, email and phone."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, reverse, substring_index, upper
from pyspark.sql.types import StructType

from kinfold.entities import common
from kinfold.entities.spec import (
    KeyBlocking,
    EntitySpec,
    SortedNeighborhoodBlocking,
    MultiPassBlocking,
)
from kinfold.functions import forms
from kinfold.functions.similarity import soundex
from kinfold.operators import quality
from kinfold.operators.comparisons import Comparison, WeightedRule
from kinfold.operators.dedup import DedupKey
from kinfold.operators.enrichment import Lookup
from kinfold.operators.features import Feature
from kinfold.operators.fuzzy import MatchRule
from kinfold.operators.quality import Rule
from kinfold.operators.survivorship import SurvivorshipRule

SCHEMA = (
    "id string not null, first_name string, last_name string, email string, phone string, "
    "address string, city string, state string, postal_code string, country string, "
    "created_date date, updated_at timestamp"
)

DEDUP_KEYS = (
    DedupKey(("tax_id", "email_std")),
    DedupKey(("full_name_std", "phone_std")),
    DedupKey(("full_name_std", "address_zip5")),
)

NAME_NEIGHBORS = SortedNeighborhoodBlocking("full_name_std", window=100)
MATCH_RULE = MatchRule(
    ("full_name_std", "email_std", "phone_std"), 0.85, (0.4, 0.35, 0.25)
)
WEIGHTED_RULE = WeightedRule(
    (
        Comparison("full_name_std", "jaro_winkler", 0.4, ignore_case=True),
        Comparison("email_std", "levenshtein", 0.35),
        Comparison("phone_std", "equal", 0.125),
        Comparison("address_street", "word_overlap", 0.125),
    ),
    threshold=0.80,
    min_fields=3,
)

_LOCATION_AND_DATE_FEATURES = (
    Feature("categorical", "address_state", "state_"),
    Feature("categorical", "address_zip5", "zip_"),
    Feature("date", "created_date", "created_"),
)
FEATURES = (
    Feature("string", "full_name_std", "name_"),
    Feature("string", "email_std", "email_"),
    Feature("string", "address_street", "street_"),
    *_LOCATION_AND_DATE_FEATURES,
)

# When classifier predictions drive merges, missing values must not count as agreement.
CONSERVATIVE_FEATURES = (
    Feature("optional_string", "full_name_std", "name_"),
    Feature("optional_string", "email_std", "email_"),
    Feature("optional_string", "phone_std", "phone_"),
    Feature("optional_string", "address_street", "street_"),
    *_LOCATION_AND_DATE_FEATURES,
)

CONTACT_FIELDS = ("email_std", "phone_std")

# Fields shown to a match judge or data steward, used for embeddings, and tracked by consumers.
DISPLAY_FIELDS = ("full_name_std", "email_std", "phone_std", "address_street")
EMBEDDING_FIELDS = ("full_name_std", "email_std", "address_street")
KEY_FIELDS = {"name": "full_name_std", "email": "email_std", "phone": "phone_std"}

SURVIVORSHIP = (
    SurvivorshipRule("full_name_std", "longest"),
    SurvivorshipRule("email_std", "most_recent"),
    SurvivorshipRule("phone_std", "most_recent"),
    SurvivorshipRule("address_street", "longest"),
    *common.most_frequent_rules(
        "address_city", "address_state", "address_zip5", "address_country"
    ),
)
ATTRIBUTES = tuple(rule.attribute for rule in SURVIVORSHIP)


def canonical_forms() -> dict[str, Column]:
    """Return the expressions that standardize raw customer records into `ATTRIBUTES`."""
    return {
        "full_name_std": forms.normalize_person_name("first_name", "last_name"),
        "email_std": forms.email("email"),
        "phone_std": forms.phone("phone"),
        **common.standardized_address_columns(),
    }


def sort_keys() -> list[Column]:
    """Return sort keys for standardized customers; duplicates should sort close on at least one."""
    address = concat("address_zip5", lit(" "), "address_street")
    return [upper("full_name_std"), col("email_std"), reverse("phone_std"), address]


def quality_rules(now: datetime) -> list[Rule]:
    """Return the row-level data quality rules."""
    return [
        *common.record_rules(now),
        *common.name_rules(forms.normalize_person_name("first_name", "last_name")),
        quality.matches("email_valid", "email", forms.EMAIL_PATTERN).as_warning(),
    ]


def batch_expectations() -> list[Rule]:
    """Return the batch-level quality expectations, each named after the failure it detects."""
    nullable_rules = (
        quality.one_of(
            "bad_status", "status", ("active", "inactive", "suspended", "closed")
        ),
        quality.between("bad_revenue", "annual_revenue", 0, 1_000_000_000),
        quality.greater_than("bad_order", "landed_at", "updated_at"),
        quality.matches("bad_phone", "phone", forms.PHONE_PATTERN),
    )
    return [
        quality.not_null("null_id", "id"),
        quality.not_null("null_email", "email"),
        quality.unique("repeated_id", "batch_id", "id"),
        *(rule.allowing_null() for rule in nullable_rules),
    ]


def build_postal_lookup(postal_codes: DataFrame) -> Lookup:
    """Build a small, bounded lookup of location, coordinates and time zone by 5-digit ZIP code."""
    columns = ("city", "state", "county", "latitude", "longitude", "timezone")
    valid_df = postal_codes.where(col("zip_code").rlike(r"\A[0-9]{1,5}\z"))
    return Lookup(
        "postal", valid_df, "address_zip5", "zip_code", columns, is_bounded=True
    )


def build_spec(now: datetime, lookups: Sequence[Lookup] = ()) -> EntitySpec:
    """Build the entity resolution spec for customers."""
    return EntitySpec(
        name="customer",
        schema=StructType.fromDDL(SCHEMA),
        quality_rules=quality_rules(now),
        forms=canonical_forms(),
        lookups=lookups,
        dedup_keys=DEDUP_KEYS,
        blocking=NAME_NEIGHBORS,
        match_rule=MATCH_RULE,
        survivorship=SURVIVORSHIP,
    )


def build_multipass_spec(now: datetime) -> EntitySpec:
    """Build a customer spec with multi-pass blocking, trading more comparisons for recall."""
    sort_name = upper(canonical_forms()["full_name_std"])
    surname_soundex = soundex(substring_index(sort_name, " ", -1))
    passes = (
        common.POSTAL_AREA_BLOCKING,
        KeyBlocking(("address_state", "surname_sound")),
        SortedNeighborhoodBlocking("sort_name", window=100),
    )
    return replace(
        build_spec(now),
        forms={
            **canonical_forms(),
            "sort_name": sort_name,
            "surname_sound": surname_soundex,
        },
        blocking=MultiPassBlocking(passes),
        match_rule=WEIGHTED_RULE,
    )
