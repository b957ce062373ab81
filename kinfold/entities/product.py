"""Product entity configuration: catalogue entries matched on name and SKU."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, reverse
from pyspark.sql.types import StructType

from kinfold.entities import common
from kinfold.entities.spec import KeyBlocking, EntitySpec
from kinfold.functions import forms
from kinfold.operators.dedup import DedupKey
from kinfold.operators.features import Feature
from kinfold.operators.fuzzy import MatchRule
from kinfold.operators.survivorship import SurvivorshipRule

SCHEMA = (
    "id string not null, product_name string not null, sku string, price double, cost double, "
    "created_date date, updated_at timestamp"
)

MATCH_RULE = MatchRule(("product_name_std", "sku_std"), 0.90)

FEATURES = (
    Feature("string", "product_name_std", "name_"),
    Feature("categorical", "sku_std", "sku_"),
    Feature("numeric", "price", "price_"),
)

# When classifier predictions drive merges, missing values must not count as agreement.
CONSERVATIVE_FEATURES = (
    Feature("optional_string", "product_name_std", "name_"),
    Feature("digits", "product_name_std", "size_"),
    Feature("optional_code", "sku_std", "sku_"),
    Feature("optional_string", "manufacturer_std", "maker_"),
    Feature("optional_code", "category", "category_"),
    Feature("numeric", "price", "price_"),
    Feature("numeric", "cost", "cost_"),
)

# Fields shown to a match judge and used to build embeddings.
DISPLAY_FIELDS = EMBEDDED_FIELDS = ("product_name_std", "sku_std")

SURVIVORSHIP = (
    SurvivorshipRule("product_name_std", "longest"),
    SurvivorshipRule("sku_std", "most_recent"),
    *common.most_frequent_rules("manufacturer_std", "category"),
    SurvivorshipRule("price", "most_recent"),
)


def canonical_forms() -> dict[str, Column]:
    """Return the standardization expressions for raw product records."""
    return {
        "product_name_std": forms.label("product_name"),
        "sku_std": forms.normalize_code("sku"),
        "manufacturer_std": forms.label("manufacturer"),
    }


def sort_keys() -> list[Column]:
    """Return sort keys for standardized products; duplicates should sort close on at least one."""
    sku = forms.normalize_alphanumeric_code("sku_std")
    return [col("product_name_std"), sku, reverse(sku)]


def build_spec(now: datetime) -> EntitySpec:
    """Build the entity resolution spec for products."""
    return EntitySpec(
        name="product",
        schema=StructType.fromDDL(SCHEMA),
        quality_rules=[
            *common.record_rules(now),
            *common.name_rules(forms.label("product_name")),
        ],
        forms=canonical_forms(),
        dedup_keys=[DedupKey(("sku_std",), also_equal=("manufacturer_std",))],
        dedup_keep="least_id",
        blocking=KeyBlocking(("manufacturer_std",)),
        match_rule=MATCH_RULE,
        survivorship=SURVIVORSHIP,
    )
