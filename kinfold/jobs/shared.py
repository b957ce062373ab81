"""Default timestamps and input DataFrames shared across jobs."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinfold.entities import company, customer, product
from kinfold.functions.dates import utc_midnight
from kinfold.operators.clustering import assign_clusters, filter_valid_links
from kinfold.operators.evaluation import MATCH_THRESHOLD
from kinfold.operators.features import feature_names, pair_features
from kinfold.operators.staging import materialize
from kinfold.operators.standardization import standardize
from kinfold.sources.inputs import load

# For reproducible results, jobs take the time as a parameter instead of reading the system clock.
# These are the defaults for the current time and for the cutoffs between successive loads.
NOW = utc_midnight(2026, 1, 1)
MID_YEAR = utc_midnight(2025, 7, 1)
LAST_QUARTER = utc_midnight(2025, 10, 1)
LAST_MONTH = utc_midnight(2025, 12, 1)

CUSTOMER_FEATURES = feature_names(customer.FEATURES)


def load_standardized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and standardize the latest record for each customer ID."""
    return standardize(
        load(spark, data_dir, "customer_raw"), customer.canonical_forms()
    )


def load_standardized_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and standardize the latest record for each company ID."""
    return standardize(
        load(spark, data_dir, "company_raw"), company.standardized_columns()
    )


def load_standardized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and standardize the latest record for each product ID."""
    return standardize(load(spark, data_dir, "product_raw"), product.canonical_forms())


def scored_pairs(
    spark: SparkSession, data_dir: str, entity_type: str | None = None
) -> DataFrame:
    """Load the pairs scored by the external matcher, optionally filtered by entity type."""
    pairs_df = load(spark, data_dir, "pair_scores")
    return (
        pairs_df
        if entity_type is None
        else pairs_df.where(col("entity_type") == entity_type)
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually verified labels (`pair_id`, `is_match`), dropping undecided pairs."""
    return load(spark, data_dir, "pair_labels").select("pair_id", "is_match").dropna()


def labelled_pairs(
    spark: SparkSession, data_dir: str, entity_type: str | None = None
) -> DataFrame:
    """Return the `scored_pairs` that have a manually verified label."""
    return scored_pairs(spark, data_dir, entity_type).join(
        labels(spark, data_dir), "pair_id"
    )


def load_accepted_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer pairs that the external matcher scored at or above `MATCH_THRESHOLD`."""
    return scored_pairs(spark, data_dir, "customer").where(
        col("match_probability") >= MATCH_THRESHOLD
    )


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `CUSTOMER_FEATURES` for the scored customer pairs where both IDs exist."""
    pairs_df = scored_pairs(spark, data_dir, "customer")
    return pair_features(
        pairs_df, load_standardized_customers(spark, data_dir), customer.FEATURES
    )


def build_customer_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster standardized customers using `load_accepted_customer_pairs` and materialize them."""
    passthrough_columns = (
        "annual_revenue",
        "created_date",
        "updated_at",
        "source_system",
    )
    customers_df = materialize(
        load_standardized_customers(spark, data_dir).select(
            "id", *customer.ATTRIBUTES, *passthrough_columns
        )
    )
    links_df = filter_valid_links(
        load_accepted_customer_pairs(spark, data_dir), customers_df
    )
    return materialize(assign_clusters(customers_df, links_df, "match_probability"))


def split_at_cutoff(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows on `column` into those before `cutoff` and those at or after it."""
    is_before_cutoff = col(column) < lit(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def split_by_cutoffs(
    df: DataFrame, column: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield the rows before, between and after `cutoffs`, which must be in ascending order."""
    for cutoff in cutoffs:
        before_cutoff_df, df = split_at_cutoff(df, column, cutoff)
        yield before_cutoff_df
    yield df
