"""Jobs that group records into blocks for comparison and compute blocking metrics."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.entities import company, customer
from kinfold.entities.common import POSTAL_AREA_BLOCKING
from kinfold.jobs.shared import (
    load_standardized_companies,
    load_standardized_customers,
    labelled_pairs,
)
from kinfold.operators import blocking
from kinfold.operators.canopies import token_canopies
from kinfold.operators.joins import labelled_union
from kinfold.operators.staging import materialize
from kinfold.sources.lake import Lake


def block_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Assign customers to blocks by postal area, sorted neighborhood on name, and name prefix."""
    return Lake(spark, lake_dir).publish(
        _build_block_memberships(spark, data_dir), "silver/customer_blocked"
    )


def block_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block sizes and the reduction in comparisons for each `block_customers` strategy."""
    return blocking.block_statistics(
        _build_block_memberships(spark, data_dir), "strategy"
    )


def block_multipass_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate company pairs that share a postal code, name prefix or phonetic name code."""
    return blocking.multipass_pairs(
        load_standardized_companies(spark, data_dir), company.blocking_passes()
    )


def block_token_canopies(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Group companies into overlapping canopies by name token similarity to the canopy center."""
    return token_canopies(
        load_standardized_companies(spark, data_dir), "company_name_std", threshold
    )


def block_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labelled matches retained and candidates generated by each company blocking pass."""
    labelled = labelled_pairs(spark, data_dir, "company")
    return blocking.pass_quality(
        load_standardized_companies(spark, data_dir),
        company.blocking_passes(),
        labelled,
    )


def _build_block_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    name_col = customer.NAME_NEIGHBORS.sort_key
    window_size = customer.NAME_NEIGHBORS.window
    records = materialize(
        load_standardized_customers(spark, data_dir).select(
            "id", name_col, *POSTAL_AREA_BLOCKING.parts
        )
    )
    strategies = {
        "standard": blocking.standard_blocks(records, POSTAL_AREA_BLOCKING.parts),
        "sorted_neighborhood": blocking.window_blocks(records, name_col, window_size),
        "canopy": blocking.prefix_blocks(records, name_col),
    }
    return labelled_union(strategies, "strategy")
