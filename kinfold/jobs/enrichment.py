"""Jobs that enrich records with reference and historical data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinfold.entities import company, customer, product
from kinfold.jobs.shared import (
    MID_YEAR,
    load_standardized_companies,
    load_standardized_customers,
    split_at_cutoff,
)
from kinfold.operators.history import join_as_of
from kinfold.operators.ranking import latest_per_key
from kinfold.operators.standardization import with_canonical_columns
from kinfold.plans import stages
from kinfold.plans.upkeep import merge_into_dimension
from kinfold.sources.inputs import load
from kinfold.sources.lake import Lake

FIRMOGRAPHIC_COLUMNS = ("revenue", "employee_count", "industry_segment")

# When two reports share a company and date, the one that sorts last by these columns is the correction.
CORRECTION_ORDER = ("received_at", "report_id")


def enrich_customers_postal(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich customers with the location, coordinates and time zone of their postal code."""
    postal_lookup = customer.build_postal_lookup(load(spark, data_dir, "postal_codes"))
    enriched = stages.enrich(
        Lake(spark, lake_dir),
        "customer",
        load_standardized_customers(spark, data_dir),
        [postal_lookup],
    )
    customer_columns = ("id", "address_zip5", "address_city", "address_state")
    lookup_columns = (
        "ref_city",
        "ref_state",
        "county",
        "latitude",
        "longitude",
        "timezone",
    )
    return enriched.select(*customer_columns, *lookup_columns, postal_lookup.flag)


def enrich_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich companies with industry descriptions and their latest firmographics."""
    lookups = company.build_lookups(
        load(spark, data_dir, "industry_codes"), load(spark, data_dir, "firmographics")
    )
    enriched = stages.enrich(
        Lake(spark, lake_dir),
        "company",
        load_standardized_companies(spark, data_dir),
        lookups,
    )
    lookup_columns = (
        name for lookup in lookups for name in (lookup.key, *lookup.columns)
    )
    return enriched.select(
        "id", "company_name_std", *lookup_columns, *(lookup.flag for lookup in lookups)
    )


def firmographics_history(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime = MID_YEAR,
) -> DataFrame:
    """Build the SCD Type 2 firmographics history up to `cutoff`, then merge in later reports.

    A late-arriving report is inserted between existing versions; a correction replaces its version.
    """
    lake = Lake(spark, lake_dir)
    table = "silver/firmographics_history"
    for batch in split_at_cutoff(
        _load_firmographics(spark, data_dir), "received_at", cutoff
    ):
        history = merge_into_dimension(
            lake, table, batch, "duns_number", CORRECTION_ORDER
        )
    return history.select(
        "duns_number",
        "effective_date",
        "end_date",
        "is_current",
        "report_id",
        *FIRMOGRAPHIC_COLUMNS
    )


def product_price_history(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime = MID_YEAR,
    key: Sequence[str] = ("manufacturer_std", "sku_std"),
) -> DataFrame:
    """Build the SCD Type 2 price history by manufacturer and SKU, then merge in later updates.

    Every raw row with a SKU and an update timestamp is a version, regardless of its record id.
    """
    lake = Lake(spark, lake_dir)
    table = "silver/product_price_history"
    products = with_canonical_columns(
        load(spark, data_dir, "product_raw"), product.canonical_forms()
    )
    prices = products.dropna(subset="sku_std").select(
        *key,
        products["updated_at"].alias("effective_date"),
        "landed_at",
        "row_no",
        "price",
        "cost"
    )
    for batch in split_at_cutoff(prices, "landed_at", cutoff):
        history = merge_into_dimension(lake, table, batch, key, ("landed_at", "row_no"))
    validity_columns = ("effective_date", "end_date", "is_current")
    return history.select(*key, *validity_columns, "row_no", "price", "cost")


def join_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw company row to the firmographics in effect as of its `landed_at` timestamp."""
    raw = load(spark, data_dir, "company_raw").select(
        "row_no", "id", "duns_number", "landed_at"
    )
    versions = latest_per_key(
        _load_firmographics(spark, data_dir),
        ["duns_number", "effective_date"],
        CORRECTION_ORDER,
    )
    return join_as_of(
        raw,
        versions,
        "duns_number",
        "landed_at",
        "effective_date",
        ["effective_date", *FIRMOGRAPHIC_COLUMNS],
    )


def _load_firmographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "firmographics").withColumnRenamed(
        "updated_at", "effective_date"
    )
