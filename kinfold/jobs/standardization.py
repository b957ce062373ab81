"""Jobs that standardize names, contact details, addresses and dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, when

from kinfold.entities import company, customer, product
from kinfold.functions import forms
from kinfold.functions.dates import parse_date, parse_iso_date
from kinfold.functions.text import is_full_match
from kinfold.operators.standardization import Conversion, compliance_report
from kinfold.plans import stages
from kinfold.sources.inputs import load, load_repartitioned
from kinfold.sources.lake import Lake


def standardize_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each customer's latest name, email, phone and address to silver, standardized."""
    raw_df = load(spark, data_dir, "customer_raw")
    silver_df = stages.standardize(
        Lake(spark, lake_dir), "customer", raw_df, customer.canonical_forms()
    )
    passthrough_columns = (
        "tax_id",
        "annual_revenue",
        "created_date",
        "updated_at",
        "source_system",
    )
    return silver_df.select("id", "row_no", *customer.ATTRIBUTES, *passthrough_columns)


def standardize_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the silver company table, stripping punctuation and legal suffixes from names."""
    raw_df = load(spark, data_dir, "company_raw")
    silver_df = stages.standardize(
        Lake(spark, lake_dir), "company", raw_df, company.standardized_columns()
    )
    return silver_df.select(*company.SILVER_COLUMNS)


def standardize_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the silver product table with standardized names, SKUs and manufacturers."""
    raw_df = load(spark, data_dir, "product_raw")
    standardized_columns = product.canonical_forms()
    silver_df = stages.standardize(
        Lake(spark, lake_dir), "product", raw_df, standardized_columns
    )
    return silver_df.select(
        "id", "row_no", *standardized_columns, "category", "price", "cost", "updated_at"
    )


def normalize_names_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw customer row's name and street address for display."""
    return load_repartitioned(spark, data_dir, "customer_raw").select(
        "row_no",
        "id",
        _display_name().alias("name_display"),
        forms.format_display_street("address").alias("address_display"),
    )


def normalize_dates_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw customer creation dates to ISO format and phones to international format."""
    return load(spark, data_dir, "customer_raw").select(
        "row_no",
        "id",
        _iso_created_date().alias("created_date_std"),
        _normalized_phone().alias("phone_std"),
    )


def format_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report name, phone and date format compliance per source, before and after normalization."""
    has_name = isnotnull(coalesce("first_name", "last_name"))
    conversions = {
        "name": Conversion(
            when(has_name, concat_ws(" ", "first_name", "last_name")),
            _display_name(),
            lambda value, converted: value == converted,
        ),
        "phone": Conversion(
            col("phone"),
            _normalized_phone(),
            lambda value, _: is_full_match(value, forms.PHONE_PATTERN),
        ),
        "date": Conversion(
            col("created_date"),
            _iso_created_date(),
            lambda value, _: isnotnull(parse_iso_date(value)),
        ),
    }
    return compliance_report(
        load_repartitioned(spark, data_dir, "customer_raw"),
        "source_system",
        conversions,
    )


def _display_name() -> Column:
    return forms.format_display_name("first_name", "last_name")


def _iso_created_date() -> Column:
    return parse_date("created_date").cast("string")


def _normalized_phone() -> Column:
    return forms.normalize_phone_for_country("phone", col("country"))
