"""Schemas and loaders for the input tables of the built-in jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from kinfold.operators.staging import repartition_if_needed

_VERSION_SCHEMA = "created_date string, updated_at timestamp"
_DELIVERY_SCHEMA = "source_system string, batch_id string, landed_at timestamp"
_ADDRESS_SCHEMA = (
    "address string, city string, state string, postal_code string, country string"
)

SCHEMAS = {
    "customer_raw": (
        "row_no bigint, id string, first_name string, last_name string, email string, "
        f"phone string, tax_id string, {_ADDRESS_SCHEMA}, status string, annual_revenue double, "
        f"{_VERSION_SCHEMA}, {_DELIVERY_SCHEMA}"
    ),
    "company_raw": (
        "row_no bigint, id string, company_name string, ticker string, duns_number string, "
        f"sic_code string, naics_code string, {_ADDRESS_SCHEMA}, website string, contact_name string, "
        f"contact_email string, contact_phone string, {_VERSION_SCHEMA}, {_DELIVERY_SCHEMA}"
    ),
    "product_raw": (
        "row_no bigint, id string, product_name string, sku string, category string, "
        "subcategory string, manufacturer string, price double, cost double, "
        f"{_VERSION_SCHEMA}, {_DELIVERY_SCHEMA}"
    ),
    "supplier_feed": (
        "message_id bigint, source_system string, received_at timestamp, payload string"
    ),
    "postal_codes": (
        "zip_code string, city string, state string, county string, latitude double, "
        "longitude double, timezone string"
    ),
    "industry_codes": (
        "sic_code string, sic_description string, sic_sector string, naics_code string, "
        "naics_description string"
    ),
    "firmographics": (
        "report_id bigint, duns_number string, revenue double, employee_count bigint, "
        "industry_segment string, updated_at timestamp, received_at timestamp"
    ),
    "company_vectors": "id string, embedding array<float>, embedded_at timestamp",
    "pair_scores": (
        "pair_id bigint, entity_type string, id_left string, id_right string, "
        "match_probability double, scored_at timestamp"
    ),
    "pair_labels": "pair_id bigint, is_match int, labeled_by string, labeled_at timestamp",
    "llm_replies": (
        "reply_id bigint, pair_id bigint, model_name string, replied_at timestamp, response string"
    ),
    "steward_decisions": (
        "audit_id bigint, pair_id bigint, steward_id string, action string, field_name string, "
        "notes string, assigned_at timestamp, decided_at timestamp"
    ),
}
SCHEMAS["signup_raw"] = SCHEMAS["customer_raw"]

RECORD_TABLES = ("customer_raw", "company_raw", "product_raw")

# Delivery metadata columns, as opposed to attributes of the record itself.
DELIVERY_COLUMNS = ("row_no", "source_system", "batch_id", "landed_at")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *extra_columns: Column
) -> DataFrame:
    """Load a table, add `extra_columns` and repartition if needed, for costly per-row work."""
    df = load(spark, data_dir, name).select("*", *extra_columns)
    return repartition_if_needed(df, df.columns[0])


def business_columns(df: DataFrame) -> list[str]:
    """Return the column names, excluding delivery metadata and internal columns."""
    return [
        c for c in df.columns if c not in DELIVERY_COLUMNS and not c.startswith("_")
    ]
