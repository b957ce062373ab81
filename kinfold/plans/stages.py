"""Entity resolution stages. Each writes its output, records metrics and returns the result.

Stages derive their table names from the entity name and can also be run standalone.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from kinfold.entities.spec import EntitySpec
from kinfold.operators import (
    dedup,
    enrichment,
    fuzzy,
    placeholders,
    quality,
    standardization,
    survivorship,
    validation,
)
from kinfold.operators.clustering import assign_clusters
from kinfold.operators.dedup import DedupKey
from kinfold.operators.distribution import consumer_view, upsert_events
from kinfold.operators.enrichment import Lookup
from kinfold.operators.joins import join_lookup
from kinfold.operators.quality import Rule
from kinfold.operators.sifting import join_sparse_lookup
from kinfold.operators.staging import run_in_parallel
from kinfold.operators.survivorship import SurvivorshipRule
from kinfold.sources.lake import Lake, Metrics, SplitResult

# Output table name template for each stage.
STAGE_TABLES = {
    "ingest": "bronze/{entity}_deliveries/_run_id={run_id}",
    "prepare": "silver/{entity}_standardized",
    "validate": "bronze/{entity}_validated",
    "quality": "silver/{entity}_promoted",
    "standardize": "silver/{entity}_standardized",
    "enrich": "silver/{entity}_enriched",
    "dedup": "silver/{entity}_deduplicated",
    "match": "silver/{entity}_matches",
    "golden": "gold/{entity}_golden",
    "distribute": "gold/{entity}_consumer_view",
}


def get_stage_table(lake: Lake, entity: str, stage: str) -> str:
    """Return the name of a stage's output table."""
    return STAGE_TABLES[stage].format(entity=entity, run_id=lake.run_id)


def ingest(lake: Lake, entity: str, deliveries: DataFrame, row_key: str) -> DataFrame:
    """Append deliveries that carry ingestion metadata to this run's bronze partition."""
    metrics = Metrics("ingest", {"records_ingested": count("*")})
    table = get_stage_table(lake, entity, "ingest")
    return lake.append_new(deliveries, table, [row_key], ["_source_system"], metrics)


def validate(
    lake: Lake, entity: str, rows: DataFrame, schema: StructType
) -> SplitResult:
    """Split rows into those that match the schema and those quarantined with their errors."""
    return lake.publish_split(
        validation.validate_schema(rows, schema),
        col("_schema_valid"),
        get_stage_table(lake, entity, "validate"),
        f"quarantine/{entity}_schema",
        Metrics("validate", validation.schema_metrics()),
    )


def apply_quality_gate(
    lake: Lake,
    entity: str,
    rows: DataFrame,
    rules: Sequence[Rule],
    min_score: float = 0.0,
) -> SplitResult:
    """Split rows into those that pass the quality gate and rejects with their failed rules."""
    return lake.publish_split(
        quality.score_rows(rows, rules, min_score),
        col("_quality_passed"),
        get_stage_table(lake, entity, "quality"),
        f"quarantine/{entity}_quality",
        Metrics("quality", quality.quality_metrics()),
    )


def apply_batch_quality_gate(
    lake: Lake, entity: str, rows: DataFrame, expectations: Sequence[Rule]
) -> DataFrame:
    """Promote or quarantine each batch as a whole, alert on quarantine, and return the verdicts."""
    verdicts = lake.publish(
        quality.batch_verdicts(rows, expectations, "batch_id"),
        f"audit/{entity}_batch_verdicts",
    )
    lake.publish_split(
        join_lookup(
            rows,
            verdicts.select("batch_id", col("promoted").alias("_promoted")),
            ["batch_id"],
        ),
        col("_promoted"),
        f"silver/{entity}_batches",
        f"quarantine/{entity}_batches",
    )
    alerts = verdicts.where(~col("promoted")).select(
        lit(lake.run_id).alias("run_id"),
        lit("batch_quarantined").alias("alert_type"),
        "batch_id",
        "success_rate",
        current_timestamp().alias("raised_at"),
    )
    lake.append(alerts, f"operations/{entity}_alerts")
    return verdicts


def standardize(
    lake: Lake,
    entity: str,
    rows: DataFrame,
    forms: Mapping[str, Column],
    row_key: str = "row_no",
) -> DataFrame:
    """Publish the latest record per id, with canonical columns alongside the originals."""
    return lake.publish(
        standardization.standardize(rows, forms, row_key),
        get_stage_table(lake, entity, "standardize"),
        Metrics("standardize", {"standardized_records": count("*")}),
    )


def validate_and_standardize(
    lake: Lake, rows: DataFrame, spec: EntitySpec
) -> DataFrame:
    """Combine `validate`, `apply_quality_gate` and `standardize` without intermediate tables.

    One scan standardizes passing rows; a second writes both quarantine tables and collects metrics.
    """
    rules = spec.quality_rules
    min_score = spec.min_quality_score
    is_valid = col("_schema_valid")
    validated = validation.validate_schema(rows, spec.schema)
    valid_rows = validated.where(is_valid)
    promoted = quality.score_rows(valid_rows, rules, min_score).where("_quality_passed")

    def quarantine_failures() -> None:
        schema_quarantine, quality_quarantine = (
            f"quarantine/{spec.name}_{check}" for check in ("schema", "quality")
        )
        scored = quality.score_rows(validated, rules, min_score, among=is_valid)
        schema_metrics = Metrics("validate", validation.schema_metrics())
        with (
            lake.measuring(
                scored, schema_quarantine, schema_metrics
            ) as schema_observed,
            lake.measuring(
                schema_observed,
                quality_quarantine,
                Metrics("quality", quality.quality_metrics()),
            ) as observed,
        ):
            failed_rows = observed.where(~is_valid | ~col("_quality_passed"))
            lake.publish_split(
                failed_rows, is_valid, quality_quarantine, schema_quarantine
            )

    standardize_promoted = partial(
        standardize, lake, spec.name, promoted, spec.forms, spec.row_key
    )
    return run_in_parallel(lake.spark, standardize_promoted, quarantine_failures)[0]


def clear_placeholders(
    lake: Lake,
    entity: str,
    records: DataFrame,
    identifiers: Sequence[str],
    name_column: str,
) -> DataFrame:
    """Clear placeholder identifiers from the records and list them in an audit table."""
    placeholder_values = lake.publish(
        placeholders.find_placeholders(records, identifiers, name_column),
        f"audit/{entity}_placeholders",
        Metrics("placeholders", {"placeholder_values": count("*")}),
    )
    cleared = placeholders.without_placeholders(
        records, placeholder_values, identifiers
    )
    return lake.publish(cleared, f"silver/{entity}_matchable")


def enrich(
    lake: Lake, entity: str, records: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    """Enrich the records with columns from lookup tables."""
    return lake.publish(
        enrichment.enrich(records, lookups),
        get_stage_table(lake, entity, "enrich"),
        Metrics("enrich", enrichment.match_rates(lookups)),
    )


def deduplicate(
    lake: Lake, entity: str, records: DataFrame, passes: Sequence[DedupKey], keep: str
) -> SplitResult:
    """Split stored records into survivors and removed duplicates, and audit the removals."""
    duplicates = dedup.find_duplicates(records, passes, dedup.keep_strategy(keep))
    audit_columns = {"run_id": lit(lake.run_id), "removed_at": current_timestamp()}
    audit_entries = duplicates.rows.withColumns(audit_columns).hint("rebalance")
    lake.append_new(audit_entries, f"audit/{entity}_removed", ["run_id", "id"])
    is_survivor = isnull("removed_in_pass")
    survivors = lake.publish(
        join_sparse_lookup(records, duplicates, ["id"]),
        get_stage_table(lake, entity, "dedup"),
        Metrics("dedup", dedup.dedup_metrics(count("*"), count_if(is_survivor))),
        keep=lambda df: df.where(is_survivor).select(*records.columns),
    )
    return SplitResult(survivors, duplicates.rows)


def store_matches(lake: Lake, entity: str, matches: DataFrame) -> DataFrame:
    """Publish matches. For links, metrics count the `value_groups.expand_links_to_pairs` output."""
    pair_count = col("_pairs") if "_pairs" in matches.columns else lit(1)
    metrics = Metrics("match", fuzzy.match_metrics(pair_count))
    return lake.publish(matches, get_stage_table(lake, entity, "match"), metrics)


def cluster(
    lake: Lake, entity: str, records: DataFrame, links: DataFrame, confidence: str
) -> DataFrame:
    """Assign each record a `_cluster_id`, forming the crosswalk from source ids to golden ids."""
    return lake.publish(
        assign_clusters(records, links, confidence), f"gold/{entity}_members"
    )


def merge(
    lake: Lake, entity: str, members: DataFrame, rules: Sequence[SurvivorshipRule]
) -> DataFrame:
    """Build one golden record per cluster, with `_created_at` and `_updated_at` (last change)."""
    table = get_stage_table(lake, entity, "golden")
    now = current_timestamp()
    golden = survivorship.golden_records(members, rules)
    timestamped = golden.withColumns({"_created_at": now, "_updated_at": now})
    if lake.exists(table):
        digest = survivorship.state_digest(rules)
        previous = struct(digest.alias("state"), "_created_at", "_updated_at").alias(
            "_before"
        )
        existing = lake.read(table, timestamped.schema).select("golden_id", previous)
        unchanged_since = when(
            col("_before.state") == digest, col("_before._updated_at")
        )
        timestamped = join_lookup(golden, existing, ["golden_id"]).select(
            *golden.columns,
            coalesce("_before._created_at", now).alias("_created_at"),
            coalesce(unchanged_since, now).alias("_updated_at"),
        )
    return lake.publish(
        timestamped, table, Metrics("golden", survivorship.compression_metrics())
    )


def distribute(lake: Lake, entity: str, golden: DataFrame) -> DataFrame:
    """Publish the consumer view and one upsert event per golden record, and return the view."""
    view = lake.publish(
        consumer_view(golden, entity),
        get_stage_table(lake, entity, "distribute"),
        Metrics("distribute", {"exported_records": count("*")}),
    )
    metrics = Metrics("distribute", {"published_events": count("*")})
    lake.publish(upsert_events(view, entity), f"gold/{entity}_events", metrics)
    return view
