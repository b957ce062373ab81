"""Jobs that build scorecards for sources, lookups, matchers, the LLM judge and data stewards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import StructType

from kinfold.entities import company, customer
from kinfold.functions.dates import hours_between
from kinfold.jobs.shared import (
    NOW,
    load_standardized_companies,
    load_standardized_customers,
    labelled_pairs,
    labels,
    scored_pairs,
)
from kinfold.operators import (
    enrichment,
    evaluation,
    fuzzy,
    judging,
    quality,
    stewardship,
    validation,
)
from kinfold.operators.clustering import assign_clusters
from kinfold.operators.joins import labelled_union
from kinfold.operators.staging import materialize
from kinfold.sources.inputs import load


def source_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report customer schema validity, quality gate results and ingestion latency per source."""
    raw_df = load(spark, data_dir, "customer_raw")
    expected_schema = StructType.fromDDL(customer.SCHEMA)
    scored_df = quality.score_rows(
        validation.validate_schema(raw_df, expected_schema), customer.quality_rules(now)
    )
    metrics = {
        **validation.schema_metrics(),
        **quality.quality_metrics(),
        "mean_hours_to_land": avg(hours_between("updated_at", "landed_at")),
    }
    return scored_df.groupBy("source_system").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per lookup, distinguishing missing join keys from keys not in the lookup."""
    postal_lookup = customer.build_postal_lookup(load(spark, data_dir, "postal_codes"))
    company_lookups = company.build_lookups(
        load(spark, data_dir, "industry_codes"), load(spark, data_dir, "firmographics")
    )
    reports = {
        "customer": enrichment.coverage(
            load_standardized_customers(spark, data_dir), [postal_lookup]
        ),
        "company": enrichment.coverage(
            load_standardized_companies(spark, data_dir), company_lookups
        ),
    }
    return labelled_union(reports, "entity_type")


def fuzzy_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer fuzzy match precision and recall before and after transitive closure."""
    customers_df = materialize(
        load_standardized_customers(spark, data_dir).select(
            "id", *customer.MATCH_RULE.fields
        )
    )
    links_df = materialize(
        customer.NAME_NEIGHBORS.links(customers_df, customer.MATCH_RULE)
    )
    clustered_df = assign_clusters(customers_df.select("id"), links_df)
    return evaluation.link_accuracy(
        links_df, clustered_df, labelled_pairs(spark, data_dir, "customer")
    )


def tier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true match rate per entity type and tier, to check that auto-merging is safe."""
    pairs_df = scored_pairs(spark, data_dir).join(
        labels(spark, data_dir), "pair_id", "left"
    )
    return pairs_df.groupBy(
        "entity_type", fuzzy.tier(col("match_probability")).alias("tier")
    ).agg(
        count("*").alias("scored_pairs"),
        count("is_match").alias("labelled_pairs"),
        avg("is_match").alias("match_share"),
    )


def judge_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse rate, confidence, accuracy and cost of each LLM's responses."""
    return judging.model_scorecard(
        load(spark, data_dir, "llm_replies"), labels(spark, data_dir)
    )


def steward_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workload, decision time, accuracy on labelled pairs and peer agreement per steward."""
    return stewardship.scorecard(
        load(spark, data_dir, "steward_decisions"), labels(spark, data_dir)
    )
