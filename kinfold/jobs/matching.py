"""Jobs that find near-duplicates by edit similarity and compute similarity metrics for pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from kinfold.entities import company, customer, product
from kinfold.entities.common import POSTAL_AREA_BLOCKING
from kinfold.functions import similarity
from kinfold.functions.numbers import round_score
from kinfold.functions.text import as_condition, words
from kinfold.jobs.shared import (
    load_standardized_companies,
    load_standardized_customers,
    load_standardized_products,
    scored_pairs,
)
from kinfold.operators import fuzzy
from kinfold.operators.enrichment import enrich
from kinfold.operators.joins import join_pair_records, pair_columns
from kinfold.plans.stages import store_matches
from kinfold.sources.inputs import load
from kinfold.sources.lake import Lake


def fuzzy_match_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match customers using sorted neighborhood on name, marking matches for merge or review."""
    matches = customer.NAME_NEIGHBORS.links(
        load_standardized_customers(spark, data_dir), customer.MATCH_RULE
    )
    tiered = matches.withColumn(
        "tier", fuzzy.tier(round_score("_match_confidence"), review=0.0)
    )
    return store_matches(Lake(spark, lake_dir), "customer", tiered)


def fuzzy_match_zip_blocks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match all customers within each postal code and state block, regardless of block size."""
    records = load_standardized_customers(spark, data_dir)
    matches = fuzzy.match_in_blocks(
        records, POSTAL_AREA_BLOCKING.key(), customer.MATCH_RULE
    )
    return store_matches(Lake(spark, lake_dir), "customer", matches)


def fuzzy_match_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match companies by name, street and postal code, using sorted neighborhood on name."""
    matches = company.NAME_NEIGHBORHOOD_BLOCKING.links(
        load_standardized_companies(spark, data_dir), company.MATCH_RULE
    )
    return store_matches(Lake(spark, lake_dir), "company", matches)


def fuzzy_match_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match products across manufacturers, blocking on the first character of the name."""
    blocking_key = substring("product_name_std", 1, 1)
    matches = fuzzy.match_in_blocks(
        load_standardized_products(spark, data_dir), blocking_key, product.MATCH_RULE
    )
    return store_matches(Lake(spark, lake_dir), "product", matches).drop(
        "_match_confidence"
    )


def pair_similarity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name, phonetic, street token and geographic similarity for each scored customer pair."""
    postal_lookup = customer.build_postal_lookup(load(spark, data_dir, "postal_codes"))
    records = enrich(
        load_standardized_customers(spark, data_dir), [postal_lookup]
    ).select(
        "id",
        col("full_name_std").alias("name"),
        similarity.soundex("full_name_std").alias("sound"),
        words("address_street").alias("street"),
        "latitude",
        "longitude",
    )
    names = pair_columns("name")
    soundex_codes = pair_columns("sound")
    (lat_a, lat_b), (lon_a, lon_b) = pair_columns("latitude"), pair_columns("longitude")
    return join_pair_records(scored_pairs(spark, data_dir, "customer"), records).select(
        "pair_id",
        similarity.edit_distance(*names).alias("levenshtein_distance"),
        similarity.jaro_winkler(*names).alias("jaro_winkler_sim"),
        as_condition(soundex_codes[0] == soundex_codes[1])
        .cast("int")
        .alias("soundex_match"),
        similarity.jaccard(*pair_columns("street")).alias("address_jaccard"),
        similarity.great_circle_km(lat_a, lon_a, lat_b, lon_b).alias("geo_distance_km"),
    )
