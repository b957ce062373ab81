"""Operators for JSON messages with `message_id`, `source_system`, `received_at` and `payload`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    reverse,
    when,
)

from kinfold.functions.json_text import (
    parse_object_entries,
    parse_object_fields,
    parse_object_fields_verbatim,
    blank_string_values,
)
from kinfold.functions.numbers import sum_or_zero
from kinfold.operators.joins import join_lookup
from kinfold.operators.staging import with_column_once, materialize


def parse_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract `fields` from each payload as strings. Supports batch and streaming DataFrames.

    `_malformed` flags payloads that are not a single complete JSON object. Their fields are null.
    """
    return with_column_once(
        messages, "_record", parse_object_fields_verbatim("payload", fields)
    ).select(
        "message_id",
        "payload",
        *(col("_record")[name].alias(name) for name in fields),
        isnull("_record").alias("_malformed"),
        col("source_system").alias("_source_system"),
        col("received_at").alias("_ingested_at"),
    )


def schema_drift(messages: DataFrame, expected_fields: Sequence[str]) -> DataFrame:
    """Report schema drift in well-formed messages, per source and field.

    `drift` is "extra" for an unexpected field, "retyped" if it ever has a non-string value,
    "missing" if any message omits it, and "none" otherwise.
    """
    well_formed_df = messages.where(isnotnull(parse_object_fields("payload", ())))
    # Append a null-key sentinel entry to each message so the same pass also counts messages.
    sentinel = lit(None).cast("struct<key:string,value:string>")
    reversed_entries = array_append(
        reverse(parse_object_entries(blank_string_values("payload"))), sentinel
    )
    is_last_occurrence = array_position("keys", col("entry.key")) == col("place") + 1
    entries = (
        with_column_once(
            with_column_once(well_formed_df, "entries", reversed_entries),
            "keys",
            col("entries.key"),
        )
        .select("*", posexplode("entries").alias("place", "entry"))
        .where(isnull("entry") | is_last_occurrence)
    )
    observed_stats = materialize(
        entries.groupBy("source_system", col("entry.key").alias("field_name")).agg(
            count("*").alias("present_count"),
            count_if(col("entry.value") != "").alias("non_string_count"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )
    message_counts = observed_stats.where(isnull("field_name")).select(
        "source_system", col("present_count").alias("messages")
    )
    expected_df = message_counts.select(
        "source_system", explode(lit(list(expected_fields))).alias("field_name")
    )
    field_stats = (
        observed_stats.where(isnotnull("field_name"))
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy("source_system", "field_name")
        .agg(
            sum_or_zero("present_count").alias("present_count"),
            sum_or_zero("non_string_count").alias("non_string_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    missing_count = col("messages") - col("present_count")
    drift = (
        when(~col("field_name").isin(*expected_fields), "extra")
        .when(col("non_string_count") > 0, "retyped")
        .when(missing_count > 0, "missing")
        .otherwise("none")
    )
    return join_lookup(field_stats, message_counts, ["source_system"]).select(
        "source_system",
        "field_name",
        "present_count",
        missing_count.alias("missing_count"),
        "non_string_count",
        "first_seen_at",
        "last_seen_at",
        drift.alias("drift"),
    )
