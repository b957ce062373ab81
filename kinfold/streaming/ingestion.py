"""Exactly-once streaming ingestion of JSON messages into the bronze layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from kinfold.operators.messages import parse_messages
from kinfold.operators.validation import with_first_failure
from kinfold.plans.dead_letters import to_dead_letters
from kinfold.plans.feeds import RAW_MESSAGE_COLUMNS
from kinfold.sources.lake import Lake
from kinfold.streaming.folders import append_stream, read_parquet_stream


def messages_table(entity: str) -> str:
    """Return the bronze table name for an entity's streamed messages."""
    return f"bronze/{entity}_messages"


def dead_letters_table(entity: str) -> str:
    """Return the dead-letter table name for an entity's streamed messages."""
    return f"quarantine/{entity}_messages"


def ingest_messages(
    lake: Lake,
    entity: str,
    feed_df: DataFrame,
    fields: Sequence[str],
    checks: Mapping[str, Column],
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start ingesting deduplicated messages, each with a `verdict`: its first failed check or "ok".

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store retains every
    message ID, and nothing else. A second, stateless query reads the bronze table and writes failed
    messages to the dead-letter table. Without `interval`, it starts after the first query finishes.
    """
    parsed_df = parse_messages(feed_df.dropDuplicates(["message_id"]), fields)
    validated_df = with_first_failure(parsed_df, checks)
    verdict = coalesce("failure_reason", lit("ok")).alias("verdict")
    messages_df = validated_df.select(
        "message_id", "payload", *fields, "_ingested_at", verdict, "_source_system"
    )
    bronze_query = append_stream(
        messages_df, lake, messages_table(entity), interval, ["_source_system"]
    )
    if interval is None:
        bronze_query.awaitTermination()
    bronze_df = read_parquet_stream(
        lake.spark, lake.path(messages_table(entity)), messages_df.schema
    )
    failed_df = bronze_df.where(col("verdict") != "ok")
    dead_letters_df = to_dead_letters(
        failed_df, "message_id", "ingestion", col("verdict"), RAW_MESSAGE_COLUMNS
    )
    return [
        bronze_query,
        append_stream(dead_letters_df, lake, dead_letters_table(entity), interval),
    ]
