"""Ingestion of JSON message feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinfold.functions.dates import parse_utc_timestamp
from kinfold.operators.messages import parse_messages
from kinfold.operators.staging import materialize
from kinfold.plans.dead_letters import DeadLetterTable, to_dead_letters
from kinfold.sources.lake import Lake

RAW_MESSAGE_COLUMNS = ["message_id", "payload", "_source_system", "_ingested_at"]


def accept_messages(
    lake: Lake, entity: str, feed: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Deduplicate and parse messages into records. Malformed ones go to the dead-letter table."""
    parsed = materialize(parse_messages(feed.dropDuplicates(["message_id"]), fields))
    error = "The payload is not one complete JSON object"
    dead_letters = to_dead_letters(
        parsed.where("_malformed"),
        "message_id",
        "ingestion",
        error,
        RAW_MESSAGE_COLUMNS,
    )
    DeadLetterTable(lake, entity).send(dead_letters)
    records = parsed.where(~col("_malformed")).drop("payload", "_malformed")
    return records.withColumn("updated_at", parse_utc_timestamp("updated_at"))
