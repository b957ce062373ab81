"""Publish golden record changes as keyed JSON messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kinfold.operators.distribution import change_messages
from kinfold.sources.lake import Lake
from kinfold.streaming.folders import append_stream, build_checkpointed_writer


def outbox_table(entity: str) -> str:
    """Return the name of the table that receives an entity's messages if no broker is set."""
    return f"exports/{entity}_change_messages"


def publish_changes(
    lake: Lake,
    entity: str,
    changes_df: DataFrame,
    fields: Sequence[str],
    kafka_options: Mapping[str, str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start publishing a change log stream as messages with `key`, `value` and `topic` columns.

    Messages are written to `outbox_table` exactly once. With `kafka_options` they go to Kafka
    instead, which requires Spark's Kafka connector and is at-least-once: a redelivered message
    keeps the same event ID.
    """
    messages_df = change_messages(changes_df, entity, fields)
    if kafka_options is None:
        return append_stream(messages_df, lake, outbox_table(entity), interval)
    writer = build_checkpointed_writer(messages_df, lake, f"kafka/{entity}", interval)
    return writer.format("kafka").options(**kafka_options).start()
