"""Dead letters: failed rows, stored in full so that they can be repaired and replayed.

The table is append-only. A replay appends a new state for each dead letter it retries, and the
state with the highest `retry_count` is the current one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from kinfold.functions.json_text import to_json
from kinfold.operators.joins import join_lookup
from kinfold.operators.ranking import latest_per_key
from kinfold.operators.staging import materialize
from kinfold.operators.validation import validate_schema
from kinfold.sources.lake import Lake

_STATE_KEY = ("phase", "row_key", "retry_count")


def to_dead_letters(
    failed_df: DataFrame,
    row_key: str,
    phase: str,
    error: Column | str,
    data_columns: list[str],
) -> DataFrame:
    """Convert failed rows to dead letters with `data_columns` as JSON. Supports streaming."""
    return failed_df.select(
        col(row_key).alias("row_key"),
        col("id").cast("string").alias("record_id"),
        lit(phase).alias("phase"),
        lit(error).alias("error_message"),
        to_json(struct(*data_columns)).alias("record_data"),
        current_timestamp().alias("failed_at"),
        lit(0).cast("bigint").alias("retry_count"),
        lit(False).alias("resolved"),
        lit(None).cast("string").alias("repaired_data"),
    )


class DeadLetterTable:
    """The dead-letter table for one entity."""

    def __init__(self, lake: Lake, entity: str):
        self._lake = lake
        self._table = f"quarantine/{entity}_dead_letters"

    def send(self, dead_letters: DataFrame) -> None:
        """Append `to_dead_letters` output, skipping rows already stored for the phase and retry."""
        self._lake.append_new(dead_letters, self._table, _STATE_KEY)

    def current(self) -> DataFrame:
        """Return the latest state of each dead letter."""
        return latest_per_key(
            self._lake.read(self._table), ["phase", "row_key"], ["retry_count"]
        )

    def pending(self, phase: str) -> DataFrame:
        """Return the unresolved dead letters for a phase, oldest first."""
        unresolved = self.current().where((col("phase") == phase) & ~col("resolved"))
        return unresolved.orderBy("failed_at", "row_key")

    def replay(
        self,
        phase: str,
        stored_schema: StructType,
        repair: Callable[[DataFrame], DataFrame],
        expected_schema: StructType,
        target_table: str,
        row_key: str,
    ) -> None:
        """Deserialize and repair the pending rows, then add all resolved rows to `target_table`.

        `repair` receives one extra column, `_letter`, which it must preserve. `target_table` holds
        rows that passed `validate_schema`; rows whose `row_key` it already contains are skipped.
        """
        restored = self.pending(phase).select(
            inline(array(from_json("record_data", stored_schema))),
            struct("*").alias("_letter"),
        )
        validated = materialize(validate_schema(repair(restored), expected_schema))
        next_state = (
            col("_letter")
            .withField("retry_count", col("_letter.retry_count") + 1)
            .withField("resolved", col("_schema_valid"))
            .withField("repaired_data", to_json(struct(*stored_schema.names)))
        )
        self.send(validated.select(next_state.alias("letter")).select("letter.*"))

        resolved = self.current().where((col("phase") == phase) & col("resolved"))
        parsed = resolved.select(
            inline(array(from_json("repaired_data", stored_schema)))
        )
        repaired = validate_schema(parsed, expected_schema)
        existing = self._lake.read(target_table, repaired.schema)
        new_rows = join_lookup(
            repaired, existing.select(row_key), [row_key], "left_anti"
        )
        self._lake.publish(existing.union(new_rows), target_table)
