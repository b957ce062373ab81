"""Match a stream of incoming records against known reference records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kinfold.operators.best_match import best_matches
from kinfold.operators.fuzzy import MatchRule, with_value_key
from kinfold.operators.staging import materialize
from kinfold.sources.lake import Lake
from kinfold.streaming.folders import build_checkpointed_writer


class StreamingMatcher:
    """Finds each incoming record's best reference match using one blocking key and match rule."""

    def __init__(
        self,
        lake: Lake,
        entity: str,
        blocking_key: Column,
        rule: MatchRule,
        row_key: str = "row_no",
    ):
        self._lake = lake
        self._block = blocking_key
        self._rule = rule
        self._row_key = row_key
        self.known_table = f"silver/{entity}_known"
        self.matches_table = f"gold/{entity}_arrival_matches"

    def set_known(self, reference_df: DataFrame) -> None:
        """Publish the standardized reference records that later batches are matched against."""
        self._lake.publish(
            with_value_key(reference_df, self._block, self._rule), self.known_table
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that appends one result per standardized record to `matches_table`."""
        projected_df = stream_df.select(
            self._row_key, "id", *self._rule.fields, self._block.alias("_area")
        )
        writer = build_checkpointed_writer(
            projected_df, self._lake, self.matches_table, interval
        )
        return writer.foreachBatch(self._match_batch).start()

    def matches(self) -> DataFrame:
        """Return the match results of all micro-batches processed so far."""
        return self._lake.read(self.matches_table).drop("_batch")

    def _match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's matches to its own partition. A replay adds only missing rows."""
        reference_df = self._lake.read(self.known_table)
        matches_df = best_matches(
            materialize(batch_df), reference_df, col("_area"), self._rule
        ).select(self._row_key, "id", "match_count", "matched_id", "_match_confidence")
        self._lake.append_new(
            matches_df, f"{self.matches_table}/_batch={batch_id}", [self._row_key]
        )
