"""Entity resolution spec and blocking strategies for an entity type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kinfold.functions.text import ColumnOrName
from kinfold.operators.blocking import block_key
from kinfold.operators.comparisons import WeightedRule, link_in_passes
from kinfold.operators.dedup import DedupKey
from kinfold.operators.enrichment import Lookup
from kinfold.operators.fuzzy import MatchRule, link_in_blocks, match_neighbors
from kinfold.operators.quality import Rule
from kinfold.operators.survivorship import SurvivorshipRule


class BlockingStrategy(Protocol):
    """Strategy for selecting the candidate record pairs to compare."""

    def links(self, df: DataFrame, rule: MatchRule | WeightedRule) -> DataFrame:
        """Return matched pairs with `id_left`, `id_right`, `_match_confidence` and any details."""


@dataclass(frozen=True)
class SortedNeighborhoodBlocking:
    """Compare records that are at most `window` positions apart when sorted by `sort_key`."""

    sort_key: str
    window: int

    def links(self, df: DataFrame, rule: MatchRule) -> DataFrame:
        """Return matched pairs within the sliding window."""
        return match_neighbors(df, self.sort_key, self.window, rule)


@dataclass(frozen=True)
class KeyBlocking:
    """Compare records that share a blocking key built from `parts` (columns or expressions)."""

    parts: Sequence[ColumnOrName]

    def key(self) -> Column:
        """Return the blocking key, or null if any part is missing."""
        return block_key(*self.parts)

    def links(self, df: DataFrame, rule: MatchRule) -> DataFrame:
        """Return matched pairs per block; records with equal values link only to the first one."""
        return link_in_blocks(df, self.key(), rule)


@dataclass(frozen=True)
class MultiPassBlocking:
    """Compare the candidate pairs from several blocking passes using a `WeightedRule`."""

    passes: Sequence[SortedNeighborhoodBlocking | KeyBlocking]

    def links(self, df: DataFrame, rule: WeightedRule) -> DataFrame:
        """Return the distinct matched pairs across all passes.

        Exact duplicates within a block link only to the first of them.
        """
        block_keys = [
            strategy.key()
            for strategy in self.passes
            if isinstance(strategy, KeyBlocking)
        ]
        window_passes = [
            strategy
            for strategy in self.passes
            if isinstance(strategy, SortedNeighborhoodBlocking)
        ]
        sort_specs = [
            (col(strategy.sort_key), strategy.window) for strategy in window_passes
        ]
        return link_in_passes(df, block_keys, sort_specs, rule)


@dataclass(frozen=True)
class EntitySpec:
    """Configuration for resolving source records of one entity type into golden records.

    Source records need `id`, `updated_at`, `source_system`, lineage columns, and a unique
    `row_key`. The highest `row_key` breaks ties between versions with the same timestamp.
    Matching ignores values in `placeholder_fields` that are shared by many records with
    dissimilar values in the match rule's first field.
    """

    name: str
    schema: StructType
    quality_rules: Sequence[Rule]
    forms: Mapping[str, Column]
    blocking: BlockingStrategy
    match_rule: MatchRule | WeightedRule
    survivorship: Sequence[SurvivorshipRule]
    lookups: Sequence[Lookup] = ()
    dedup_keys: Sequence[DedupKey] = ()
    dedup_keep: str = "best_quality"
    min_quality_score: float = 0.0
    row_key: str = "row_no"
    placeholder_fields: Sequence[str] = ()
