"""Upsert and merge operations that apply a batch of changes to a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from kinfold.functions.text import as_condition
from kinfold.operators.staging import materialize


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `updates` added, replacing any existing rows with the same keys."""
    return target.join(updates.select(*keys), list(keys), "left_anti").unionByName(
        updates
    )


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    delete_when: Column | str = "false",
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge `changes` into `target`, setting `merge_action` to "updated", "inserted" or "kept".

    A matched target row is deleted if the change satisfies `delete_when`. Otherwise its
    `update_columns` (all by default) are overwritten. Unmatched changes are inserted.
    """
    changes = materialize(changes)
    duplicate_key = (
        changes.groupBy(*keys).count().where(col("count") > 1).select(*keys).first()
    )
    if duplicate_key:
        raise ValueError(f"the changes hold {duplicate_key.asDict()} more than once")
    value_columns = [name for name in target.columns if name not in keys]
    old_df = target.select(*keys, struct(*value_columns).alias("_old"))
    new_df = changes.select(
        *keys,
        struct(*value_columns).alias("_new"),
        as_condition(delete_when).alias("_delete"),
    )
    is_insert = isnull("_old")
    is_unchanged = isnull("_new")

    def merge_column(name: str) -> Column:
        use_new_value = (
            ~is_unchanged
            if update_columns is None or name in update_columns
            else is_insert
        )
        return (
            when(use_new_value, col("_new")[name])
            .otherwise(col("_old")[name])
            .alias(name)
        )

    action = when(is_insert, "inserted").when(is_unchanged, "kept").otherwise("updated")
    return (
        old_df.join(new_df, list(keys), "full")
        .where(is_insert | is_unchanged | ~col("_delete"))
        .select(*keys, *map(merge_column, value_columns), action.alias("merge_action"))
    )
