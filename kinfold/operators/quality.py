"""Data quality rules, and the scores, reports and quality gates built on them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kinfold.functions.dates import parse_iso_date
from kinfold.functions.numbers import mean, percent
from kinfold.functions.text import (
    ColumnOrName,
    as_condition,
    is_not_blank,
    is_full_match,
)
from kinfold.operators.joins import join_lookup

ERROR = "error"
WARNING = "warning"


@dataclass(frozen=True)
class Rule:
    """A row-level quality check. A null result counts as a failure. Only errors reject a row.

    The condition is a Column or a SQL predicate. A rule with `unique_by` also fails every row
    that is duplicated on those columns, unless any of them is null.
    """

    name: str
    condition: Column | str = "true"
    severity: str = ERROR
    category: str = "validity"
    unique_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARNING):
            raise ValueError(
                f"rule {self.name} has the unknown severity {self.severity!r}"
            )

    def as_warning(self) -> "Rule":
        """Return a copy with warning severity, which lowers the score without rejecting the row."""
        return replace(self, severity=WARNING)

    def allowing_null(self) -> "Rule":
        """Return a copy that also passes when the condition evaluates to null."""
        condition = (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )
        return replace(self, condition=coalesce(condition, lit(True)))


def not_null(name: str, value: ColumnOrName) -> Rule:
    """Require a non-null value."""
    return Rule(name, isnotnull(value), category="completeness")


def not_blank(name: str, value: ColumnOrName) -> Rule:
    """Require at least one non-whitespace character."""
    return Rule(name, is_not_blank(value), category="completeness")


def min_length(name: str, value: ColumnOrName, length: int) -> Rule:
    """Require at least `length` code points."""
    return Rule(name, F.length(value) >= length)


def matches(name: str, value: ColumnOrName, pattern: str) -> Rule:
    """Require the entire value to match a regular expression."""
    return Rule(name, is_full_match(value, pattern))


def one_of(name: str, column: str, allowed_values: Sequence[object]) -> Rule:
    """Require the value to be one of `allowed_values`."""
    return Rule(name, col(column).isin(*allowed_values))


def between(name: str, column: str, lower_bound: float, upper_bound: float) -> Rule:
    """Require the value to be within an inclusive range."""
    return Rule(name, col(column).between(lower_bound, upper_bound))


def greater_than(name: str, column: str, other_column: str) -> Rule:
    """Require `column` to be greater than `other_column`."""
    return Rule(name, col(column) > col(other_column), category="consistency")


def unique(name: str, *columns: str) -> Rule:
    """Require rows to be unique on `columns`."""
    return Rule(name, category="uniqueness", unique_by=columns)


def past_date(name: str, column: str, today: date) -> Rule:
    """Require null or a valid yyyy-MM-dd date on or before `today`."""
    return Rule(name, isnull(column) | (parse_iso_date(column) <= lit(today)))


def score_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    min_score: float = 0.0,
    among: Column | str = "true",
) -> DataFrame:
    """Evaluate the rules and add quality result columns to each row.

    `_quality_score` is the fraction of rules passed. `_quality_errors` and `_quality_warnings` list
    the failed rules. `_quality_passed` requires no errors and a score of at least `min_score`.
    Only rows that satisfy `among` are evaluated; the others get null in all four columns.
    """
    checked_df, pass_flags = _evaluate_rules(df, rules, among)

    def list_failed_rules(severity: str) -> Column:
        names = (
            when(~pass_flags[r.name], r.name) for r in rules if r.severity == severity
        )
        return concat_ws(",", *names)

    passed_count = sum(flag.cast("int") for flag in pass_flags.values())
    quality_columns = {
        "_quality_score": passed_count / len(rules) if rules else lit(1.0),
        "_quality_errors": list_failed_rules(ERROR),
        "_quality_warnings": list_failed_rules(WARNING),
    }
    scoped_columns = (
        when(as_condition(among), value).alias(name)
        for name, value in quality_columns.items()
    )
    scored_df = checked_df.select(*df.columns, *scoped_columns)
    is_passing = col("_quality_errors") == ""
    if min_score > 0:
        is_passing &= col("_quality_score") >= min_score
    return scored_df.withColumn("_quality_passed", is_passing)


def quality_metrics() -> dict[str, Column]:
    """Return aggregate metrics for the rows evaluated by `score_rows`."""
    total_count = count("_quality_passed")
    passed_count = count_if("_quality_passed")
    return {
        "quality_passed_records": passed_count,
        "quality_failed_records": total_count - passed_count,
        "quality_pass_rate_pct": percent(passed_count, total_count),
        "mean_quality_score": mean("_quality_score"),
    }


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its pass and fail counts, computed in a single scan."""
    checked_df, pass_flags = _evaluate_rules(df, rules)

    def summarize_rule(rule: Rule) -> Column:
        total_count = count("*")
        passed_count = count_if(pass_flags[rule.name])
        return struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.severity).alias("severity"),
            lit(rule.category).alias("category"),
            total_count.alias("total_records"),
            passed_count.alias("passed_records"),
            (total_count - passed_count).alias("failed_records"),
            percent(passed_count, total_count).alias("pass_rate_pct"),
        )

    return checked_df.agg(array(*map(summarize_rule, rules)).alias("rules")).select(
        inline("rules")
    )


def batch_verdicts(
    df: DataFrame,
    rules: Sequence[Rule],
    batch_column: str,
    min_success_rate: float = 0.95,
) -> DataFrame:
    """Return each batch's failures per rule, success rate, and whether it meets the minimum rate."""
    checked_df, pass_flags = _evaluate_rules(df, rules)
    failure_counts = checked_df.groupBy(batch_column).agg(
        count("*").alias("row_count"),
        *(count_if(~flag).alias(name) for name, flag in pass_flags.items()),
    )
    total_checks = col("row_count") * len(rules)
    success_rate = (total_checks - sum(map(col, pass_flags))) / total_checks
    return failure_counts.withColumns(
        {"success_rate": success_rate, "promoted": success_rate >= min_success_rate}
    )


def _evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], among: Column | str = "true"
) -> tuple[DataFrame, dict[str, Column]]:
    """Add a boolean column per rule. Return the DataFrame and those columns keyed by rule name."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("rule names must be unique")
    pass_flags, is_in_scope = {}, as_condition(among)
    in_scope_df = df.where(is_in_scope)
    for index, rule in enumerate(rules):
        is_passing = when(is_in_scope, as_condition(rule.condition))
        if rule.unique_by:
            count_column = f"_copies_{index}"
            key_counts = in_scope_df.groupBy(*rule.unique_by).agg(
                count("*").alias(count_column)
            )
            df = join_lookup(
                df, key_counts.where(col(count_column) > 1), rule.unique_by
            )
            is_passing &= isnull(count_column)
        pass_flags[f"_passes_{index}"] = is_passing
    return df.withColumns(pass_flags), {
        r.name: col(name) for r, name in zip(rules, pass_flags)
    }
