"""SLA checks for the golden table, and alerts on unhealthy loads."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from kinfold.functions.dates import hours_between, seconds_between
from kinfold.operators.ranking import Ordered


@dataclass(frozen=True)
class ServiceLevels:
    """SLA targets for the age of the latest record and the field completeness of golden records."""

    max_age_hours: float = 1.0
    min_completeness: float = 0.95


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for load alerts. A value equal to its threshold does not trigger an alert."""

    min_pass_rate: float = 0.8
    max_seconds: float = 3600.0
    min_volume_ratio: float = 0.5


def service_level_report(
    records: DataFrame,
    golden_records: DataFrame,
    fields: Mapping[str, str],
    now: datetime,
    sla: ServiceLevels = ServiceLevels(),
) -> DataFrame:
    """Return one freshness row and one completeness row per field. No data counts as a breach."""

    def build_check(
        name: str, measured: Column, target: float, is_met: Column, severity: str
    ) -> Column:
        return struct(
            lit(name).alias("check_name"),
            measured.alias("measured"),
            lit(float(target)).alias("target"),
            coalesce(~is_met, lit(True)).alias("breached"),
            lit(severity).alias("severity"),
        )

    def check_completeness(name: str, column: str) -> Column:
        ratio = try_divide(count(column), count("*"))
        target = sla.min_completeness
        return build_check(f"{name}_completeness", ratio, target, ratio >= target, "P2")

    age = hours_between(F.max("updated_at"), lit(now))
    max_age = sla.max_age_hours
    freshness_df = records.agg(
        array(build_check("freshness_hours", age, max_age, age <= max_age, "P1"))
    )
    completeness_df = golden_records.agg(
        array(*(check_completeness(*field) for field in fields.items()))
    )
    return freshness_df.union(completeness_df).toDF("checks").select(inline("checks"))


def load_alerts(
    scored_df: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return one row per load and triggered alert. The input must have `_quality_passed`.

    A load is identified by `source_system` and `batch_id`. Its row count is compared with that
    of the previous load from the same source.
    """
    loads = scored_df.groupBy("source_system", "batch_id").agg(
        count("*").alias("rows"),
        count_if("_quality_passed").alias("passed"),
        F.min("landed_at").alias("started_at"),
        F.max("landed_at").alias("ended_at"),
    )
    ordered_loads = Ordered.of(
        loads, ["source_system"], ["started_at", "batch_id"]
    ).running(
        "previous", "max", struct("started_at", "batch_id", "rows"), inclusive=False
    )

    def build_alert(
        name: str, measured: Column, threshold: float, is_lower_bound: bool
    ) -> Column:
        details = struct(
            lit(name).alias("alert_type"),
            measured.alias("measured"),
            lit(float(threshold)).alias("threshold"),
            lit("warning").alias("severity"),
        )
        return when(
            measured < threshold if is_lower_bound else measured > threshold, details
        )

    row_count = col("rows")
    alerts = array(
        build_alert(
            "low_pass_rate",
            col("passed") / row_count,
            thresholds.min_pass_rate,
            is_lower_bound=True,
        ),
        build_alert(
            "slow_load",
            seconds_between("started_at", "ended_at"),
            thresholds.max_seconds,
            is_lower_bound=False,
        ),
        build_alert(
            "volume_drop",
            row_count / col("previous.rows"),
            thresholds.min_volume_ratio,
            is_lower_bound=True,
        ),
    )
    return ordered_loads.rows.select(
        "source_system", "batch_id", inline(array_compact(alerts))
    )
