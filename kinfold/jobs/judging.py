"""Jobs that send uncertain pairs to an LLM judge and process its replies."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.entities import customer
from kinfold.jobs.shared import load_standardized_customers, scored_pairs
from kinfold.operators import judging
from kinfold.operators.judging import Judge, Pricing
from kinfold.plans.adjudication import adjudicate
from kinfold.sources.inputs import load, load_repartitioned
from kinfold.sources.lake import Lake, Metrics

_VERDICT_COLUMNS = ("llm_match", "llm_confidence", "llm_reasoning")


def llm_prompts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Build a prompt for each uncertain customer pair and write a cost estimate to the metrics log."""
    uncertain_pairs = scored_pairs(spark, data_dir, "customer").where(
        judging.is_uncertain()
    )
    prompts = judging.with_prompts(
        uncertain_pairs,
        load_standardized_customers(spark, data_dir),
        customer.DISPLAY_FIELDS,
    )
    return Lake(spark, lake_dir).publish(
        prompts.select("pair_id", "record_a", "record_b", "prompt"),
        "gold/customer_prompts",
        Metrics("judge", pricing.estimate()),
    )


def llm_parse_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the verdict, confidence and reasoning from each recorded reply, where possible."""
    replies = load(spark, data_dir, "llm_replies").dropDuplicates(["reply_id"])
    return judging.parse_replies(replies).select(
        "reply_id", "pair_id", "replied_at", "parsed", *_VERDICT_COLUMNS
    )


def llm_adjudicate_pairs(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    judge: Judge | None = None,
) -> DataFrame:
    """Return the final decision for each scored pair. The default judge replays recorded replies."""
    judge = judge or judging.recorded_judge(
        load_repartitioned(spark, data_dir, "llm_replies")
    )
    return adjudicate(
        Lake(spark, lake_dir), "pairs", scored_pairs(spark, data_dir), judge
    ).select(
        "pair_id",
        "match_probability",
        "tier",
        "_needs_llm_review",
        *_VERDICT_COLUMNS,
        "final_match",
        "final_decision",
    )
