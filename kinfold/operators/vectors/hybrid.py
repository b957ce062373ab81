"""Hybrid reranking that boosts vector search hits with exact field matches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, when

from kinfold.functions.numbers import round_score
from kinfold.functions.text import is_not_blank
from kinfold.operators.joins import join_pair_records, pair_columns
from kinfold.operators.ranking import top_per_key


def rerank(
    hits: DataFrame, records: DataFrame, boosts: Mapping[str, float], k: int
) -> DataFrame:
    """Return each query's top `k` hits by cosine similarity plus a boost per exact field match.

    Adds `vector_score`, `hybrid_score` (capped at 1) and `result_rank`. Blank values get no boost.
    """
    boost_fields = records.select(
        "id", *(when(is_not_blank(f), col(f)).alias(f) for f in boosts)
    )
    boosted_score = col("vector_score")
    for name, boost in boosts.items():
        left, right = pair_columns(name)
        boosted_score += when(left == right, boost).otherwise(0.0)
    scored = (
        join_pair_records(hits, boost_fields, "left")
        .withColumn("vector_score", 1 - col("distance"))
        .select(
            "id_left",
            "id_right",
            "vector_score",
            least(boosted_score, lit(1.0)).alias("hybrid_score"),
        )
    )
    order = [round_score("hybrid_score").desc(), "id_right"]
    return top_per_key(scored, ["id_left"], order, k, "result_rank")
