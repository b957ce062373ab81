"""Canopy clustering: overlapping groups of records whose names share enough words.

Two names are similar if their Jaccard similarity meets the threshold. The centres form a maximal
independent set of the similarity graph, chosen in parallel rounds (Luby, "A Simple Parallel
Algorithm for the Maximal Independent Set Problem", 1986): a name becomes a centre if its hash is
lower than that of every undecided neighbour.

One common word can make a large share of all names similar, so similar pairs are not enumerated.
Two names of a and b words are similar if and only if they share a word subset of a certain size.
Each name is therefore added to one bucket per such subset and neighbour size (`joined`), and probes
the bucket in which its neighbours store the same subset (`watched`). The minimum hash in a bucket
is computed by aggregation.

Names with too many words to enumerate their subsets are handled afterwards by prefix filtering on
their rarest words. When many of them share such a word, only a sample is considered as candidate
centres in each round.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    lit,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from kinfold.functions.similarity import jaccard
from kinfold.functions.text import words
from kinfold.operators.blocking import TILE_ROWS
from kinfold.operators.joins import (
    suffix_join_sides,
    join_lookup,
    pair_columns,
    tiled_join,
)
from kinfold.operators.sampling import uniform_hash
from kinfold.operators.staging import (
    MeasuredFrame,
    materialize,
    materialize_counted,
    materialize_measured,
    create_small_table,
)

MAX_SUBSET_WORDS = 6
INITIAL_CANDIDATES_PER_WORD = 64

_ROUNDING_MARGIN = 1e-9


def token_canopies(
    records: DataFrame, column: str, threshold: float = 0.3
) -> DataFrame:
    """Return one row per centre (`canopy_id`) and similar record (`id`), with their `similarity`.

    Uses Jaccard similarity on distinct words. Every record with at least one word belongs to a
    canopy, and centre selection is deterministic.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    name_key = array_join(sort_array(words(column)), " ")
    record_names = materialize(records.select("id", name_key.alias("name"))).where(
        col("name") != ""
    )
    names = materialize(record_names.groupBy("name").agg(F.min("id").alias("id")))
    short_pairs = materialize(
        _cluster_short_names(names.where(~_is_long_name()), threshold)
    )
    long_pairs = _cluster_long_names(
        names, short_pairs.where("name = centre").select("name"), threshold
    )
    memberships = short_pairs.union(long_pairs).withColumn(
        "similarity", jaccard(words("name"), words("centre"))
    )
    canopies = join_lookup(
        memberships, names.toDF("centre", "canopy_id"), ["centre"], "inner"
    )
    return join_lookup(record_names, canopies, ["name"], "inner").select(
        "canopy_id", "id", "similarity"
    )


def _is_long_name() -> Column:
    return F.size(split("name", " ")) > MAX_SUBSET_WORDS


def _cluster_short_names(names: DataFrame, threshold: float) -> DataFrame:
    """Select centres among short names and pair each `name` with every similar `centre`."""
    buckets = materialize(
        _filter_shared_buckets(materialize(_subset_buckets(names, threshold)))
    )
    non_centres = materialize_measured(_find_non_centres(buckets)).for_join
    centre_buckets = buckets.join(non_centres, "name", "left_anti").select(
        col("joined").alias("watched"), col("name").alias("centre")
    )
    memberships = join_lookup(buckets, centre_buckets, ["watched"], "inner").select(
        "name", "centre"
    )
    centres = names.join(non_centres, "name", "left_anti")
    return memberships.union(centres.select("name", "name")).distinct()


def _cluster_long_names(
    names: DataFrame, centres: DataFrame, threshold: float
) -> DataFrame:
    """Add centres until all long names are covered; return the memberships involving a long name."""
    indexed = materialize(_explode_rarest_words(names, threshold))
    uncovered = indexed.where(_is_long_name())
    memberships = new_memberships = _close(
        uncovered, indexed.join(centres, "name", "left_semi"), threshold
    )
    candidates_per_word = INITIAL_CANDIDATES_PER_WORD
    while True:
        uncovered, remaining = materialize_counted(
            uncovered.join(new_memberships, "name", "left_anti")
        )
        if not remaining:
            return memberships
        with_word_counts = join_lookup(
            uncovered, uncovered.groupBy("word").count(), ["word"]
        )
        deferred = with_word_counts.where(
            uniform_hash(["name"]) * col("count") > candidates_per_word
        )
        candidates = materialize(uncovered.join(deferred, "name", "left_anti"))
        non_centres = _find_non_centres(
            _pair_buckets(_close(candidates, candidates, threshold))
        )
        new_memberships = _close(
            indexed, candidates.join(non_centres, "name", "left_anti"), threshold
        )
        memberships = memberships.union(new_memberships)
        candidates_per_word *= 4


def _min_word_overlap(size_a: int, size_b: int, threshold: float) -> int:
    return max(
        math.ceil(threshold * (size_a + size_b) / (1 + threshold) - _ROUNDING_MARGIN), 1
    )


def _subset_buckets(names: DataFrame, threshold: float) -> DataFrame:
    """Build index (`joined`) and probe (`watched`) bucket keys for short names.

    One name probes another's bucket if and only if the two are similar.
    """
    sizes = range(1, MAX_SUBSET_WORDS + 1)
    subsets = create_small_table(
        names.sparkSession,
        [
            (size, other_size, list(positions))
            for size in sizes
            for other_size in sizes
            if _min_word_overlap(size, other_size, threshold) <= other_size
            for positions in combinations(
                range(size), _min_word_overlap(size, other_size, threshold)
            )
        ],
        "own int, other int, places array<int>",
    )
    subset = transform("places", lambda position: get("words", position))
    return (
        names.withColumn("words", split("name", " "))
        .join(broadcast(subsets), F.size("words") == col("own"))
        .withColumn("subset", subset)
        .select(
            "name",
            concat_ws(" ", "subset", "own", "other").alias("joined"),
            concat_ws(" ", "subset", "other", "own").alias("watched"),
        )
    )


def _explode_rarest_words(names: DataFrame, threshold: float) -> DataFrame:
    """Explode each name's rarest words into `word`. Similar names always share one of them."""
    name_words = names.select("name", explode(split("name", " ")).alias("word"))
    by_rarity = (
        join_lookup(name_words, name_words.groupBy("word").count(), ["word"])
        .groupBy("name")
        .agg(sort_array(collect_list(struct("count", "word")))["word"].alias("words"))
    )
    size = F.size("words")
    rarest = F.slice(
        "words", 1, (size - ceil(size * threshold - _ROUNDING_MARGIN) + 1).cast("int")
    )
    return by_rarity.withColumn("word", explode(rarest))


def _close(members: DataFrame, centres: DataFrame, threshold: float) -> DataFrame:
    """Materialize the similar (`name`, `centre`) pairs. Inputs come from `_explode_rarest_words`."""
    left, right = suffix_join_sides(
        *(df.withColumnRenamed("name", "id") for df in (members, centres)), "word"
    )
    pairs = tiled_join(
        left, right, "word", jaccard(*pair_columns("words")) >= threshold, TILE_ROWS
    )
    return materialize(
        pairs.select("id_left", "id_right").toDF("name", "centre").distinct()
    )


def _pair_buckets(similar_pairs: DataFrame) -> DataFrame:
    """Convert similar pairs to buckets: each name has its own, which its neighbours probe."""
    edges = similar_pairs.where("name != centre").select("name", "name", "centre")
    return edges.toDF("name", "joined", "watched")


def _filter_shared_buckets(buckets: DataFrame) -> DataFrame:
    """Drop the many rows whose probed bucket contains no other name."""
    bucket_sizes = buckets.groupBy(col("joined").alias("watched")).count()
    neighbor_count = col("count") - (col("joined") == col("watched")).cast("int")
    return (
        join_lookup(buckets, bucket_sizes, ["watched"], "inner")
        .where(neighbor_count > 0)
        .drop("count")
    )


def _find_non_centres(buckets: DataFrame) -> DataFrame:
    """Run Luby's algorithm and return the non-centre names, each of which is similar to a centre."""
    priority = struct(xxhash64("name").alias("lot"), "name")
    join_key = col("joined").alias("watched")
    non_centres = buckets.select("name").where(lit(False))
    undecided = buckets
    remaining = 1
    while remaining:
        bucket_minima = undecided.groupBy(join_key).agg(F.min(priority).alias("rival"))
        outranked = _distinct_names(
            join_lookup(undecided, bucket_minima, ["watched"]).where(
                col("rival") < priority
            )
        )
        centre_buckets = (
            undecided.join(outranked.for_join, "name", "left_anti")
            .select(join_key)
            .distinct()
        )
        unselected = undecided.join(outranked.for_join, "name", "left_semi")
        covered = _distinct_names(
            join_lookup(unselected, centre_buckets, ["watched"], "left_semi")
        )
        uncovered = unselected.join(covered.for_join, "name", "left_anti")
        undecided, remaining = materialize_counted(uncovered)
        non_centres = non_centres.union(covered.rows)
    return non_centres


def _distinct_names(buckets: DataFrame) -> MeasuredFrame:
    return materialize_measured(buckets.select("name").distinct())
