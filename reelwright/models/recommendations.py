"""Film recommendations for each customer.

Customers rent what is in stock at the store they visit. A film's score for a customer is the
probability that their next rental is that film: a weighted average of its rental share at their
primary store and its global rental share, weighted by how loyal customers are to their primary
store.

No customer is scored against the full catalogue, but the result is still exact: for a customer
who has seen ``n`` films, the top ``k`` unseen films are within the top ``n + k`` of the global
ranking and of their store's ranking.

Tables that grow with the data are never broadcast. Spark would decide based on file size, and
tables of ids and ranks take about a byte per row on disk but dozens of times that when broadcast.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from reelwright.defaults import MODEL_CUTOFF
from reelwright.functions.dates import timestamp_ntz_literal
from reelwright.models.quality import publish_with_quality
from reelwright.operators.frames import union_all
from reelwright.operators.ranking import desc_with_tiebreaker, top_k_per_group
from reelwright.operators.running import number_rows, number_rows_per_group
from reelwright.operators.skew import salted_join
from reelwright.plans import trade
from reelwright.runtime import scratch_scope, scratch_table, get_shuffle_partitions
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location

_RANKS_PER_BLOCK = 1_000


@scratch_scope()
def recommend_films(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    cutoff: datetime = MODEL_CUTOFF,
    suggestions: int = 10,
) -> DataFrame:
    """Recommend unseen films, ranked by score, to every customer who rented before ``cutoff``.

    ``recommendations_quality`` reports the hit rate (the share of returning customers who went on
    to rent a recommended film) alongside a baseline of the globally most popular unseen films.
    """
    db, warehouse = open_job(spark, source, target)
    raw_rentals = db["rental"].select("customer_id", "inventory_id", "rental_date")
    rentals = salted_join(
        raw_rentals, _disable_broadcast(trade.copies(db)), "inventory_id"
    )
    is_before_cutoff = col("rental_date") < timestamp_ntz_literal(cutoff)
    visits = scratch_table(
        rentals.filter(is_before_cutoff)
        .select("customer_id", "store_id", "film_id")
        .distinct()
    )
    customers = scratch_table(_get_primary_stores(visits))
    total_visits, primary_visits = customers.agg(
        F.sum("visits"), F.sum("usual_visits")
    ).first()
    loyalty = (primary_visits or 0) / ((total_visits or 0) + 1)

    def get_top_unseen_films(candidates: DataFrame) -> DataFrame:
        unseen = candidates.join(
            _disable_broadcast(visits), ["customer_id", "film_id"], "left_anti"
        )
        scored = unseen.groupBy("customer_id", "film_id").agg(
            F.max("score").alias("score")
        )
        top_films = top_k_per_group(
            scored, "customer_id", "score", "film_id", suggestions
        )
        return scratch_table(
            top_films.select("customer_id", "position", "film_id", "score")
        )

    ranks = scratch_table(_generate_candidate_ranks(customers, suggestions))
    global_ranking = _rank_films_globally(
        visits, weight=(1 - loyalty) / (total_visits or 1)
    )
    # Nearly every customer has the top ranks as candidates, so this join key is heavily skewed.
    baseline = get_top_unseen_films(
        salted_join(ranks, _disable_broadcast(global_ranking), "rank")
    )
    store_rank_key = concat_ws(" ", "store_id", "rank").alias("shelf")
    store_ranking = _rank_films_by_store(visits, global_ranking, loyalty).select(
        store_rank_key, "film_id", "score"
    )
    store_candidates = salted_join(
        ranks.select("customer_id", store_rank_key),
        _disable_broadcast(store_ranking),
        "shelf",
    )
    personalized = get_top_unseen_films(union_all([baseline, store_candidates]))

    holdout = rentals.filter(~is_before_cutoff)
    quality = _compute_hit_rates(
        holdout, customers, hit_rate=personalized, baseline_hit_rate=baseline
    )
    return publish_with_quality(warehouse, "recommendations", personalized, quality)


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark broadcasts neither side."""
    return df.hint("merge")


def _get_primary_stores(visits: DataFrame) -> DataFrame:
    """Return each customer's most visited store, breaking ties by lowest store id."""
    return (
        visits.groupBy("customer_id", "store_id")
        .count()
        .groupBy("customer_id")
        .agg(
            min_by("store_id", struct(-col("count"), "store_id")).alias("store_id"),
            F.max("count").alias("usual_visits"),
            F.sum("count").alias("visits"),
        )
    )


def _generate_candidate_ranks(customers: DataFrame, suggestions: int) -> DataFrame:
    """Return one row per customer and rank that could hold one of their top unseen films.

    Ranks are generated in blocks so that the most active customer is spread across several tasks.
    """
    max_rank = col("visits") + suggestions
    block_start = col("first")
    block_starts = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
    ranks = explode(
        sequence(block_start, least(max_rank, block_start + _RANKS_PER_BLOCK - 1))
    )
    return (
        customers.withColumn("first", block_starts)
        .repartition(
            get_shuffle_partitions(customers.sparkSession), "customer_id", "first"
        )
        .select("customer_id", "store_id", ranks.alias("rank"))
    )


def _rank_films_globally(visits: DataFrame, weight: float) -> DataFrame:
    """Rank films by distinct customer count, returning ``film_id, score, rank``."""
    films = visits.groupBy("film_id").agg(
        (count_distinct("customer_id") * weight).alias("score")
    )
    return number_rows(films, desc_with_tiebreaker("score", "film_id"), "rank")


def _rank_films_by_store(
    visits: DataFrame, global_ranking: DataFrame, loyalty: float
) -> DataFrame:
    """Rank the films rented at each store, returning ``store_id, film_id, score, rank``."""
    store_totals = visits.groupBy("store_id").agg(count("*").alias("store_visits"))
    store_score = loyalty * col("count") / col("store_visits")
    counts = scratch_table(visits.groupBy("store_id", "film_id").count())
    counts_with_totals = salted_join(
        counts, _disable_broadcast(store_totals), "store_id"
    )
    scored = salted_join(
        counts_with_totals, _disable_broadcast(global_ranking), "film_id"
    )
    films = scratch_table(
        scored.select(
            "store_id", "film_id", (col("score") + store_score).alias("score")
        )
    )
    return number_rows_per_group(
        films, "store_id", desc_with_tiebreaker("score", "film_id"), "rank"
    )


def _compute_hit_rates(
    holdout: DataFrame, customers: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """Compute, per recommendation set, the share of returning customers who rented from it."""
    join_keys = ["customer_id", "film_id"]
    rented = holdout.select(join_keys).distinct()
    for name, films in recommendations.items():
        rented = rented.join(
            _disable_broadcast(films.select(*join_keys, lit(1).alias(name))),
            join_keys,
            "left",
        )
    hits = rented.groupBy("customer_id").agg(
        *(F.max(name).alias(name) for name in recommendations)
    )
    return hits.join(_disable_broadcast(customers), "customer_id").agg(
        count("*").alias("customers"),
        *(avg(zeroifnull(name)).alias(name) for name in recommendations),
    )
