"""Graph queries: entity resolution for customer accounts and co-star distances between actors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from reelwright.functions.text import normalize_for_matching
from reelwright.operators.frames import union_all
from reelwright.operators.graph import connected_components, hop_distances
from reelwright.operators.joins import lookup_join, repeats
from reelwright.operators.ranking import top_k
from reelwright.runtime import scratch_table
from reelwright.sources.tables import Source, open_tables


def link_duplicate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every account with the lowest customer ID and the size of its duplicate group.

    Accounts match on email, or on name and address, ignoring case and surrounding spaces.
    Matching is transitive, with no limit on chain length.
    """
    renter = open_tables(spark, source)["renter"]
    duplicates = find_duplicate_accounts(renter)
    group_sizes = duplicates.groupBy("kept_customer_id").agg(
        (count("*") + 1).alias("group_size")
    )
    accounts = (
        renter.select("customer_id")
        .join(duplicates, "customer_id", "left")
        .withColumn("kept_customer_id", coalesce("kept_customer_id", "customer_id"))
    )
    return lookup_join(accounts, group_sizes, "kept_customer_id", "left").select(
        "customer_id",
        "kept_customer_id",
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def costar_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each credited actor's distance from the most credited actor in the co-star graph.

    Each shared film is one hop. The distance is null for unreachable actors.
    """
    credits = open_tables(spark, source)["film_actor"]
    actors = credits.groupBy("actor_id").agg(count("*").alias("film_count"))
    top_actor = top_k(actors, "film_count", "actor_id", 1)
    return actors.join(
        hop_distances(credits, "actor_id", "film_id", top_actor), "actor_id", "left"
    )


def find_duplicate_accounts(renter: DataFrame) -> DataFrame:
    """Map each duplicate ``customer_id`` to ``kept_customer_id``, the lowest ID in its group.

    The account with the lowest ID is not itself included.
    """
    email_keys = renter.select(
        "customer_id", normalize_for_matching("email").alias("email")
    )
    name_address_keys = renter.select(
        "customer_id",
        "address_id",
        normalize_for_matching("first_name").alias("first_name"),
        normalize_for_matching("last_name").alias("last_name"),
    )
    edges = union_all(
        repeats(match_keys, "customer_id", "lower").selectExpr(
            "customer_id AS node", "lower"
        )
        for match_keys in (email_keys.filter(col("email") != ""), name_address_keys)
    )
    return connected_components(scratch_table(edges)).toDF(
        "customer_id", "kept_customer_id"
    )
