"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the previous stage's output, and the corpus directory described
in ``reelwright.llm.queries``. Every stage except the last returns documents and preserves any
extra columns, and every stage returns an empty DataFrame for empty input. Rows that share an id
are treated as one document, and are kept or dropped together if their texts are equal. A row with
a null id is never a near duplicate, and has the lowest priority in passage deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelwright.llm.decontamination import drop_contaminated
from reelwright.llm.near_duplicates import drop_near_duplicates
from reelwright.llm.packing import plan_batches
from reelwright.llm.queries import read_table, train_severity_model
from reelwright.llm.substrings import drop_repeated_passages
from reelwright.llm.tokens import Tokenizer
from reelwright.llm.toxicity import drop_toxic
from reelwright.runtime import Scratch, scratch_scope, scratch_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keeps null/empty texts."""
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates. Keeps all null/empty texts."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a lower id, and drop documents left empty as a result.

    ``n_chars`` is set to the length of the remaining text. Keeps null/empty input texts.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Keeps null/empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each sequence's ``token_ids``, batch and slot. Null/empty texts are not batched."""
    return plan_batches(docs, Tokenizer.load())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor only
    recomputes part of one stage. Intermediate output is deleted as soon as the next is written.
    The final output includes the tokens of the cleaned texts, so ``gather_batches`` needs no other
    input.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in cleaning_stages:
            with scratch_scope():
                previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return scratch_table(packing_stage(spark, docs, sf_dir))
