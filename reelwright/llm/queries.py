"""Queries that run each operator with production settings on the tables in a corpus folder.

The folder contains ``<table>.parquet`` for these tables:

- ``documents``: ``doc_id, text, lang, source, n_chars``
- ``labels``: ``doc_id, toxic`` (0 or 1) for some documents
- ``benchmark``: ``item_id, text``
- ``embeddings``: ``vec_id, embedding``
- ``pages``: ``page_id, url``
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from reelwright.llm.decontamination import flag_contaminated
from reelwright.llm.embeddings import group_similar_embeddings
from reelwright.llm.languages import fit_language_model, identify_languages
from reelwright.llm.licenses import scan_licenses
from reelwright.llm.near_duplicates import group_near_duplicates
from reelwright.llm.packing import plan_batches
from reelwright.llm.substrings import remove_repeated_passages
from reelwright.llm.tokens import Tokenizer
from reelwright.llm.toxicity import SeverityModel, fit_severity_model, score_toxicity
from reelwright.llm.urls import ALLOW, BLOCK, classify_urls
from reelwright.operators.frames import create_summary_df

# Flagged texts are graded as mild, strong or severe.
NUM_TOXIC_GRADES = 3

# Crawl rules as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train the toxicity severity model on the folder's labelled documents."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return fit_severity_model(documents, labels, split_flags_into=NUM_TOXIC_GRADES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in passages from earlier documents, and hash the other words."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    text = coalesce("text", lit(""))
    normalised_text = trim(regexp_replace(text, r"[\x09-\x0D ]{2,}+|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def length_bucketed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens, training batch and slot for every sequence of every document."""
    return plan_batches(read_table(spark, folder, "documents"), Tokenizer.load())


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to a duplicate group, using a cosine similarity threshold of 0.9."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"), cosine=0.9)


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity flag, probability, severity and grade of each document."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), train_severity_model(spark, folder)
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "severity", "grade")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences mentioned in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of five-word shingles."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), similarity=0.85
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``; unmatched pages are allowed."""
    rules = create_summary_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, folder, "pages"), rules)
