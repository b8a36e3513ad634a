"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame

from reelwright.operators.frames import create_summary_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "id row block doc grade terms seeds words label score total digest other group weight host"
    " vector Toxic N_WORDS lang_pred kept piece place kind a.b c`d"
).split()


def documents(spark, texts) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) pairs or from texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_summary_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return df.selectExpr("*", *extra_columns)


def random_words(seed: int, length: int, vocab_size: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_id_per_component(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
