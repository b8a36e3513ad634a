"""Data skew tests: task loads stay balanced when each kind of hot group holds a third of the rows."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelwright.llm import queries
from reelwright.llm.decontamination import flag_contaminated
from reelwright.llm.embeddings import group_similar_embeddings
from reelwright.llm.substrings import remove_repeated_passages
from reelwright.llm.tool_calls import build_chat_documents, link_tool_calls
from tests.llm.support import random_words
from tests.task_loads import max_task_share, measure_task_loads

ROWS = 7_200
FILES_PER_TABLE = 16

# Sample sizes, block sizes and broadcast thresholds are scaled down to suit the test data,
# as are Spark's own thresholds.
OPERATORS = {
    "near duplicates": queries.near_duplicate_documents,
    "packing": queries.length_bucketed_batches,
    "licences": queries.license_labels,
    "urls": queries.url_verdicts,
    "embeddings": lambda spark, folder: group_similar_embeddings(
        queries.read_table(spark, folder, "embeddings"), sample_rows=ROWS // 10
    ),
    "passages": lambda spark, folder: remove_repeated_passages(
        queries.read_table(spark, folder, "documents"), block_bytes=20_000
    ),
    "leaks": lambda spark, folder: flag_contaminated(
        *(
            queries.read_table(spark, folder, name)
            for name in ("documents", "benchmark")
        ),
        broadcast_terms=0,
    ),
    "chats": lambda spark, folder: build_chat_documents(
        link_tool_calls(queries.read_table(spark, folder, "conversations"), {}), 32
    ),
}


def build(spark: SparkSession, tables: Path, name: str) -> DataFrame:
    return OPERATORS[name](spark, tables)


def write_skewed_tables(folder: Path) -> None:
    """Write synthetic tables whose rows cycle through exact duplicate, near duplicate and unique."""
    ids = np.arange(ROWS)
    noise = np.random.default_rng(0).standard_normal((ROWS, 32))
    row_types = ids % 3
    texts = [
        random_words(doc_id if row_type == 2 else 0, 100)
        for doc_id, row_type in enumerate(row_types)
    ]
    for doc_id in range(1, ROWS, 3):
        for position in random.Random(doc_id).sample(range(100), 1 + doc_id % 4):
            texts[doc_id][position] = f"edit{doc_id}"
    skewed_ids = ids * (row_types > 0)
    vectors = (row_types < 2)[:, None] + noise * np.array([0, 0.05, 1])[row_types, None]
    tables = {
        "documents": {"doc_id": ids, "text": list(map(" ".join, texts))},
        "benchmark": {"item_id": [0], "text": [" ".join(texts[0][:12])]},
        "embeddings": {"vec_id": ids, "embedding": vectors.tolist()},
        "pages": {
            "page_id": ids,
            "url": [f"http://{host_id}.example.com/" for host_id in skewed_ids],
        },
        "conversations": {
            "conv_id": skewed_ids,
            "turn": ids,
            "role": ["user"] * ROWS,
            "text": ids,
        },
    }
    for name, columns in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part, batch in enumerate(
            pa.table(columns).to_batches(ROWS // FILES_PER_TABLE)
        ):
            pq.write_table(pa.table(batch), folder / f"{name}.parquet/{part}.parquet")


@pytest.fixture(scope="module")
def shuffle_reads(tmp_path_factory):
    tables = tmp_path_factory.mktemp("hot")
    event_log_dir = tmp_path_factory.mktemp("events")
    write_skewed_tables(tables)
    return measure_task_loads(build, tables, list(OPERATORS), event_log_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_each_task_reads_under_a_fifth_of_stage_input(shuffle_reads, name):
    assert max_task_share(shuffle_reads[name]) < 1 / 5


@pytest.mark.parametrize("name", OPERATORS)
def test_shuffle_rows_are_not_quadratic_in_group_size(shuffle_reads, name):
    assert (
        max(sum(row_count for row_count, _ in tasks) for tasks in shuffle_reads[name])
        < 50 * ROWS
    )
