import hashlib
import itertools
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pestle.llm import exact_dedup, queries
from pestle.llm.exact_dedup import (
    BLOCK_BYTES,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from pestle.llm.statements import EXACT_DUPLICATES_SQL
from pestle.runtime import get_checkpoint_dir
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def brute_force_dedup(rows):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, text in normalized:
        group_ids = [
            other_id for other_id, other_text in normalized if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


def test_query_matches_reference_sql(spark, small_folder):
    assert_matches_statement(
        queries.find_exact_duplicates(spark, small_folder),
        small_folder,
        EXACT_DUPLICATES_SQL,
    )


def test_texts_with_reordered_or_repeated_blocks_are_not_duplicates(
    spark, no_broadcast
):
    texts = [
        "".join(blocks)
        for count in range(6)
        for blocks in itertools.product(["abcd", "abé", "a"], repeat=count)
    ]
    rows = [
        *enumerate(texts + texts[::3], 100),
        *EDGE_CASE_ROWS,
        (8, "one \t\r\nid"),
        (9, "one\x0bid"),
        (10, "one id "),
    ]
    assert_same_rows(
        collect_sorted_tuples(
            group_exact_duplicates(documents(spark, rows), block_bytes=4), *COLUMNS
        ),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 2**18])
def test_long_texts_differing_by_one_character_are_not_duplicates(spark, block_bytes):
    text = generate_text(1, 300_000)
    rows = list(
        enumerate(
            [
                text,
                text[:-1] + "X",
                text[:700_000] + "X" + text[700_001:],
                text.replace(" ", "\n "),
            ]
        )
    )
    assert_same_rows(
        collect_sorted_tuples(
            group_exact_duplicates(documents(spark, rows), block_bytes), *COLUMNS
        ),
        brute_force_dedup(rows),
    )


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (6, "one  id")])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (-7,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (6,),
        (2**62,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_only_final_result_remains_in_checkpoint_dir(spark):
    existing_paths = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert (
        group_exact_duplicates(
            documents(spark, [(1, "two blocks")]), block_bytes=8
        ).count()
        == 1
    )
    assert len(set(Path(get_checkpoint_dir(spark)).iterdir()) - existing_paths) == 1


def test_skewed_block_is_spread_across_partitions(spark, no_coalescing):
    blocks_df = spark.range(30_000).selectExpr(
        "id AS row_key", "0 AS position", "IF(id % 3 = 0, 0, id) AS block"
    )
    block_ids_df = exact_dedup._assign_value_ids(
        blocks_df, blocks_df.sample(0.02, seed=1), ["block"]
    )
    partition_sizes = [
        size
        for _, size in block_ids_df.groupBy(spark_partition_id())
        .agg(F.count("name"))
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )
    assert block_ids_df.select("name").distinct().count() == 20_001
