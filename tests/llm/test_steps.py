"""Tests for the helpers shared by the text operators."""

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

from pestle.llm.steps import (
    SHUFFLE_CLEANUP_CONF,
    _shuffle_cleanup_enabled,
    with_global_row_number,
    passing_steps,
    store,
)
from tests.support import collect_sorted_tuples


def test_overlapping_writes_restore_shuffle_cleanup_conf(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with ExitStack() as second_write:
        with _shuffle_cleanup_enabled(spark):
            second_write.enter_context(_shuffle_cleanup_enabled(spark))
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value == "false"


def test_scope_exit_deletes_intermediates_and_preserves_retained_results(spark):
    with passing_steps(spark) as retain:
        intermediate_df = store(spark.range(3))
        retained_df = retain(intermediate_df)
    assert collect_sorted_tuples(retained_df) == [(0,), (1,), (2,)]
    assert not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_df.inputFiles()
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, no_coalescing):
    unsorted_df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    assert collect_sorted_tuples(with_global_row_number(unsorted_df, "value")) == [
        (number, number) for number in range(5000)
    ]
