"""Spark runtime utilities: checkpointing, shared scratch storage, size estimation and concurrent actions."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")
# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]

METRICS_WAIT_SECONDS = 30


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pestle-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/pestle-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, which survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, so that Spark has accurate size statistics.

    A checkpoint would inherit its plan's size estimate, which iterative self-joins square on every iteration.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows and compute named SQL aggregates over them in the same pass."""
    return store_with_metrics(checkpoint, rows, metrics)


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute named SQL aggregates over them in the same pass."""
    return store_with_metrics(materialize, rows, metrics)


def store_with_metrics(
    store: Materializer, rows: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Write the rows using ``store`` and compute named SQL aggregates over them in the same pass.

    Observed metrics arrive via the listener bus, which drops events when its queue is full. On timeout, the metrics
    are recomputed from the stored rows.
    """
    observation = Observation()
    metrics_future = Future()
    aggregates = [expr(f"{metric} AS {name}") for name, metric in metrics.items()]
    stored_df = store(rows.observe(observation, *aggregates))
    threading.Thread(
        target=lambda: metrics_future.set_result(observation.get), daemon=True
    ).start()
    try:
        return stored_df, metrics_future.result(METRICS_WAIT_SECONDS)
    except TimeoutError:
        return stored_df, stored_df.agg(*aggregates).first().asDict()


def append_with_metrics(
    rows: DataFrame, path: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Append one iteration's rows to a path from :func:`new_scratch_path`; return all accumulated rows and the metrics.

    Each metric must have the same value over the new rows as over all accumulated rows.
    """

    def append(observed_df: DataFrame) -> DataFrame:
        observed_df.write.mode("append").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return store_with_metrics(append, rows, metrics)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staged files on exit."""
    with temporary_folder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    ) as staging_path:
        yield _write_and_read(rows, staging_path)


@contextmanager
def staging() -> Iterator[Materializer]:
    """Yield a function that creates :func:`staged` copies, all of which are deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


@contextmanager
def temporary_folder(
    spark: SparkSession,
    parent: str,
    label: str = "staged",
    is_needed: Callable[[str], bool] = lambda _: False,
) -> Iterator[str]:
    """Yield a unique path under ``parent`` and delete it on exit, unless ``is_needed`` returns true for it."""
    temp_dir = f"{parent}/{label}-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        if not is_needed(temp_dir):
            file_system, path = _hadoop_path(spark, temp_dir)
            file_system.delete(path, True)


def write_note(spark: SparkSession, path: str, note: Mapping[Any, Any]) -> None:
    """Write a small JSON metadata file without triggering a Spark job."""
    file_system, target = _hadoop_path(spark, path)
    stream = file_system.create(target, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON metadata file. A missing or truncated file reads as empty, so only store state that is safe to lose."""
    file_system, source = _hadoop_path(spark, path)
    if not file_system.exists(source):
        return {}
    stream = file_system.open(source)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a target path, which must not already exist."""
    (file_system, source_path), (_, target_path) = _hadoop_path(
        spark, source
    ), _hadoop_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """List the names of files and directories that match a glob, on any Hadoop-compatible file system."""
    file_system, path = _hadoop_path(spark, pattern)
    return (status.getPath().getName() for status in file_system.globStatus(path) or ())


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a directory, or 0 if it does not exist."""
    file_system, path = _hadoop_path(spark, folder)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the same result as ``rows.inputFiles()`` without making one JVM call per file."""
    files = getattr(rows.sparkSession._jvm, "scala.Predef").genericWrapArray(
        rows._jdf.inputFiles()
    )
    return files.mkString("\n").splitlines()


def estimate_size_bytes(rows: DataFrame, negligible_bytes: int = 0) -> int:
    """Estimate a DataFrame's size from its input files without executing it, assuming no operator fans out rows.

    Spark estimates a join as a potential Cartesian product. Lookup joins cannot fan out, so each plan node is capped
    at the total size of its children. Estimates up to ``negligible_bytes`` are not refined any further.
    """

    def estimate_plan(plan, threshold: int) -> int:
        size = int(plan.stats().sizeInBytes())
        if size <= threshold:
            return size
        children = plan.children()
        count = children.size()
        return (
            min(
                size,
                sum(
                    estimate_plan(children.apply(i), threshold // count)
                    for i in range(count)
                ),
            )
            if count
            else size
        )

    return estimate_plan(rows._jdf.queryExecution().optimizedPlan(), negligible_bytes)


def fits_size_limit(rows: DataFrame, limit_bytes: int) -> bool:
    """Return whether the estimated size of the rows is within ``limit_bytes``."""
    return limit_bytes > 0 and estimate_size_bytes(rows, limit_bytes) <= limit_bytes


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    return fits_size_limit(rows, get_broadcast_threshold(rows.sparkSession))


def key_bytes(column: str, condition: str = "true") -> str:
    """Build a metric for :func:`checkpoint_with_metrics` that sums a column's size in bytes, plus per-row overhead."""
    return f"coalesce(sum(IF({condition}, octet_length(string({column})) + 8, 0)), 0)"


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a local relation from a few records. It has known size statistics and needs no Python worker."""
    schema = StructType.fromDDL(columns)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = 12,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small tables do not leave the cluster idle."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that queues Spark actions to run sequentially on a background thread. Wait for them on exit."""
    futures = []
    with ThreadPoolExecutor(1) as pool:
        yield lambda action, *args: futures.append(
            pool.submit(inheritable_thread_target(spark)(action), *args)
        )
    for future in futures:
        future.result()
