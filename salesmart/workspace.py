"""Helpers for storing intermediate results durably and running Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from salesmart.files import get_compressed_writer, get_file_system

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Name = TypeVar("Name")
Result = TypeVar("Result")

_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/salesmart-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    *partition_by: str,
    session: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the result has
    accurate size statistics for broadcast decisions and supports column pruning. Pass ``session``
    to read it back in another session. ``compact`` trades write time for smaller files, which is
    worthwhile for whole tables of IDs.
    """
    spark = session or df.sparkSession
    path = new_folder_path(spark, "rows")
    writer = get_compressed_writer(df) if compact else df.write
    writer.parquet(path, partitionBy=list(partition_by) or None)
    _intermediates.get([]).append(path)
    materialized = spark.read.load(path, "parquet", df.schema)
    return materialized.select(df.columns) if partition_by else materialized


@contextmanager
def tidy(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate files that ``materialize`` wrote inside the block.

    Use this for jobs that write their own output, so that no DataFrame needs those files afterwards.
    """
    paths: list[str] = []
    token = _intermediates.set(paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in paths:
            fs, hadoop_path = get_file_system(spark, path)
            fs.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, job: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Result]:
    """Run ``job`` concurrently for each name, so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
