"""File utilities for any Hadoop-compatible file system, resolved from the path."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_VERSION_PATTERN = re.compile(r"v\d{8}")
_COMPLETE = "_COMPLETE"
_WITHDRAWN = "_WITHDRAWN"


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = get_file_system(spark, path)
    fs.create(hadoop_path, False).close()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write lines to a small text file, failing if it already exists."""
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Return the lines of a small text file, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def get_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses Zstandard, unless the session configures a codec.

    Ids account for most of the table size, and Snappy, Spark's default, cannot compress random text.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def get_append_options() -> dict[str, str]:
    """Return write options that make an append commit only its own files, and only at job commit.

    By default, Hadoop stages every job's files under the same attempt id. An append would then also
    commit files staged in that directory by a killed application, duplicating those rows on restart.
    """
    return {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30)),
        "mapreduce.fileoutputcommitter.algorithm.version": "1",
    }


@dataclass(frozen=True)
class VersionedFolder:
    """A directory that stores each version of its contents in a numbered subdirectory.

    A version is committed once its marker file exists, so readers still see the previous version
    after a failed write, and a job can read the current version while writing the next. Nothing
    is renamed or deleted. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the path of the latest committed version that has not been rolled back, if any."""
        return next(self._usable(), None)

    def require_current(self) -> str:
        """Return the path of the current version, or raise ``FileNotFoundError``."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        return current

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block does not raise."""
        versions = self._versions()
        version_number = int(versions[-1][-8:]) + 1 if versions else 1
        version = f"{self.path}/v{version_number:08d}"
        yield version
        create_marker(self.spark, f"{version}/{_COMPLETE}")

    def roll_back(self) -> str:
        """Roll back the current version, and return the path of the restored version."""
        valid_versions = self._usable()
        current = next(valid_versions, None)
        previous = next(valid_versions, None)
        if previous is None:
            raise FileNotFoundError(
                f"{self.path} holds no earlier version to roll back to"
            )
        create_marker(self.spark, f"{current}/{_WITHDRAWN}")
        return previous

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current one, for retention cleanup."""
        current = self.current()
        return [
            version for version in self._versions() if current and version < current
        ]

    def _versions(self) -> list[str]:
        names = children(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in names if _VERSION_PATTERN.fullmatch(name)
        ]

    def _usable(self) -> Iterator[str]:
        for version in reversed(self._versions()):
            is_complete = exists(self.spark, f"{version}/{_COMPLETE}")
            if is_complete and not exists(self.spark, f"{version}/{_WITHDRAWN}"):
                yield version


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
