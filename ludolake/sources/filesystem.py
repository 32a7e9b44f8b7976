"""Hadoop helpers for listings, marker files and concatenation on any storage Spark can read. Nothing is deleted."""

from collections.abc import Sequence
from contextlib import closing
from itertools import accumulate
from pathlib import Path
from posixpath import dirname
from shutil import copyfileobj
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_CODEC_FACTORY_CLASS = "org.apache.hadoop.io.compress.CompressionCodecFactory"
_LOCAL_SCHEME = "file:"

# HDFS and object stores reject a rename onto an existing file. Local filesystems do not, so renames take a lock.
_NAMING_LOCK = Lock()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = getattr(sc._jvm, _HADOOP_PATH_CLASS)(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, location: str, content: str = "") -> None:
    """Atomically create a small marker file. Raise FileExistsError if it already exists."""
    filesystem, temp_path = _get_filesystem_and_path(
        spark, f"{dirname(location)}/.{uuid4().hex}"
    )
    with closing(filesystem.create(temp_path, False)) as file:
        file.write(content.encode())
    _, path = _get_filesystem_and_path(spark, location)
    with _NAMING_LOCK:
        if filesystem.exists(path) or not filesystem.rename(temp_path, path):
            raise (
                FileExistsError(location)
                if filesystem.exists(path)
                else OSError(f"Cannot create {location}.")
            )


def read_marker(spark: SparkSession, location: str) -> str:
    """Read the content of a file written by `create_marker`."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    with closing(filesystem.open(path)) as file:
        return file.readAllBytes().decode()


def read_first_line(spark: SparkSession, location: str, encoding: str) -> str | None:
    """Return the first line of a possibly compressed file, or of one data file in a directory; None if there is none."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    jvm = spark.sparkContext._jvm
    for status in filesystem.listStatus(path):
        file = status.getPath()
        if (
            status.isFile()
            and status.getLen()
            and not file.getName().startswith(("_", "."))
        ):
            codec = getattr(jvm, _CODEC_FACTORY_CLASS)(filesystem.getConf()).getCodec(
                file
            )
            stream = (
                codec.createInputStream(filesystem.open(file))
                if codec
                else filesystem.open(file)
            )
            with closing(
                jvm.java.io.BufferedReader(
                    jvm.java.io.InputStreamReader(stream, encoding)
                )
            ) as reader:
                return reader.readLine()
    return None


def concatenate_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate `parts` into a new file, in the order given. The source files are not deleted.

    On a mounted filesystem, which all executors must be able to access, one task per part writes it at its offset.
    Other storage allows only one writer per file, so the parts are streamed sequentially, in constant memory.
    """

    def write_at_offset(source: str, offset: int) -> None:
        with open(source, "rb") as source_file, open(
            local_target, "r+b"
        ) as target_file:
            target_file.seek(offset)
            copyfileobj(source_file, target_file)

    if exists(spark, target):
        raise FileExistsError(target)
    locations = [qualify_path(spark, location) for location in (target, *parts)]
    if not all(location.startswith(_LOCAL_SCHEME) for location in locations):
        return _concatenate_sequentially(spark, parts, target)
    local_target, *sources = (
        location.removeprefix(_LOCAL_SCHEME) for location in locations
    )
    copy_tasks = list(
        zip(
            sources,
            accumulate((get_size_bytes(spark, part) for part in parts), initial=0),
        )
    )
    # Bypass Hadoop when creating the file, as it would leave a stale checksum of the empty file.
    Path(local_target).parent.mkdir(parents=True, exist_ok=True)
    Path(local_target).touch(exist_ok=False)
    spark.sparkContext.parallelize(copy_tasks, len(copy_tasks) or 1).foreach(
        lambda task: write_at_offset(*task)
    )


def _concatenate_sequentially(
    spark: SparkSession, parts: Sequence[str], target: str
) -> None:
    target_fs, target_path = _get_filesystem_and_path(spark, target)
    with closing(target_fs.create(target_path, False)) as target_file:
        for source_fs, source_path in (
            _get_filesystem_and_path(spark, part) for part in parts
        ):
            with closing(source_fs.open(source_path)) as source_file:
                source_file.transferTo(target_file)
