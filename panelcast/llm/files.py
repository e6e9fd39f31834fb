"""Read and write binary files from Spark tasks, on any file system that pyarrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.folders import resolve_hadoop_path

# Maps Hadoop URI schemes to their pyarrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = uri.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{SCHEME_ALIASES.get(scheme, scheme)}:/{rest}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def qualify_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an existing folder, so tasks resolve it as Spark does."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    return filesystem.resolvePath(path).toString()


def make_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder, or reuse an empty one, and return its full URI. Never deletes anything."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    if len(filesystem.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_uri(spark, folder)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that tasks can be retried safely."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each matching file under ``folder``, partitioned by file size."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select(F.col("path"))
