"""Task-side I/O for file formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import SharedPath


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its full URI. Raise ``FileExistsError`` if it is not empty."""
    output_dir = SharedPath(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    return output_dir.make_folder().uri


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of files under ``path`` whose names match the glob ``pattern``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(path).select("path", "length")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_small_table(uri: str) -> list[dict]:
    """Read a Parquet directory written for this task into memory. Return an empty list if it does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    rows = []
    for file_info in filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                rows += parquet_file.read(use_threads=False).to_pylist()
    return rows


@contextmanager
def open_atomic_writer(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    Readers never see partial output from a failed task, and a retried task overwrites its own file.
    """
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)
