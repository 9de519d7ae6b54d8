"""Single-file I/O for formats that Spark has no writer for, on any filesystem supported by Arrow."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from quayside.session import is_local

_SCHEME = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*):")


def child_path(folder: str, name: str) -> str:
    """Join a folder and a file name. Rejects anything but a direct child to prevent path traversal."""
    if name in ("", ".", "..") or re.search(r"[/\\]", name):
        raise ValueError(f"{name!r} is not a plain file name")
    return f"{folder.rstrip('/')}/{name}"


def _validate_shared_mount(spark: SparkSession, folder: str) -> None:
    """Create a probe in the folder from the driver, run one task per core, and raise if any task cannot see it."""
    probe_path = child_path(folder, f".probe-{uuid.uuid4().hex}")

    def check_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"seen": [file_exists(probe_path)]})

    cores, (filesystem, fs_path) = spark.sparkContext.defaultParallelism, locate(
        probe_path
    )
    filesystem.create_dir(fs_path)
    try:
        num_failed = (
            spark.range(0, cores, 1, cores)
            .mapInArrow(check_probe, "seen boolean")
            .where("NOT seen")
            .count()
        )
    finally:
        filesystem.delete_dir(fs_path)
    if num_failed:
        raise ValueError(
            f"{folder!r} is not shared with the executors, so their files would stay on their own disks."
        )


def resolve_shared_folder(spark: SparkSession, folder: str) -> str:
    """Resolve a folder to a path shared by all executors. On a cluster, 'file:' paths require a shared mount."""
    scheme = _SCHEME.match(folder)
    if is_local(spark):
        return folder if scheme else str(Path(folder).resolve())
    if scheme is None:
        raise ValueError(
            f"On a cluster, name the file system of {folder!r}, as in hdfs:// or s3://."
        )
    if scheme[1] == "file":
        _validate_shared_mount(spark, folder)
    return folder


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark readers treat the paths literally."""
    return [re.sub(r"[][{}*?]", r"\\\g<0>", path) for path in paths]


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow filesystem and the path within it."""
    scheme = _SCHEME.match(path)
    if scheme is None or scheme[1] == "file":
        return fs.LocalFileSystem(), str(Path(path.removeprefix("file:")).resolve())
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))


def file_exists(path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, fs_path = locate(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def list_files(folder: str, extension: str) -> list[str]:
    """List the paths of files with the given extension in a folder, non-recursively."""
    filesystem, fs_path = locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path))
    return [
        child_path(folder, entry.base_name)
        for entry in entries
        if entry.is_file and entry.extension == extension
    ]


def read_text(path: str) -> str:
    """Read a small UTF-8 file fully into memory."""
    filesystem, fs_path = locate(path)
    with filesystem.open_input_stream(fs_path) as stream:
        return stream.read().decode()


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it into place on success, so task retries are safe."""
    filesystem, fs_path = locate(path)
    filesystem.create_dir(dirname(fs_path))
    temp_path = f"{dirname(fs_path)}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
