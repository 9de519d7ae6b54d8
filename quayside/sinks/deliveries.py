"""Publish an export's files to a shared folder under their final names, replacing its previous delivery.

Files are written in parallel to a hidden staging folder and renamed only once all are complete, so an export that fails
on bad data leaves the previous delivery intact. A hidden manifest records which files belong to the export.

Published files are never deleted. If a new delivery has fewer files, each stale file is overwritten with a valid file
of the same format that has no rows.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from posixpath import basename, dirname

from pyarrow import fs
from pyspark.sql import SparkSession

from quayside.errors import TableExists
from quayside.files import (
    child_path,
    file_exists,
    locate,
    new_file,
    resolve_shared_folder,
    read_text,
)

_MAX_CONCURRENT_MOVES = 32


class Delivery:
    """A single run of the export ``name``. Files are staged in the ``drafts`` folder and then published."""

    def __init__(
        self, folder: str, name: str, extension: str, staging_dir: str, overwrite: bool
    ):
        self.drafts = staging_dir
        self._folder = folder
        self._name = name
        self._extension = extension
        self._overwrite = overwrite
        self._system, self._location = locate(folder)
        self._list = child_path(folder, f".{name}.{extension}.files")
        self._own = (
            set(json.loads(read_text(self._list))) if file_exists(self._list) else set()
        )
        self._present = {
            entry.base_name
            for entry in self._system.get_file_info(fs.FileSelector(self._location))
        }

    def publish_parts(self, empty_file: bytes) -> list[str]:
        """Publish Spark's part files in order as 'name', 'name-2' and so on, skipping suffixes that are taken.

        If 'name' itself collides with an unrelated file, nothing is published. Parts in a 'column=value' partition
        folder are named after the partition value. Returns the published paths.
        """
        parts = self._written()
        if not parts:
            with new_file(f"{self.drafts}/part.{self._extension}") as stream:
                stream.write(empty_file)
            parts = self._written()
        parts_by_stem = defaultdict(list)
        unrelated_names = {name.lower() for name in self._present - self._own}
        for part in parts:
            parts_by_stem[
                basename(dirname(part)).partition("=")[2] or self._name
            ].append(part)
        staged_paths = {}
        for stem, stem_parts in parts_by_stem.items():
            if f"{stem}.{self._extension}".lower() in unrelated_names:
                raise TableExists(
                    f"{stem}.{self._extension} in {self._folder} is not from this export, so it stays"
                )
            candidates = (
                f"{stem}{f'-{number}' * (number > 1)}.{self._extension}"
                for number in count(1)
            )
            unused = (
                name
                for name in candidates
                if name.lower() not in unrelated_names and name not in staged_paths
            )
            staged_paths |= dict(zip(unused, stem_parts))
        return self._publish(staged_paths, empty_file)

    def publish_as_named(self, empty_file: bytes) -> list[str]:
        """Publish staged files under their current names, overwriting files of the same name. Returns the paths."""
        return self._publish(
            {basename(path): path for path in self._written()}, empty_file
        )

    def _written(self) -> list[str]:
        entries = self._system.get_file_info(
            fs.FileSelector(locate(self.drafts)[1], recursive=True)
        )
        paths = [
            entry.path
            for entry in entries
            if entry.size and entry.extension in (self._extension, "txt")
        ]
        return sorted(paths, key=lambda path: (len(path), path))

    def _publish(self, staged_paths: Mapping[str, str], empty_file: bytes) -> list[str]:
        stale_names = (self._own & self._present) - set(staged_paths)
        conflicts = stale_names | (self._present & set(staged_paths))
        if conflicts and not self._overwrite:
            raise TableExists(f"{self._folder} already holds {min(conflicts)}")
        # Write the manifest first, so the next run knows every file that an interrupted run may have published.
        with new_file(self._list) as stream:
            stream.write(json.dumps(sorted({*staged_paths, *stale_names})).encode())

        def publish_file(name: str) -> None:
            if name in staged_paths:
                self._system.move(staged_paths[name], child_path(self._location, name))
            else:
                with new_file(child_path(self._folder, name)) as stream:
                    stream.write(empty_file)

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(publish_file, [*staged_paths, *stale_names]))
        return [child_path(self._folder, name) for name in staged_paths]


@contextmanager
def delivery(
    spark: SparkSession, folder: str, name: str, extension: str, overwrite: bool = True
) -> Iterator[Delivery]:
    """Start a delivery. If ``overwrite`` is false, publishing fails rather than replace an existing file."""
    child_path(folder, name)
    folder = resolve_shared_folder(spark, folder)
    staging_dir = child_path(folder, f".drafts-{uuid.uuid4().hex}")
    filesystem, location = locate(staging_dir)
    filesystem.create_dir(location)
    try:
        yield Delivery(folder, name, extension, staging_dir, overwrite)
    finally:
        filesystem.delete_dir(location)
