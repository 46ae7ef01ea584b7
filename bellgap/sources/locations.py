"""Shared storage paths, accessed through the same Hadoop file systems that Spark uses."""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COPY_BUFFER_BYTES = 1 << 20

_MATERIALIZED: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


@dataclass(frozen=True)
class Location:
    """A file or folder path. Its methods handle metadata files and raw bytes; Spark handles rows."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system().exists(self._path())

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system().mkdirs(self._path())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder matching a glob pattern, if any."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self) -> Any:
        """Read and parse a file saved by `write_json`."""
        stream = self._file_system().open(self._path())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Atomically write `content` as JSON. The file must not already exist."""
        self.write_bytes(json.dumps(content, indent=1, default=str).encode())

    def write_bytes(
        self, content: bytes, files_to_append: Sequence[Location] = ()
    ) -> None:
        """Atomically create this file from `content` followed by the bytes of `files_to_append`."""
        copy_bytes = getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        parent_uri, _ = self.uri.rsplit("/", 1)
        temp_file = Location(self.spark, parent_uri) / f"_draft-{uuid.uuid4().hex}"
        with closing(self._file_system().create(temp_file._path(), False)) as stream:
            stream.write(content)
            for file in files_to_append:
                with closing(file._file_system().open(file._path())) as source:
                    copy_bytes(source, stream, _COPY_BUFFER_BYTES)
        temp_file.move_to(self)

    def join_parts(self, header: bytes, parts: Sequence[Location]) -> None:
        """Concatenate `header` and `parts` into this file, then delete `parts`.

        Only pass part files that the caller has just written.
        """
        self.write_bytes(header, parts)
        for part in parts:
            if not part._file_system().delete(part._path(), False):
                raise OSError(f"could not remove {part.uri}")

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. Never overwrites an existing `target`."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system().mkdirs(target._path().getParent())
        if not self._file_system().rename(self._path(), target._path()):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same path in any process."""
        return self._file_system().makeQualified(self._path()).toUri().toASCIIString()

    def _glob(self, pattern: str) -> list[JavaObject]:
        return self._file_system().globStatus((self / pattern)._path()) or []

    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    def _file_system(self) -> JavaObject:
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes any other folder."""

    def __init__(self, parent: Location, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.location = parent / self.name
        self.location.make_folder()

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only `subfolder` if given."""
        self.location._file_system().delete((self.location / subfolder)._path(), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self.location._file_system().deleteOnExit(self.location._path())


def shared_folder(spark: SparkSession) -> Location:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    uri = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not uri and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Location(spark, uri or _local_temp_folder())


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> Location:
    """Return `<output_dir>/<job_name>`, the only folder in `output_dir` that the job writes to.

    Without an `output_dir`, the run starts from scratch in a new subfolder of the shared folder.
    """
    if output_dir is None:
        folder = shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    else:
        folder = Location(spark, str(output_dir)) / job_name
    log.info("%s writes to %s", job_name, folder.uri)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a Parquet table in the shared folder, which survives executor loss.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = ManagedFolder(shared_folder(spark), "scratch-")
    folder.remove_at_exit()
    df.write.mode("append").parquet(folder.location.uri)
    materialized_df = spark.read.schema(df.schema).parquet(folder.location.uri)
    _MATERIALIZED[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind `materialize` results, which must not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _MATERIALIZED.pop(df, None):
            folder.remove()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="bellgap-")
