"""Executor-side file I/O for cases that Spark's readers and writers do not support.

Python workers cannot access Hadoop, so this uses Arrow's file systems: local and mounted
folders, HDFS, S3, GCS and Azure. Credentials come from the executor's environment.
"""

from __future__ import annotations

import io
import re
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent."""
    return re.sub(r"^s3[an]:", "s3:", uri)


def write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each (folder, name, content) row under the root via a temporary file and rename."""
    file_system, root = FileSystem.from_uri(to_arrow_uri(root_uri))
    for batch in batches:
        for folder, name, content in zip(*batch.columns, strict=True):
            target_dir = f"{root}/{folder}"
            temp_path = f"{target_dir}/.{uuid.uuid4().hex}"
            file_system.create_dir(target_dir)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, f"{target_dir}/{name}")
        yield batch.select(["name"])


def with_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the first non-blank ``line`` of each ``file`` without reading the rest."""
    fs_cache = {}

    def read_first_line(uri: str) -> str | None:
        folder, _, name = uri.rpartition("/")
        if folder not in fs_cache:
            fs_cache[folder] = FileSystem.from_uri(to_arrow_uri(folder))
        file_system, path = fs_cache[folder]
        stream = file_system.open_input_stream(f"{path}/{unquote(name)}")
        with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as lines:
            non_blank_lines = (
                line.rstrip("\n") for line in lines if re.search(r"[^\x00-\x20]", line)
            )
            return next(non_blank_lines, None)

    for batch in batches:
        lines = map(read_first_line, batch["file"].to_pylist())
        yield batch.append_column("line", pa.array(lines, pa.string()))
