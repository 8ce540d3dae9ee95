"""Loose files below a folder, read into the listing shape and written from a table.

Spark's file sources skip 0-byte files and names that begin with '_' or '.', which are
ordinary results of a generation run, so folders are listed here by Arrow's file systems:
local and mounted folders, and the object stores and HDFS that Arrow knows.  Executors
list the folders, one level of the tree at a time, and then read the files.  Paths
are plain text relative to the root, with '/' separators; no character has a special
meaning in them.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from crystalsieve.session import checkpoint_root

LISTED = "path string, folder boolean, modified timestamp_ntz, length bigint"
#: Bytes and files that one task reads, and bytes that it hands on at once.
TASK_BYTES, TASK_FILES, BATCH_BYTES = 64 << 20, 10_000, 16 << 20


def _absolute(root: str) -> str:
    """``root`` as a URI with a scheme, or as an absolute path of the local file system."""
    local = re.sub("^file:(//)?(?=/)", "", root)
    return root.rstrip("/") if "://" in local else os.path.abspath(local)


def _open(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)


def _listing(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}" if folder else base))
                kinds = {fs.FileType.File: False, fs.FileType.Directory: True}
                rows = [((f"{folder}/" if folder else "") + f.base_name, kinds[f.type], f.mtime_ns and f.mtime_ns // 1000, f.size) for f in found if f.type in kinds]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.timestamp("us"), pa.int64()))],
                                                 names=["path", "folder", "modified", "length"])
    return run


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Rows (path, modified, length) of every file below ``root``, at any depth."""
    checkpoint_root(spark)
    root = _absolute(root)
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while True:
        found = folders.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(_listing(root), LISTED).checkpoint()
        level = found.where("NOT folder").drop("folder")
        files = level if files is None else files.unionByName(level)
        folders = found.where("folder").select("path")
        if folders.isEmpty():
            return files


def read_files(listed: DataFrame, root: str) -> DataFrame:
    """``listed`` (path, modified, length) with the content of each file; those deleted meanwhile are left out."""
    root = _absolute(root)
    size = listed.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
    tasks = max(listed.sparkSession.sparkContext.defaultParallelism, size[0] // TASK_BYTES, size[1] // TASK_FILES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(root)
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                try:
                    with system.open_input_stream(f"{base}/{row['path']}") as stream:
                        row["content"] = stream.read()
                except FileNotFoundError:
                    continue
                row["length"] = len(row["content"])
                rows.append(row)
                held += row["length"]
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("path", pa.string()), ("modified", pa.timestamp("us")), ("length", pa.int64()), ("content", pa.binary())])
    return listed.repartition(int(tasks)).mapInArrow(run, "path string, modified timestamp_ntz, length bigint, content binary")


def scan_files(spark: SparkSession, root: str, glob: str = "*.cif") -> DataFrame:
    """Every file under ``root`` whose name matches ``glob``, one row each (path, modified, length, content), 0-byte files included."""
    matches = F.regexp_extract("path", "([^/]*)$", 1).rlike(_pattern(glob))
    return read_files(list_tree(spark, root).where(matches), root)


def _pattern(glob: str) -> str:
    """A regular expression for names that match ``glob``, where ``*`` stands for any text and ``?`` for one character."""
    return "(?s)^" + "".join({"*": ".*", "?": "."}.get(c, re.sub(r"(\W)", r"\\\1", c)) for c in glob) + "$"


class _Writer(DataSourceArrowWriter):
    """Each task writes its files under hidden names first and moves them into place when all are whole."""

    def __init__(self, root: str):
        self.root = root

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, base = _open(self.root)
        staged, made = f"{base}/.writing-{uuid.uuid4().hex}", []
        try:
            for batch in iterator:
                for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                    if path is None or any(part in ("", ".", "..") for part in path.split("/")):
                        raise ValueError(f"{path} leads out of the output folder or names no file")
                    if not made:
                        system.create_dir(staged, recursive=True)
                    with system.open_output_stream(f"{staged}/{len(made)}") as stream:
                        stream.write(content or b"")
                    made.append(path)
            for folder in {path.rpartition("/")[0] for path in made}:
                system.create_dir(f"{base}/{folder}", recursive=True)
            for number, path in enumerate(made):
                system.move(f"{staged}/{number}", f"{base}/{path}")
        finally:
            if made:
                system.delete_dir(staged)
        return WriterCommitMessage()

    def commit(self, messages: list) -> None:
        """Nothing is left to do: every task has moved its own files."""

    def abort(self, messages: list) -> None:
        """Files of finished tasks are whole and stay; a failed task has removed what it began."""


class LooseFiles(DataSource):
    """A sink for rows (path, content), one file each below the option ``root``."""

    @classmethod
    def name(cls) -> str:
        return "loose_files"

    def schema(self) -> str:
        return "path string, content binary"

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["root"])


def write_files(df: DataFrame, root: str, path_col: str = "out_path", content_col: str = "text") -> None:
    """Write each row's content to ``root/<path_col>``, replacing a file of that name.

    ``root`` is a folder that all executors see, or a URI that Arrow can write to.  A path
    that would lead out of it fails the job before its task writes anything in place.
    """
    df.sparkSession.dataSource.register(LooseFiles)
    df.select(F.col(path_col).alias("path"), F.col(content_col).cast("binary").alias("content")).write.format("loose_files") \
        .mode("append").option("root", _absolute(root)).save()
