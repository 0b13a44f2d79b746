"""Helpers for small JSON files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession


@lru_cache(maxsize=4)
def _get_hadoop_context(spark: SparkSession) -> tuple:
    """Return Hadoop's ``Path`` class and the session's Hadoop conf, which is slow to build."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    path_class, hadoop_conf = _get_hadoop_context(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_sizes(spark: SparkSession, directory: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative URI path and size of each file, including hidden files.

    Directories at the same depth are listed in one batch, as a JVM call per file is much slower.
    """
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    root = fs.makeQualified(hadoop_path).toUri().getRawPath()
    java_lang = spark._jvm.java.lang
    commons = spark._jvm.org.apache.commons.collections4
    invoker = commons.TransformerUtils.invokerTransformer

    def extract(items, *getters: str) -> list[str]:
        for step in [
            *map(invoker, getters),
            commons.TransformerUtils.stringValueTransformer(),
        ]:
            items = commons.CollectionUtils.collect(items, step)
        return java_lang.String.join("\n", items).split("\n") if len(items) else []

    is_dir = commons.PredicateUtils.asPredicate(invoker("isDirectory"))
    statuses = fs.listStatus(hadoop_path)
    while len(statuses):
        entries = commons.IteratorUtils.toList(
            commons.IteratorUtils.getIterator(statuses)
        )
        files = commons.ListUtils.selectRejected(entries, is_dir)
        paths, sizes = extract(files, "getPath", "toUri", "getRawPath"), extract(
            files, "getLen"
        )
        yield from (
            (path.removeprefix(root), int(size)) for path, size in zip(paths, sizes)
        )
        subdirs = commons.ListUtils.select(entries, is_dir)
        subdirs = commons.CollectionUtils.collect(subdirs, invoker("getPath")).toArray()
        path_array = java_lang.reflect.Array.newInstance(
            hadoop_path.getClass(), len(subdirs)
        )
        java_lang.System.arraycopy(subdirs, 0, path_array, 0, len(subdirs))
        statuses = fs.listStatus(path_array)


def to_local_path(spark: SparkSession, path: str) -> Path | None:
    """Convert ``path`` to a local file system path, or return None if it is remote."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of one file that Spark would read from ``path``, if there is any."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def iter_data_files(status) -> Iterator[str]:
        if status.isFile():
            yield status.getPath().getName()
            return
        for child in fs.listStatus(status.getPath()):
            if not child.getPath().getName().startswith(("_", ".")):
                yield from iter_data_files(child)

    matches = fs.globStatus(hadoop_path) or []
    return next((name for match in matches for name in iter_data_files(match)), None)


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON object to a single file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json_or_none(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON object at ``path``, or return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict:
    """Read the JSON object at ``path``, raising ``FileNotFoundError`` if missing or incomplete."""
    document = read_json_or_none(spark, path)
    if document is None:
        raise FileNotFoundError(f"{path} is missing or incomplete")
    return document


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory under ``parent``, deleted on success and kept on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
