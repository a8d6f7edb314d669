"""File system helpers for any storage that Spark can read: local disks, HDFS and object stores."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Moves run concurrently because each costs a round trip to storage, plus a copy on object stores.
_MAX_CONCURRENT_MOVES = 16


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_child_statuses(spark, folder)
    )


def count_children(spark: SparkSession, folder: str) -> int:
    """Count the direct children of ``folder`` without fetching their names."""
    return len(_list_child_statuses(spark, folder))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
        return None


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move_paths(
    spark: SparkSession, source: str, target: str, names: Iterable[str]
) -> None:
    """Move the named files or folders from ``source`` to ``target``, failing if a destination already exists."""
    _move_all(spark, {f"{source}/{name}": f"{target}/{name}" for name in names})


def rename(spark: SparkSession, folder: str, new_names: Mapping[str, str]) -> None:
    """Rename files within ``folder``, failing if a destination already exists."""
    _move_all(
        spark, {f"{folder}/{old}": f"{folder}/{new}" for old, new in new_names.items()}
    )


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the name of each file directly inside ``folder`` to its size, excluding hidden files that Spark skips.

    The result is empty if the folder does not exist.
    """
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in _list_child_statuses(spark, folder)
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size of each file at or below ``path``, listing folders lazily."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    pending_paths = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                yield status.getLen()


def _list_child_statuses(spark: SparkSession, folder: str) -> Sequence:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def _move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        for future in [
            pool.submit(_move_one, spark, source, target)
            for source, target in targets.items()
        ]:
            future.result()


def _move_one(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")
