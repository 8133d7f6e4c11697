"""File operations that Spark's readers and writers lack, built on the Hadoop FileSystem API."""

import re
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from mailgauge.session import overridden


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Unreachable storage raises an error rather than returning False."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def iter_folder_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a directory's immediate children."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path))


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} cannot be moved to {target}")


@contextmanager
def moving(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> Iterator[None]:
    """Move each existing source to its target, which must not exist. Roll back if any move or the block fails."""
    with ExitStack() as rollback:
        for source, target in moves:
            if exists(spark, source):
                move(spark, source, target)
                rollback.callback(move, spark, target, source)
        yield
        rollback.pop_all()


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits parallel file listing to one task per core instead of one per path."""
    num_tasks = spark.sparkContext.defaultParallelism
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def write_text(spark: SparkSession, path: str, text: str | Iterable[str]) -> None:
    """Write a string, or an iterable of string chunks, to a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        for chunk in [text] if isinstance(text, str) else text:
            stream.write(chunk.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_timestamped_name(label: str) -> str:
    """Return a unique name that sorts by creation time."""
    return f"{label}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
