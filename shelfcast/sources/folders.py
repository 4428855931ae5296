"""Path utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Glob patterns are supported."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with a ``_SUCCESS`` marker."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/_SUCCESS")


def _iter_file_scans(df: DataFrame) -> Iterator[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in (leaves.apply(index) for index in range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            yield leaf.relation()


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the files that ``df`` scans, before pruning."""
    return sum(scan.sizeInBytes() for scan in _iter_file_scans(df))


def reads_from_path(df: DataFrame, path: str) -> bool:
    """Return whether ``df`` scans ``path`` or anything under it. Only the scans' root paths are checked."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    prefix = f"{fs.makeQualified(hadoop_path).toString()}/"
    for scan in _iter_file_scans(df):
        roots = scan.location().rootPaths().mkString("\0").split("\0")
        if any(f"{root}/".startswith(prefix) for root in roots):
            return True
    return False


def require_path_exists(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def require_safe_overwrite(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileExistsError`` if it is a file or contains anything but Spark output.

    Overwrite mode deletes a directory's contents, so this guards against data loss from a mistyped path.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        _, spark_output_glob = resolve_hadoop_path(
            spark, f"{path}/{{part-*,_SUCCESS,_temporary}}"
        )
        is_file = fs.isFile(hadoop_path)
        if is_file or len(fs.listStatus(hadoop_path)) > len(
            fs.globStatus(spark_output_glob) or []
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier output, and is not replaced"
            )
    return path


def glob_basenames(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the basename of each path matching a glob pattern, in sorted order."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return (status.getPath().getName() for status in fs.globStatus(hadoop_path) or [])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
