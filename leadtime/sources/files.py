"""File utilities built on the same Hadoop FileSystem API that Spark uses for I/O."""

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, *paths: str) -> bool:
    """Return whether every table has a ``_SUCCESS`` marker, which partially written tables lack."""
    return all(exists(spark, join_path(path, "_SUCCESS")) for path in paths)


def is_up_to_date(spark: SparkSession, path: str, upstream_path: str) -> bool:
    """Return whether a table and its upstream table are both complete, and the table is at least as recent."""

    def get_commit_time(table_path: str) -> int:
        fs, marker_path = resolve_hadoop_path(spark, join_path(table_path, "_SUCCESS"))
        return fs.getFileStatus(marker_path).getModificationTime()

    return is_complete(spark, path, upstream_path) and get_commit_time(
        path
    ) >= get_commit_time(upstream_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")
