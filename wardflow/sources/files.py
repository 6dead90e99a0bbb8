"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme, so equivalent paths compare equal."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything besides temporary files from incomplete writes."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return any(not name.startswith(("_temporary", ".")) for name in names)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    return sorted(
        entry.getPath().getName() for entry in _list_visible_entries(spark, path)
    )


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each non-hidden file in a directory, keyed by URI."""
    return {
        entry.getPath().toUri().toString(): entry.getLen()
        for entry in _list_visible_entries(spark, path)
    }


def get_avg_partition_bytes(spark: SparkSession, path: str) -> int:
    """Return a table's average partition size in bytes, or its total size if unpartitioned."""
    file_system, hadoop_path = _resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength() // max(summary.getDirectoryCount() - 1, 1)


def _list_visible_entries(spark: SparkSession, path: str) -> list:
    file_system, hadoop_path = _resolve(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [
        entry
        for entry in entries
        if not entry.getPath().getName().startswith(("_", "."))
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file to ``target``, which must not already exist."""
    file_system, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    source_path = _resolve(spark, source)[1]
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"another writer has taken {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Callers must only pass paths they created in the same run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def require_disjoint_paths(spark: SparkSession, **locations: str) -> None:
    """Raise ``ValueError`` if any location is equal to or nested inside another."""
    qualified_paths = sorted(
        (f"{qualify_path(spark, path)}/", label) for label, path in locations.items()
    )
    for (outer_path, outer_label), (inner_path, inner_label) in zip(
        qualified_paths, qualified_paths[1:]
    ):
        if inner_path.startswith(outer_path):
            raise ValueError(
                f"{outer_label} and {inner_label} need separate locations: {outer_path}"
            )
