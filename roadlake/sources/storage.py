"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import time
import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each file directly inside a directory, keyed by name."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return {
        entry.getPath().getName(): entry.getLen()
        for entry in file_system.listStatus(hadoop_path)
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination directory must already exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def wait_for_file(
    spark: SparkSession,
    path: str,
    poll_seconds: float = 10,
    timeout_seconds: float | None = None,
) -> None:
    """Block until a path or glob matches a file; raise `TimeoutError` after `timeout_seconds`."""
    start_time = time.monotonic()
    file_system, pattern = _resolve_path(spark, path)
    while not file_system.globStatus(pattern):
        if (
            timeout_seconds is not None
            and time.monotonic() - start_time >= timeout_seconds
        ):
            raise TimeoutError(
                f"{path} did not appear within {timeout_seconds} seconds"
            )
        time.sleep(poll_seconds)


class ManagedFolder:
    """A newly created, uniquely named directory: the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._location)
