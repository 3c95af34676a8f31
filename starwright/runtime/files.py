"""Small-file I/O through the Hadoop FileSystem API, for any storage Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list paths that Spark's readers skip because of a `_` or `.` name prefix.

    Checksum files and empty files, such as markers, are excluded because they contain no records.
    """
    hidden_paths, pattern = [], escape_glob(folder)
    fs, _ = _get_fs_and_path(spark, folder)
    while fs.globStatus(_get_fs_and_path(spark, join(pattern, "*"))[1]):
        for status in fs.globStatus(_get_fs_and_path(spark, join(pattern, "[_.]*"))[1]):
            path = status.getPath().toString()
            if not path.endswith(".crc") and (status.isDirectory() or status.getLen()):
                hidden_paths.append(path)
        pattern = join(pattern, "*")
    return hidden_paths


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, usable from any working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the parent folder of `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the destination exists."""
    fs, src_path = _get_fs_and_path(spark, path)
    _, dst_path = _get_fs_and_path(spark, new_path)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise FileExistsError(new_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising `FileExistsError` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file using `create_file_atomically`."""
    create_file_atomically(spark, path, text.encode())


class TemporaryFolder:
    """A uniquely named temporary folder created under `parent`.

    It is deleted when the application ends or, if used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"starwright-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
