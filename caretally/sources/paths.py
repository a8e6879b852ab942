"""Path utilities backed by the Hadoop file system that the session resolves for each location."""

import re
import uuid
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Set to 'true' to declare that a table never has concurrent writers.
SINGLE_WRITER_KEY = "spark.caretally.singleWriter"

# File systems on which a rename is atomic and fails if the target exists.
_ATOMIC_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss")
# Hadoop option for a conditional put, which an object store accepts only if the key does not exist.
_CONDITIONAL_PUT_OPTION = "fs.option.create.conditional.overwrite"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it in file listings."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path in a format ``pyarrow.fs.FileSystem.from_uri`` accepts."""
    return re.sub(r"\As3[an]:", "s3:", qualify_path(spark, location)).removeprefix(
        "file:"
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def create_file_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small file if it does not exist. Return whether it was created.

    Exactly one of several concurrent calls succeeds, even across processes. This requires a hard
    link, an exclusive rename or a conditional put. File systems that support none of these raise
    ``ValueError``, unless ``SINGLE_WRITER_KEY`` is set.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    scheme = file_system.getUri().getScheme()
    can_rename = (
        scheme in _ATOMIC_RENAME_SCHEMES
        or spark.conf.get(SINGLE_WRITER_KEY, "") == "true"
    )
    if not can_rename and scheme != "file":
        return _put_if_absent(spark, location, text)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as file:
        file.write(text.encode())
    try:
        if can_rename:
            return not file_system.exists(path) and file_system.rename(temp_path, path)
        link, target = (file_system.pathToFile(p).toPath() for p in (path, temp_path))
        getattr(spark._jvm, "java.nio.file.Files").createLink(link, target)
        return True
    except Py4JJavaError:
        if not file_system.exists(path):
            raise
        return False
    finally:
        file_system.delete(temp_path, False)


def _put_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.hasPathCapability(path, _CONDITIONAL_PUT_OPTION):
        raise ValueError(
            f"The file system of {location} cannot keep two writers apart. "
            f"Set {SINGLE_WRITER_KEY} to true if there is never more than one."
        )
    try:
        with closing(
            file_system.createFile(path).must(_CONDITIONAL_PUT_OPTION, "true").build()
        ) as file:
            file.write(text.encode())
    except Py4JJavaError:
        if not file_system.exists(path):
            raise
        # If the response to a successful put is lost, the retry conflicts with our own file.
        return read_text(spark, location) == text
    return True


def contains_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a Parquet file or a (possibly partitioned) Parquet folder."""
    if location.rstrip("/").endswith(".parquet"):
        return exists(spark, location)
    return any(
        _matches(spark, location, pattern) for pattern in ("*.parquet", "*=*/*.parquet")
    )


def ensure_dir(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def remove_empty_output(spark: SparkSession, output_folder: str) -> None:
    """Delete the output folder that this job just created for a write with no rows.

    Only Spark's ``_SUCCESS`` marker is deleted, followed by the folder if it is then empty.
    """
    for location in (f"{output_folder}/_SUCCESS", output_folder):
        file_system, path = _resolve_hadoop_path(spark, location)
        with suppress(Py4JJavaError):
            file_system.delete(path, False)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob, sorted by name. A missing folder yields none."""
    return sorted(
        status.getPath().toString() for status in _matches(spark, folder, pattern)
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _matches(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    file_system, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(path) or ()
