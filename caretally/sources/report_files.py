"""Read and write directories of report files as ``(source_file, content)`` rows.

Spark's built-in file sources ignore names that start with '.' or '_', and hold the entire listing on
the driver. Tasks therefore list, read and write these files directly with PyArrow. The task functions
are self-contained, so this package does not need to be installed on executors.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.file_names import has_extension
from caretally.operators.scaling import materialize
from caretally.sources import paths
from caretally.sources.inputs import read_input

ENCODINGS = ("utf-8", "latin-1")

_BATCH_BYTES = 8 * 1024 * 1024
_TASK_BYTES = 64 * 1024 * 1024
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 * 1024


def scan_reports(
    spark: SparkSession,
    directory: str,
    encoding: str = "utf-8",
    skip: DataFrame | None = None,
) -> DataFrame:
    """Read each non-empty report under a directory as one ``(source_file, content, n_bytes)`` row.

    ``source_file`` is the path relative to the directory. Files are listed eagerly and their content
    is read lazily. Files in the ``source_file`` column of ``skip`` are excluded and never opened.
    """
    reports = with_contents(
        repartition_files_by_size(list_reports(spark, directory, skip)),
        directory,
        encoding,
    )
    return reports.select("source_file", "content", "n_bytes")


def list_reports(
    spark: SparkSession, directory: str, skip: DataFrame | None = None
) -> DataFrame:
    """List the non-empty report files under a directory, excluding those in ``skip``."""
    is_report = has_extension(F.col("source_file")) & (F.col("n_bytes") > 0)
    files = list_files(spark, directory).filter(is_report)
    return (
        files if skip is None else materialize(files.join(skip, "source_file", "anti"))
    )


def repartition_files_by_size(
    files: DataFrame, partition_cols: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Repartition a materialized file listing, deriving the partition count from ``n_bytes``."""
    total_cost_bytes = (
        files.agg(F.sum(F.col("n_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_cost_bytes // _TASK_BYTES,
    )
    return files.repartition(num_partitions, *partition_cols)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List all files under a directory breadth-first, as ``(source_file, n_bytes)``."""
    if not paths.exists(spark, directory):
        raise FileNotFoundError(f"There is no folder at {directory}.")
    root_uri = paths.to_arrow_uri(spark, directory)

    def list_children(batches):
        file_system, base_path = FileSystem.from_uri(root_uri)
        for prefix in (
            name for batch in batches for name in batch["source_file"].to_pylist()
        ):
            entries = file_system.get_file_info(FileSelector(f"{base_path}/{prefix}"))
            names = [
                prefix + e.base_name + "/" * (e.type == FileType.Directory)
                for e in entries
            ]
            sizes = pa.array([entry.size for entry in entries], pa.int64())
            yield pa.record_batch(
                {"source_file": pa.array(names, pa.string()), "n_bytes": sizes}
            )

    is_directory = F.col("source_file").endswith("/")
    pending_dirs = spark.range(1).select(F.lit("").alias("source_file"))
    levels = []
    while not levels or not pending_dirs.isEmpty():
        partitioned_dirs = pending_dirs.repartition(
            spark.sparkContext.defaultParallelism, "source_file"
        )
        levels.append(
            materialize(
                partitioned_dirs.mapInArrow(
                    list_children, "source_file string, n_bytes long"
                )
            )
        )
        pending_dirs = levels[-1].filter(is_directory)
    return reduce(DataFrame.union, levels).filter(~is_directory)


def with_contents(
    files: DataFrame, directory: str, encoding: str = "utf-8"
) -> DataFrame:
    """Add a ``content`` column by reading each row's ``source_file`` relative to a directory.

    Invalid UTF-8 bytes are replaced with U+FFFD, so one corrupt file cannot fail the read.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"The encoding must be one of {ENCODINGS}, not {encoding!r}.")
    root_uri = paths.to_arrow_uri(files.sparkSession, directory)

    @F.arrow_udf("string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        contents, buffered_size = [], 0
        for name in (name for batch in batches for name in batch.to_pylist()):
            with file_system.open_input_stream(
                f"{base_path}/{name}", compression=None
            ) as file:
                contents.append(file.read().decode(encoding, errors="replace"))
            if (buffered_size := buffered_size + len(contents[-1])) >= _BATCH_BYTES:
                yield pa.array(contents, pa.string())
                contents, buffered_size = [], 0
        if contents:
            yield pa.array(contents, pa.string())

    return files.withColumn("content", read("source_file"))


def open_reports(
    spark: SparkSession,
    location: str,
    encoding: str = "utf-8",
    skip: DataFrame | None = None,
) -> DataFrame:
    """Read reports from a Parquet table, or from a directory's files excluding those in ``skip``."""
    if paths.contains_parquet(spark, location):
        return read_input(spark, location, "reports")
    return scan_reports(spark, location, encoding, skip)


def write_report_files_lazily(reports: DataFrame, directory: str) -> DataFrame:
    """Return ``reports`` without ``content``, writing each as a UTF-8 file when it is evaluated.

    Spark's built-in writers generate their own file names, so tasks write these files directly. Each
    is written to a temporary file and then renamed, so a task retry or a later download replaces
    the entire file. Rows with null content pass through without being written.
    """
    root_uri = paths.to_arrow_uri(reports.sparkSession, directory)

    def write_partition(batches):
        file_system, base_path = FileSystem.from_uri(root_uri)
        created_dirs = set()
        for batch in batches:
            for name, content in zip(
                batch["source_file"].to_pylist(), batch["content"]
            ):
                if not content.is_valid:
                    continue
                if ".." in name.split("/"):
                    raise ValueError(
                        f"The report path {name!r} leads out of its folder."
                    )
                target_path = f"{base_path}/{name}"
                parent_dir = target_path.rpartition("/")[0]
                if parent_dir not in created_dirs:
                    file_system.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, target_path)
            yield batch.drop_columns("content")

    return reports.mapInArrow(write_partition, reports.drop("content").schema)


def write_report_files(reports: DataFrame, directory: str) -> None:
    """Write each report as a UTF-8 file at its ``source_file`` path under a directory."""
    paths.ensure_dir(reports.sparkSession, directory)
    pending_writes = write_report_files_lazily(
        reports.select("source_file", "content"), directory
    )
    pending_writes.write.format("noop").mode("append").save()


def write_lines(lines: DataFrame, directory: str) -> None:
    """Stream ``(source_file, line_no, line)`` rows into UTF-8 files, publishing each atomically."""
    paths.ensure_dir(lines.sparkSession, directory)
    root_uri = paths.to_arrow_uri(lines.sparkSession, directory)

    def write_partition(batches):
        file_system, base_path = FileSystem.from_uri(root_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, file_rows in groupby(rows, key=lambda row: row["source_file"]):
            temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
            with file_system.open_output_stream(
                temp_path, buffer_size=_BATCH_BYTES
            ) as file:
                file.writelines(f"{row['line']}\n".encode() for row in file_rows)
            file_system.move(temp_path, f"{base_path}/{name}")
            yield pa.record_batch({"name": [name]})

    partitioned_lines = lines.select("source_file", "line_no", "line").repartition(
        "source_file"
    )
    pending_writes = partitioned_lines.sortWithinPartitions(
        "source_file", "line_no"
    ).mapInArrow(write_partition, "name string")
    pending_writes.write.format("noop").mode("append").save()
