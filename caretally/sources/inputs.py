"""Readers for the Parquet input tables, always using an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.dealing import repartition_by_file
from caretally.schemas import INPUT_SCHEMAS

# By default, a file stream ignores files more than a week older than the newest file.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}


def get_table_location(data_dir: str, table_name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of the named input table."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_input(spark, get_table_location(data_dir, table_name), table_name)


def read_reports_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and evenly repartition the reports, keeping the text per task constant at any scale.

    Report text compresses so well that a single file split can hold far too much for one task to
    parse. The shuffle is cheap compared with the parsing.
    """
    return repartition_by_file(read_table(spark, data_dir, "reports"))


def stream_input(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the schema of the named input table."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).options(
        **LATE_FILE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
