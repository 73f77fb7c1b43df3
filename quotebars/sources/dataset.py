"""Readers for the tables in `schemas.TABLE_SCHEMAS`, each a file or directory at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from quotebars.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream. Each micro-batch contains the files added since the previous one."""
    # The braces make the path a glob pattern; otherwise the file source requires a directory.
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )
