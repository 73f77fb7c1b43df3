"""Helpers for reading corpus tables from a data directory and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.session import ScratchDir, configured

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_DISK_SAVING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` using its schema in `CORPUS_TABLES`."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


class Workspace(ScratchDir):
    """A scratch directory that writes zstd-compressed tables and cleans up shuffle files after each write."""

    def land(self, df: DataFrame) -> DataFrame:
        with configured(df.sparkSession, _DISK_SAVING_CONF):
            return super().land(df)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage, where it survives executor loss and is kept until the application ends."""
    return Workspace(df.sparkSession, name).land(df)


def training_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` training rows by lowest `key` hash, independently of partitioning."""
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    # Pre-filter to keep the final sort small regardless of the number of partitions.
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )


def document_key(*content_cols: str) -> Column:
    """Build a join key from `doc_id` and a hash of `content_cols` that tolerates duplicate and null ids."""
    return F.struct(
        "doc_id", F.xxhash64(F.lit(0), *content_cols).alias("content")
    ).alias("document")
