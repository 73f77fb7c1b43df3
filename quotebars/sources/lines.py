"""Read a folder of UTF-8 text files with one message per line."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotebars.operators.skew import RangeSlices, join_lookup
from quotebars.session import ScratchDir, cached, configured
from quotebars.sources.folders import Folder, escape_glob
from quotebars.sources.tables import empty_dataframe

SMALL_FILE_BYTES = 2**20

_SPLIT_KEY = ("file_path", "split_start")
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_FILE_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zstd?)\z"


@contextmanager
def open_lines(
    spark: SparkSession,
    folder: str,
    deliveries: DataFrame | None = None,
    files: Sequence[str] | None = None,
    texts: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of all non-empty lines with `seq`, `file_name`, `line_number`, `raw` and `record_ts`.

    The DataFrame is valid only inside the `with` block. Subfolders are read recursively, and `file_name` is
    relative to `folder`. `files` restricts the scan to the given full paths, and `texts` adds files already
    loaded by `with_small_file_text`.

    Lines are split on LF, and one trailing CR is stripped. `line_number` is 1-based within a file and `seq` across
    all files; both count empty lines. Files are ordered by modification time, then name, and that time is their
    `record_ts`. Because copying loses modification times, a `deliveries` manifest can supply the `file_id` (order)
    and `modified_at` of each `file_name` instead. It must list every file read and, unless `files` is set, no others.

    A large file is read by multiple tasks. A first pass counts the lines in each split to convert split-level row
    numbers to file-level line numbers. The split size is pinned inside the block so that both passes agree.
    """
    if files is None:
        check_no_hidden_files(spark, folder)
    with configured(spark, small_file_settings(spark)), ScratchDir(
        spark, "line_splits"
    ) as scratch:
        lines = _read_lines(spark, [folder] if files is None else files, texts)
        with cached(
            _with_arrival_order(
                _summarize_splits(lines, Folder(spark, folder).absolute_path()),
                deliveries,
            )
        ) as splits:
            offsets = scratch.land(_compute_split_offsets(splits))
        if deliveries is not None and files is None:
            _check_no_missing_files(
                Folder(spark, folder),
                deliveries.join(offsets, "file_name", "left_anti"),
            )
        bom = F.when(
            F.col("marked") & (F.col("line_number") == 1), _BYTE_ORDER_MARK
        ).otherwise("")
        yield (
            join_lookup(lines.drop("record_ts"), offsets, _SPLIT_KEY)
            .withColumn("seq", F.col("row") + F.col("row_to_seq"))
            .withColumn("line_number", F.col("seq") - F.col("before_file"))
            .select(
                "seq",
                "file_name",
                "line_number",
                F.concat(bom, "text").alias("raw"),
                "record_ts",
            )
            .filter(F.col("raw") != "")
        )


def with_small_file_text(files: DataFrame) -> DataFrame:
    """Add a `text` column to `binaryFile` rows: the contents of small, uncompressed UTF-8 files, otherwise null.

    Setting up Spark's line reader costs several times as much as reading such a file. Large files are not opened.
    """
    files_with_path = files.select("*", "_metadata.file_path")
    is_small = F.col("length") <= SMALL_FILE_BYTES
    text = F.col("content").cast("string")
    plain_text = F.when(
        F.is_valid_utf8(text) & ~F.col("path").rlike(_COMPRESSED_FILE_PATTERN), text
    )
    small_files = (
        files_with_path.filter(is_small).withColumn("text", plain_text).drop("content")
    )
    return small_files.unionByName(
        files_with_path.filter(~is_small).drop("content"), allowMissingColumns=True
    )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that pack many small files into each task.

    By default, Spark uses one task per file for listing and one per 32 files for reading.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    open_cost_key = "spark.sql.files.openCostInBytes"
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.minPartitionNum": parallelism,
        open_cost_key: spark.conf.get(open_cost_key, "128k"),
    }


def check_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Fail if `folder` contains data under a name starting with `_` or `.`, which Spark would silently skip."""
    if hidden_paths := Folder(spark, folder).hidden_data():
        raise ValueError(
            f"Spark cannot read names that start with _ or .; rename or move {', '.join(hidden_paths)}"
        )


def _check_no_missing_files(folder: Folder, unmatched_files: DataFrame) -> None:
    names = (
        row.file_name for row in unmatched_files.select("file_name").toLocalIterator()
    )
    if missing := next((name for name in names if not folder.has(name)), None):
        raise FileNotFoundError(f"the deliveries list {missing}, which is not there")


def _summarize_splits(lines: DataFrame, root: str) -> DataFrame:
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    # If the root is itself a file, keep its basename.
    relative_path = F.regexp_replace(
        path, rf"(?s)\A(?:[^/]*(?://[^/]*)?{re.escape(root.rstrip('/'))}|.*)/", ""
    )
    split_stats = lines.groupBy(*_SPLIT_KEY, "file_size", "record_ts").agg(
        F.min("row").alias("first_row"),
        F.count("*").alias("lines"),
        F.sum(F.col("length") + 1).alias("bytes"),
    )
    return split_stats.withColumn("file_name", relative_path)


def _compute_split_offsets(splits: DataFrame) -> DataFrame:
    """Compute each split's `row`-to-`seq` offset, the line count of earlier files, and a BOM flag (`marked`)."""
    slices = RangeSlices.of(
        splits, [], [F.col(name) for name in ("arrival", "file_name", "split_start")]
    )
    file_window = Window.partitionBy("file_path")
    preceding_lines = F.coalesce("before", F.lit(0))
    # The text reader silently drops a byte-order mark. Detect it as 3 bytes that no line accounts for,
    # or 2 if the last line has no LF.
    unread_bytes = F.col("file_size") - F.sum("bytes").over(file_window)
    return slices.with_earlier(splits, "before", F.sum, F.col("lines")).select(
        *_SPLIT_KEY,
        "file_name",
        "record_ts",
        (preceding_lines - F.col("first_row") + 1).alias("row_to_seq"),
        F.min(preceding_lines).over(file_window).alias("before_file"),
        (
            unread_bytes.isin(2, 3)
            & ~F.col("file_name").rlike(_COMPRESSED_FILE_PATTERN)
        ).alias("marked"),
    )


def _read_lines(
    spark: SparkSession, paths: Sequence[str], texts: DataFrame | None
) -> DataFrame:
    if texts is None:
        return _scan(spark, paths)
    exploded_lines = F.posexplode(
        F.split(F.regexp_replace("text", r"\n\z", ""), "\n")
    ).alias("row", "line")
    preloaded_lines = texts.select("*", exploded_lines).select(
        "file_path",
        F.col("length").alias("file_size"),
        F.lit(0).alias("split_start"),
        F.col("modificationTime").alias("record_ts"),
        *_line_columns(F.col("row"), F.col("line")),
    )
    return (
        _scan(spark, paths) if paths else empty_dataframe(spark, preloaded_lines.schema)
    ).union(preloaded_lines)


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    patterns = [escape_glob(path) for path in paths]
    text_df = spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
    # The text reader returns no rows for a file that contains only a byte-order mark.
    bom = _BYTE_ORDER_MARK.encode()
    files = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    bom_only_files = files.filter(
        (F.col("length") == len(bom)) & (F.col("content") == bom)
    )
    lines = _select_with_file_metadata(
        text_df, F.monotonically_increasing_id(), F.col("value")
    )
    return lines.union(_select_with_file_metadata(bom_only_files, F.lit(0), F.lit("")))


def _select_with_file_metadata(
    df: DataFrame, row_id: Column, line: Column
) -> DataFrame:
    return df.select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("record_ts"),
        *_line_columns(row_id, line),
    )


def _line_columns(row_id: Column, line: Column) -> list[Column]:
    text = F.regexp_replace(F.make_valid_utf8(line), r"\r\z", "")
    return [
        row_id.alias("row"),
        F.octet_length(line).alias("length"),
        text.alias("text"),
    ]


def _with_arrival_order(splits: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    if deliveries is None:
        return splits.withColumn("arrival", F.unix_micros("record_ts"))
    joined = splits.join(
        deliveries.select("file_name", "file_id", "modified_at"), "file_name", "left"
    )
    unlisted_error = F.raise_error(
        F.concat(F.lit("the deliveries do not list "), "file_name")
    )
    return joined.withColumns(
        {
            "arrival": F.coalesce("file_id", unlisted_error),
            "record_ts": F.col("modified_at"),
        }
    )
