"""Read a table by path, regardless of which job wrote it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotebars.sources.folders import Folder
from quotebars.sources.tables import list_day_partitions
from quotebars.sources.versioned import VersionedTable


def read_stored(
    spark: SparkSession, path: str, schema: StructType, latest_only: bool = False
) -> DataFrame:
    """Read the `schema` columns of a versioned table, a day-partitioned table, or any other Parquet file or folder.

    `latest_only` is a hint that only the latest day is needed, so earlier partitions may be pruned.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"no table at {path}")
    if folder.has("manifests"):
        table = VersionedTable(spark, path, schema)
        return table.read(table.parts()[-1:] if latest_only else None)
    if latest_only and (days := list_day_partitions(folder)):
        path = f"{path}/day={days[-1]}"
    return spark.read.schema(schema).parquet(path).select(*schema.names)
