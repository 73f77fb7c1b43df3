"""Load topic records into typed serving tables."""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.functions.times import utc_date
from quotebars.operators.messages import (
    BAR_SPEC,
    DEAD_LETTER_SPEC,
    RecordSpec,
    validate_records,
)
from quotebars.schemas import (
    STRING,
    TOPIC_POSITION_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    build_schema,
)
from quotebars.session import cached, run_concurrently
from quotebars.settings import DEAD_LETTER_TOPIC, TOPIC_TABLES
from quotebars.sources.folders import Journal
from quotebars.sources.tables import AppendTable, DayPartitionedTable, JdbcTable
from quotebars.sources.versioned import BatchId
from quotebars.streaming.app import StreamApp

QUARANTINE_SCHEMA = build_schema(TOPIC_RECORD_SCHEMA, flaw=STRING)

# Deduplication key. The offset comes first because it is the fastest to sort by.
RECORD_KEY = ("topic_offset", "topic_partition", "topic", "record_ts")


@dataclass(frozen=True)
class Route:
    """A topic's record spec and destination table."""

    kind: RecordSpec
    table: AppendTable


@dataclass(frozen=True)
class Warehouse:
    """Per-topic routes, a quarantine table for invalid records, and a journal of offset high-water marks."""

    routes: Mapping[str, Route]
    quarantine: AppendTable
    offsets: Journal

    def tables(self) -> list[AppendTable]:
        """Return the distinct tables, with the quarantine table first."""
        return list(
            dict.fromkeys(
                [self.quarantine, *(route.table for route in self.routes.values())]
            )
        )

    def offsets_reached(self) -> dict[str, int]:
        """Return an upper bound on stored offsets per topic partition, scanning the tables if the journal is empty."""
        if (latest_entry := self.offsets.newest()) is not None:
            return dict(latest_entry)
        stored_keys = reduce(
            DataFrame.union,
            [table.read().select(*RECORD_KEY) for table in self.tables()],
        )
        return dict(
            stored_keys.dropna()
            .groupBy(_topic_partition_key())
            .agg(F.max("topic_offset"))
            .collect()
        )


def open_warehouse(
    spark: SparkSession,
    target: str,
    topic_tables: Mapping[str, str] = TOPIC_TABLES,
    dead_letter_topics: Collection[str] = (DEAD_LETTER_TOPIC,),
    jdbc_options: Mapping[str, str] | None = None,
) -> Warehouse:
    """Open the tables under the `target` directory. Topics not in `dead_letter_topics` are decoded as bars.

    With `jdbc_options`, the serving tables are in a database and `target` holds only the quarantine and offsets.
    """
    routes, tables = {}, {}
    for topic, table_name in topic_tables.items():
        spec, time_col = (
            (DEAD_LETTER_SPEC, "record_ts")
            if topic in dead_letter_topics
            else (BAR_SPEC, "window_start")
        )
        schema = build_schema(spec.schema, TOPIC_POSITION_SCHEMA)
        if jdbc_options:
            table = JdbcTable(spark, table_name, schema, time_col, jdbc_options)
        else:
            table = DayPartitionedTable(
                spark, f"{target}/{table_name}", schema, time_col
            )
        routes[topic] = Route(spec, tables.setdefault(table_name, table))
    quarantine = DayPartitionedTable(
        spark, f"{target}/quarantine", QUARANTINE_SCHEMA, "record_ts"
    )
    return Warehouse(
        routes, quarantine, Journal(spark, f"{target}/offsets", forget=True)
    )


def load_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Idempotently append each routed record to its destination table or to the quarantine table.

    The maximum offset of each topic partition is journaled before any append, so a record above the previous high-water
    mark is guaranteed to be new. Only the others, e.g. after a replay or crash, are checked against the table. Unlike
    streaming state with a TTL, this detects replays of any age and never mistakes an old record for a duplicate.
    """
    tables = warehouse.tables()
    max_offsets = warehouse.offsets_reached()
    with cached(_route_records(records, warehouse)) as routed_df:
        partition_key = _topic_partition_key()
        offset = F.col("topic_offset")
        maybe_duplicate = (
            offset
            <= F.from_json(F.lit(json.dumps(max_offsets)), "map<string, bigint>")[
                partition_key
            ]
        )
        day, record_micros = (
            F.when(maybe_duplicate, value)
            for value in (F.col("day").cast("string"), F.unix_micros("record_ts"))
        )
        # Safe to collect: one row per table and topic partition, each with at most one entry per calendar day.
        summaries = routed_df.groupBy("table", partition_key).agg(
            F.max(offset),
            F.collect_set(day),
            F.min(record_micros),
            F.max(record_micros),
        )
        days_by_table = defaultdict(set)
        time_bounds = defaultdict(list)
        for table_index, key, max_offset, days, *bounds in summaries.collect():
            max_offsets[key] = max(max_offset, max_offsets.get(key, max_offset))
            days_by_table[table_index].update(days)
            time_bounds[table_index] += bounds if days else []
        warehouse.offsets.add(max_offsets)

        def append_new_records(table_index: int) -> None:
            table = tables[table_index]
            df = routed_df.filter(F.col("table") == table_index)
            if days_by_table[table_index]:
                existing_df = table.read_span(
                    days_by_table[table_index],
                    "record_ts",
                    min(time_bounds[table_index]),
                    max(time_bounds[table_index]),
                )
                df = df.join(existing_df, list(RECORD_KEY), "left_anti")
            table.append(df)

        run_concurrently(
            records.sparkSession,
            [partial(append_new_records, table_index) for table_index in days_by_table],
        )


def start_loader(
    app: StreamApp, records: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Load a stream of topic records. Topics without a route are ignored."""

    def load_batch(batch_df: DataFrame, _: BatchId) -> None:
        load_records(batch_df, warehouse)

    return app.for_each_delivery("load", records, load_batch)


def _topic_partition_key() -> Column:
    return F.concat_ws(" ", "topic", "topic_partition")


def _route_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate and decode records of routed topics, adding the destination `table` index and `day` partition."""
    tables = warehouse.tables()
    routes = warehouse.routes
    decoded_dfs = []
    distinct_df = (
        records.filter(F.col("topic").isin(*routes))
        .select(*TOPIC_RECORD_SCHEMA.names)
        .distinct()
    )
    for spec in (BAR_SPEC, DEAD_LETTER_SPEC):
        if topics := [topic for topic, route in routes.items() if route.kind is spec]:
            rules = [(F.col("flaw").isNotNull(), warehouse.quarantine)]
            rules += [
                (F.col("topic") == topic, routes[topic].table) for topic in topics
            ]
            routing_cols = {
                "table": F.coalesce(
                    *[
                        F.when(condition, tables.index(table))
                        for condition, table in rules
                    ]
                ),
                "day": utc_date(
                    F.coalesce(
                        *[
                            F.when(condition, F.col(table.time))
                            for condition, table in rules
                        ]
                    )
                ),
            }
            decoded_dfs.append(
                validate_records(
                    distinct_df.filter(F.col("topic").isin(topics)), spec
                ).withColumns(routing_cols)
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), decoded_dfs)
