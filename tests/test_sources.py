"""Tests for text file, topic and table sources. All malformed bytes are synthetic test data."""

import gzip
import os
import random
from collections import defaultdict
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from quotebars.jobs.maintenance import archive_records, read_archive
from quotebars.operators.bars import minute_bars
from quotebars.operators.quotes import check_messages
from quotebars.plans.maintenance import topic_scan
from quotebars.schemas import (
    LINE_FILE_SCHEMA,
    MESSAGE_SCHEMA,
    STORED_BAR_SCHEMA,
    TEXT_RECORD_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from quotebars.session import configured, new_temp_path
from quotebars.sources import topics
from quotebars.sources.dataset import read_table
from quotebars.sources.folders import Folder
from quotebars.sources.lines import open_lines
from quotebars.sources.stored import read_stored
from quotebars.sources.tables import DayPartitionedTable, JdbcTable
from quotebars.sources.versioned import BatchId, VersionedTable, by_day
from tests.builders import (
    utc_time,
    make_bar,
    make_bars_df,
    make_df,
    message,
    make_tick,
    make_topic_record,
)
from tests.compare import assert_same_rows, collect_rows

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
    " headers array<struct<key: string, value: binary>>"
)


def read_lines(spark, folder, *columns, listed=None):
    with open_lines(
        spark, str(folder), listed and make_df(spark, LINE_FILE_SCHEMA, listed)
    ) as lines:
        return sorted(collect_rows(lines, *columns))


def reference_lines(files):
    rows, seq = [], 0
    for name, content in files.items():
        lines = content.removesuffix("\n").split("\n") if content else []
        rows += [
            (seq + n, name, n, line.removesuffix("\r"))
            for n, line in enumerate(lines, 1)
        ]
        seq += len(lines)
    return [row for row in rows if row[3]]


@pytest.mark.parametrize("split_bytes", ["97", "128m"])
def test_lines_are_numbered_in_order_for_any_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(2)
    files = {
        "z first.txt": "a\r\n\n \nb\rc\r\r\nlast",
        "empty.txt": "",
        "relevé 100%+1.txt": "\ufeffmarked\n\ufeffagain\n",
        "mark only.txt": "\ufeff\nno final break",
        "long.txt": "".join(rng.choices(["é", "x" * 30, "\n", "\r\n", "\r"], k=400)),
    }
    for mtime_offset, (name, content) in enumerate(files.items()):
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (0, utc_time("10:00:00").timestamp() + mtime_offset))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        rows = read_lines(spark, tmp_path)
    assert [row[:4] for row in rows] == reference_lines(files)
    assert (rows[0][4], rows[-1][4]) == (utc_time("10:00:00"), utc_time("10:00:04"))


def test_compressed_and_malformed_files_are_read(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (tmp_path / "b.txt").write_bytes(b"bad \xff byte\n")
    assert read_lines(spark, tmp_path, "raw") == [
        ("bad \ufffd byte",),
        ("one",),
        ("two",),
    ]


def test_file_manifest_sets_order_and_timestamps_and_must_match_directory(
    spark, tmp_path
):
    manifest = [
        {
            "file_name": "a",
            "file_id": 2**62,
            "modified_at": utc_time("08:00:00.000001"),
        },
        {"file_name": "b", "file_id": -1, "modified_at": utc_time("09:00:00")},
    ]
    for name in "ab":
        (tmp_path / name).write_text(name)
    assert read_lines(spark, tmp_path, "seq", "raw", "record_ts", listed=manifest) == [
        (1, "b", utc_time("09:00:00")),
        (2, "a", utc_time("08:00:00.000001")),
    ]
    with pytest.raises(PySparkException, match="do not list b"):
        read_lines(spark, tmp_path, listed=manifest[:1])
    with pytest.raises(FileNotFoundError, match="list c"):
        read_lines(
            spark, tmp_path, listed=[*manifest, {**manifest[0], "file_name": "c"}]
        )


def test_same_named_files_in_subdirectories_are_each_read_once(spark, tmp_path):
    files = {
        "day=1/q.txt": "a\nb\n",
        "day=2/q.txt": "a\nc\nd\n",
        "q.txt": "e",
        "sub/deeper/c.txt": "f",
    }
    folder = tmp_path / "in [1]"
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
        os.utime(folder / name, (1, 1))
    assert read_lines(
        spark, folder, "seq", "file_name", "line_number", "raw"
    ) == reference_lines(files)
    assert read_lines(spark, folder / "q.txt", "file_name", "raw") == [("q.txt", "e")]


@pytest.mark.parametrize("name", ["_a.txt", ".b.txt", "sub/_c.txt"])
def test_hidden_data_file_raises_error_with_its_path(spark, tmp_path, name):
    (tmp_path / "sub").mkdir()
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / name).write_text("a line")
    with pytest.raises(ValueError, match=f"move [^,]*/{name}$"):
        read_lines(spark, tmp_path)


def decode_distinct_records(records):
    return [
        (
            *row[:4],
            *[
                None if data is None else data.decode(errors="replace")
                for data in row[4:]
            ],
        )
        for row in set(collect_rows(records))
    ]


def test_archive_returns_deduplicated_records_as_text(spark, tmp_path):
    rng = random.Random(4)
    alphabet = b'a"\n\r\x00\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xf5\xff'
    values = [
        None,
        b"",
        *[bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(4_000)],
    ]
    rows = [
        make_topic_record(n, value, rng.choice(["a/b=c", "007", "É %"]))
        for n, value in enumerate(values)
    ]
    rows[0]["record_ts"] = utc_time("23:59:59.999999", 1)
    records = make_df(spark, TOPIC_RECORD_SCHEMA, rows + rows[:50])
    archive_records(records, f"{tmp_path}/archive")
    archive = read_archive(spark, f"{tmp_path}/archive")
    assert_same_rows(
        collect_rows(archive, *TEXT_RECORD_SCHEMA.names),
        decode_distinct_records(records),
    )
    assert archive.filter("day = '2024-01-01'").count() == 1


def test_topic_scan_is_lossless_on_sample_data(spark, data_dir):
    assert_same_rows(
        collect_rows(topic_scan(spark, data_dir)),
        decode_distinct_records(read_table(spark, data_dir, "topic_records")),
    )


def to_consumer_records(producer_df):
    """Convert producer rows to Kafka consumer records, assigning per-partition offsets in send order."""
    offsets = defaultdict(count)
    return [
        {
            **{
                "key": (row.key or "").encode(),
                "value": row.value.encode(),
                "headers": [row.headers[0].asDict()],
            },
            **{
                "topic": "t",
                "partition": row.partition,
                "offset": next(offsets[row.partition]),
            },
            "timestamp": utc_time("10:00:00"),
        }
        for row in producer_df.collect()
    ]


def test_kafka_messages_are_partitioned_by_symbol_regardless_of_key_and_stay_ordered(
    spark,
):
    ticks = [
        make_tick(seq, symbol=f"{'sS'[seq % 2]}{seq % 41}")
        for seq in random.Random(1).sample(range(400), 400)
    ]
    messages = [message(quote, msg_key="") for quote in ticks]
    received = to_consumer_records(
        topics.messages_to_kafka(make_df(spark, MESSAGE_SCHEMA, messages), 8)
    )
    bars = minute_bars(
        check_messages(
            topics.messages_from_kafka(make_df(spark, KAFKA_SCHEMA, received))
        )
    )
    assert sorted(collect_rows(bars, "open", "close")) == [
        (first, range(first, 400, 41)[-1]) for first in range(41)
    ]
    non_json_df = topics.messages_to_kafka(
        make_df(spark, MESSAGE_SCHEMA, [{**row, "raw": "no JSON"} for row in messages]),
        8,
    )
    assert (
        {row["partition"] for row in received}
        == {row.partition for row in non_json_df.collect()}
        == set(range(8))
    )


def test_kafka_message_ordering_is_consistent_across_producers(spark):
    (internal_record,) = to_consumer_records(
        topics.messages_to_kafka(
            make_df(spark, MESSAGE_SCHEMA, [message(make_tick(2), seq=18 * 10**17)]), 1
        )
    )
    external_records = [
        {
            **internal_record,
            "offset": n,
            "value": message(make_tick(n))["raw"].encode(),
            "headers": None,
        }
        for n in (1, 3)
    ]
    kafka_df = make_df(
        spark, KAFKA_SCHEMA, [{**internal_record, "offset": 2}, *external_records]
    )
    assert collect_rows(
        minute_bars(check_messages(topics.messages_from_kafka(kafka_df))),
        "open",
        "close",
    ) == [(1, 3)]
    assert collect_rows(topics.records_from_kafka(kafka_df))[0] == (
        "t",
        0,
        2,
        utc_time("10:00:00"),
        b"key",
        internal_record["value"],
    )
    assert collect_rows(
        topics.messages_from_kafka(kafka_df.limit(1), "header"), "seq", "msg_key"
    ) == [(18 * 10**17, "key")]
    with pytest.raises(PySparkException, match="no seq header"):
        topics.messages_from_kafka(kafka_df, "header").collect()


def test_open_topic_parses_kafka_urls_and_folder_paths(spark):
    kafka_topic = topics.open_topic(
        "kafka://a.invalid:9092,b.invalid:9092/quotes", {"kafka.client.id": "me"}
    )
    common_options = {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "kafka.client.id": "me",
    }
    assert kafka_topic.write_options() == {**common_options, "topic": "quotes"}
    assert (
        kafka_topic.read_options(spark).items()
        >= {**common_options, "subscribe": "quotes"}.items()
    )
    custom_topic = topics.open_topic(
        "kafka://a.invalid/quotes?partitions=8&order=header"
    )
    assert (custom_topic.name, custom_topic.partitions, custom_topic.order) == (
        "quotes",
        8,
        "header",
    )
    assert topics.open_topic("/topics/quotes/").name == "quotes"
    with pytest.raises(ValueError, match="kafka://brokers/topic"):
        topics.open_topic("kafka://a.invalid:9092")


def test_batch_publish_rejects_streaming_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="belongs to a stream"):
        topics.FolderTopic(str(tmp_path)).publish(make_df(spark, MESSAGE_SCHEMA, []))


def symbols(df):
    return "".join(sorted(symbol for (symbol,) in collect_rows(df, "symbol")))


def create_two_day_bars(spark):
    return make_bars_df(
        spark,
        [
            make_bar("A", utc_time("23:59:00", 1)),
            make_bar("B", utc_time("00:00:00", 2)),
        ],
    )


def test_day_partitioned_table_prunes_partitions_and_appends_only_new_keys(
    spark, tmp_path
):
    table = DayPartitionedTable(
        spark, f"{tmp_path}/bars", STORED_BAR_SCHEMA, "window_start"
    )
    assert table.read().isEmpty()
    table.append(create_two_day_bars(spark))
    table.append_new(
        create_two_day_bars(spark).union(
            make_bars_df(spark, [make_bar("C", "10:00:00")] * 2)
        ),
        ["symbol", "window_start"],
    )
    assert table.days() == ["2024-01-01", "2024-01-02"]
    assert [
        symbols(table.read()),
        symbols(table.read(["2024-01-01", "1999-01-01"])),
    ] == ["ABC", "A"]
    assert all(
        "day=2024-01-02" in path for path in table.read_latest_day().inputFiles()
    )
    assert (
        symbols(read_stored(spark, table.path, STORED_BAR_SCHEMA, latest_only=True))
        == "BC"
    )


@pytest.fixture
def database_reads(spark, monkeypatch):
    """Stub Spark's JDBC reader and capture the options of each read. No real database is used."""
    reads = []

    def fake_load(reader, **options):
        reads.append(options)
        bounds_df = create_two_day_bars(spark).agg(
            F.min("window_start").alias("earliest"),
            F.max("window_start").alias("latest"),
        )
        return (
            bounds_df
            if "MIN(window_start)" in options["dbtable"]
            else create_two_day_bars(spark)
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    return reads


def test_jdbc_reads_are_partitioned_by_time_range(spark, database_reads):
    table = JdbcTable(
        spark,
        "bars",
        STORED_BAR_SCHEMA,
        "window_start",
        {"url": "jdbc:none://db.invalid"},
    )
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        assert [symbols(table.read()), symbols(table.read_latest_day())] == ["AB", "B"]
    option_names = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    assert [
        [options[name] for name in option_names] for options in database_reads[1::2]
    ] == [
        [
            "window_start",
            f"2024-01-0{day} 00:00:00",
            "2024-01-03 00:00:00",
            spark.sparkContext.defaultParallelism,
        ]
        for day in (1, 2)
    ]


def test_jdbc_table_appends_only_new_keys(spark, database_reads, monkeypatch):
    saved = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: saved.append(symbols(writer._df))
    )
    table = JdbcTable(
        spark,
        "bars",
        STORED_BAR_SCHEMA,
        "window_start",
        {"url": "jdbc:none://db.invalid"},
    )
    assert [symbols(table.read(days)) for days in (None, ["2024-01-02"], [])] == [
        "AB",
        "B",
        "",
    ]
    table.append_new(
        create_two_day_bars(spark).union(
            make_bars_df(spark, [make_bar("C", "10:00:00")])
        ),
        ["symbol", "window_start"],
    )
    assert saved == ["C"]


def test_append_does_not_commit_orphaned_files_from_crashed_job(spark, tmp_path):
    orphaned_dir = (
        tmp_path / "_temporary/0/task_202401020000_0001_m_000000/day=2024-01-02"
    )
    make_bars_df(spark, [make_bar("X", "10:00:00")]).write.parquet(str(orphaned_dir))
    table = DayPartitionedTable(spark, str(tmp_path), STORED_BAR_SCHEMA, "window_start")
    table.append(create_two_day_bars(spark))
    assert symbols(table.read()) == "AB"


@pytest.fixture
def versioned(spark, tmp_path):
    table = VersionedTable(
        spark, f"{tmp_path}/bars", STORED_BAR_SCHEMA, by_day("window_start")
    )
    table.replace(create_two_day_bars(spark))
    return table


def test_replacing_partition_preserves_other_partitions_and_existing_snapshots(
    spark, versioned
):
    snapshot_df = versioned.read()
    unchanged_files = versioned.read(["2024-01-01"]).inputFiles()
    versioned.replace(make_bars_df(spark, [make_bar("C", "10:00:00")]), ["2024-01-02"])
    assert [
        symbols(snapshot_df),
        symbols(read_stored(spark, versioned.path, STORED_BAR_SCHEMA)),
    ] == ["AB", "AC"]
    assert versioned.read(["2024-01-01"]).inputFiles() == unchanged_files
    versioned.replace(make_bars_df(spark, []), ["2024-01-01"])
    assert versioned.parts() == ["2024-01-02"]
    assert [path.rpartition("/")[2][0] for path in versioned.unused_folders()] == [
        "1",
        "3",
    ]


def test_replace_skips_already_applied_batches(spark, versioned):
    for symbol, batch_number in (("C", 4), ("D", 4), ("E", 3)):
        versioned.replace(
            make_bars_df(spark, [make_bar(symbol, "10:00:00")]),
            batch=BatchId("stream", batch_number),
        )
    assert symbols(versioned.read()) == "C"
    assert not versioned.has_applied(
        BatchId("stream", 5)
    ) and not versioned.has_applied(BatchId("other"))


def test_failed_or_out_of_partition_writes_are_not_committed(spark, versioned):
    with pytest.raises(Exception, match="broken on purpose"):
        versioned.replace(
            versioned.read().withColumn(
                "source", F.raise_error("broken on purpose").cast("string")
            )
        )
    with pytest.raises(ValueError, match="2024-01-01"):
        versioned.replace(create_two_day_bars(spark), ["2024-01-02"])
    assert symbols(versioned.read()) == "AB"


def test_add_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/notes")
    folder.add_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.add_text("note", "other")
    assert folder.read_text("note") == "é"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_temp_paths_are_under_session_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": f"{tmp_path}/"}):
            assert new_temp_path(spark, "job").startswith(f"{tmp_path}/quotebars/job-")
