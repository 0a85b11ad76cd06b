"""Streams: a run split by stops and restarts equals one run and the batch result."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from orbitlens.operators import feed, topic
from orbitlens.schemas import TOPIC_RECORD_SCHEMA
from orbitlens.sources.feed import read_feed_pages
from orbitlens.sources.sinks import kafka_options, kafka_payload
from orbitlens.sources.topic import read_topic_landing
from orbitlens.streaming import feed_jobs, topic_jobs
from orbitlens.streaming.epochs import read_if_present
from tests.compare import assert_same_rows


def split_landing(source: str, parts: int, repeat_first: bool = False) -> list[str]:
    """The table cut into ``parts`` files; the last file may repeat rows of the first."""
    table = pq.read_table(source)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if repeat_first:
        import pyarrow as pa
        chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 50)])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(out, f"chunk-{i:03d}.parquet")
        files.append(path)
        pq.write_table(chunk, _staged(path))
    return files


def _staged(path: str) -> str:
    # A leading dot hides a file from Spark's file listing until it is landed.
    return os.path.join(os.path.dirname(path), "." + os.path.basename(path))


def land(files):
    """Make files visible to the stream (a rename, as a landing process commits files)."""
    for f in files:
        os.rename(_staged(f), f)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def topic_source(data_dir):
    return os.path.join(data_dir, "sf0.001", "approach_messages.parquet")


def test_ingest_restart_equals_batch_and_drops_replays(spark, topic_source):
    files = split_landing(topic_source, 4, repeat_first=True)
    folder = os.path.dirname(files[0])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(files[:2])
    topic_jobs.record_ingest(spark, folder, root, max_files_per_trigger=1)
    land(files[2:])
    got = topic_jobs.record_ingest(spark, folder, root, max_files_per_trigger=1)
    expected = topic.decoded_records(read_topic_landing(spark, topic_source))
    assert_same_rows(rows(got.select(*topic.RECORD_COLUMNS)), rows(expected), "ingest")
    quarantined = topic_jobs.RecordIntake(root).quarantined(spark)
    undecodable = topic.decode_messages(topic.distinct_records(read_topic_landing(spark, topic_source))) \
        .filter("NOT decoded").count()
    assert quarantined.count() == undecodable
    assert quarantined.select(*topic.RECORD_KEY).distinct().count() == undecodable


def test_compaction_keeps_records_and_lets_the_stream_go_on(spark, topic_source):
    files = split_landing(topic_source, 6, repeat_first=True)
    folder = os.path.dirname(files[0])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(files[:4])
    old = topic_jobs.record_ingest(spark, folder, root, max_files_per_trigger=1)
    before = rows(old)
    report = topic_jobs.compact_records(spark, root).collect()
    assert sum(r["n_records"] for r in report) == len(before)
    assert all(r["files_after"] == 1 <= r["files_before"] for r in report)
    assert max(r["files_before"] for r in report) > 1
    assert_same_rows(rows(topic_jobs.RecordIntake(root).table(spark)), before, "compacted")
    assert_same_rows(rows(old), before, "readers of the old table")
    # The last file repeats records that only the copy is now read for.
    land(files[4:])
    got = topic_jobs.record_ingest(spark, folder, root, max_files_per_trigger=1)
    expected = rows(topic.decoded_records(read_topic_landing(spark, topic_source)))
    assert_same_rows(rows(got.select(*topic.RECORD_COLUMNS)), expected, "after compaction")
    topic_jobs.compact_records(spark, root)
    again = topic_jobs.compact_records(spark, root).collect()
    assert all(r["files_before"] == r["files_after"] == 1 for r in again)
    assert_same_rows(rows(topic_jobs.RecordIntake(root).table(spark).select(*topic.RECORD_COLUMNS)), expected, "again")


def test_window_job_restart_equals_batch(spark, topic_source):
    files = split_landing(topic_source, 3, repeat_first=True)
    folder = os.path.dirname(files[0])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(files[:1])
    topic_jobs.windowed_mean_stream(spark, folder, root, max_files_per_trigger=1)
    land(files[1:])
    got = topic_jobs.windowed_mean_stream(spark, folder, root, max_files_per_trigger=1)
    records = topic.decoded_records(read_topic_landing(spark, topic_source))
    expected = topic.window_mean(topic.large_objects(records))
    assert_same_rows(rows(got), rows(expected), "windows")
    # Three micro-batches ran, yet only the two alternating snapshot slots exist.
    assert sorted(f for f in os.listdir(os.path.join(root, "windows")) if not f.startswith((".", "_"))) == \
        ["slot=0", "slot=1"]


def test_upsert_and_hourly_restart_equal_batch(spark, topic_source):
    files = split_landing(topic_source, 3, repeat_first=True)
    folder = os.path.dirname(files[0])
    up_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hr_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(files[:2])
    topic_jobs.latest_approach_upsert(spark, folder, up_root, max_files_per_trigger=1)
    topic_jobs.hourly_hazard_stream(spark, folder, hr_root, max_files_per_trigger=1)
    land(files[2:])
    latest = topic_jobs.latest_approach_upsert(spark, folder, up_root, max_files_per_trigger=1)
    hourly = topic_jobs.hourly_hazard_stream(spark, folder, hr_root, max_files_per_trigger=1)
    records = topic.decoded_records(read_topic_landing(spark, topic_source))
    assert_same_rows(rows(latest), rows(topic.latest_per_object(records)), "latest")
    assert_same_rows(rows(hourly), rows(topic.hourly_hazard_counts(records)), "hourly")


def test_records_of_closed_windows_are_reported_late(spark):
    # Made-up records in three landings; the watermark follows the newest record by ten minutes.
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    landings = [["12:03"], ["11:51", "11:40"], ["11:52", "11:41"]]
    offset = 0
    for number, times in enumerate(landings):
        made = []
        for text in times:
            made.append(("t", 0, offset, dt.datetime.fromisoformat(f"2024-01-01 {text}"), 0, None, b'{"asteroid_name": "a"}'))
            offset += 1
        spark.createDataFrame(made, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing-{number}")
    late = topic_jobs.late_record_report(spark, folder, root, max_files_per_trigger=1).collect()
    assert [r["timestamp"].strftime("%H:%M") for r in late] == ["11:41"]
    counts = {r["start"].strftime("%H:%M"): r["n_records"] for r in topic_jobs.on_time_windows(spark, root).collect()}
    assert counts == {"12:00": 1, "11:50": 2, "11:40": 1}


def test_kafka_options_and_unkeyed_payload(spark):
    options = kafka_options("broker:9092", "some_topic")
    assert options["kafka.bootstrap.servers"] == "broker:9092" and options["topic"] == "some_topic"
    assert options["kafka.buffer.memory"] == "33554432" and options["kafka.request.timeout.ms"] == "10000"
    payload = kafka_payload(spark.createDataFrame([("é",)], "message string"))
    assert payload.columns == ["value"] and bytes(payload.first()["value"]) == "é".encode()


def test_only_a_missing_table_reads_as_absent(spark, tmp_path):
    assert read_if_present(spark.read, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):  # no schema can be read from an empty folder
        read_if_present(spark.read, str(tmp_path / "empty"))


def test_feed_stream_restart_equals_batch(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01", "feed_pages.parquet")
    files = split_landing(source, 3)
    folder = os.path.dirname(files[0])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(files[:1])
    feed_jobs.feed_to_topic_stream(spark, folder, root, max_files_per_trigger=1)
    land(files[1:])
    messages = feed_jobs.feed_to_topic_stream(spark, folder, root, max_files_per_trigger=1)
    records = feed_jobs.read_epochs(spark, f"{root}/records", feed_jobs.RECORD_SCHEMA)
    pages = read_feed_pages(spark, source)
    usable = feed.usable_pages(feed.parse_pages(pages))
    assert_same_rows(rows(records), rows(feed.approach_records(usable)), "records")
    assert_same_rows(rows(messages), rows(feed.encode_messages(feed.approach_records(usable))), "messages")
    quarantine = feed_jobs.quarantined_pages(spark, root)
    assert_same_rows(rows(quarantine), rows(feed.page_quarantine(feed.parse_pages(pages))), "quarantine")


def test_rerun_of_an_uncommitted_epoch_replaces_its_output(spark, topic_source):
    """Dropping the last commit marker makes Spark run that epoch again, as after a crash."""
    files = split_landing(topic_source, 3, repeat_first=True)
    folder = os.path.dirname(files[0])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(files)
    first = rows(topic_jobs.windowed_mean_stream(spark, folder, root, max_files_per_trigger=1))
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = topic_jobs.windowed_mean_stream(spark, folder, root, max_files_per_trigger=1)
    assert_same_rows(rows(again), first, "rerun")
    records = topic_jobs.RecordIntake(root).table(spark)
    assert records.count() == records.select(*topic.RECORD_KEY).distinct().count()


def test_intake_lookup_reads_only_touched_blocks(spark, tmp_path):
    # Made-up records in two offset blocks of one partition.
    import json

    block = topic_jobs.OFFSET_BLOCK
    msg = json.dumps({"asteroid_name": "a", "estimated_diameter": 5.0}).encode()
    rows = [("t", 0, off, dt.datetime(2024, 1, 1), 0, None, msg) for off in (1, 2, block + 1)]
    batch = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    table = str(tmp_path / "records")
    topic_jobs.write_blocks(topic.decoded_records(batch), table, 0)
    assert sorted(f for f in os.listdir(table) if f.startswith("kb=")) == ["kb=0", "kb=1"]
    only_first = topic_jobs.read_blocks(spark, table, topic_jobs.KEY_SCHEMA, [0], before=1)
    assert sorted(r["offset"] for r in only_first.collect()) == [1, 2]
    again = spark.createDataFrame([rows[0], ("t", 0, 3, dt.datetime(2024, 1, 1), 0, None, msg)], TOPIC_RECORD_SCHEMA)
    assert [r["offset"] for r in topic_jobs.unseen(again, [table], 1).collect()] == [3]


def test_watermarked_window_stream_emits_closed_windows(spark, topic_source):
    files = split_landing(topic_source, 3)
    folder = os.path.dirname(files[0])
    land(files)
    from orbitlens.sources.topic import stream_topic_landing

    records = topic.large_objects(topic.decode_messages(stream_topic_landing(spark, folder, 1))
                                  .filter("decoded"))
    query = (topic.stream_window_avg(records).writeStream.outputMode("append").format("memory")
             .queryName("closed_windows").option("checkpointLocation", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    emitted = rows(spark.table("closed_windows"))
    batch = topic.window_mean(topic.large_objects(topic.decoded_records(read_topic_landing(spark, topic_source))))
    expected = {r[0]: r for r in rows(batch)}
    assert emitted
    for r in emitted:  # every emitted window is final: late records were dropped, none added
        assert r[0] in expected and r[2] <= expected[r[0]][2]
