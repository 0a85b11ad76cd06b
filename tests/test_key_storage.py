"""Jobs that only remember which records they took store the keys in tasks of bounded size."""

import datetime as dt
import glob
import json

import pyarrow.parquet as pq
import pytest

from orbitlens.operators.topic import distinct_records
from orbitlens.plans import streams
from orbitlens.schemas import TOPIC_RECORD_SCHEMA
from orbitlens.sources.topic import read_topic_landing
from orbitlens.streaming import topic_jobs

JOBS = [
    streams.approach_distance_rollup,
    streams.hazardous_approach_hourly,
    streams.large_approach_sliding_avg,
    streams.large_approach_stream,
    streams.large_approach_window_by_approach_time,
    streams.large_approach_window_by_hazard,
    streams.large_approach_window_job,
    streams.object_latest_approach_upsert,
    streams.object_message_bursts,
]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    # Made-up records of one object, one a minute.
    value = json.dumps({"asteroid_name": "a", "estimated_diameter": 1200.0,
                        "close_approach_date_time": "2024-Jan-04 05:11"}).encode()
    start = dt.datetime(2024, 1, 1)
    made = [("t", 0, i, start + dt.timedelta(minutes=i), 0, None, value) for i in range(400)]
    folder = str(tmp_path_factory.mktemp("landing"))
    spark.createDataFrame(made, TOPIC_RECORD_SCHEMA).write.parquet(f"{folder}/approach_messages.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_task_stores_all_keys(spark, landing, tmp_path, monkeypatch, job):
    monkeypatch.setattr(topic_jobs, "KEYS_PER_TASK", 100)
    assert job(spark, landing, str(tmp_path)).count() > 0
    held = [pq.read_metadata(f).num_rows for f in glob.glob(f"{tmp_path}/records/kb=*/epoch=*/*.parquet")]
    assert sum(held) == 400 and max(held) <= 150


def test_tasks_that_drop_copies_grow_in_number_with_the_batch(spark, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(topic_jobs, "MESSAGES_PER_TASK", 10)
    intake = topic_jobs.RecordIntake(str(tmp_path), whole=False)
    try:
        fresh = intake.accept(read_topic_landing(spark, f"{landing}/approach_messages.parquet"), 0)
        assert fresh.count() == 400 and fresh.rdd.getNumPartitions() == 40
    finally:
        intake.release()


# Each of these jobs takes its records through the same intake.
INTAKE_JOBS = [
    streams.hazardous_approach_hourly,
    streams.large_approach_sliding_avg,
    streams.large_approach_stream,
    streams.large_approach_window_by_approach_time,
    streams.large_approach_window_by_hazard,
    streams.large_approach_window_job,
    streams.object_latest_approach_upsert,
    streams.object_message_bursts,
]


@pytest.mark.parametrize("job", INTAKE_JOBS, ids=lambda job: job.__name__)
def test_no_task_sorts_all_messages(spark, landing, tmp_path, monkeypatch, job):
    tasks = []

    def counted(rows):
        tasks.append(rows.rdd.getNumPartitions())
        return distinct_records(rows)

    monkeypatch.setattr(topic_jobs, "MESSAGES_PER_TASK", 10)
    monkeypatch.setattr(topic_jobs, "distinct_records", counted)
    assert job(spark, landing, str(tmp_path)).count() > 0
    assert tasks == [40]
