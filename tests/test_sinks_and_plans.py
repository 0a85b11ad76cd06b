"""Sinks round-trip their rows, and the physical plans have the intended shape."""

import datetime as dt
import os
import uuid

from orbitlens.operators import reports
from orbitlens.plans import catalogue as jobs
from orbitlens.sources.catalogue import csv_scan
from orbitlens.sources.feed import fetch_window, read_feed_pages
from orbitlens.sources.sinks import FolderSink, JdbcSink


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_run_writes_every_table_to_jdbc(spark, data_dir):
    url = f"jdbc:derby:memory:reports{uuid.uuid4().hex[:8]};create=true"
    sink = JdbcSink(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    folder = os.path.join(data_dir, "sf0.001")
    labelled = jobs.catalogue_report_run(spark, folder, sink=sink)
    assert sink.read(spark, "neo").count() == labelled.count()
    cat = jobs.catalogue(spark, folder)
    for name in ("largest_asteroids", "pha_avg_h", "neo_group_set", "perh_dist", "hazardous_asteroids",
                 "close_hazardous_asteroids"):
        assert sink.read(spark, name).count() == getattr(reports, name)(cat).count(), name


def test_existing_table_fails_unless_mode_allows(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    sink = FolderSink(str(tmp_path / "out"))
    jobs.catalogue_dedup(spark, folder, sink=sink)
    try:
        jobs.catalogue_dedup(spark, folder, sink=sink)
        raise AssertionError("second run should fail on the existing table")
    except Exception as err:  # the writer refuses to replace the table
        assert "already exists" in str(err).lower() or "path" in str(err).lower()
    jobs.catalogue_dedup(spark, folder, sink=FolderSink(str(tmp_path / "out"), mode="overwrite"))


def test_csv_round_trip_with_declared_schema(spark, data_dir, tmp_path):
    cat = jobs.catalogue(spark, os.path.join(data_dir, "sf0.001"))
    path = str(tmp_path / "csv")
    (cat.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = csv_scan(spark, path)
    assert back.schema == cat.schema
    assert back.exceptAll(cat).count() == 0 and cat.exceptAll(back).count() == 0


def test_one_csv_file_is_split_unless_quotes_may_hold_line_breaks(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.range(20000).selectExpr("concat('a, \"', id, '\"') AS full_name", "id AS h").coalesce(1).write.option(
        "header", True).option("escape", '"').csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole, split = csv_scan(spark, path, schema=None), csv_scan(spark, path, schema=None, multi_line=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.count() == 20000 and split.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_top_k_has_no_single_partition_exchange_over_the_table(spark, data_dir):
    p = plan(jobs.largest_asteroids(spark, os.path.join(data_dir, "sf0.01")))
    assert "TakeOrderedAndProject" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_share_scans_once_and_reports_prune_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    p = plan(jobs.neo_share(spark, folder))
    assert p.count("FileScan parquet") == 1
    assert "ReadSchema: struct<neo:string>" in p
    q = plan(jobs.perh_dist(spark, folder))
    assert "ReadSchema: struct<diameter:double,q:double,class:string>" in q


def test_fetch_window_reaches_the_scan(spark, data_dir):
    pages = read_feed_pages(spark, os.path.join(data_dir, "sf0.01", "feed_pages.parquet"))
    p = plan(fetch_window(pages, dt.date(2024, 3, 31), 10))
    assert "PushedFilters: [IsNotNull(request_date), GreaterThanOrEqual(request_date,2024-04-01)" in p


def test_numeric_filters_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    p = plan(jobs.perh_dist(spark, folder))
    assert "GreaterThan(diameter,1000.0)" in p and "LessThan(q,0.5)" in p
    assert "IsNotNull(diameter)" in plan(jobs.largest_asteroids(spark, folder))


def test_jdbc_sink_creates_then_refuses_an_existing_table(spark):
    from orbitlens.sources.sinks import jdbc_sink

    url = f"jdbc:derby:memory:sink{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    jdbc_sink(df, url, "t", props)
    assert sorted(tuple(r) for r in spark.read.jdbc(url, "t", properties=props).collect()) == [(1, "a"), (2, None)]
    try:
        jdbc_sink(df, url, "t", props)
        raise AssertionError("an existing table must fail by default")
    except Exception as err:  # the writer refuses to replace the table
        assert "already exists" in str(err).lower()
    jdbc_sink(df, url, "t", props, mode="append")
    assert spark.read.jdbc(url, "t", properties=props).count() == 4


def test_feed_publish_to_a_database(spark, data_dir):
    from orbitlens.plans import feed as feed_jobs

    url = f"jdbc:derby:memory:feed{uuid.uuid4().hex[:8]};create=true"
    sink = JdbcSink(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    records = feed_jobs.approach_feed_publish(spark, os.path.join(data_dir, "sf0.01"), sink=sink)
    assert sink.read(spark, "messages").count() == records.count() > 0


def test_command_line_runner_writes_a_job_result(spark, data_dir, tmp_path):
    from orbitlens.__main__ import main

    out = str(tmp_path / "share")
    main(["neo_share", os.path.join(data_dir, "sf0.01"), "--output", out])
    row = spark.read.parquet(out).first()
    assert 0 < row["neo_percent"] < 100 and abs(row["neo_percent"] + row["non_neo_percent"] - 100) < 1e-9


def test_exploration_writes_its_side_tables(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    sink = FolderSink(str(tmp_path / "explore"))
    selection = jobs.catalogue_exploration(spark, folder, sink=sink)
    assert selection.columns == ["id", "full_name", "H", "diameter"]
    assert sink.read(spark, "column_profile").count() == 32
    assert sink.read(spark, "class_summary").count() == jobs.class_summary(spark, folder).count()


def test_kafka_source_options():
    from unittest.mock import MagicMock

    from orbitlens.sources.topic import kafka_source

    spark, given = MagicMock(), {}
    reader = spark.readStream.format.return_value
    reader.option.side_effect = lambda key, value: given.update({key: value}) or reader
    assert kafka_source(spark, "broker:9092", "approaches", "tail", "latest", {"maxOffsetsPerTrigger": 1000}) is reader.load.return_value
    spark.readStream.format.assert_called_once_with("kafka")
    assert given == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "approaches", "kafka.group.id": "tail",
                     "startingOffsets": "latest", "maxOffsetsPerTrigger": 1000}
