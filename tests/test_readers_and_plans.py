"""Live-source readers build without connecting, and the core plans stay on the JVM."""

import io
import os
import subprocess
import sys
from contextlib import redirect_stdout

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from encore.operators.tokens import tokens
from encore.plans import catalogue, listening, streams
from encore.sources.streams import socket_stream, spool_directory_stream, table_stream, topic_options
from encore.sources.tables import TABLE_COLUMNS, table_path
from encore.streaming.runner import run_available
from encore.streaming.sinks import console_preview, noop, top_report


def test_socket_reader_shape(spark):
    df = socket_stream(spark, "localhost", 9999)
    assert df.isStreaming
    assert df.columns == ["received_at", "line"]


def test_topic_options():
    assert topic_options("broker:9092", ["wordfeed.web", "wordfeed.app"], min_partitions=6) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "wordfeed.web,wordfeed.app",
        "startingOffsets": "latest",
        "minPartitions": "6",
    }
    pattern = topic_options("broker:9092", "wordfeed[.].*", "earliest")
    assert pattern["subscribePattern"] == "wordfeed[.].*" and pattern["startingOffsets"] == "earliest"
    assert "subscribe" not in pattern and "minPartitions" not in pattern


def test_spool_directory_reader(spark, scratch):
    folder = f"{scratch}/spool"
    os.makedirs(folder)
    # Two made-up spool lines.
    with open(f"{folder}/a.log", "w") as f:
        f.write("x,y\nz,\n")
    df = spool_directory_stream(spark, folder)
    out = f"{scratch}/out"
    run_available(df.writeStream.format("parquet").option("path", out), f"{scratch}/ck")
    rows = spark.read.parquet(out).collect()
    assert sorted(bytes(r.body) for r in rows) == [b"x,y", b"z,"]
    assert all(r.file_path.endswith("a.log") for r in rows)


def test_noop_sink(spark, odd_dir, scratch):
    lines = table_stream(spark, table_path(odd_dir, "socket_lines"), TABLE_COLUMNS["socket_lines"])
    run_available(noop(tokens(lines, "line")), f"{scratch}/noop")


CONSOLE = """
import sys
from pyspark.sql import SparkSession
from encore.streaming.runner import run_available
from encore.streaming.sinks import console_preview
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
spark.createDataFrame([("made-up token",)] * 3, "word string").write.parquet(sys.argv[1] + "/in")
run_available(console_preview(spark.readStream.schema("word string").parquet(sys.argv[1] + "/in"), 2), sys.argv[1] + "/check")
"""


def test_console_shows_rows(scratch):
    # Spark prints from its own process, so the text is read from outside.
    shown = subprocess.run([sys.executable, "-c", CONSOLE, scratch], capture_output=True, text=True, check=True).stdout
    assert shown.count("|made-up token|") == 2 and "only showing top 2 rows" in shown


def test_report_comes_once_and_whole(spark, scratch):
    """A task of the first run fails after other tasks have written; the batch is then run again."""
    schema = "window int, word string, n bigint"
    rows = [(w, f"t{i:02}", i % 7) for w in (1, 2) for i in range(40)]
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{scratch}/in")
    counts = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    fails = F.when(F.col("word") == "t39", F.raise_error(F.lit("made to fail"))).otherwise(F.col("word"))
    with pytest.raises(StreamingQueryException):
        run_available(top_report(counts.withColumn("word", fails), 3, f"{scratch}/out"), f"{scratch}/check")
    assert not os.path.exists(f"{scratch}/out")
    run_available(top_report(counts, 3, f"{scratch}/out"), f"{scratch}/check")
    assert os.listdir(f"{scratch}/out") == ["0.txt"]
    with open(f"{scratch}/out/0.txt") as file:
        best = [f"{w} | {word} | 6" for w in (1, 2) for word in ("t06", "t13", "t20")]
        assert file.read().splitlines() == ["top 3, batch 0: window, word, n", *best]


PLANS = [
    (listening.enriched_plays, "PushedFilters: [IsNotNull(user_id), IsNotNull(artist_id), IsNotNull(play_count)]"),
    (listening.artist_totals_by_id, "PushedFilters: [IsNotNull(user_id), IsNotNull(artist_id), IsNotNull(play_count)]"),
    (listening.user_top_artists, "WindowGroupLimit"),
    (catalogue.goods_orphan_categories, "HashAggregate"),
    (streams.message_tokens, "Generate"),
    (streams.topic_partition_summary, "HashAggregate"),
]


@pytest.mark.parametrize("job, marker", PLANS, ids=[p[0].__name__ for p in PLANS])
def test_core_plans_have_no_python_and_push_filters(spark, sf0001, job, marker):
    df = job(spark, sf0001)
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    plan = buffer.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert marker in plan


def test_jobs_read_catalog_tables(spark, sf0001):
    for name in ["artist_plays", "artist_names"]:
        spark.read.parquet(table_path(sf0001, name)).createOrReplaceTempView(name)
    from_catalog = sorted(tuple(r) for r in listening.artist_totals_by_id(spark, None).collect())
    from_files = sorted(tuple(r) for r in listening.artist_totals_by_id(spark, sf0001).collect())
    assert from_catalog == from_files
