"""Run one job from the command line.

    python -m encore <job> <tables_dir> [--out FOLDER] [--show N] [--checkpoint-dir FOLDER]
                     [--lateness-seconds N]

``<job>`` is the name of a function in ``encore.plans.listening``, ``catalogue``, ``streams`` or
``insights`` (``python -m encore --list`` prints them). The result is written as Parquet to
``--out`` (a folder that must not exist yet) and/or its first rows are printed with ``--show``.
``--lateness-seconds`` goes to jobs that rank windows as the watermark closes them.

Stream jobs can read live sources in place of a tables folder:

    python -m encore spool_top_tokens --spool /data/spool --interval "5 seconds" --job-folder /shared/top
    python -m encore topic_hot_words --brokers host:9092 --topics "wordfeed[.].*" --job-folder /shared/hot
    python -m encore stream_batch_token_counts --socket host:9999 --interval "5 seconds"
    python -m encore live_artist_mentions --brokers host:9092 --topics "chat[.].*" --artists /data/artist_names.parquet

With ``--interval`` a job runs until its query is stopped, else to the end of what is there. ``--job-folder`` keeps its
progress and results, so the same command resumes it. Topics need Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from encore.plans import catalogue, insights, listening, streams
from encore.session import configure
from encore.sources.streams import socket_stream, spool_directory_stream, topic_stream
from encore.streaming.runner import TRIGGER_INTERVAL

MODULES = [listening, catalogue, streams, insights]


def jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def live_sources(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Streams for the live sources named on the command line, by the table that each stands for."""
    found = {}
    if args.spool:
        found["spool_events"] = spool_directory_stream(spark, args.spool)
    if args.topics:
        found["topic_records"] = topic_stream(spark, args.brokers, args.topics, "earliest")
    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        found["socket_lines"] = socket_stream(spark, host, int(port))
    if args.artists:
        found["artist_names"] = spark.read.parquet(args.artists)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--lateness-seconds", type=int)
    parser.add_argument("--spool", help="folder that files of lines are dropped into")
    parser.add_argument("--brokers", help="Kafka servers")
    parser.add_argument("--topics", help="pattern of topic names")
    parser.add_argument("--socket", help="host:port that sends lines")
    parser.add_argument("--artists", help="Parquet table of the artist directory, for live jobs that need it")
    parser.add_argument("--interval", help="run a batch at this interval until stopped")
    parser.add_argument("--job-folder", help="progress and results of a stream job")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    is_live = bool(args.spool or args.topics or args.socket)
    if args.job not in available or bool(args.tables_dir) == is_live:
        parser.error(f"unknown job {args.job!r}, or not one of a tables folder and live sources; see --list")
    if args.topics and not args.brokers:
        parser.error("--topics needs --brokers")
    builder = SparkSession.builder.appName(f"encore-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = configure(builder.getOrCreate())
    job = available[args.job]
    options = {}
    if args.lateness_seconds is not None:
        if "lateness_seconds" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --lateness-seconds")
        options["lateness_seconds"] = args.lateness_seconds
    if args.job_folder:
        named = [name for name in inspect.signature(job).parameters if name in ("out", "table", "checkpoint")]
        options |= {name: f"{args.job_folder}/{name}" for name in named}
    if args.interval:
        spark.conf.set(TRIGGER_INTERVAL, args.interval)
    result = job(spark, live_sources(spark, args) if is_live else args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
