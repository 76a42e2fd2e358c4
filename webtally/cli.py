"""Command line for the streaming jobs.

    python -m webtally.cli daily-traffic --out hdfs:///traffic \\
        --bootstrap broker:9092 --topic web-access --trigger "5 seconds"
    python -m webtally.cli running-counters --out /data/counters --input-dir /data/topics \\
        --table forum_messages --once

With ``--bootstrap`` the job subscribes to Kafka; with ``--input-dir`` it reads
stored envelope tables (``<input-dir>/<table>.parquet``) as a file stream.
``--once`` processes what is available and stops; otherwise it runs until
stopped, resuming from the checkpoint under ``--out``.
"""

from __future__ import annotations

import argparse

from webtally.session import build_session
from webtally.sources.lines import read_line_table
from webtally.sources.topics import read_envelopes, read_kafka
from webtally.streaming import counters as cstream
from webtally.streaming import traffic as tstream
from webtally.streaming import windows as wstream
from webtally.streaming.latest import start_latest_message
from webtally.streaming.runner import run_until_done
from webtally.streaming.users import start_first_seen
from webtally.streaming.wide_row import start_wide_row

JOBS = ["daily-traffic", "hourly-traffic", "running-counters", "channel-day-counters", "token-windows",
        "first-seen", "channel-views", "wide-row", "latest-message"]

#: Jobs that take nothing but a topic.
TOPIC_JOBS = {"first-seen": start_first_seen, "channel-views": wstream.start_channel_views,
              "wide-row": start_wide_row, "latest-message": start_latest_message}


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="webtally", description="Run a webtally streaming job.")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--out", required=True, help="folder for the job's tables and checkpoint")
    p.add_argument("--bootstrap", help="Kafka bootstrap servers")
    p.add_argument("--topic", action="append", help="Kafka topic (repeatable)")
    p.add_argument("--group-id", default="webtally")
    p.add_argument("--input-dir", help="folder of stored envelope or line tables")
    p.add_argument("--table", default="access_messages", help="table name under --input-dir")
    p.add_argument("--trigger", default="5 seconds")
    p.add_argument("--window", default="10 seconds", help="token window length")
    p.add_argument("--slide", default=None, help="token window slide")
    p.add_argument("--watermark", default=None, help="token window watermark")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--master", default=None)
    return p.parse_args(argv)


def source(spark, args, lines: bool = False):
    if args.bootstrap:
        topic = read_kafka(spark, args.bootstrap, args.topic or [], group_id=args.group_id)
        if lines:
            return topic.selectExpr("timestamp AS arrival", "CAST(value AS STRING) AS value")
        return topic
    if not args.input_dir:
        raise SystemExit("give --bootstrap or --input-dir")
    if lines:
        return read_line_table(spark, args.input_dir, args.table, stream=True)
    return read_envelopes(spark, args.input_dir, args.table, stream=True)


def run(args: argparse.Namespace):
    spark = build_session(app_name=f"webtally-{args.job}", master=args.master)
    trigger = None if args.once else args.trigger
    if args.job in ("daily-traffic", "hourly-traffic"):
        grain = "day" if args.job == "daily-traffic" else "hour"
        q = tstream.start_traffic_stream(source(spark, args), tstream.TrafficPaths(args.out), grain=grain,
                                         trigger=trigger, available_now=args.once)
    elif args.job in ("running-counters", "channel-day-counters"):
        deltas = cstream.token_deltas if args.job == "running-counters" else cstream.channel_day_view_deltas
        q = cstream.start_counter_stream(source(spark, args), args.out, deltas, trigger=trigger,
                                         available_now=args.once)
    elif args.job in TOPIC_JOBS:
        q = TOPIC_JOBS[args.job](source(spark, args), args.out, trigger=trigger, available_now=args.once)
    else:
        q = wstream.start_token_windows(source(spark, args, lines=True), args.out, args.window, args.slide,
                                        watermark=args.watermark, trigger=trigger, available_now=args.once)
    return run_until_done(q)


def main(argv=None) -> None:
    run(parse_args(argv))


if __name__ == "__main__":
    main()
