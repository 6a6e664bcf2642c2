"""Command-line entry for the batch and streaming jobs (run with spark-submit or python -m).

    python -m marketlake.cli replay   --bronze DIR --out DIR --date 2024-03-13 [--symbol AAPL]
    python -m marketlake.cli silver   --bronze DIR --out DIR
    python -m marketlake.cli backfill --bronze DIR --out DIR --date 2024-03-13 [--symbol AAPL] [--stream ticks|trades]
    python -m marketlake.cli maintain --out DIR
    python -m marketlake.cli ingest   --messages PATH --registry PATH --out DIR --checkpoint DIR [--once]
    python -m marketlake.cli ingest-json   --source SOURCE --out DIR --checkpoint DIR [--max-messages N] [--once]
    python -m marketlake.cli ingest-trades --source SOURCE --registry PATH --out DIR --checkpoint DIR [--max-messages N] [--once]

SOURCE is ``kafka:host:port,...`` or a path of message files in the Kafka column layout.
``--bronze`` is a folder holding ``tick_bronze.parquet`` and ``trade_bronze.parquet``;
``--out`` is the tables root the silver, replay and maintenance jobs share.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketlake.streaming import backlog


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketlake")
    sub = p.add_subparsers(dest="job", required=True)

    replay = sub.add_parser("replay", help="copy one day (and symbol) of both bronze streams to replay extracts")
    replay.add_argument("--bronze", required=True)
    replay.add_argument("--out", required=True)
    replay.add_argument("--date", required=True, help="yyyy-mm-dd")
    replay.add_argument("--symbol", default=None)

    silver = sub.add_parser("silver", help="build silver events, quarantines and metric tables")
    silver.add_argument("--bronze", required=True)
    silver.add_argument("--out", required=True)

    backfill = sub.add_parser("backfill", help="recompute one UTC day of silver events and metrics")
    backfill.add_argument("--bronze", required=True)
    backfill.add_argument("--out", required=True)
    backfill.add_argument("--date", required=True, help="yyyy-mm-dd")
    backfill.add_argument("--symbol", default=None)
    backfill.add_argument("--stream", choices=["ticks", "trades", "both"], default="both")

    maintain = sub.add_parser("maintain", help="check, compact and cluster the seven silver tables")
    maintain.add_argument("--out", required=True)

    ingest = sub.add_parser("ingest", help="route framed Avro messages into bronze tables and the quarantine")
    ingest.add_argument("--messages", required=True, help="folder of message files in the Kafka column layout")
    ingest.add_argument("--registry", required=True, help="schema registry table")
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--once", action="store_true", help="process what is available, then stop")
    ingest.add_argument("--every", default="10 seconds", help="trigger interval when running continuously")

    for name, feed in backlog.FEEDS.items():
        job = sub.add_parser(f"ingest-{name}", help=f"store the messages of the topic {feed.topic} in a bronze table")
        job.add_argument("--source", required=True, help="kafka:host:port,... or a path of message files")
        job.add_argument("--topic", default=feed.topic)
        job.add_argument("--max-messages", type=int, default=feed.most, help="messages of one micro-batch")
        job.add_argument("--out", required=True)
        job.add_argument("--checkpoint", required=True)
        job.add_argument("--once", action="store_true", help="process what is available, then stop")
        job.add_argument("--every", default=feed.every, help="trigger interval when running continuously")
        if name == "trades":
            job.add_argument("--registry", required=True, help="schema registry table")
            job.add_argument("--schema-id", type=int, default=backlog.TRADE_SCHEMA_ID)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    from marketlake.operators.recovery import parse_day
    if getattr(args, "date", None) is not None:
        try:
            parse_day(args.date)
        except ValueError as exc:
            print(f"marketlake: {exc}", file=sys.stderr)
            return 2
    spark = spark or SparkSession.builder.appName(f"marketlake-{args.job}").getOrCreate()

    from marketlake.plans import maintenance, recovery, silver
    from marketlake.session import prepare
    from marketlake.sources.tables import read_table
    prepare(spark)
    if args.job == "replay":
        for row in recovery.replay(spark, args.bronze, args.out, args.date, args.symbol).collect():
            print(f"{row.stream}\t{row.selected}")
    elif args.job == "silver":
        silver.build_all_silver(spark, read_table(spark, args.bronze, "tick_bronze"),
                                read_table(spark, args.bronze, "trade_bronze"), args.out)
    elif args.job == "backfill":
        if args.stream in ("ticks", "both"):
            recovery.backfill_ticks(spark, read_table(spark, args.bronze, "tick_bronze"), args.out, args.date,
                                    args.symbol)
        if args.stream in ("trades", "both"):
            recovery.backfill_trades(spark, read_table(spark, args.bronze, "trade_bronze"), args.out, args.date,
                                     args.symbol)
    elif args.job == "maintain":
        for row in maintenance.maintain_tables(spark, maintenance.silver_table_specs(args.out)).collect():
            print("\t".join("" if v is None else str(v) for v in row))
    elif args.job == "ingest":
        from marketlake.streaming import ingest
        from marketlake.streaming.sources import topic_pattern_stream
        trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
        query = ingest.ingest_unified(topic_pattern_stream(spark, args.messages),
                                      lambda: spark.read.parquet(args.registry), args.out, args.checkpoint, trigger)
        query.awaitTermination()
    elif args.job in ("ingest-json", "ingest-trades"):
        trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
        decode = None
        if args.job == "ingest-trades":
            decode = backlog.trade_fields(spark.read.parquet(args.registry), args.schema_id)
        report = backlog.ingest(spark, args.source, args.out, args.checkpoint, args.topic, args.max_messages, decode, trigger)
        print(f"{report.messages} messages in {report.batches} batches of at most {report.largest}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
