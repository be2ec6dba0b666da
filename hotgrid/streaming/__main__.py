"""Run the live hotspot counter until told to stop.

    spark-submit hotgrid/streaming/__main__.py --servers broker:9092 --topic geo-posts PHRASES STATE --stop-file STATE/stop

PHRASES is the watch list's Parquet table and STATE the folder of the
counter's checkpoints, serving table and quarantine; with the same STATE it goes on
where it was stopped. It ends when the stop file exists. Instead of a Kafka
topic, ``--landed`` names a folder of Parquet files that grows over time.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hotgrid.operators.matching import matcher_for
from hotgrid.sources.keyed_store import KeyedStore
from hotgrid.sources.storage import exists
from hotgrid.sources.tables import PHRASE_SCHEMA, stream_table
from hotgrid.sources.topic import read_kafka_stream
from hotgrid.streaming import jobs
from hotgrid.streaming.runner import LIVE_INTERVAL, Trigger, run_until


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hotgrid.streaming", description="Count flagged messages per cell until told to stop.")
    parser.add_argument("phrases", help="Parquet table phrase_id, phrase")
    parser.add_argument("state", help="shared folder for everything the counter keeps")
    parser.add_argument("--stop-file", required=True, help="the counter ends once this path exists")
    parser.add_argument("--servers", help="Kafka servers")
    parser.add_argument("--topic", help="Kafka topic")
    parser.add_argument("--landed", help="folder of landed Parquet files, instead of a Kafka topic")
    parser.add_argument("--every", default=LIVE_INTERVAL, help=f"interval between micro-batches (default {LIVE_INTERVAL})")
    parser.add_argument("--store", help="table ([catalog.]namespace.table) that gets every changed count; created if absent")
    parser.add_argument("--store-provider", default="parquet", help="provider of that table (default parquet)")
    parser.add_argument("--store-replaces-by-key", action="store_true", help="the provider replaces rows by key when they are appended")
    args = parser.parse_args(argv)
    if not args.landed and not (args.servers and args.topic):
        parser.error("name --servers and --topic, or --landed")
    spark = SparkSession.builder.appName("hotgrid live counter").getOrCreate()
    records = stream_table(spark, args.landed, "wire_records") if args.landed else read_kafka_stream(spark, args.servers, args.topic, "earliest")
    store = KeyedStore(spark, args.store, args.store_provider, args.store_replaces_by_key) if args.store else None
    query, _ = jobs.start_hotspot_counter(
        spark, records, matcher_for(spark.read.schema(PHRASE_SCHEMA).parquet(args.phrases)), jobs.JobPaths(args.state.rstrip("/")),
        trigger=Trigger(args.every), deduplicate=bool(args.landed), store=store,
    )
    run_until(query, lambda: exists(spark, args.stop_file))


if __name__ == "__main__":
    main()
