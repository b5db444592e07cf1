"""The ingest program: ``python -m skytrack.streaming.service``.

Streams the flights topic into ``<root>/flights.parquet`` (hourly partitions,
checkpoint under ``<root>/_checkpoints``), replaces the airlines, zones and
airports tables with the newest send of their topics, then runs until stopped.
"""

from __future__ import annotations

import argparse

from skytrack.session import build_session
from skytrack.sources.topics import Transport
from skytrack.streaming.jobs import run_ingest_service


def main(argv: list[str] | None = None) -> None:
    """Start the ingest program and wait until it is stopped."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the feed's Kafka cluster")
    source.add_argument("--log", help="path of a Parquet message log with the topic columns")
    parser.add_argument("--root", required=True, help="folder of the landed tables")
    parser.add_argument("--until-drained", action="store_true",
                        help="stop once everything now in the topic has landed")
    args = parser.parse_args(argv)
    spark = build_session(app_name="skytrack-ingest")
    transport = Transport.kafka(args.kafka) if args.kafka else Transport.log(args.log)
    query = run_ingest_service(spark, transport, args.root, available_now=args.until_drained)
    query.awaitTermination()


if __name__ == "__main__":
    main()
