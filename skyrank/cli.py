"""Command-line jobs over route files.

    spark-submit --py-files skyrank.zip skyrank/cli.py batch \\
        --input /feeds/routes --output /reports/top-sources [--quarantine /feeds/bad]

    spark-submit --py-files skyrank.zip skyrank/cli.py stream \\
        --input /feeds/routes --output /lake/top-per-window --checkpoint /chk/top \\
        [--rows-per-second 100] [--window-seconds 2] [--slide-seconds 1] [--top 10] \\
        [--quarantine /lake/bad-routes] [--bounded]

Both take ``--schema FILE``, an Avro record schema, for files whose columns
are laid out differently.

``batch`` writes the ten (``--top``) busiest source airports of the route
files as one headerless CSV file.  Without ``--quarantine`` one invalid line
fails the job and the output is left as it was.

``stream`` numbers the valid routes of the files in file and line order,
replays them at ``--rows-per-second`` and appends, for every window of
``--window-seconds`` sliding by ``--slide-seconds`` (lateness allowance: one
slide), its final top list to Parquet.  It runs until stopped, or with
``--bounded`` until the last window is written; restarted with the same
checkpoint it continues where it stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyrank.plans.batch import batch_top_source_airports
from skyrank.plans.routes import ROUTE_FILES
from skyrank.sources.avro_schema import schema_from_text
from skyrank.sources.route_csv import read_route_text, with_file_order
from skyrank.streaming.jobs import replay_windowed_top_source_airports


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="skyrank", description="Busiest airports in route files.")
    commands = top.add_subparsers(dest="command", required=True)

    batch = commands.add_parser("batch", help="top source airports as one CSV file")
    batch.add_argument("--input", required=True, help="folder or file of route files")
    batch.add_argument("--output", required=True, help="output folder (replaced)")
    batch.add_argument("--top", type=int, default=10)
    batch.add_argument("--quarantine", help="folder for invalid lines instead of failing")
    batch.add_argument("--schema", help="Avro schema file with the column layout of the route files")

    stream = commands.add_parser("stream", help="replayed top source airports per window")
    stream.add_argument("--input", required=True, help="folder or file of route files")
    stream.add_argument("--output", required=True, help="Parquet output folder")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder")
    stream.add_argument("--rows-per-second", type=int, default=100)
    stream.add_argument("--window-seconds", type=int, default=2)
    stream.add_argument("--slide-seconds", type=int, default=1)
    stream.add_argument("--top", type=int, default=10)
    stream.add_argument("--quarantine", help="table for invalid lines instead of failing")
    stream.add_argument("--schema", help="Avro schema file with the column layout of the route files")
    stream.add_argument("--partitions", type=int, help="state partitions of a new query")
    stream.add_argument("--bounded", action="store_true", help="stop after the last window")
    return top


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"skyrank-{args.command}").getOrCreate()
    text = spark.read.text(args.schema, wholetext=True).first()[0] if args.schema else None
    if args.command == "batch":
        batch_top_source_airports(
            spark, args.input, args.output, args.top, args.quarantine, text
        )
        return
    schema = schema_from_text(spark, text) if text is not None else None
    raw = with_file_order(read_route_text(spark, args.input, schema))
    replay_windowed_top_source_airports(
        spark, raw, args.output, args.checkpoint,
        n=args.top,
        rate=args.rows_per_second,
        length_seconds=args.window_seconds,
        slide_seconds=args.slide_seconds,
        lateness_seconds=args.slide_seconds,
        quarantine=args.quarantine,
        layout=ROUTE_FILES,
        order_key="line_order",
        input_is_scan=False,
        partitions=args.partitions,
        bounded=args.bounded,
    )
    if not args.bounded:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
