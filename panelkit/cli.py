"""Command-line entry point for the batch jobs and streams.

Locally, ``python -m panelkit <command>`` starts a local session. On a
cluster, submit a two-line launcher that calls :func:`main` (it reuses the
session ``spark-submit`` created), shipping the package with ``--py-files``::

    python -m panelkit build --landed /data/landed --out /data/published --files 1
    python -m panelkit stream annual --source /data/landed --out /data/annual --checkpoint /data/ckpt/annual
    spark-submit --py-files panelkit.zip launch.py refresh --raw hdfs:///raw --out hdfs:///runs/2027-01-09

Jobs print a one-line JSON report of what they wrote.
"""

from __future__ import annotations

import argparse
import json
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelkit.plans import arrivals, jobs, revisions
from panelkit.session import local_session
from panelkit.sources.io import read_table
from panelkit.streaming import pipelines

STREAMS = {
    "clean": pipelines.clean_readings_stream,
    "annual": pipelines.annual_temperatures_stream,
    "dedupe": pipelines.dedupe_stream,
    "hourly": pipelines.hourly_arrivals_stream,
    "sliding": pipelines.hourly_arrivals_stream,
    "watermarked": pipelines.watermarked_arrivals_stream,
    "sessions": pipelines.sessions_stream,
    "latest": pipelines.latest_reading_stream,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelkit", description="Climate panel jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="land the raw inputs as Parquet with safe column names")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    p = sub.add_parser("build", help="write the four published outputs, sorted by year")
    p.add_argument("--landed", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--files", type=int, default=1, help="files per dataset; 0 lets Spark decide")
    p.add_argument("--resume", action="store_true", help="keep datasets whose write already committed")

    p = sub.add_parser("refresh", help="ingest, register, build, register")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    p = sub.add_parser("publish-readings", help="write typed readings sorted by country and year")
    p.add_argument("--landed", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("land-new-files", help="append reading files that arrived since the last run")
    p.add_argument("--incoming", required=True)
    p.add_argument("--landed", required=True)

    p = sub.add_parser("apply-revisions", help="merge corrections into the versioned panel table")
    p.add_argument("--landed", required=True)
    p.add_argument("--table", required=True)

    p = sub.add_parser("stream", help="run a reading stream until caught up, or continuously")
    p.add_argument("name", choices=sorted(STREAMS))
    p.add_argument("--source", required=True, help="folder holding country_temperatures.parquet")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--continuous", action="store_true")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> dict:
    """Run one command on ``spark`` and return its report."""
    args = _parser().parse_args(list(argv))
    if args.command == "ingest":
        rows = jobs.ingest_all(spark, args.raw, args.out, fmt=args.format)
        return {"datasets": [{"dataset": n, "rows": r, "columns": c} for n, r, c in rows]}
    if args.command == "build":
        rows = jobs.build_outputs(spark, args.landed, args.out, files=args.files or None, resume=args.resume)
        return {"datasets": [{"dataset": n, "rows": r} for n, r in rows]}
    if args.command == "refresh":
        rows = jobs.refresh(spark, args.raw, args.out, fmt=args.format)
        return {"tables": [{"stage": s, "dataset": d, "table_name": t, "rows": r} for s, d, t, r in rows]}
    if args.command == "publish-readings":
        return {"rows": jobs.publish_clean_readings(spark, args.landed, args.out)}
    if args.command == "land-new-files":
        arrivals.land_new_files(spark, args.incoming, args.landed)
        return {"rows": spark.read.parquet(args.landed).count()}
    if args.command == "apply-revisions":
        emissions = read_table(spark, args.landed, "emissions")
        corrections = read_table(spark, args.landed, "emission_revisions")
        return {"version": revisions.apply_revisions_to_table(spark, emissions, corrections, args.table)}
    query = STREAMS[args.name](
        spark, args.source, args.out, args.checkpoint,
        available_now=not args.continuous, max_files_per_trigger=args.max_files_per_trigger,
    )
    if args.continuous:
        query.awaitTermination()
    return {"stream": args.name, "status": "caught up"}


def _submitted() -> bool:
    """True when running under spark-submit, which sets the master for us."""
    return "SPARK_ENV_LOADED" in os.environ or "PYSPARK_GATEWAY_PORT" in os.environ


def main(argv: Sequence[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    _parser().parse_args(args)
    active = SparkSession.getActiveSession()
    spark = active if active is not None else (
        SparkSession.builder.getOrCreate() if _submitted() else local_session()
    )
    print(json.dumps(run(spark, args)))
