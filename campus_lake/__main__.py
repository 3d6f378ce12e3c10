"""Run a job of the records lake from the command line, for example with `spark-submit`.

    python -m campus_lake end_to_end_refresh --raw s3a://bucket/raw --lake s3a://bucket/lake
    spark-submit --py-files campus_lake.zip campus_lake/__main__.py gold_refresh --raw ... --lake ...
    python -m campus_lake silver_stream --lake s3a://bucket/lake --table notes --every "5 minutes"

Batch jobs print their result: one row per table written, with its row count. `silver_stream` keeps a silver
table current from the snapshots landed in the lake until it is stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from campus_lake.jobs import gold, ingestion, reports, silver
from campus_lake.streaming import jobs as incremental

# Batch jobs taking (spark, raw_root, lake_root=...).
JOBS = {
    "ingestion_run": ingestion.ingestion_run,
    "silver_refresh": silver.silver_refresh,
    "gold_refresh": gold.gold_refresh,
    "report_refresh": reports.report_refresh,
    "end_to_end_refresh": reports.end_to_end_refresh,
    "upsert_students": incremental.upsert_students,
    "upsert_grades": incremental.upsert_grades,
    "stream_absences_silver": incremental.stream_absences_silver,
    "stream_grades_silver": incremental.stream_grades_silver,
    "stream_course_satisfaction": incremental.stream_course_satisfaction,
    "stream_student_risk": incremental.stream_student_risk,
}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="campus_lake", description="Run a job of the university records lake.")
    p.add_argument("job", choices=sorted(JOBS) + ["silver_stream"])
    p.add_argument("--raw", help="folder or URI holding the raw tables as <table>.parquet")
    p.add_argument("--lake", help="lake root; defaults to a folder under spark.checkpoint.dir")
    p.add_argument("--table", help="raw table of silver_stream (etudiants, notes, absences, ...)")
    p.add_argument("--every", default="5 minutes", help="trigger interval of silver_stream")
    p.add_argument("--show", type=int, default=50, help="result rows to print")
    args = p.parse_args(argv)
    if args.job == "silver_stream":
        if not (args.lake and args.table):
            p.error("silver_stream needs --lake and --table")
    elif not args.raw:
        p.error(f"{args.job} needs --raw")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"campus_lake {args.job}").getOrCreate()
    if args.job == "silver_stream":
        incremental.start_silver_stream(spark, args.lake, args.table, args.every).awaitTermination()
        return
    JOBS[args.job](spark, args.raw, lake_root=args.lake).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
