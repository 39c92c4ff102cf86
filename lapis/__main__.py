"""Command line for the batch jobs, for ``spark-submit`` or ``python -m lapis``.

    python -m lapis ingest    <landed_dir> <bronze_root>   land every feed, print the run report
    python -m lapis transform <landed_dir | bronze_root> <marts_root>    publish silver, gold and metric tables
    python -m lapis query     <marts_root> <sql> [k=v ...] run ad hoc SQL over the published marts

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are set the usual way (spark-submit options or spark-defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _args_dict(pairs: list[str]) -> dict:
    out = {}
    for p in pairs:
        key, _, value = p.partition("=")
        try:
            out[key] = int(value)
        except ValueError:
            try:
                out[key] = float(value)
            except ValueError:
                out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lapis", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="decode landed payloads into bronze batches")
    ing.add_argument("landed_dir")
    ing.add_argument("bronze_root")
    tr = sub.add_parser("transform", help="publish silver, gold and metric tables")
    tr.add_argument("landed_dir")
    tr.add_argument("marts_root")
    q = sub.add_parser("query", help="ad hoc SQL with bound arguments over published marts")
    q.add_argument("marts_root")
    q.add_argument("sql")
    q.add_argument("args", nargs="*", help="named arguments as key=value")
    ns = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lapis-{ns.command}").getOrCreate()
    from lapis.plans.ingest_jobs import ingest_folder
    from lapis.plans.pipeline import Pipeline, query_marts, run_transform_job
    from lapis.session import apply_settings, input_bytes, recommended_settings

    source = ns.marts_root if ns.command == "query" else ns.landed_dir
    apply_settings(spark, recommended_settings(input_bytes(spark, [source]), spark.sparkContext.defaultParallelism))

    if ns.command == "ingest":
        ingest_folder(spark, ns.landed_dir, ns.bronze_root).show(1000, truncate=False)
    elif ns.command == "transform":
        run_transform_job(Pipeline.from_source_dir(spark, ns.landed_dir), ns.marts_root).show(100, truncate=False)
    else:
        query_marts(spark, ns.marts_root, ns.sql, _args_dict(ns.args)).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
