"""Run one job over a folder of landed tables and write its result.

    python -m legiscope JOB TABLES_DIR OUTPUT [--format parquet|csv|json] [--master URL]
    python -m legiscope --list
"""

from __future__ import annotations

import argparse
import sys

from legiscope.plans import jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="legiscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in registry:
        parser.error("give a known JOB, TABLES_DIR and OUTPUT (see --list)")
    from pyspark.sql import SparkSession
    from legiscope.session import configure
    builder = SparkSession.builder.appName(f"legiscope-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = configure(builder.getOrCreate())
    result = registry[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
