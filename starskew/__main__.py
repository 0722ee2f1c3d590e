"""Run one job over a folder of tables: ``python -m starskew JOB TABLES_DIR [--output PATH]``.

With ``spark-submit`` the same module runs on a cluster. Without ``--output``
the first rows are printed; with it the result is written as Parquet (an
existing folder is refused unless ``--overwrite``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starskew.jobs.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starskew", description="Run a starskew job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for every table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starskew {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
