"""Run one product from the command line.

    python -m yardline matchup_leaderboard /data/tracking --checkpoint-dir hdfs:///shared/yardline
    python -m yardline fact_separation /data/tracking --out /lake/gold/fact --format parquet

Without ``--out`` the first rows are printed; with it the product is written
(overwriting) in the given format.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs
from .session import apply_recommended_conf

PRODUCTS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m yardline", description="Run one yardline product.")
    parser.add_argument("product", choices=PRODUCTS)
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--out", help="write the product here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--checkpoint-dir", help="shared folder for tables and checkpoints, if the session has none")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"yardline-{args.product}").getOrCreate()
    apply_recommended_conf(spark)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = getattr(jobs, args.product)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
