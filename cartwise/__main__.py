"""Run one named job: python -m cartwise JOB BASE_DIR [--out PATH] [--format parquet|csv].

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse

from cartwise.plans.catalog import jobs
from cartwise.session import build_session


def main(argv=None) -> None:
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="cartwise", description=__doc__)
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = catalog[args.job](spark, args.base_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
