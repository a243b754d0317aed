"""Run one ledger job and write its result as Parquet.

    python -m jobledger JOB LEDGER_FOLDER OUTPUT_FOLDER [--master local[8]] [--checkpoint-dir DIR]

On a cluster, submit with spark-submit and leave ``--master`` out; the session then
takes the cluster's settings, including ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from jobledger.plans.catalog import JOBS
from jobledger.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobledger", description="Run one ledger job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("ledger", help="folder holding <table>.parquet for each table")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, when the cluster sets none")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    JOBS[args.job](spark, args.ledger).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
