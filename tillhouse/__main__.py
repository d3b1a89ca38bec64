"""Run one warehouse job from the command line.

    python -m tillhouse <job> <tables_dir> [--show N] [--out PATH]

``job`` is a job name such as ``build_warehouse`` or ``revenue_rollup`` (see
``python -m tillhouse --list``).  The result is shown, or written as Parquet
to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from tillhouse.plans import jobs
from tillhouse.session import build_session


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillhouse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session(f"tillhouse-{args.job}", master=args.master)
    result = getattr(jobs, f"run_{args.job}")(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
