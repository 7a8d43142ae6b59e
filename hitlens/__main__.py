"""Run one job from the command line.

    python -m hitlens <job> <tables-folder> [--out PATH] [--show N]

``<job>`` is a function of ``hitlens.plans.jobs`` (for example
``daily_request_stats`` or ``load_staged_requests``); ``<tables-folder>``
holds the tables as ``<name>.parquet``.  With ``--out`` the result is written
as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from hitlens.plans import jobs
from hitlens.session import build_session


def job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hitlens", description="Run one hitlens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
