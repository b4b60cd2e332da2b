"""Run one job from the command line, as a scheduler would.

    python -m casepulse nps_by_derivation --tables /lake/support
    python -m casepulse system_alert_summary --tables /lake/ops --param day=2025-12-31
    python -m casepulse nps_report_refresh --tables /lake/support --param store_path=/lake/reports
    python -m casepulse nps_by_team --tables /lake/support --out /lake/reports/team_nps

``--param name=value`` passes keyword arguments to the job. ``--out`` stores the job's result as
Parquet in a folder that must not exist yet; without it the job's own stores are used and a row
count is printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import casepulse.plans
from casepulse.session import build_session


def all_jobs() -> dict:
    """Every job of ``casepulse.plans`` by name."""
    jobs = {}
    for mod in pkgutil.iter_modules(casepulse.plans.__path__):
        if mod.name in ("common", "reference_sql"):
            continue
        module = importlib.import_module(f"casepulse.plans.{mod.name}")
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] in (["spark", "tables_dir"], ["spark", "logs_dir"])):
                jobs[name] = fn
    return jobs


def find_job(name: str):
    jobs = all_jobs()
    if name not in jobs:
        raise SystemExit(f"unknown job: {name} (see --list)")
    return jobs[name]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casepulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder holding the input tables (or log files)")
    parser.add_argument("--param", action="append", default=[], help="job keyword argument name=value")
    parser.add_argument("--out", help="store the result here as Parquet")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(all_jobs()):
            print(name)
        return
    if not args.job or not args.tables:
        parser.error("a job and --tables are needed")
    params = dict(p.split("=", 1) for p in args.param)
    if "months" in params:
        params["months"] = [m for m in params["months"].split(",") if m]
    spark = build_session(f"casepulse-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.tables, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
