"""Run one job from the command line.

    python -m dayroll merged.summarize_by_nation /data/boxoffice --show 20
    python -m dayroll publishing.run_day /data/boxoffice --root /warehouse/boxoffice --days 20240318

The job is named ``<module>.<function>`` within :mod:`dayroll.jobs`.  With
``--output`` the result is written as Parquet to a path that must not exist
yet; otherwise the first rows are printed.  Publishing jobs take the root of
their lasting tables and the days to run (for a backfill, the first and the last).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from dayroll.session import build_session

JOB_MODULES = ("blocks", "estimates", "feed_checks", "merged", "movies", "publishing", "streams")


def resolve(name: str):
    module_name, _, function = name.partition(".")
    if module_name not in JOB_MODULES or not function:
        raise SystemExit(f"job must be <module>.<function> with module one of {', '.join(JOB_MODULES)}")
    module = importlib.import_module(f"dayroll.jobs.{module_name}")
    job = getattr(module, function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function} in dayroll.jobs.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dayroll", description="Run one dayroll job.")
    parser.add_argument("job", help="<module>.<function>, e.g. merged.summarize_by_nation")
    parser.add_argument("input_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--output", help="write the result here as Parquet (the path must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--root", help="where a publishing job keeps its tables (default: a new folder)")
    parser.add_argument("--days", type=int, nargs="+", help="yyyyMMdd days for a publishing job")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    options = {name: value for name in ("root", "days") if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(job).parameters:
        parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = job(spark, args.input_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
