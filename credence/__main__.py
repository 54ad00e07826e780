"""Run one job from the command line.

    python -m credence JOB TABLES_DIR [--param name=value ...] [--out PATH] [--show N]

JOB is a function of ``credence.plans.jobs`` or ``credence.plans.follow_up`` (for example ``score_search``,
``top_searches`` or ``retrain``); TABLES_DIR holds the service's tables.  The
result is written as Parquet to ``--out`` when given, otherwise its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from credence.plans import follow_up, jobs


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    found = {n: f for module in (jobs, follow_up) for n, f in vars(module).items()
             if inspect.isfunction(f) and f.__module__ == module.__name__ and not n.startswith("_")}
    parser = argparse.ArgumentParser(prog="python -m credence", description="Run one credibility job.")
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("tables_dir")
    parser.add_argument("--param", action="append", default=[], help="extra keyword parameter, name=value")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"credence-{args.job}").getOrCreate()
    result = found[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
