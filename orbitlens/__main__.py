"""Run one job over a landing folder.

    python -m orbitlens JOB LANDING [--output PATH] [--format parquet] [--show N]
    spark-submit --py-files orbitlens.zip orbitlens/__main__.py JOB LANDING ...

JOB is a function name from ``orbitlens.plans`` (for example ``neo_group_set``
or ``large_approach_window_job``).  With ``--output`` the result is written
there (an existing path fails the run); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from orbitlens.session import build_session

JOB_MODULES = ("catalogue", "modelling", "feed", "topic", "streams")


def find_job(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"orbitlens.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orbitlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("landing")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(app_name=f"orbitlens-{args.job}")
    result = job(spark, args.landing)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
