"""Run a job from the command line.

    python -m tidepool <job> <root> [--out PATH] [--show N] [--master URL]

``<job>`` is a job function of ``tidepool.plans`` taking ``(spark, root)``, such as
``order_hourly_totals`` or ``hourly_order_landing``; ``<root>`` is the folder holding
the stored tables. The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session

MODULES = ["orders", "scores", "lines", "push", "text"]


def find_job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"tidepool.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool")
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(f"tidepool-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
