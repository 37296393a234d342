"""Run one job from the command line.

    python -m tarmac JOB DATA_DIR [--show N] [--out PATH]
    python -m tarmac JOB --flight-files PATH [--show N] [--out PATH]

``DATA_DIR`` holds the input tables as ``<name>.parquet``.  Flight jobs can
start from raw on-time text files (plain or gzip) instead.  The result is
shown (``--show``, default 20 rows) or written as Parquet (``--out``).
``python -m tarmac --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tarmac.plans import baseball, delays, flights, graph, streaming, text
from tarmac.session import run_dir
from tarmac.sources.text_files import scan_lines

_MODULES = (flights, delays, baseball, text, graph, streaming)
_HELPERS = {"flight_lines", "records", "valid", "movements", "documents", "lines", "train_and_store",
            "score_with", "store_player_index", "monthly_mean_fares_to"}


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Run one tarmac job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--flight-files", help="file, folder or glob of raw on-time files")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not (args.data_dir or args.flight_files):
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    data_dir = args.data_dir
    if args.flight_files:
        data_dir = run_dir(spark, "flight-files")
        scan_lines(spark, args.flight_files).write.parquet(f"{data_dir}/flight_lines.parquet")
    result = registry[args.job](spark, data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
