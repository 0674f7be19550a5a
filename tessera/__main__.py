"""Command line: ``python -m tessera JOB DATASET_FOLDER [OUTPUT_FOLDER]``.

Runs one job on a dataset folder and writes its result as Parquet (or shows
the first rows when no output folder is given). ``python -m tessera --list``
lists the jobs.
"""

from __future__ import annotations

import argparse

from tessera.jobs import CATALOGUE, run
from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    parser.add_argument("job", nargs="?")
    parser.add_argument("dataset", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master", default=None,
                        help="Spark master; by default the one spark-submit was given")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(CATALOGUE):
            doc = (CATALOGUE[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    result = run(spark, args.job, args.dataset)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
