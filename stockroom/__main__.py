"""Run one warehouse job from the command line.

    python -m stockroom JOB INPUT_FOLDER [--output PATH] [--show N]

``JOB`` is a function name from :mod:`stockroom.runs` (``load_star``,
``top10_products``, ``csv_feed_ingest``, ...). The result is shown, or
written as Parquet to ``--output``. The session comes from the usual Spark
settings (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stockroom import runs


def jobs() -> dict[str, object]:
    """The runnable jobs: public functions of ``runs`` taking (spark, folder)."""
    found = {}
    for name, fn in vars(runs).items():
        if name.startswith("_") or not callable(fn) or name == "output_root":
            continue
        if getattr(fn, "__module__", "") != runs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m stockroom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stockroom {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    # Load jobs report their constraint checks and write nothing if one fails.
    violations = [c for c in result.columns if c.endswith("_violations")]
    failed = violations and result.where(" + ".join(violations) + " > 0").count()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
