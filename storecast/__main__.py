"""Run one named report or job over a folder of tables.

    python -m storecast customer_summary hdfs:///warehouse/sales --out hdfs:///reports/cs
    python -m storecast top_products /data/tables --show 10

The name is that of a ``run_<name>`` function in :mod:`storecast.plans` or
:mod:`storecast.streaming`; the folder holds ``<table>.parquet`` tables.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from storecast.session import build_session

PACKAGES = ["storecast.plans", "storecast.streaming"]


def find_job(name: str):
    """The ``run_<name>`` function of the plans or streaming packages."""
    for package in PACKAGES:
        pkg = importlib.import_module(package)
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{package}.{info.name}")
            job = getattr(module, f"run_{name}", None)
            if callable(job):
                return job
    raise SystemExit(f"no report or job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m storecast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", help="report or job name, e.g. customer_summary")
    parser.add_argument("tables", help="folder holding <table>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    job = find_job(args.name)
    spark = build_session(f"storecast-{args.name}")
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
