"""Run one report and write it as a new version of a table.

    python -m strata finance.receivables_aging /data/landing /data/reports/receivables_aging

The report is named as ``<plans module>.<function>``; it reads the raw
tables below the landing folder.  ``spark.checkpoint.dir`` must name a
shared folder (``--conf`` through spark-submit, or the environment's
defaults).
"""

from __future__ import annotations

import argparse
import importlib

from strata.session import build_session
from strata.sources.sinks import VersionedTable


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="plans module and function, e.g. finance.receivables_aging")
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("output", help="table folder to write a new version into")
    parser.add_argument("--partition-by", nargs="*", default=None)
    args = parser.parse_args(argv)
    module_name, func_name = args.report.rsplit(".", 1)
    report = getattr(importlib.import_module(f"strata.plans.{module_name}"), func_name)
    spark = build_session(app_name=f"strata-{func_name}")
    version = VersionedTable(spark, args.output).write(report(spark, args.data_dir), partition_by=args.partition_by)
    print(f"{args.output}: version {version}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
