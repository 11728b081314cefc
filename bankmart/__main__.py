"""Command line: run the daily chain or one of its steps.

Examples::

    spark-submit -m bankmart refresh --source /data/bank --warehouse s3a://lake/bank
    python -m bankmart ingest --source /data/bank --warehouse /tmp/wh --master "local[8]"
    python -m bankmart report --warehouse /tmp/wh --out /tmp/report

``--source`` is a folder of ``<table>.parquet`` operational tables; ``--warehouse``
the layered warehouse root, whose tables the catalog knows as ``<name>_raw.loans`` and so on.
"""

from __future__ import annotations

import argparse
import logging
import sys

from bankmart.operators import quality, report
from bankmart.plans import loads
from bankmart.session import build_session, env_flag
from bankmart.sources.tables import ParquetSource
from bankmart.sources.warehouse import Warehouse


def main(argv=None) -> int:
    """Run one step; returns the exit status, 1 if the ``test`` step finds a failing test."""
    status = 0
    parser = argparse.ArgumentParser(prog="bankmart")
    parser.add_argument("step", choices=["ingest", "marts", "test", "refresh", "extracts",
                                         "report"])
    parser.add_argument("--source", help="folder of <table>.parquet operational tables")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--name", default="bank", help="prefix of the warehouse's databases in the catalog")
    parser.add_argument("--master", default=None, help="Spark master (default: spark-submit's)")
    parser.add_argument("--out", help="output folder of the report")
    parser.add_argument("--top", type=int, default=5, help="customers in the report")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")

    spark = build_session(args.master, "bankmart")
    wh = Warehouse(spark, args.warehouse, args.name)
    source = ParquetSource(args.source) if args.source else None
    if args.step == "ingest":
        loads.ingest(spark, source, wh).show(truncate=False)
    elif args.step == "marts":
        loads.build_marts(spark, wh).show(truncate=False)
    elif args.step == "test":
        results = loads.quality_suite(spark, wh)
        results.show(truncate=False)
        status = quality.quality_status(results).first()["exit_status"]
    elif args.step == "refresh":
        loads.refresh(spark, source, wh).show(truncate=False)
    elif args.step == "extracts":
        loads.apply_extracts(spark, wh, source.read(spark, "loan_extract"))
    elif args.step == "report":
        records = report.customer_report(wh.read_mart("kpi_performance_geral"), args.top,
                                         env_flag("ALLOW_PII"))
        if args.out:
            report.write_json_lines(records, args.out, order_by="rank")
        for row in records.orderBy("rank").collect():
            print(row["record"])
    spark.stop()
    return status


if __name__ == "__main__":
    sys.exit(main())
