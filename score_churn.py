"""The whole churn run as one submitted job: ``spark-submit score_churn.py --csv ORDERS --out FOLDER``.

Orders come from the first source with data: the API, CSV exports, then spreadsheets.
The API's token is read from the environment variable ORDERS_API_TOKEN.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from churnwise.plans.pipeline import churn_scoring_run
from churnwise.session import scratch_path
from churnwise.sources.loading import load_orders


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--api-url", help="address of the paged orders API")
    parser.add_argument("--api-snapshot", help="folder that keeps the API's orders; later runs read it instead of the API")
    parser.add_argument("--csv", help="folder or pattern of CSV exports")
    parser.add_argument("--xlsx", help="folder of spreadsheet exports")
    parser.add_argument("--out", required=True, help="folder for reports, tables and the model")
    parser.add_argument("--version", default="v1", help="version to stamp on the scores")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("churn scoring").getOrCreate()
    api = {"url": args.api_url, "token": os.environ.get("ORDERS_API_TOKEN", "")} if args.api_url else None
    orders, source = load_orders(spark, api, args.api_snapshot or scratch_path(spark, "orders-api"), args.csv, args.xlsx)
    churn_scoring_run(orders.drop("source"), args.out, args.version, source=source)


if __name__ == "__main__":
    main()
