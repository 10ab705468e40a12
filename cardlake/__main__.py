"""Run one scheduled job from the command line.

    python -m cardlake snapshot    --source /data/bank --warehouse /lake/wh
    python -m cardlake incremental --source /data/bank --messages /data/bank/cdc_messages.parquet --warehouse /lake/wh
    python -m cardlake cdc         --source /data/bank --messages /data/bank/cdc_messages.parquet --warehouse /lake/wh
    python -m cardlake cdc-logs    --source /data/bank --transaction-log /lake/stg_cdc_transaction --card-log /lake/stg_cdc_card --warehouse /lake/wh
    python -m cardlake lag-monitor --messages /data/bank/cdc_messages.parquet --commits /data/bank/consumer_commits.parquet --warehouse /lake/wh

``--source`` is a folder with one Parquet table per source entity
(``bank_customer.parquet``, ...). ``--now`` fixes the run time (ISO 8601,
default: now, UTC). Submit it with ``spark-submit -m cardlake`` or run it where
a Spark session can be created; the session's settings come from the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .context import as_timestamp, use_utc
from .operators import monitoring
from .plans import jobs
from .sources import ParquetSource, schemas


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardlake", description="Run one scheduled warehouse job.")
    parser.add_argument("job", choices=["snapshot", "incremental", "cdc", "cdc-logs", "lag-monitor"])
    parser.add_argument("--source", help="folder of source tables")
    parser.add_argument("--messages", help="landed change messages (Parquet)")
    parser.add_argument("--commits", help="consumer commits (Parquet)")
    parser.add_argument("--transaction-log", help="landed transaction change log (Parquet)")
    parser.add_argument("--card-log", help="landed card change log (Parquet)")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--now", help="run time, ISO 8601; default now (UTC)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cardlake-{args.job}").getOrCreate()
    use_utc(spark)
    now = as_timestamp(args.now)
    wh = jobs.Warehouse(args.warehouse)

    def messages():
        return spark.read.schema(schemas.CDC_MESSAGES).parquet(args.messages)

    if args.job == "snapshot":
        result = jobs.snapshot_refresh(spark, ParquetSource(args.source), wh, now)
    elif args.job == "incremental":
        result = jobs.incremental_refresh(spark, ParquetSource(args.source), messages(), wh, now)
    elif args.job == "cdc":
        result = jobs.cdc_refresh(spark, messages(), ParquetSource(args.source), wh, now)
    elif args.job == "cdc-logs":
        result = jobs.cdc_refresh_from_logs(spark, spark.read.parquet(args.transaction_log),
                                            spark.read.parquet(args.card_log), ParquetSource(args.source), wh, now)
    else:
        commits = spark.read.schema(schemas.CONSUMER_COMMITS).parquet(args.commits)
        lag = monitoring.partition_lag(messages(), commits)
        try:
            result = jobs.lag_monitor(monitoring.lag_metrics(lag, now), wh)
        except monitoring.LagThresholdExceeded as exc:
            print(f"lag monitor: {exc}", file=sys.stderr)
            return 2
    print(f"{args.job}: {result.count()} rows stored under {args.warehouse}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
