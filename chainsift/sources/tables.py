"""Readers for landed raw inputs.

The indexer consumes landed tables instead of talking to a node:

* ``program_definitions`` - interface definition files as landed (JSON text)
* ``raw_signatures`` - the node's newest-first signature listing
* ``raw_transactions`` - fetched transactions, nested as the node returns them
* ``raw_accounts`` - account observations (per transaction, or program-wide snapshots)
* ``log_notifications`` - the live log subscription as delivered
* ``signature_lists`` - explicit signature lists given to backfill runs

All readers are lazy Parquet scans, so filters and column selections made
later reach the scan (``PushedFilters`` / pruned ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "program_definitions",
    "raw_signatures",
    "raw_transactions",
    "raw_accounts",
    "log_notifications",
    "signature_lists",
)


def table_path(folder: str, name: str) -> str:
    """Location of a landed table inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one landed table."""
    return spark.read.parquet(table_path(folder, name))


def definitions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "program_definitions")


def signatures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_signatures")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_transactions")


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_accounts")


def notifications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_notifications")


def signature_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signature_lists")
