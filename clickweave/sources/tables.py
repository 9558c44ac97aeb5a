"""Reading the landed tables and managing the job's output folders.

Every table is one Parquet dataset under a base folder, ``<base>/<name>.parquet``. Readers
declare nothing about the schema: Parquet carries it, and Catalyst prunes columns and pushes
filters into the scan from whatever the job selects afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "event_messages",
    "web_messages",
    "click_log",
    "store_cells",
    "event_files",
    "sheet_rows",
    "guid_customers",
    "guid_customer_updates",
    "customer_accounts",
    "fraud_incidents",
    "erasure_requests",
    "threat_feed",
    "ip_ranges",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load one landed table by name from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``, which must live on storage every executor
    can reach. The job refuses to run without it rather than falling back to a folder that
    only one machine can see.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that checkpoint or write intermediate tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run of one job.

    Each run gets its own folder, so a rerun never reads or overwrites another run's state.
    """
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A few rows of a stage for a person to look at; in no set order unless ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
