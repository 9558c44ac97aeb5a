"""Jobs over the wide-column store export (``store_cells``) and its device rows."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions import sha256_join
from clickweave.operators import fingerprint as fp
from clickweave.operators import state
from clickweave.sources import new_work_dir, read_table

# The device fields a device row is read with by default, all in family ``cf``.
DEVICE_MAPPING = (
    "userAgent",
    "deviceClass",
    "operatingSystemName",
    "operatingSystemVersion",
    "screenResolution",
)

# Extra device fields the layered hashes need.
HASH_MAPPING = (*DEVICE_MAPPING, "geoLocation", "datapointAppID", "datapointDataSource")

# Row key under which the summary of devices without a class is written.
NULL_CLASS_KEY = "__null__"


def device_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_cells").where(F.col("table_name") == "device_state")


def stored_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct row keys per store table."""
    return state.row_count(read_table(spark, base_dir, "store_cells"))


def read_device_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device row with its mapped fields as columns, newest version of each cell."""
    return state.read_mapped(device_cells(spark, base_dir), DEVICE_MAPPING)


HASHES = ["primary_hash", "geo_hash", "app_context_hash"]


def device_fingerprint_job(
    spark: SparkSession, base_dir: str, target: str | None = None
) -> DataFrame:
    """Fingerprint every stored device and write the fingerprint back as a cell."""
    devices = state.read_mapped(device_cells(spark, base_dir), fp.FINGERPRINT_FIELDS)
    result = fp.device_fingerprint(devices).select(
        "row_key", *fp.FINGERPRINT_FIELDS, "device_fingerprint"
    )
    target = target or new_work_dir(spark, "device_fingerprint")
    state.write_mapped(result, "row_key", ["device_fingerprint"], target,
                       version=int(time.time() * 1000))
    return result


def multi_level_hashes(
    spark: SparkSession, base_dir: str, target: str | None = None
) -> DataFrame:
    """Add primary, geo and app-context hashes to each device row and write a new snapshot
    of the device table with the hashes beside its other columns."""
    cells = device_cells(spark, base_dir)
    hashes = fp.multi_level_hashes(state.read_mapped(cells, HASH_MAPPING)).select("row_key", *HASHES)
    target = target or new_work_dir(spark, "device_hashes")
    added = state.to_cells(hashes, "row_key", HASHES, version=int(time.time() * 1000))
    cells.unionByName(added, allowMissingColumns=True).write.mode("errorifexists").parquet(target)
    return state.read_mapped(spark.read.parquet(target), HASHES).select("row_key", *HASHES)


def load_stored_rows(spark: SparkSession, base_dir: str, table_name: str = "device_state") -> DataFrame:
    """Every stored row of a table with all its fields, the newest version of each, as one map
    from ``family:qualifier`` to value."""
    cells = read_table(spark, base_dir, "store_cells").where(F.col("table_name") == table_name)
    newest = cells.groupBy("row_key", F.concat("family", F.lit(":"), "qualifier").alias("field")).agg(
        F.max_by("value", "cell_ts").alias("value")
    )
    entries = F.collect_list(F.struct("field", "value"))
    return newest.groupBy("row_key").agg(F.map_from_entries(entries).alias("fields"))


def device_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods in which each stored device stayed the same, with its primary hash."""
    cells = device_cells(spark, base_dir).where(F.col("family") == "cf")
    periods = state.value_periods(cells, DEVICE_MAPPING)
    return periods.withColumn("primary_hash", sha256_join(list(fp.PRIMARY_FIELDS), "|"))


def device_class_summary(
    spark: SparkSession, base_dir: str, target: str | None = None
) -> DataFrame:
    """Devices per class, mean user-agent length and class fingerprint from the latest
    device state, written to a target store keyed by class."""
    devices = read_device_state(spark, base_dir)
    stats = fp.device_class_stats(devices, "row_key", "deviceClass", "userAgent")
    result = fp.device_class_fingerprint(stats)
    target = target or new_work_dir(spark, "device_class_summary")
    keyed = result.withColumn("row_key", F.coalesce("device_class", F.lit(NULL_CLASS_KEY)))
    state.write_mapped(
        keyed, "row_key",
        ["device_class", "device_count", "avg_user_agent_length", "device_fingerprint"], target,
    )
    return result
