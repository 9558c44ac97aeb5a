"""Device fingerprints and per-class device statistics.

Each fingerprint is the lower-case hex SHA-256 of its inputs' non-null values joined with a
separator, computed with the built-in ``sha2`` so it runs inside generated code. Field order
and separator are part of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions import double_text, sha256_join
from clickweave.operators.records import is_json_object

# Inputs of the device fingerprint, in order, joined with a comma.
FINGERPRINT_FIELDS = ("userAgent", "deviceClass", "operatingSystemName", "screenResolution")

# Inputs of the three layered hashes, in order, each joined with a pipe.
PRIMARY_FIELDS = (
    "userAgent",
    "deviceClass",
    "operatingSystemName",
    "operatingSystemVersion",
    "screenResolution",
)
GEO_FIELDS = ("country", "region", "continent")
APP_CONTEXT_FIELDS = ("datapointAppID", "datapointDataSource")

GEO_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in GEO_FIELDS])


def device_fingerprint(devices: DataFrame, out: str = "device_fingerprint") -> DataFrame:
    """Add the comma-joined fingerprint of user agent, class, OS name and resolution."""
    return devices.withColumn(out, sha256_join(list(FINGERPRINT_FIELDS), ","))


def multi_level_hashes(devices: DataFrame, geo: str = "geoLocation") -> DataFrame:
    """Add ``primary_hash``, ``geo_hash`` and ``app_context_hash`` in one projection.

    ``geo`` is JSON text with country, region and continent; when it is missing, null or not
    a JSON object, all three parts are null and the geo hash is that of the empty string.
    """
    parsed = F.when(is_json_object(geo), F.from_json(F.col(geo), GEO_SCHEMA))
    return devices.withColumns(
        {
            "primary_hash": sha256_join(list(PRIMARY_FIELDS), "|"),
            "geo_hash": sha256_join([parsed.getField(f) for f in GEO_FIELDS], "|"),
            "app_context_hash": sha256_join(list(APP_CONTEXT_FIELDS), "|"),
        }
    )


def device_class_stats(devices: DataFrame, key: str, device_class: str, user_agent: str) -> DataFrame:
    """Per device class (null is a group): the number of keys and the mean user-agent length.

    Null user agents count as devices but are left out of the mean.
    """
    return devices.groupBy(F.col(device_class).alias("device_class")).agg(
        F.count(F.col(key)).alias("device_count"),
        F.avg(F.length(F.col(user_agent))).alias("avg_user_agent_length"),
    )


def device_class_fingerprint(stats: DataFrame) -> DataFrame:
    """Add the fingerprint of each class: class and mean length (as text) joined by a comma."""
    return stats.withColumn(
        "device_fingerprint",
        sha256_join([F.col("device_class"), double_text("avg_user_agent_length")], ","),
    )
