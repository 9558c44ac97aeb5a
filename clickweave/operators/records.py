"""Message records: splitting out what cannot be stored and turning JSON into cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import col_of

NULL_KEY = "null_key"
BAD_JSON = "bad_json"


def is_json_object(c: str | Column) -> Column:
    """True when the text is one well-formed JSON object (``{}`` included).

    Empty or blank text, truncated or malformed JSON, the literal ``null``, numbers, strings
    and arrays are all false. Never null.
    """
    text = col_of(c)
    # The parser ignores what follows a complete value. Inside an array and inside an object,
    # trailing text is an error in at least one of the two.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))
    ).isNotNull()
    # Text that parses as JSON is an object exactly when it opens with a brace.
    return F.coalesce(text.rlike(r"^\s*\{") & whole, F.lit(False))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per delivered record: redeliveries share ``(topic_partition, msg_offset)``."""
    return records.dropDuplicates(["topic_partition", "msg_offset"])


def with_reject_reason(records: DataFrame, key: str = "msg_key", value: str = "msg_value") -> DataFrame:
    """Add ``reason``: ``null_key`` for a missing key (checked first), ``bad_json`` for a value
    that is not a JSON object, null for a record that can be stored. An empty-string key is a
    real key."""
    return records.withColumn(
        "reason",
        F.when(F.col(key).isNull(), F.lit(NULL_KEY)).when(
            ~is_json_object(value), F.lit(BAD_JSON)
        ),
    )


def split_null_keys(records: DataFrame, key: str = "msg_key") -> tuple[DataFrame, DataFrame]:
    """Records with a key, and records without one."""
    return records.where(F.col(key).isNotNull()), records.where(F.col(key).isNull())


def json_to_cells(
    records: DataFrame,
    key: str = "msg_key",
    value: str = "msg_value",
    seq: str = "msg_offset",
    family: str = "cf",
) -> DataFrame:
    """One cell per top-level field of each storable record whose value is not JSON null.

    Values are text: strings without quotes, numbers and booleans as literals, objects and
    arrays as JSON text with their field names. No schema is declared, so a new field needs
    no change anywhere. Records that are not storable must be filtered out first.
    """
    fields = F.from_json(F.col(value), "map<string,string>")
    return (
        records.select(F.col(key).alias("row_key"), F.col(seq).alias("seq"), F.explode(fields))
        .where(F.col("value").isNotNull())
        .select(
            "row_key",
            F.lit(family).alias("family"),
            F.col("key").alias("qualifier"),
            "value",
            "seq",
        )
    )
