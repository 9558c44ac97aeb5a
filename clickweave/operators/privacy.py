"""Consent, masking and erasure rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions import mask_ipv4, non_empty, order_key
from clickweave.operators.history import parse_long
from clickweave.operators.messages import parse_once
from clickweave.operators.records import is_json_object

# Consent values that count as consent after trimming and upper-casing.
DEFAULT_ACCEPTED = ("YES",)


def mask_ips(df: DataFrame, columns: Sequence[str] = ("ip",), suffix: str = "_masked") -> DataFrame:
    """Replace each listed address column with ``<column><suffix>``: the last octet of a
    valid IPv4 address becomes ``X``, anything else becomes null."""
    out = df
    for c in columns:
        out = out.withColumn(c + suffix, mask_ipv4(c)).drop(c)
    return out


def consenting_users(clicks: DataFrame, accepted: Sequence[str] = DEFAULT_ACCEPTED) -> DataFrame:
    """GUIDs whose latest click (by time, then event id) carries an accepted consent value.

    A null consent on that click is no consent. The latest value is a ``max_by`` aggregate,
    combined map-side, so a GUID with a huge share of clicks costs one row per task.
    """
    allowed = [a.strip().upper() for a in accepted]
    users = clicks.where(non_empty("guid").isNotNull()).groupBy("guid").agg(
        F.max_by(F.col("consent"), order_key()).alias("_latest")
    )
    return users.where(F.upper(F.trim(F.col("_latest"))).isin(allowed)).select("guid")


def consent_filter(clicks: DataFrame, accepted: Sequence[str] = DEFAULT_ACCEPTED) -> DataFrame:
    """The clicks of users whose latest consent is on the allow-list."""
    return clicks.join(consenting_users(clicks, accepted), "guid", "left_semi")


def erased_guids(identity_tables: Sequence[DataFrame], customers: DataFrame) -> DataFrame:
    """Every GUID any identity table maps to an erased customer (repeats are harmless: the
    result only feeds anti-joins)."""
    ids = customers.select("customer_id")
    frames = [t.select("guid", "customer_id").join(ids, "customer_id", "left_semi").select("guid")
              for t in identity_tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def erase_subjects(
    df: DataFrame,
    customers: DataFrame,
    guids: DataFrame,
    guid_col: str | None = "guid",
    customer_col: str | None = "user_id",
) -> DataFrame:
    """Drop the rows held under an erased GUID or an erased customer id (text or number).

    Rows with a null GUID stay unless their customer id is erased; repeated rows are kept.
    """
    out = df
    if guid_col is not None:
        out = out.join(guids.select(F.col("guid").alias("_eg")),
                       F.col(guid_col) == F.col("_eg"), "left_anti")
    if customer_col is not None:
        cid = parse_long(F.col(customer_col).cast("string"))
        out = out.join(
            customers.select(F.col("customer_id").alias("_ec")),
            cid == F.col("_ec"),
            "left_anti",
        )
    return out


def with_subject(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add whom a message is about, as far as its text says: ``_customer``, ``_guid`` and ``_event``.

    The fields are found by pattern and not by parsing, so that truncated messages are covered too.
    """
    field = lambda names: F.nullif(F.regexp_extract(value, rf'"(?:{names})"\s*:\s*"?([^",}}\s]+)', 1), F.lit(""))
    return messages.withColumns({"_customer": field("userId|user_id"), "_guid": field("guid"), "_event": field("id|event_id")})


def held_by_subjects(messages: DataFrame, customers: DataFrame, guids: DataFrame, key: str = "msg_key") -> DataFrame:
    """Messages from :func:`with_subject` whose key or text names an erased customer or GUID."""
    numbered = customers.select(F.col("customer_id").alias("_ec")).distinct()
    listed = guids.select(F.col("guid").alias("_eg")).distinct()
    by_guid = lambda c: messages.join(listed, F.col(c) == F.col("_eg"), "left_semi")
    by_customer = messages.join(numbered, parse_long(F.col("_customer")) == F.col("_ec"), "left_semi")
    return by_customer.unionByName(by_guid(key)).unionByName(by_guid("_guid"))


def erase_messages(messages: DataFrame, customers: DataFrame, guids: DataFrame, events: DataFrame, key: str = "msg_key") -> DataFrame:
    """Messages from :func:`with_subject` without those of erased subjects and without other copies of their
    ``events``, which may carry neither key nor customer."""
    kept = erase_subjects(erase_subjects(messages, customers, guids, key, "_customer"), customers, guids, "_guid", None)
    return kept.join(events.select(F.col("event_id").alias("_event")), "_event", "left_anti").drop("_customer", "_guid", "_event")


# Where a message names its user: the customer id in two layouts, and the GUID.
MESSAGE_NAMES = "data struct<eventData: struct<user: struct<userId: string>>>, user_id string, guid string"


def with_message_names(messages: DataFrame, value: str = "msg_value") -> tuple[DataFrame, list[Column], list[Column]]:
    """The messages with their text parsed once, and the columns of the customer ids and of the GUIDs in it;
    none where it is not a JSON object."""
    parsed = parse_once(messages, F.when(is_json_object(value), F.from_json(value, MESSAGE_NAMES)), "_named")
    return parsed, [F.col("_named.data.eventData.user.userId"), F.col("_named.user_id")], [F.col("_named.guid")]


def _names(kind: str, c: Column) -> Column:
    """A customer id or GUID as text that tells the two apart; null where there is none."""
    return F.concat(F.lit(f"{kind} "), (parse_long(F.trim(c.cast("string"))) if kind == "id" else c).cast("string"))


def erased_names(identity_tables: Sequence[DataFrame], customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``name`` for everything that stands for an erased customer: the id itself, and
    each GUID that any identity table maps to them."""
    erased = customers.select("customer_id").distinct()
    names = erased.select("customer_id", _names("id", F.col("customer_id")).alias("name"))
    for table in identity_tables:
        mapped = table.join(erased, "customer_id", "left_semi")
        names = names.unionByName(mapped.select("customer_id", _names("guid", F.col("guid")).alias("name")))
    return names.distinct()


def rows_about(table: DataFrame, names: DataFrame, ids: Sequence[Column] = (), guids: Sequence[Column] = ()) -> DataFrame:
    """``customer_id`` and ``row_count``: how many rows hold one of the customer's names in the given columns.

    Rows are first counted by the names they hold, so a GUID with very many rows reaches the join as few.
    A row that names a customer twice counts once.
    """
    held = F.array_compact(F.array(*[_names("id", c) for c in ids], *[_names("guid", c) for c in guids]))
    found = parse_once(table, F.array_sort(F.array_distinct(held)), "held")
    alike = found.where(F.size("held") > 0).groupBy("held").agg(F.count(F.lit(1)).alias("rows"))
    about = alike.select("held", "rows", F.explode("held").alias("name")).join(names, "name")
    return about.select("customer_id", "held", "rows").distinct().groupBy("customer_id").agg(F.sum("rows").alias("row_count"))
