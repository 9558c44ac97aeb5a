"""Inputs shared by many jobs, built once per job from the landed tables."""

from __future__ import annotations

from collections.abc import Sequence
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.clicks import earliest_load
from clickweave.operators.sessions import SESSION_INPUT, session_summary
from clickweave.sources import read_table

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stored beside the jobs as ``<name>.sql``.

    The statements state what each job returns, over views named like the landed tables.
    Placeholders such as ``{clicks}``, ``{sessions}``, ``{points}``, ``{triples}`` and
    ``{repair}`` stand for shared definitions (deduplicated clicks, the session table, history
    points, document triples, repaired sheet rows), kept once in ``<part>_cte.sql``.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("clicks", "sessions", "points", "triples", "repair", "resolved", "timeline",
                 "refreshed", "hourly", "events", "alert_windows"):
        text = text.replace("{%s}" % part, (SQL_DIR / f"{part}_cte.sql").read_text().strip())
    return re.sub(r"VALID_IP\(([\w.]+)\)", lambda m: VALID_IP_SQL.format(c=m.group(1)), text)


# ``VALID_IP(col)`` in a statement: a dotted quad with every part in 0..255.
VALID_IP_SQL = (
    "(regexp_full_match(coalesce({c}, ''), '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')"
    " AND coalesce(list_max(list_transform(string_split({c}, '.'), lambda p: TRY_CAST(p AS INTEGER))), 999) <= 255)"
)


def clicks(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clicks: ``click_log`` with one row per event, its earliest load."""
    return earliest_load(read_table(spark, base_dir, "click_log"), columns)


# The click columns behind each column of the session table; every session column needs the first three.
SESSION_KEY = ("session_id", "event_ts", "event_id")
SESSION_SOURCES = {"errors": "event_type", "converted": "click_name", "path": "click_name", "guid": "guid", "ip": "ip"}


def sessions(
    spark: SparkSession, base_dir: str, first_click: Sequence[str] = (), only: Sequence[str] | None = None
) -> DataFrame:
    """The session table, with optional extra columns of each session's first click.

    A job that needs few columns names them in ``only``; nothing else is then read from the click table.
    """
    cols = list(dict.fromkeys([*SESSION_INPUT, *first_click]))
    if only is None:
        return session_summary(clicks(spark, base_dir, cols), first_click)
    needed = [*SESSION_KEY, *first_click, *[SESSION_SOURCES[c] for c in only if c in SESSION_SOURCES]]
    read = clicks(spark, base_dir, needed)
    unread = {c: F.lit(None).cast("string") for c in cols if c not in read.columns}
    return session_summary(read.withColumns(unread), first_click).select(*only, *first_click)
