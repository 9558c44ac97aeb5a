"""The behaviour graph: devices, shared nodes and edges, linked sessions and similar devices."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions import DEVICE_FIELDS, device_id, non_empty, utc_hour_label

# Attributes compared when looking for similar devices.
SIMILARITY_FIELDS = ("user_agent", "device_class", "os_name", "os_version", "screen_resolution")


def device_dimension(click_log: DataFrame) -> DataFrame:
    """Distinct devices (null is a value of its own) with their stable id."""
    return click_log.select(*DEVICE_FIELDS).distinct().select(device_id().alias("device_id"), *DEVICE_FIELDS)


def _part(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def behavior_edges(clicks: DataFrame) -> DataFrame:
    """Edges from each session node to the shared nodes its clicks touch.

    Node ids are ``<kind>:<label>``; one row per distinct edge ``(src, dst, kind)``. Targets
    with no label (a null click name, an empty address) give no edge.
    """
    targets = [
        ("device", F.col("device_id")),
        ("ip", non_empty("ip")),
        ("click", F.col("click_name")),
        ("page", F.col("page_name")),
        ("place", F.concat_ws("|", _part("country"), _part("region"), _part("city"))),
        ("browser", F.when(F.col("browser_name").isNotNull() | F.col("browser_version").isNotNull(),
                           F.concat(_part("browser_name"), F.lit(" "), _part("browser_version")))),
        ("os", F.when(F.col("os_name").isNotNull() | F.col("os_version").isNotNull(),
                      F.concat(_part("os_name"), F.lit(" "), _part("os_version")))),
        ("hour", utc_hour_label("event_ts")),
    ]
    entries = F.array(*[F.struct(F.lit(k).alias("kind"), label.alias("label")) for k, label in targets])
    edges = clicks.where(F.col("session_id").isNotNull()).select(
        F.concat(F.lit("session:"), F.col("session_id")).alias("src"),
        F.inline(F.filter(entries, lambda e: e.getField("label").isNotNull())),
    )
    return edges.select(
        "src", F.concat(F.col("kind"), F.lit(":"), F.col("label")).alias("dst"), "kind", "label"
    ).dropDuplicates(["src", "dst", "kind"])


def vertices(edges: DataFrame) -> DataFrame:
    """One row per node of the edge table: ``(id, kind, label)``."""
    sessions = edges.select(
        F.col("src").alias("id"), F.lit("session").alias("kind"),
        F.substring("src", len("session:") + 1, 1 << 30).alias("label"),
    )
    shared = edges.select(F.col("dst").alias("id"), "kind", "label")
    return sessions.unionByName(shared).dropDuplicates(["id"])


def address_vertices(clicks: DataFrame) -> DataFrame:
    """The address nodes of the behaviour graph, ``(id, kind, label)``, straight from clicks."""
    ips = clicks.where(F.col("session_id").isNotNull()).select(non_empty("ip").alias("label"))
    return ips.where(F.col("label").isNotNull()).distinct().select(
        F.concat(F.lit("ip:"), F.col("label")).alias("id"), F.lit("ip").alias("kind"), "label"
    )


def session_attributes(clicks: DataFrame) -> DataFrame:
    """Distinct ``(attribute, value, session_id)``: each session's devices, non-empty
    addresses and non-empty GUIDs."""
    entries = F.array(
        F.struct(F.lit("device").alias("attribute"), F.col("device_id").alias("value")),
        F.struct(F.lit("ip").alias("attribute"), non_empty("ip").alias("value")),
        F.struct(F.lit("guid").alias("attribute"), non_empty("guid").alias("value")),
    )
    return clicks.where(F.col("session_id").isNotNull()).select(
        "session_id", F.inline(F.filter(entries, lambda e: e.getField("value").isNotNull()))
    ).distinct()


def session_links(clicks: DataFrame, max_degree: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Pairs of sessions sharing a device, address or GUID value held by 2 to ``max_degree``
    sessions, and the values held by more (reported with their count, not expanded).

    Returns ``(pairs, capped)``. Values are counted first; only values under the cap are
    self-joined, so no value ever produces more than ``max_degree**2 / 2`` pairs.
    """
    attrs = session_attributes(clicks)
    degree = attrs.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("sessions"))
    capped = degree.where(F.col("sessions") > max_degree)
    expandable = degree.where(F.col("sessions").between(2, max_degree)).select("attribute", "value")
    members = attrs.join(expandable, ["attribute", "value"], "left_semi")
    a = members.select("attribute", "value", F.col("session_id").alias("session_a"))
    b = members.select("attribute", "value", F.col("session_id").alias("session_b"))
    pairs = a.join(b, ["attribute", "value"]).where(F.col("session_a") < F.col("session_b"))
    return pairs.select("session_a", "session_b", "attribute", "value"), capped


def shared_attribute_sessions(clicks: DataFrame) -> DataFrame:
    """Every session behind each device, address or GUID that at least two sessions hold.

    One row per value and session, so a value shared by many sessions costs as many rows, not
    their pairs; two sessions are linked when they appear under the same value.
    """
    held = clicks.where(F.col("session_id").isNotNull()).select("session_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("attribute"), value.alias("value"))
        for name, value in (("device", F.col("device_id")), ("ip", non_empty("ip")), ("guid", non_empty("guid")))
    ]))).where(F.col("value").isNotNull()).distinct()
    counts = held.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") > 1)
    return held.join(counts, ["attribute", "value"]).select("attribute", "value", "session_id", "sessions")


def similar_devices(devices: DataFrame, min_shared: int = 4,
                    fields: Sequence[str] = SIMILARITY_FIELDS) -> DataFrame:
    """Pairs of distinct devices agreeing (non-null and equal) on at least ``min_shared``
    attributes.

    Each device is indexed under every ``min_shared``-subset of its non-null attributes and
    devices meet through an equi-join on those keys. Every candidate pair is a true match. A pair
    that meets under several subsets is kept under the first alone, so pairs leave the join as they
    are: only devices are shuffled, never pairs.
    """
    subsets = list(itertools.combinations(range(len(fields)), min_shared))
    keys = F.array(*[
        F.when(
            F.forall(F.array(*[F.col(fields[i]).isNotNull() for i in s]), lambda x: x),
            F.struct(F.lit(n).alias("subset"), F.to_json(F.array(*[F.col(fields[i]) for i in s])).alias("values")),
        )
        for n, s in enumerate(subsets)
    ])
    indexed = devices.dropDuplicates(["device_id"]).select(
        "device_id", *fields, F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("_k")
    )
    a = indexed.select(F.col("_k"), *[F.col(c).alias("a_" + c) for c in ("device_id", *fields)])
    b = indexed.select(F.col("_k"), *[F.col(c).alias("b_" + c) for c in ("device_id", *fields)])
    agree = [F.coalesce(F.col("a_" + f) == F.col("b_" + f), F.lit(False)) for f in fields]
    # The first subset holds the first shared attributes: none of the others comes before its last.
    first = F.lit(False)
    for n, s in enumerate(subsets):
        skipped = [agree[i] for i in range(max(s, default=0)) if i not in s]
        first = F.when(F.col("_k.subset") == n, ~F.array_contains(F.array(*skipped), True) if skipped else F.lit(True)).otherwise(first)
    pairs = a.join(b, "_k").where((F.col("a_device_id") < F.col("b_device_id")) & first)
    return pairs.select(
        F.col("a_device_id").alias("device_a"), F.col("b_device_id").alias("device_b"),
        sum(c.cast("int") for c in agree).alias("shared"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node around it. Repeated
    edges are left in; the small-star step that always follows removes them."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return both.join(low, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them, de-duplicated."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    to_min = oriented.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_link = low.select("src", F.col("m").alias("dst"))
    return to_min.unionByName(self_link).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one outgoing edge and no edge points at a node that
    itself points somewhere: then each node points straight at its component's root."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inn"))
    )
    bad = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("inn").alias("inn")).where(
        (F.col("out") > 1) | ((F.col("out") >= 1) & (F.col("inn") > 0))
    )
    return bad.limit(1).count() == 0


def connected_components(
    spark: SparkSession, edges: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type, text or number, which the result keeps.

    Alternates large-star and small-star rounds (Kiveris et al., SoCC 2014), which takes
    O(log n) rounds, until the edges form a forest of stars pointing at each component's
    smallest node. Each round is written once as a Parquet table under ``work_dir`` (by
    default a fresh folder in the shared checkpoint location), so lineage stays one round
    long and a lost executor only recomputes the current round. Hubs cost nothing special:
    the per-node minimum is an aggregate that combines map-side, and adaptive execution
    splits skewed join partitions.
    """
    from clickweave.sources import new_work_dir

    work_dir = work_dir or new_work_dir(spark, "components")
    # The input is written once: the rounds and the final node list both read it, and
    # whatever produced the edges is not recomputed.
    edges.select("src", "dst").where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    ).write.parquet(f"{work_dir}/input")
    edges = spark.read.parquet(f"{work_dir}/input")
    current = edges
    for n in itertools.count():
        path = f"{work_dir}/round={n}"
        _small_star(_large_star(current)).write.parquet(path)
        current = spark.read.parquet(path)
        if _is_star_forest(current):
            break
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    labelled = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.distinct().join(labelled, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def linked_session_groups(spark: SparkSession, clicks: DataFrame) -> DataFrame:
    """Group sessions connected, however indirectly, through shared devices or addresses.

    ``group_id`` is the smallest session id of the group; ``group_size`` its session count.
    Each device or address is first collapsed onto the smallest session that uses it (an
    aggregate, so a hub address costs one row per task), which turns every hub into a star
    before the iterative connected-components rounds run on sessions alone.
    """
    touches = clicks.where(F.col("session_id").isNotNull()).select(
        "session_id",
        F.explode(F.array(
            F.concat(F.lit("d:"), "device_id"),
            F.concat(F.lit("i:"), non_empty("ip")),
        )).alias("attr"),
    ).where(F.col("attr").isNotNull())
    roots = touches.groupBy("attr").agg(F.min("session_id").alias("root"))
    # Every session reaches at least its device (the device id is never null), so every
    # session appears among these edges.
    edges = touches.join(roots, "attr").select(F.col("session_id").alias("src"), F.col("root").alias("dst"))
    labels = connected_components(spark, edges)
    groups = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(groups, "component").select(
        F.col("node").alias("session_id"), F.col("component").alias("group_id"), "group_size"
    )
