"""Customer jobs: distance to reported fraud, checked against a plain search."""

from __future__ import annotations

from collections import defaultdict

from clickweave.operators import customers as ops
from clickweave.plans import customers


def plain_exposure(accounts, uses, sources):
    """Breadth first from each source on its own."""
    users, devices = defaultdict(set), defaultdict(set)
    for customer, device in uses:
        users[device].add(customer)
        devices[customer].add(device)
    best = {}
    for source in sources:
        seen, ring, hops = {source}, {source}, 0
        while ring:
            for customer in ring:
                best[customer] = min(best.get(customer, (hops, source)), (hops, source))
            ring = {other for customer in ring for device in devices[customer] for other in users[device]} - seen
            seen |= ring
            hops += 1
    return {customer: best.get(customer, (None, None)) for customer in accounts}


def test_exposure_on_a_chain_a_hub_and_strangers(spark):
    # Made-up customers: a chain 1 to 8, a device that 20 to 59 share, and 70 on its own.
    uses = [(n, f"link {m}") for n in range(1, 9) for m in (n, n + 1)] + [(n, "hub") for n in range(20, 60)] + [(70, "own"), (8, "x"), (20, "x")]
    ids = [*range(1, 9), *range(20, 60), 70, 80, 81]
    accounts = spark.createDataFrame([(i,) for i in ids], "customer_id long")
    clicks = spark.createDataFrame([(*u, None) for u in uses * 2] + [(70, "hub", "invalid")], "customer_id long, device_id string, reason string")
    for sources in ([3], [8, 2, 81], [59, 1], []):
        incidents = spark.createDataFrame([(s,) for s in sources * 2] + [(None,)], "customer_id long")
        got = {r[0]: (r[1], r[2]) for r in ops.fraud_exposure(spark, accounts, clicks, incidents).collect()}
        assert got == plain_exposure(ids, uses, sources)


def test_exposure_on_landed_tables(spark, sf0001):
    clicks = customers.device_clicks(spark, sf0001).where("reason is null").select("customer_id", "device_id").distinct()
    sources = [r[0] for r in customers.read_table(spark, sf0001, "fraud_incidents").select("customer_id").dropna().distinct().collect()]
    accounts = [r[0] for r in customers.read_table(spark, sf0001, "customer_accounts").select("customer_id").collect()]
    got = {r[0]: (r[1], r[2]) for r in customers.fraud_exposure(spark, sf0001).collect()}
    assert got == plain_exposure(accounts, [tuple(r) for r in clicks.collect()], sources)


def test_retention_starts_whole_and_counts_every_visitor_once(spark, sf0001):
    rows = customers.visitor_retention(spark, sf0001).collect()
    clicks = customers.resolved_clicks(spark, sf0001, ["guid", "event_ts"]).where("guid <> ''")
    visitors = clicks.selectExpr("if(reason is null, string(customer_id), guid) as v").distinct().count()
    assert sum(r["visitors"] for r in rows if r["week_no"] == 0) == visitors
    assert {r["share"] for r in rows if r["week_no"] == 0} == {1.0}
