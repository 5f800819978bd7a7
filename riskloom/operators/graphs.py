"""Graph algorithms on the account network: ring detection, fraud tracing and risk propagation.

Each iterative algorithm checkpoints its state to the shared workspace, which truncates lineage and makes
recovery from executor loss cheap. Joins on accounts are salted, because a few merchants are connected to
most of the graph.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.measures import is_fraud
from riskloom.functions.verdicts import is_risky_type, predicted_class
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.workspace import materialize

_PROPAGATION_CHECKPOINT_INTERVAL = 5
_SHORTCUTS_PER_ACCOUNT = 3
_PASSES_PER_MERGE = 8


def _random_priority(node: str, level: int) -> Column:
    """Return a (rank, node) struct whose pseudorandom rank varies by level but is stable across retries."""
    return F.struct(
        F.xxhash64(F.lit(level), node).alias("rank"), F.col(node).alias("node")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given undirected edges between `node` and `neighbour`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is merged into the
    lowest-ranked node among itself and its neighbours, and the process repeats on the contracted
    graph. The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    symmetric_edges = links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    edges = materialize(symmetric_edges.distinct(), "edges")
    levels = []
    while not edges.isEmpty():
        hot_keys = find_hot_keys(edges, ["node"])
        min_priority = F.least(
            _random_priority("node", len(levels)),
            F.min(_random_priority("neighbour", len(levels))),
        )
        leaders = materialize(
            edges.groupBy("node").agg(min_priority["node"].alias("leader")), "leaders"
        )
        levels.append((leaders, hot_keys))
        # Relabel one endpoint and reverse the edge; the second iteration relabels the other endpoint.
        for _ in range(2):
            relabelled = salted_join(edges, leaders, ["node"], hot_keys=hot_keys)
            edges = relabelled.selectExpr(
                "neighbour AS node", "leader AS neighbour"
            ).distinct()
        edges = materialize(edges.filter("node != neighbour"), "edges")

    components = edges.selectExpr("node", "node AS component")
    for leaders, hot_keys in reversed(levels):
        leader_components = components.withColumnRenamed("node", "leader")
        components = salted_join(
            leaders, leader_components, ["leader"], "left", hot_keys
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def alert_rings(alerts: DataFrame) -> DataFrame:
    """Return the ring (connected component) and ring size for each account involved in an alert.

    A ring is identified by its lowest account ID.
    """
    pairs = alerts.selectExpr("nameOrig AS node", "nameDest AS neighbour").dropna()
    links = materialize(pairs.groupBy("node", "neighbour").count(), "alert-links")
    sent_counts = links.groupBy("node").agg(F.sum("count").alias("alerts_sent"))
    members = materialize(
        connected_components(links).join(sent_counts, "node", "left"), "ring-members"
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring"),
        F.count("*").alias("ring_accounts"),
        F.sum("alerts_sent").alias("ring_alerts"),
    )
    return salted_join(members, rings, ["component"]).select(
        F.col("node").alias("account"), "ring", "ring_accounts", "ring_alerts"
    )


def _prune_shortcuts(
    shortcuts: DataFrame, reached: DataFrame, hot_keys: dict[int, int]
) -> DataFrame:
    """Keep the earliest few shortcuts per receiver that start at a reached account or continue another shortcut.

    Shortcuts that start elsewhere, such as unrelated incoming transfers, are unreachable. Shortcuts only
    reduce the number of iterations, so pruning them never affects reachability.
    """
    arrivals = shortcuts.selectExpr(
        "receiver AS account", "arrives AS first_step"
    ).unionByName(reached)
    first_arrivals = arrivals.groupBy("account").agg(
        F.min("first_step").alias("first_step")
    )
    arrival_window = Window.partitionBy("receiver").orderBy(
        "arrives", F.desc("leaves"), "account"
    )
    return (
        salted_join(shortcuts, first_arrivals, ["account"], hot_keys=hot_keys)
        .filter("first_step <= leaves AND account != receiver")
        .withColumn("place", F.row_number().over(arrival_window))
        .filter(F.col("place") <= _SHORTCUTS_PER_ACCOUNT)
        .drop("first_step", "place")
    )


def _extend_shortcuts(shortcuts: DataFrame, hot_keys: dict[int, int]) -> DataFrame:
    """Extend each shortcut backwards by joining it to those that reach its source by its departure step."""
    inbound = shortcuts.selectExpr(
        "receiver AS account",
        "arrives AS ready",
        "account AS origin",
        "leaves AS start",
    )
    extended = salted_join(shortcuts, inbound, ["account"], hot_keys=hot_keys).filter(
        "ready <= leaves"
    )
    return extended.selectExpr(
        "origin AS account", "start AS leaves", "receiver", "arrives"
    ).distinct()


def earliest_arrivals(hops: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the earliest arrival (`first_step`) for each `account` reachable from the seeds.

    A hop is a temporal edge: funds at `account` by step `leaves` reach `receiver` by step `arrives`.
    Each iteration follows known hops only from the frontier (the accounts improved by the previous
    iteration), materializes only the improvements, and adds shortcuts twice as long as the previous ones.
    This path doubling traverses a chain in a logarithmic number of iterations, even when its accounts
    have unrelated transfers. Iteration stops when no arrival improves.
    """
    min_first_step = F.min("first_step").alias("first_step")
    reached = frontier = materialize(
        seeds.groupBy("account").agg(min_first_step), "reached"
    )
    known_hops = hops.limit(0)
    new_hops = hops
    hot_keys = find_hot_keys(hops, ["account"])
    for iteration in count(1):
        outbound = salted_join(
            known_hops, frontier, ["account"], hot_keys=hot_keys
        ).unionByName(salted_join(new_hops, reached, ["account"], hot_keys=hot_keys))
        candidates = outbound.filter("first_step <= leaves").selectExpr(
            "receiver AS account", "arrives AS offered"
        )
        frontier = (
            reached.unionByName(candidates, allowMissingColumns=True)
            .groupBy("account")
            .agg(F.min("offered").alias("offered"), F.min("first_step").alias("known"))
            .filter("offered < known OR known IS NULL")
        )
        frontier = materialize(
            frontier.selectExpr("account", "offered AS first_step"), "reached"
        )
        if frontier.isEmpty():
            return reached.groupBy("account").agg(min_first_step)
        reached = reached.union(frontier)
        if iteration % _PASSES_PER_MERGE == 0:
            reached = materialize(
                reached.groupBy("account").agg(min_first_step), "all-reached"
            )
        if new_hops.isEmpty():
            new_hops = hops.limit(0)
        else:
            known_hops = known_hops.unionByName(new_hops)
            pruned_shortcuts = materialize(
                _prune_shortcuts(new_hops, reached, hot_keys), "shortcut-halves"
            )
            new_hops = materialize(
                _extend_shortcuts(pruned_shortcuts, hot_keys), "shortcuts"
            )
            hot_keys = find_hot_keys(new_hops, ["account"]) | hot_keys


def trace_fraud(rows: DataFrame) -> DataFrame:
    """Return each account reachable from confirmed fraud through transfers, with its earliest arrival step.

    A transfer is tainted if it is fraud, or if its sender had received a tainted transfer by that step.
    """
    transfers = (
        rows.filter(F.col("type") == "TRANSFER")
        .dropna(subset=["nameOrig", "nameDest", "step"])
        .groupBy(
            F.col("nameOrig").alias("account"),
            F.col("nameDest").alias("receiver"),
            "step",
        )
        .agg(F.count("*").alias("transfers"), F.count_if(is_fraud()).alias("frauds"))
    )
    transfers = materialize(transfers, "transfers")
    reached = earliest_arrivals(
        hops=transfers.selectExpr(
            "account", "step AS leaves", "receiver", "step AS arrives"
        ),
        seeds=transfers.filter("frauds > 0").selectExpr(
            "receiver AS account", "step AS first_step"
        ),
    )
    return (
        salted_join(transfers, reached, ["account"], "left")
        .withColumn("tainted", F.expr("if(first_step <= step, transfers, frauds)"))
        .filter("tainted > 0")
        .groupBy(F.col("receiver").alias("account"))
        .agg(
            F.min("step").alias("first_step"),
            F.sum("tainted").alias("tainted_transfers"),
            F.some(F.col("frauds") > 0).alias("direct"),
        )
    )


def propagate_risk(
    scored: DataFrame, iterations: int = 10, reset_prob: float = 0.15
) -> DataFrame:
    """Propagate risk from the receivers of alerts to the accounts they pay, as in personalised PageRank.

    Each iteration sets an account's risk to `reset_prob` times its own alert flag, plus `1 - reset_prob`
    times the contributions from its senders. A sender splits its risk evenly across its payees.
    """
    links = (
        scored.filter(is_risky_type() & (F.col("nameOrig") != F.col("nameDest")))
        .groupBy(
            F.col("nameOrig").alias("account"), F.col("nameDest").alias("receiver")
        )
        .agg(F.max(predicted_class()).alias("alerted"))
    )
    links = materialize(links, "payment-links")
    endpoints = links.selectExpr(
        "stack(2, account, 0, 1, receiver, alerted, 0) AS (account, alerted, payees)"
    )
    accounts = endpoints.groupBy("account").agg(
        F.max("alerted").alias("alerted"), F.sum("payees").alias("payees")
    )
    accounts = materialize(accounts, "accounts")
    hot_keys = find_hot_keys(links, ["account"])
    weights = salted_join(
        links.drop("alerted"), accounts, ["account"], hot_keys=hot_keys
    )
    weights = materialize(
        weights.select(
            "account", "receiver", ((1 - reset_prob) / F.col("payees")).alias("share")
        ),
        "shares",
    )

    # Each iteration only processes accounts with non-zero risk.
    alerted = accounts.filter("alerted = 1").select("account")
    risks = alerted.withColumn("risk", F.lit(1.0))
    for iteration in range(iterations):
        if iteration and iteration % _PROPAGATION_CHECKPOINT_INTERVAL == 0:
            risks = materialize(risks, "risks")
        propagated = salted_join(
            weights, risks, ["account"], hot_keys=hot_keys
        ).selectExpr("receiver", "risk * share")
        contributions = alerted.withColumn("risk", F.lit(reset_prob)).union(propagated)
        risks = contributions.groupBy("account").agg(F.sum("risk").alias("risk"))
    return accounts.join(risks, "account", "left").select(
        "account", "alerted", F.zeroifnull("risk").alias("risk")
    )
