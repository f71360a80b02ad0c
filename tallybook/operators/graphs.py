"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is checkpointed to shared storage, which keeps query plans small and limits
recomputation after an executor is lost.
"""

from pyspark.sql import DataFrame

from tallybook.event_format import REFUND
from tallybook.functions import exprs
from tallybook.operators.cash import cash_collections
from tallybook.operators.skew import lookup_join
from tallybook.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, the `root`.

    Takes undirected edges (node, other). Alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), until every component is a star
    around its minimum node. Minimum neighbours are found by aggregation, so adjacency lists are
    never collected.
    """
    edges = checkpoint(
        edges.filter("node <> other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.selectExpr("node", "other AS root")


def roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each node that reaches a root via (node, parent) edges.

    A root's parent is null or not in the node set. Pointer jumping doubles the distance covered in
    each iteration. If an iteration resolves no new nodes, all remaining paths lead into cycles.
    """
    parents = edges.selectExpr("node AS parent", "true AS known")
    pointers = checkpoint(
        lookup_join(edges, parents, ["parent"], "left").selectExpr(
            "node",
            "if(known, parent, node) AS ancestor",
            "if(known, 1L, 0L) AS depth",
            "known IS NULL AS arrived",
        )
    )
    unresolved_count = pointers.filter("NOT arrived").count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        next_hops = pointers.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, arrived) AS next"
        )
        advanced = lookup_join(
            pointers.filter("NOT arrived"), next_hops, ["ancestor"], "inner"
        ).selectExpr(
            "node", "next.ancestor", "depth + next.depth AS depth", "next.arrived"
        )
        pointers = checkpoint(
            pointers.filter("arrived").unionByName(advanced).hint("rebalance")
        )
        unresolved_count, previous_count = (
            pointers.filter("NOT arrived").count(),
            unresolved_count,
        )
    return pointers.filter("arrived").selectExpr("node", "ancestor AS root", "depth")


def group_linked_orders(events: DataFrame) -> DataFrame:
    """Group orders that are connected by captures and refunds sharing a payment.

    These orders must be corrected together. Each payment only adds edges from its orders to its
    minimum order ID (the anchor), so the typical single-order payment never enters the iteration.
    """
    payment_id_expr = (
        f"if(event_type = '{REFUND}', payment_id, entity_id) AS payment_id"
    )
    payment_orders = checkpoint(
        cash_collections(events)
        .groupBy(*exprs(payment_id_expr, "order_id"))
        .agg(*exprs("sum(captured_cents - refunded_cents) AS net_cents"))
    )
    anchors = payment_orders.groupBy("payment_id").agg(
        *exprs("min(order_id) AS anchor")
    )
    edges = lookup_join(payment_orders, anchors, ["payment_id"], "inner")
    components = connected_components(
        edges.selectExpr("order_id AS node", "anchor AS other")
    )
    # Count each payment once, on its anchor order.
    orders = checkpoint(
        edges.groupBy("order_id")
        .agg(
            *exprs(
                "count_if(order_id = anchor) AS payments", "sum(net_cents) AS net_cents"
            )
        )
        .join(components.selectExpr("node AS order_id", "root"), "order_id", "left")
        .selectExpr("*", "nvl(root, order_id) AS group_id")
    )
    group_totals = orders.groupBy("group_id").agg(
        *exprs(
            "count(*) AS orders",
            "sum(payments) AS payments",
            "sum(net_cents) AS net_cents",
        )
    )
    joined = lookup_join(
        orders.select("order_id", "group_id"), group_totals, ["group_id"], "inner"
    )
    return joined.selectExpr("order_id", *group_totals.columns)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(*exprs("least(node, min(other)) AS hub"))
    return lookup_join(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "hub AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(other = hub, node, other) AS node", "hub AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    return (
        edges.selectExpr("stack(2, node, true, other, false) AS (node, is_leaf)")
        .groupBy("node")
        .agg(*exprs("bool_or(is_leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
