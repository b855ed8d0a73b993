"""Customer identity: link user ids, card customer ids and emails into components.

Nodes are ``kind:value`` labels; edges come from the event log (user to customer)
and from checkout sessions (customer to user and to email).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.operators.components import connected_components


def _node(kind: str, value) -> F.Column:
    return F.concat(F.lit(kind + ":"), value)


def _valid(value) -> F.Column:
    return value.isNotNull() & (value != "")


def identity_edges(events: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Distinct undirected edges (a, b) with a < b between node labels."""
    ev = events.where(_valid(F.col("user_id")) & _valid(F.col("customerId"))).select(
        _node("user", F.col("user_id")).alias("a"), _node("customer", F.col("customerId")).alias("b")
    )
    f = F.col("fields")
    cid = f.getField("customer ID")
    ref = f.getField("client_reference_id")
    rest = F.expr("substring(fields.client_reference_id, 2)")
    email = F.lower(F.trim(f.getField("customer email")))
    co_user = checkouts.where(
        _valid(cid) & F.substring(ref, 1, 1).isin("w", "t") & _valid(rest)
    ).select(_node("customer", cid).alias("a"), _node("user", rest).alias("b"))
    co_email = checkouts.where(_valid(cid) & _valid(email)).select(
        _node("customer", cid).alias("a"), _node("email", email).alias("b")
    )
    both = ev.unionByName(co_user).unionByName(co_email).where(F.col("a") != F.col("b"))
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def identity_components(events: DataFrame, checkouts: DataFrame) -> DataFrame:
    """kind, value, component, component_size for every node in any edge."""
    comps = connected_components(identity_edges(events, checkouts))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = comps.join(sizes, "component")
    return out.select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("value"),
        "component",
        "component_size",
    )
