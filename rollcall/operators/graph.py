"""Connected components, and clusters of accounts that share contact keys.

Components are found by alternating two local steps until the edges stop
changing.  Each step hangs the neighbours of a node on their least member,
so path lengths shrink geometrically and a chain of a thousand links needs
about ten rounds.  A node with very many neighbours costs one grouped
``min``, which combines map side, and a join that adaptive execution can
split.  Each round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import email_key, phone_key
from rollcall.operators.snapshots import latest_snapshot
from rollcall.session import checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge set."""
    digest = F.xxhash64("u", "v")
    row = edges.agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(20,0)")), F.bit_xor(digest)).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an undirected graph, named by its least node.

    ``left`` and ``right`` hold the two ends of each edge, in any orderable
    type.  Repeated edges are harmless, an edge from a node to itself makes a
    component of that node alone, and edges with a NULL end are left out.
    """
    checkpoint_dir(edges.sparkSession)
    ends = (edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull()))
    # u is the larger end, v the smaller one
    current = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    loops = current.filter(F.col("u") == F.col("v")).select("u")
    current = current.filter(F.col("u") != F.col("v"))
    before = None
    while True:
        after = _fingerprint(current)
        if after == before or after[0] == 0:
            break
        before = after
        # every larger neighbour moves to the least node around
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(least, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # every smaller neighbour, and the node itself, moves to the least of them
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        current = (joined.select(F.explode(F.array(F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
                                                   F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                   .select("e.u", "e.v").filter(F.col("u") != F.col("v")).distinct().checkpoint())
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return (members.unionByName(roots).unionByName(alone)
            .groupBy("node").agg(F.min("component").alias("component")))


def contact_edges(users: DataFrame) -> DataFrame:
    """(state, id, key) for current accounts: one edge per email and per full phone."""
    cur = latest_snapshot(users, distinct=False).filter(F.col("id").isNotNull())
    email = email_key("email")
    phone = phone_key("phone_number", min_digits=10)
    keys = F.array_compact(F.array(F.concat(F.lit("e:"), email), F.concat(F.lit("p:"), phone)))
    return cur.select("state", "id", F.explode(keys).alias("key")).distinct()


def shared_contact_clusters(users: DataFrame) -> DataFrame:
    """Accounts in clusters of two or more, with the cluster's least id and size.

    Each account is linked to the least account that holds the same key, so
    an inbox shared by thousands adds thousands of links, not millions of pairs.
    """
    checkpoint_dir(users.sparkSession)
    edges = contact_edges(users).checkpoint()
    holder = edges.groupBy("state", "key").agg(F.min("id").alias("first_id"))
    links = (edges.join(holder, ["state", "key"])
             .select(F.struct("state", "id").alias("a"), F.struct("state", F.col("first_id").alias("id")).alias("b")))
    labels = connected_components(links, "a", "b")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= 2)
    return labels.join(sizes, "component").select(
        F.col("node.state").alias("state"), F.col("node.id").alias("id"),
        F.col("component.id").alias("cluster_id"), "size")
