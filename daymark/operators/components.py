"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.skew import salted_join
from daymark.storage.scratch import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each node with its ``component``, given distinct (``node``, ``link``) pairs.

    Nodes that share a link are connected. Isolated nodes are excluded from the result. The label is
    one of the component's nodes.

    Each iteration ranks the nodes by a reseeded hash and merges every node into the lowest-hash node it
    shares a link with. A link's members are contracted in one step, however many, without generating
    pairs. Paths shrink by a constant factor, so the iteration count is logarithmic in path length.
    """
    mappings, row_count = [], memberships.count()
    for seed in count():
        rank = F.struct(F.xxhash64("node", F.lit(seed)).alias("rank"), "node")
        shared_links = (
            memberships.groupBy("link")
            .agg(F.min(rank).alias("leader"), F.count("*").alias("members"))
            .filter(F.col("members") > 1)
        )
        linked = materialize(
            salted_join(
                memberships, shared_links.drop("members"), ["link"], "inner", row_count
            ),
            "links",
        )
        if linked.isEmpty():
            break
        mapping = linked.groupBy("node").agg(F.min("leader")["node"].alias("component"))
        mappings.append(mapping)
        relabeled = salted_join(
            linked.drop("leader"), mapping, ["node"], "inner", row_count
        )
        memberships = relabeled.select(
            F.col("component").alias("node"), "link"
        ).distinct()

    labels = (
        mappings.pop()
        if mappings
        else linked.select("node", F.col("node").alias("component"))
    )
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        resolved = salted_join(mapping, final_labels, ["component"], "left", row_count)
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
