"""Transitive patient linkage by shared identifiers.

Patients are linked when their SSN keys match or when birth date and street
both match.  Groups are the connected components of those links, found by
min-label propagation over the bipartite graph patient <-> identifier:
each round every identifier takes the smallest label of its patients and
every patient the smallest label of its identifiers.  No pairs are ever
formed inside an identifier group, so a hot SSN costs one aggregation row,
not a quadratic join.  Each round also replaces a label by the label of
the patient it names (pointer jumping), so long chains of links converge in
few rounds.  Each round's labels are written to the checkpoint
folder, which keeps the plan of the next round short.  A label is the pair (``src_order``, ``patient_id``),
so the final label names the group's earliest patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.patients import ssn_link_key
from wardline.session import materialize


def identifier_memberships(patients: DataFrame) -> DataFrame:
    """(node, ident) rows: each patient's linking identifiers."""
    ssn = patients.select(
        F.col("patient_id").alias("node"),
        F.concat(F.lit("s:"), ssn_link_key(F.col("ssn"))).alias("ident"))
    address = patients.select(
        F.col("patient_id").alias("node"),
        F.concat(F.lit("a:"), F.col("birth_date").cast("string"), F.lit("|"), F.col("street")).alias("ident"))
    return ssn.unionByName(address).filter(F.col("ident").isNotNull())


def component_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Connected components of nodes that share identifiers: (node, label), the least label of each.

    ``members`` has (node, ident) rows, ``labels`` a (node, label) row per node, where ``label.id`` names
    a node.  Only identifiers of two or more nodes, and nodes that have one, take part in the rounds; labels
    only ever fall, so the rounds end by themselves.
    """
    labels = materialize(labels, "linkage-labels")
    members = materialize(members.distinct(), "linkage-members")
    shared = members.groupBy("ident").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("ident")
    members = materialize(members.join(shared, "ident", "left_semi"), "linkage-shared")
    linked = labels.join(members.select("node").distinct(), "node", "left_semi")
    alone = labels.join(members.select("node").distinct(), "node", "left_anti")
    changed = 1
    while changed:
        ident_label = (
            members.join(linked, "node").groupBy("ident").agg(F.min("label").alias("ident_label"))
        )
        proposed = members.join(ident_label, "ident").groupBy("node").agg(
            F.min("ident_label").alias("proposed"))
        stepped = linked.join(proposed, "node").select(
            "node", F.least("label", "proposed").alias("label"), F.col("label").alias("_old"))
        # pointer jumping: also take the label of the node named by the label,
        # so a long chain of links shortens geometrically
        parents = stepped.select(F.col("node").alias("_parent"), F.col("label").alias("_parent_label"))
        jumped = stepped.join(parents, stepped["label.id"] == parents["_parent"], "left").select(
            "node", F.least("label", F.coalesce("_parent_label", "label")).alias("label"), "_old")
        updated = materialize(
            jumped.select("node", "label", (F.col("label") < F.col("_old")).alias("_changed")),
            "linkage-labels")
        changed = updated.filter(F.col("_changed")).limit(1).count()
        linked = updated.drop("_changed")
    return linked.unionByName(alone)


def connected_components(patients: DataFrame) -> DataFrame:
    """patient_id, person_id (earliest patient of the group) and group_size."""
    labels = component_labels(identifier_memberships(patients), patients.select(
        F.col("patient_id").alias("node"),
        F.struct(F.col("src_order").alias("order"), F.col("patient_id").alias("id")).alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("patient_id"), F.col("label.id").alias("person_id"), "group_size")
