"""Tagging entities with named concept groups through a hierarchy closure.

A group is a name with a list of ancestor concept ids. An event tags its
entity with a group when the closure has a row from one of the group's
ancestors down to the event's concept (an ancestor id itself matches only
through a self row of the closure). The lookup from descendant concept to
group is built once with a single join of the closure, then applied to the
event table with one join instead of one scan per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staychain.operators.membership import at_most


def group_lookup(closure: DataFrame, groups: Mapping[str, Sequence[int]]) -> DataFrame:
    """Distinct (descendant_concept_id, group) pairs for the groups' ancestors."""
    spark = closure.sparkSession
    pairs = [(int(a), name) for name, ids in groups.items() for a in ids]
    anchors = spark.createDataFrame(pairs, "ancestor_concept_id BIGINT, group_name STRING")
    ancestor_ids = sorted({a for a, _ in pairs})
    # The anchor list is literal study data, so its broadcast is bounded by its length.
    return (
        closure.where(F.col("ancestor_concept_id").isin(ancestor_ids))
        .join(F.broadcast(anchors), "ancestor_concept_id")
        .select("descendant_concept_id", "group_name")
        .distinct()
    )


def tag_entities(
    events: DataFrame,
    entity: str,
    concept: str,
    closure: DataFrame,
    groups: Mapping[str, Sequence[int]],
    out: str = "group_name",
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Distinct (entity, group) pairs for events under each group's ancestors.

    The lookup is broadcast only when it proves to hold at most
    ``max_broadcast_rows`` rows; otherwise both sides are shuffled on the
    concept id.
    """
    lookup = group_lookup(closure, groups)
    side = F.broadcast(lookup) if at_most(lookup, max_broadcast_rows) else lookup
    ev = events.select(entity, F.col(concept).alias("descendant_concept_id"))
    return ev.join(side, "descendant_concept_id").select(entity, F.col("group_name").alias(out)).distinct()
