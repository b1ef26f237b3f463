"""Grouping items whose links are found by shared signatures and confirmed exactly."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staychain.llm.components import connected_components
from staychain.llm.tables import stored


@dataclass(frozen=True)
class Elements:
    """How the content of an item is told by a set, so that links show in what two items share.

    ``of`` gives the set (array of long without repeats) of a content column, and ``allowed``
    a number for the size of a set: two linked items have at most the sum of their numbers
    in elements that only one of them has, and at most ``reach`` times the number of either.
    ``blanks`` is 1 if items can link that differ from a third one in nothing they share, as
    their sets may differ a little; it stands for an element that such items have in common.
    """

    of: Callable[[Column], Column]
    allowed: Callable[[Column], Column]
    reach: float
    blanks: int = 0


def _differences(pairs: DataFrame, contents: DataFrame, elements: Elements) -> DataFrame:
    """``pairs`` (lead, item, stray, ...) with a row for each telling element that only one of the two has.

    If two items link, the elements in which they differ from the lead overlap, by half of
    the sum of their ``excess`` at least. Elements are ranked from the most frequent to the
    rarest, so the rarest one that two such items share has that rank or more in both.
    """
    side = lambda name: contents.select(F.col("item").alias(name), elements.of(F.col("content")).alias(f"{name}_set"))
    both = pairs.join(side("lead"), "lead").join(side("item"), "item").withColumn("allowed", elements.allowed(F.size("item_set")))
    differ = F.concat(F.array_except("item_set", "lead_set"), F.array_except("lead_set", "item_set"))
    both = both.select(*pairs.columns, "allowed", F.explode(F.array(differ)).alias("differ"))
    excess = F.size("differ") - F.col("allowed")
    least = F.size("differ") - F.col("allowed") * elements.reach - 1e-6
    both = stored(both.select(*pairs.columns, "differ", excess.alias("excess"), least.alias("least")), "differences")

    each = both.select(*pairs.columns, "excess", "least", F.explode("differ").alias("element"))
    frequent = each.groupBy("lead", "element").agg(F.count("item").alias("holders"), F.max("stray").alias("any")).where("holders > 1 and any")
    order = Window.partitionBy("lead", "item").orderBy(F.desc("holders"), "element")
    ranked = each.join(frequent.drop("any"), ["lead", "element"]).withColumn("rank", F.row_number().over(order)).where("rank >= least")
    blanks = F.explode(F.sequence(F.lit(1), F.lit(elements.blanks)))
    blank = both.where("least <= 0").withColumn("rank", blanks if elements.blanks else F.explode(F.array().cast("array<int>")))
    columns = [*pairs.columns, "excess"]
    return ranked.select(*columns, "element", (F.col("rank") + elements.blanks).alias("rank")).unionByName(
        blank.select(*columns, (-F.col("rank")).cast("long").alias("element"), "rank"))


def linked_groups(index: DataFrame, load: Callable[[DataFrame], DataFrame], alike: Column, elements: Elements) -> DataFrame:
    """(node, component) for every item that a link joins to another.

    ``index`` has item (long), signatures (array of long: linked items share one) and spare
    (how many of its most frequent shared signatures an item may leave out). ``load`` takes
    a table of items and returns item and content. ``alike`` is the test of content_a and
    content_b that makes a link.

    The items of a signature are compared with one of them, the lead, first. Pairs that
    are in the same group by then need no comparison. Others are compared if they share
    enough of what sets them apart from their lead. So a large group of copies costs about
    as many comparisons as it has members, also where the copies do not link.
    """
    listed = index.select("item", "spare", F.explode("signatures").alias("signature"))
    shared = stored(listed.groupBy("signature")
                    .agg(F.min("item").alias("least"), F.max("item").alias("most"), F.count("item").alias("frequency"))
                    .where("least <> most").select("signature", "frequency"), "frequencies")
    order = Window.partitionBy("item").orderBy(F.desc("frequency"), "signature")
    members = stored(listed.join(shared, "signature").distinct().withColumn("rank", F.row_number().over(order))
                     .where("rank > spare").select("signature", "item", "frequency"), "shared-signatures")
    contents = stored(load(members.select("item").distinct()).dropDuplicates(["item"]), "contents")

    def compared(pairs: DataFrame) -> DataFrame:
        side = lambda name: contents.select(F.col("item").alias(name), F.col("content").alias(f"content_{name}"))
        both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
        return stored(both.select("a", "b", alike.alias("alike")), "compared")

    # What shares most with others is likely what they were copied from, and links with most of them.
    central = members.groupBy("item").agg(F.sum("frequency").alias("centrality"))
    leads = members.join(central, "item").groupBy("signature").agg(F.max_by("item", F.struct("centrality", "item")).alias("lead"))
    members = stored(members.join(leads, "signature").select("signature", "item", "lead"), "led")
    stars = compared(members.where("item <> lead").select(F.col("lead").alias("a"), F.col("item").alias("b")))
    links = stars.where("alike").select("a", "b")
    groups = connected_components(links)

    placed = members.join(groups, members["item"] == groups["node"], "left").select("signature", "item", "lead", F.coalesce("component", "item").alias("component"))
    home = F.max(F.when(F.col("item") == F.col("lead"), F.col("component"))).alias("home")
    split = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("item").alias("n"), home).where("x <> y and n > 2")
    apart = (placed.where("item <> lead").join(split.select("signature", "home"), "signature")
             .select("lead", "item", "component", (F.col("component") != F.col("home")).alias("stray")).distinct())
    told = stored(_differences(apart, contents, elements), "telling-elements")
    one, other = told.where("stray").alias("one"), told.alias("other")
    shared = (F.col("one.excess") + F.col("other.excess")) / 2 + elements.blanks - 1e-6
    enough = (F.col("one.rank") >= shared) & (F.col("other.rank") >= shared)
    pairs = one.join(other, (F.col("one.lead") == F.col("other.lead")) & (F.col("one.element") == F.col("other.element"))
                     & (F.col("one.component") != F.col("other.component")) & enough
                     & (~F.col("other.stray") | (F.col("one.item") < F.col("other.item"))))
    ends = [F.col("one.item"), F.col("other.item")]
    more = compared(pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))).where("alike").select("a", "b")
    return groups if more.isEmpty() else connected_components(links.unionByName(more))
