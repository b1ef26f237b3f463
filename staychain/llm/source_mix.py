"""Mixing sources to target weights, spread evenly over the whole mix.

Slots of the mix are mapped to sources by a golden-ratio sequence, whose points
fill the range 0 to 1 evenly from the first on, through the sources' cumulative
shares. A source's shuffled text is cut into blocks of equal numbers of words, and
its n-th block goes to its n-th slot. All steps are DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staychain.llm.running import with_running_total
from staychain.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
# The golden ratio's fraction in units of 1 / PERIOD; odd, so that PERIOD slots have as many different points.
PERIOD, GOLDEN = 2**31, 1327217885
CELLS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row for each source: its number, size in words, and target.

    ``weights`` go to the sources in order of their names (by code point, null last),
    over and over. The targets add up to ``share`` times all words. None exceeds
    ``most`` times its source's size; what is cut off goes to the others by weight.
    """
    if not 0 < share <= most:
        raise ValueError("share must be above 0 and at most the largest repetition")
    named = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(named) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    in_order = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # With all sources of a lower limit at that limit, this much is left for each unit of weight;
    # the first source that this keeps within its limit sets the level for all after it.
    level = (share * F.sum("source_size").over(in_order) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", number).withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", level).withColumn("common", F.first(free, ignorenulls=True).over(in_order))
            .select("source", "number", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target")))


def mix_plan(sizes: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, block: int = 1024) -> DataFrame:
    """Which words of which rows stand at which slot of the mix.

    ``sizes`` has row (long, unique), doc_id, source and size (words). Returns its
    columns with source_size, target, slot, first_word (from 0) and words; a row that
    is taken in several pieces or more than once has several rows, one that is not
    taken has one with null slot and 0 words. The order of a source's rows depends on
    doc_id and size alone. Sources without words have the target 0.
    """
    targets = stored(source_targets(sizes, weights, share, most).withColumn("quota", F.round("target").cast("long")), "mix-targets")
    totals = targets.agg(F.sum(F.ceil(F.col("quota") / block)), F.sum("quota")).first()
    slots, words = int(totals[0] or 0), int(totals[1] or 0)
    rows = sizes.count()

    shares = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("quota").over(shares) / F.lit(float(max(words, 1)))
    ranges = (targets.select(F.col("number").alias("of"), "quota", high.alias("high")).where("quota > 0")
              .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("of")), F.lit(0.0)))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    point = (F.col("id") % PERIOD * GOLDEN % PERIOD) / PERIOD
    drawn = (sizes.sparkSession.range(slots).withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(ranges, "cell").where("low <= point and point < high").select("id", "of"))
    drawn = with_running_total(drawn, "of", F.floor(F.col("id") / (math.isqrt(slots) + 1)), [F.col("id")], F.lit(1), "nth")

    known = targets.withColumnRenamed("source", "_source")
    placed = sizes.join(known, sizes["source"].eqNullSafe(known["_source"])).drop("_source")
    shuffled = F.xxhash64("doc_id", "size")
    placed = with_running_total(placed, "number", F.pmod(shuffled, F.lit(math.isqrt(rows) + 1)), [shuffled, F.col("row")], F.col("size"), "at")
    # The quota is taken from the source's text in this order, from its start again when it ends.
    rounds = F.when((F.col("size") > 0) & (F.col("at") < F.col("quota")),
                    F.sequence(F.lit(0), F.floor((F.col("quota") - F.col("at") - 1) / F.col("source_size"))))
    taken = placed.withColumn("round", F.explode_outer(rounds)).withColumn("start", F.col("at") + F.col("round") * F.col("source_size"))
    taken = taken.withColumn("end", F.least(F.col("start") + F.col("size"), "quota"))
    taken = taken.withColumn("nth", F.explode_outer(F.when(F.col("start").isNotNull(), F.sequence(
        F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))))
    first, last = F.greatest("start", F.col("nth") * block), F.least("end", (F.col("nth") + 1) * block)
    order = drawn.select("of", F.col("nth").alias("_nth"), "id")
    joined = taken.join(order, (taken["number"] == order["of"]) & (taken["nth"] == order["_nth"]), "left")
    # The sequence may give a source a few slots less than it has blocks; those go to the end.
    slot = F.when(F.col("nth").isNotNull(), F.coalesce("id", F.lit(slots) + F.col("nth")))
    return joined.select("row", "doc_id", "source", "size", "source_size", "target", slot.alias("slot"),
                         (first - F.col("start")).alias("first_word"), F.coalesce(last - first, F.lit(0)).cast("long").alias("words"))


def mixed_texts(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, block: int = 1024) -> DataFrame:
    """The mix itself: the pieces of ``docs`` (doc_id, text, source, others) in a row each.

    Every piece has the columns of its document, with text cut to the piece, and slot
    and first_word; sorted by these it is the mix. Existing columns of these names are
    replaced. Null texts and those without words are in no mix.
    """
    columns = [c for c in docs.columns if c not in ("slot", "first_word")]
    numbered = stored(docs.select(*columns, F.monotonically_increasing_id().alias("_row")), "numbered-documents")
    sizes = numbered.select(F.col("_row").alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    plan = mix_plan(stored(sizes, "document-sizes"), weights, share, most, block).where("words > 0")
    plan = plan.select(F.col("row").alias("_row"), "slot", "first_word", "words")
    pieces = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    text = F.array_join(F.slice(pieces, F.col("first_word").cast("int") + 1, F.col("words").cast("int")), "")
    return numbered.join(plan, "_row").select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in columns], "slot", "first_word")


def run_source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words a mix of all sources of ``documents`` takes from each document.

    Sources weigh 3, 1 and 2 in turn and give one and a half times all words together.
    """
    docs = read_table(spark, source, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")), "document-sizes")
    plan = mix_plan(sizes, [3, 1, 2])
    return (plan.groupBy("row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot"))
