"""Vectors of equal label that are nearly parallel, found exactly.

On the unit sphere, a cosine of c is a distance of r = sqrt(2 - 2c). Each vector belongs
to the cell of its nearest pivot. If x and y are within r, then by the triangle
inequality x is at most 2r further from y's pivot than from its own; only to such cells
is x copied. Cells are joined on their own, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.llm.components import connected_components
from staychain.llm.tables import read_table, stored

# Vectors for each pivot, the most pivots, and vectors of each side that a task compares at a time.
CELL_ROWS, MAX_PIVOTS, BLOCK_ROWS = 8192, 256, 2048


def unit_rows(vectors: list) -> np.ndarray:
    rows = np.array([np.asarray(v, float) for v in vectors])
    # The largest component is divided out first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few pairs (row, column) of a matrix of links that connect all that its links connect."""
    out, rows_left = [], linked.any(axis=1)
    columns_left = linked.any(axis=0)
    while rows_left.any():
        first = int(np.flatnonzero(rows_left)[0])
        rows_left[first] = False
        front, by = np.flatnonzero(linked[first] & columns_left), first
        out += [(by, int(c)) for c in front]
        # A column reached by an earlier group ties the two together.
        old = np.flatnonzero(linked[first] & ~columns_left)
        out += [(by, int(c)) for c in old[:1]]
        columns_left[front] = False
        while len(front):
            reached = np.flatnonzero(linked[:, front].any(axis=1) & rows_left)
            out += [(int(r), int(front[linked[r, front].argmax()])) for r in reached]
            rows_left[reached] = False
            front = np.flatnonzero(linked[reached].any(axis=0) & columns_left) if len(reached) else reached
            out += [(int(reached[linked[reached, c].argmax()]), int(c)) for c in front]
            columns_left[front] = False
    return out


def _cells(vectors: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """(node, copies, label, vector, home, cell): each vector in its own cell, and copied to later ones in reach."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                rows = unit_rows(batch.column("vector").to_pylist())
                away = np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))
                home = away.argmin(axis=1)
                near = away <= away.min(axis=1)[:, None] + 2 * radius + 1e-6
                near &= np.arange(len(pivots)) >= home[:, None]
                row, cell = np.nonzero(near)
                take = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*take.columns, pa.array(home[row] == cell), pa.array(cell)], [*batch.schema.names, "home", "cell"])

    return vectors.mapInArrow(convert, "node long, copies long, label string, vector array<double>, home boolean, cell long")


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and their cosine in double precision is
    ``least`` or more. n_links counts the other rows linked directly, component_id is the
    smallest vec_id that links lead to, and kept marks the row that has it. Equal vectors
    are compared once for all. Vectors that are null, empty, zero, or hold null or
    non-finite values, and rows without a label, link with nothing. Vectors of different
    length do not link. Rows without a vec_id link like others but name no component.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda v: v != 0)
    # Vectors of one length meet under a label of their own.
    label = F.when(F.coalesce(usable, F.lit(False)), F.concat_ws(":", F.size("vector").cast("string"), "label"))
    rows = rows.select("vec_id", "vector", label.alias("label"))
    distinct = rows.where("label is not null").groupBy("label", "vector").agg(F.count("label").alias("copies"), F.min("vec_id").alias("least_id"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    links, counts = None, None
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        same = distinct.where(F.size("vector") == length).select("node", "copies", "label", "vector")
        total = same.count()
        chosen = same.orderBy(F.xxhash64("vector")).limit(min(MAX_PIVOTS, -(-total // CELL_ROWS))).select("vector").collect()
        placed = stored(_cells(same, unit_rows([r.vector for r in chosen]), (2 - 2 * least) ** 0.5), "cells")
        # A cell of n own vectors and m in all is split into n / BLOCK_ROWS times m / BLOCK_ROWS comparisons.
        sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count_if("home") / BLOCK_ROWS).alias("own"), F.ceil(F.count("cell") / BLOCK_ROWS).alias("all"))
        dealt = placed.join(sizes.where("own > 0"), ["label", "cell"])
        part = lambda n, salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        left = dealt.where("home").withColumn("x", part("own", 1)).withColumn("y", every("all")).withColumn("side", F.lit(0))
        right = dealt.withColumn("y", part("all", 2)).withColumn("x", every("own")).withColumn("side", F.lit(1))

        def compare(group: pd.DataFrame) -> pd.DataFrame:
            a, b = group[group.side == 0], group[group.side == 1]
            none = pd.DataFrame({"a": [], "b": [], "n": []}).astype("int64")
            if not len(a) or not len(b):
                return none
            linked = unit_rows(a.vector.tolist()) @ unit_rows(b.vector.tolist()).T >= least
            x, y = a.node.to_numpy(), b.node.to_numpy()
            # Two vectors of the cell itself meet twice; the one with the smaller number leads.
            linked &= (x[:, None] < y[None, :]) | ~b.home.to_numpy()[None, :]
            if not linked.any():
                return none
            counted = [(x, linked @ b.copies.to_numpy()), (y, a.copies.to_numpy() @ linked)]
            pairs = np.array(spanning_links(linked))
            out = [pd.DataFrame({"a": x[pairs[:, 0]], "b": y[pairs[:, 1]], "n": 0})]
            out += [pd.DataFrame({"a": nodes, "b": nodes, "n": n})[n > 0] for nodes, n in counted]
            return pd.concat(out)

        found = left.unionByName(right).groupBy("label", "cell", "x", "y").applyInPandas(compare, "a long, b long, n long")
        found = stored(found, "vector-links")
        links = found.where("a <> b") if links is None else links.unionByName(found.where("a <> b"))
        counts = found.where("a = b") if counts is None else counts.unionByName(found.where("a = b"))

    empty = spark.createDataFrame([], "a long, b long, n long")
    groups = connected_components(empty if links is None else links)
    others = (empty if counts is None else counts).groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("others"))
    known = (distinct.join(groups, "node", "left").join(others, F.col("node") == F.col("counted"), "left")
             .withColumn("component", F.coalesce("component", "node")))
    least_ids = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = known.join(least_ids, "component").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.join(known, (rows["label"] == known["_label"]) & (rows["vector"] == known["_vector"]), "left")
    component = F.when(F.col("_label").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def run_near_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicates among ``embeddings`` of the same label."""
    return near_vectors(read_table(spark, source, "embeddings"))
