"""Approximate nearest neighbours by NN-descent and greedy graph search.

A neighbour graph starts from the best neighbours inside blocks of vectors that
lie on the same sides of random planes.  Then each node brings its neighbours
together: neighbours of the same node are likely neighbours of each other, so
every member of such a group keeps those that beat its worst neighbour so far.
A few of these joins bring nearly every node its true neighbours.

A query walks the graph greedily: it looks at the neighbours of the best nodes it
knows and keeps the best of all.  Graph and walk compare vectors rounded to 16
bits, whose products are exact integers; the final order uses the original
vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .common import write_out

BLOCK = 2500  # vectors compared all with all at the start
STARTS = 5  # random partitions that start the graph
NEIGHBOURS = 40
REVERSE = 20  # nodes that have a node as neighbour, beside its own neighbours
ROUNDS = 3
WALKS = 4
EXPANDED = 30  # nodes whose neighbours a query looks at in one step


def _matrix(codes, width: int) -> np.ndarray:
    """Rows of codes as floats, in which sums of their products are exact."""
    return np.frombuffer(b"".join(codes), np.int16).reshape(-1, width).astype(float)


def _coded(nodes: DataFrame, width: int) -> DataFrame:
    """Add each vector's ``code`` of 16-bit integers, on one scale for all, and its ``sides`` of the random planes of each start."""
    size = F.array_max(F.transform("vec", F.abs))
    scale = nodes.agg(F.coalesce(F.percentile_approx(size, 0.99), F.lit(1.0)).cast("double"), F.count("*")).first()
    bits = max(0, ceil(log2(max(1, scale[1]) / BLOCK)))
    planes = np.random.default_rng(5).normal(size=(STARTS, width, bits))

    @F.pandas_udf("code binary, sides array<int>")
    def code(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "sides": []})
        x = np.stack(vectors.to_numpy()).astype(float)
        sides = np.stack([((x @ p > 0) << np.arange(bits)).sum(axis=1) for p in planes], axis=1).astype(np.int32)
        return pd.DataFrame({"code": [r.tobytes() for r in np.rint(np.clip(32767 * x / scale[0], -32767, 32767)).astype(np.int16)], "sides": list(sides)})

    return write_out(nodes.select("node", "vec", code("vec").alias("c")).select("node", "vec", "c.*"), "nodes")


def _best(near: Column, count: int = NEIGHBOURS) -> Column:
    """The ``count`` best of an array of (similarity, node)."""
    return F.slice(F.sort_array(F.array_distinct(near), asc=False), 1, count)


def _start(nodes: DataFrame, width: int) -> DataFrame:
    """Neighbours inside blocks of each random partition; large blocks are dealt into parts."""
    placed = nodes.select("node", "code", F.posexplode("sides").alias("start", "side"))
    sizes = placed.groupBy("start", "side").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = placed.join(sizes, ["start", "side"]).withColumn("part", F.pmod(F.xxhash64("node", "start"), "parts"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        x, ids = _matrix(block["code"], width), block["node"].to_numpy()
        kept = min(len(ids) - 1, NEIGHBOURS // 2)
        near = []
        for at in range(0, len(ids), 500):
            products = x[at : at + 500] @ x.T
            products[np.arange(len(products)), np.arange(at, at + len(products))] = -np.inf
            best = np.argpartition(-products, kept - 1, axis=1)[:, :kept] if kept else np.zeros((len(products), 0), int)
            near += zip(ids[best], np.take_along_axis(products, best, 1).astype(np.int64))
        return pd.DataFrame({"node": ids, "ids": [n[0] for n in near], "products": [n[1] for n in near]})

    lists = placed.groupBy("start", "side", "part").applyInPandas(compare, "node bigint, ids array<bigint>, products array<bigint>")
    near = F.transform(F.arrays_zip("products", "ids"), lambda p: F.struct(p["products"].alias("s"), p["ids"].alias("id")))
    return write_out(lists.groupBy("node").agg(_best(F.flatten(F.collect_list(near))).alias("near")), "graph")


def _introduce(width: int, kept: int = 10):
    """Compare the members of each group, and emit what beats a member's worst neighbour."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("members")
            members, bounds = groups.flatten(), groups.offsets.to_numpy() - groups.offsets[0].as_py()
            ids, worst = members.field("id").to_numpy(), members.field("worst").to_numpy()
            codes = _matrix(members.field("code").to_pylist(), width)
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a < 2:
                    continue
                x, own = codes[a:b], ids[a:b]
                products = x @ x.T
                products[own[:, None] == own] = -np.inf
                best = np.argpartition(-products, min(kept, b - a - 1) - 1, axis=1)[:, :kept]
                value = np.take_along_axis(products, best, 1)
                row, col = np.nonzero(value > worst[a:b, None])
                found.append((own[row], own[best[row, col]], value[row, col]))
            if found:
                node, other, value = map(np.concatenate, zip(*found))
                first = np.unique(np.stack([node, other]), axis=1, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(node[first]), pa.array(other[first]), pa.array(value[first].astype(np.int64))], ["node", "id", "s"])

    return compare


def build_graph(nodes: DataFrame, width: int) -> DataFrame:
    """The neighbour graph: for each ``node`` an array ``near`` of (similarity ``s``, node ``id``), best first."""
    graph = _start(nodes, width)
    for _ in range(ROUNDS):
        edges = graph.select("node", F.explode("near.id").alias("id"))
        some = Window.partitionBy("center").orderBy(F.xxhash64("id", "center"))
        back = edges.select(F.col("id").alias("center"), F.col("node").alias("id")).withColumn("n", F.row_number().over(some)).where(F.col("n") <= REVERSE)
        groups = edges.select(F.col("node").alias("center"), "id").union(back.select("center", "id")).distinct()
        worst = F.when(F.size("near") < NEIGHBOURS, F.lit(-(2**62))).otherwise(F.element_at("near", -1)["s"])
        known = nodes.select(F.col("node").alias("id"), "code").join(graph.select(F.col("node").alias("id"), worst.alias("worst")), "id")
        together = groups.join(known, "id").groupBy("center").agg(F.collect_list(F.struct("id", "worst", "code")).alias("members"))
        better = together.select("members").mapInArrow(_introduce(width), "node bigint, id bigint, s bigint")
        more = better.groupBy("node").agg(F.collect_list(F.struct("s", "id")).alias("more"))
        graph = write_out(graph.join(more, "node", "left").select("node", _best(F.concat("near", F.coalesce("more", F.array_except("near", "near")))).alias("near")), "graph")
    return graph


def _products(width: int):
    @F.pandas_udf("bigint")
    def product(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((_matrix(a, width) * _matrix(b, width)).sum(axis=1).astype(np.int64))

    return product


def walk(queries: DataFrame, nodes: DataFrame, graph: DataFrame, width: int, kept: int) -> DataFrame:
    """Greedy search from each query's own place in the graph; returns ``node`` and its ``kept`` best as ``near``."""
    known = nodes.select("node", "code")
    # Some nodes are in nobody's list; they are reached from the nodes in their own.
    edges = graph.select("node", F.explode("near").alias("e")).select("node", "e.id", "e.s")
    some = Window.partitionBy("id").orderBy(F.col("s").desc(), F.xxhash64("node", "id"))
    back = edges.withColumn("n", F.row_number().over(some)).where(F.col("n") <= NEIGHBOURS).select(F.col("id").alias("via"), F.col("node").alias("id"))
    links = edges.select(F.col("node").alias("via"), "id").union(back).groupBy("via").agg(F.collect_set("id").alias("id"))
    links = write_out(links, "links")
    pool = write_out(queries.join(graph, "node").withColumn("done", F.expr("cast(array() as array<bigint>)")), "pool")
    for _ in range(WALKS):
        ahead = F.slice(F.array_except("near.id", "done"), 1, EXPANDED)
        pool = pool.withColumn("ahead", ahead)
        steps = pool.select("node", F.explode("ahead").alias("via")).join(links, "via")
        met = steps.select("node", F.explode("id").alias("id")).where("node != id").distinct()
        pairs = met.join(known.withColumnsRenamed({"node": "id", "code": "there"}), "id").join(known, "node")
        found = pairs.select("node", F.struct(_products(width)("code", "there").alias("s"), "id").alias("e")).groupBy("node").agg(_best(F.collect_list("e"), kept).alias("found"))
        pool = write_out(pool.join(found, "node", "left").select(
            "node", _best(F.concat("near", F.coalesce("found", F.array_except("near", "near"))), kept).alias("near"), F.concat("done", "ahead").alias("done")), "pool")
    return pool.select("node", "near")


def nearest(vectors: DataFrame, is_query: Column, *, key: str = "vec_id", vector: str = "embedding", count: int = 20) -> DataFrame:
    """The ``count`` rows with the largest inner product for every row that ``is_query`` picks, itself left out.

    Returns ``query_id``, ``rank`` from 1, the key and ``score``, the inner product
    in double precision; ties go to the smaller key.  Vectors that are null, zero,
    of another length than most, or hold null or non-finite values take no part.
    Equal vectors share one place in the graph, and all of them can be found.
    """
    vec = F.col(vector).cast("array<double>")
    sound = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vec, lambda x: x != 0)
    rows = write_out(
        vectors.where(sound).select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(is_query, F.lit(False)).alias("asks"), vec.alias("vec")), "rows")
    width = (rows.agg(F.mode(F.size("vec"))).first() or [0])[0] or 0
    rows = rows.where(F.size("vec") == width)
    places = rows.groupBy("vec").agg(F.min("row").alias("node"))
    nodes = _coded(places, width)
    named = write_out(rows.join(nodes.select("vec", "node"), "vec").select("row", "key", "asks", "node"), "named")
    queries = named.where("asks")
    pool = walk(queries.select("node").distinct(), nodes, build_graph(nodes, width), width, 8 * count)
    # A query's own place holds its equals.  Of the rows at one place, the first few by key are enough.
    reached = pool.select("node", F.explode(F.array_append("near.id", F.col("node"))).alias("place"))
    exact = nodes.select("node", "vec")
    scored = reached.join(exact.withColumnsRenamed({"node": "place", "vec": "there"}), "place").join(exact, "node").select(
        "node", "place", F.aggregate(F.zip_with("vec", "there", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b).alias("score"))
    by_key = Window.partitionBy("node").orderBy(F.col("key").asc_nulls_last(), "row")
    members = named.withColumn("n", F.row_number().over(by_key)).where(F.col("n") <= count + 1).select(F.col("node").alias("place"), "key", "row")
    pairs = queries.select(F.col("row").alias("own"), F.col("key").alias("query_id"), "node").join(scored, "node").join(members, "place").where("row != own")
    order = Window.partitionBy("own").orderBy(F.col("score").desc(), F.col("key").asc_nulls_last(), "row")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", F.col("key").alias(key), "score")
