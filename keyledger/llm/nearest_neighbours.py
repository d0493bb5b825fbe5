"""Approximate nearest neighbours with a graph built by NN-descent and greedy search.

Equal vectors are one node.  First neighbours come from several random
divisions of all nodes into blocks, in which distances are computed exactly.
NN-descent then improves them: a neighbour of a neighbour is likely a
neighbour, so every node introduces its neighbours, in both directions, to
each other, and all keep the nearest they have met.  A query walks the
graph: it looks at the neighbours of the nearest nodes found so far until
none of them is new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.sources.storage import materialize, run_folder

#: Neighbours of a node in the graph, and how many new ones an introduction passes on to each.
DEGREE, PASSED_ON = 24, 6

#: Random divisions into blocks of about this many nodes, and rounds of introductions after them.
DIVISIONS, BLOCK_NODES, ROUNDS = 12, 1024, 3

#: Nearest nodes that a query keeps and expands.
BEAM = 160

#: Vectors from which the planes that divide nodes are chosen.
PLANE_SAMPLE = 20_000

_NEAR = "node long, ids array<long>, far array<float>"


def _lists(values: np.ndarray, size: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, size, dtype=np.int32)), pa.array(values.ravel()))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _planes(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A random plane and a median for each level, so that about half of the sample lies on either side."""
    planes = rng.standard_normal((sample.shape[1], depth)).astype(np.float32)
    planes = np.linalg.qr(planes)[0] if depth <= len(planes) else planes
    return planes, np.median(sample @ planes, axis=0) if len(sample) else np.zeros(depth)


def _first_neighbours(nodes: DataFrame, size: int, count: int) -> DataFrame:
    """Neighbours within the blocks of all divisions: node, ids, far."""
    rng, depth = np.random.default_rng(5), max(0, int(np.ceil(np.log2(max(count, 1) / BLOCK_NODES))))
    rows = nodes.orderBy(F.xxhash64("node")).limit(PLANE_SAMPLE).select("vec").toArrow().column(0).combine_chunks()
    sample = _matrix(rows, size).astype(np.float32)
    divisions = [_planes(sample, depth, rng) for _ in range(DIVISIONS)]

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vec"), size)
            for k, (planes, middle) in enumerate(divisions):
                block = ((x @ planes > middle) << np.arange(depth)).sum(axis=1) * DIVISIONS + k
                yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), *batch.columns], names=["block", *batch.schema.names])

    def within(table: pa.Table) -> pa.Table:
        ids, x = table.column("node").to_numpy(), _matrix(table.column("vec").combine_chunks(), size)
        near = min(DEGREE, len(ids) - 1)
        norm, picked, far = (x * x).sum(axis=1), [], []
        for a in range(0, len(ids), 512):
            d = norm[a : a + 512, None] + norm - 2 * x[a : a + 512] @ x.T
            d[np.arange(len(d)), np.arange(a, a + len(d))] = np.inf
            at = np.argpartition(d, near - 1, axis=1)[:, :near] if near else np.zeros((len(d), 0), np.int64)
            picked.append(ids[at])
            far.append(np.take_along_axis(d, at, axis=1))
        columns = [pa.array(ids), *[pa.array(list(np.concatenate(c)), pa.list_(t)) for c, t in ((picked, pa.int64()), (far, pa.float32()))]]
        return pa.table(columns, names=["node", "ids", "far"])

    blocks = nodes.mapInArrow(divide, "block long, node long, vec array<float>")
    # A block that clustered vectors overfill is dealt out to several.
    parts = blocks.groupBy("block").agg(F.ceil(F.count("*") / (2 * BLOCK_NODES)).alias("parts"))
    dealt = blocks.join(F.broadcast(parts), "block").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    return dealt.select("block", "part", "node", "vec").groupBy("block", "part").applyInArrow(lambda t: within(t), _NEAR)


def _nearest(offers: DataFrame) -> DataFrame:
    """The nearest distinct ones of all neighbours offered to a node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, far = [], []
            for i, d in zip(batch.column("ids"), batch.column("far")):
                i, first = np.unique(i.values.to_numpy(), return_index=True)
                d = d.values.to_numpy()[first]
                order = np.argsort(d, kind="stable")[:DEGREE]
                ids.append(i[order])
                far.append(d[order])
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(ids, pa.list_(pa.int64())), pa.array(far, pa.list_(pa.float32()))], names=["node", "ids", "far"])

    flat = lambda c: F.flatten(F.collect_list(c)).alias(c)
    return offers.groupBy("node").agg(flat("ids"), flat("far")).mapInArrow(run, _NEAR)


def _introduced(graph: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """What neighbours of one node, in both directions, learn about each other: node, ids, far."""
    edges = graph.select("node", F.explode(F.arrays_zip("ids", "far")).alias("to")).select("node", F.col("to.ids").alias("other"), F.col("to.far").alias("far"))
    nth = F.row_number().over(Window.partitionBy("other").orderBy("far", "node"))
    back = edges.withColumn("nth", nth).where(F.col("nth") <= DEGREE).select(F.col("other").alias("node"), F.col("node").alias("other"))
    known = edges.select("node", "other").union(back).distinct()
    met = known.join(nodes.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.collect_list(F.struct("other", "vec")).alias("met"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 512):
                met = batch.column("met").slice(a, 512)
                counts, flat = met.value_lengths().to_numpy(), met.flatten()
                inside = np.arange(2 * DEGREE) < counts[:, None]
                ids = np.full(inside.shape, -1, dtype=np.int64)
                ids[inside] = flat.field("other").to_numpy()
                x = np.zeros((*inside.shape, size), np.float32)
                x[inside] = _matrix(flat.field("vec"), size)
                norm = np.where(inside, (x * x).sum(axis=2), np.inf)
                with np.errstate(invalid="ignore"):
                    d = norm[:, :, None] + norm[:, None, :] - 2 * x @ x.transpose(0, 2, 1)
                d[:, np.arange(2 * DEGREE), np.arange(2 * DEGREE)] = np.inf
                at = np.argpartition(d, PASSED_ON, axis=2)[:, :, :PASSED_ON]
                far, other = np.take_along_axis(d, at, axis=2)[inside], ids[np.arange(len(ids))[:, None, None], at][inside]
                good = np.isfinite(far).all(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[inside][good]), _lists(other[good], PASSED_ON), _lists(far[good], PASSED_ON)], names=["node", "ids", "far"])

    return met.select("met").mapInArrow(run, _NEAR)


def neighbour_graph(nodes: DataFrame, size: int) -> DataFrame:
    """For each node (node, vec with ``size`` floats) its nearest others as far as found: node, ids, far (squared)."""
    folder = run_folder(nodes.sparkSession, "neighbours")
    graph = materialize(_nearest(_first_neighbours(nodes, size, nodes.count())), f"{folder}/blocks")
    for k in range(ROUNDS):
        graph = materialize(_nearest(graph.union(_introduced(graph, nodes, size))), f"{folder}/round-{k}")
    return graph


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Greedy walks from each query's own node (query, node): query, node, far (Euclidean distance)."""
    there = queries.join(nodes, "node").select("query", F.col("vec").alias("mine"))
    gap = F.zip_with("mine", "vec", lambda a, b: (a.cast("double") - b.cast("double")) * (a.cast("double") - b.cast("double")))
    far = F.sqrt(F.aggregate(gap, F.lit(0.0), lambda total, x: total + x)).alias("far")
    measured = lambda pairs: pairs.join(nodes, "node").join(there, "query").select("query", "node", far)
    best = measured(queries.select("query", "node")).withColumn("open", F.lit(True)).checkpoint()
    while not (open_ := best.where("open")).isEmpty():
        seen = best.select("query", "node")
        next_ = open_.join(graph, "node").select("query", F.explode("ids").alias("node")).distinct().join(seen, ["query", "node"], "left_anti")
        all_ = best.withColumn("open", F.lit(False)).union(measured(next_).withColumn("open", F.lit(True)))
        nth = F.row_number().over(Window.partitionBy("query").orderBy("far", "node"))
        best = all_.withColumn("nth", nth).where(F.col("nth") <= BEAM).drop("nth").checkpoint()
    return best.drop("open")


def nearest(vectors: DataFrame, asked: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each id in ``asked`` (vec_id), itself left out.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    in double precision; ties go to the smaller id.  Vectors that are null,
    zero, of another length than most or hold a null, infinite or undefined
    number take no part, nor do null ids; repeated rows count once.  Fewer
    rows than ``k`` are all returned.
    """
    fine = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vec", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vec")).where(F.col("vec_id").isNotNull() & fine)
    length = rows.groupBy(F.size("vec").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size = length.size if length else 1
    rows = rows.where(F.size("vec") == size).withColumn("same", F.xxhash64("vec")).dropDuplicates(["vec_id"])
    nodes = materialize(rows.groupBy("same").agg(F.any_value("vec").alias("vec")).withColumnRenamed("same", "node"), f"{run_folder(vectors.sparkSession, 'neighbours')}/nodes")
    ids = rows.select("same", "vec_id")
    queries = ids.join(asked.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    # Equal vectors have equal answers but for the query itself, so one walk serves them all.
    found = search(neighbour_graph(nodes, size), nodes, queries.select(F.col("same").alias("query"), F.col("same").alias("node")).distinct())
    nth = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    least = ids.withColumn("nth", nth).where(F.col("nth") <= k + 1).select(F.col("same").alias("node"), "vec_id")
    near = F.row_number().over(Window.partitionBy("query").orderBy("far", "vec_id"))
    answers = found.join(least, "node").withColumn("nth", near).where(F.col("nth") <= k + 1)
    own = queries.select(F.col("same").alias("query"), F.col("vec_id").alias("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("far", "vec_id"))
    others = answers.join(own, "query").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return others.select("query_id", "rank", "vec_id", F.col("far").alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
