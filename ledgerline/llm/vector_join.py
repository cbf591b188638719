"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``least`` lie within a distance epsilon
of each other.  Vectors are sorted by the grid cells, epsilon wide, of their
leading principal coordinates, and the sequence is cut into blocks.  Two blocks
are joined only if the boxes around their coordinates come within epsilon.  The
join halves the blocks again and again, leaves out intervals whose boxes are
further apart, and compares what remains in double precision.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linking import LocalGroups, checkpointed, components, hash_share
from ledgerline.llm.storage import read_whole, write_new
from ledgerline.session import run_folder

BLOCK_ROWS = 4096
LEAF_ROWS = 512
AXES = 8
AXES_SAMPLE = 5000


def leading_axes(sample: np.ndarray, n: int = AXES) -> np.ndarray:
    """The n directions in which unit vectors vary most, as columns."""
    if len(sample) < 2:
        return np.eye(sample.shape[1])[:, :n]
    return np.linalg.eigh(np.cov(sample, rowvar=False).reshape(sample.shape[1], -1))[1][:, ::-1][:, :n]


def _units(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of unit length; shorter vectors end in zeros."""
    out = np.zeros((len(lists), width))
    sizes = np.array([len(x) for x in lists.to_pylist()]) if len(lists) else np.zeros(0, int)
    flat = np.concatenate([np.zeros(0), lists.flatten().to_numpy(zero_copy_only=False)]) if isinstance(lists, pa.Array) \
        else np.concatenate([np.zeros(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks)])
    out[np.arange(width) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


class Block:
    """A run of the sequence: node ids, copies of each vector, unit vectors and their leading coordinates."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, units: np.ndarray, places: np.ndarray):
        self.nodes, self.copies, self.units, self.places = nodes, copies, units, places

    def save(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, nodes=self.nodes, copies=self.copies, units=self.units, places=self.places)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Block:
        with np.load(io.BytesIO(data)) as parts:
            return cls(parts["nodes"], parts["copies"], parts["units"], parts["places"])


def join_intervals(a: Block, b: Block, least: float, found) -> None:
    """Call ``found(i, j)`` with positions of pairs at or above ``least``, in batches of at most LEAF_ROWS squared."""
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def join(i: int, i_end: int, j: int, j_end: int) -> None:
        x, y = a.places[i:i_end], b.places[j:j_end]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if (gap * gap).sum() > reach * reach:
            return
        if max(i_end - i, j_end - j) <= LEAF_ROWS:
            u, v = np.nonzero(a.units[i:i_end] @ b.units[j:j_end].T >= least)
            if len(u):
                found(u + i, v + j)
        elif i_end - i >= j_end - j:
            half = (i + i_end) // 2
            join(i, half, j, j_end)
            join(half, i_end, j, j_end)
        else:
            half = (j + j_end) // 2
            join(i, i_end, j, half)
            join(i, i_end, half, j_end)

    join(0, len(a.nodes), 0, len(b.nodes))


def join_blocks(a: Block, b: Block, least: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, links, root) for each vector with links between two blocks, or within one if ``same``.

    Links count the copies of the other vectors; root is the first node of what the links connect.
    """
    n = len(a.nodes)
    nodes = a.nodes if same else np.concatenate([a.nodes, b.nodes])
    links, sets = np.zeros(len(nodes), dtype=np.int64), LocalGroups(len(nodes))

    def found(i: np.ndarray, j: np.ndarray) -> None:
        if same:
            i, j = i[i != j], j[i != j]
        np.add.at(links, i, b.copies[j])
        if not same:
            np.add.at(links, j + n, a.copies[i])
        sets.link(i, j if same else j + n)

    join_intervals(a, b, least, found)
    hit = np.flatnonzero(links)
    return nodes[hit], links[hit], nodes[sets.root[hit]]


def _block_table(distinct: DataFrame, least: float) -> DataFrame:
    """Sort the vectors in epsilon grid order and save them in blocks: (block, file, low, high)."""
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = distinct.where(hash_share(AXES_SAMPLE / max(1, n), "node")).select("vector").toArrow()
    axes = leading_axes(_units(sample["vector"], width or 1))
    cell = max(1e-6, math.sqrt(max(0.0, 2 - 2 * least)))
    folder = run_folder(distinct.sparkSession, "vector_blocks")

    def place(batches):
        for batch in batches:
            at = np.floor(_units(batch["vector"], width) @ axes / cell).astype(np.int32)
            cells = pa.ListArray.from_arrays(np.arange(0, at.size + 1, at.shape[1], dtype=np.int32), at.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cells"])

    def save(batches):
        kept: list[pa.RecordBatch] = []
        for batch in [*batches, None]:
            if batch is not None:
                kept.append(batch)
            while kept and (batch is None or sum(x.num_rows for x in kept) >= 2 * BLOCK_ROWS):
                table = pa.Table.from_batches(kept)
                own, rest = (table, table.slice(table.num_rows)) if table.num_rows < 2 * BLOCK_ROWS else \
                    (table.slice(0, BLOCK_ROWS), table.slice(BLOCK_ROWS))
                kept = rest.to_batches() if rest.num_rows else []
                if own.num_rows:
                    units = _units(own["vector"], width)
                    block = Block(own["node"].to_numpy(), own["copies"].to_numpy(), units, units @ axes)
                    yield pa.RecordBatch.from_pydict({
                        "file": [write_new(folder, ".vectors", [block.save()])],
                        "low": [block.places.min(axis=0).tolist()], "high": [block.places.max(axis=0).tolist()]})

    n_blocks = max(1, round(n / BLOCK_ROWS))
    ordered = (distinct.mapInArrow(place, "node long, first_id long, copies long, vector array<double>, cells array<int>")
               .select("node", "copies", "vector", "cells").repartitionByRange(n_blocks, "cells", "node")
               .coalesce(n_blocks).sortWithinPartitions("cells", "node"))
    saved = ordered.select("node", "copies", "vector").mapInArrow(save, "file string, low array<double>, high array<double>")
    return checkpointed(saved)


def close_vectors(distinct: DataFrame, least: float) -> DataFrame:
    """(node, links, root) parts over all pairs of blocks of ``distinct`` (node, first_id, copies, vector)."""
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    blocks = _block_table(distinct, least)
    # blocks whose first coordinates come within reach share one of these cells
    cell = lambda x: F.floor(x / max(reach, 1e-6))
    first, last = cell(F.get("low", F.lit(0))), cell(F.get("high", F.lit(0)))
    a = blocks.select(F.struct("file", "low", "high").alias("a"), F.explode(F.sequence(first, last)).alias("cell"))
    b = blocks.select(F.struct("file", "low", "high").alias("b"), F.explode(F.sequence(first - 1, last + 1)).alias("cell"))
    apart = F.zip_with(F.arrays_zip("a.low", "a.high"), F.arrays_zip("b.low", "b.high"), lambda x, y: F.greatest(
        F.lit(0.0), x["low"] - y["high"], y["low"] - x["high"]))
    distance = F.aggregate(apart, F.lit(0.0), lambda s, x: s + x * x)
    pairs = checkpointed(a.join(b, "cell").where("a.file <= b.file").where(distance <= reach * reach)
                         .select(F.col("a.file").alias("a"), F.col("b.file").alias("b")).distinct())

    def run(batches):
        for batch in batches:
            name, block = None, None
            for a, b in sorted(zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)):
                if a != name:
                    name, block = a, Block.load(read_whole(a))
                other = block if a == b else Block.load(read_whole(b))
                parts = join_blocks(block, other, least, a == b)
                yield pa.RecordBatch.from_arrays([*map(pa.array, parts)], ["node", "links", "root"])

    # the rows are few but each is much work, so the number of tasks follows their count
    tasks = max(1, pairs.count() // 2)
    return checkpointed(pairs.repartition(tasks, "a", "b").mapInArrow(run, "node long, links long, root long"))


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links and component_id for each row of ``vectors`` (vec_id, embedding).

    Rows are linked where their cosine is at least ``least``.  n_links counts
    the other rows linked directly; component_id is the smallest vec_id that
    links reach, the row's own included.  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing.  Where lengths differ, the
    shorter vector is taken to end in zeros.  Repeated rows link with each other.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = checkpointed(vectors.select("vec_id", vector.alias("vector")).withColumn("vector", F.when(usable, F.col("vector")))
                        .withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")}))
    # equal vectors are compared once; ids are given before the checkpoint and stay as written there
    distinct = checkpointed(
        rows.where("vector is not null").groupBy("h1", "h2")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()))
    parts = close_vectors(distinct.select("node", F.col("first_id").cast("long").alias("first_id"), "copies", "vector"), least)
    links = parts.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(parts, "node", "root")
    named = (distinct.select("node", "h1", "h2", "first_id", "copies").join(links, "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = checkpointed(named)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = checkpointed(named.join(smallest, "component").select(
        "h1", "h2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("vec_id", F.when(F.col("vector").isNotNull(), F.col("h1")).alias("h1"), "h2")
            .join(known, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
