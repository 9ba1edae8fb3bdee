"""Near-duplicates by SimHash fingerprints, searched with BK-trees.

Documents with the same 64-bit fingerprint are one point. Two points within
the radius agree in whole blocks of bits, so each point is sent to one shard
for every choice of blocks, and a BK-tree over each shard finds all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.components import connected_components
from salesloom.llm.storage import staged

BITS = 64
#: Shingles whose bits are counted at once.
COUNTED = 65_536


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z are lowered, words are runs without ASCII white space, and every run of
    ``words`` words is hashed with XXH64 (seed 42), repeats included. A bit is
    set when more than half the hashes have it. A text with fewer words is one
    run; one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    spans = map(slice, starts[: len(tokens) - width + 1].tolist(), ends[width - 1:].tolist())
    n = len(tokens) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), ">u8", n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, COUNTED):
        part = hashes[i:i + COUNTED]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


class BKTree:
    """Fingerprints with the component each belongs to.

    A child hangs on its parent by their Hamming distance, so a search within
    a radius follows only edges that differ from the distance at hand by no
    more. Subtrees known to lie in the searcher's own component are skipped:
    another link into it would tell nothing new.
    """

    def __init__(self, radius: int) -> None:
        self.radius = radius
        self.nodes: list[tuple[int, dict[int, int]]] = []
        self.parent: list[int] = []
        #: A member of the component that a node's whole subtree is in, or -1.
        self.same: list[int] = []

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def add(self, value: int) -> None:
        """Link ``value`` to everything within the radius, then insert it."""
        new, radius = len(self.nodes), self.radius
        nodes, parent, same, root = self.nodes, self.parent, self.same, self.root
        parent.append(new)
        todo = [0] if new else []
        while todo:
            i = todo.pop()
            if same[i] >= 0 and root(same[i]) == root(new):
                continue
            at, children = nodes[i]
            distance = (at ^ value).bit_count()
            if distance <= radius:
                a, b = root(i), root(new)
                parent[max(a, b)] = min(a, b)
            for d, child in children.items():
                if -radius <= d - distance <= radius:
                    todo.append(child)
        i = 0
        while new:
            if same[i] >= 0 and root(same[i]) != root(new):
                same[i] = -1
            at, children = nodes[i]
            distance = (at ^ value).bit_count()
            if distance not in children:
                children[distance] = new
                break
            i = children[distance]
        nodes.append((value, {}))
        same.append(new)


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fp"])
    return run


def _tree_links(radius: int):
    """Links of every shard in a partition sorted by shard, as stars around the
    smallest id of each component found there."""
    def links(fps: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tree = BKTree(radius)
        for value in fps.view(np.uint64).tolist():
            tree.add(value)
        roots = np.fromiter(map(tree.root, range(len(ids))), np.int64, len(ids))
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, roots, ids)
        centre = least[roots]
        return ids[ids != centre], centre[ids != centre]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in _and_end(batches):
            found: list[tuple[np.ndarray, np.ndarray]] = []
            columns = None if batch is None else np.stack([c.to_numpy() for c in batch.columns])
            if columns is not None and not columns.shape[1]:
                continue
            if kept is not None:
                columns = kept if columns is None else np.concatenate([kept, columns], axis=1)
            if columns is None:
                return
            change = np.flatnonzero((np.diff(columns[:3], axis=1) != 0).any(axis=0)) + 1
            bounds = np.concatenate(([0], change, [columns.shape[1]]))
            whole = len(bounds) - 1 if batch is None else len(bounds) - 2
            for k in np.flatnonzero(np.diff(bounds)[:whole] > 1):
                found.append(links(*columns[3:, bounds[k]:bounds[k + 1]]))
            kept = columns[:, bounds[whole]:]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def shard_masks(radius: int) -> list[int]:
    """Bit masks of which one at least has no differing bit in any two
    fingerprints within the radius: the bits fall into radius + 2 blocks, of
    which two stay equal."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_duplicates(
    docs: DataFrame, words: int = 4, radius: int = 4, tree_size: int = 50_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Groups of documents joined by chains of fingerprints that differ in at
    most ``radius`` bits.

    One row per input row: doc_id, fingerprint (16 hex digits), component_id
    (the smallest id in the group). Null and empty texts have fingerprint 0.
    Rows without an id get their group's smallest id, null if it has none.

    A shard with more than ``tree_size`` fingerprints is split, and every two
    of its parts get a tree of their own, so no task grows with the corpus.
    """
    prints = staged(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(_fingerprints(words), "doc_id long, fp long"), "fingerprints")
    points = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "fingerprint-points")

    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(radius)]
    shards = points.where("id is not null").select(
        "fp", "id", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "bits"))
    parts = staged(
        shards.groupBy("mask", "bits").count().where(F.col("count") > tree_size)
        .select("mask", "bits", F.ceil(F.col("count") * 2 / tree_size).alias("parts")), "crowded-shards")
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    placed = shards.join(parts, ["mask", "bits"], "left").select(
        F.col("mask").cast("long").alias("mask"), "bits", F.explode(
            F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("part"), "fp", "id")
    links = (
        placed.repartition("mask", "bits", "part").sortWithinPartitions("mask", "bits", "part", "fp")
        .mapInArrow(_tree_links(radius), "a long, b long"))
    roots = connected_components(links)
    groups = points.join(roots, F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("root", "id").alias("component_id"))
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
