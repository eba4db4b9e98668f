"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree in all other of
``radius + same`` blocks of bits, so in at least ``same`` of them. Every choice
of so many blocks deals the distinct fingerprints into shards by those blocks'
bits, and two near fingerprints meet in at least one shard. A shard is searched
with a BK-tree: a node's children hang on edges that carry their Hamming
distance to it, and a search at distance ``d`` from a node follows only edges
from ``d - radius`` to ``d + radius``.

All trees of a task are built and searched together, one tree level at a time,
as arrays. A task returns a spanning forest of the links it finds, not all
pairs, and components join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.components import connected_components
from energy_ledger.llm.text import whole_texts
from energy_ledger.session import shared_table

#: Fingerprints in one tree. A larger shard is cut into parts, and each two parts meet in a task:
#: one as the tree, the other as searches.
TREE_SIZE = 20_000
#: Pairs of a search and a node that are looked at in one go, which bounds memory.
FRONTIER = 2_000_000


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``fingerprint`` (a signed long) of each text.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    bit is set if it is set in over half the shingles' XXH64 hashes, repeats
    included. A text with fewer words than a shingle is one shingle; a
    missing text or one without words has fingerprint zero.
    """

    def of_text(text: bytes) -> int:
        words = text.lower().split()
        if not words:
            return 0
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        size = min(shingle_words, len(words))
        line = b" ".join(words)
        spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], "<u8")
        counts = np.zeros(64, np.int64)
        for i in range(0, len(hashes), 1 << 16):
            part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
        return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [of_text(x.as_py()) for x in whole_texts(batch["text"]).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(of_batch, "doc_id long, fingerprint long")


def near_links(distinct: DataFrame, radius: int = 3, same: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    More blocks that have to be the ``same`` make more and smaller shards.
    """
    edges = np.linspace(0, 64, radius + same + 1).astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    choices = [signed(sum(x)) for x in combinations(masks, same)]
    shards = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(choices)))
    rows = distinct.select("fingerprint", F.explode(shards).alias("s")).select("s.choice", "s.bits", "fingerprint")
    large = rows.groupBy("choice", "bits").count().where(F.col("count") > TREE_SIZE)
    parts = F.coalesce(F.ceil(F.col("count") / TREE_SIZE), F.lit(1)).cast("int")
    rows = rows.join(large, ["choice", "bits"], "left").withColumn("parts", parts)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select(
        F.xxhash64("choice", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("shard"),
        "fingerprint",
        (F.col("own") <= F.col("other")).alias("member"),
        (F.col("own") >= F.col("other")).alias("searches"),
    )
    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(_forests(radius), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    The component is the smallest ``doc_id`` that links of at most ``radius``
    bits reach. Texts without words link like any others. Repeated rows are
    all returned. A row without ``doc_id`` links others but names no
    component, unless no document in it has one. Other columns are not read.
    """
    rows = shared_table(fingerprints(documents, shingle_words), "fingerprints")
    distinct = shared_table(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    nodes = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(nodes, "fingerprint")
    firsts = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = linked.join(firsts, "component").select("fingerprint", "component_id")
    known = distinct.join(linked, "fingerprint", "left")
    known = known.select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents with one of each group of near copies, that with the smallest ``doc_id``.

    All columns stay. Rows without ``doc_id`` can't be named as copies and stay.
    """
    found = near_duplicates(documents, shingle_words, radius)
    # Once the list is written, Spark knows its size and need not shuffle the texts for a short one.
    copies = shared_table(found.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def _forests(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
            shards = table["shard"].to_numpy()
            # The last shard of a batch may go on in the next one.
            cut = int(np.searchsorted(shards == shards[-1], True)) if len(shards) else 0
            yield forest(table.slice(0, cut), radius)
            left = table.slice(cut)
        if left is not None:
            yield forest(left, radius)

    return search


def forest(table: pa.Table, radius: int) -> pa.RecordBatch:
    """A spanning forest of the links within the shards of a sorted table."""
    shards, prints = table["shard"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
    sizes = np.diff(np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]]))) if len(shards) else np.zeros(0, int)
    keep = np.repeat(sizes > 1, sizes)
    shards, prints = shards[keep], prints[keep]
    member, searches = (np.flatnonzero(pc.filter(table[c], pa.array(keep)).to_numpy()) for c in ("member", "searches"))
    nodes, labels = np.unique(prints, return_inverse=True)
    parent = np.arange(len(nodes))
    tree = Trees(shards[member], prints[member])
    for found, near in tree.search(shards[searches], prints[searches], radius):
        parent = join(parent, labels[searches[found]], labels[member[near]])
    linked = np.flatnonzero(parent != np.arange(len(nodes)))
    pair = [pa.array(nodes[x].view(np.int64)) for x in (linked, parent[linked])]
    return pa.RecordBatch.from_arrays(pair, ["a", "b"])


def join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a`` and ``b``; each node's parent is the smallest of its set."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != parent[parent]).any():
            parent = parent[parent]


class Trees:
    """BK-trees of many shards in shared arrays; rows of a shard are consecutive."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.shards, self.roots = np.unique(shards, return_index=True)
        up = self.roots[np.searchsorted(self.shards, shards)]
        edge = np.zeros(len(prints), np.int64)
        falling = np.setdiff1d(np.arange(len(prints)), self.roots)
        over = np.full(len(prints), -1)
        while len(falling):
            # The first to fall along an edge becomes the child there.
            key = up[falling] * 65 + np.bitwise_count(prints[falling] ^ prints[up[falling]])
            edges, first, which = np.unique(key, return_index=True, return_inverse=True)
            child = falling[first]
            over[child], edge[child] = edges // 65, edges % 65
            up[falling] = child[which]
            falling = np.delete(falling, first)
        # Children by parent and distance: those on a range of edges are consecutive.
        self.children = np.flatnonzero(over >= 0)
        self.keys = over[self.children] * 65 + edge[self.children]
        order = np.argsort(self.keys)
        self.children, self.keys = self.children[order], self.keys[order]

    def search(self, shards: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a search and a node within ``radius`` bits, in portions."""
        at = np.searchsorted(self.shards, shards)
        at[at == len(self.shards)] = 0
        queries = np.flatnonzero(self.shards[at] == shards) if len(self.shards) else np.zeros(0, int)
        waiting = [(queries, self.roots[at[queries]])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > FRONTIER:
                waiting += [(query[i : i + FRONTIER], node[i : i + FRONTIER]) for i in range(0, len(query), FRONTIER)]
                continue
            if not len(query):
                continue
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right")
            counts = high - low
            # Split before following edges, so that the next level fits as well.
            for part in np.split(np.arange(len(query)), np.flatnonzero(np.diff(np.cumsum(counts) // FRONTIER)) + 1):
                n = counts[part]
                index = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                waiting.append((np.repeat(query[part], n), self.children[index]))
