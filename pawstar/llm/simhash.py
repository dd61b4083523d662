"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint holds, for each of 64 bits, whether most shingle hashes set it.
Equal fingerprints are merged first, so copies cost nothing further.  Distinct
fingerprints are dealt into shards such that any two within the radius share at
least one shard; a shard's BK-tree, whose children are keyed by their Hamming
distance to the parent, is then searched along the edges that can still lead to
a fingerprint within the radius.  Each shard reports a spanning forest of the
links it finds, never all pairs, and the forests are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.llm.columns import set_aside
from pawstar.llm.components import connected_components
from pawstar.session import materialize

HASH_SEED = 42
MAX_SHARD = 1000  # larger shards are dealt out again by more of their bits


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: ASCII letters lower-cased, words split at
    ASCII white space, shingles hashed with XXH64.  Texts without words give 0."""
    import xxhash

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds memory for very long texts
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = 3, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint as a (signed) long."""

    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(fingerprint_col, F.pandas_udf(prints, "long")(F.col(text_col)))


class BKTree:
    """Fingerprints, each under its parent by the distance between the two."""

    def __init__(self):
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of all members at most ``radius`` bits away.  A child at
        distance d from its parent can only lead to them if d is within the
        radius of the parent's own distance."""
        found, open_ = [], [0] if self._values else []
        while open_:
            node = open_.pop()
            distance = (value ^ self._values[node]).bit_count()
            if distance <= radius:
                found.append(node)
            children = self._children[node]
            open_ += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        return found

    def add(self, value: int) -> None:
        """Insert a value that isn't in the tree yet."""
        if self._values:
            node = 0
            while True:
                distance = (value ^ self._values[node]).bit_count()
                below = self._children[node].get(distance)
                if below is None:
                    self._children[node][distance] = len(self._values)
                    break
                node = below
        self._values.append(value)
        self._children.append({})


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the distinct values exactly as all pairs within the
    radius would; fewer than there are values."""
    tree, links, root = BKTree(), [], list(range(len(values)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            if top(i) != top(j):
                root[top(i)] = top(j)
                links.append((value, values[j]))
        tree.add(value)
    return links


def _bits(value: Column, at: int, width: int) -> Column:
    return F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _shard_keys(value: Column, bits: list[int], radius: int) -> list[tuple[Column, list[int]]]:
    """Keys such that values within the radius agree on at least one: the given
    bit positions form radius + 2 blocks, of which two such values share two.
    Each comes with the positions it leaves open."""
    width = -(-len(bits) // (radius + 2))
    blocks = [bits[i : i + width] for i in range(0, len(bits), width)]
    keys = []
    for pair in combinations(range(len(blocks)), max(1, len(blocks) - radius)):
        parts = [_bits(value, blocks[b][0], len(blocks[b])) for b in pair]
        keys.append((F.xxhash64(F.lit(str(pair)), *parts), [x for b, block in enumerate(blocks) if b not in pair for x in block]))
    return keys


def similar_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints; their components are
    those of all pairs at most ``radius`` bits apart.

    A shard of more than ``MAX_SHARD`` members is dealt out once more by the bits
    its key leaves open, so many texts that are nearly alike don't meet in one task.
    """
    value = F.col("fingerprint")
    first = _shard_keys(value, list(range(64)), radius)
    coarse = prints.select("fingerprint", F.posexplode(F.array(*(k for k, _ in first))).alias("kind", "shard"))
    large = coarse.groupBy("kind", "shard").count().where(F.col("count") > MAX_SHARD).select("kind", "shard", F.lit(True).alias("large"))
    finer = F.array(F.col("shard"))
    for kind, (_, rest) in enumerate(first):
        # the open positions are consecutive runs; take them as blocks of their own
        deeper = [F.xxhash64("shard", k) for k, _ in _run_keys(value, rest, radius)]
        finer = F.when(F.col("large") & (F.col("kind") == kind), F.array(*deeper)).otherwise(finer)
    shards = coarse.join(large, ["kind", "shard"], "left").select("fingerprint", F.explode(finer).alias("shard"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"shard": np.zeros(0, np.int64), "fingerprint": np.zeros(0, np.int64)})
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            last = held["shard"].iloc[-1] if len(held) else None
            done, held = held[held["shard"] != last], held[held["shard"] == last]
            yield _links(done, radius)
        yield _links(held, radius)

    ordered = shards.select("shard", "fingerprint").repartition("shard").sortWithinPartitions("shard", "fingerprint")
    return ordered.mapInPandas(search, "a long, b long").distinct()


def _run_keys(value: Column, bits: list[int], radius: int) -> list[tuple[Column, list[int]]]:
    """Like ``_shard_keys`` for bit positions in several runs: each run is cut in two."""
    runs: list[list[int]] = []
    for b in bits:
        if runs and runs[-1][-1] == b - 1 and len(runs[-1]) < 8:
            runs[-1].append(b)
        else:
            runs.append([b])
    keys = []
    for chosen in combinations(range(len(runs)), max(1, len(runs) - radius)):
        keys.append((F.xxhash64(F.lit(str(chosen)), *(_bits(value, runs[r][0], len(runs[r])) for r in chosen)), []))
    return keys


def _links(members: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links of whole shards, given in shard order."""
    shard, values = members["shard"].to_numpy(), members["fingerprint"].to_numpy()
    edges = np.flatnonzero(np.diff(shard, prepend=~shard[:1], append=~shard[-1:])) if len(shard) else np.zeros(0, int)
    links = []
    for start, end in zip(edges[:-1], edges[1:]):
        if end - start > 1:
            links += spanning_links([int(v) for v in np.unique(values[start:end]).view(np.uint64)], radius)
    return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of each
    document: the smallest id that links of at most ``radius`` differing bits reach.

    NULL and empty texts have fingerprint 0 and are linked like any other.  Rows
    that repeat an id each get their own row; a component is named NULL only if all
    ids in it are NULL.
    """
    prints = with_fingerprint(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), shingle).drop("text")
    prints = materialize(prints, "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(similar_fingerprints(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    names = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = materialize(members.join(names, "group").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id (of
    rows sharing it, the one whose text hash is smallest; equal rows stay once)."""
    groups = near_duplicate_groups(docs, shingle, radius)
    # A component of NULL ids only has no name; its fingerprint then tells it apart.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    kept = groups.groupBy(*group).agg(F.min(own).alias("own")).select(F.col("own.doc_id").alias("_id"), F.col("own.text_hash").alias("_hash"))
    rows, given = set_aside(docs, own_id=F.col("doc_id"), own_hash=F.xxhash64("text"))
    chosen = rows.join(kept, F.col("own_id").eqNullSafe(F.col("_id")) & (F.col("own_hash") == F.col("_hash")), "left_semi")
    return chosen.dropDuplicates(["own_id", "own_hash"]).select(*given)
