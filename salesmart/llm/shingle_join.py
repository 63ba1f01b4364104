"""Groups of near-copies: documents whose word shingles overlap beyond a threshold.

Documents become sets of hashed shingles. Texts with equal sets are one node from then on.

* Sets of similar size meet in tiles. In each band of sizes a similar pair differs in H shingles at most. Shingles are dealt
  by hash into more than H parts, so the pair agrees on at least one whole part, and a tile is a part with its content.
  Texts that only share a passage seldom agree on a whole part.
* Nodes of large tiles are first compared with one node of the tile at a time, which joins groups of near-copies without
  pairing all their members. Whatever is still in different groups is compared within its tile by bitmaps, and just enough
  of the likely pairs to join the tile's groups are looked at closely. All likely pairs are only when few of those are similar.
* For each pair, the bits in which two hashed bitmaps differ bound the overlap from above. Pairs that may pass are bounded
  again by wide bitmaps, which tell long texts apart, and only then have their sorted shingle arrays intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.text import documents, map_arrow, text_slices
from salesmart.llm.word_arrays import mix, small_groups, split_words
from salesmart.sources.tables import cut_lineage, new_run_dir

BITMAP = 16          # 64-bit words of a document's bitmap
WIDE = 256           # and of the bitmap for a second look
BAND = 1.4           # largest size of a band over its smallest
PAIRS_PER_NODE = 99  # tiles are compared whole once they hold no more pairs than this,
BLOCK = 2048         # nodes of a tile that are compared at once
LINKING = 4          # or once fewer than one in so many nodes finds its partner similar

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles; a shorter text is one shingle."""
    words = split_words(texts, b" \t\n\v\f\r", lower=True)
    sizes = np.bincount(words.text, minlength=len(texts))
    mixed, ends = _mix(words.hashes, width), np.cumsum(sizes)
    sets = []
    for start, end in zip(ends - sizes, ends):
        found = mixed[start: end - width + 1] if end - start >= width else _mix(words.hashes[start:end], end - start)
        found = np.sort(found)
        sets.append(found[np.append(True, found[1:] != found[:-1])] if len(found) else found)
    return sets


def _mix(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive words; none without words."""
    count = len(words) - width + 1 if width else 0
    mixed = np.full(max(count, 0), width, np.uint64)
    for k in range(width if count > 0 else 0):
        mixed = (mixed ^ words[k: count + k]) * _ODD[k % 4]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def tile_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets share one at least if they are as similar as asked for.

    In a band, similar sets differ in ``most`` shingles at most, so ``most + spare`` parts agree in ``spare`` or more. A set
    with fewer empty parts has a filled one among them. The rare others also get a key for each empty part.
    """
    size, keys = len(hashes), [np.zeros(0, np.uint64)]
    own = int(log(max(size, 1)) / log(BAND))
    for band in (own, own + 1):
        if band > own and size * 100 < percent * int(BAND ** band):
            continue  # too small for any set of the next band
        most = int(2 * BAND ** (band + 1) + 2) * (100 - percent) // (100 + percent)
        if not size or not most:
            continue  # similar sets are equal here
        spare = 2 + most // 16
        part = (hashes >> np.uint64(20)) % np.uint64(most + spare)
        order = np.argsort(part, kind="stable")
        part = part[order]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        place = np.uint64(band << 32)
        keys.append(mix(np.add.reduceat(mix(hashes[order]), first) * _ODD[0] + part[first] + place))
        if most + spare - len(first) >= spare:
            empty = np.setdiff1d(np.arange(most + spare, dtype=np.uint64), part[first])
            keys.append(mix((empty + place) * _ODD[1]))
    return np.concatenate(keys)


def _node(hashes: np.ndarray) -> int:
    """A set's identity: a signed 64-bit hash of its shingles."""
    return int(np.int64(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).astype(np.int64)))


def _bitmap(hashes: np.ndarray, words: int = BITMAP) -> np.ndarray:
    """Parity bitmap: each shingle flips one bit."""
    bits = np.bincount((hashes >> np.uint64(7)) % np.uint64(words * 64), minlength=words * 64) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _copy() -> Column:
    """Tells different texts apart."""
    return F.xxhash64("text")


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes | None]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def _nodes_of_rows(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, copy, node, size and bitmap of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, 2):
            sets = shingle_sets(_texts(batch, 2), width)
            yield pa.record_batch([*batch.columns[:2], pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                                   pa.array([len(s) for s in sets], pa.int64()), pa.array([_bitmap(s) for s in sets], pa.list_(pa.int64()))],
                                  names=["doc_id", "copy", "node", "size", "bitmap"])

    return map_arrow(docs.select("doc_id", _copy().alias("copy"), "text"), measure,
                     "doc_id long, copy long, node long, size long, bitmap array<long>")


def _tiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, node) for every tile that holds two nodes or more."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()  # copies within a task are dealt once
        for batch in small_groups(batches, 0):
            sets = {n: s for s in shingle_sets(_texts(batch, 0), width) if len(s) and (n := _node(s)) not in done}
            done = (done if len(done) < 1_000_000 else set()) | sets.keys()
            keys = [tile_keys(s, percent) for s in sets.values()]
            nodes = np.repeat(np.array(list(sets), np.int64), [len(k) for k in keys])
            yield pa.record_batch([pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)), pa.array(nodes, pa.int64())],
                                  names=["key", "node"])

    dealt = map_arrow(docs.select("text"), deal, "key long, node long").repartition("key").sortWithinPartitions("key", "node")
    entries = _written(map_arrow(dealt, _shared, "key long, node long"), "near-tiles")
    # Tiles with the same nodes count as one.
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"members_{seed}") for seed in (1, 2)]
    tiles = entries.groupBy("key").agg(F.count("*").alias("n"), *members).groupBy("n", "members_1", "members_2").agg(
        F.min("key").alias("key"))
    return cut_lineage(entries.join(tiles.select("key"), "key", "left_semi"))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted entries (key, node), each distinct one whose key another node has too."""
    last, found = np.zeros((2, 0), np.int64), False  # the last entry so far waits for its neighbour
    for batch in batches:
        if not batch.num_rows:
            continue
        entries = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        entries = entries[:, np.append(True, (entries[:, 1:] != entries[:, :-1]).any(axis=0))]
        same = entries[0, 1:] == entries[0, :-1]
        shared = np.append(found, same) | np.append(same, False)
        last, found = entries[:, -1:], shared[-1]
        yield pa.record_batch(list(entries[:, :-1][:, shared[:-1]]), names=["key", "node"])
    if found:
        yield pa.record_batch(list(last), names=["key", "node"])


def _may_pass(differ: Column, percent: int) -> Column:
    """Whether sets of ``size_a`` and ``size_b`` whose bitmaps differ in so many bits may be similar."""
    both = F.col("size_a") + F.col("size_b")
    # overlap <= (both - differ) / 2, and similar pairs have overlap * (100 + percent) >= percent * both.
    return (both - differ) * (100 + percent) >= 2 * percent * both


def _similar_pairs(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs (a, b) of nodes that reach the threshold."""
    one, two = (nodes.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("bitmap").alias(f"bits_{x}"),
                             F.col("copy").alias(f"copy_{x}")) for x in "ab")
    joined = pairs.join(one, "a").join(two, "b")
    differ = sum((F.bit_count(F.get("bits_a", F.lit(k)).bitwiseXOR(F.get("bits_b", F.lit(k)))) for k in range(BITMAP)), F.lit(0))
    left = _written(joined.where(_may_pass(differ, percent)).select("a", "b", "copy_a", "copy_b"), "near-pairs")

    # One text of each node that a pair names; a written table tells Spark whether it can be broadcast.
    named = _written(left.select(F.explode(F.array("copy_a", "copy_b")).alias("copy")).distinct(), "near-texts")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, 0):
            found = {_node(s): s for s in shingle_sets(_texts(batch, 0), width) if len(s)}
            yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array([s.tobytes() for s in found.values()], pa.binary()),
                                   pa.array([_bitmap(s, WIDE) for s in found.values()], pa.list_(pa.int64()))],
                                  names=["node", "hashes", "wide"])

    texts = docs.select("text", _copy().alias("copy")).join(named, "copy", "left_semi")
    arrays = map_arrow(texts.select("text"), sets, "node long, hashes binary, wide array<long>")
    arrays = _written(arrays.groupBy("node").agg(F.first("hashes").alias("hashes"), F.first("wide").alias("wide")), "near-sets")
    wide = _written(arrays.select("node", "wide", (F.length("hashes") / 8).alias("size")), "near-bitmaps")
    arrays = arrays.select("node", "hashes")
    looked_at = left.select("a", "b").join(wide.toDF("a", "wide_a", "size_a"), "a").join(wide.toDF("b", "wide_b", "size_b"), "b")
    bits = F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    left = _written(looked_at.where(_may_pass(F.aggregate(bits, F.lit(0), lambda x, y: x + y), percent)).select("a", "b"), "near-pairs")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                overlap = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    full = left.join(arrays.toDF("a", "hashes_a"), "a").join(arrays.toDF("b", "hashes_b"), "b")
    return cut_lineage(map_arrow(full.select("a", "b", "hashes_a", "hashes_b"), intersect, "a long, b long"))


def _groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, copy, size and component of every row of ``docs``; the component is null for texts without words."""
    if 100 >= percent * BAND:
        raise ValueError(f"similar sets of {percent} percent can be more than one band of sizes apart")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    table = _written(_nodes_of_rows(docs, width), "shingle-sets")
    nodes = _written(table.where("node is not null").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("size", "bitmap", "copy")]), "shingle-nodes")
    enough = PAIRS_PER_NODE * nodes.count()

    tiles = _tiles(docs, width, percent).withColumn("component", F.col("node"))
    links = nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    turn, linking, groups = 0, True, None
    while True:
        tiles, pairs = _undecided(tiles)
        if pairs <= enough or not linking:
            break
        asked = _written(_one_partner_each(tiles, turn), "near-partners")
        found = _similar_pairs(docs, nodes, asked, width, percent)
        linking = LINKING * found.count() >= asked.count()
        links = links.unionByName(found)
        groups = connected_components(links)
        tiles = _regrouped(tiles, groups)
        turn += 1
    every = False
    while pairs:
        asked = _written(_pairs_between_groups(tiles, nodes, percent, every), "near-candidates")
        found = _similar_pairs(docs, nodes, asked, width, percent)
        similar, likely = found.count(), asked.count()
        if similar:
            links = links.unionByName(found)
            groups = connected_components(links)
        if every or similar == likely:
            break  # the pairs that were left out are in one group now
        every = LINKING * similar < likely
        if similar:
            tiles, pairs = _undecided(_regrouped(tiles, groups))
    if groups is None:
        groups = links.toDF("node", "component")
    return table.join(groups, "node", "left").select("doc_id", "copy", "size", F.coalesce("component", "node").alias("component"))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link ``doc_id, text`` whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per row doc_id, n_shingles and component_id, the smallest doc_id reachable by links. Texts
    without words are linked with nothing. Sets and shingles are told apart by 64-bit hashes. Rows
    without an id may link others but are never a component's name. Repeated rows are linked with each other. Texts of
    any length are compared whole. Other columns are ignored.
    """
    named = _groups(docs, width, percent)
    names = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _regrouped(tiles: DataFrame, groups: DataFrame) -> DataFrame:
    return tiles.select("key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _undecided(tiles: DataFrame) -> tuple[DataFrame, int]:
    """The tiles with nodes of several groups, with their ``largest`` group, and how many pairs of such nodes they hold."""
    sizes = tiles.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"),
        ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")).where("groups > 1")
    left = cut_lineage(tiles.select("key", "node", "component").join(mixed.select("key", "largest", "pairs"), "key"))
    total = left.groupBy("key").agg(F.first("pairs").alias("pairs")).agg(F.sum("pairs")).first()[0]
    return left.drop("pairs"), int(total or 0)


def _one_partner_each(tiles: DataFrame, turn: int) -> DataFrame:
    """For each node at most one node of another group in one of its tiles, a different one each turn."""
    order = F.xxhash64("node", F.lit(turn))
    centres = tiles.groupBy("key").agg(F.min(F.struct(order.alias("order"), "node", "component")).alias("centre"))
    other = tiles.join(centres, "key").where(F.col("component") != F.col("centre.component"))
    return other.groupBy("node").agg(F.min("centre").alias("centre")).select(
        F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()


def _pairs_between_groups(tiles: DataFrame, nodes: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of nodes in one tile but in different groups so far that may be similar by their sizes and bitmaps.

    Unless ``every`` such pair is asked for, a pair is left out when others of its block already connect its groups.

    A tile's nodes are compared in blocks of bounded size, and only pairs that pass leave a block. Large tiles are
    split into parts, which meet each other in blocks of their own.
    """
    parts = tiles.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    placed = tiles.join(parts, "key").select("key", "node", "component", "parts", part).join(nodes.select("node", "size", "bitmap"), "node")
    # A block (i, j) holds the parts i and j, i not after j.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    placed = placed.select("*", other).select(
        "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), F.struct("node", "component", "size", "bitmap").alias("one"))
    # A fixed number of partitions, as small blocks of many pairs would otherwise be merged into few tasks.
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = placed.repartition(tasks, "key", "i", "j").groupBy("key", "i", "j").agg(F.collect_list("one").alias("all")).select("all")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for k in range(batch.num_rows):
                node, component, size, bitmap = batch.column(0)[k].values.flatten()
                order = np.argsort(node.to_numpy())  # the same order everywhere, so that blocks name the same pairs
                node, component, size = (x.to_numpy()[order] for x in (node, component, size))
                bits = bitmap.flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP)[order]
                for at in range(len(node) - 1):
                    both = size[at] + size[at + 1:]
                    differ = np.bitwise_count(bits[at] ^ bits[at + 1:]).sum(axis=1, dtype=np.int64)
                    near = (component[at] != component[at + 1:]) & ((both - differ) * (100 + percent) >= 2 * percent * both)
                    near = np.flatnonzero(near) + at + 1
                    if not every and len(near):
                        joined, first = np.unique(component[near], return_index=True)
                        near = near[first]
                        component[np.isin(component, joined)] = component[at]
                    with_it = node[near]
                    found.append(np.stack([np.minimum(with_it, node[at]), np.maximum(with_it, node[at])]))
            one, two = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(one), pa.array(two)], names=["a", "b"])

    return map_arrow(blocks, compare, "a long, b long").distinct()


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-copies in ``docs``, all columns unchanged.

    The row with the smallest id stays; rows without an id come last. Of rows with the same id and text any one stays. Texts
    without words are copies of nothing and all stay. Rows are told apart by id and text, so a repeated id harms no other text.
    """
    key = ["doc_id", "copy"]
    rows = _written(_groups(docs, width, percent).where("component is not null").groupBy("component", *key).agg(
        F.count("*").alias("n")), "near-rows")
    first = F.struct(F.col("doc_id").isNull().alias("none"), *key)
    firsts = rows.groupBy("component").agg(F.min(first).alias("first"))
    judged = rows.join(firsts, "component").withColumn("stays", first == F.col("first")).select(
        F.col("doc_id").alias("its_id"), F.col("copy").alias("its_copy"), "stays", "n")

    def among(found: DataFrame):
        return F.col("doc_id").cast("long").eqNullSafe(found["its_id"]) & (_copy() == found["its_copy"])

    gone, repeated = judged.where("not stays"), judged.where("stays and n > 1")
    kept = docs.join(gone, among(gone), "left_anti")
    once = kept.join(repeated, among(repeated), "left_anti")
    more = kept.withColumn("text_hash_of_row", _copy()).join(repeated, among(repeated), "left_semi").dropDuplicates(
        ["doc_id", "text_hash_of_row"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return once.unionByName(more)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents: four-word shingles, similarity of 0.85 or more."""
    return near_copies(documents(spark, folder), width=4, percent=85)
