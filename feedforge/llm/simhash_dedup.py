"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has a bit set where more than half of its word shingles' hashes
have it. Distinct fingerprints are stored in tiles by the population counts of their four
16-bit parts. Two fingerprints whose part counts differ by more than the radius in total
cannot be within the radius, so only tiles with near enough counts meet; a pair of tiles is
compared whole with exclusive-or and bit counts in numpy, and yields a spanning forest of
its links instead of every pair. Connected components then give each document the smallest
doc_id it can reach.

Texts without a word (null, empty, blank) have fingerprint zero, which links like any other.
Texts of fewer words than a shingle hash their whole word sequence. Equal rows share a component.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value
from feedforge.llm.bytetext import blocks, byte_class, lower_ascii, spans
from feedforge.llm.common import read_documents
from feedforge.operators.graph import connected_components
from feedforge.session import ensure_checkpoint_dir

ship_by_value(__name__)

SPACES = "\t\n\x0b\x0c\r "
HASH_SEED = 42
PARTS = 4
TILE = 4096


def simhashes(texts, shingle_words: int) -> np.ndarray:
    """Fingerprints (unsigned 64-bit) of an Arrow column of texts."""
    from xxhash import xxh64_intdigest

    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1  # of each byte value, lowest first
    rows = (np.arange(8) * 256).astype(np.int64)
    out = np.zeros(len(texts), np.uint64)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for block in blocks(texts):
        data = lower_ascii(block.data)
        solid = byte_class(outside=SPACES)[data]
        starts, ends = spans(solid)
        # Words joined by single spaces: a shingle is then one slice.
        solid[ends] = True
        data[ends] = 32
        joined = data[solid].tobytes()
        at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        firsts = np.searchsorted(starts, np.append(block.starts, len(data)))
        for i in range(len(block.starts)):
            a, b = int(firsts[i]), int(firsts[i + 1])
            if a == b:
                continue
            width = min(shingle_words, b - a)
            lows = at[a : b - width + 1].tolist()
            highs = (at[a + width : b + 1] - 1).tolist()
            h = np.array([xxh64_intdigest(joined[x:y], HASH_SEED) for x, y in zip(lows, highs, strict=True)], np.uint64)
            counts = np.bincount((h.view(np.uint8).reshape(-1, 8) + rows).reshape(-1), minlength=2048).reshape(8, 256)
            out[block.first + i] = weights[(counts @ bits).reshape(-1) * 2 > len(h)].sum(dtype=np.uint64)
    return out


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of each text as a long."""

    def run(texts):
        import pyarrow as pa

        return pa.array(simhashes(texts, shingle_words).view(np.int64))

    return F.arrow_udf(run, "long").asNondeterministic()(text)


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between two arrays of fingerprints: enough of them to connect all that are near."""
    near_a, near_b = [], []
    for at in range(0, len(left), 256):
        near = np.bitwise_count(left[at : at + 256, None] ^ right[None, :]) <= radius
        a, b = np.nonzero(near)
        near_a.append(left[a + at])
        near_b.append(right[b])
    a, b = np.concatenate(near_a), np.concatenate(near_b)
    a, b = a[a != b], b[a != b]
    if not len(a):
        return []
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    leaf = np.flatnonzero(label != np.arange(len(nodes)))
    return list(zip(nodes[leaf].tolist(), nodes[label[leaf]].tolist(), strict=True))


def near_steps(radius: int) -> list[int]:
    """Offsets to the tiles that can hold near fingerprints, each pair of tiles once.

    A tile's number has the four part counts as digits of base 32.
    """
    steps = [d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius]
    return sorted(n for n in {sum(x * 32**k for k, x in enumerate(d)) for d in steps} if n >= 0)


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """(a, b) links that connect distinct fingerprints (column ``fp``) within ``radius`` bits."""
    fp = F.col("fp")
    count = lambda k: F.bit_count(F.shiftrightunsigned(fp, 16 * k).bitwiseAND(F.lit(0xFFFF))).cast("int")
    placed = fingerprints.select(fp, sum(count(k) * 32**k for k in range(PARTS)).alias("cell"))
    # At most 17**4 cells, whatever the number of documents.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = (
        placed.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64(fp), F.col("tiles")).alias("tile"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    ensure_checkpoint_dir(fingerprints.sparkSession)
    tiles = tiles.checkpoint()
    steps = F.explode(F.array(*map(F.lit, near_steps(radius))))
    left = tiles.select(F.col("cell"), F.lit(0).alias("step"), F.col("tile").alias("a"), F.col("fps").alias("left"))
    left = left.withColumn("step", steps).withColumn("cell", F.col("cell") + F.col("step"))
    right = tiles.select("cell", F.col("tile").alias("b"), F.col("fps").alias("right"))
    met = left.join(right, "cell").filter((F.col("step") != 0) | (F.col("a") <= F.col("b"))).select("left", "right")

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            found = []
            for x, y in zip(batch.column(0), batch.column(1), strict=True):
                found += tile_links(x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64), radius)
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return met.mapInArrow(run, "a long, b long")


def components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, text_hash, fp, group, component_id) of every row; ``group`` is the component's smallest fingerprint."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text"), shingle_words).alias("fp")).checkpoint()
    least = marked.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(fingerprint_links(least.select("fp"), radius))
    groups = groups.select(F.col("node").alias("fp"), F.col("component").alias("group"))
    rooted = least.join(groups, "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    roots = rooted.groupBy("group").agg(F.min("least").alias("component_id"))
    # Stored first: Spark can then split a fingerprint that a large part of the documents share.
    component = rooted.join(roots, "group").select("fp", "group", "component_id").checkpoint()
    return marked.join(component, "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) for every row of (doc_id, text).

    Rows without a doc_id link like any other; a component of such rows alone has no id either.
    """
    return components(docs, shingle_words, radius).select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each component, with all its columns: that of the smallest doc_id.

    Where several rows of the component have that doc_id, or none has any, the lowest hash of a text decides.
    """
    found = components(docs, shingle_words, radius).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keys = ["id_hash", "text_hash"]
    kept = found.groupBy("group", F.xxhash64("doc_id").alias("id_hash")).agg(F.min("text_hash").alias("text_hash")).select(*keys)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash"))
    # Equal rows are dropped within the partitions and order of the join.
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
