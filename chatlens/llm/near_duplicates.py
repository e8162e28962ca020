"""Near-duplicate documents by word shingles, found with a MinHash LSH forest.

1. ``sketches``: one pass turns every text into its set of word shingles, a
   digest of that set and a MinHash signature. Texts with equal sets are one
   class from here on, whatever their number.
2. ``forest_links``: the forest keeps the classes in several orders, each sorted
   by another part of the signature. Classes next to each other share the
   longest prefixes. A region is a stretch that shares ``MIN_DEPTH`` values; one
   with more than ``REGION`` classes is cut along its sorted order, so members
   meet at a greater depth where the forest is dense. Inside a region, whole
   signatures tell which classes may be alike.
3. ``confirmed_links``: the loosely connected classes are compared on their full
   shingle sets, block by block, and only links that join two still separate
   parts are kept, so a group of n copies gives n - 1 links and not n * n.
4. ``connected_components`` gives every document the smallest id it reaches.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.arrow import runs, text_bytes, text_slices
from chatlens.llm.components import connected_components
from chatlens.llm.words import PLACE, mixed, word_hashes, word_spans
from chatlens.session import materialize

#: Orders of the forest, and signature values each of them sorts by.
TREES, DEPTH = 16, 6
#: Values that two classes must share at the start of an order to be in one region.
MIN_DEPTH = 3
#: Most classes compared with each other at once in an order.
REGION = 512
#: Standard deviations by which an estimate may fall short of the wanted similarity.
MARGIN = 3.5
#: Most shingles held by one block of a compared group.
BLOCK_SHINGLES = 1_000_000
#: Most rows of the group table that are sent to every executor (16 bytes each).
BROADCAST_ROWS = 1_000_000

_HASHES = TREES * DEPTH
_RANDOM = np.random.default_rng(20_240_229)
_XOR = _RANDOM.integers(0, 2**32, _HASHES, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 2**31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than a shingle has one shingle, its whole sequence;
    a null text or one without words has none.
    """
    data, offsets = text_bytes(column)
    solid = ~_SPACE[data]
    starts, ends = word_spans(solid, offsets)
    hashed = word_hashes(data, solid, starts, ends)
    first = np.searchsorted(starts, offsets)
    if len(hashed) >= words:
        n = len(hashed) - words + 1
        joined = mixed(sum((hashed[i:n + i] * PLACE[i] for i in range(words)), np.zeros(n, np.uint64)))
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
        if stop - start >= words:
            yield np.unique(joined[start:stop - words + 1])
        elif stop > start:
            short = sum((int(h) * int(PLACE[i]) for i, h in enumerate(hashed[start:stop])), stop - start)
            yield mixed(np.array([short & (2**64 - 1)], np.uint64))
        else:
            yield hashed[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Low 16 bits of the smallest value of each hash function over a set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(_HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(best, ((low[at:at + 512, None] ^ _XOR) * _FACTOR).min(axis=0), out=best)
    return best.astype(np.uint16)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, signature)``; digest and signature are null without words."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, digests, signatures = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).astype(">u2").tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def _labels(alike: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row that each row reaches."""
    label = np.arange(len(alike))
    while True:
        lower = np.minimum(label, np.where(alike, label, len(label)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def forest_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Loose links ``(a, b)`` between classes that may be alike, at most one per class and order.

    ``classes`` has ``doc_id`` and ``signature``. Orders are split by range, not
    by hash, so a dense region is dealt to several tasks.
    """
    least = similarity - MARGIN * (similarity * (1 - similarity) / _HASHES) ** 0.5
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    rows = classes.select("doc_id", "signature", tree.alias("tree")).select(
        "doc_id", "signature", "tree", F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * DEPTH})").alias("path"))
    spark = classes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")
    rows = rows.withColumn("region", F.expr(f"xxhash64(tree, substring(path, 1, {2 * MIN_DEPTH}))"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in runs(batches, "region", least=2):
            ids = region.column("doc_id").to_numpy()
            found = []
            for at in range(0, max(1, len(ids) - REGION // 2), REGION // 2):  # overlapping windows
                part = region.slice(at, REGION)
                values = np.stack([np.frombuffer(x, np.uint16) for x in part.column("signature").to_pylist()])
                same = np.zeros((len(values), len(values)), np.uint16)
                for column in values.T:
                    same += column[:, None] == column
                label = _labels(same >= least * _HASHES)
                moved = np.flatnonzero(label != np.arange(len(label)))
                found.append((ids[at + moved], ids[at + label[moved]]))
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.select("doc_id", "signature", "region").mapInArrow(link, "a long, b long")


def _joined(ids: list[int], sets: list[set[int]], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of at least the wanted similarity that join separate parts.

    Sets are taken by size. A set of n shingles can only be alike to one that
    shares one of its rarest ``n - ceil(share * n) + 1`` shingles, so only those
    are looked up; pairs that are already connected are skipped.
    """
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    frequency: dict[int, int] = defaultdict(int)
    for shingles in sets:
        for x in shingles:
            frequency[x] += 1
    having: dict[int, list[int]] = defaultdict(list)
    for i in sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i])):
        mine, n = sets[i], len(sets[i])
        rarest = sorted(mine, key=lambda x: (frequency[x], x))[:n - -(-percent * n // 100) + 1]
        tried = set()
        for x in rarest:
            for j in having[x]:
                if j in tried:
                    continue
                tried.add(j)
                if 100 * len(sets[j]) < percent * n or root(i) == root(j):
                    continue
                shared = len(mine & sets[j])
                if 100 * shared >= percent * (n + len(sets[j]) - shared):
                    parent[root(i)] = root(j)
                    yield ids[i], ids[j]
            if frequency[x] > 1:
                having[x].append(i)


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` inside the groups whose full shingle sets are alike enough.

    ``groups`` has ``doc_id``, ``component`` and ``n_shingles``. A group of more than
    ``BLOCK_SHINGLES`` is dealt to blocks, and each pair of blocks is a unit of
    work of its own, so no group has to fit in one task.
    """
    sizes = groups.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    groups = (groups.join(sizes, "component")
              .withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("doc_id", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("unit")))
    groups = materialize(groups, "groups")
    units = groups.groupBy("doc_id").agg(F.collect_list("unit").alias("units"))
    if groups.count() <= BROADCAST_ROWS:
        units = F.broadcast(units)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(units, "doc_id")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes = [x.tobytes() for x in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("units"), pa.array(hashes, pa.binary())],
                                             ["doc_id", "units", "shingles"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit", least=2):
            ids = unit.column("doc_id").to_pylist()
            held = [set(np.frombuffer(x.as_buffer(), np.uint64).tolist()) for x in unit.column("shingles")]
            if found := list(_joined(ids, held, percent)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return (texts.mapInArrow(sets, "doc_id long, units array<long>, shingles binary")
            .select(F.explode("units").alias("unit"), "doc_id", "shingles")
            .repartition("unit").sortWithinPartitions("unit", "doc_id")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` hundredths in common.

    Reads ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Returns ``(doc_id, n_shingles, component_id, kept)``: the component is the
    smallest ``doc_id`` reachable over links, and the document with that id is
    kept. Null and blank texts have no shingles and are linked with nothing; an
    empty table gives an empty result.
    """
    sketched = materialize(sketches(docs, words), "sketches")
    classes = materialize(
        sketched.where("digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
             F.first("signature").alias("signature")), "classes")
    loose = connected_components(forest_links(classes, percent / 100))
    groups = (loose.withColumnRenamed("node", "doc_id").join(classes.select("doc_id", "n_shingles"), "doc_id"))
    linked = connected_components(confirmed_links(docs, groups, words, percent))
    # Only classes with copies or links have anything to tell their documents.
    named = (classes.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .where("copies > 1 or component is not null")
             .select("digest", F.coalesce("component", "doc_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (sketched.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=4)
