"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document's sketch is the k smallest
hashes of its set.  Inverted lists of retained hashes bring documents with
overlapping sketches together, the sketch of each pair's union estimates their
Jaccard similarity, and the pairs that may pass are confirmed on full sets.

Large groups of copies never become pairs.  Every list first ties its members
to one hub; whoever links to the hub is then settled.  Only the others, as a
query set, are compared with the members around the same hub, block against
block inside a task, and a block reports one link for each component reached.

Chance of missing a pair at the threshold: an overlap of the retained hashes
five standard deviations below its mean (under one in a million).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.components import connected_components
from txrisk.llm.tables import free_name, keep, read_documents
from txrisk.llm.words import LOWER_ASCII, flat_text, hash_windows, hash_words, mix, small_batches, split_words

SHINGLE_WORDS = 5
SKETCH = 128
SCREEN = 16
BLOCK_SHINGLES = 200_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    data, offsets = flat_text(texts)
    words = split_words(LOWER_ASCII[data], offsets)
    hashes = hash_words(words)
    windows = hash_windows(hashes, SHINGLE_WORDS)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(windows[begin : end - SHINGLE_WORDS + 1])
        elif end > begin:  # the whole short text, told apart from any five-word shingle by its length
            padded = np.zeros(SHINGLE_WORDS, np.uint64)
            padded[: end - begin] = hashes[begin:end]
            yield mix(hash_windows(padded, SHINGLE_WORDS) + np.uint64(end - begin))
        else:
            yield hashes[:0]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = list(shingle_sets(batch.column("text")))
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), _lists([s[:SCREEN] for s in sets])],
            ["doc_id", "n_shingles", "digest", "low"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(sets)], ["node", "shingles"])


def _required_overlap(n: int, k: int, threshold: float) -> int:
    """Retained hashes that a partner at the threshold shares with a document of n shingles."""
    sure = math.ceil(k * threshold - 5 * math.sqrt(k * threshold * (1 - threshold)))
    return min(math.ceil(threshold * n), sure)


class _Block:
    """Documents of one block side by side: ids, components and shingles."""

    def __init__(self, members: pa.Array):
        self.node = members.field("node").to_numpy(zero_copy_only=False)
        self.component = members.field("component").to_numpy(zero_copy_only=False)
        lists = members.field("shingles")
        self.sizes = np.diff(lists.offsets.to_numpy())
        self.flat = lists.flatten().to_numpy().view(np.uint64)
        self.at = np.concatenate([[0], np.cumsum(self.sizes)])

    def sketches(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.minimum(self.sizes, k)
        at = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[np.arange(at[-1]) + np.repeat(self.at[:-1] - at[:-1], sizes)], at


def _links_between(queries: _Block, others: _Block, percent: int, k: int) -> Iterator[tuple[int, int]]:
    """For each query, one confirmed link to each other component that it reaches."""
    sketch, at = others.sketches(k)
    last = sketch[at[1:] - 1]
    last = np.where(others.sizes > k, last, np.uint64(2**64 - 1))
    slack = 5 * math.sqrt(percent / 100 * (1 - percent / 100) / k)
    for q in range(len(queries.node)):
        own = queries.flat[queries.at[q] : queries.at[q + 1]]
        size = len(own)
        fits = (others.component != queries.component[q]) & (100 * np.minimum(size, others.sizes) >= percent * np.maximum(size, others.sizes))
        if not fits.any():
            continue
        own_last = own[k - 1] if size > k else np.uint64(2**64 - 1)
        low = own[:k]
        common = np.add.reduceat(np.isin(sketch, low), at[:-1], dtype=np.int64)
        # The union's sketch reaches up to the smaller of the two largest retained hashes.
        mine = np.searchsorted(low, np.minimum(last, own_last), side="right")
        theirs = np.add.reduceat(sketch <= own_last, at[:-1], dtype=np.int64)
        fits &= common >= (percent / 100 - slack) * (mine + theirs - common)
        found: dict[int, int] = {}
        for m in np.flatnonzero(fits).tolist():
            component = int(others.component[m])
            if component in found:
                continue
            both = len(np.intersect1d(own, others.flat[others.at[m] : others.at[m + 1]], assume_unique=True))
            if 100 * both >= percent * (size + int(others.sizes[m]) - both):
                found[component] = int(others.node[m])
        yield from ((int(queries.node[q]), node) for node in found.values())


def _compare_blocks(percent: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in range(batch.num_rows):
                queries, others = (_Block(batch.column(c)[row].values) for c in ("queries", "members"))
                for x, y in _links_between(queries, others, percent, k):
                    a.append(x)
                    b.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _blocks(members: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """Members around each hub with their sets, in blocks of a bounded number of shingles."""
    sized = members.join(sets, "node")
    totals = members.join(sets.select("node", F.size("shingles").alias("n")), "node").groupBy("hub").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks")
    )
    return (
        sized.join(totals, "hub")
        .groupBy("hub", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("node", "component", "shingles")).alias(name))
        .select("hub", name)
    )


def near_duplicates(docs: DataFrame, percent: int = 75, k: int = SKETCH) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents link when ``100 * |intersection| >= percent * |union|`` of
    their sets of distinct five-word shingles (ASCII letters in lower case,
    words parted by ASCII white space).  A text of one to four words is one
    shingle; a null or blank text has none and links with nothing.  A row
    without an id takes the component of its text and is kept.  Rows that
    repeat an id count as one document holding each of their texts.
    """
    threshold = percent / 100
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    summaries = keep(rows.mapInArrow(_summaries, "doc_id long, n_shingles long, digest binary, low array<long>"), "shingle-summaries")
    known = summaries.where("n_shingles > 0 and doc_id is not null")

    # Screen: a document whose smallest hashes occur in no other text has no partner.
    low = known.select("doc_id", "n_shingles", "digest", F.explode("low").alias("value"))
    repeated = low.groupBy("value").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).where("x != y").select("value")
    screened = low.join(repeated, "value").groupBy("doc_id", "digest").agg(F.count("*").alias("n"), F.first("n_shingles").alias("size")).where("n >= least(2, size)")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = keep(
        screened.join(classes, "digest").select("node").distinct(), "screened-nodes"
    )
    texts = rows.join(nodes, rows.doc_id == nodes.node, "left_semi")
    sets = keep(texts.mapInArrow(_full_sets, "node long, shingles array<long>"), "shingle-sets")

    # Inverted lists over each sketch's rarest hashes: enough for any pair that overlaps as required.
    needed = F.least(F.ceil(F.lit(threshold) * F.size("shingles")), F.lit(_required_overlap(10**9, k, threshold)))
    sketches = sets.select("node", needed.alias("needed"), F.slice("shingles", 1, k).alias("sketch"))
    entries = sketches.select("node", "needed", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    counts = entries.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = entries.join(counts, "value").groupBy("node").agg(
        F.max("needed").alias("needed"), F.max("held").alias("held"), F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("shared")
    )
    # Hashes that occur once come first in the order of rarity and fill part of the prefix.
    prefix = F.size("shared") - F.col("needed") + 1
    postings = keep(
        shared.where(prefix > 0).select("node", F.explode(F.slice("shared", F.lit(1), prefix.cast("int"))).alias("s")).select("node", "s.value"), "rare-postings"
    )
    hubs = postings.groupBy("value").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub != top").select("value", "hub")
    spokes = keep(postings.join(hubs, "value").select("hub", "node").distinct(), "hub-members")

    compare = _compare_blocks(percent, k)
    alone = spokes.withColumn("component", F.col("node"))
    centre = _blocks(alone.where("hub = node"), sets, "queries")
    links = keep(centre.join(_blocks(alone.where("hub != node"), sets, "members"), "hub").select("queries", "members").mapInArrow(compare, "a long, b long"), "hub-links")
    found = connected_components(links)

    labelled = keep(spokes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "labelled-members")
    around = labelled.where("hub = node").select("hub", F.col("component").alias("main"))
    open_ = labelled.join(around, "hub").where("component != main").drop("main")
    unsettled = labelled.join(open_.select("hub").distinct(), "hub", "left_semi").where("hub != node")
    more = _blocks(open_, sets, "queries").join(_blocks(unsettled, sets, "members"), "hub").select("queries", "members").mapInArrow(compare, "a long, b long")
    final = connected_components(links.union(more))

    named = classes.join(final, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return (
        summaries.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Rows without an id stay.
    """
    name = free_name(docs, "kept_id")
    kept = near_duplicates(docs, percent).where("kept and doc_id is not null").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(kept, docs["doc_id"].cast("long") == kept[name], "left_semi").unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of every document, with one document of each kept."""
    return near_duplicates(read_documents(spark, folder))
