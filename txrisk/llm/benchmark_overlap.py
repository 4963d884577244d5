"""Benchmark decontamination: documents that quote test items.

Test items are cut into windows of ten normalised words and kept as a set of
hashes, which is small enough to send to every task.  All windows of the
documents are looked up in it, hits are verified word by word, and the words
that a hit covers are counted once however many items share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import free_name, keep, read_benchmark, read_documents

WINDOW = 10
#: Test windows that are sent to every task; a larger set is joined by shuffling.
BROADCAST_WINDOWS = 2_000_000
#: Windows of one text that are handled together.
BLOCK = 512
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Runs of digits, letters and other non-ASCII characters, with A-Z in lower case."""
    spaced = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    parts = F.split(spaced, _BETWEEN_WORDS)
    # Only the first and the last part can be empty.
    begin = F.when(parts[0] == "", 2).otherwise(1)
    size = F.size(parts) - begin + 1 - F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.slice(parts, begin, F.greatest(size, F.lit(0)))


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_hash, at, hash, found`` of each run of ``width`` words; none if there are fewer words.

    Texts are cut into blocks that overlap by a window less one word, so a long
    text costs as much as short ones of the same total length.
    """
    last = F.size("words") - width
    begins = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(BLOCK)))
    blocks = docs.select(
        "doc_id", "text_hash", F.explode(F.transform(begins, lambda at: F.struct(at.alias("begin"), F.slice("words", at + 1, BLOCK + width - 1).alias("words")))).alias("block")
    ).select("doc_id", "text_hash", "block.*")
    places = blocks.select("doc_id", "text_hash", "begin", "words", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("place"))
    # Word by word, the hash of a window is compiled with the join; it equals that of the words as an array.
    hashed = F.xxhash64(*(F.get("words", F.col("place") + n) for n in range(width)))
    return places.select("doc_id", "text_hash", (F.col("begin") + F.col("place")).alias("at"), hashed.alias("hash"), F.slice("words", F.col("place") + 1, F.lit(width)).alias("found"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, width, words, hash``: every window of each item; a shorter item is one window."""
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    width = F.least(F.size("all"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("all") - F.col("width") + 1)
    return (
        items.withColumn("width", width)
        .select("item_id", "width", F.explode(F.transform(starts, lambda at: F.slice("all", at, F.col("width")))).alias("test_words"))
        .distinct().withColumn("hash", F.xxhash64("test_words"))
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_hash, n_hit, items`` of the documents that hold a test window.

    ``text_hash`` tells documents with the same id apart.  ``items`` are the
    ids of the items found, as strings in ascending order.
    """
    tests = keep(item_windows(benchmark, window), "benchmark-windows")
    small = tests.count() <= BROADCAST_WINDOWS
    words = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"), normalised_words(F.col("text")).alias("words"))
    found = None
    for row in tests.select("width").distinct().orderBy("width").collect():  # one for each length up to the window's
        own = tests.where(F.col("width") == row.width).drop("width")
        hits = _windows(words, row.width).join(F.broadcast(own) if small else own, "hash").where(F.col("found") == F.col("test_words"))
        hits = hits.select("doc_id", "text_hash", "at", (F.col("at") + row.width).alias("end"), "item_id")
        found = hits if found is None else found.union(hits)
    if found is None:
        found = words.select("doc_id", "text_hash", F.lit(0).alias("at"), F.lit(0).alias("end"), F.lit(0).alias("item_id")).limit(0)
    spans = F.sort_array(F.collect_set(F.struct("at", "end")))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(F.greatest(done.upto, s.end).alias("upto"), (done.n + F.greatest(s.end - F.greatest(done.upto, s["at"]), F.lit(0))).alias("n")),
    )
    return found.groupBy("doc_id", "text_hash").agg(covered.n.alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))


def _beside(docs: DataFrame, text_hash: str, hits: DataFrame, how: str) -> DataFrame:
    doc, hashed = free_name(docs, "hit_doc"), free_name(docs, "hit_hash")
    named = hits.withColumnsRenamed({"doc_id": doc, "text_hash": hashed})
    return docs.join(named, docs["doc_id"].eqNullSafe(named[doc]) & docs[text_hash].eqNullSafe(named[hashed]), how)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, those inside a test window, and the items found.

    A null or blank text has no words and no hits.  Rows that repeat an id or
    a whole document are each judged by their own text; an item without an id
    marks words but isn't counted.
    """
    counted = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"), F.size(normalised_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return _beside(counted, "text_hash", benchmark_hits(docs, benchmark, window), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of a test item."""
    text_hash = free_name(docs, "text_hash")
    keyed = docs.withColumn(text_hash, F.xxhash64(F.col("text").cast("string")))
    return _beside(keyed, text_hash, benchmark_hits(docs, benchmark, window), "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is quoted from the benchmark."""
    return contamination_report(read_documents(spark, folder), read_benchmark(spark, folder))
