"""Secret scans that read each content once per set of rules.

Every version of every file is addressed by the digest of its content (a
blob).  A ledger records which blobs were scanned with which version of the
rules, and what was found.  A scan takes only the pairs that the ledger lacks,
once per blob however many paths share it, and the findings are joined back to
all paths.  Run again after new commits, or after a change of the rules, it
costs what has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.tables import keep, read_documents

RULES_VERSION = "2024-1"
#: Kind, pattern, the group whose length decides, and the least length.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob binary, rules_version string, spans {SPANS}"


def _matches(text: Column, rank: int) -> Column:
    """Each match of one rule, leftmost first: the code points before it since the last match, its own, and whether it counts."""
    _, pattern, group, least = RULES[rank]
    # The text between matches and the matches themselves, side by side.
    parts = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    lengths = F.transform(
        F.filter(parts, lambda p: p["found"].isNotNull()),
        lambda p: F.struct(F.lit(rank).alias("rank"), F.length(p["before"]).alias("gap"), F.length(p["found"]).alias("size"), (F.length(p["value"]) >= least).alias("counts")),
    )
    return F.when(text.rlike(pattern), lengths).otherwise(F.array().cast("array<struct<rank:int,gap:int,size:int,counts:boolean>>"))


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules_version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows for the blobs of ``versions`` (``blob``, ``text``) not yet scanned with these rules.

    The time grows with the length of a text and the number of its matches.
    """
    if ledger is not None:
        seen = ledger.where(F.col("rules_version") == rules_version).select("blob")
        versions = versions.join(seen, "blob", "left_anti")
    matches = F.concat(*(_matches(F.col("text"), rank) for rank in range(len(RULES))))
    found = versions.select("blob", "text").dropDuplicates(["blob"]).select("blob", F.posexplode_outer(matches).alias("place", "match")).select("blob", "place", "match.*")
    # Matches of one blob and rule in order: the lengths so far give the positions.
    so_far = Window.partitionBy("blob", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")
    kind = F.get(F.array(*(F.lit(kind) for kind, *_ in RULES)), F.col("rank"))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end", kind.alias("kind"))
    spans = F.array_sort(F.collect_list(F.when(F.col("counts"), span)))
    return found.withColumn("end", end).groupBy("blob").agg(spans.alias("spans")).select("blob", F.lit(rules_version).alias("rules_version"), F.col("spans").cast(SPANS).alias("spans"))


def address(versions: DataFrame) -> DataFrame:
    """``versions`` with ``text`` (null counts as empty) and ``blob``, the SHA-256 of its content."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return versions.withColumn("text", text).withColumn("blob", F.unhex(F.sha2("text", 256)))


def findings_by_path(versions: DataFrame, ledger: DataFrame, path: str, rules_version: str = RULES_VERSION) -> DataFrame:
    """``path`` and ``spans`` of every row of addressed ``versions``, equal and repeated rows included."""
    current = ledger.where(F.col("rules_version") == rules_version).select("blob", "spans")
    return versions.select(path, "blob").join(current, "blob").select(path, "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans in code points, the end exclusive."""
    versions = address(read_documents(spark, folder).select("doc_id", "text"))
    ledger = keep(scan_new_blobs(versions), "secret-ledger")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = _listed(F.col("spans"))
    return findings_by_path(versions, ledger, "doc_id").select(
        "doc_id", *(count(kind) for kind, *_ in RULES), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )
