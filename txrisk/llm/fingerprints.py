"""Document fingerprints: a Merkle tree over sentences, paragraphs and sections.

A leaf is the hash of a short sentence or of a part of a longer one, cut at
places that its words decide, so unchanged parts keep their leaves.  The leaves
of a line form a paragraph, and a section ends after each paragraph whose own
digest ends in 0 to 3, so an insertion only moves the borders around it.  The
root comes from full-length digests of sentences, paragraphs and sections, so
equal roots mean equal texts; the leaves are shortened and only say where texts
differ.  A fingerprint is written as the root, ``|`` and the leaves, with ``;``
after a section, ``,`` after another paragraph and a space between leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.ranking import rank_rows
from txrisk.llm.tables import keep, read_documents

IDS_PER_GROUP = 1024


def _parts(sentence: Column) -> Column:
    """A sentence cut after about every eighth word, where the words on both sides say so, and after 256 characters at the latest.

    From its 25th character on, each character of a word counts as a word, so
    that scripts without spaces are cut too.  A part keeps a line break as the
    mark of such a cut; sentences have none themselves.
    """
    words = F.split(sentence, r"(?<= )|(?<=[^ ]{24})")
    following = F.concat(F.slice(words, 2, 1_000_000_000), F.array(F.lit("")))
    marked = F.zip_with(words, following, lambda a, b: F.when((b != "") & (F.pmod(F.xxhash64(a, b), F.lit(8)) == 0), F.concat(a, F.lit("\n"))).otherwise(a))
    return F.regexp_extract_all(F.array_join(marked, ""), F.lit(r"[^\n]{1,256}\n?|^$"), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of one text; null counts as empty."""
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    leaf = lambda part: F.right(F.lpad(F.lower(F.hex(F.xxhash64(part))), 16, "0"), F.lit(8))
    sentences = lambda line: F.split(line, r"(?<=[.!?]) ")
    digest = lambda line: F.sha2(F.array_join(F.transform(sentences(line), lambda s: F.sha2(s, 256)), ""), 256)
    leaves = lambda line: F.array_join(F.transform(F.flatten(F.transform(sentences(line), _parts)), leaf), " ")
    paragraphs = F.transform(lines, lambda line: F.concat(digest(line), F.lit(":"), leaves(line)))
    closed = F.transform(paragraphs, lambda p: F.concat(p, F.when(F.substring(p, 64, 1).isin(*"0123"), ";").otherwise(",")))

    def written(tree: Column) -> Column:
        sections = F.transform(F.split(F.regexp_replace(tree, ":[0-9a-f ]*", ""), ";"), lambda section: F.sha2(section, 256))
        return F.concat(F.left(F.sha2(F.array_join(sections, ""), 256), F.lit(32)), F.lit("|"), F.regexp_replace(tree, "[0-9a-f]{64}:", ""))

    # The array of one element has the tree made once for both of its uses.
    return F.transform(F.array(F.array_join(closed, "")), written)[0]


def _leaves(mark: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.substring_index(mark, "|", -1), "[ ,;]"), lambda leaf: leaf != ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 1 for equal roots, else the Dice coefficient of their leaves."""
    root = lambda mark: F.substring_index(mark, "|", 1)
    x, y = _leaves(a), _leaves(b)
    return F.when(root(a) == root(b), 1.0).otherwise(2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``a`` that ``b`` doesn't have, found below differing sections only."""
    sections = lambda mark: F.split(F.substring_index(mark, "|", -1), ";")
    same = F.array_intersect(sections(a), sections(b))
    theirs = F.split(F.array_join(F.array_except(sections(b), same), ","), ",")
    numbered = F.aggregate(
        sections(a), F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("changed")),
        lambda done, section: F.struct(
            (done["at"] + F.size(F.split(section, ","))).alias("at"),
            F.when(F.array_contains(same, section), done["changed"]).otherwise(
                F.concat(done["changed"], F.filter(F.transform(F.split(section, ","), lambda p, n: F.when((p != "") & ~F.array_contains(theirs, p), done["at"] + n)), lambda n: n.isNotNull()))
            ).alias("changed"),
        ),
    )
    return numbered["changed"]


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id, text, mark, next_text, next_mark``: each document with its fingerprint and the next one by descending id.

    After the document with the smallest id comes the one with the largest.
    Rows with equal ids follow in the order of their texts, rows without an id
    come last.  Ids are dealt out in groups of neighbours; each group borrows
    the first document of the next group, so no task sees more than a group.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = rows.withColumn("order", order).withColumn("group", F.floor(F.col("order") / IDS_PER_GROUP))
    heads = rows.groupBy("group").agg(F.max("order").alias("head"))
    placed = rank_rows(heads, ["group"], rank_col="place")
    after = (F.col("place") + 1) % max(placed.count(), 1)  # the lowest group is followed by the highest
    lenders = placed.select(after.alias("place"), F.col("head").alias("order"))
    heads = keep(placed.select("place", F.col("group").alias("lender_to")).join(lenders, "place").drop("place"), "group-heads")
    borrowed = rows.join(heads, "order").groupBy("lender_to").agg(F.min("text").alias("text"))
    both = rows.withColumn("own", F.lit(True)).unionByName(borrowed.select(F.col("lender_to").alias("group"), "text", F.lit(False).alias("own")), allowMissingColumns=True)
    near = both.repartition("group").withColumn("mark", fingerprint(F.col("text")))
    following = Window.partitionBy("group").orderBy(F.desc("own"), F.desc("order"), "text")
    return near.withColumns({"next_text": F.lead("text").over(following), "next_mark": F.lead("mark").over(following)}).where("own").select(
        "doc_id", "text", "mark", "next_text", "next_mark"
    )


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, and of the text with its later half taken from the next document."""
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = with_next_document(docs).withColumn("edited", F.concat(F.left(F.col("text"), n - half), F.left(F.col("next_text"), half)))
    marked = edited.withColumn("edited_mark", fingerprint(F.col("edited")))
    return marked.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.col("mark").alias("fingerprint"),
        F.col("edited_mark").alias("edited_fingerprint"), likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit of half the text."""
    return fingerprint_report(read_documents(spark, folder))
