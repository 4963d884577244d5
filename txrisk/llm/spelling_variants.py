"""Grouping of spelling variants: rare words and the common words they stand one letter from.

Two words that differ by one letter have almost the same letter counts: the
squared distance of the counts is at most two.  Products of blocks of count
vectors give the distances of thousands of words to thousands of others at
once, and only pairs that pass are compared letter by letter.

One letter changes at most two counts.  With the counts dealt out in three
parts, one part at least stays equal, so words meet only those that share a part
with them: three small searches take the place of one over all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.tables import keep

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_USES = 3
#: Counts that are kept per word; letters that share one only add pairs to compare.
DIMENSIONS = 32
PARTS = 3
BLOCK = 256
#: Words that share a part of their counts and are searched by one task; more are dealt out over several.
WORDS_TOGETHER = 20_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other letters stay."""
    return F.translate(text, _UPPER, _UPPER.lower())


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word, n``: runs of Latin letters in all of ``text``, A-Z in lower case, that are long and common enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("run"))
    counted = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where(F.length("run") >= least_letters)
    return counted.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def _deal(words: DataFrame) -> DataFrame:
    """``block, part, word, n``: each word once for each part of its letter counts, and more often in large blocks."""
    codes = F.transform(F.split("word", ""), lambda c: F.ascii(c) % DIMENSIONS)
    share = lambda part: F.xxhash64(F.lit(part), F.array_sort(F.filter(codes, lambda c: c % PARTS == part)))
    parts = F.array(*(F.struct(F.lit(part).alias("part"), share(part).alias("share")) for part in range(PARTS)))
    dealt = words.select("word", "n", F.inline(parts))
    large = dealt.groupBy("share").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > WORDS_TOGETHER)
    pieces = F.coalesce(F.ceil(F.col("size") / (WORDS_TOGETHER // 2)), F.lit(1)).cast("int")
    # Every two pieces of a large block meet once; words of one piece meet wherever it goes.
    own = F.pmod(F.hash("word"), pieces)
    other = F.explode(F.sequence(F.lit(0), pieces - 1))
    return (
        dealt.join(large, "share", "left").select("share", "part", "word", "n", own.alias("own"), other.alias("other"))
        .select(F.xxhash64("share", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "part", "word", "n")
    )


def _one_edit(codes: np.ndarray, first: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs differ by exactly one letter; ``b`` is never shorter than ``a``."""
    longer = length[b] > length[a]
    edits, live = np.zeros(len(a), np.int64), np.arange(len(a))
    good = np.zeros(len(a), bool)
    column = 0
    while len(live):
        done = length[a[live]] <= column
        good[live[done]] = (edits[live[done]] == 1) | longer[live[done]]
        live = live[~done]
        skipped = edits[live] * longer[live]
        left, at = codes[first[a[live]] + column], first[b[live]] + column
        differs = left != codes[at + skipped]
        # A letter that only the longer word has is skipped; the next one must then fit.
        lost = differs & longer[live] & (skipped == 0)
        differs[lost] = left[lost] == codes[at[lost] + 1]
        edits[live] += differs
        edits[live[lost]] += 2 * ~differs[lost]
        live = live[edits[live] < 2]
        column += 1
    return good


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words from rows sorted by block and length of the word."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        if not len(block):
            continue
        # The last block may go on in the next batch.
        last = int(np.searchsorted(block, block[-1]))
        if last or (held and held[-1].column("block")[-1].as_py() != block[0]):
            yield from _search(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from _search(pa.Table.from_batches(held))


def _search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    words, uses = (pa.concat_arrays(rows[c].chunks) for c in ("word", "n"))
    block, part = rows["block"].to_numpy(), rows["part"].to_numpy()
    codes = np.frombuffer(("".join(words.to_pylist()) + "\0").encode("utf-32-le"), np.uint32)
    length = rows["length"].to_numpy()
    first = np.cumsum(length) - length
    counts = np.bincount(np.repeat(np.arange(len(length)), length) * DIMENSIONS + codes[:-1] % DIMENSIONS, minlength=len(length) * DIMENSIONS)
    # Squares of the counts of a word of 2,000 letters are still exact in single precision.
    counts = counts.reshape(-1, DIMENSIONS).astype(np.float32 if length.max() < 2000 else np.float64)
    squares = (counts**2).sum(axis=1)
    for i in range(0, len(block), BLOCK):
        upto = min(i + BLOCK, len(block))
        for j in range(i, len(block), BLOCK):
            if j > i and (block[j] != block[upto - 1] or length[j] > length[upto - 1] + 1):
                break
            to = min(j + BLOCK, len(block))
            distance = squares[i:upto, None] + squares[None, j:to] - 2 * (counts[i:upto] @ counts[j:to].T)
            a, b = np.nonzero((distance <= 2) & (block[i:upto, None] == block[None, j:to]))
            a, b = a + i, b + j
            close = (a < b) & (length[b] - length[a] <= 1)
            a, b = a[close], b[close]
            # A pair that also shares an earlier part is found there.
            for earlier in range(PARTS - 1):
                later = part[a] > earlier
                same = (counts[a, earlier::PARTS] == counts[b, earlier::PARTS]).all(axis=1)
                a, b = a[~(later & same)], b[~(later & same)]
            near = _one_edit(codes, first, length, a, b)
            if near.any():
                one, two = pa.array(a[near]), pa.array(b[near])
                yield pa.RecordBatch.from_arrays([words.take(one), words.take(two), uses.take(one), uses.take(two)], ["word", "near", "n", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (``word, n``) one letter apart, in both directions."""
    dealt = _deal(words).withColumn("length", F.length("word").cast("long"))
    ordered = dealt.repartition("block").sortWithinPartitions("block", "length", "word")
    found = ordered.mapInArrow(_near_pairs, "word string, near string, n long, near_n long")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    # Words of one piece of a large block meet several times.
    return found.select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from rows of ``word, form``: where following the forms ends.

    A form is at least twice as common as its word, so there are no circles.
    Each step doubles the distance covered, so a handful of steps is enough.
    """
    reached = keep(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = keep(reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that is long and common enough.

    ``form`` is the commonest word one letter away (the first in code-point
    order on a tie) if it is at least twice as common, and ``root`` is where
    following the forms ends: the word itself without a form.  Null and blank
    texts have no words; repeated rows count again.
    """
    words = keep(count_words(docs, least_letters, least_uses), "word-counts")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best"))
    best_n = -F.col("best.fewer")
    linked = F.coalesce(best_n >= 2 * F.col("n"), F.lit(False))
    named = keep(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(linked, F.col("best.near")).alias("form"), F.when(linked, best_n).alias("form_n")
        ),
        "word-forms",
    )
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
