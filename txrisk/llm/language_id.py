"""Language identification in two steps: the language family, then the language.

A first set of linear support vector machines tells the families apart; within
the chosen family one machine for each pair of its languages votes.  Closely
related languages thus never compete with distant ones for the same weights.
Features are the hashed letter trigrams of the whole text, as square roots of
their shares, so that a line repeated a thousand times doesn't outvote the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import keep, read_documents
from txrisk.llm.words import flat_text, small_batches

UNKNOWN = "und"
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 400
#: Families of common languages by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
}

#: Two classes, and the weights and bias whose sign tells the first (negative) from the second.
Machine = tuple[str, str, np.ndarray, float]


def _trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Feature rows of 256 texts at a time."""
    data, offsets = flat_text(pc.utf8_lower(texts))
    letter = ((data > 96) & (data < 123)) | (data > 127)
    keep_ = letter.copy()
    keep_[1:] |= letter[:-1]  # one gap after each word
    first = np.concatenate([[0], np.cumsum(keep_)])[offsets]
    line = np.where(letter, data, 32)[keep_].astype(np.uint32)
    line = np.concatenate([line, np.full(2, 32, np.uint32)])
    code = ((line[:-2] | line[1:-1] << np.uint32(8) | line[2:] << np.uint32(16)) * np.uint32(2654435761)) >> np.uint32(20)
    for begin in range(0, len(texts), 256):
        at = first[begin : begin + 257]
        rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
        counts = np.bincount(rows * FEATURES + code[at[0] : at[-1]], minlength=(len(at) - 1) * FEATURES).reshape(-1, FEATURES)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        at = 0
        for rows in _trigrams(batch.column("text")):
            values = pa.FixedSizeListArray.from_arrays(pa.array(rows.astype(np.float32).ravel()), FEATURES).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(at, len(rows)), values], ["lang", "features"])
            at += len(rows)


def _family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def _separate(sample: DataFrame, groups: dict[str, list[str]]) -> list[Machine]:
    """One linear machine for each pair of groups of languages."""
    machines = []
    for a, b in combinations(sorted(groups), 2):
        rows = sample.where(F.col("lang").isin(groups[a] + groups[b])).select(
            F.col("lang").isin(groups[b]).cast("double").alias("label"), array_to_vector("features").alias("features")
        )
        model = LinearSVC(maxIter=12, regParam=1e-4, standardization=False).fit(rows)
        machines.append((a, b, model.coefficients.toArray(), float(model.intercept)))
    return machines


class LanguageModel:
    """Machines between families, and between the languages of each family."""

    def __init__(self, sample: DataFrame, languages: list[str]):
        self.families: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.families.setdefault(_family_of(language), []).append(language)
        self.between = _separate(sample, self.families)
        self.within = {family: _separate(sample, {x: [x] for x in members}) for family, members in self.families.items()}

    @staticmethod
    def _vote(rows: np.ndarray, machines: list[Machine], classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class with most support in each row, and its mean support from its own machines."""
        support = np.zeros((len(rows), len(classes)))
        for a, b, weights, bias in machines:
            second = 1 / (1 + np.exp(np.clip(-2 * (rows @ weights + bias), -50, 50)))
            support[:, classes.index(a)] += 1 - second
            support[:, classes.index(b)] += second
        if len(classes) == 1:
            support += 1
        best = support.argmax(axis=1)
        return best, support[np.arange(len(rows)), best] / max(1, len(classes) - 1)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = sorted(self.families)
        family, score = self._vote(rows, self.between, names)
        language = np.full(len(rows), UNKNOWN, object)
        for n, name in enumerate(names):
            own = np.flatnonzero(family == n)
            best, support = self._vote(rows[own], self.within[name], self.families[name])
            language[own] = np.array(self.families[name], object)[best]
            score[own] *= support
        return language, score


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fits on rows of ``text`` and ``lang``: about ``per_language`` of each language, chosen by a hash of the text.

    Rows without a text or a language are left out; without any row there is
    no model.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n))), F.col("lang"))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sample = keep(chosen.repartition(6).mapInArrow(_features, "lang string, features array<float>"), "language-sample")
    return LanguageModel(sample, [r.lang for r in sample.select("lang").distinct().collect()])


def identify_languages(docs: DataFrame, model: LanguageModel | None, *carry: str, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``carry`` columns of each row with the language of its whole ``text`` and a score (0 to 1).

    ``names`` are those of the two new columns.  Equal texts get equal
    results, and repeated rows are judged one by one.  The language is ``und``, with score 0, when the text is null or has no
    letter, or when there is no model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pc.fill_null(batch.column("text"), "")
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (model is not None)
            found = [model.predict(rows) for rows in _trigrams(texts)] if model else []
            language = np.concatenate([f[0] for f in found]) if found else np.full(len(texts), UNKNOWN, object)
            score = np.concatenate([f[1] for f in found]) if found else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carry), pa.array(np.where(known, language, UNKNOWN), pa.string()), pa.array(np.where(known, score, 0.0))],
                [*carry, *names],
            )

    kept = docs.select(*carry, F.col("text").cast("string").alias("text")) if "text" not in carry else docs.select(*carry)
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return kept.mapInArrow(run, f"{schema}, `{names[0]}` string, `{names[1]}` double")


def held_out() -> Column:
    """Whether a document is kept from training: a quarter, chosen by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read_documents(spark, folder)
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model, "doc_id").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
