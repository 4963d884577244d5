"""From raw documents to packed training sequences.

Each stage takes the session, the documents so far and the folder of the
tables, and returns a DataFrame.  ``run`` writes every stage's result as
Parquet and starts the next stage from those files, so that a lost executor
never costs a finished stage, nor does a broken run that is started again.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.benchmark_overlap import remove_contaminated
from txrisk.llm.language_id import UNKNOWN, identify_languages, train_language_model
from txrisk.llm.near_duplicates import drop_near_duplicates
from txrisk.llm.packing import pack_documents
from txrisk.llm.surrogates import replace_personal_data
from txrisk.llm.tables import free_name, keep, read_benchmark, read_documents
from txrisk.sources.manifest import Manifest


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language, and fills in the language where the source gave none.

    Without any labelled document the languages stay unknown, and only
    documents without a letter are dropped.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(docs, "lang_pred")
    known = identify_languages(docs, model, *docs.columns, names=(found, free_name(docs, "lang_score"))).where(F.col(found) != UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that quote the benchmark."""
    return remove_contaminated(docs, read_benchmark(spark, folder))


def replace_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts surrogates in place of personal data; SURROGATE_KEY decides which.

    Without that variable each run draws a key of its own, which nobody can
    guess, so surrogates then differ between runs.
    """
    changed = replace_personal_data(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(16))
    return changed.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of the documents into training sequences: the ids of each piece, and their place."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language ID", identify_language),
    ("MinHash near-dedup", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("PII", replace_personal),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``.

    With a ``run_dir`` the results of the stages stay there, and a further run
    with the same folder goes on after the last finished stage.  An empty table
    gives an empty result.  Documents with a null or blank text go in the first
    stage.  Columns beside those of the documents pass through all stages but
    the last, whatever their names.
    """
    docs = read_documents(spark, sf_dir)
    finished = Manifest(spark, f"{run_dir}/finished", "stage string, path string") if run_dir else None
    known = {e.stage: e.path for e in finished.entries()} if finished else {}
    for name, stage in STAGES:
        if name in known:
            docs = spark.read.parquet(known[name])
            continue
        result = stage(spark, docs, sf_dir)
        if finished:
            path = f"{run_dir}/{name.lower().replace(' ', '-')}-{uuid.uuid4().hex[:12]}"
            result.write.option("compression", "zstd").parquet(path)
            finished.add(name, path)
            docs = spark.read.schema(result.schema).parquet(path)
        else:
            docs = keep(result, name.lower().replace(" ", "-"))
    return docs
