"""The corpus pipeline on a small built corpus; its personal data is made up for the test."""

from __future__ import annotations

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from tokenizers import Tokenizer

import corpus_pipeline
from txrisk.llm.packing import training_sequences


def test_stages(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice("the cat and dog with this that from here over under house garden".split()) for _ in range(n))
    test_item = say(30)
    copy = say(80)
    rows = [(n, say(60), "en", "s", 0) for n in range(20)]
    rows += [(100, copy, "en", "s", 0), (101, copy + " end", None, "s", 0), (102, None, "en", "s", 0), (103, "12 34 !!", "en", None, 0)]
    rows += [(104, f"{say(20)} {test_item}", "en", "s", 0), (105, f"{say(30)} write to jo.doe@mail.example.org", None, "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, test_item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.collect()})
    everything = {r[0] for r in rows}
    assert ids == [everything - {102, 103}, everything - {101, 102, 103}, everything - {101, 102, 103, 104}, everything - {101, 102, 103, 104}]
    last = docs.where("doc_id = 105").first()
    assert "jo.doe" not in last.text and last.n_chars == len(last.text) and last.lang == "en"
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    sequence, = training_sequences(packed).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id != 105}  # its surrogate has another key in each run
    for r in packed.where("doc_id != 105").collect():
        assert sequence.ids[r.offset : r.offset + r.length] == [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
    # Started again, the run only reads what is finished.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run").exceptAll(packed).isEmpty()
    assert {r.doc_id for r in packed.collect()} == ids[-1] and packed.select("sequence_id").distinct().count() == 1


def test_documents_without_any_language_label_stay(spark, tmp_path):
    rows = [(1, "A text."), (2, None), (3, "12 34 !!"), (4, "Ещё текст"), (5, "")]
    docs = spark.createDataFrame([(*r, None, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and [(r.doc_id, r.lang) for r in kept.orderBy("doc_id").collect()] == [(1, None), (4, None)]


def test_columns_named_like_results_come_back_unchanged(spark, tmp_path):
    rows = [(n, "the cat and the dog" if n % 2 else "der Hund und die Katze", "en" if n % 2 else "de", "s", 0, "x", 0.5) for n in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score double")
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == set(rows)
