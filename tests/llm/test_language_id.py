"""Language identification: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from txrisk.llm.language_id import document_languages, identify_languages, train_language_model


def test_held_out_accuracy(spark, mid_dir):
    found = document_languages(spark, mid_dir)
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").groupBy().agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows[1] > 150 and rows[0] > 0.95
    assert found.where("score < 0 or score > 1 or score is null").count() == 0 and found.count() == truth.count()


def test_odd_rows(spark):
    train = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chat et le chien", "fr"), (None, "en"), ("x", None), ("これは猫です", "ja")] * 5
    model = train_language_model(spark.createDataFrame(train, "text string, lang string"))
    odd = spark.createDataFrame([(1, None, "s"), (2, "", None), (None, "12 !? 34", "s"), (4, "the dog", "s"), (4, "DER HUND " * 9000, "s"), (5, "猫です", "s")], "doc_id long, text string, score string")
    got = identify_languages(odd, model, "doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en", "de", "ja"]
    assert train_language_model(spark.createDataFrame([], "text string, lang string")) is None
    assert {r.lang_pred for r in identify_languages(odd, None, "doc_id").collect()} == {"und"}
    assert identify_languages(odd.limit(0), model, "doc_id").count() == 0
