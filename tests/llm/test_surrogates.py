"""Surrogates for personal data.  All names, addresses and numbers here are made up for the test."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from txrisk.llm import surrogates
from txrisk.llm.surrogates import assign_surrogates, documents_without_personal_data, replace_personal_data

SCHEMA = "doc_id long, text string, key string"


def test_formats_and_coreference(spark):
    text = "Mrs. Anna Schmidt (anna.schmidt@mail.example.org, +1 (415) 555-0132) at 10.20.30.40 paid with 4111 1111 1111 1111. Ask Mrs. Anna Schmidt or Господин Иван Петров."
    rows = [(1, text, None), (2, "Again anna.schmidt@mail.example.org\nend", "k"), (2, None, "k"), (3, "", "k"), (4, "Version 1.2.3, 12 (34) and Mr. x", "k"), (None, text, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = replace_personal_data(docs, "one key", "n").collect()
    assert out[0].__fields__ == [*docs.columns, "n"]
    by_id = {(r.doc_id, r.text is None): r for r in out}
    new = by_id[1, False].text
    shape = r"Mrs\. (\w+ [A-Z][a-z]{6}) \(([a-z]{4}\.[a-z]{7}@[a-z]{4}\.[a-z]{7}\.org), \+1 \(\d{3}\) \d{3}-\d{4}\) at \d+\.\d+\.\d+\.\d+ paid with \d{4} \d{4} \d{4} \d{4}\. Ask Mrs\. (\w+ \w+) or Господин (\w+) [А-Я][а-я]{5}\."
    match = re.fullmatch(shape, new)
    assert match and match[1] == match[3] and match[1].split()[0] in surrogates.FIRST_NAMES["latin", "female"]
    assert match[4] in surrogates.FIRST_NAMES["cyrillic", "male"] and by_id[2, False].text == f"Again {match[2]}\nend"
    assert by_id[None, False].text == new and by_id[1, False].n == 7
    assert [by_id[k].text for k in ((2, True), (3, False), (4, False))] == [None, "", "Version 1.2.3, 12 (34) and Mr. x"]
    assert not {"Anna Schmidt", "4111 1111 1111 1111", "10.20.30.40"} & set(re.findall(r"[\w .]+", new))
    assert replace_personal_data(docs, "another key").where("doc_id = 1").first().text != new
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_national_phone_and_card_formats(spark):
    private = ["415-555-0132", "415.555.0132", "1-415-555-0132", "030 1234567", "030/1234567", "020 7946 0958", "01 23 45 67 89", "8 (495) 123-45-67", "495 123-45-67", "612 34 56 78", "91 234 56 78", "3782 822463 10005", "3056-930902-5904"]
    clean = ["2023-01-15", "01.02.2023", "05-12-2023 10:30", "01/02/2023 1234", "1,415,555,013", "978-3-16-148410-0", "0.5 1234", "10 000 000", "2023 123456 12345", "12-34-56", "100 200 300"]
    docs = spark.createDataFrame([(n, f"See {x}, or not.", None) for n, x in enumerate(private + clean)], SCHEMA)
    got = {r.doc_id: r for r in replace_personal_data(docs, "k", "n").collect()}
    for n, x in enumerate(private + clean):
        if x in clean:
            assert got[n].text == f"See {x}, or not."
        else:
            assert got[n].n == 1 and x not in got[n].text and re.sub(r"\d", "0", got[n].text) == re.sub(r"\d", "0", f"See {x}, or not.")


def test_a_person_stays_the_same_without_title(spark):
    text = "Mr. John Smith came. Mr. Smith and Mr Smith sat; John Smith spoke. Smith's hat, John! Smithson and Johnny left. Mrs. Smith stayed."
    docs = spark.createDataFrame([(1, text, None), (2, "A smith called Smith.", None)], SCHEMA)
    got = {r.doc_id: r for r in replace_personal_data(docs, "k", "n").collect()}
    match = re.fullmatch(r"Mr\. (\w+) (\w+) came\. Mr\. (\w+) and Mr (\w+) sat; (\w+) (\w+) spoke\. (\w+)'s hat, (\w+)! Smithson and Johnny left\. Mrs\. (\w+) stayed\.", got[1].text)
    first, last = {match[n] for n in (1, 5, 8)}, {match[n] for n in (2, 3, 4, 6, 7, 9)}
    assert len(first) == len(last) == 1 and not (first | last) & {"John", "Smith"} and got[1].n == 7
    assert got[2].text == "A smith called Smith." and got[2].n == 0


def test_first_names_under_one_surname_stay_distinct(spark):
    names = spark.range(600).select(F.concat(F.lit("Mr. A"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"), F.lit(" Smith")).alias("value"))
    got = assign_surrogates(names, "key").collect()
    assert len({r.surrogate for r in got}) == 600 and len({r.surrogate.split()[-1] for r in got}) == 1


def test_distinct_values_stay_distinct(spark):
    # Two-letter surnames collide often, so several attempts are needed.
    names = spark.range(26 * 26).select(F.concat(F.lit("Mr. "), F.char(65 + F.col("id") % 26), F.char((97 + F.col("id") / 26).cast("int"))).alias("value"))
    got = assign_surrogates(names, "key").collect()
    assert len({r.surrogate for r in got}) == len(got) == 676
    assert not {r.surrogate for r in got} & {r.value for r in got}


def test_a_full_shape_of_short_values_still_ends(spark):
    # Made-up addresses of one vowel at a domain of one vowel: all 25 that look alike are taken.
    taken = [(f"{a}@{b}.com",) for a in "aeiou" for b in "aeiou"]
    got = assign_surrogates(spark.createDataFrame(taken, "value string"), "key").collect()
    assert len({r.surrogate for r in got}) == 25 and not {r.surrogate for r in got} & {v for v, in taken}


def test_columns_of_any_name_come_back_unchanged(spark):
    row = (1, "write to jo.doe@mail.example.org", "a", "b", "c")  # made up for the test
    docs = spark.createDataFrame([row], "doc_id long, text string, text_key string, surrogates string, `Pattern` string")
    changed = replace_personal_data(docs, "key")
    assert changed.columns == docs.columns and changed.first()[2:] == row[2:] and changed.first().text != row[1]


def test_corpus(spark, small_dir):
    pattern = re.compile(r"[\w.]+@[\w.]+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}")
    before = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()}
    after = {r.doc_id: r for r in documents_without_personal_data(spark, small_dir).collect()}
    assert before.keys() == after.keys() and sum(r.n_replaced for r in after.values()) > 20
    for doc_id, text in before.items():
        old, new = pattern.findall(text), after[doc_id].text
        assert len(pattern.findall(new)) == len(old) and not set(old) & set(pattern.findall(new))
        assert (new == text) == (after[doc_id].n_replaced == 0)
