"""Personal data replaced by surrogates of the same kind.

E-mail addresses, IP addresses, phone and card numbers and names after a title
are detected.  Each distinct value gets one surrogate, derived from a secret
key, wherever it occurs, so texts stay coherent.  A surrogate keeps the format
of its value: digits stay digits, vowels vowels, capitals capitals, scripts and
separators stay, and first names keep the gender of the title.  First name and
surname have surrogates of their own, so a person stays the same with another
title, by surname only, or where the text goes on without a title.

Distinct values keep distinct surrogates: all pairs of the corpus are checked
against each other and against all values found, and of those that collide all
but one are derived again until none is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.tables import free_name, keep, read_documents

#: Phone numbers as written within a country: Russian, North American, with a trunk zero (nine digits at least, no date), French and Spanish.
_NATIONAL = (
    r"(?:8[ -]?)?(?:\(\d{3}\)|\d{3})[ -]?\d{3}-\d{2}-\d{2}",
    r"(?:1[ .-])?[2-9]\d{2}[ .-][2-9]\d{2}[ .-]\d{4}",
    r"(?!\d{2}[./-]\d{2}[./-]\d{4})(?=(?:[ ./-]?\d){9,12}(?!\d))0\d{1,4}[ ./-]\d{2,8}(?:[ .-]\d{2,6}){0,4}",
    r"[6-9]\d{2}(?:(?:[ .-]\d{2}){3}|(?:-\d{3}){2})",
    r"9\d[ .-]\d{3}[ .-]\d{2}[ .-]\d{2}",
)
#: Kinds in the order in which they are tried at each position.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d+])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)|(?<![\d+])3\d{3}[ -]\d{6}[ -]\d{4,5}(?!\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)"
    rf"|(?<![\d+])(?<!\d[.,/-])(?:{'|'.join(_NATIONAL)})(?![.,/-]?\d)",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
_FEMALE = r"^(Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа)\b"
#: Common first names by script and gender, from which surrogates are drawn.
FIRST_NAMES = {
    ("latin", "female"): "Anna Maria Laura Julia Emma Sara Nora Clara Elena Lucia Eva Alice Marta Sofia Diana Irene",
    ("latin", "male"): "Peter Martin David Thomas Daniel Marco Simon Felix Oscar Victor Hugo Leo Adam Robert Paul Max",
    ("cyrillic", "female"): "Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана Юлия Дарья Вера Нина Софья Алина Марина Ксения",
    ("cyrillic", "male"): "Иван Пётр Сергей Андрей Дмитрий Николай Павел Михаил Алексей Олег Игорь Виктор Юрий Максим Роман Борис",
}
_HEX = "0123456789abcdef"
#: Sixteen letters for each hexadecimal digit: consonants and vowels by script.
_LETTERS = {"consonant": "bcdfghjklmnprstv", "vowel": "aeiouaeiouaeioua", "cyrillic consonant": "бвгджзклмнпрстфх", "cyrillic vowel": "аеиоуаеиоуаеиоуа"}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _stream(value: Column, attempt: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), value), 256)


def _reshape(value: Column, stream: Column) -> Column:
    """Each digit and letter replaced by one of its own sort, from the key's stream."""

    def other(c: Column, i: Column) -> Column:
        h = F.substring(stream, i % 64 + 1, F.lit(1))
        low = F.lower(c)
        letter = (
            F.when(low.rlike("^[аеёиоуыэюя]$"), F.translate(h, _HEX, _LETTERS["cyrillic vowel"])).when(low.rlike(r"^\p{IsCyrillic}$"), F.translate(h, _HEX, _LETTERS["cyrillic consonant"]))
            .when(low.rlike("^[b-df-hj-np-tv-z]$"), F.translate(h, _HEX, _LETTERS["consonant"])).otherwise(F.translate(h, _HEX, _LETTERS["vowel"]))
        )
        return F.when(c.rlike("^[0-9]$"), F.translate(h, "abcdef", "135792")).when(~c.rlike(r"^\p{L}$"), c).when(c == low, letter).otherwise(F.upper(letter))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def surrogate(value: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The surrogate of one value, of a name its surname; another ``attempt`` gives another surrogate."""
    stream = _stream(value, attempt, key)
    number = lambda at: F.conv(F.substring(stream, at, 2), 16, 10)
    top = F.substring_index(value, ".", -1)
    fixed = F.regexp_extract(value, r"^\+\d{1,3}|^0|^", 0)
    # A short value has few look-alikes, and all may be taken; it grows with every fifth attempt.
    more = lambda letters: _reshape(F.repeat(letters, F.floor(attempt / 5).cast("int")), F.substring(stream, 33, 32))
    surname = F.concat(_reshape(value, F.substring(stream, 3, 62)), more(F.when(value.rlike(r"\p{IsCyrillic}"), "нае").otherwise("nae")))
    return (
        F.when(kind == "email", F.concat(more(F.lit("nae")), _reshape(F.left(value, F.length(value) - F.length(top)), stream), top))
        .when(kind == "ip", F.concat_ws(".", number(1), number(3), number(5), number(7)))
        .when(kind == "phone", F.concat(fixed, _reshape(F.substring(value, F.length(fixed) + 1, F.length(value)), stream), more(F.lit("0"))))
        .when(kind == "name", surname)
        .otherwise(F.concat(_reshape(value, stream), more(F.lit("0"))))
    )


def _kind(value: Column) -> Column:
    chosen = F.lit("name")
    for kind in reversed([k for k in PATTERNS if k != "name"]):
        chosen = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(chosen)
    return chosen


def _first_names(names: DataFrame, key: str) -> DataFrame:
    """``surname, listed, first, new_first`` for distinct first names: drawn by the name itself, with a further name where two would share one under a surname."""
    lists = F.create_map(*(F.lit(x) for (script, gender), listed in FIRST_NAMES.items() for x in (f"{script} {gender}", listed)))
    stream = _stream(F.col("first"), F.lit(0), key)
    drawn = names.withColumns({"at": F.conv(F.substring(stream, 1, 1), 16, 10).cast("int"), "order": stream, "choice": F.split(F.element_at(lists, F.col("listed")), " ")})
    place = F.row_number().over(Window.partitionBy("surname", "listed", "at").orderBy("order")) - 1
    more = F.when(F.col("place") > 0, F.split(F.hex("place"), "")).otherwise(F.array().cast("array<string>"))
    digits = F.concat(F.array(F.hex("at")), more)
    chosen = F.transform(digits, lambda d: F.element_at("choice", F.conv(d, 16, 10).cast("int") + 1))
    return drawn.withColumn("place", place).select("surname", "listed", "first", F.array_join(chosen, " ").alias("new_first"))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, surrogate`` for distinct ``values``, with no surrogate twice and none that is a value.

    Names with the same surname share the surrogate of the surname, and the
    same first name before it gives the same surrogate, whatever the title.
    """
    value = F.col("value")
    words = F.split(value, " ")
    named = F.col("kind") == "name"
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(value.rlike(_FEMALE), "female").otherwise("male")
    parts = values.select("value", _kind(value).alias("kind")).withColumns({
        "surname": F.when(named, F.element_at(words, -1)).otherwise(value), "first": F.when(named & (F.size(words) > 2), words[1]),
        "listed": F.concat_ws(" ", script, gender), "title": F.when(named, F.concat(words[0], F.lit(" "))).otherwise(""),
    })
    single = _assign_distinct(parts.select(F.col("surname").alias("value"), "kind").distinct(), key)
    first = _first_names(parts.where("first is not null").select("surname", "listed", "first").distinct(), key)
    whole = parts.join(single.select(F.col("value").alias("surname"), "kind", "surrogate"), ["surname", "kind"]).join(first, ["surname", "listed", "first"], "left")
    before = F.coalesce(F.concat("new_first", F.lit(" ")), F.lit(""))
    return whole.select("value", "kind", F.concat("title", before, "surrogate").alias("surrogate"))


def _assign_distinct(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, surrogate`` for surnames and values of other kinds."""
    made = keep(values.select("value", "kind", F.lit(0).alias("attempt")).withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), F.col("attempt"), key)), "surrogates")
    while True:
        # Whoever had a surrogate first keeps it.
        owners = made.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("uses"))
        taken = owners.where("uses > 1").select("surrogate", F.col("owner.value").alias("owner"))
        real = made.select(F.col("value").alias("surrogate"), F.lit(None).cast("string").alias("owner")).join(owners, "surrogate", "left_semi")
        clashes = keep(
            made.join(taken.unionByName(real), "surrogate").where("owner is null or owner != value").select("value").distinct(), "surrogate-clashes"
        )
        if clashes.isEmpty():
            return made.select("value", "kind", "surrogate")
        again = made.join(clashes.withColumn("clash", F.lit(1)), "value", "left").withColumn("attempt", F.col("attempt") + F.coalesce("clash", F.lit(0)))
        made = keep(
            again.withColumn("surrogate", F.when(F.col("clash") == 1, surrogate(F.col("value"), F.col("kind"), F.col("attempt"), key)).otherwise(F.col("surrogate"))).drop("clash"), "surrogates"
        )


def _with_untitled(pairs: DataFrame) -> DataFrame:
    """``key, _surrogates, _pattern``: the surrogates of a text, with those of its names without title, and what finds them all."""
    old, new = F.split("value", " "), F.split("surrogate", " ")
    entry = lambda rank, value, surrogate: F.struct(F.lit(rank).alias("rank"), value.alias("value"), surrogate.alias("surrogate"))
    rest = lambda words, end: F.array_join(F.slice(words, 2, F.size(words) - end), " ")
    itself = F.array(entry(0, F.col("value"), F.col("surrogate")))
    alone = F.array(entry(1, F.element_at(old, -1), F.element_at(new, -1)))
    both = F.array(entry(2, rest(old, 1), rest(new, 1)), entry(3, rest(old, 2), rest(new, 2)))
    named = F.col("kind") == "name"
    entries = F.when(named & (F.size(old) > 2), F.concat(itself, alone, both)).when(named, F.concat(itself, alone)).otherwise(itself)
    # A word that is both a surname and a first name counts as the surname.
    each = pairs.select("key", F.explode(entries).alias("e")).groupBy("key", "e.value").agg(F.min(F.struct("e.rank", "e.surrogate")).alias("e"))
    texts = each.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "e.surrogate"))).alias("_surrogates"),
        F.sort_array(F.collect_list(F.when(F.col("e.rank") > 0, F.struct(F.length("value").alias("length"), "value"))), asc=False).alias("names"),
    )
    untitled = F.concat(F.lit(_ANY + r"|(?<!\p{L})(?:"), F.array_join("names.value", "|"), F.lit(r")(?!\p{L})"))
    return texts.select("key", "_surrogates", F.when(F.size("names") > 0, untitled).otherwise(_ANY).alias("_pattern"))


def replace_personal_data(docs: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns stay.

    ``count_as`` names a further column with the number of values replaced.
    Null texts and texts without personal data stay as they are.  Equal texts
    get equal results; rows that repeat an id are treated one by one.
    """
    text = F.col("text").cast("string")
    found = docs.select(F.unhex(F.sha2(text, 256)).alias("key"), F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)))).alias("value"))
    found = keep(found, "personal-data")
    table = assign_surrogates(found.select("value").distinct(), key)
    text_key, by_value, pattern = (free_name(docs, name) for name in ("text_key", "surrogates", "pattern"))
    pairs = _with_untitled(found.distinct().join(table, "value")).withColumnsRenamed({"_surrogates": by_value, "_pattern": pattern})
    matches = F.regexp_extract_all(text, F.col(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, F.col(pattern)).alias("before"), matches.alias("found"))
    changed = F.array_join(F.transform(parts, lambda p: F.concat(p["before"], F.coalesce(F.element_at(by_value, p["found"]), F.lit("")))), "")
    pairs = pairs.withColumnRenamed("key", text_key)
    joined = docs.withColumn(text_key, F.unhex(F.sha2(text, 256))).join(pairs, text_key, "left")
    known = F.col(by_value).isNotNull()
    columns = [F.when(known, changed).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if count_as:
        columns.append(F.when(known, F.size(matches)).otherwise(0).cast("long").alias(count_as))
    return joined.select(*columns)


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "replace this key") -> DataFrame:
    """All documents with surrogates for personal data; ``key`` decides which surrogates."""
    return replace_personal_data(read_documents(spark, folder).select("doc_id", "text"), key, "n_replaced").select("doc_id", "n_replaced", "text")
