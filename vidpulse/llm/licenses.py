"""Licence notices found by a positional index of rare licence words.

Every text is reduced once to the places of the words that licence templates
use. Their document frequencies over the whole corpus tell which words of each
template are rarest, and those go into an index from a word to its places in the
templates. Each place of such a word in a text then says where the template would
begin. A template matches where its rare words and its key phrase agree on that.
The work grows with the number of such places, however often a text repeats them.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import written

#: Notices that licences ask to be placed in files, by label: the usual wording in
#: lower case, and the phrase that must occur.
TEMPLATES = [
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "under the terms of the gnu general public license", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "hereby granted"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]
#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Rare words of a template that must agree in position.
RARE_WORDS = 3
#: Words of the templates that stand in nearly every text, and so aren't looked up.
_COMMON = set("a and any are copy for in into is of or that the this to use with".split())

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Java matches A-Z and a-z alike, and nothing else, under (?i).
_NAMED = rf"(?<!{_ANY_CASE_WORD})(?:{'|'.join(p.replace(' ', _GAP) for p in PHRASES)})(?!{_ANY_CASE_WORD})"

def _vocabulary(templates: list[tuple[str, str, str]]) -> list[str]:
    return sorted({w for _, text, _ in templates for w in text.split()} - _COMMON)


def read_places(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: a number of its own, doc_id, n_words, what names a licence outright,
    and ``places``, the words of the vocabulary with their positions."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all(F.lower(text), F.lit(f"({_WORD}+)"))
    before = lambda any_text: F.regexp_count(F.regexp_extract(text, f"(?is)^({any_text}){_NAMED}", 1), F.lit(f"{_ANY_CASE_WORD}+"))
    named = docs.select(
        F.col(id_col).alias("doc_id"),
        text.alias(text_col),
        words.alias("words"),
        F.regexp_extract_all(text, F.lit(f"(?i)({_NAMED})")).alias("named"),
    )
    found = F.size("named") > 0
    label = lambda x: reduce(lambda rest, p: F.when(F.lower(x).startswith(p.split()[0]), PHRASES[p]).otherwise(rest), PHRASES, F.lit(None).cast("string"))
    return named.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size("named").cast("long").alias("n_base"),
        F.when(found, before(".*?")).cast("long").alias("first_word"),
        F.when(found, before(".*")).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.transform("named", label))).alias("base"),
        F.filter(F.transform("words", lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x["w"].isin(vocabulary)).alias("places"),
    )


def index(places: DataFrame, templates: list[tuple[str, str, str]]) -> list[tuple[str, int, int]]:
    """(word, template number, place there) of the words that must agree: each
    template's rarest by document frequency, and those of its phrase.

    One count for each word of the templates reaches the driver."""
    words = F.explode(F.array_distinct(F.transform("places", lambda x: x["w"]))).alias("w")
    seen = {r["w"]: r["count"] for r in places.select(words).groupBy("w").count().collect()}
    found = []
    for number, (_, text, phrase) in enumerate(templates):
        split = text.split()
        rarest = sorted(set(split) - _COMMON, key=lambda w: (seen.get(w, 0), w))[:RARE_WORDS]
        start = len(text[: text.index(phrase)].split())
        at = {split.index(w) for w in rarest} | set(range(start, start + len(phrase.split())))
        found += [(split[k], number, k) for k in sorted(at) if split[k] not in _COMMON]
    return found


def matches(places: DataFrame, templates: list[tuple[str, str, str]]) -> DataFrame:
    """(row, own): the labels of the templates that match each row, if any do."""
    spark, postings = places.sparkSession, index(places, templates)
    wanted = [(n, label, sum(number == n for _, number, _ in postings)) for n, (label, *_) in enumerate(templates)]
    # Both tables are as long as the templates, whatever the corpus.
    by_word = F.broadcast(spark.createDataFrame(postings, "w string, template int, at int"))
    needed = F.broadcast(spark.createDataFrame(wanted, "template int, label string, needed int"))
    begins = places.select("row", F.inline("places")).join(by_word, "w").groupBy("row", "template", (F.col("i") - F.col("at")).alias("begin"))
    agreed = begins.agg(F.count(F.lit(1)).alias("n")).join(needed, "template").where("n = needed")
    return agreed.groupBy("row").agg(F.collect_set("label").alias("own"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         templates: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """Licence notices of every row.

    doc_id; n_words; n_base, first_word and last_word: how often and at which
    words a licence is named outright; base_labels from those names; labels,
    with those of matching ``templates`` (label, text, phrase); score: 1 where a
    licence is named, 0.9 where only a template matches, else 0. Labels are
    distinct, sorted and joined by commas; none gives an empty string. Null and
    empty texts have no words and no labels; repeated rows are read each on its own."""
    places = written(read_places(docs, _vocabulary(templates), id_col, text_col), "licence-words")
    labelled = places.drop("places").join(matches(places, templates), "row", "left")
    own = F.coalesce("own", F.array().cast("array<string>"))
    return labelled.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", own)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).when(F.size(own) > 0, 0.9).otherwise(0.0).alias("score"),
    )
