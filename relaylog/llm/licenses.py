"""License scans: fixed phrases, and an exact set-similarity join with notice templates.

A text block is a line with the words after it that a wrapped notice can fill, up to the next
blank line. It matches a template when it contains a given share of the template's distinct
words. Words are ordered from rare to frequent over the whole corpus. A matching
block must contain one of a template's rarest words, so only blocks with such a word are
joined; length and position bounds then drop pairs that cannot reach the share.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylog.llm.storage import document_key

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as licenses word them, and their labels.
TEMPLATES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "gpl-notice": "This work is licensed under the GNU General Public License, version 3",
    "mit-notice": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
}

#: The words that tell a notice from others of the same wording.
TELLING = {"apache-notice": "apache", "cc-by-nc-notice": "nc", "cc-by-sa-notice": "sa", "gpl-notice": "gnu", "mit-notice": "mit"}

CONTAINMENT = 0.8
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Lines without a word, such as those of a comment.
BLANK_LINES = r"\n(?:[\x00-\x09\x0B-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+\n)++"


def count_words(text: Column) -> Column:
    """The number of words: runs of letters, digits and all characters beyond ASCII."""
    return F.size(F.split(text, f"{GAP}+")) - F.when(text.rlike(f"^{GAP}"), 1).otherwise(0) - F.when(text.rlike(f"{GAP}\\z"), 1).otherwise(0)


def phrase_columns(text: Column, words: Column) -> dict[str, Column]:
    """Count and first and last places of the phrases in a text, and their labels."""
    count, firsts, lasts, labels = F.lit(0), [], [], []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        pattern = f"(?i)(?<!{WORD})" + f"{GAP}+".join(parts) + f"(?!{WORD})"
        pieces = F.when(text.rlike(pattern), F.split(text, pattern))
        count = count + F.coalesce(F.size(pieces) - 1, F.lit(0))
        firsts.append(_words_or_none(F.element_at(pieces, 1)))
        lasts.append(words - _words_or_none(F.element_at(pieces, -1)) - len(parts))
        labels.append(F.when(pieces.isNotNull(), F.lit(label)))
    return {"n_base": count.cast("long"), "first_word": F.least(*firsts).cast("long"), "last_word": F.greatest(*lasts).cast("long"),
            "base": F.array_sort(F.array_compact(F.array(*labels)))}


def _words_or_none(piece: Column) -> Column:
    return F.when(piece.rlike(WORD), count_words(piece)).when(piece.isNotNull(), 0)


def template_words(text: str) -> list[str]:
    return sorted(set(re.findall("[a-z0-9]+", text.lower())))


def match_templates(documents: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Every (document, template) pair where a text block contains the template to the given share.

    The word that ``TELLING`` has for a label must be there too. Returns ``doc_id``, ``label`` and ``score``, the largest share over the document's blocks.
    """
    spark = documents.sparkSession
    sets = {label: template_words(text) for label, text in templates.items()}
    vocabulary = sorted({w for words in sets.values() for w in words})
    known = F.array(*map(F.lit, vocabulary))

    def known_words(text: str) -> Column:
        return F.array_intersect(F.split(F.lower(text), f"{GAP}+"), known)

    seen = {r.word: r["count"] for r in documents.select(F.explode(known_words("text")).alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))
    rows = []
    for label, words in sets.items():
        ranked = sorted(words, key=order.index)
        need = max(1, math.ceil(containment * len(ranked) - 1e-9))
        rows += [(w, label, at, ranked, need, TELLING.get(label) if TELLING.get(label) in words else None) for at, w in enumerate(ranked[: len(ranked) - need + 1])]
    index = spark.createDataFrame(rows, "word string, label string, at int, template array<string>, need int, telling string")
    rare = F.array(*map(F.lit, sorted({r[0] for r in rows})))
    ranked = F.filter(F.array(*map(F.lit, order)), lambda w: F.array_contains("words", w))
    least = min(r[4] for r in rows)

    def may_match(words: Column) -> Column:
        enough = [F.size(F.array_intersect(words, F.array(*map(F.lit, ranked)))) >= need for ranked, need in {r[1]: r[3:5] for r in rows}.values()]
        return F.arrays_overlap(words, rare) & reduce(or_, enough)

    longest = max(len(re.findall("[a-z0-9]+", text.lower())) for text in templates.values())
    block = rf"(?md)^(?=([^\n]*+(?:{GAP}++{WORD}++){{0,{longest - 1}}}+))"
    lines = (documents.where(F.size(F.filter(F.array(known_words("text")), may_match)) > 0)
             .select("doc_id", F.explode(F.split("text", BLANK_LINES)).alias("text"))
             .select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(block), F.lit(1))).alias("line"))
             .select("doc_id", known_words("line").alias("words")))
    # The rarest word that a pair shares leaves room for enough others in both, or the pair cannot match.
    pairs = (lines.where((F.size("words") >= least) & F.arrays_overlap("words", rare)).select("doc_id", ranked.alias("words"))
             .select("doc_id", "words", F.posexplode("words").alias("place", "word")).join(F.broadcast(index), "word")
             .where(F.size("words") >= F.col("need"))
             .where(F.least(F.size("template") - F.col("at"), F.size("words") - F.col("place")) >= F.col("need")))
    shared = F.size(F.array_intersect("words", "template"))
    return (pairs.where((shared >= F.col("need")) & (F.isnull("telling") | F.expr("array_contains(words, telling)"))).groupBy("doc_id", "label")
            .agg(F.max(shared / F.size("template")).alias("score")))


def scan_licenses(documents: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """License findings of every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (the word numbers where the first and last of them start, else null),
    ``base_labels``, ``labels`` (those of matching templates too) and ``score``: 1 if a phrase was
    found, else the best share of a template. Null texts count as empty. Other columns are
    ignored, repeated rows are kept, and an empty table gives no rows.
    """
    documents = documents.select("doc_id", document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    more = match_templates(documents.select(F.col("key").alias("doc_id"), "text"), templates, containment).groupBy(F.col("doc_id").alias("key")).agg(
        F.collect_set("label").alias("more"), F.max("score").alias("best"))
    words = F.coalesce(_words_or_none(F.col("text")), F.lit(0))
    counted = documents.withColumn("n_words", words.cast("long"))
    found = counted.select("doc_id", "key", "n_words", *(c.alias(n) for n, c in phrase_columns(F.col("text"), F.col("n_words")).items()))
    both = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return found.join(more, "key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(both, ",").alias("labels"), F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
