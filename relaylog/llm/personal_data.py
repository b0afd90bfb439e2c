"""Personal data: exact patterns, and identifiers found by the words they stand behind.

Addresses and numbers of known form are the seeds. The two words before each seed are a
lexical pattern; a pattern that mostly precedes one kind of personal data is trusted, and what
else it precedes joins the known identifiers. These in turn support further patterns. The
graph between patterns and identifiers is scored until no identifier changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylog.llm.spans import chunks, let, matches, part, so_far
from relaylog.llm.storage import document_key, store

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,rank:int,end:int>>"

# Possessive forms of the plain patterns, so that long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: What an identifier of unknown form may look like.
IDENTIFIER = r"(?<![^\s(\[<\"':])(?:[^\s@]{1,64}@[^\s@]{1,255}|[+(]?[0-9][0-9\x20().-]{5,30}[0-9])(?![0-9A-Za-z])"

MIN_SUPPORT = 5
MIN_CONFIDENCE = 0.8


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def _kept(text: Column, maybe: Column, pattern: str, rank: int, test) -> Column:
    found = F.when(maybe, F.filter(matches(text, pattern), lambda m: test(m["found"])))
    spans = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))
    return F.coalesce(spans, F.array()).cast(SPANS)


def exact_spans(text: Column) -> Column:
    """Addresses and numbers of known form, in the order of their starts."""
    parts = lambda found: F.split(found, r"\.")
    return F.array_sort(F.concat(
        _kept(text, text.contains("@"), EMAIL, 0, lambda f: F.lit(True)),
        _kept(text, text.rlike(r"[0-9]\.[0-9]"), IP, 1, lambda f: F.forall(
            parts(f), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3)
            & (F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255))),
        _kept(text, text.rlike(r"[0-9][\x20-]?[0-9]"), CARD, 2, lambda f: F.length(_digits(f)).between(14, 19) & _passes_luhn(_digits(f))),
        _kept(text, text.contains("+"), PHONE, 3, lambda f: F.length(_digits(f)).between(10, 15)),
    ))


def discovered_spans(documents: DataFrame) -> DataFrame:
    """Identifiers of other forms, by the patterns that the exact ones induce: ``doc_id`` and ``added`` spans."""
    mentions, _ = store(
        documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.explode(matches(F.col("text"), IDENTIFIER)).alias("m"))
        .select("doc_id", "m.start", "m.end", F.lower(F.regexp_replace("m.found", r"[\s().-]", "")).alias("value"),
                F.lower(F.regexp_extract("m.before", r"([^\s]+\s+[^\s]+)\s*[\s(\[<\"':]$", 1)).alias("pattern"),
                F.get(exact_spans(F.col("m.found")), F.lit(0))["rank"].alias("rank")), "personal-data")
    uses = mentions.where("pattern <> ''").groupBy("pattern", "value").agg(F.min("rank").alias("rank"))
    known = uses.where("rank is not null").groupBy("value").agg(F.min("rank").alias("known"))
    state, settled = None, False
    while not settled:  # identifiers only join, and their kinds only fall in rank, so this ends
        trusted = _trusted_patterns(uses, known)
        scores = (uses.join(trusted, "pattern").groupBy("value", "kind").agg(F.max("confidence").alias("confidence"))
                  .groupBy("value").agg(F.max_by("kind", "confidence").alias("known")))
        known, _ = store(known.union(scores).groupBy("value").agg(F.min("known").alias("known")), "personal-data")
        before, state = state, known.agg(F.count("*"), F.sum("known")).first()
        settled = state == before
    return (mentions.where("rank is null").join(_trusted_patterns(uses, known), "pattern").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct(F.col("start"), F.col("kind").alias("rank"), F.col("end")))).alias("added")))


def _trusted_patterns(uses: DataFrame, known: DataFrame) -> DataFrame:
    counts = uses.join(known, "value", "left").groupBy("pattern", "known").agg(F.count("*").alias("n"))
    return (counts.groupBy("pattern").agg(F.sum("n").alias("total"), F.max(F.when(F.col("known").isNotNull(), F.struct("n", "known"))).alias("top"))
            .where(F.col("top.n") >= MIN_SUPPORT).withColumn("confidence", F.col("top.n") / F.col("total"))
            .where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern", F.col("top.known").alias("kind"), "confidence"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` with its ``exact`` and ``added`` spans, one row per row. Null texts count as empty."""
    documents = documents.select("doc_id", document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    added = discovered_spans(documents.select(F.col("key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "key")
    found = documents.select("doc_id", "key", exact_spans(F.col("text")).alias("exact")).join(added, "key", "left").drop("key")
    apart = F.filter("added", lambda a: ~F.exists("exact", lambda e: (e["start"] < a["end"]) & (e["end"] > a["start"])))
    return found.withColumn("added", F.coalesce(apart, F.array().cast(SPANS)))


def _join(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def report_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and places of the personal data in every whole text.

    Returns ``doc_id``, the number of exact finds of each kind, ``base_sha256`` (of the exact
    ones, as ``kind:start:end`` joined by commas) and ``spans`` (the discovered ones too). Other
    columns are ignored, repeated rows are kept, and an empty table gives no rows.
    """
    count = lambda rank: F.size(F.filter("exact", lambda s: s["rank"] == rank)).cast("long")
    return find_personal_data(documents).select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(_join(F.col("exact")), 256).alias("base_sha256"), _join(F.array_union("exact", "added")).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each find replaced by its kind, such as ``[EMAIL]``.

    All columns stay; ``n_chars`` follows the new text where it exists. Null texts stay null.
    Finds that overlap are replaced together, by the kind of the first. Documents may lack an id or share one.
    """
    rows = documents.select(document_key().alias("key"), F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    added = discovered_spans(rows.select(F.col("key").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "key")
    text, names = F.col("row.text"), F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    # Pieces of the new text: what stands before each find, and its kind. A find that starts within the last one only lengthens it.
    def replace(found: Column) -> Column:
        def one(span: Column, done: Column) -> Column:
            piece = F.concat(part(found["chunks"], done, span["start"]), F.element_at(names, span["rank"] + 1))
            return F.when(span["start"] >= done, piece).otherwise("")

        ends = F.transform(found["spans"], lambda s: s["end"])
        done = so_far(ends, lambda a, b: F.greatest(a, b))
        new = let(done, lambda d: F.array_join(F.transform(found["spans"], lambda s, i: one(s, F.get(d, i))), ""))
        return F.concat(new, part(found["chunks"], F.array_max(ends), found["length"]))

    spans = F.array_sort(F.concat(exact_spans(text), F.coalesce("added", F.array().cast(SPANS))))
    found = let(spans, lambda s: F.when(F.size(s) > 0, F.struct(s.alias("spans"), chunks(text).alias("chunks"), F.length(text).alias("length"))))
    new = let(found, lambda f: F.when(f.isNotNull(), replace(f)))
    masked = rows.join(added, "key", "left").select("row", new.alias("new"))
    changed = {"text": F.coalesce("new", text)}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.isnotnull("new"), F.length("new")).otherwise(F.col("row.n_chars")).cast(documents.schema["n_chars"].dataType)
    return masked.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
