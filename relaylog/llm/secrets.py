"""Secret scans: long random-looking strings, sorted out by a random forest.

Every long run of token characters is a finding. A forest trained on labelled findings looks
at its length, how often the kind of character changes, how much of it dictionary pieces
cover, the document's source path and the words beside it, and drops false alarms.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylog.llm.spans import matches
from relaylog.llm.storage import store

CANDIDATE = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+={0,2}"
#: Frequent word pieces; a secret holds few of them.
DICTIONARY = ("example", "sample", "test", "dummy", "change", "your", "the", "and", "tion", "ing", "ent", "ion", "for", "ment", "able",
              "ness", "http", "www", "com", "html", "page", "file", "user", "name", "data", "her", "tha", "ere", "ver", "ein", "que", "che")
NAMES = r"(?i)(?:secret|token|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth)[\w\"' -]{0,20}[=:]?\s*[\"']?$"
#: Credentials that services issue with a fixed beginning.
KNOWN_FORM = (r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|AIza[\w-]{35}|gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}"
              r"|[srp]k_(?:live|test)_[A-Za-z0-9]{16,}|sk-[\w-]{20,}|hf_[A-Za-z0-9]{30,}|npm_[A-Za-z0-9]{36}|pypi-[\w-]{50,})$")
#: Words before random strings that are public.
PUBLIC = r"(?i)\b(?:revision|commit|checksum|digest|sha-?[0-9]*|md5|hash|etag|uuid)[\"' :=(]*$"
FEATURES = ("length", "changes", "digits", "capitals", "dictionary", "distinct", "named", "assigned", "quoted", "test_path", "known_form", "public")
MAX_LABELLED = 20_000


def _removed(value: Column, pattern: str) -> Column:
    return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every long token-like string in a document, with its features."""
    value, before = F.col("found"), F.col("before")
    length = F.length(value)
    return (documents.where(F.col("text").rlike(r"[A-Za-z0-9_+/-]{16}")).select("doc_id", "source", F.explode(matches(F.col("text"), CANDIDATE, across=True)).alias("m"))
            .select("doc_id", "source", "m.*")
            .withColumns({
                "length": length.cast("double"),
                "changes": (F.length(F.regexp_replace(value, r"[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++", "x")) - 1) / length,
                "digits": _removed(value, "[0-9]") / length,
                "capitals": _removed(value, "[A-Z]") / length,
                "dictionary": _removed(value, "(?i)" + "|".join(DICTIONARY)) / length,
                "distinct": F.size(F.array_distinct(F.split(value, ""))).cast("double"),
                "named": before.rlike(NAMES).cast("double"),
                "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
                "quoted": before.rlike(r"[\"']$").cast("double"),
                "known_form": value.rlike(KNOWN_FORM).cast("double"),
                "public": before.rlike(PUBLIC).cast("double"),
                "test_path": F.coalesce(F.col("source").rlike("(?i)test|example|sample|doc"), F.lit(False)).cast("double"),
            }))


def label_clear_cases(candidates: DataFrame) -> DataFrame:
    """Labels for findings that leave no doubt, for corpora without reviewed ones.

    A mixed string assigned to a name such as ``token`` or ``api_key`` is a secret, and so is one
    of a known credential form wherever it stands. One made of dictionary pieces, of few different
    characters or of digits only, a plain word that is not assigned, and a string named as a
    revision or checksum are false alarms. The rest stays unlabelled.
    """
    plain = (F.col("digits") == 0) & (F.col("changes") < 0.25)
    known = F.col("known_form") == 1
    alarm = ((F.col("dictionary") > 0.3) | (F.col("distinct") < 8) | (F.col("digits") == 1)
             | (~known & ((plain & (F.col("assigned") == 0)) | ((F.col("public") == 1) & (F.col("named") == 0)))))
    secret = known | ((F.col("named") == 1) & (F.col("assigned") == 1) & ~plain)
    return candidates.withColumn("label", F.when(alarm, 0.0).when(secret, 1.0)).where("label is not null")


def train(labelled: DataFrame, limit: int = MAX_LABELLED) -> PipelineModel | None:
    """Fit the forest on up to ``limit`` labelled findings, chosen by hash. None without findings of both labels."""
    sample = (labelled.select("label", *FEATURES, F.xxhash64("doc_id", "start").alias("order")).orderBy("order").limit(limit))
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=6, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """The secrets in every whole text.

    Returns ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``sha256`` of the string,
    so that it can be revoked without being stored again, and the forest's ``probability``.
    ``labelled`` has findings as ``find_candidates`` gives them, with a ``label`` of 0 or 1; without
    it, clear cases among the findings are labelled by rule. If only one label occurs, no forest
    can be fitted and every finding is reported that has a known form or stands behind a secret's
    name, if it has a digit or is assigned. Without ``labelled``, known forms are always reported
    unless they are clear false alarms, such as examples: few of them may be in the sample. Null and empty
    texts have no findings; repeated rows are scanned each; other columns are ignored.
    """
    candidates, _ = store(find_candidates(documents.select("doc_id", "text", "source")), "secrets")
    model = train(label_clear_cases(candidates) if labelled is None else labelled)
    if model is None:
        behind_name = F.when((F.col("digits") > 0) | (F.col("assigned") == 1), F.col("named")).otherwise(0.0)
        scored = candidates.withColumn("probability", F.greatest("known_form", behind_name))
    else:
        scored = model.transform(candidates).withColumn("probability", vector_to_array("probability")[1])
    if labelled is None:
        sure = (F.col("known_form") == 1) & (F.col("dictionary") <= 0.3) & (F.col("distinct") >= 8)
        scored = scored.withColumn("probability", F.when(sure, 1.0).otherwise(F.col("probability")))
    return scored.where(F.col("probability") >= threshold).select("doc_id", "start", "end", F.sha2("found", 256).alias("sha256"), "probability")
