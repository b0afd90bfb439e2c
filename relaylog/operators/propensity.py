"""Read propensity: how likely an outbound message is to be read.

A logistic regression over message attributes known at send time (type,
author type, source, sending line, hour and weekday, text shape). Training
uses only examples inserted before a cutoff; later examples are scored. The
fitted pipeline is saved so scoring can run apart from training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylog.operators.analytics import read_message_uuids
from relaylog.operators.cleaning import clean_messages
from relaylog.operators.quality import ntz
from relaylog.functions.times import read_time

CATEGORICAL = ("message_type", "author_type", "source_type", "masked_from_addr", "hour", "weekday")
NUMERIC = ("no_content", "log_length", "has_placeholder")


def read_examples(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Cleaned outbound messages with a uuid and readable insert time, labelled 1 when read."""
    rows = clean_messages(messages).withColumn("ts", read_time("inserted_at")).where(
        (F.col("direction") == "outbound") & F.col("uuid").isNotNull() & F.col("ts").isNotNull()
    )
    labelled = rows.join(read_message_uuids(statuses), on="uuid", how="left")
    return labelled.withColumn("label", F.coalesce(F.col("was_read"), F.lit(False)).cast("double")).drop("was_read")


def with_features(examples: DataFrame) -> DataFrame:
    """Send-time features; the exported last status is never used."""
    content = F.col("content")
    return examples.select(
        "*",
        F.hour("ts").cast("string").alias("hour"),
        F.dayofweek("ts").cast("string").alias("weekday"),
        content.isNull().cast("double").alias("no_content"),
        F.log1p(F.coalesce(F.length(content), F.lit(0))).cast("double").alias("log_length"),
        F.coalesce(content.contains("{{"), F.lit(False)).cast("double").alias("has_placeholder"),
    ).fillna("(none)", subset=[c for c in CATEGORICAL if c not in ("hour", "weekday")])


def read_model_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def read_propensity(messages: DataFrame, statuses: DataFrame, cutoff: dt.datetime,
                    model_path: str | None = None) -> DataFrame:
    """Train on examples before ``cutoff`` and score every example at or after it: id, uuid, score."""
    examples = with_features(read_examples(messages, statuses))
    train = examples.where(F.col("ts") < ntz(cutoff))
    held_out = examples.where(F.col("ts") >= ntz(cutoff))
    model = read_model_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    scored = model.transform(held_out)
    return scored.select("id", "uuid", vector_to_array("probability")[1].alias("score"))
