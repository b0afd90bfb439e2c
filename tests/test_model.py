"""The read propensity model ranks held-out messages better than chance."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from relaylog.operators.propensity import read_examples, read_propensity
from relaylog.operators.quality import ntz
from relaylog.sources.tables import read_messages, read_statuses

CUTOFF = dt.datetime(2024, 5, 1)


def test_held_out_auc(spark, sf001, tmp_dir):
    m, s = read_messages(spark, sf001), read_statuses(spark, sf001)
    scores = read_propensity(m, s, CUTOFF, model_path=f"{tmp_dir}/model")
    held_out = read_examples(m, s).where(F.col("ts") >= ntz(CUTOFF))
    assert scores.count() == held_out.count()
    labels = held_out.groupBy("id", "uuid").agg(F.max("label").alias("label"))
    joined = scores.join(labels, ["id", "uuid"])
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.60
