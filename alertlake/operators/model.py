"""A cache-hit classifier trained on the logged hit flag.

Features describe each keyed request from information available when it was
made, within its (run, workload) sequence: how often the key was asked
before, how many requests ago it was last asked, the position in the run and
the workload.  The data are split deterministically by a hash of request_id,
a logistic regression is fitted with Spark ML, and the held-out rows give the
reported metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.hashing import digest_prefix_int, fraction_threshold, seeded_digest
from alertlake.operators.requests import RUN, keyed

FEATURES = ["prior_requests", "log_gap", "never_seen", "log_position", "is_normal"]


def hit_features(reqs: DataFrame) -> DataFrame:
    k = keyed(reqs).where(F.col("hit").isNotNull())
    run_w = Window.partitionBy(*RUN).orderBy("request_id")
    key_w = Window.partitionBy(*RUN, "item_key").orderBy("request_id")
    pos = k.withColumn("_pos", F.row_number().over(run_w))
    f = (pos.withColumn("prior_requests", (F.row_number().over(key_w) - 1).cast("double"))
         .withColumn("_prev", F.lag("_pos").over(key_w)))
    gap = F.col("_pos") - F.col("_prev")
    return f.select(
        "request_id", "workload", F.col("hit").cast("double").alias("label"),
        "prior_requests",
        F.log1p(F.coalesce(gap, F.lit(0))).cast("double").alias("log_gap"),
        F.col("_prev").isNull().cast("double").alias("never_seen"),
        F.log1p(F.col("_pos")).cast("double").alias("log_position"),
        (F.col("workload") == "normal").cast("double").alias("is_normal"))


def train_hit_model(reqs: DataFrame, test_fraction: float = 0.2, seed: int = 42):
    """Fit the classifier; returns (model, metrics DataFrame of (metric, value))."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    data = hit_features(reqs)
    is_test = (digest_prefix_int(seeded_digest(seed, F.col("request_id")))
               < F.lit(fraction_threshold(test_fraction)))
    data = data.withColumn("_test", is_test)
    train, test = data.where(~F.col("_test")), data.where(F.col("_test"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("test_hit_rate")).first()
    train_rows = train.count()
    base = max(stats["test_hit_rate"] or 0.0, 1.0 - (stats["test_hit_rate"] or 0.0))
    rows = [("train_rows", float(train_rows)), ("test_rows", float(stats["test_rows"])),
            ("test_auc", float(auc)), ("test_accuracy", float(stats["accuracy"] or 0.0)),
            ("majority_accuracy", float(base))]
    coefs = model.stages[-1].coefficients.toArray().tolist()
    rows += [(f"coef_{name}", float(c)) for name, c in zip(FEATURES, coefs)]
    rows.append(("intercept", float(model.stages[-1].intercept)))
    metrics = reqs.sparkSession.createDataFrame(rows, "metric STRING, value DOUBLE")
    return model, metrics
