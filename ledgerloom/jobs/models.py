"""Learned scores on the deduplicated transactions.

* ``correction_likelihood_model`` trains a logistic regression (Spark ML, distributed
  training) that scores how likely a transaction is to carry a correction, from plant,
  rule code, part and cost features.  Training uses the versions whose id hashes into
  the training share (the regularisation is chosen on a validation share of it); the
  rest are held out, and every transaction is scored.
* ``unit_cost_anomaly_flags`` flags unit costs far from their part-and-plant history
  using a robust z-score (median and median absolute deviation, both mergeable
  quantile summaries), with no labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.parse import safe_int
from ledgerloom.functions.rules import signed_quantity
from ledgerloom.functions.text import compose_part_number, trim
from ledgerloom.jobs.lookups import KW, group_key, usd_values
from ledgerloom.jobs.reports import _with_rates
from ledgerloom.operators.joins import lookup_join

CATEGORICAL = ["plant_f", "rule_f", "part_f", "currency_f"]
NUMERIC = ["log_ep_usd", "log_qty", "negative_qty"]
HASHED_FEATURES = 1 << 16  # the model keeps this size however many parts there are


def correction_features(df: DataFrame) -> DataFrame:
    """Model features and the label (the transaction carries correction flag 'Y')."""
    qty = signed_quantity("txn_rule_code", safe_int("txn_qty"))
    ep = F.coalesce(F.col("ep_usd").cast("double"), F.lit(0.0))
    return usd_values(df).select(
        *group_key(), "id",
        F.coalesce(F.nullif(F.col("effective_plant_key"), F.lit("")), F.lit("?")).alias("plant_f"),
        F.coalesce(F.nullif(trim("txn_rule_code"), F.lit("")), F.lit("?")).alias("rule_f"),
        F.coalesce(F.nullif(F.col("part_base_num_clean"), F.lit("")), F.lit("?")).alias("part_f"),
        F.coalesce(F.nullif(trim("ep_currency_code"), F.lit("")), F.lit("?")).alias("currency_f"),
        F.log1p(F.abs(ep)).alias("log_ep_usd"),
        F.log1p(F.abs(F.coalesce(qty, F.lit(0)).cast("double"))).alias("log_qty"),
        F.when(qty < 0, 1.0).otherwise(0.0).alias("negative_qty"),
        F.when(trim("correction_ind") == "Y", 1.0).otherwise(0.0).alias("label"),
        (F.pmod(F.xxhash64(F.coalesce("id", F.lit(""))), F.lit(5)) == 0).alias("held_out"),
    )


def correction_model(train: DataFrame, reg_params: tuple[float, ...] = (0.01, 0.1, 1.0)):
    """Fit the pipeline, choosing the regularisation by held-out log loss on a
    validation share of the training rows."""
    hasher = FeatureHasher(inputCols=CATEGORICAL + NUMERIC, outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    pipeline = Pipeline(stages=[hasher, lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss")
    search = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                                  trainRatio=0.75, seed=7)
    return search.fit(train).bestModel


def correction_likelihood_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every deduplicated transaction with its correction score and whether it was held out."""
    feats = correction_features(_with_rates(spark, source_dir)).cache()
    model = correction_model(feats.where(~F.col("held_out")))
    scored = model.transform(feats)
    return scored.select(*[c for c in feats.columns if c not in CATEGORICAL + NUMERIC],
                         vector_to_array("probability")[1].alias("correction_score"))


def unit_cost_anomaly_flags(spark: SparkSession, source_dir: str, threshold: float = 3.5,
                            min_history: int = 5) -> DataFrame:
    """Transactions whose USD unit cost is far from their part-and-plant history."""
    rows = usd_values(_with_rates(spark, source_dir)).where(F.col("ep_usd").isNotNull()).select(
        *group_key(), "id", "effective_plant_key",
        compose_part_number("part_prefix_num_clean", "part_base_num_clean", "part_suffix_num_clean").alias("part_num"),
        F.col("ep_usd").cast("double").alias("unit_cost"))
    keys = ["effective_plant_key", "part_num"]
    med = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("history"),
                                  F.percentile_approx("unit_cost", 0.5, 10000).alias("median"))
    med_k = med.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "history", "median")
    with_med = lookup_join(rows, med_k, keys, [f"_m_{k}" for k in keys], **KW).drop(*[f"_m_{k}" for k in keys])
    dev = with_med.withColumn("abs_dev", F.abs(F.col("unit_cost") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("abs_dev", 0.5, 10000).alias("mad"))
    mad_k = mad.select(*[F.col(k).alias(f"_d_{k}") for k in keys], "mad")
    out = lookup_join(dev, mad_k, keys, [f"_d_{k}" for k in keys], **KW).drop(*[f"_d_{k}" for k in keys])
    scale = F.greatest(F.col("mad") * 1.4826, F.abs(F.col("median")) * 1e-6, F.lit(1e-9))
    z = (F.col("unit_cost") - F.col("median")) / scale
    return out.select(*[c for c in rows.columns], "history", "median", "mad", z.alias("robust_z"),
                      ((F.col("history") >= min_history) & (F.abs(z) > threshold)).alias("is_anomaly"))
