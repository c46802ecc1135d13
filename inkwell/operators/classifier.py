"""A category classifier learned from the index, to label records without a model call.

Spark ML pipeline: lower-cased letter/digit tokens, hashed term frequencies,
IDF weights and multinomial naive Bayes. Training and prediction are single
distributed passes; the hashed feature space keeps the model's size fixed
however large the vocabulary grows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.schemas import CATEGORIES


def training_rows(index: DataFrame) -> DataFrame:
    """One labelled row per uuid (its smallest doc_id) whose category is one of
    the seven, with the content as the only feature."""
    labelled = index.where(F.col("category").isin(*CATEGORIES) & F.col("content").isNotNull())
    return (labelled.groupBy("uuid")
            .agg(F.min_by(F.struct("content", "category"), F.col("doc_id")).alias("_r"))
            .select(F.col("_r.content").alias("content"), F.col("_r.category").alias("category")))


def fit_classifier(training: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.5) -> PipelineModel:
    indexer = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="content", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing),
    ])
    return pipeline.fit(training)


def predict_categories(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Predicted category for each row's content; ``keep`` columns are carried."""
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("category", F.lit(labels[0])))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select(*keep, F.col("predicted").alias("category"))


def agreement(predicted: DataFrame, labelled: DataFrame, key: list[str]) -> DataFrame:
    """Share of rows whose prediction equals the model's label, over rows whose
    label is one of the seven categories."""
    ref = labelled.where(F.col("category").isin(*CATEGORIES)).select(*key, F.col("category").alias("_ref"))
    joined = predicted.join(ref, key)
    return joined.agg(F.count(F.lit(1)).alias("n_compared"),
                      F.sum((F.col("category") == F.col("_ref")).cast("long")).alias("n_agree")
                      ).withColumn("agreement", F.col("n_agree") / F.col("n_compared"))
