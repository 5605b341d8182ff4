"""Learned item categories: a text classifier trained on supplied item labels.

The keyword rules classify item names by substring. Where labels exist, a
model can learn the categories instead. Training data are the latest valid
item labels per folded name (the same choice the item overlay makes), with
the category trimmed and lower-cased. A fixed 20% of label keys, chosen by a
hash of the key, is held out for evaluation.

Features are hashed word tokens of the folded name plus the keyword rules'
class as a weighted token, so names the labels never saw still get the rules'
evidence; the classifier is multinomial Naive Bayes, for training names as for
any other. Both the feature extraction and the training run as Spark ML stages over DataFrames; scoring
every distinct stored item name is a distributed ``transform``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rules import item_class
from tillroll.functions.text import fold, trim_ws
from tillroll.operators.labels import latest_labels

HOLDOUT_BUCKETS = 5  # one bucket of five: a fixed 20% share of label keys



def held_out(key: Column) -> Column:
    """True for the fixed share of keys held out from training."""
    return F.pmod(F.xxhash64(key), F.lit(HOLDOUT_BUCKETS)) == 0


def item_label_table(feed: DataFrame) -> DataFrame:
    """``item_name, label_category``: the chosen item label's category per folded name."""
    labels = latest_labels(feed, "item")
    cat = F.lower(trim_ws(F.try_variant_get(F.col("lv"), "$.category", "string")))
    return labels.select(F.col("key").alias("item_name"), cat.alias("label_category")).filter(
        F.col("label_category").isNotNull() & (F.col("label_category") != "")
    )


SMOOTHING = 0.1  # little, as most words stand in one or two labelled names
RULE_WEIGHT = 2  # the rule token is repeated so that it outweighs a single noisy word


def _with_tokens(names: DataFrame) -> DataFrame:
    """Word tokens of the folded name plus the keyword-rule class as a weighted token."""
    words = F.filter(F.split(F.col("item_name"), "[^a-z0-9]+"), lambda w: w != "")
    rule = F.concat(F.lit("rule="), item_class(F.col("item_name")))
    return names.withColumn("words", F.concat(words, F.array_repeat(rule, RULE_WEIGHT)))


def _pipeline() -> Pipeline:
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16)
    indexer = StringIndexer(inputCol="label_category", outputCol="label", handleInvalid="skip")
    return Pipeline(stages=[tf, indexer, NaiveBayes(smoothing=SMOOTHING, modelType="multinomial")])


INDEXER_STAGE = 1


@dataclass
class CategoryModel:
    """Naive Bayes over name tokens and the rules' class."""

    model: PipelineModel

    @property
    def categories(self) -> list[str]:
        return list(self.model.stages[INDEXER_STAGE].labels)

    def predict(self, names: DataFrame) -> DataFrame:
        """Add ``predicted_category`` to a frame with an ``item_name`` column (folded names)."""
        to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=self.categories)
        df = _with_tokens(names)
        for i, stage in enumerate(self.model.stages):
            if i != INDEXER_STAGE:
                df = stage.transform(df)
        return to_label.transform(df).drop("words", "features", "rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(os.path.join(path, "classifier"))

    @staticmethod
    def load(spark, path: str) -> "CategoryModel":
        return CategoryModel(PipelineModel.load(os.path.join(path, "classifier")))


def train_category_model(labelled: DataFrame) -> CategoryModel:
    """Fit the classifier on ``item_name, label_category`` rows (training share only)."""
    train = labelled.filter(~held_out(F.col("item_name")))
    return CategoryModel(_pipeline().fit(_with_tokens(train)))


def learn_item_categories(items: DataFrame, feed: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted category for every distinct folded stored item name, with its label and split."""
    labelled = item_label_table(feed)
    model = train_category_model(labelled)
    if model_path:
        model.save(model_path)
    names = items.select(fold(F.col("product_name")).alias("item_name")).filter(F.col("item_name") != "").distinct()
    scored = model.predict(names).select("item_name", "predicted_category")
    return scored.join(labelled, "item_name", "left").select(
        "item_name", "predicted_category", "label_category", held_out(F.col("item_name")).alias("held_out")
    )


def agreement_report(predictions: DataFrame) -> DataFrame:
    """Agreement with labels on training and held-out names, next to the keyword rules' agreement."""
    labelled = predictions.filter(F.col("label_category").isNotNull()).withColumn("rule_class", item_class(F.col("item_name")))
    return labelled.groupBy(F.when(F.col("held_out"), F.lit("held_out")).otherwise(F.lit("train")).alias("split")).agg(
        F.count(F.lit(1)).alias("labelled_names"),
        F.avg((F.col("predicted_category") == F.col("label_category")).cast("double")).alias("model_agreement"),
        F.avg((F.col("rule_class") == F.col("label_category")).cast("double")).alias("rule_agreement"),
    )
