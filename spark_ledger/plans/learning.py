"""A learned replacement for the manual category assistant.

A multinomial naive Bayes model over hashed word and character n-gram
counts is trained on rule-categorised ledger descriptions and proposes a
category for uncategorised ones.  Training and scoring are Spark ML
stages, so both scale with the cluster; the feature space is fixed by the
hashing width, not by the vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

TEXT = "transaction_description"


def _pipeline(num_features: int, smoothing: float) -> Pipeline:
    words = RegexTokenizer(inputCol=TEXT, outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    chars = RegexTokenizer(inputCol=TEXT, outputCol="_chars", pattern="", gaps=True, toLowercase=True)
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    word_tf = HashingTF(inputCol="_words", outputCol="_word_tf", numFeatures=num_features)
    gram_tf = HashingTF(inputCol="_trigrams", outputCol="_gram_tf", numFeatures=num_features)
    features = VectorAssembler(inputCols=["_word_tf", "_gram_tf"], outputCol="features")
    label = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc")
    bayes = NaiveBayes(smoothing=smoothing, modelType="multinomial", weightCol="weight")
    return Pipeline(stages=[words, chars, trigrams, word_tf, gram_tf, features, label, bayes])


def training_examples(ledger: DataFrame, sources: tuple[str, ...] = ("revolut",)) -> DataFrame:
    """Distinct (description, category) pairs weighted by their row count.

    By default only Revolut rows teach the model: their categories come from
    the vendor and keyword rules, the label space a suggestion must land in
    to become a vendor rule; the bank's own BofA labels are another
    vocabulary.  Rows still marked TBD teach nothing.
    """
    return (
        ledger.where((F.col("category") != "TBD") & F.col(TEXT).isNotNull() & F.col("source").isin(*sources))
        .groupBy(TEXT, "category").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def train_category_model(examples: DataFrame, num_features: int = 1 << 16,
                         smoothing: float = 0.1) -> PipelineModel:
    return _pipeline(num_features, smoothing).fit(examples)


def predict_categories(model: PipelineModel, descriptions: DataFrame) -> DataFrame:
    """(transaction_description, suggested_category, confidence)."""
    labels = model.stages[6].labels
    scored = model.transform(descriptions.select(TEXT))
    to_label = IndexToString(inputCol="prediction", outputCol="suggested_category", labels=labels)
    return to_label.transform(scored).select(
        TEXT, "suggested_category",
        F.array_max(vector_to_array("probability")).alias("confidence"))


def learned_category_suggestions(ledger: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Train on categorised descriptions, suggest for uncategorised ones."""
    model = train_category_model(training_examples(ledger), num_features)
    unlabelled = (
        ledger.where(F.col("category").isNull() & F.col(TEXT).isNotNull()).select(TEXT).distinct()
    )
    return predict_categories(model, unlabelled)
