"""Learning from complaint summaries with Spark ML.

Features are hashed term frequencies of the upper-cased words, reweighted by
inverse document frequency; both are fitted as distributed Spark ML stages,
so training scales with the cluster and no vocabulary is gathered on the
driver.  Two models:

* the first listed component of a complaint, by multinomial Naive Bayes
  (predictions are always among the training labels);
* whether a complaint involves a crash, by logistic regression, scored as
  the probability of a crash.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def _features(text_col: str = "summary") -> list:
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"\s+", toLowercase=False),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=1),
    ]


def first_component(col="components") -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.split(c, ",")[0], r"^\s+|\s+$", "")


def is_test_row(id_col="odiNumber", folds: int = 5) -> F.Column:
    """Hold-out rule: every ``folds``-th complaint number is a test row."""
    return (F.col(id_col) % folds) == 0


def predict_component(survivors: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Predicted first component for every held-out complaint."""
    rows = (survivors.filter(F.col("components").isNotNull() & F.col("summary").isNotNull())
            .select("odiNumber", F.upper("summary").alias("summary"),
                    first_component().alias("component")))
    train, test = rows.filter(~is_test_row()), rows.filter(is_test_row())
    indexer = StringIndexer(inputCol="component", outputCol="label", handleInvalid="skip").fit(train)
    model = Pipeline(stages=_features() + [
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                   modelType="multinomial")]).fit(indexer.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="predicted_component",
                         labels=indexer.labelsArray[0])
    return back.transform(model.transform(test)).select("odiNumber", "predicted_component")


def score_crash(survivors: DataFrame, reg: float = 0.01) -> DataFrame:
    """Crash probability for every held-out complaint."""
    rows = (survivors.filter(F.col("crash").isNotNull() & F.col("summary").isNotNull())
            .select("odiNumber", F.upper("summary").alias("summary"),
                    F.col("crash").cast("double").alias("label")))
    train, test = rows.filter(~is_test_row()), rows.filter(is_test_row())
    model = Pipeline(stages=_features() + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=50)]).fit(train)
    return model.transform(test).select(
        "odiNumber", vector_to_array("probability")[1].alias("crash_score"))
