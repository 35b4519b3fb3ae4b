"""Run saved Spark ML stages unmodified to reproduce the output of an application that loads them.

Stage names match those in ``sources.spark_ml.load_stages``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorSizeHint
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tonemill.functions.decisions import majority_vote
from tonemill.functions.terms import terms
from tonemill.operators.scoring import PREDICTION_COLUMNS
from tonemill.settings import FIELDS, MODELS, TextRules

Stages = Mapping[str, Transformer]


def featurize_with_stages(
    reviews: DataFrame, stages: Stages, rules: TextRules
) -> DataFrame:
    """Add a features vector column by applying the stages to each review's terms."""
    df, steps = reviews, []
    for field in FIELDS:
        vectorizer = stages[f"{field}_cv"]
        idf = stages[f"{field}_idf"]
        df = df.withColumn(vectorizer.getInputCol(), terms(field, rules))
        # The size hint saves the assembler from running a job to infer it from the first vector.
        steps += [
            vectorizer,
            idf,
            VectorSizeHint(inputCol=idf.getOutputCol(), size=len(idf.idf)),
        ]
    assembled = PipelineModel([*steps, stages["assembler"]]).transform(df)
    return assembled.select(*reviews.columns, "features")


def predict_with_stages(
    reviews: DataFrame, stages: Stages, rules: TextRules
) -> DataFrame:
    """Add each model's predicted class and their majority vote, ensemble_pred."""
    df = featurize_with_stages(reviews, stages, rules)
    prediction_cols = [PREDICTION_COLUMNS[model] for model in MODELS]
    for model, column in zip(MODELS, prediction_cols):
        prediction = col("prediction").cast("int").alias(column)
        df = stages[model].transform(df).select(*df.columns, prediction)
    return df.withColumn("ensemble_pred", majority_vote(array(*prediction_cols))).drop(
        "features"
    )
