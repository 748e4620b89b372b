"""Logistic regression with a fallback for empty or single-class training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit


def fit_and_score(
    train_df: DataFrame, inference_df: DataFrame, label: str, score: str, **model_params
) -> DataFrame:
    """Train on ``train_df`` and add the positive-class probability to ``inference_df`` as the column ``score``.

    ``train_df`` needs ``features`` and the boolean column named by ``label``. ``model_params`` are passed to Spark's
    :class:`LogisticRegression`. If either class is missing, no model is fitted and every row gets the
    Laplace-smoothed positive rate.
    """
    num_examples, num_positives = train_df.agg(count("*"), count_if(label)).first()
    if num_positives in (0, num_examples):
        return inference_df.withColumn(
            score, lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(**model_params).fit(
        train_df.withColumn("label", col(label).cast("double"))
    )
    return model.transform(inference_df).select(
        *inference_df.columns, vector_to_array("probability")[1].alias(score)
    )
