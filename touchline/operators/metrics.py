"""Evaluation metrics for classification and regression models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence[str]
) -> DataFrame:
    """Return the confusion matrix with precision, recall and F1 per class, plus 'macro' and 'weighted' average rows."""
    count_cols = {label: f"n_pred_{label.lower()}" for label in classes}
    is_actual = {label: col(label_col) == label for label in classes}
    is_predicted = {label: col(prediction_col) == label for label in classes}
    confusion_matrix = array(
        *[
            struct(
                lit(label).alias("label"),
                count_if(is_actual[label]).alias("support"),
                count_if(is_predicted[label]).alias("predictions"),
                count_if(is_actual[label] & is_predicted[label]).alias("hits"),
                *[
                    count_if(is_actual[label] & is_predicted[other]).alias(
                        count_cols[other]
                    )
                    for other in classes
                ],
            )
            for label in classes
        ]
    )
    accuracy = _safe_divide(count_if(col(label_col) == col(prediction_col)), count("*"))
    true_positives = col("hits")
    support = col("support")
    predicted_positives = col("predictions")
    metrics = {
        "class_precision": _safe_divide(true_positives, predicted_positives),
        "class_recall": _safe_divide(true_positives, support),
        "f1": _safe_divide(2 * true_positives, support + predicted_positives),
    }
    weight = when(col("outcome") == "weighted", support).otherwise(1)
    return (
        df.agg(confusion_matrix.alias("matrix"), accuracy.alias("accuracy"))
        .select(inline("matrix"), "accuracy")
        .withColumn("outcome", explode(array("label", lit("macro"), lit("weighted"))))
        .groupBy("outcome")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("support", *count_cols.values())
            ],
            *[
                _safe_divide(F.sum(weight * metric), F.sum(weight)).alias(name)
                for name, metric in metrics.items()
            ],
            F.max("accuracy").alias("accuracy"),
        )
    )


def regression_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return `mae`, `rmse` and `r2` aggregates over rows with a label. `r2` is null if the labels have no variance."""
    error = label - prediction
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        (1 - try_divide(avg(error * error), var_pop(label))).alias("r2"),
    ]
