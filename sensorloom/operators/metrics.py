"""Classification metrics, regression metrics and prediction distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column, columns
from sensorloom.functions.numeric import is_finite, has_multiple_values
from sensorloom.operators.small_tables import with_totals
from sensorloom.storage import materialize


def class_scores(
    df: DataFrame, label_col: str | Column, prediction_col: str | Column
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each true or predicted ``class_label``, skipping unlabelled rows.

    Rows are aggregated into a confusion matrix, and each cell is counted once for its true class and once for its
    predicted class. Scores with a zero denominator are 0.
    """
    labelled_df = df.select(
        column(label_col).alias("truth"), column(prediction_col).alias("predicted")
    ).dropna(subset="truth")
    confusion_df = labelled_df.groupBy("truth", "predicted").agg(
        F.count("*").alias("n")
    )
    unpivoted_df = confusion_df.selectExpr(
        "*", "stack(2, true, truth, false, predicted) AS (is_truth, class_label)"
    )
    counts_df = unpivoted_df.groupBy("class_label").agg(
        F.expr("sum(if(is_truth, n, 0)) AS n_true"),
        F.expr("sum(if(is_truth, 0, n)) AS n_predicted"),
        F.expr("sum(if(is_truth AND truth = predicted, n, 0)) AS n_correct"),
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(n_correct, n_predicted), 0) AS class_precision",
        "coalesce(try_divide(n_correct, n_true), 0) AS class_recall",
        "2 * n_correct / (n_true + n_predicted) AS class_f1",
    )


def overall_scores(class_scores_df: DataFrame) -> DataFrame:
    """Aggregate ``class_scores`` into one row with ``accuracy`` and support-weighted precision, recall and F1."""
    weighted_exprs = [
        f"try_divide(sum(class_{metric} * n_true), sum(n_true)) AS weighted_{metric}"
        for metric in ("precision", "recall", "f1")
    ]
    return class_scores_df.selectExpr(
        "try_divide(sum(n_correct), sum(n_true)) AS accuracy", *weighted_exprs
    )


def classification_report(
    df: DataFrame, label_col: str | Column, prediction_col: str | Column
) -> DataFrame:
    """Return ``class_scores`` with the overall scores appended to every row."""
    class_scores_df = materialize(class_scores(df, label_col, prediction_col))
    return with_totals(class_scores_df, overall_scores(class_scores_df))


def regression_errors(
    df: DataFrame,
    label_col: str | Column,
    prediction_col: str | Column,
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Compute ``n_pairs``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group over finite label-prediction pairs.

    ``r2`` is null if the label is constant.
    """
    actual = column(label_col).cast("double")
    error = column(prediction_col) - actual
    mse = F.avg(error * error)
    finite_df = df.filter(is_finite(label_col) & is_finite(prediction_col))
    return finite_df.groupBy(*columns(by)).agg(
        F.count("*").alias("n_pairs"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2"),
    )


def prediction_distribution(
    df: DataFrame, prediction_col: str | Column = "prediction"
) -> DataFrame:
    """Return the row count (``n_rows``) and fraction of all rows (``share``) for each predicted class or cluster."""
    counts_df = materialize(
        df.groupBy(column(prediction_col).alias("prediction")).agg(
            F.count("*").alias("n_rows")
        )
    )
    with_total_df = with_totals(
        counts_df, counts_df.agg(F.sum("n_rows").alias("total"))
    )
    return with_total_df.selectExpr("prediction", "n_rows", "n_rows / total AS share")
