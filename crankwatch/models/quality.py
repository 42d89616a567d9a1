"""Evaluation metrics for comparing predictions with labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from crankwatch.operators.frames import aggregate, over, stack_expr

_SCORE_BINS = 10_000


def compute_classification_metrics(
    df: DataFrame, label: str, predictions: Mapping[str, str]
) -> DataFrame:
    """Compute precision, recall and F1 for each named binary prediction, ignoring rows with a null label."""
    counts_df = df.filter(f"{label} IS NOT NULL").selectExpr(
        f"count_if({label}) AS positives",
        *(
            f"count_if({prediction}) AS {name}_flagged"
            for name, prediction in predictions.items()
        ),
        *(
            f"count_if({label} AND {prediction}) AS {name}_caught"
            for name, prediction in predictions.items()
        ),
    )
    unpivot_expr = stack_expr(
        [[repr(name), f"{name}_flagged", f"{name}_caught"] for name in predictions],
        ["method", "flagged", "caught"],
    )
    return counts_df.selectExpr("positives", unpivot_expr).selectExpr(
        "method",
        "try_divide(caught, flagged) AS precision_rate",
        "try_divide(caught, positives) AS recall_rate",
        "try_divide(2 * caught, flagged + positives) AS f1",
    )


def compute_ranking_metrics(
    df: DataFrame, label: str, scores: Mapping[str, str]
) -> DataFrame:
    """Compute ROC AUC and mean squared error for each named score in [0, 1]. AUC bins scores to four decimals."""
    unpivot_expr = stack_expr(
        [[repr(name), f"double({score})"] for name, score in scores.items()],
        ["method", "score"],
    )
    bins_df = aggregate(
        df.selectExpr(f"{label} AS label", unpivot_expr),
        ["method", f"floor(score * {_SCORE_BINS}) AS step"],
        "double(count_if(label)) AS positives",
        "double(count_if(NOT label)) AS negatives",
        "sum(pow(score - int(label), 2)) AS squared_error",
    ).selectExpr(
        "*", f"sum(negatives) {over(['method'], ['step'])} - negatives / 2 AS outranked"
    )
    return aggregate(
        bins_df,
        ["method"],
        "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS roc_auc",
        "sum(squared_error) / sum(positives + negatives) AS mean_squared_error",
    )
