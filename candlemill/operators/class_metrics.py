"""Classification metrics for SELL, HOLD and BUY signals.

``compute_confusion_counts`` aggregates the predictions into nine counts per signal kind in one scan. All metrics
are derived from confusion counts, treating 0/0 as 0 and averaging over all three classes.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    greatest,
    lit,
    try_divide,
    zeroifnull,
)

from candlemill.functions.formulas import (
    to_column_map,
    to_aliased_columns,
    rows_of,
    to_sql_literals,
)
from candlemill.functions.signals import SIGNALS, gated_signal
from candlemill.sources.literals import create_local_df

SIGNAL_KINDS = {"raw": "predicted_signal", "gated": "adjusted_signal"}
CONFIDENCE_THRESHOLD_PERCENTS = range(50, 76)

_CLASS_METRIC_EXPRS = {
    "class_precision": "hits / greatest(fired_count, 1)",
    "class_recall": "hits / greatest(support, 1)",
    "class_f1": "2 * hits / greatest(support + fired_count, 1)",
}


def compute_confusion_counts(
    signals: DataFrame, kinds: Mapping[str, str] = SIGNAL_KINDS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of all nine (actual, predicted) signal pairs per group and ``signal_kind``."""
    cell_exprs = (
        {
            "signal_kind": to_sql_literals(kind),
            "actual_signal": to_sql_literals(actual),
            "predicted_signal": to_sql_literals(predicted),
            "row_count": f"zeroifnull(sum(if(target_signal = '{actual}' AND {column} = '{predicted}', count, 0)))",
        }
        for (kind, column), actual, predicted in product(
            kinds.items(), SIGNALS, SIGNALS
        )
    )
    return (
        signals.groupBy(*by, "target_signal", *kinds.values())
        .count()
        .groupBy(*by)
        .agg(rows_of(cell_exprs))
    )


def confusion_matrix(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``row_share``, each cell's share of its actual class, to the output of ``compute_confusion_counts``."""
    support = F.sum("row_count").over(
        Window.partitionBy(*by, "signal_kind", "actual_signal")
    )
    return confusion.withColumn(
        "row_share", zeroifnull(try_divide("row_count", support))
    )


def compute_signal_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and BUY/SELL precision (percent), macro averages (fractions) and the majority-class baseline."""
    metric_exprs = {
        "accuracy": "100 * try_divide(sum(hits), sum(support))",
        "macro_precision": "avg(class_precision)",
        "macro_recall": "avg(class_recall)",
        "macro_f1": "avg(class_f1)",
        "buy_precision": "100 * max(if(class_name = 'BUY', class_precision, 0))",
        "sell_precision": "100 * max(if(class_name = 'SELL', class_precision, 0))",
        "baseline_label": "max_by(class_name, struct(support, -class_no))",
        "baseline_accuracy": "100 * try_divide(max(support), sum(support))",
    }
    group_keys = [*by, "signal_kind"]
    return (
        _compute_per_class_metrics(confusion, group_keys)
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(metric_exprs))
        .dropna(subset="accuracy")
    )


def class_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report counts, shares, precision, recall and F1 per class, with ``macro`` and support-``weighted`` averages."""
    report_lines = rows_of(
        [
            {"line": "class_name", "weight": "1L"},
            {"line": "'macro'", "weight": "1L"},
            {"line": "'weighted'", "weight": "support"},
        ]
    )
    metric_exprs = {
        "support": "sum(support)",
        "fired_count": "sum(fired_count)",
        "support_share": "sum(support) / greatest(max(total), 1)",
        "fired_share": "sum(fired_count) / greatest(max(total), 1)",
        **{
            name: f"sum(weight * {name}) / greatest(sum(weight), 1)"
            for name in _CLASS_METRIC_EXPRS
        },
    }
    group_keys = [*by, "signal_kind"]
    report = (
        _compute_per_class_metrics(confusion, group_keys)
        .select("*", report_lines)
        .groupBy(*group_keys, "line")
        .agg(*to_aliased_columns(metric_exprs))
    )
    return report.withColumnRenamed("line", "class_name")


def sweep_confidence_thresholds(
    signals: DataFrame, percents: Sequence[int] = CONFIDENCE_THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute macro F1 and the number of SELL and BUY signals at each confidence threshold.

    ``is_best`` marks the lowest threshold with the highest macro F1. A row emits a signal at every threshold up to
    its own probability, so rows are counted once, by the highest threshold they meet. Only those few hundred counts
    are moved to a single partition and exploded per threshold.
    """
    when_clauses = (
        f"WHEN confidence >= {pct} / 100 THEN {pct}"
        for pct in sorted(percents, reverse=True)
    )
    key_exprs = {
        "actual_signal": "target_signal",
        "side": gated_signal(0.0),
        "cleared": f"CASE {' '.join(when_clauses)} END",
    }
    counts = (
        signals.dropna(subset="target_signal")
        .withColumn("confidence", greatest("sell_probability", "buy_probability"))
        .groupBy(*to_aliased_columns(key_exprs))
        .agg(count("*").alias("row_count"))
    )
    # A zero-count placeholder row keeps every threshold in the result when there are no signals.
    placeholder = create_local_df(
        signals.sparkSession, [("HOLD", "HOLD", 0, 0)], counts.schema
    )
    confusion = (
        counts.union(placeholder)
        .repartition(1)
        .withColumn("threshold_pct", explode(lit(list(percents))))
        .withColumn(
            "predicted_signal", expr("if(cleared >= threshold_pct, side, 'HOLD')")
        )
    )
    metric_exprs = {
        "signal_count": "sum(if(class_name = 'HOLD', 0, fired_count))",
        "macro_f1": "avg(class_f1)",
    }
    threshold_metrics = (
        _compute_per_class_metrics(confusion, ["threshold_pct"])
        .groupBy("threshold_pct")
        .agg(*to_aliased_columns(metric_exprs))
    )
    # Round so that floating-point summation order cannot break a tie.
    is_best = expr(
        "row_number() OVER (ORDER BY round(macro_f1, 14) DESC, threshold_pct) = 1"
    )
    return threshold_metrics.withColumn("is_best", is_best)


def _compute_per_class_metrics(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute support, prediction count, true positives, precision, recall and F1 per group and class."""
    classes = expr(
        f"posexplode(array({to_sql_literals(*SIGNALS)})) AS (class_no, class_name)"
    )
    count_exprs = {
        "total": "sum(row_count)",
        "support": "sum(if(actual_signal = class_name, row_count, 0))",
        "fired_count": "sum(if(predicted_signal = class_name, row_count, 0))",
        "hits": "sum(if(actual_signal = class_name AND predicted_signal = class_name, row_count, 0))",
    }
    counts = (
        confusion.select("*", classes)
        .groupBy(*by, "class_no", "class_name")
        .agg(*to_aliased_columns(count_exprs))
    )
    return counts.withColumns(to_column_map(_CLASS_METRIC_EXPRS))
