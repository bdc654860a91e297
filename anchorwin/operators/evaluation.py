"""Model evaluation on scored DataFrames.

Every metric takes a table with a label and a prediction or score column,
so a fitted model and a fixed formula are evaluated the same way. Ranking
metrics first reduce the rows to one per distinct score (and group), then
run their cumulative sums over that reduced table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorwin.operators.ordering import grouped_quantiles, running_sums

from anchorwin.operators.relational import complete_categories, domain_frame


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """MAE, RMSE and R² (1 - SSE / total sum of squares about the actual mean)."""
    err = F.col(predicted) - F.col(actual)
    stats = df.select(err.alias("e"), F.col(actual).alias("y")).agg(
        F.avg(F.abs("e")).alias("mae_days"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse_days"),
        F.sum(F.col("e") * F.col("e")).alias("sse"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.count(F.lit(1)).alias("n"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return stats.select("mae_days", "rmse_days",
                        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def confusion_counts(df: DataFrame, label: str, prediction: str, classes: Sequence[str]) -> DataFrame:
    """Actual-by-predicted counts for every pair of declared classes (zeros included)."""
    counts = df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    domain = domain_frame(df.sparkSession, {"actual": list(classes), "predicted": list(classes)})
    out = complete_categories(counts, domain, ["actual", "predicted"], {"count": 0})
    return out.orderBy("actual__pos", "predicted__pos").select(
        "actual", "predicted", F.col("count").cast("bigint").alias("count"), "actual__pos", "predicted__pos")


def normalized_confusion(df: DataFrame, label: str, prediction: str, classes: Sequence[str]) -> DataFrame:
    """Confusion counts with each count's share of its actual class (0 when empty)."""
    cm = confusion_counts(df, label, prediction, classes)
    total = F.sum("count").over(Window.partitionBy("actual"))
    return cm.withColumn("share", F.coalesce(F.try_divide(F.col("count").cast("double"), total), F.lit(0.0))) \
        .orderBy("actual__pos", "predicted__pos").select("actual", "predicted", "count", "share")


def per_class_report(df: DataFrame, label: str, prediction: str, classes: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per class; undefined ratios are 0."""
    cm = confusion_counts(df, label, prediction, classes)
    tp = cm.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("class"), F.col("count").alias("tp"))
    support = cm.groupBy(F.col("actual").alias("class")).agg(F.sum("count").alias("support"))
    predicted = cm.groupBy(F.col("predicted").alias("class")).agg(F.sum("count").alias("pred"))
    rep = tp.join(support, "class").join(predicted, "class")
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    rep = rep.select("class", prec.alias("precision"), rec.alias("recall"), F.col("support").cast("bigint").alias("support"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    order = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("class"))
    return rep.withColumn("f1", f1).orderBy(order).select("class", "precision", "recall", "f1", "support")


def classification_summary(df: DataFrame, label: str, prediction: str, classes: Sequence[str]) -> dict:
    """Accuracy, macro and weighted F1 and the per-class rows, as plain numbers.

    The per-class table has one row per declared class, so it is collected.
    """
    rows = per_class_report(df, label, prediction, classes).collect()
    n = sum(r["support"] for r in rows)
    correct = df.where(F.col(label) == F.col(prediction)).count()
    macro = sum(r["f1"] for r in rows) / len(rows) if rows else 0.0
    weighted = sum(r["f1"] * r["support"] for r in rows) / n if n else 0.0
    return {"accuracy": correct / n if n else 0.0, "macro_f1": macro, "weighted_f1": weighted,
            "per_class": {r["class"]: r.asDict() for r in rows}}


def classification_report(summary: dict) -> list[tuple]:
    """Rows (label, precision, recall, f1, support) of a ``classification_summary``.

    One per class, then 'accuracy' and the plain and support-weighted means.
    """
    classes = list(summary["per_class"].values())
    n = sum(c["support"] for c in classes)
    rows = [(c["class"], c["precision"], c["recall"], c["f1"], c["support"]) for c in classes]
    means = []
    for name, weights in (("macro avg", [1] * len(classes)), ("weighted avg", [c["support"] for c in classes])):
        total = sum(weights)
        means.append((name, *[sum(w * c[m] for w, c in zip(weights, classes)) / total if total else 0.0 for m in ("precision", "recall", "f1")], n))
    return [*rows, ("accuracy", *[summary["accuracy"]] * 3, n), *means]


def score_counts(df: DataFrame, label: str, score: str, group: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per group and distinct score (the reduced ranking table)."""
    return df.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def roc_auc(df: DataFrame, label: str, score: str, group: Sequence[str] = ()) -> DataFrame:
    """Exact ROC area per group; tied scores count half. Null with one class only.

    Rows are reduced to one per distinct score; the negatives below each
    score are a distributed running sum, so no group runs in one task.
    """
    counts = score_counts(df, label, score, group)
    run = running_sums(counts, list(group), [F.col(score).asc()], ["neg"], prefix="__cum_")
    below = F.col("__cum_neg") - F.col("neg")
    pairs = run.withColumn("__wins", F.col("pos") * (below + 0.5 * F.col("neg")))
    agg = pairs.groupBy(*group).agg(F.sum("__wins").alias("w"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(*group, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                     F.col("w") / (F.col("P") * F.col("N"))).alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str, group: Sequence[str] = ()) -> DataFrame:
    """ROC points per group from (0, 0), one per distinct score, redundant ones dropped.

    A point between two neighbours is dropped when the positive and
    negative increments before and after it are equal, since it then lies
    on the straight line between them. Cumulative counts and point numbers
    are distributed running sums over descending scores; the next point is
    found with an equi-join on (group, index).
    """
    counts = score_counts(df, label, score, group).withColumn("one", F.lit(1))
    c = running_sums(counts, list(group), [F.col(score).desc()], ["pos", "neg", "one"], prefix="__c_")
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("__m"))
    totals = totals.withColumnsRenamed({g: f"__tg{i}" for i, g in enumerate(group)})
    same = [F.col(g).eqNullSafe(F.col(f"__tg{i}")) for i, g in enumerate(group)]
    c = c.join(totals, same, "inner") if group else c.crossJoin(F.broadcast(totals))
    nxt = c.select(*[F.col(g).alias(f"__ng{i}") for i, g in enumerate(group)],
                   (F.col("__c_one") - 1).alias("__ni"), F.col("pos").alias("__np"), F.col("neg").alias("__nn"))
    cond = [F.col("__c_one") == F.col("__ni"), *[F.col(g).eqNullSafe(F.col(f"__ng{i}")) for i, g in enumerate(group)]]
    c = c.join(nxt, cond, "left")
    inner_redundant = (F.col("__c_one") < F.col("__m")) & \
        (F.col("__np") == F.col("pos")) & (F.col("__nn") == F.col("neg"))
    kept = c.where(~inner_redundant)
    pts = kept.select(*group, F.col(score).cast("double").alias("threshold"),
                      F.when(F.col("N") > 0, F.col("__c_neg") / F.col("N")).otherwise(F.lit(0.0)).alias("fpr"),
                      F.when(F.col("P") > 0, F.col("__c_pos") / F.col("P")).otherwise(F.lit(0.0)).alias("tpr"),
                      F.lit(1).alias("one"))
    pts = running_sums(pts, list(group), [F.col("threshold").desc()], ["one"], prefix="__p_") \
        .withColumn("point", F.col("__p_one").cast("int"))
    origin = counts.select(*group).distinct().select(
        *group, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
        F.lit(0).alias("point"))
    return origin.unionByName(pts.select(*group, "threshold", "fpr", "tpr", "point")) \
        .select(*group, "point", "threshold", "fpr", "tpr")


def quantile_edges(df: DataFrame, col: str, probs: Sequence[float]) -> list[float]:
    """Exact quantiles (linear interpolation) of ``col``, without a one-task buffer."""
    names = [f"q{i}" for i in range(len(probs))]
    rows = grouped_quantiles(df, [], col, list(probs), names).collect()
    return [rows[0][n] for n in names] if rows else []


def edges_below(value: Column, edges: Sequence[float]) -> Column:
    """Number of ``edges`` strictly below ``value``: a right-closed bin index."""
    if not edges:
        return F.lit(0)
    return sum((value > F.lit(float(e))).cast("int") for e in edges)


def calibration_table(df: DataFrame, label: str, score: str, bins: int = 10) -> DataFrame:
    """Mean score against observed rate in quantile bins; empty bins dropped."""
    edges = quantile_edges(df, score, [i / bins for i in range(bins + 1)])
    b = edges_below(F.col(score), edges[1:-1]).cast("int")
    return df.groupBy(b.alias("bin")).agg(F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("observed_rate"),
                                          F.count(F.lit(1)).alias("n")).orderBy("bin")


def risk_strata(df: DataFrame, label: str, score: str, k: int = 10) -> DataFrame:
    """Predicted and observed percent per score quantile stratum (repeated edges removed)."""
    edges = sorted(set(quantile_edges(df, score, [i / k for i in range(k + 1)])))
    stratum = (F.lit(1) + edges_below(F.col(score), edges[1:-1])).cast("int")
    return df.groupBy(stratum.alias("risk_stratum")).agg(
        (F.lit(100.0) * F.avg(score)).alias("mean_predicted_pct"),
        (F.lit(100.0) * F.avg(F.col(label).cast("double"))).alias("observed_pct"),
        F.count(F.lit(1)).alias("n")).orderBy("risk_stratum")
