"""Binary-classification metrics for scored customers, per group.

Every function takes a DataFrame with group-key columns, a score column and a
0/1 label column, and returns one row per group. Groups may be scoring runs,
stored models or a single holdout.

Exact ROC AUC and average precision need, for each distinct score, the
counts of rows scoring below (or at least) it. The distinct scores are cut
into equi-depth buckets (approximate quantiles, then MLlib's ``Bucketizer``),
bucket totals give each bucket's offset from a table of at most
``keys x buckets`` rows, and running sums happen only within one bucket. No
task ever holds a whole group's scores, and no pair of rows is formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.columns import BANDS, DEFAULT_THRESHOLDS
from churnspark.functions.bands import risk_band
from churnspark.session import shared_dir

DEFAULT_BUCKETS = 1024
_ALL = "_all"


def predicted_class(p: Column, cutoff: float = 0.5) -> Column:
    """Class 1 when the score is strictly above the cutoff."""
    return (p > F.lit(cutoff)).cast("int")


def _ratio(a: Column, b: Column) -> Column:
    """a / b in double; an undefined ratio is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.coalesce(F.try_divide(2.0 * p * r, p + r), F.lit(0.0))


def _confusion_counts(
    df: DataFrame, keys: Sequence[str], score: str, label: str, cutoff: float = 0.5
) -> DataFrame:
    """tn, fp, fn, tp per group at ``score > cutoff``."""
    pred = predicted_class(F.col(score), cutoff)
    y = F.col(label)
    return df.groupBy(*keys).agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    )


def report_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1, support, macro and weighted means,
    and accuracy, from confusion counts; undefined ratios are 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    out = counts.select(
        *keys,
        _ratio(tn + tp, n).alias("accuracy"),
        p0.alias("precision_0"),
        r0.alias("recall_0"),
        _f1(p0, r0).alias("f1_0"),
        s0.alias("support_0"),
        p1.alias("precision_1"),
        r1.alias("recall_1"),
        _f1(p1, r1).alias("f1_1"),
        s1.alias("support_1"),
    )

    def macro(c: str) -> Column:
        return (F.col(f"{c}_0") + F.col(f"{c}_1")) / 2.0

    def weighted(c: str) -> Column:
        s0c, s1c = F.col("support_0"), F.col("support_1")
        return _ratio(F.col(f"{c}_0") * s0c + F.col(f"{c}_1") * s1c, s0c + s1c)

    return out.select(
        "*",
        macro("precision").alias("precision_macro"),
        macro("recall").alias("recall_macro"),
        macro("f1").alias("f1_macro"),
        weighted("precision").alias("precision_weighted"),
        weighted("recall").alias("recall_weighted"),
        weighted("f1").alias("f1_weighted"),
    )


def long_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The report as rows per class: '0', '1', 'macro avg', 'weighted avg'."""
    parts = []
    for clase, suffix, support in [
        ("0", "0", "support_0"),
        ("1", "1", "support_1"),
        ("macro avg", "macro", None),
        ("weighted avg", "weighted", None),
    ]:
        sup = F.col(support) if support else F.col("support_0") + F.col("support_1")
        parts.append(
            F.struct(
                F.lit(clase).alias("clase"),
                F.col(f"precision_{suffix}").alias("precision"),
                F.col(f"recall_{suffix}").alias("recall"),
                F.col(f"f1_{suffix}").alias("f1_score"),
                sup.cast("bigint").alias("support"),
            )
        )
    return report.select(*keys, F.inline(F.array(*parts)), "accuracy")


def _score_counts(df: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    y = F.col(label)
    return df.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )


def _bucket_splits(scores: DataFrame, buckets: int) -> list[float]:
    qs = [i / buckets for i in range(1, buckets)]
    cuts = scores.approxQuantile("_s", qs, 1.0 / (4 * buckets)) if buckets > 1 else []
    inner = sorted({float(c) for c in cuts})
    return [float("-inf"), *inner, float("inf")]


def _ranked(counts: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Distinct scores per group with the positives and negatives strictly
    above and strictly below each score."""
    splits = _bucket_splits(counts, buckets)
    if len(splits) > 2:
        bucketed = Bucketizer(
            splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep"
        ).transform(counts)
    else:
        bucketed = counts.withColumn("_b", F.lit(0.0))
    totals = bucketed.groupBy(*keys, "_b").agg(
        F.sum("_pos").alias("_bpos"), F.sum("_neg").alias("_bneg")
    )
    whole = Window.partitionBy(*keys)
    below = Window.partitionBy(*keys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bneg").over(below), F.lit(0)).alias("_neg_lower_buckets"),
        F.coalesce(F.sum("_bpos").over(below), F.lit(0)).alias("_pos_lower_buckets"),
        F.sum("_bpos").over(whole).alias("_P"),
        F.sum("_bneg").over(whole).alias("_N"),
    )
    inside = Window.partitionBy(*keys, "_b").orderBy("_s").rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = bucketed.join(offsets, [*keys, "_b"])
    neg_below = F.col("_neg_lower_buckets") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))
    pos_below = F.col("_pos_lower_buckets") + F.coalesce(F.sum("_pos").over(inside), F.lit(0))
    return joined.select(
        *keys,
        "_s",
        "_pos",
        "_neg",
        "_P",
        "_N",
        neg_below.alias("_neg_below"),
        pos_below.alias("_pos_below"),
    )


def _roc_from_ranked(r: DataFrame, keys: Sequence[str]) -> DataFrame:
    pairs = F.col("_pos").cast("double") * (
        F.col("_neg_below").cast("double") + 0.5 * F.col("_neg").cast("double")
    )
    agg = r.groupBy(*keys).agg(
        F.sum(pairs).alias("_num"), F.first("_P").alias("_P"), F.first("_N").alias("_N")
    )
    denom = F.col("_P").cast("double") * F.col("_N").cast("double")
    return agg.select(*keys, F.when(denom > 0, F.col("_num") / denom).alias("roc_auc"))


def _ap_from_ranked(r: DataFrame, keys: Sequence[str]) -> DataFrame:
    tp = F.col("_P") - F.col("_pos_below")
    at_least = (F.col("_P") + F.col("_N")) - F.col("_pos_below") - F.col("_neg_below")
    term = F.col("_pos").cast("double") / F.col("_P") * (tp / at_least)
    agg = r.groupBy(*keys).agg(
        F.sum(F.when(F.col("_pos") > 0, term)).alias("_ap"), F.first("_P").alias("_P")
    )
    return agg.select(
        *keys, F.when(F.col("_P") > 0, F.coalesce(F.col("_ap"), F.lit(0.0))).alias("pr_auc")
    )


def _roc_auc(
    df: DataFrame, keys: Sequence[str], score: str, label: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs where
    the positive scores higher, ties counting half; null if a class is absent.
    """
    return _roc_from_ranked(_ranked(_score_counts(df, keys, score, label), keys, buckets), keys)


def _average_precision(
    df: DataFrame, keys: Sequence[str], score: str, label: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Average precision per group: over distinct scores from the highest,
    the recall gained at each score times the precision of predicting churn
    for rows scoring at least it. Null if no row is positive."""
    return _ap_from_ranked(_ranked(_score_counts(df, keys, score, label), keys, buckets), keys)


def _score_bin(score: Column, per_fold: int) -> Column:
    """Number of a score's bin, rising with the score.

    Bins narrow towards 0 and 1: each spans 1 / ``per_fold`` of the distance
    to the nearer of both. All scores within 1e-12 of an end share its bin,
    and NaN is above all numbers.
    """
    fold = lambda distance: F.floor(F.log(F.greatest(distance, F.lit(1e-12))) * per_fold)
    return F.when(F.isnan(score), F.lit(1 << 40)).when(score < 0.5, fold(score)).otherwise(-fold(1.0 - score))


def _approx_roc_auc(
    df: DataFrame, keys: Sequence[str], score: str, label: str, per_fold: int = 10_000
) -> DataFrame:
    """Cheap ROC AUC from one count of the scores by bin.

    Scores are first stretched so that those of each group reach from 0 to 1.
    Pairs inside one bin count half, as if tied, so the error is at most half
    the share of (positive, negative) pairs whose stretched scores differ by
    less than 1 / ``per_fold`` of their distance to 0 or 1. A group has at most
    60 ``per_fold`` bins however many rows it has.
    """
    y = F.col(label)
    value = F.col(score).cast("double")
    number = F.when(~F.isnan(value), value)
    ends = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min(number).alias("_low"), F.max(number).alias("_high"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    stretched = F.coalesce(F.try_divide(value - F.col("_low"), F.col("_high") - F.col("_low")), value)
    bucketed = df.where(F.col(score).isNotNull()).join(F.broadcast(ends), same).withColumn("_b", _score_bin(stretched, per_fold))
    hist = bucketed.groupBy(*keys, "_b").agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )
    below = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    terms = hist.select(
        *keys,
        "_pos",
        "_neg",
        F.coalesce(F.sum("_neg").over(below), F.lit(0)).alias("_nb"),
    )
    agg = terms.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("_nb") + 0.5 * F.col("_neg"))).alias("_num"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    denom = F.col("_P").cast("double") * F.col("_N").cast("double")
    return agg.select(*keys, F.when(denom > 0, F.col("_num") / denom).alias("roc_auc"))


def _with_group(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _drop_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df if keys else df.drop(_ALL)


def _evaluation_report(
    df: DataFrame, keys: Sequence[str], score: str, label: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Classification report, ROC AUC and average precision, one row per group.

    All come from one stored table of counts per distinct score, so whatever
    computes the scores runs once.
    """
    shared_dir(df.sparkSession)
    counts = _score_counts(df, keys, score, label).checkpoint()
    high = predicted_class(F.col("_s")) == 1
    total = lambda n, where: F.coalesce(F.sum(F.when(where, F.col(n))), F.lit(0))
    confusion = counts.groupBy(*keys).agg(
        total("_neg", ~high).alias("tn"), total("_neg", high).alias("fp"),
        total("_pos", ~high).alias("fn"), total("_pos", high).alias("tp"))
    report = report_from_counts(confusion, keys)
    ranked = _ranked(counts, keys, buckets)
    return report.join(_roc_from_ranked(ranked, keys), list(keys)).join(
        _ap_from_ranked(ranked, keys), list(keys)
    )


def confusion_counts(
    df: DataFrame, keys: Sequence[str], score: str, label: str, cutoff: float = 0.5
) -> DataFrame:
    """tn, fp, fn, tp per group at ``score > cutoff``."""
    return _confusion_counts(df, keys, score, label, cutoff)


def roc_auc(
    df: DataFrame, keys: Sequence[str], score: str, label: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact ROC AUC per group (see module notes); null if a class is absent."""
    g, k = _with_group(df, keys)
    return _drop_group(_roc_auc(g, k, score, label, buckets), keys)


def average_precision(
    df: DataFrame, keys: Sequence[str], score: str, label: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Average precision per group; null if no row is positive."""
    g, k = _with_group(df, keys)
    return _drop_group(_average_precision(g, k, score, label, buckets), keys)


def approx_roc_auc(
    df: DataFrame, keys: Sequence[str], score: str, label: str, per_fold: int = 10_000
) -> DataFrame:
    """Histogram ROC AUC per group, for monitoring."""
    g, k = _with_group(df, keys)
    return _drop_group(_approx_roc_auc(g, k, score, label, per_fold), keys)


def evaluation_report(
    df: DataFrame, keys: Sequence[str], score: str, label: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Classification report, ROC AUC and average precision, one row per group."""
    g, k = _with_group(df, keys)
    return _drop_group(_evaluation_report(g, k, score, label, buckets), keys)


def report_by_band(
    df: DataFrame, score: str, label: str, thresholds: Sequence[float] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Precision and recall of each risk band, and of it and all higher ones
    (``_desde``). All bands are listed; an undefined ratio is 0."""
    grid = df.sparkSession.createDataFrame(list(enumerate(BANDS)), "orden int, riesgo string")
    counts = df.groupBy(risk_band(F.col(score), thresholds).alias("riesgo")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos"))
    bands = grid.join(counts, "riesgo", "left").select(
        "riesgo", "orden", F.coalesce("n", F.lit(0)).alias("clientes"), F.coalesce("pos", F.lit(0)).alias("abandonos"))
    higher = Window.orderBy(F.desc("orden")).rowsBetween(Window.unboundedPreceding, 0)
    churned = F.sum("abandonos").over(Window.partitionBy())
    n, pos = F.sum("clientes").over(higher), F.sum("abandonos").over(higher)
    return bands.select(
        "riesgo", "clientes", "abandonos",
        _ratio(F.col("abandonos"), F.col("clientes")).alias("precision"),
        _ratio(F.col("abandonos"), churned).alias("recall"),
        _ratio(pos, n).alias("precision_desde"), _ratio(pos, churned).alias("recall_desde"))
