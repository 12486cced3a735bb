"""Classification metrics for many prediction sets at once.

Every metric is grouped by ``by`` columns (default one prediction set,
``run, tag``), so one job scores all runs. Counts are computed once with
``count_if`` in a single partial/final aggregation; ratios use
``try_divide`` and are NULL when undefined unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thorax.functions.dedupe import effective_predictions, valid_predictions
from thorax.functions.joins import broadcast_if_small
from thorax.functions.labels import labelled, scan_labels
from thorax.session import stored
from thorax.functions.ranking import id_buckets, id_position

SET_KEY = ("run", "tag")


def truth_pairs(predictions: DataFrame, scans: DataFrame) -> DataFrame:
    """``run, tag, scan_id, y, y_pred`` for valid effective predictions of
    labelled scans (inner join on scan_id)."""
    return valid_predictions(predictions).join(scan_labels(scans), "scan_id").select(
        "run", "tag", "scan_id", "y", "y_pred")


def misread_scans(predictions: DataFrame, scans: DataFrame) -> DataFrame:
    """Per labelled scan with a prediction: how many prediction sets predict it
    and how many of them get it wrong.

    Predictions are counted per scan before they meet the scan lines, so the
    join moves one row per scan."""
    votes = valid_predictions(predictions).groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("n_sets"), F.count_if(F.col("y_pred") == 1).alias("__ones"))
    wrong = F.when(F.col("y") == 1, F.col("n_sets") - F.col("__ones")).otherwise(F.col("__ones"))
    return (labelled(scans.select("scan_id", "filename", "source", "class")).join(votes, "scan_id")
            .withColumn("n_wrong", wrong)
            .select("scan_id", "filename", "source", "y", "n_sets", "n_wrong",
                    ratio(F.col("n_wrong"), F.col("n_sets")).alias("wrong_share")))


def confusion_counts(pairs: DataFrame, by: Sequence[str] = SET_KEY) -> DataFrame:
    y, p = F.col("y"), F.col("y_pred")
    return pairs.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def confusion_matrix(pairs: DataFrame, by: Sequence[str] = SET_KEY) -> DataFrame:
    """All four (y, y_pred) cells per group, zeros included, with shares."""
    c = confusion_counts(pairs, by)
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("y"), F.lit(b).alias("y_pred"), F.col(n).alias("n"))
                               for a, b, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]))
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return c.select(*by, total.alias("__t"), cells.alias("c")).select(
        *by, F.col("c.y").alias("y"), F.col("c.y_pred").alias("y_pred"), F.col("c.n").alias("n"),
        ratio(F.col("c.n"), F.col("__t")).alias("share"))


def binary_metrics(pairs: DataFrame, by: Sequence[str] = SET_KEY) -> DataFrame:
    """n, accuracy, and precision/recall/F1 of class 1."""
    c = confusion_counts(pairs, by)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    out = c.select(*by, n.alias("n"), ratio(tp + tn, n).alias("accuracy"),
                   ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"))
    return out.withColumn("f1", F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))


def weighted_score(pairs: DataFrame, by: Sequence[str] = SET_KEY) -> DataFrame:
    """Competition score per group in both orientations: 'default' is
    6 TPR + 5 TNR + 3 PPV + 2 NPV and 'trainer' 6 PPV + 5 NPV + 3 TPR + 2 TNR
    (the trainer passed truth and prediction the other way round). NULL when
    any ratio is undefined."""
    c = confusion_counts(pairs, by)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    tpr, tnr, ppv, npv = ratio(tp, tp + fn), ratio(tn, tn + fp), ratio(tp, tp + fp), ratio(tn, tn + fn)
    default = 6 * tpr + 5 * tnr + 3 * ppv + 2 * npv
    trainer = 6 * ppv + 5 * npv + 3 * tpr + 2 * tnr
    both = F.explode(F.array(F.struct(F.lit("default").alias("o"), default.alias("s")),
                             F.struct(F.lit("trainer").alias("o"), trainer.alias("s"))))
    return c.select(*by, both.alias("x")).select(*by, F.col("x.o").alias("orientation"), F.col("x.s").alias("score"))


def classification_report(pairs: DataFrame, by: Sequence[str] = SET_KEY) -> DataFrame:
    """Per class ('0', '1', named by label value) precision, recall, F1 and
    support, plus 'accuracy', 'macro avg' and 'weighted avg' rows. Undefined
    ratios are reported as 0."""
    c = confusion_counts(pairs, by)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn

    def zero(x: Column) -> Column:
        return F.coalesce(x, F.lit(0.0))

    def prf(t: Column, f_pos: Column, f_neg: Column):
        p = zero(ratio(t, t + f_pos))
        r = zero(ratio(t, t + f_neg))
        return p, r, zero(F.try_divide(2 * p * r, p + r))

    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    acc = zero(ratio(tp + tn, n))

    def row(label: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    def weighted(a: Column, b: Column) -> Column:
        return zero(F.try_divide(a * s0 + b * s1, n.cast("double")))

    rows = F.array(row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", acc, acc, acc, n),
                   row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
                   row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n))
    return c.select(*by, F.inline(rows))


def probability_loss(scores: Column, y: Column) -> Column:
    """Minus the score of the true class (scores used as given)."""
    return -F.element_at(scores, y + 1)


def log_loss(scores: Column, y: Column) -> Column:
    """Cross-entropy: minus the log of the true-class probability."""
    return -F.log(F.element_at(scores, y + 1))


def epoch_loss(scored: DataFrame, batch_size: int = 50, by: Sequence[str] = SET_KEY,
               key: str = "scan_id", row_loss=probability_loss) -> DataFrame:
    """Mean over batches of the batch mean of a row loss (rows in key order,
    batches of ``batch_size``, the last may be short), the plain mean over
    rows, and the row count. Input: ``by, key, y, scores``. ``row_loss``
    maps (scores, y) columns to a loss column: minus the true-class score by
    default, or :func:`log_loss`, or any expression."""
    ranked = id_position(scored, list(by), key, id_buckets(scored, key))
    rows = ranked.select(*by, F.floor((F.col("pos") - 1) / F.lit(batch_size)).alias("batch"),
                         row_loss(F.col("scores"), F.col("y")).alias("loss"))
    batches = rows.groupBy(*by, "batch").agg(F.avg("loss").alias("bl"), F.count(F.lit(1)).alias("bn"),
                                             F.sum("loss").alias("bs"))
    return batches.groupBy(*by).agg(F.sum("bn").cast("long").alias("n"), F.avg("bl").alias("loss"),
                                    (F.sum("bs") / F.sum("bn")).alias("loss_by_row"))


def top_class(predictions: DataFrame) -> DataFrame:
    """Index of the largest score (lowest index on ties) and its value."""
    s = F.col("scores")
    top = (F.array_position(s, F.array_max(s)) - 1).cast("int")
    return predictions.where(s.isNotNull()).select(
        "pred_id", top.alias("top"), F.array_max(s).alias("p"),
        F.when(F.col("y_pred").isNull(), F.lit(None).cast("boolean")).otherwise(top == F.col("y_pred")).alias("agrees"))


def align_predictions(predictions: DataFrame, scans: DataFrame, runs: DataFrame, parts: int = 64) -> DataFrame:
    """Pair predictions with truth per (run, tag, scan_id).

    Expected rows are the labelled lines of the run's evaluation list, for
    every prediction set of the run: their number grows with sets times scans.
    So they are never shuffled. Each scan meets the ids of the sets that
    predict it, and the sets of its lists that are missing there follow from
    the (small) table of sets, in ``parts`` tasks.
    """
    pred = valid_predictions(predictions).select("run", "tag", "scan_id", "y_pred")
    names = stored(pred.select("run", "tag").distinct().withColumn("__set", F.monotonically_increasing_id()))
    sets = names.join(runs.select("run", "eval_list"), "run")
    of_list = sets.where(F.col("eval_list").isNotNull()).groupBy("eval_list").agg(F.collect_set("__set").alias("__sets"))
    lists = sets.groupBy("run", "tag", "__set").agg(F.collect_list("eval_list").alias("__lists"))
    truth = labelled(scans.select("scan_id", "list_name", "class")).groupBy("scan_id").agg(
        F.collect_set("list_name").alias("__in"), F.collect_list("y").alias("__y"))

    known = pred.join(broadcast_if_small(lists), ["run", "tag"], "left").join(truth, "scan_id", "left")
    # A run that is listed more than once expects each of its scans as often.
    times = F.size(F.filter("__lists", lambda name: F.array_contains("__in", name)))
    paired = known.select("run", "tag", "scan_id", F.explode_outer(F.flatten(F.array_repeat(
        "__y", F.greatest(times, F.lit(1))))).alias("y"), "y_pred")

    predicted = pred.join(broadcast_if_small(names), ["run", "tag"]).groupBy("scan_id").agg(
        F.collect_list("__set").alias("__known"))
    lines = truth.join(predicted, "scan_id", "left").repartition(parts, "scan_id").select(
        "scan_id", "__y", F.coalesce("__known", F.array().cast("array<bigint>")).alias("__known"),
        F.explode("__in").alias("eval_list"))
    missing = (lines.join(broadcast_if_small(of_list), "eval_list")
               .select("scan_id", "__y", "eval_list", F.explode(F.array_except("__sets", "__known")).alias("__set"))
               .join(broadcast_if_small(sets), ["__set", "eval_list"])
               .select("run", "tag", "scan_id", F.explode("__y").alias("y"), F.lit(None).cast("int").alias("y_pred")))
    status = (F.when(F.col("y").isNull(), F.lit("no_label"))
              .when(F.col("y_pred").isNull(), F.lit("no_prediction")).otherwise(F.lit("paired")))
    return paired.unionByName(missing).select("run", "tag", "scan_id", "y", "y_pred", status.alias("status"))


def prediction_bits(predictions: DataFrame) -> DataFrame:
    """Prediction sets as bit sets, 64 neighbouring scan ids to a ``word``: which of
    them the set predicts (``present``) and which as class 1 (``ones``)."""
    bit = F.expr("shiftleft(1L, int(scan_id & 63))")
    return (valid_predictions(predictions).groupBy("run", "tag", F.shiftright("scan_id", 6).alias("word"))
            .agg(F.bit_or(bit).alias("present"), F.bit_or(F.when(F.col("y_pred") == 1, bit).otherwise(0)).alias("ones")))


def compare_prediction_sets(predictions: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Disagreement between pairs of prediction sets.

    ``pairs`` has ``run_a, tag_a, run_b, tag_b``; by default every pair of
    tags delivered for a run (tag_a < tag_b), taken from a pruned distinct
    scan rather than from the deduplicated rows. Sets are compared as bit sets:
    only their words are copied for each partner, and one exclusive-or counts
    the differences of up to 64 scans.
    """
    if pairs is None:
        sets = predictions.select("run", "tag").distinct()
        a, b = sets.alias("a"), sets.alias("b")
        pairs = a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.tag") < F.col("b.tag"))).select(
            F.col("a.run").alias("run_a"), F.col("a.tag").alias("tag_a"),
            F.col("b.run").alias("run_b"), F.col("b.tag").alias("tag_b"))
    pairs = broadcast_if_small(pairs)
    bits, key = prediction_bits(predictions), ["run_a", "tag_a", "run_b", "tag_b"]
    sides = [pairs.join(bits.select(F.col("run").alias(f"run_{s}"), F.col("tag").alias(f"tag_{s}"), "word",
                                    F.col("present").alias(f"present_{s}"), F.col("ones").alias(f"ones_{s}")),
                        [f"run_{s}", f"tag_{s}"]) for s in "ab"]
    met = sides[0].join(sides[1], [*key, "word"], "full")
    (in_a, ones_a), (in_b, ones_b) = [[F.coalesce(f"{c}_{s}", F.lit(0).cast("long")) for c in ("present", "ones")] for s in "ab"]
    count = lambda bits: F.sum(F.bit_count(bits))
    counts = met.groupBy(*key).agg(
        count(in_a.bitwiseAND(in_b)).alias("compared"),
        count(ones_a.bitwiseXOR(ones_b).bitwiseAND(in_a).bitwiseAND(in_b)).alias("differ"),
        count(in_a.bitwiseAND(F.bitwise_not(in_b))).alias("only_a"),
        count(in_b.bitwiseAND(F.bitwise_not(in_a))).alias("only_b"))
    return pairs.join(counts, key, "left").select(
        *key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("compared", "differ", "only_a", "only_b")])


def prediction_set_audit(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivery checks per (run, tag): rows, distinct scans, duplicates, null
    predictions, predictions that disagree with their own scores, scans of
    the run missing from the set, the latest delivery, and whether the run
    is known. Counted over delivered rows in two aggregation levels."""
    s = F.col("scores")
    top = F.array_position(s, F.array_max(s)) - 1
    per_scan = predictions.groupBy("run", "tag", "scan_id").agg(
        F.count(F.lit(1)).alias("r"), F.count_if(F.col("y_pred").isNull()).alias("nul"),
        F.count_if(s.isNotNull() & F.col("y_pred").isNotNull() & (top != F.col("y_pred"))).alias("inc"),
        F.max("written_at").alias("w"))
    per_set = per_scan.groupBy("run", "tag").agg(
        F.sum("r").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_scans"),
        F.sum("nul").cast("long").alias("null_pred"), F.sum("inc").cast("long").alias("inconsistent"),
        F.max("w").alias("last_written"))
    expected = per_scan.select("run", "scan_id").distinct().groupBy("run").agg(F.count(F.lit(1)).alias("expected"))
    known = runs.select("run").distinct().withColumn("known", F.lit(True))
    out = per_set.join(expected, "run").join(known, "run", "left")
    return out.select("run", "tag", F.coalesce("known", F.lit(False)).alias("known"), "rows", "distinct_scans",
                      (F.col("rows") - F.col("distinct_scans")).alias("duplicates"), "null_pred", "inconsistent",
                      (F.col("expected") - F.col("distinct_scans")).alias("missing"), "last_written")


def scored_pairs(predictions: DataFrame, scans: DataFrame) -> DataFrame:
    """Effective valid predictions that carry scores, with their truth."""
    eff = effective_predictions(predictions.where(F.col("scores").isNotNull()).select(
        "run", "tag", "scan_id", "pred_id", "y_pred", "scores", "written_at"))
    return eff.where(F.col("y_pred").isin(0, 1)).join(scan_labels(scans), "scan_id").select(
        "run", "tag", "scan_id", "y", "scores")


def approx_score_quantiles(predictions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5/25/50/75/95 % quantiles of the class-1 score per
    prediction set (Greenwald-Khanna sketches merged across partitions;
    rank error at most 1/accuracy of n), with the exact count."""
    eff = effective_predictions(predictions.where(F.col("scores").isNotNull()).select(
        "run", "tag", "scan_id", "pred_id", "scores", "written_at"))
    qs = F.percentile_approx(F.element_at("scores", 2), [0.05, 0.25, 0.5, 0.75, 0.95], accuracy)
    agg = eff.groupBy("run", "tag").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return agg.select("run", "tag", "n", *[F.col("q")[i].alias(name) for i, name in
                                          enumerate(("q05", "q25", "q50", "q75", "q95"))])
