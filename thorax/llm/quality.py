"""Text quality scores from a sparse ensemble of rules."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thorax.session import cap_text_batches, ship_package, stored

Condition = tuple[int, bool, float]  # statistic, whether it must lie above, threshold
CHARACTER_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*+/<=>@[\\]^_`{|}~", b"0123456789", b".,;:", b"!?", b"\n"]


class RuleModel(NamedTuple):
    """Logistic model: ``bias`` plus the weight of every rule that holds."""

    bias: float
    rules: list[tuple[tuple[Condition, ...], float]]


def describe(text: str | None) -> list[float]:
    """Numbers that describe a whole text. Null counts as empty."""
    text = text or ""
    words, data = text.split(), text.encode()
    distinct, n_words = len(set(words)), max(1, len(words))
    shares = [(len(data) - len(data.translate(None, kind))) / max(1, len(text)) for kind in CHARACTER_KINDS]
    return [math.log1p(len(text)), len(text) / n_words, distinct / math.sqrt(n_words), distinct / n_words, *shares]


def statistics(text: Column) -> Column:
    """The numbers of :func:`describe` as an array column."""

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(describe)

    return described(text)


def tree_rules(node, path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """Conditions on the way to every node below the root of a fitted tree."""
    rules = [path] if path else []
    if node.subtreeDepth():
        split = node.split()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            rules += tree_rules(child, (*path, (split.featureIndex(), above, split.threshold())))
    return rules


def holds(rule: tuple[Condition, ...], stats: Column) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    return reduce(and_, [stats[i] > t if above else stats[i] <= t for i, above, t in rule]).cast("double")


def fit_rules(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
              max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit a rule ensemble on labelled documents.

    At most ``max_rows`` labelled rows are used, drawn by a hash of their id.
    The paths of a small random forest over text statistics become rules, and a
    logistic regression with an L1 penalty keeps the few that matter. Rows with
    a null label are ignored. Without two classes the model is the share of
    label 1, and 0.5 without any label.
    """
    ship_package(docs.sparkSession)
    cap_text_batches(docs.sparkSession)
    drawn = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .select(id_col, F.col(label_col).cast("double").alias("label"))
             .orderBy(F.xxhash64(id_col), "label").limit(max_rows))
    # Bounded and narrow, the sample fits one partition: each of the hundreds of
    # passes of the two fits is then a single short task.
    sample = stored(docs.select(id_col, text_col).join(F.broadcast(drawn), id_col)
                    .select("label", statistics(F.col(text_col)).alias("stats")).repartition(1))
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0.0: -20.0, 1.0: 20.0}[next(iter(counts))] if counts else 0.0, [])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird").fit(
        sample.select("label", array_to_vector("stats").alias("features")))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree._java_obj.rootNode())})
    chosen = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=200, standardization=False).fit(
        sample.select("label", array_to_vector(F.array(*[holds(r, F.col("stats")) for r in rules])).alias("features")))
    return RuleModel(chosen.intercept, [(r, w) for r, w in zip(rules, chosen.coefficients.toArray().tolist()) if w])


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the probability of label 1 from 0 to 1, to every row.

    Python counts words and characters of the whole text; the rules over these
    statistics are one column expression. Nothing is shuffled. Null and empty
    texts are scored like any other.
    """
    ship_package(docs.sparkSession)
    cap_text_batches(docs.sparkSession)
    stats = "__stats"
    logit = F.lit(model.bias)
    for rule, weight in model.rules:
        logit += weight * holds(rule, F.col(stats))
    # Filters on the score stop at ``explode``. Moved below it, they would compute
    # the statistics again.
    return (docs.withColumn("__computed", statistics(F.col(text_col)))
            .withColumn(stats, F.explode(F.array("__computed")))
            .withColumn(out, 1 / (1 + F.exp(-logit))).drop("__computed", stats))
