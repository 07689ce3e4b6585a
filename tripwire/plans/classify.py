"""Fraud classifier jobs: out-of-fold scores per model, their soft vote, ROC
points, normalised confusion, a readable tree report, and the cross-validated
comparisons of classifiers and of rebalancing methods."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import classify as C
from tripwire.operators import resample
from tripwire.operators.neighbours import knn
from tripwire.operators.trees import fit_models, score_models
from tripwire.plans.payments import assign_folds
from tripwire.plans.rebalance import CLASSIFIER_FEATURES, REBALANCE_FEATURES, feature_matrix
from tripwire.session import written
from tripwire.sources.payments import clean_payments

TREE_MODELS = ["random_forest", "extra_trees", "gradient_boosting", "adaboost", "decision_tree"]


def fold_matrix(spark: SparkSession, root: str, features: list[str] | None = None, shuffled: bool = False,
                seed: int = 0) -> DataFrame:
    """``(id, features, label, fold)`` of the clean payments, written once."""
    clean = clean_payments(spark, root)
    folds = assign_folds(clean, shuffled=shuffled, seed=seed).select(F.col("txid").alias("id"), "fold")
    m = feature_matrix(clean, features or CLASSIFIER_FEATURES).join(folds.hint("merge"), "id")
    return written(spark, m, "fold-matrix")


def _out(scores: DataFrame) -> DataFrame:
    return scores.select(F.col("id").alias("txid"), "fold", "probability", "prediction")


def knn_vote_scores(train: DataFrame, m: DataFrame, k: int = 3) -> DataFrame:
    """``(id, probability)``: inverse-distance k-nearest-neighbour vote on each row of
    ``m`` among the rows of ``train`` whose ``held`` is its fold."""
    q = m.select(F.col("fold").alias("held"), F.col("id").alias("qid"), F.col("features").alias("qf"))
    r = train.select("held", F.col("id").alias("rid"), F.col("features").alias("rf"))
    nn = knn(q, r, k, exclude_self=False, by=["held"])
    nn = nn.join(train.select("held", F.col("id").alias("rid"), F.col("label").alias("rlabel")), ["held", "rid"])
    return resample.knn_vote(nn).withColumnRenamed("qid", "id")


def gaussian_bayes_scores(spark: SparkSession, root: str) -> DataFrame:
    return _out(C.gaussian_bayes(fold_matrix(spark, root), len(CLASSIFIER_FEATURES)))


def logistic_scores(spark: SparkSession, root: str) -> DataFrame:
    return _out(C.logistic(fold_matrix(spark, root), len(CLASSIFIER_FEATURES)))


def tree_ensemble_scores(spark: SparkSession, root: str) -> DataFrame:
    scores = C.tree_scores(fold_matrix(spark, root), TREE_MODELS)
    return scores.select("model", F.col("id").alias("txid"), "fold", "probability", "prediction")


def soft_vote(parts: list[DataFrame]) -> DataFrame:
    """Mean probability per row over the given score frames."""
    u = parts[0].select("txid", "probability")
    for p in parts[1:]:
        u = u.unionByName(p.select("txid", "probability"))
    return u.groupBy("txid").agg(F.avg("probability").alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


def soft_vote_scores(spark: SparkSession, root: str) -> DataFrame:
    from tripwire.plans.rebalance import knn_scores
    return soft_vote([knn_scores(spark, root), logistic_scores(spark, root), gaussian_bayes_scores(spark, root)])


SCORE_RANGES = 64


def roc_points(scored: DataFrame, score: str = "probability", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, threshold, fpr, tpr, precision, auc)`` for each distinct score and +inf.

    Rows are first counted per distinct score. Running sums then go over ranges of
    scores, each starting from the counts of the higher ranges."""
    per = scored.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_n"))
    edges = sorted(set(per.approxQuantile("threshold", [i / SCORE_RANGES for i in range(1, SCORE_RANGES)], 0.005)))
    higher = F.size(F.filter(F.array(*[F.lit(e) for e in edges]).cast("array<double>"), lambda e: e > F.col("threshold")))
    run = Window.partitionBy(*by, "_range").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    inside = per.withColumn("_range", higher).withColumns({"_tp": F.sum("_p").over(run), "_fp": F.sum("_n").over(run)})
    # Each distinct score adds a trapezoid as wide as its label-0 rows.
    area = F.col("_n") * (F.col("_tp") - F.col("_p") / 2)
    ranges = inside.groupBy(*by, "_range").agg(F.sum("_p").alias("_rp"), F.sum("_n").alias("_rn"), F.sum(area).alias("_ra"))
    all_ranges = Window.partitionBy(*by)
    before = all_ranges.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*by, "_range", "_rn", "_ra", F.coalesce(F.sum("_rp").over(before), F.lit(0)).alias("_p0"),
                           F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_n0"),
                           F.sum("_rp").over(all_ranges).alias("P"), F.sum("_rn").over(all_ranges).alias("N"))
    auc = F.try_divide(F.sum(F.col("_ra") + F.col("_rn") * F.col("_p0")).over(all_ranges), F.col("P").cast("double") * F.col("N"))
    ranges = ranges.withColumn("auc", auc)
    tp, fp = F.col("_tp") + F.col("_p0"), F.col("_fp") + F.col("_n0")
    points = inside.join(ranges, [*by, "_range"]).select(*by, "threshold", tp.alias("tp"), fp.alias("fp"), "P", "N", "auc")
    none = ranges.select(*by, F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("tp"),
                         F.lit(0).cast("long").alias("fp"), "P", "N", "auc").dropDuplicates([*by, "threshold"])
    flagged = F.col("tp") + F.col("fp")
    return points.unionByName(none).select(
        *by, "threshold", F.try_divide("fp", "N").alias("fpr"), F.try_divide("tp", "P").alias("tpr"),
        F.when(flagged == 0, 1.0).otherwise(F.try_divide("tp", flagged)).alias("precision"), "auc")


def score_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    scores = gaussian_bayes_scores(spark, root)
    labels = clean_payments(spark, root).select("txid", "label")
    return roc_points(scores.join(labels, "txid"))


def confusion_rates_of(scored: DataFrame) -> DataFrame:
    """Rows per (label, prediction) over {0,1} x {0,1} with the share of the label's rows."""
    g = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    j = grid.join(g, ["label", "prediction"], "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)))
    tot = F.sum("rows").over(Window.partitionBy("label"))
    return j.select("label", "prediction", F.col("rows").cast("long"), F.try_divide(F.col("rows"), tot).alias("rate"))


def confusion_rates(spark: SparkSession, root: str) -> DataFrame:
    from tripwire.plans.rebalance import knn_scores
    scored = knn_scores(spark, root).join(clean_payments(spark, root).select("txid", "label"), "txid")
    return confusion_rates_of(scored.select("label", "prediction"))


def class_weighted_tree_rules(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """The top ``depth`` levels of a class-balanced entropy tree on all clean
    payments, one row per node: the rule (a conjunction of feature tests by
    name), and over the data the payments reaching it, their fraud rate and the
    node's majority class by weight."""
    m = written(spark, feature_matrix(clean_payments(spark, root), REBALANCE_FEATURES), "tree-matrix")
    tr = C._vec(C.balanced_weights(m))
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="label_d", weightCol="weight", impurity="entropy",
                                   maxDepth=depth, maxBins=64).fit(tr)
    names = REBALANCE_FEATURES
    nodes = []

    def walk(node, conds, level):
        nodes.append((level, " AND ".join(conds) if conds else "all payments", list(conds)))
        if node.numDescendants() == 0 or level >= depth:
            return
        split = node.split()
        f = names[split.featureIndex()]
        if hasattr(split, "threshold"):
            t = split.threshold()
            walk(node.leftChild(), conds + [f"{f} <= {t!r}"], level + 1)
            walk(node.rightChild(), conds + [f"{f} > {t!r}"], level + 1)
        else:
            cats = list(split.leftCategories())
            walk(node.leftChild(), conds + [f"{f} in {cats}"], level + 1)
            walk(node.rightChild(), conds + [f"{f} not in {cats}"], level + 1)

    walk(model._call_java("rootNode"), [], 0)
    feats = {n: F.col("features")[i] for i, n in enumerate(names)}

    def cond_expr(conds):
        e = F.lit(True)
        for c in conds:
            f, op, t = c.split(" ", 2)
            e = e & (feats[f] <= float(t) if op == "<=" else feats[f] > float(t))
        return e

    flags = m.select("label", *[cond_expr(c).alias(f"n{i}") for i, (_, _, c) in enumerate(nodes)])
    agg = flags.agg(*[F.count_if(f"n{i}").alias(f"c{i}") for i in range(len(nodes))],
                    *[F.count_if(F.col(f"n{i}") & (F.col("label") == 1)).alias(f"f{i}") for i in range(len(nodes))])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("node"), F.lit(lvl).alias("depth"), F.lit(rule).alias("rule"),
                 F.col(f"c{i}").alias("payments"), F.col(f"f{i}").alias("fraud"))
        for i, (lvl, rule, _) in enumerate(nodes)])).alias("r")).select("r.*")
    return stacked.withColumn("fraud_rate", F.try_divide(F.col("fraud"), F.col("payments")))


def _counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    p, t = F.col("prediction") == 1, F.col("label") == 1
    g = scored.groupBy(*keys).agg(F.count_if(p & t).alias("tp"), F.count_if(p & ~t).alias("fp"),
                                  F.count_if(~p & t).alias("fn"), F.count_if(~p & ~t).alias("tn"))
    return g.withColumn("precision", F.when(F.col("tp") + F.col("fp") == 0, 1.0).otherwise(
        F.col("tp") / (F.col("tp") + F.col("fp")))).withColumn(
        "recall", F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")))


SAMPLERS = ["smote", "adasyn", "tomek_links", "one_sided_selection", "edited_neighbours", "smote_tomek", "smote_enn"]


def resampled(train: DataFrame, samplers: list[str], ratio: float = 0.3) -> DataFrame:
    """Training rows ``(sampler, held, id, features, label)`` after each rebalancing
    method, applied apart to the training rows of every held-out fold."""
    by, spark = ["held"], train.sparkSession
    m = written(spark, train.select("held", "id", "features", "label"), "train")

    def oversampled(fn) -> DataFrame:
        rows = fn(m, ratio, by=by).select("held", F.col("row_id").alias("id"), "features", "label")
        return written(spark, rows, "oversampled")

    smote = oversampled(resample.smote) if {"smote", "smote_tomek", "smote_enn"} & set(samplers) else None
    methods = {
        "smote": lambda: smote,
        "adasyn": lambda: oversampled(resample.adasyn),
        "tomek_links": lambda: resample.tomek_drop(m, "majority", by),
        "one_sided_selection": lambda: resample.one_sided_selection(m, by=by),
        "edited_neighbours": lambda: resample.edited_keep(m, 3, "majority", by),
        "smote_tomek": lambda: resample.tomek_drop(smote, "both", by),
        "smote_enn": lambda: resample.edited_keep(smote, 3, "both", by),
    }
    parts = [methods[s]().select(F.lit(s).alias("sampler"), "held", "id", "features", "label") for s in samplers]
    return written(spark, reduce(DataFrame.unionByName, parts), "resampled")


def sampler_comparison(spark: SparkSession, root: str, samplers: list[str] | None = None) -> DataFrame:
    """Pooled out-of-fold confusion counts per (sampler, model); each training
    fold is resampled, the held-out fold never is."""
    samplers, keys = samplers or SAMPLERS, ["sampler", "held"]
    m = fold_matrix(spark, root, REBALANCE_FEATURES, shuffled=True)
    trees = fit_models(resampled(C.training_copies(m), samplers), keys, ["decision_tree", "random_forest_balanced"])
    asked = m.withColumn("held", F.col("fold")).withColumn("sampler", F.explode(F.array(*[F.lit(s) for s in samplers])))
    scored = score_models(asked, trees, keys, keep=["label"])
    return _counts(scored.select("sampler", F.regexp_replace("model", "_balanced$", "").alias("model"), "label",
                                 (F.col("probability") > 0.5).cast("int").alias("prediction")), ["sampler", "model"])


def fraud_classifier_comparison(spark: SparkSession, root: str, ratio: float = 0.5) -> DataFrame:
    """Pooled out-of-fold confusion counts and ROC area for eight classifiers,
    each fitted on a SMOTE-oversampled copy of the other nine folds."""
    m = fold_matrix(spark, root)
    dims = len(CLASSIFIER_FEATURES)
    train = resampled(C.training_copies(m), ["smote"], ratio).drop("sampler")
    trees = fit_models(train, ["held"], ["adaboost", "random_forest", "extra_trees", "gradient_boosting"])
    parts = [score_models(m.withColumn("held", F.col("fold")), trees, ["held"]).select(
        F.col("model").alias("classifier"), "id", "probability"),
        knn_vote_scores(train, m).select(F.lit("knn").alias("classifier"), "id", "probability")]
    for f in C.folds_of(m):
        rows, test = train.filter(F.col("held") == f), m.filter(F.col("fold") == f)
        bayes = C.gaussian_bayes_score(test, C.gaussian_bayes_fit(rows, dims), dims)
        scale = C.robust_scale(rows, dims)
        logistic = C.logistic_fit_score(scale(rows), scale(test))
        parts += [scores.select(F.lit(name).alias("classifier"), "id", "probability")
                  for name, scores in (("gaussian_bayes", bayes), ("logistic", logistic))]
    scored = written(spark, reduce(DataFrame.unionByName, parts), "classifier-scores")
    vote = scored.filter(F.col("classifier").isin("knn", "logistic", "gaussian_bayes")).groupBy("id").agg(
        F.avg("probability").alias("probability")).select(F.lit("soft_vote").alias("classifier"), "id", "probability")
    judged = scored.unionByName(vote).join(m.select("id", "label"), "id").withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    areas = roc_points(judged, by=["classifier"]).filter(F.col("threshold") == float("inf")).select("classifier", "auc")
    return _counts(judged, ["classifier"]).join(areas, "classifier").select(
        "classifier", "tp", "fp", "fn", "tn", "precision", "recall", "auc")
