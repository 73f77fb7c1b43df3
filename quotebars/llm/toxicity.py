"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is also learned from the labels, so it covers any language in the labelled data. To avoid target leakage,
features are computed out of fold: each fold uses the lexicon learned from the other folds. The first fold is held out
for calibration, and the trees are fitted on the rest.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars.llm.tables import materialize, training_sample
from quotebars.llm.toxicity_features import (
    EVIDENCE_THRESHOLDS,
    FEATURES,
    dense_features,
    distinct_words,
    word_and_stems,
)

THRESHOLD = 0.3
FOLDS = 4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. `max_examples` caps the labelled documents used, and `max_terms` the lexicon size."""

    max_examples: int = 20_000
    max_terms: int = 20_000
    trees: int = 12
    depth: int = 2
    step: float = 0.2
    min_leaf: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If training lacked either class, it has no trees and falls back to insult density."""

    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the toxicity probability, for each row of `docs(doc_id, text)`.

        The score depends only on the full text, so identical texts get identical scores. Null text is treated as empty.
        """
        return self._scored(docs.select("doc_id", "text")).select("doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below `threshold`, preserving all columns."""
        scored = self._scored(docs.select(F.struct("*").alias("row"), "text"))
        return scored.filter(F.col("score") < threshold).select("row.*")

    def _scored(self, df: DataFrame) -> DataFrame:
        features = dense_features("text", self.lexicon)
        if self.trees is None:
            return df.withColumn(
                "score",
                1 - F.pow(0.5, 100 * features[FEATURES.index("insult_density")]),
            )
        return self.calibration.transform(
            _predict_tree_scores(self.trees, df.withColumn("features", features))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model to `labels(doc_id, toxic)` and the texts in `docs(doc_id, text)`.

    Labels with nulls or no matching document are ignored. Duplicate texts form one example, toxic if any label is.
    """
    examples = materialize(
        _build_training_examples(docs, labels, config.max_examples), "toxicity-examples"
    )
    label_counts = {
        (fold, label): count
        for fold, label, count in examples.groupBy("fold", "label").count().collect()
    }
    if len({label for fold, label in label_counts if fold > 0}) < 2:
        return ToxicityModel({})
    *out_of_fold_lexicons, full_lexicon = learn_lexicons(
        examples, label_counts, config.max_terms
    )
    fold_dfs = [
        examples.filter(F.col("fold") == fold)
        .withColumn("features", dense_features("text", lexicon))
        .drop("text")
        for fold, lexicon in enumerate(out_of_fold_lexicons)
    ]
    # A single sorted partition makes training deterministic. The sample is bounded and has only a few numbers per row.
    features_df = (
        reduce(DataFrame.union, fold_dfs).repartition(1).sortWithinPartitions("content")
    )
    features_df = materialize(features_df, "toxicity-features")
    gbt_model = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step,
        minInstancesPerNode=config.min_leaf,
        maxBins=256,
        seed=0,
    ).fit(
        features_df.filter("fold > 0").withColumn(
            "features", array_to_vector("features")
        )
    )
    # Anchor the curve at (0, 0) and (1, 1) in case the calibration fold is tiny or contains only one class.
    anchors = docs.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS tree_score", "int(id) AS label"
    )
    holdout_df = (
        _predict_tree_scores(gbt_model, features_df.filter("fold = 0"))
        .select(*anchors.columns)
        .union(anchors)
    )
    calibration = IsotonicRegression(
        featuresCol="tree_score", predictionCol="score"
    ).fit(holdout_df)
    return ToxicityModel(full_lexicon, gbt_model, calibration)


def learn_lexicons(
    examples: DataFrame, label_counts: Mapping[tuple, int], max_terms: int
) -> list[dict[str, float]]:
    """Learn an out-of-fold lexicon of toxic terms for each fold, followed by one lexicon from all folds.

    A word is counted once per example containing it, and a stem once per such word. A term's toxic rate must be at
    least halfway between the base rate and 1, and its evidence is the log-likelihood ratio of the two rates.
    `label_counts` maps `(fold, label)` to the number of examples.
    """
    fold_ids = range(FOLDS + 1)
    conditions = {f"uses{fold}": F.col("fold") != fold for fold in fold_ids}
    conditions |= {
        f"toxic{fold}": (F.col("fold") != fold) & (F.col("label") == 1)
        for fold in fold_ids
    }
    counts = (
        examples.select(
            "fold", "label", F.explode_outer(distinct_words("text")).alias("word")
        )
        .groupBy("word")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .filter(F.col("word") != "")
        .withColumn("term", F.explode(word_and_stems(F.col("word"))))
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )

    def score_out_of_fold(fold: int) -> Column:
        n_clean, n_toxic = (
            sum(label_counts.get((i, label), 0) for i in fold_ids if i != fold)
            for label in (0, 1)
        )
        base_rate = (n_toxic + 0.5) / (n_clean + n_toxic + 1)
        term_count = F.col(f"uses{fold}")
        rate = F.try_divide(f"toxic{fold}", term_count)
        kl_div = rate * F.log(rate / base_rate) + F.coalesce(
            (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
        )
        return F.when(rate >= (1 + base_rate) / 2, term_count * kl_div)

    scores = counts.select(
        "term",
        F.posexplode(F.array(*map(score_out_of_fold, fold_ids))).alias(
            "without", "evidence"
        ),
    )
    ranked = scores.filter(F.col("evidence") >= EVIDENCE_THRESHOLDS["weak"]).orderBy(
        F.desc("evidence"), "term", "without"
    )
    lexicons: list[dict[str, float]] = [{} for _ in fold_ids]
    for term, fold, evidence in ranked.limit(max_terms * len(lexicons)).collect():
        if len(lexicons[fold]) < max_terms:
            lexicons[fold][term] = evidence
    return lexicons


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_df = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .distinct()
    )
    sampled = training_sample(valid_df, F.struct("doc_id", "label"), max_examples)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return (
        labelled.groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("content", F.xxhash64("text"))
        .withColumn("fold", F.pmod("content", FOLDS))
    )


def _predict_tree_scores(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    predictions = gbt_model.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("tree_score")
    )
