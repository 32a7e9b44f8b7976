"""Score document toxicity using gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import rebatch_by_text_size
from ludolake.llm.boosting import Booster, Split, fit_isotonic_curve, predict
from ludolake.llm.corpus import limit_arrow_batch_size, select_texts
from ludolake.llm.toxicity_features import FEATURES, FOLDS, Lexicon, learn_lexicon
from ludolake.runtime import checkpointed

# Monotonic constraints: increasing an abuse feature never lowers the score. Only the word count is unconstrained.
_BOOSTER = Booster(rising=np.array(FEATURES) != "words")


@dataclass(frozen=True)
class BaseRate:
    """Fallback model for when a class is missing from the labels. Predicts the labelled toxic rate for every text."""

    rate: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a constant `score` for each row."""
        return select_texts(docs).select("doc_id", F.lit(self.rate).alias("score"))


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, trees trained on its features, and a calibration curve mapping raw scores to probabilities."""

    lexicon: Lexicon
    trees: list[Split | float]
    calibration: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the text is toxic, for each row without a shuffle.

        The score depends only on the text, which is never truncated. Null text is treated as empty, and duplicate
        rows are each scored.
        """

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_text_size(batches):
                raw_scores = predict(
                    self.trees,
                    self.lexicon.features(chunk["text"], np.full(len(chunk), FOLDS)),
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "score": np.interp(raw_scores, *self.calibration),
                    }
                )

        return select_texts(docs).mapInArrow(
            score_partition, "doc_id long, score double"
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("double")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = (
        select_texts(docs).join(F.broadcast(sample), "doc_id").select("text", "label")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")
    return checkpointed(
        labelled.distinct().repartition(num_partitions, "text").withColumn("fold", fold)
    )


def _collect_feature_matrix(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Collect each example's fold, label and features, sorted so that the result is independent of partitioning."""
    columns = ["fold", "label", *FEATURES]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            features = lexicon.features(chunk["text"], chunk["fold"].to_numpy())
            yield pa.record_batch(
                [chunk["fold"].cast(pa.float64()), chunk["label"], *features.T], columns
            )

    matrix = np.array(
        examples.mapInArrow(
            extract_features, ", ".join(f"{name} double" for name in columns)
        ).toArrow()
    )
    return matrix[np.lexsort(matrix.T)]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel | BaseRate:
    """Train a toxicity model on documents with `(doc_id, toxic)` labels of 0 or 1.

    Samples up to `max_examples` documents by id hash and collects only their features to the driver. To avoid label
    leakage, each example's features use the lexicon learned from the other folds. The calibration curve is likewise
    fitted on out-of-fold predictions.

    Null and invalid labels are ignored, conflicting labels resolve to toxic, and identical examples are deduplicated.
    Returns a `BaseRate` if either class has no examples, with a rate of 0 if there are no labels at all.
    """
    examples = _sample_examples(docs, labels, max_examples)
    toxic_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if toxic_rate in (0, 1):
        return BaseRate(toxic_rate)

    with limit_arrow_batch_size(docs.sparkSession):
        lexicon = learn_lexicon(examples, toxic_rate)
        matrix = _collect_feature_matrix(examples, lexicon)
    folds = matrix[:, 0]
    targets = matrix[:, 1]
    features = matrix[:, 2:]
    oof_scores = np.empty(len(targets))
    for held_out in (folds == fold for fold in range(FOLDS)):
        oof_scores[held_out] = predict(
            _BOOSTER.fit(features[~held_out], targets[~held_out]), features[held_out]
        )
    return ToxicityModel(
        lexicon,
        _BOOSTER.fit(features, targets),
        fit_isotonic_curve(oof_scores, targets),
    )
