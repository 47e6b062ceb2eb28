"""Toxicity scoring with gradient-boosted trees and isotonic calibration.

The trees use only the dense features from :mod:`rollcall.llm.toxicity_features`. Labelled texts are
split into folds, and features are computed out-of-fold: each text uses a lexicon learned without
its fold, so training features behave like those of unseen texts. One fold is held out from tree
training and used for calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rollcall.functions.literals import to_named_columns
from rollcall.llm.texts import (
    TEXT,
    BroadcastModel,
    wrap_row_in_struct,
    apply_to_text,
    iter_slices,
)
from rollcall.llm.toxicity_features import FEATURES, N_FOLDS, Lexicon, learn_lexicon
from rollcall.session import materialize_with_metrics, scratch_table

_EXAMPLES_PER_TASK = 20_000
_CALIBRATION_ANCHORS = 11


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees and calibration model. Only ``base_rate`` is set for single-class labels."""

    base_rate: float
    lexicon: BroadcastModel[Lexicon] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 50_000,
    n_trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id, and the
    lexicon has at most ``max_terms`` terms. These two limits bound all broadcast or collected data.
    Null labels and ids are skipped, documents with conflicting labels count as toxic, and duplicate
    rows count once. Without labels, the model scores everything 0.
    """
    examples, metrics = materialize_with_metrics(
        _sample_training_examples(docs, labels, max_examples),
        n="count(*)",
        rate="nvl(avg(toxic), 0)",
    )
    if metrics["rate"] in (0, 1):
        return ToxicityModel(float(metrics["rate"]))
    lexicon = BroadcastModel(docs.sparkSession, learn_lexicon(examples, max_terms))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, batch["text"]):
                features = lexicon.value.features(
                    batch_slice["text"], batch_slice["fold"].to_numpy()
                )
                yield batch_slice.select(["toxic", "fold"]).append_column(
                    "features", _to_list_array(features)
                )

    features_df = examples.mapInArrow(
        extract_features, "toxic int, fold int, features array<double>"
    )
    n_partitions = 1 + metrics["n"] // _EXAMPLES_PER_TASK
    features_df = scratch_table(features_df).coalesce(n_partitions)
    features_df = features_df.withColumn("features", array_to_vector("features"))
    classifier = GBTClassifier(
        labelCol="toxic",
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=64,
        seed=0,
    )
    train_df = features_df.filter("fold > 0")
    trees = classifier.fit(features_df if train_df.isEmpty() else train_df)
    calibration = _calibrate(_predict_raw_scores(trees, features_df.filter("fold = 0")))
    return ToxicityModel(metrics["rate"], lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    The score depends only on the text, so identical texts score the same, and null is treated as
    empty. Duplicate rows are each scored, other columns are ignored, and no shuffle is required.
    """
    return _with_score(docs.select("doc_id", "text"), model).select("doc_id", "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return (
        _with_score(wrap_row_in_struct(docs), model)
        .filter(col("score") < threshold)
        .select("doc.*")
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    ordered_labels = labels_by_doc.agg(
        *to_named_columns(toxic="int(max(toxic))")
    ).orderBy(xxhash64("doc_id"), "doc_id")
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(ordered_labels.limit(max_examples)), "doc_id"
    )
    deduplicated = sampled_docs.groupBy("doc_id", "toxic").agg(
        *to_named_columns(text=f"max({TEXT})")
    )
    # Assign folds by text hash so that exact duplicates cannot leak labels across folds.
    return deduplicated.select(
        "text", "toxic", *to_named_columns(fold=f"int(pmod(xxhash64(text), {N_FOLDS}))")
    )


def _calibrate(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression that maps raw scores to probabilities.

    Anchor points on the diagonal, with the total weight of one example, cover score ranges that
    have no labelled data.
    """
    diagonal = f"id / {_CALIBRATION_ANCHORS - 1}"
    anchors = scored.sparkSession.range(_CALIBRATION_ANCHORS, numPartitions=1).select(
        *to_named_columns(
            raw_score=diagonal, label=diagonal, weight=f"1 / {_CALIBRATION_ANCHORS}"
        )
    )
    observed = scored.select(
        "raw_score", *to_named_columns(label="double(toxic)", weight="1D")
    )
    column_params = {
        "featuresCol": "raw_score",
        "weightCol": "weight",
        "predictionCol": "score",
    }
    isotonic = IsotonicRegression(**column_params)
    return isotonic.fit(observed.union(anchors))


def _with_score(df: DataFrame, model: ToxicityModel) -> DataFrame:
    lexicon = model.lexicon
    if lexicon is None:
        return df.withColumn("score", lit(model.base_rate))
    features = apply_to_text(
        lambda texts: _to_list_array(lexicon.value.features(texts)), "array<double>"
    )
    features_df = df.withColumn("features", array_to_vector(features))
    return model.calibration.transform(_predict_raw_scores(model.trees, features_df))


def _predict_raw_scores(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    raw_score = vector_to_array("probability")[1].alias("raw_score")
    return trees.transform(features_df).select(*features_df.columns, raw_score)


def _to_list_array(features: np.ndarray) -> pa.Array:
    offsets = np.arange(0, features.size + 1, len(FEATURES), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, features.ravel())
