"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic documents but rarely clean ones, and a model that treats unlabelled text as clean misses
most toxic content. ``pu_learning`` corrects for this bias, given the class prior (the fraction of toxic documents).

Features are lowercased words with surrounding punctuation stripped, plus their prefixes as language-agnostic stems.
Spark selects the features that are significantly more frequent in toxic examples. The model is fitted with numpy on
their term frequencies in a bounded sample, and then scores every full text without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    lit,
    xxhash64,
)

from reckonry.llm import pu_learning
from reckonry.llm.arrays import RaggedArray, lengths_to_offsets
from reckonry.llm.counters import sum_counters
from reckonry.llm.pu_learning import Examples
from reckonry.llm.tasks import (
    Columns,
    rebatch_by_size,
    select_documents,
    map_batches,
    checkpoint_with_metrics,
    clean_text,
)
from reckonry.llm.words import hash_strings, split_words
from reckonry.runtime.scratch import temporary_folder
from reckonry.runtime.shipping import ship_library

_NUM_HASH_BUCKETS = 1 << 22
_STEM_LENGTH = 5
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
# Term frequency is the count per _DENSITY_WORDS words. Length is floored at _SHORTEST_WORDS so no single word dominates.
_DENSITY_WORDS, _SHORTEST_WORDS = 300, 100
# Feature selection: the fixed-point scale for summing frequencies capped at 1, and the minimum likelihood-ratio statistic.
_UNITS, _LEAST_EVIDENCE = 64, 10
_PRIOR_BOUNDS = (1e-6, 1 - 1e-6)


def _compute_term_frequencies(
    texts: pa.Array, buckets: np.ndarray | None = None
) -> Examples:
    """Compute hashed term frequencies per text. If sorted ``buckets`` are given, keep only those, indexed by position."""
    vocabulary, words = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH).dictionary_encode()
    rows, keys = words.row_numbers, []
    for hashes in (
        hash_strings(normalized),
        ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
    ):
        features = (hashes % _NUM_HASH_BUCKETS).view(np.int64)
        if buckets is not None:
            features = np.where(
                np.isin(features, buckets), np.searchsorted(buckets, features), -1
            )
        word_features = features[words.values]
        keys.append(
            rows[word_features >= 0] * _NUM_HASH_BUCKETS
            + word_features[word_features >= 0]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, features = np.divmod(keys, _NUM_HASH_BUCKETS)
    frequencies = (
        counts * _DENSITY_WORDS / np.maximum(words.lengths, _SHORTEST_WORDS)[rows]
    )
    return Examples(
        RaggedArray(
            features, lengths_to_offsets(np.bincount(rows, minlength=len(words)))
        ),
        frequencies,
    )


def _extract_features(texts: pa.Array, buckets: np.ndarray) -> Examples:
    term_freqs = _compute_term_frequencies(texts, buckets)
    return Examples(term_freqs.features, np.log1p(term_freqs.values))


@dataclass(frozen=True)
class ToxicityModel:
    """JSON-serializable model: sorted hash buckets (``cells``), and one weight per bucket followed by the intercept."""

    cells: list[int]
    weights: list[float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return pu_learning.sigmoid(
            _extract_features(texts, np.array(self.cells, np.int64)).margins(
                np.array(self.weights)
            )
        )

    def score(self, spark: SparkSession) -> Column:
        """Return the toxicity score of the ``text`` column, from 0 to 1."""
        ship_library(spark)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_size([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [np.empty(0), *(self.scores(batch["text"]) for batch in batches)]
                )
            )

        return toxicity(clean_text())


def _count_feature_presence(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's indices and increments for two rows of feature counters: unlabelled, then toxic."""
    term_freqs = _compute_term_frequencies(batch["text"])
    is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[
        term_freqs.features.row_numbers
    ]
    return term_freqs.features.values + _NUM_HASH_BUCKETS * is_toxic, np.ceil(
        _UNITS * np.minimum(term_freqs.values, 1)
    )


def _select_features(
    presence: np.ndarray, toxic: int, unlabelled: int, most: int
) -> np.ndarray:
    """Select up to ``most`` features overrepresented in toxic examples, ranked by a likelihood-ratio test (G-test)."""
    buckets = np.flatnonzero(presence[_NUM_HASH_BUCKETS:])
    counts = presence.reshape(2, -1)[:, buckets] / _UNITS
    sizes = np.array([[unlabelled], [toxic]])
    g_statistic = sum(
        2
        * (
            observed
            * np.log(
                (observed + 1e-9) / (sizes * observed.sum(axis=0) / sizes.sum() + 1e-9)
            )
        ).sum(axis=0)
        for observed in (counts, np.maximum(sizes - counts, 0))
    )
    g_statistic[counts[1] / toxic <= counts[0] / unlabelled] = 0
    top_indices = np.argsort(-g_statistic, kind="stable")[:most]
    return np.sort(buckets[top_indices[g_statistic[top_indices] >= _LEAST_EVIDENCE]])


def _collect_examples(sample: DataFrame, buckets: np.ndarray) -> list[Examples]:
    """Collect the features of the toxic and unlabelled examples to the driver, in that order."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        examples = _extract_features(batch["text"], buckets)
        columns = examples.features.values.astype(np.uint16), examples.values.astype(
            np.float16
        )
        return batch["is_toxic"], *(
            RaggedArray(column, examples.features.offsets).to_arrow()
            for column in columns
        )

    def decode_examples(rows: pa.Table) -> Examples:
        features = RaggedArray.from_arrow(rows["features"].combine_chunks(), np.uint16)
        values = RaggedArray.from_arrow(
            rows["values"].combine_chunks(), np.float16
        ).values
        return Examples(
            RaggedArray(features.values.astype(np.intp), features.offsets),
            values.astype(np.float64),
        )

    table = map_batches(
        sample, featurize_batch, "is_toxic boolean, features binary, values binary"
    ).toArrow()
    return [
        decode_examples(table.filter(pc.field("is_toxic") == is_toxic))
        for is_toxic in (True, False)
    ]


def _sample_training_data(
    texts: DataFrame, confirmed: DataFrame, max_toxic: int, max_unlabelled: int
) -> DataFrame:
    """Randomly sample toxic and unlabelled documents, one text per id. The sample sizes bound the broadcast."""
    doc_ids = texts.select("doc_id").dropna()

    def sample_ids(ids: DataFrame, size: int, is_toxic: bool) -> DataFrame:
        return (
            ids.orderBy(xxhash64("doc_id"))
            .limit(size)
            .withColumn("is_toxic", lit(is_toxic))
        )

    toxic_ids = sample_ids(
        confirmed.distinct().join(doc_ids, "doc_id", "left_semi"), max_toxic, True
    )
    training_ids = toxic_ids.union(
        sample_ids(doc_ids, max_unlabelled, False)
    ).distinct()
    return (
        texts.join(broadcast(training_ids), "doc_id")
        .groupBy("doc_id", "is_toxic")
        .agg(F.min("text").alias("text"))
    )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_toxic: int = 20_000,
    max_unlabelled: int = 60_000,
    max_features: int = 512,
) -> ToxicityModel:
    """Train a model with the ``doc_id`` values in ``confirmed`` as positives and all ``docs`` as unlabelled examples.

    ``prior`` is the fraction of toxic documents in ``docs``, and ``confirmed`` should be an unbiased sample of them.
    Training reads random samples of at most ``max_toxic`` and ``max_unlabelled`` full texts, and collects at most four
    bytes per text and feature. Rows with a null id are not sampled, and duplicate ids count once. If there are no
    confirmed documents, the model scores every text close to 0.
    """
    if not 0 <= prior <= 1 or max_features >= 2**16:
        raise ValueError(
            "the prior must lie between 0 and 1, and there can be 65,535 features at most"
        )
    sample = _sample_training_data(
        select_documents(docs),
        confirmed.select(col("doc_id").cast("long")),
        max_toxic,
        max_unlabelled,
    )
    with temporary_folder(docs.sparkSession, "examples") as folder:
        sample, sizes = checkpoint_with_metrics(
            sample.drop("doc_id"),
            folder,
            toxic=count_if("is_toxic"),
            unlabelled=count_if(~col("is_toxic")),
        )
        if not sizes.get("toxic"):
            return ToxicityModel([], [float(np.log(_PRIOR_BOUNDS[0]))])
        buckets = _select_features(
            sum_counters(sample, _count_feature_presence, 2 * _NUM_HASH_BUCKETS),
            **sizes,
            most=max_features,
        )
        toxic, unlabelled = _collect_examples(sample, buckets)
    weights = pu_learning.fit(
        toxic, unlabelled, np.clip(prior, *_PRIOR_BOUNDS), len(buckets)
    )
    return ToxicityModel(buckets.tolist(), weights.tolist())


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Run ``train_toxicity`` on audit labels with columns ``doc_id`` and ``toxic`` (1, 0, or null if unlabelled).

    The prior is estimated from the labels of ``docs``, the only use of 0 labels. Conflicting labels resolve to toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    prior = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .agg(avg("toxic"))
        .first()[0]
    )
    return train_toxicity(docs, doc_labels.filter("toxic = 1"), prior or 0.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) for each row.

    The score depends only on the full text. Null or empty text scores like any text without model features. Null and
    duplicate ids pass through, other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) < threshold)
