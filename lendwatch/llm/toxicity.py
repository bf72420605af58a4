"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of lexicon words, in the whole text and in its most toxic passage, their proximity to
second-person pronouns, and rates of capitals, punctuation and obfuscated spelling. The trees are monotone in
every feature, so label noise cannot make them score more abuse as less toxic.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    lit,
    lower,
    pmod,
    split,
    transform,
    xxhash64,
)

from lendwatch.llm.batches import map_slices
from lendwatch.llm.boosting import (
    BoostingConfig,
    IsotonicCalibrator,
    BoostedTreesModel,
    fit_gradient_boosting,
    fit_isotonic,
)
from lendwatch.llm.classifiers import (
    to_list_array,
    to_matrix,
    sample_labelled_documents,
    score_column,
)
from lendwatch.llm.tokens import ByteFrequencies, Pieces
from lendwatch.llm.toxic_lexicon import (
    MIN_WEIGHT,
    SECOND_PERSON_WORDS,
    SEED_WORDS,
    Lexicon,
    count_terms,
    normalize_words,
)
from lendwatch.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
MAX_LEXICON_TERMS = 100_000

_NUM_FOLDS = 5
_SEED_WEIGHT = 0.8
_ABUSIVE_WEIGHT = 0.6
_WEIGHT_TIERS = {
    "certain": 0.8,
    "strong": _ABUSIVE_WEIGHT,
    "likely": 0.45,
    "possible": MIN_WEIGHT,
}
_PROXIMITY_WINDOW_WORDS = 4
_PASSAGE_WORDS = (50, 250)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    forest: BoostedTreesModel
    calibration: IsotonicCalibrator

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.forest.margin(_build_feature_matrix(texts, self.lexicon))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_lexicon_terms: int = MAX_LEXICON_TERMS,
    boosting: BoostingConfig = BoostingConfig(
        trees=80, depth=3, learning_rate=0.1, feature_share=0.3, monotone=True
    ),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the trees and a lexicon of up to ``max_lexicon_terms`` terms on up to ``max_training_rows`` labelled rows.

    The sample is split into folds. Each row's features use the lexicon from the other folds, and calibration
    uses only out-of-fold margins, which prevents target leakage from memorised texts.
    Null labels and ids are ignored and duplicate ids count once. If there is only one class, every text is
    scored as that class; if there are no labels, every text scores 0.
    """
    sample_df = materialize(
        _with_folds(
            sample_labelled_documents(
                docs, labels, max_training_rows, label_col, id_col, text_col
            )
        )
    )
    term_counts = count_terms(sample_df, _NUM_FOLDS, max_lexicon_terms)
    lexicons = [term_counts.lexicon(without_fold=fold) for fold in range(_NUM_FOLDS)]
    num_features = len(extract_toxicity_features(pa.array([""]), lexicons[0]))

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        folds = batch["fold"].to_numpy()
        matrix = np.zeros((len(batch), num_features))
        for fold in np.unique(folds):
            matrix[folds == fold] = _build_feature_matrix(
                batch["text"].filter(folds == fold), lexicons[fold]
            )
        return batch.select(["draw", "label", "fold"]).append_column(
            "features", to_list_array(matrix)
        )

    features_df = map_slices(
        sample_df,
        "text",
        featurize_batch,
        "draw bigint, label int, fold int, features array<double>",
    )
    table = features_df.toArrow().sort_by("draw")
    features = to_matrix(table["features"], num_features)
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    margins = np.zeros(len(targets))
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        margins[held_out] = fit_gradient_boosting(
            features[~held_out], targets[~held_out], boosting
        ).margin(features[held_out])
    return ToxicityModel(
        term_counts.lexicon(),
        fit_gradient_boosting(features, targets, boosting),
        fit_isotonic(margins, targets),
    )


def toxicity_scores(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the calibrated probability that its text as a whole is toxic.

    Scores depend only on the text, so duplicate rows get the same score and null ids are allowed. Null and
    empty texts are scored with all features set to zero. Empty input returns an empty DataFrame.
    Other columns are ignored, regardless of their names.
    """
    return docs.select(id_col, score_column(docs, model, text_col).alias("score"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that score below the threshold (see ``toxicity_scores``), in one pass without a shuffle."""
    return docs.filter(score_column(docs, model, text_col) < threshold)


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute the dense features of each text, keyed by feature name."""
    words = Pieces.words(texts)
    byte_frequencies = ByteFrequencies(texts)
    inv_word_count = 1 / np.maximum(words.count(), 1)
    normalized, obfuscation_mask = normalize_words(words.distinct)

    def match_words(vocabulary: list[str]) -> np.ndarray:
        return words.spread(pc.is_in(normalized, pa.array(vocabulary, normalized.type)))

    seed_masks = {
        category: match_words(vocabulary) for category, vocabulary in SEED_WORDS.items()
    }
    weights = np.maximum(
        lexicon.weigh(normalized)[words.code],
        _SEED_WEIGHT * np.any(list(seed_masks.values()), axis=0),
    )
    tier_counts = {
        tier: words.count(weights >= min_weight)
        for tier, min_weight in _WEIGHT_TIERS.items()
    }
    is_abusive = weights >= _ABUSIVE_WEIGHT
    is_second_person = match_words(SECOND_PERSON_WORDS)
    is_obfuscated = words.spread(obfuscation_mask)
    is_all_caps = words.spread(
        pc.and_(
            pc.utf8_is_upper(words.distinct), pc.greater(pc.utf8_length(normalized), 1)
        )
    )
    distinct_weight_sums = _sum_distinct_weights(
        words, words.spread(normalized.dictionary_encode().indices), weights * weights
    )
    return {
        **{
            f"{tier}_density": count * inv_word_count
            for tier, count in tier_counts.items()
        },
        **{f"{tier}_words": count for tier, count in tier_counts.items()},
        **{
            f"{category}_density": words.count(mask) * inv_word_count
            for category, mask in seed_masks.items()
        },
        **{
            f"weight_{rank + 1}": column
            for rank, column in enumerate(_top_k_weights(words, weights, 3))
        },
        "weighted_density": words.total(weights * weights) * inv_word_count,
        # Chance matches grow linearly with text length, and their standard deviation with its square root.
        **{
            f"{tier}_excess": count * np.sqrt(inv_word_count)
            for tier, count in tier_counts.items()
        },
        "weighted_excess": words.total(weights * weights) * np.sqrt(inv_word_count),
        "varied_abuse": distinct_weight_sums,
        "varied_excess": distinct_weight_sums * inv_word_count**0.25,
        **{
            f"peak_{window_size}": _max_window_weight(
                words, weights * weights, window_size
            )
            for window_size in _PASSAGE_WORDS
        },
        "second_person_density": words.count(is_second_person) * inv_word_count,
        "aimed_abuse": words.count(
            is_abusive & _is_near_marked_word(words, is_second_person)
        ),
        "shouted_abuse": words.count(is_abusive & is_all_caps),
        "disguised_abuse": words.count(is_abusive & is_obfuscated),
        "disguised_words": words.count(is_obfuscated) * inv_word_count,
        "shouted_words": words.count(is_all_caps) * inv_word_count,
        "capitals": byte_frequencies(string.ascii_uppercase),
        "exclamations": byte_frequencies("!?"),
        "punctuation": byte_frequencies(string.punctuation),
    }


def _build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(extract_toxicity_features(texts, lexicon).values()))


def _top_k_weights(words: Pieces, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest word weights of each text, one row per rank."""
    matches = np.flatnonzero(weights)
    matches = matches[np.lexsort((-weights[matches], words.owner[matches]))]
    text_ids = words.owner[matches]
    ranks = np.arange(len(matches)) - np.searchsorted(text_ids, text_ids)
    top_weights = np.zeros((k, words.texts))
    in_top_k = ranks < k
    top_weights[ranks[in_top_k], text_ids[in_top_k]] = weights[matches[in_top_k]]
    return top_weights


def _sum_distinct_weights(
    words: Pieces, word_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of each text's distinct words, so a repeated homonym cannot inflate the total."""
    matches = np.flatnonzero(weights)
    _, first_indices = np.unique(
        words.owner[matches] * len(words.distinct) + word_ids[matches],
        return_index=True,
    )
    matches = matches[np.sort(first_indices)]
    return np.bincount(words.owner[matches], weights[matches], words.texts)


def _max_window_weight(
    words: Pieces, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each text's maximum total weight over a sliding window, undiluted by surrounding benign text."""
    matches = np.flatnonzero(weights)
    text_ids = words.owner[matches]
    positions = matches + window_size * text_ids
    # Integer thousandths sum exactly, so a text's result does not depend on earlier texts in the batch.
    prefix_sums = np.concatenate([[0], np.cumsum(np.rint(1000 * weights[matches]))])
    max_sums = np.zeros(words.texts)
    np.maximum.at(
        max_sums,
        text_ids,
        prefix_sums[np.searchsorted(positions, positions + window_size)]
        - prefix_sums[:-1],
    )
    return max_sums / 1000


def _is_near_marked_word(words: Pieces, is_marked: np.ndarray) -> np.ndarray:
    """Return a mask of words within the proximity window of a marked word in the same text."""
    is_near = np.zeros(len(is_marked), bool)
    marked_indices = np.flatnonzero(is_marked)
    for offset in range(-_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1):
        neighbors = np.clip(marked_indices + offset, 0, len(is_marked) - 1)
        is_near[neighbors[words.owner[neighbors] == words.owner[marked_indices]]] = True
    return is_near


def _with_folds(sample_df: DataFrame) -> DataFrame:
    """Assign rows to folds by a MinHash of their word trigrams, so near-duplicates usually share a fold."""
    trigram_hashes = transform(
        "words", lambda _, i: xxhash64(F.slice("words", i + 1, 3))
    )
    return (
        sample_df.withColumn("words", split(lower("text"), r"\s+"))
        .withColumn(
            "fold", pmod(array_min(trigram_hashes), lit(_NUM_FOLDS)).cast("int")
        )
        .drop("words")
    )
