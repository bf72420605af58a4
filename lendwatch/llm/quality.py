"""A quality classifier: histogram gradient-boosted trees over document-level statistics.

The features describe structure rather than vocabulary, so one model works for all whitespace-delimited languages.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendwatch.llm.batches import replace_column
from lendwatch.llm.boosting import (
    BoostingConfig,
    BoostedTreesModel,
    fit_gradient_boosting,
)
from lendwatch.llm.classifiers import (
    to_list_array,
    to_matrix,
    sample_labelled_documents,
    score_column,
)
from lendwatch.llm.tokens import ByteFrequencies, Pieces

MAX_TRAINING_ROWS = 30_000

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": string.whitespace,
    "stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "separators": "|/\\_~-",
    "symbols": "#$%&*+=@^",
    "brackets": "()[]{}<>",
}


@dataclass(frozen=True)
class QualityModel:
    forest: BoostedTreesModel

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return self.forest.probability(_build_feature_matrix(texts))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on at most ``max_training_rows`` labelled documents, collecting only their features to the driver.

    Null labels and ids are ignored, and duplicate ids count once. With only one class, the model predicts
    the smoothed class prior for every text. With no labels, it predicts 0.5.
    """
    sample_df = sample_labelled_documents(
        docs, labels, max_training_rows, label_col, id_col, text_col
    )
    features_df = replace_column(
        sample_df,
        "text",
        lambda texts: [to_list_array(_build_feature_matrix(texts))],
        "features array<double>",
    )
    table = features_df.toArrow().sort_by("draw")
    features = to_matrix(
        table["features"], len(compute_document_statistics(pa.array([""])))
    )
    return QualityModel(
        fit_gradient_boosting(features, table["label"].to_numpy(), boosting)
    )


def quality_scores(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the probability that its full text is of good quality.

    Scores depend only on the text, so duplicate rows get the same score and null ids are allowed. Null and
    empty texts are scored with all features set to zero. Empty input returns an empty DataFrame.
    Other columns are ignored, regardless of their names.
    """
    return docs.select(id_col, score_column(docs, model, text_col).alias("score"))


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character class, word shape and repetition features for each text, keyed by feature name."""
    words = Pieces.words(texts)
    lines = Pieces.lines(texts)
    byte_frequencies = ByteFrequencies(texts)
    per_word = 1 / np.maximum(words.count(), 1)
    per_line = 1 / np.maximum(lines.count(), 1)
    word_lengths = words.spread(pc.utf8_length(words.distinct))
    stripped_words = pc.ascii_trim(words.distinct, ".,;:!?\"'()")
    has_terminal_punctuation = pc.match_substring_regex(
        lines.distinct, r"[.!?][\"')]?\s*$"
    )
    is_consecutive_repeat = (np.diff(words.code, prepend=-1) == 0) & (
        np.diff(words.owner, prepend=-1) == 0
    )
    repeated_words, top_word_count = words.repetition(1)
    repeated_trigrams, top_trigram_count = words.repetition(3)
    return {
        **{
            name: byte_frequencies(characters)
            for name, characters in _CHARACTER_CLASSES.items()
        },
        "alphabetic_words": words.count(words.spread(pc.utf8_is_alpha(stripped_words)))
        * per_word,
        "capital_words": words.count(words.spread(pc.utf8_is_upper(stripped_words)))
        * per_word,
        "echoed_words": words.count(is_consecutive_repeat) * per_word,
        "repeated_triples": repeated_trigrams * per_word,
        "commonest_triple": top_trigram_count * per_word,
        "repeated_words": repeated_words * per_word,
        "commonest_word": top_word_count * per_word,
        "short_words": words.count(word_lengths <= 3) * per_word,
        "long_words": words.count(word_lengths >= 15) * per_word,
        "word_length": words.total(word_lengths) * per_word,
        "closed_lines": lines.count(lines.spread(has_terminal_punctuation)) * per_line,
        "repeated_lines": lines.repetition(1)[0] * per_line,
        "words_per_line": words.count() * per_line,
        "words": words.count(),
        "lines": lines.count(),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))
