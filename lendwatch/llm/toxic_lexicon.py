"""Lexicon for toxicity features: a short English seed list plus terms learned from labels."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from lendwatch.llm.batches import map_slices
from lendwatch.llm.tokens import Pieces

# Common abusive English words by category. Other languages and local slang are learned from the labels.
SEED_WORDS = {
    "insult": """
        clown clowns coward creep cretin disgusting dumb dumbass fool freak idiot idiotic idiots imbecile jerk
        liar loser losers moron moronic morons pathetic scum scumbag stupid trash ugly vermin worthless
        """.split(),
    "profanity": "asshole assholes bastard bitch bullshit crap damn fuck fucker fucking prick shit shitty".split(),
    "threat": "choke die hate kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you you're youre your yours yourself yourselves u ur du dich dir dein deine euch
    tu toi vous votre vos tú usted ustedes vosotros
    """.split()

# A term is a whole word (length 0) or a fixed-length prefix, which matches inflections and compounds.
TERM_LENGTHS = (0, 4, 5, 6, 7)
MIN_WEIGHT = 0.3

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]+\pL",
        r"^[013457]\pL{3}",
        r"^(?:\pL[._-]){2,}\pL$",
        *(c * 3 for c in string.ascii_lowercase),
    ]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_CONFIDENCE_Z = 1.64

# One occurrence in a text of typical length has a weighted count of 1. Each text's contribution is capped.
_TYPICAL_WORDS = 200
_FEWEST_WORDS = 50
_MOST_EVIDENCE = 4


def normalize_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase, trim punctuation and deobfuscate (id1ot, i.d.i.o.t). Return the words and an obfuscation mask."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
        ),
        is_obfuscated,
    )


@dataclass(frozen=True)
class Lexicon:
    """Terms and their weights by term length. A weight of 1 means that only toxic documents use the term."""

    entries: dict[int, tuple[pa.Array, np.ndarray]]

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum weight among each word's matching terms, or zero if none match."""
        max_weights = np.zeros(len(words))
        for length, (terms, weights) in self.entries.items():
            term_indices = pc.index_in(
                _extract_terms(words, length), terms.cast(words.type)
            ).fill_null(len(terms))
            max_weights = np.maximum(
                max_weights, np.append(weights, 0)[term_indices.to_numpy()]
            )
        return max_weights


@dataclass(frozen=True)
class TermCounts:
    """Per-fold weighted counts of candidate terms in toxic and clean documents."""

    terms: pa.Table
    toxic: np.ndarray
    clean: np.ndarray
    base_rate: float

    def lexicon(self, without_fold: int | None = None) -> Lexicon:
        """Weight each term by how far the Wilson lower bound of its toxic rate exceeds the base rate.

        Near-duplicates share a fold, so a term's highest per-fold toxic count is capped at its second highest
        plus one. This excludes benign words from a single heavily duplicated toxic text.
        """
        folds = [fold for fold in range(self.toxic.shape[1]) if fold != without_fold]
        sorted_counts = np.sort(self.toxic[:, folds], axis=1)
        toxic_counts = sorted_counts[:, :-1].sum(axis=1) + np.minimum(
            sorted_counts[:, -1], sorted_counts[:, -2] + 1
        )
        toxic_rate = _wilson_lower_bound(
            toxic_counts, toxic_counts + self.clean[:, folds].sum(axis=1)
        )
        weights = (toxic_rate - self.base_rate) / (1 - self.base_rate)
        terms = self.terms["term"].combine_chunks()
        lengths = self.terms["length"].to_numpy()
        masks = {
            length: (lengths == length) & (weights >= MIN_WEIGHT)
            for length in TERM_LENGTHS
        }
        return Lexicon(
            {
                length: (terms.filter(pa.array(mask)), weights[mask])
                for length, mask in masks.items()
            }
        )


def count_terms(sample_df: DataFrame, num_folds: int, max_terms: int) -> TermCounts:
    """Count all terms in a sample (``fold``, ``label``, ``text``) and collect at most ``max_terms`` candidates."""
    num_toxic_rows, num_rows = sample_df.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    base_rate = (num_toxic_rows + 0.5) / (num_rows + 1)
    clean_cols, toxic_cols = (
        [f"{label}_{fold}" for fold in range(num_folds)] for label in ("clean", "toxic")
    )
    schema = ", ".join(
        [
            "length int",
            "term binary",
            *(f"{name} double" for name in clean_cols + toxic_cols),
        ]
    )
    partial_counts_df = map_slices(
        sample_df,
        "text",
        lambda batch: _count_slice_terms(batch, num_folds, clean_cols + toxic_cols),
        schema,
    )
    counts_df = partial_counts_df.groupBy("length", "term").agg(
        *(F.sum(name).alias(name) for name in clean_cols + toxic_cols)
    )
    # The filter is loose enough to retain every term that qualifies when any single fold is held out.
    toxic_total = sum(map(col, toxic_cols))
    clean_total = sum(map(col, clean_cols)) - greatest(*clean_cols)
    min_toxic_rate = base_rate + MIN_WEIGHT * (1 - base_rate)
    table = (
        counts_df.filter(
            (toxic_total >= 2)
            & (toxic_total >= min_toxic_rate * (toxic_total + clean_total))
        )
        .withColumn("term", col("term").cast("string"))
        .orderBy(toxic_total.desc(), "length", "term")
        .limit(max_terms)
        .toArrow()
    )
    toxic_counts, clean_counts = (
        np.column_stack([table[name] for name in names])
        for names in (toxic_cols, clean_cols)
    )
    return TermCounts(
        table.select(["length", "term"]), toxic_counts, clean_counts, base_rate
    )


def _count_slice_terms(
    batch: pa.RecordBatch, num_folds: int, count_cols: list[str]
) -> pa.RecordBatch:
    """Sum length-normalized term frequencies by label and fold. Occurrences in shorter texts weigh more."""
    words = Pieces.words(batch["text"])
    normalized, _ = normalize_words(words.distinct)
    column_indices = batch["label"].to_numpy() * num_folds + batch["fold"].to_numpy()
    length_norm = np.sqrt(_TYPICAL_WORDS / np.maximum(words.count(), _FEWEST_WORDS))
    batches = []
    for length in TERM_LENGTHS:
        encoded = _extract_terms(normalized, length).dictionary_encode()
        terms = encoded.dictionary.cast(pa.binary())
        word_term_ids = words.spread(encoded.indices.fill_null(-1))
        pair_keys = (word_term_ids.astype(np.int64) * words.texts + words.owner)[
            word_term_ids >= 0
        ]
        unique_keys, frequencies = np.unique(pair_keys, return_counts=True)
        term_ids, text_ids = np.divmod(unique_keys, words.texts)
        # Multiples of 1/64 sum exactly in floating point, so the totals do not depend on partitioning.
        weighted_frequencies = (
            np.ceil(
                np.minimum(frequencies * length_norm[text_ids], _MOST_EVIDENCE) * 64
            )
            / 64
        )
        counts = np.bincount(
            column_indices[text_ids] * len(terms) + term_ids,
            weighted_frequencies,
            len(count_cols) * len(terms),
        ).astype(float)
        columns = [
            np.full(len(terms), length, np.int32),
            terms,
            *counts.reshape(len(count_cols), len(terms)),
        ]
        batches.append(pa.record_batch(columns, ["length", "term", *count_cols]))
    return pa.concat_batches(batches)


def _extract_terms(words: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix of the given length (the whole word for 0), or null if the word is too short."""
    if not length:
        return words
    return pc.if_else(
        pc.greater_equal(pc.utf8_length(words), length),
        pc.utf8_slice_codeunits(words, 0, length),
        None,
    )


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    margin = _CONFIDENCE_Z * np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + _CONFIDENCE_Z**2 / 4
    )
    return (successes + _CONFIDENCE_Z**2 / 2 - margin) / (trials + _CONFIDENCE_Z**2)
