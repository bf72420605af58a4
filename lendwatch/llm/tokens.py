"""Vectorised word and byte counts for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded words or lines of a batch, in order. String functions only need to run on ``distinct``."""

    texts: int
    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Pieces":
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, lists: pa.Array) -> "Pieces":
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        is_nonempty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        return cls(
            len(lists),
            pc.list_parent_indices(lists).to_numpy()[is_nonempty],
            codes[is_nonempty],
            encoded.dictionary,
        )

    def spread(self, dictionary_values: pa.Array) -> np.ndarray:
        """Expand one value per dictionary entry into one value per piece."""
        return dictionary_values.to_numpy(zero_copy_only=False)[self.code]

    def count(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count the pieces in each text, optionally filtered by ``mask``."""
        return np.bincount(
            self.owner if mask is None else self.owner[mask], minlength=self.texts
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, self.texts)

    def repetition(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text, the number of n-grams that repeat an earlier one and the top n-gram's frequency."""
        num_ngrams = max(len(self.code) - ngram_size + 1, 0)
        text_ids = self.owner[:num_ngrams]
        group_ids = text_ids
        for offset in range(ngram_size):
            keys = pa.array(
                group_ids * len(self.distinct) + self.code[offset : offset + num_ngrams]
            )
            group_ids = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        within_text = text_ids == self.owner[ngram_size - 1 :]
        text_ids = text_ids[within_text]
        group_ids = group_ids[within_text]
        ngram_counts = np.bincount(group_ids)
        text_id_by_group = np.zeros(len(ngram_counts), np.int64)
        text_id_by_group[group_ids] = text_ids
        max_counts = np.zeros(self.texts, np.int64)
        np.maximum.at(max_counts, text_id_by_group, ngram_counts)
        return (
            np.bincount(text_id_by_group, np.maximum(ngram_counts - 1, 0), self.texts),
            max_counts,
        )


class ByteFrequencies:
    """Compute the fraction of each text's UTF-8 bytes that belong to a given set of ASCII characters."""

    def __init__(self, texts: pa.Array) -> None:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        self._counts = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in encoded_texts
            ]
        )
        self._lengths = np.maximum(self._counts.sum(axis=1), 1)

    def __call__(self, characters: str) -> np.ndarray:
        return (
            self._counts[:, list(characters.encode("ascii"))].sum(axis=1)
            / self._lengths
        )
