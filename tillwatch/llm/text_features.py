"""Language-agnostic features of a text's writing style."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import Words, concat_ranges, text_slices, rolling_hashes

# Each pattern defines a feature: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "upper_case": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}",
    "without_letters": r"^\PL+$",
    "with_digit": r"[0-9]",
    "with_symbol": r"[#$%&*+/<=>@\[\\\]^_`{|}~\x{FFFD}]",
    "with_doubled_mark": r"[[:punct:]]{2}",
    "before_full_stop": r"[.。]$",
    "before_pause": r"[,;:，、]$",
    "before_exclamation": r"[!?]$",
    "short": r"^\pL{1,3}$",
    "very_long": r"^.{20}",
}
_NGRAM_SIZES = (1, 2, 5)
FEATURES = (
    *_WORD_PATTERNS,
    *(f"repeated_{width}_grams" for width in _NGRAM_SIZES),
    "stutters",
    "lines_per_word",
    "log_words",
    "log_word_length",
)
# Added to the denominator of each ratio so that one unusual word does not dominate a very short text.
_SMOOTHING_PSEUDOCOUNT = 5


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed over the full text. Empty texts get all zeros."""
    feature_batches = [
        _compute_slice_features(texts[text_slice]) for text_slice in text_slices(texts)
    ]
    return np.concatenate(
        [np.empty((0, len(FEATURES))), *feature_batches], dtype=np.float32
    )


def _compute_slice_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    hashes = words.hashes()
    text_indices = words.owners()

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, words.offsets))

    masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_PATTERNS.values()
    )
    counts = [
        count_per_text(np.flatnonzero(mask.to_numpy(zero_copy_only=False)[words.codes]))
        for mask in masks
    ]
    counts += [
        _count_repeated_ngrams(words, hashes, text_indices, width)
        for width in _NGRAM_SIZES
    ]
    counts.append(
        count_per_text(
            np.flatnonzero(
                (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
            )
        )
    )
    counts.append(np.minimum(pc.count_substring(texts, "\n").to_numpy(), words.counts))
    ratios = np.column_stack(counts) / (words.counts[:, None] + _SMOOTHING_PSEUDOCOUNT)
    chars_per_word = pc.utf8_length(texts).to_numpy() / np.maximum(words.counts, 1)
    return np.column_stack([ratios, np.log1p(words.counts), np.log1p(chars_per_word)])


def _count_repeated_ngrams(
    words: Words, hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> np.ndarray:
    """Count, per text, the n-grams of ``width`` words that duplicate an earlier n-gram in the same text."""
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - width + 1, 0))
    keys = np.sort(
        text_indices[starts] << 40
        | (rolling_hashes(hashes, width)[starts] >> 24).view(np.int64)
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(words.counts)
    )
