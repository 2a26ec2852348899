"""Encode texts as token ids using a pretrained vocabulary for the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwatch.llm.batches import Words, lengths_to_offsets, concat_ranges

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 40

# Pipeline config of a tokenizer that drops whitespace, lowercases and treats a run of letters as one pre-token.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:;?]*)")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Its size is independent of the input data."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def load_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is disabled so it uses only its task's core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes full texts to the same ids as the library, without special tokens, and appends ``end_id`` to each.

    If the tokenizer config guarantees that a word's ids are independent of its context, each distinct
    word is encoded once, which is several times faster.
    """

    def __init__(self, vocabulary: bytes, end_id: int) -> None:
        self._tokenizer = load_tokenizer(vocabulary)
        self._end_id = end_id
        self._word_ids = (
            _WordTokenCache(self._tokenizer)
            if _is_wordwise(json.loads(vocabulary))
            else None
        )

    @cached_property
    def largest_id(self) -> int:
        """Inclusive upper bound on the token ids returned by ``encode``."""
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the token count of each text."""
        if self._word_ids is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids, offsets = _concat_packed_ids(
                [_pack_ids(encoding.ids) for encoding in encodings]
            )
        else:
            words = Words.of(texts)
            distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
            cached_ids, starts = _concat_packed_ids(
                list(map(self._word_ids.__getitem__, distinct_words))
            )
            lengths = np.diff(starts)[words.codes]
            ids = cached_ids[concat_ranges(starts[words.codes], lengths)]
            offsets = lengths_to_offsets(lengths)[words.offsets]
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1


def _is_wordwise(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _concat_packed_ids(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    byte_lengths = np.fromiter(map(len, buffers), np.int64, len(buffers))
    return np.frombuffer(b"".join(buffers), np.uint32), lengths_to_offsets(
        byte_lengths // 4
    )


class _WordTokenCache(dict):
    """Cache of packed token ids for recently seen words. ``Word,`` reuses the entries for ``word`` and ``,``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        # Lowercase letter runs need only byte-level mapping and BPE merges, not normalisation or pre-tokenization.
        letters = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }

    def __missing__(self, word: str) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if match is None:
            ids = _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif (letters := match[1].lower()) != word:
            ids = self[letters] + self[match[2]]
        else:
            byte_level_word = word if word.isascii() else word.translate(self._spelling)
            ids = _pack_ids([token.id for token in self._merge(byte_level_word)])
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids
