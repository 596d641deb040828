"""Batch tokenization with a cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sortyard.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    expand_ranges,
    lengths_to_offsets,
)

TOKEN_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION = b".,;:!?"
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 100


class Encoder:
    """Produces the same token ids as a ``tokenizers`` definition, without adding special tokens.

    A byte-level BPE has a token boundary at every space or newline that precedes a visible
    character, and at punctuation that follows a letter. Texts are split at those boundaries and
    each word's ids are cached, which is several times faster than encoding the full text. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _splits_at_spaces(config)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [content[0] for content in added_tokens.values()]
        ] = False
        self._ends_word = np.zeros(256, bool)
        self._ends_word[list(set(_PUNCTUATION).difference(*added_tokens.values()))] = (
            True
        )
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = [
            len(token) for token in id_to_token.values()
        ]
        # Word cache: (words, offsets into the token ids, flattened token ids).
        self._memory = (
            pa.array([], pa.large_binary()),
            np.zeros(1, np.int64),
            np.empty(0, TOKEN_DTYPE),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and flattened token ids. Nulls are treated as empty."""
        if not self._by_words:
            return self._encode_each(texts.fill_null("").to_pylist())
        text_offsets, data = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(data[1:-1] <= max(_PUNCTUATION)) + 1
        previous = data[positions - 1]
        first = data[positions]
        second = data[positions + 1]
        follows_letter = (previous | 32) - ord("a") < 26
        is_boundary[positions] = (
            self._starts_afresh(first, second) | follows_letter & self._ends_word[first]
        )
        # The byte after a text's last byte belongs to the next text and must not cause a split.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(word_offsets, data).dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)
        _, offsets, ids = self._memory
        starts = offsets[cache_indices]
        word_indices = encoded.indices.to_numpy()
        counts = (offsets[cache_indices + 1] - starts)[word_indices]
        first_words = np.searchsorted(word_offsets, text_offsets)
        return (
            lengths_to_offsets(counts)[first_words],
            ids[expand_ranges(starts[word_indices], counts)],
        )

    def _starts_afresh(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Check whether a word starting with these bytes encodes independently of earlier text."""
        return ((first == ord(" ")) | (first == ord("\n"))) & self._opens_word[second]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        cached_words, offsets, ids = self._memory
        if len(cached_words) > _REMEMBERED_WORDS or len(ids) > 8 * _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first are the most common.
            num_retained = int(np.searchsorted(offsets, len(ids) // 2, "right")) - 1
            cached_words, offsets, ids = (
                cached_words[:num_retained],
                offsets[: num_retained + 1],
                ids[: offsets[num_retained]],
            )
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        new_offsets, new_ids = self._encode_words(new_words)
        self._memory = (
            pa.concat_arrays([cached_words, new_words]),
            np.append(offsets, len(ids) + new_offsets[1:]),
            np.append(ids, new_ids),
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, recovering word offsets from token byte lengths."""
        offsets, data = get_string_buffers(words)
        starts = offsets[:-1]
        second = data[np.minimum(starts + 1, offsets[1:] - 1)]
        continues_chunk = self._starts_afresh(data[starts], second)
        continues_chunk[::_WORDS_PER_CALL] = False
        chunks = to_binary_array(
            np.append(starts[~continues_chunk], len(data)), data
        ).cast(pa.large_string())
        _, ids = self._encode_each(chunks.to_pylist())
        return np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, TOKEN_DTYPE)
            for text in texts
        ]
        counts = np.array([len(token_ids) for token_ids in ids], np.int64)
        return lengths_to_offsets(counts), np.concatenate(
            [np.empty(0, TOKEN_DTYPE), *ids]
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or set(" \n") & set(token["content"])
            for token in config["added_tokens"]
        )
    )
