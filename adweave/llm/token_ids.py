"""Encode texts as token ids using a ``tokenizers`` file, caching each distinct word per task."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models
from tokenizers.pre_tokenizers import ByteLevel

from adweave.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    sizes_to_offsets,
    chunk_slices,
)
from adweave.llm.texts import Tokens

ID_TYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120
_BYTES_PER_CALL = 2_048

# Matches words of letters below U+0800, which all recent Unicode versions classify the same way.
_LETTERS_ONLY_PATTERN = r"\A ?[^\PL\x{800}-\x{10FFFF}]+\z"

# This byte never occurs in UTF-8, so no BPE merge includes it.
_SEPARATOR = b"\xff"

# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_TO_SYMBOL = [
    chr(256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256)
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode``, without adding or parsing special tokens.

    Byte-level BPE never merges across the start of a word or the end of its letters. For such
    tokenizers, texts are split at these boundaries and ids are cached per word, which is several
    times faster. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(self._tokenizer)
        self._merger = Tokenizer(self._tokenizer.model)
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text."""
        if not self._by_word:
            ids_per_text = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), sizes_to_offsets(
                list(map(len, ids_per_text))
            )
        words = _pre_tokenize(texts)
        data, word_offsets = to_byte_buffers(
            self._ids_of_words(words.distinct).take(words.codes)
        )
        return data.view(ID_TYPE), word_offsets[words.offsets] // ID_TYPE.itemsize

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._remembered.get, words), object, len(words))
        cache_misses = np.flatnonzero(~ids.astype(bool))
        sizes = pc.binary_length(distinct_words).to_numpy()

        is_alpha = pc.match_substring_regex(
            distinct_words.take(cache_misses).cast(pa.string()), _LETTERS_ONLY_PATTERN
        )
        alpha_indices, other_indices = [
            cache_misses[is_alpha.to_numpy(False) == flag] for flag in (True, False)
        ]
        for chunk in chunk_slices(sizes[alpha_indices], _BYTES_PER_CALL):
            ids[alpha_indices[chunk]] = self._merged(words[alpha_indices[chunk]])
        for i in other_indices:
            ids[i] = self._ids(words[i].decode()).tobytes()

        self._remembered.update(zip(words[cache_misses], ids[cache_misses]))
        self._remembered_bytes += (_BYTES_PER_ENTRY + 3 * sizes[cache_misses]).sum()
        return pa.array(ids, pa.large_binary())

    def _merged(self, words: Sequence[bytes]) -> np.ndarray:
        """Encode pre-tokenized ``words`` in a single model call and return each word's ids."""
        symbols = (
            _SEPARATOR.join([*words, b""]).decode("latin-1").translate(_BYTE_TO_SYMBOL)
        )
        ids = np.array(self._merger.encode_batch_fast([symbols])[0].ids, ID_TYPE)
        separator_indices = np.flatnonzero(ids == ids[-1])
        offsets = (
            np.append(0, separator_indices - np.arange(len(separator_indices)))
            * ID_TYPE.itemsize
        )
        return from_byte_buffers(ids[ids != ids[-1]], offsets).to_numpy(
            zero_copy_only=False
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    return (
        isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(symbol in vocabulary for symbol in _BYTE_TO_SYMBOL)
        and "".join(vocabulary).count(_BYTE_TO_SYMBOL[ord(_SEPARATOR)]) == 1
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _pre_tokenize(texts: pa.Array) -> Tokens:
    """Split before a word's leading space, after a lone newline, and at letter/non-letter boundaries."""
    data, text_offsets = to_byte_buffers(texts)
    is_ascii = data < 128
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_ascii_non_letter = is_ascii & ~is_letter
    is_visible = is_ascii & (data > 32)
    # In UTF-8, lead byte C3 encodes only letters and the multiplication and division signs.
    # Non-ASCII whitespace has lead byte C2 or E1 to E3.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    can_start_word = is_visible | (data > 0xC2) & (data < 0xE1) | (data > 0xE3)

    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
    is_start[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & can_start_word[2:]
    is_start[1:-1] |= is_letter[:-1] & is_ascii_non_letter[1:]
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    return Tokens.cut(data, starts, np.searchsorted(starts, text_offsets))
