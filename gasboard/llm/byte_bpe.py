"""A byte-level BPE tokenizer with separate pre-tokenization and merge steps.

Byte-level BPE splits text into pre-tokens and then merges bytes within each one. This module
vectorizes pre-tokenization over whole batches. Merging is delegated to the ``tokenizers``
library, which then only needs to encode each distinct pre-token once.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gasboard.llm.arrays import sizes_to_offsets, to_list_array
from gasboard.llm.texts import split_bytes, utf8_bytes

# Suffixes that form a separate pre-token together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Per-worker memory budget for caching the token ids of pre-tokens.
MEMO_BYTES = 32 << 20

_PRE_TOKENS_PER_CALL = 2048
_UNSEEN, _LETTER, _NUMBER, _MARK, _SPACE = range(5)


class ByteBpe:
    """A tokenizer loaded from a ``tokenizers`` JSON file. Instances store the file's contents."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._specials = sorted(
            (token["content"].encode() for token in added), key=len
        )[::-1]
        self._memo_keys = pa.array([], pa.large_binary())
        self._memo_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _kind_of(self, code: int) -> int:
        """Classify a code point via ``tokenizers``; its Unicode tables may differ from Python's."""
        for char_class, probe in ((_LETTER, "a"), (_NUMBER, "1"), (_MARK, "!")):
            if (
                len(self._library.pre_tokenizer.pre_tokenize_str(probe + chr(code)))
                == 1
            ):
                return char_class
        return _SPACE

    @cached_property
    def _kinds(self) -> np.ndarray:
        classes = np.full(0x110000, _UNSEEN, np.uint8)
        classes[:256] = [self._kind_of(code) for code in range(256)]
        return classes

    def _byte_kinds(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        octets = np.frombuffer(data, np.uint8)
        classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(octets >= 0x80)
        code_points = np.frombuffer(
            octets[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            self._kinds[code] = self._kind_of(code)
        classes[non_ascii] = self._kinds[code_points][
            np.cumsum(octets[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if not any(special in data for special in self._specials):
            return []
        pattern = re.compile(b"|".join(map(re.escape, self._specials)))
        text_spans = pairwise(offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens as bytes, and each text's offset into it.

        A pre-token is a special token, a contraction, a run of whitespace, or a run of letters,
        numbers or other symbols with an optional leading space.
        """
        data, offsets = utf8_bytes(texts)
        octets = np.frombuffer(data, np.uint8)
        classes = self._byte_kinds(data)
        special_spans = self._special_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = True
        is_hard_boundary[np.array(special_spans, np.int64)] = True

        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        is_space = classes == _SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_space + 1] = octets[last_space] != ord(" ")
        while (is_continuation := octets[last_space] >> 6 == 2).any():
            last_space -= is_continuation
        is_boundary[last_space] = True

        apostrophes = np.flatnonzero((octets == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + distance]]
                matches = matches[octets[matches + distance] == letter]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        boundaries = np.flatnonzero(is_boundary)
        return split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the subword token ids for each pre-token."""
        ids = [np.zeros(0, np.int32)]
        sizes = [np.zeros(0, np.int64)]
        for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL):
            words = pre_tokens.slice(start, _PRE_TOKENS_PER_CALL).cast(
                pa.large_string()
            )
            words = words.to_numpy(zero_copy_only=False).tolist()
            encoded = self._library.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            sizes.append(np.bincount(encoded.word_ids, minlength=len(words)))
        return to_list_array(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each text's offset into it."""
        if self._memo_keys.nbytes + self._memo_ids.nbytes > MEMO_BYTES:
            # Evict the newer half of the cache: pre-tokens seen first tend to be the most frequent.
            older_half = slice(len(self._memo_keys) // 2)
            self._memo_keys, self._memo_ids = (
                self._memo_keys[older_half],
                self._memo_ids[older_half],
            )
        pre_tokens, offsets = self.pre_tokens(texts)
        n_cached = len(self._memo_keys)
        dict_encoded = pa.concat_arrays(
            [self._memo_keys, pre_tokens]
        ).dictionary_encode()
        new_ids = self.pieces(dict_encoded.dictionary[n_cached:])
        self._memo_keys = dict_encoded.dictionary
        self._memo_ids = pa.concat_arrays([self._memo_ids, new_ids])
        ids = self._memo_ids.take(dict_encoded.indices[n_cached:])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(
            np.int64
        )
