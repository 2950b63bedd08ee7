"""Restore words that were obfuscated by leetspeak, spacing or repeated letters.

Uses a noisy channel model. Each ambiguous character has several candidate readings with channel
log-probabilities, forming a lattice. Viterbi decoding finds the most likely path under the channel
model and a character language model trained on the corpus.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import sizes_to_offsets
from gasboard.llm.stages import broadcast_with_classes
from gasboard.llm.texts import fold_case, map_texts, slice_text_batches, sanitize_text

# Candidate letters for each leetspeak character.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "+": "t",
    "|": "il",
}
# Separators used between the letters of a spaced-out word.
SEPARATOR_CHARS = " .-_*"

# Channel log-probabilities: a leetspeak character adjacent to a word is a letter, or is literal,
# and a separator or a repeated letter is padding.
AS_LETTER = -2.5
AS_ITSELF = -2.0
AS_PADDING = -0.5

# The model predicts a symbol from the previous three in the same word. Symbol 0 ends a word,
# 1 to 26 are a to z, and all other letters share the remaining five.
CONTEXT_CHARS = 3
_BITS_PER_CHAR = 5
_N_SYMBOLS = 1 << _BITS_PER_CHAR
_N_CONTEXTS = 1 << _BITS_PER_CHAR * CONTEXT_CHARS

# Character property flags (the low bits hold the symbol), then per-position ambiguity flags.
_LEET, _SPACER, _DIGIT = 32, 64, 128
_MAY_BE_LETTER, _MAY_BE_PADDING = 1, 2

_TEXT_PADDING = "\n" * (2 * CONTEXT_CHARS + 1)
_DELETION_MARKER = "￿"
_SPAN_CACHE_SIZE = 1 << 17


def _build_char_properties() -> np.ndarray:
    codes = np.arange(0x110000, dtype="<u4")
    props = np.where(np.strings.isalpha(codes.view("<U1")), 27 + codes % 5, 0).astype(
        np.uint8
    )
    props[ord("a") : ord("z") + 1] = np.arange(1, 27)
    for characters, flag in (
        (LEETSPEAK, _LEET),
        (SEPARATOR_CHARS, _SPACER),
        ("0123456789", _DIGIT),
    ):
        props[[ord(character) for character in characters]] |= flag
    return props


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _join_with_padding(texts: pa.Array) -> str:
    """Concatenate texts with enough padding that no context window spans two of them."""
    return _TEXT_PADDING.join(["", *texts.to_pylist(), ""])


def _ambiguous_char_mask(codes: np.ndarray, props: np.ndarray) -> np.ndarray:
    """Return ambiguity flags for each character, nonzero where it has multiple readings."""
    is_letter = props % _N_SYMBOLS != 0
    is_leet = props & _LEET != 0
    is_word_char = is_letter | is_leet
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    is_separator = (
        (props & _SPACER != 0) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    is_spacing = is_separator & (np.roll(is_separator, 2) | np.roll(is_separator, -2))

    # Skip runs of leetspeak characters that are not adjacent to a word, such as numbers.
    bounds = np.flatnonzero(is_leet != np.roll(is_leet, 1))
    starts = bounds[::2]
    stops = bounds[1::2]
    in_word = is_letter | is_spacing
    is_leet[is_leet] = np.repeat(in_word[starts - 1] | in_word[stops], stops - starts)

    is_repeat = (codes == np.roll(codes, 1)) & (
        is_letter | is_leet & (props & _DIGIT != 0)
    )
    is_padding = is_spacing | is_repeat & (
        np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
    )
    return (
        is_leet.view(np.uint8) * _MAY_BE_LETTER
        | is_padding.view(np.uint8) * _MAY_BE_PADDING
    )


def readings(character: str, doubt: int) -> list[tuple[str, float]]:
    """Return candidate readings and channel log-probabilities, given ambiguity flags ``doubt``."""
    candidates = [(character, 0.0)]
    if doubt & _MAY_BE_LETTER:
        candidates = [
            (character, AS_ITSELF),
            *((c, AS_LETTER) for c in LEETSPEAK[character]),
        ]
    if doubt & _MAY_BE_PADDING:
        candidates.append((_DELETION_MARKER, AS_PADDING))
    return candidates


class Deobfuscator:
    """A character n-gram language model with a Viterbi decoder."""

    def __init__(self, counts: np.ndarray):
        """Smooth the 4-gram counts with Witten-Bell interpolation."""
        probs = np.full((1, _N_SYMBOLS), 1 / _N_SYMBOLS)
        for context_len in range(CONTEXT_CHARS + 1):
            freqs = counts.reshape(-1, _N_SYMBOLS**context_len, _N_SYMBOLS).sum(axis=0)
            lower_order = np.tile(probs, (len(freqs) // len(probs), 1))
            n_types = np.count_nonzero(freqs, axis=1, keepdims=True) + 1
            probs = (freqs + n_types * lower_order) / (
                freqs.sum(axis=1, keepdims=True) + n_types
            )
        self._log_probs = np.log(probs).astype(np.float32).ravel()
        self._traits = _build_char_properties()
        self._decoded: dict[tuple[str, bytes], str] = {}

    def advance(self, context: int, reading: str) -> tuple[int, float]:
        """Return the context after consuming a character, and that character's log-probability."""
        symbol = self._traits.item(ord(reading)) % _N_SYMBOLS
        ngram = context << _BITS_PER_CHAR | symbol
        if reading == _DELETION_MARKER or not ngram:
            return context, 0.0
        return ngram % _N_CONTEXTS if symbol else 0, self._log_probs.item(ngram)

    def best_path(self, span: str, ambiguity_flags: bytes) -> str:
        """Viterbi-decode a span, returning one reading per character."""
        paths = {0: (0.0, None)}
        for character, flags in zip(span, ambiguity_flags):
            next_paths = {}
            for reading, channel_log_prob in readings(character, flags):
                for context, (score, backpointer) in paths.items():
                    next_context, log_prob = self.advance(context, reading)
                    next_score = score + channel_log_prob + log_prob
                    if next_score > next_paths.get(next_context, (-math.inf,))[0]:
                        next_paths[next_context] = next_score, (reading, backpointer)
            paths = next_paths
        decoded_chars, (_, backpointer) = [], max(
            paths.values(), key=lambda path: path[0]
        )
        while backpointer:
            reading, backpointer = backpointer
            decoded_chars.append(reading)
        return "".join(reversed(decoded_chars))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, in lower case.

        All paths converge after ``CONTEXT_CHARS`` unambiguous characters, so decoding only the
        spans around ambiguous ones gives the best path through the whole text.
        """
        texts = fold_case(texts)
        joined = _join_with_padding(texts)
        codes = _to_code_points(joined).copy()
        ambiguity_flags = _ambiguous_char_mask(codes, self._traits.take(codes))
        span_mask = ambiguity_flags != 0
        flag_bytes = ambiguity_flags.tobytes()
        for _ in range(CONTEXT_CHARS):
            span_mask |= np.roll(span_mask, 1) | np.roll(span_mask, -1)
        bounds = np.flatnonzero(span_mask != np.roll(span_mask, 1)).tolist()
        spans = [
            (joined[slc], flag_bytes[slc])
            for slc in map(slice, bounds[::2], bounds[1::2])
        ]
        if len(self._decoded) > _SPAN_CACHE_SIZE:
            self._decoded.clear()
        self._decoded |= {
            s: self.best_path(*s) for s in set(spans) if s not in self._decoded
        }
        codes[span_mask] = _to_code_points("".join(map(self._decoded.get, spans)))

        restored = codes.tobytes().decode("utf-32-le")
        offsets = sizes_to_offsets(
            pc.utf8_length(texts).to_numpy() + len(_TEXT_PADDING)
        ).tolist()
        parts = (
            restored[start + len(_TEXT_PADDING) : stop]
            for start, stop in pairwise(offsets)
        )
        return pa.array(
            [part.replace(_DELETION_MARKER, "") for part in parts], pa.string()
        )

    def restored(self, text: Column | str = "text") -> Column:
        """Apply ``restore`` to a text column. Nulls become empty strings."""
        broadcast_model = broadcast_with_classes(self)
        return map_texts(
            lambda texts: broadcast_model.value.restore(texts), text, "string"
        )


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train on the character n-gram counts of ``docs``. Empty input gives a uniform model."""
    n_ngrams = _N_CONTEXTS * _N_SYMBOLS

    def count_ngrams(batches):
        symbol_lookup = _build_char_properties() % _N_SYMBOLS
        counts = np.zeros(n_ngrams, np.int64)
        for batch in slice_text_batches(batches):
            symbols = symbol_lookup.take(
                _to_code_points(_join_with_padding(fold_case(batch["text"])))
            )
            ngrams, lagged = symbols.astype(np.int32), symbols
            for lag in range(1, CONTEXT_CHARS + 1):
                lagged = np.roll(lagged * (symbols != 0), 1)
                ngrams |= lagged.astype(np.int32) << _BITS_PER_CHAR * lag
            counts += np.bincount(ngrams, minlength=n_ngrams)
        observed = 1 + np.flatnonzero(counts[1:])
        yield pa.record_batch({"sequence": observed, "n": counts[observed]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_ngrams, "sequence long, n long"
    )
    totals = partial_counts.groupBy("sequence").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ngrams)
    counts[totals["sequence"].to_numpy()] = totals["n"].to_numpy()
    return Deobfuscator(counts)
