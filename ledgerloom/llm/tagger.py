"""A character-level BiLSTM-CRF for tagging spans in text.

The architecture follows Lample et al., "Neural architectures for named entity recognition", 2016,
with coupled input and forget gates. The cell state is therefore bounded and needs no output tanh.
Tags use the BIO scheme: 0 is outside, and span kind k has tags 2k + 1 (begin) and 2k + 2 (inside).

Texts are processed in full, as batches of overlapping windows. Each window scores its core after
warming up the LSTM state on the margins it shares with its neighbours. Windows are decoded
independently and then reconciled: any window whose start disagrees with the end of the previous one
is decoded again, until together they form the Viterbi path of the whole text (Maleki, Musuvathi
and Mytkowicz, "Parallelizing dynamic programming through rank convergence", 2014).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.scaling.staging import register_module_by_value

register_module_by_value(__name__)

CORE, MARGIN = 192, 24
OUTSIDE_TAG = 0

# The vocabulary has one symbol per ASCII character, plus one for padding.
PADDING, SYMBOLS = 128, 129

# Non-ASCII characters map to an ASCII character by Unicode category, defaulting to "~".
_SYMBOL_BY_CATEGORY = {"Lu": "X", "L": "x", "M": "x", "Nd": "0", "Z": " ", "Pd": "-"}

_WINDOWS_AT_ONCE = 1400

# Path scores are fixed-point integers, so windows can be compared exactly. The low byte holds a tag.
_STEPS_PER_NAT, _TAG_BITS = 64, 8
_TAG_MASK, _FORBIDDEN = 2**_TAG_BITS - 1, -(2**29)
MAX_KINDS = _TAG_MASK // 2


class Span(NamedTuple):
    """A labelled half-open range `[start, end)` of zero-based code point offsets."""

    kind: str
    start: int
    end: int


class Weights(NamedTuple):
    """Trainable parameters. A leading axis of size 2 indexes the forward and backward directions."""

    embedding: np.ndarray  # (features, symbols)
    gates: np.ndarray  # (2, input + output + candidate units, units + features + 1)
    emission: np.ndarray  # (2, tags, units)
    bias: np.ndarray  # (tags, 1)
    transitions: np.ndarray  # (from tag, to tag)


def _build_symbol_table() -> np.ndarray:
    categories = (
        unicodedata.category(chr(code_point)) for code_point in range(PADDING, 2**16)
    )
    fallbacks = "".join(
        _SYMBOL_BY_CATEGORY.get(name) or _SYMBOL_BY_CATEGORY.get(name[0], "~")
        for name in categories
    )
    return np.frombuffer(bytes(range(PADDING)) + fallbacks.encode(), np.uint8)


_SYMBOL_TABLE = _build_symbol_table()


def encode_symbols(text: str) -> np.ndarray:
    """Encode a text as one symbol id per code point."""
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def allowed_transitions(num_tags: int) -> np.ndarray:
    """Return the mask of valid BIO transitions: an inside tag must follow a tag of the same kind."""
    from_tag, to_tag = np.indices((num_tags, num_tags))
    return (
        (to_tag == OUTSIDE_TAG)
        | (to_tag % 2 == 1)
        | ((from_tag + 1) // 2 == to_tag // 2)
    )


def lstm_step(
    gates: np.ndarray,
    inputs: np.ndarray,
    cell: np.ndarray,
    out: np.ndarray,
    workspace: np.ndarray,
) -> np.ndarray:
    """Run one LSTM step: update `cell`, write the hidden state to `out`, and return the activations.

    tanh is approximated, at a quarter of its cost, by a piecewise quadratic that saturates at -1
    and 1. Its derivative at output y is `sqrt(1 - abs(y))`. `workspace` holds two buffers the size
    of the gate activations, to avoid allocating them on each step.
    """
    units, (activations, scratch) = cell.shape[-2], workspace
    np.matmul(gates / 2, inputs, out=activations).clip(-1, 1, out=activations)
    activations *= np.subtract(2, np.abs(activations, out=scratch), out=scratch)
    # Rescale tanh to a sigmoid, so one activation function serves both gates and the candidate.
    sigmoid_gates = activations[..., : 2 * units, :]
    candidate = activations[..., 2 * units :, :]
    sigmoid_gates += 1
    sigmoid_gates *= 0.5
    input_gate = sigmoid_gates[..., :units, :]
    output_gate = sigmoid_gates[..., units:, :]
    cell += np.multiply(input_gate, np.subtract(candidate, cell, out=out), out=out)
    np.multiply(output_gate, cell, out=out)
    return activations


class Tagger(NamedTuple):
    """A trained model. It is only a few kilobytes, and is serialized with the tasks that use it."""

    kinds: tuple[str, ...]
    weights: Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text in order. Texts are tagged independently.

        Scores are held in memory for a fixed number of windows at a time. Backpointers take one
        byte per tag and character.
        """
        # Pad each text's last core, and separate the texts with a margin of padding.
        window_counts = np.array([-(-len(text) // CORE) for text in texts], np.int64)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        first_windows = np.cumsum(window_counts) - window_counts
        symbols = np.full(
            len(text_indices) * CORE + (len(texts) + 1) * MARGIN, PADDING, np.uint8
        )
        for i, (text, first_window) in enumerate(zip(texts, first_windows)):
            start = first_window * CORE + (i + 1) * MARGIN
            symbols[start : start + len(text)] = encode_symbols(text)

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if len(text_indices):
            starts = np.arange(len(text_indices)) * CORE + text_indices * MARGIN
            tags = self._best_path(
                symbols, starts, np.diff(text_indices, prepend=-1) > 0
            )
            for kind, start, end in _decode_spans(tags):
                i = text_indices[start // CORE]
                offset = int(first_windows[i]) * CORE
                if start - offset < len(texts[i]):
                    end = min(end - offset, len(texts[i]))
                    spans_by_text[i].append(Span(self.kinds[kind], start - offset, end))
        return spans_by_text

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Compute emission scores (core position, tag, window) from symbols (position, window)."""
        embedding, gates, emission, bias, _ = self.weights
        units = emission.shape[-1]
        num_windows = windows.shape[1]
        scores = np.empty(
            (len(windows) - 2 * MARGIN, len(bias), num_windows), np.float32
        )
        workspace = np.empty((2, 3 * units, num_windows), np.float32)
        int_scores = scores.view(np.int32)
        step_scores = np.empty_like(scores[0])
        for direction, stride in enumerate((1, -1)):
            inputs, cell = (
                np.zeros((n, num_windows), np.float32) for n in (gates.shape[-1], units)
            )
            inputs[-1], hidden, readout = (
                1,
                inputs[:units],
                emission[direction] * _STEPS_PER_NAT,
            )
            for t in range(-MARGIN, len(scores) + MARGIN)[::stride][:-MARGIN]:
                embedding.take(
                    windows[MARGIN + t], axis=1, out=inputs[units:-1], mode="wrap"
                )
                lstm_step(gates[direction], inputs, cell, hidden, workspace)
                if stride > 0 and t >= 0:
                    np.matmul(readout, hidden, out=scores[t])
                elif stride < 0 and t < len(scores):
                    np.matmul(readout, hidden, out=step_scores)
                    step_scores += scores[t]
                    step_scores += bias * _STEPS_PER_NAT
                    int_scores[t] = step_scores
                    int_scores[t] <<= _TAG_BITS
        return int_scores

    def moves(self) -> np.ndarray:
        """Return the transition scores on the same fixed-point scale as `scores`."""
        quantized = (self.weights.transitions * _STEPS_PER_NAT).astype(
            np.int32
        ) << _TAG_BITS
        return np.where(allowed_transitions(len(quantized)), quantized, _FORBIDDEN)

    def _best_path(
        self, symbols: np.ndarray, starts: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        """Return the Viterbi tags of all window cores, concatenated."""
        transitions = self.moves()
        windows = sliding_window_view(symbols, CORE + 2 * MARGIN)
        backptrs = np.empty((CORE, len(transitions), len(starts)), np.uint8)
        end_scores = np.zeros((len(transitions), len(starts)), np.int32)
        for i in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(i, i + _WINDOWS_AT_ONCE)
            scores = self.scores(np.ascontiguousarray(windows[starts[batch]].T))
            prev_scores = end_scores[:, i - 1]
            backptrs[..., batch], end_scores[:, batch] = _viterbi_across_windows(
                scores, transitions, is_first[batch], prev_scores
            )
        return _backtrack(backptrs, end_scores.argmax(0), is_first).T.ravel()


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, best: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi backpointers and the final path scores, normalized to a maximum of 0."""
    packed = (transitions + np.arange(len(transitions), dtype=np.int32)[:, None])[
        ..., None
    ]
    packed = packed.repeat(best.shape[1], axis=2)
    backptrs = np.empty(scores.shape, np.uint8)
    candidates = np.empty_like(packed)
    best = best.copy()
    for t, score in enumerate(scores):
        np.add(best[:, None], packed, out=candidates).max(0, out=best)
        backptrs[t] = best
        best &= ~_TAG_MASK
        best += score
        # Only relative scores matter, and normalizing every 8 steps is enough to prevent overflow.
        if t % 8 == 0:
            best -= best.max(0)
    return backptrs, best - best.max(0)


def _viterbi_across_windows(
    scores: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    prev_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run `_viterbi` on consecutive windows, each continuing the previous one unless `is_first`."""
    initial = np.where(
        np.arange(len(transitions)) == OUTSIDE_TAG, 0, _FORBIDDEN
    ).astype(np.int32)

    def get_start_scores(end_scores: np.ndarray) -> np.ndarray:
        return np.where(
            is_first,
            initial[:, None],
            np.column_stack([prev_scores, end_scores[:, :-1]]),
        )

    # Decoding just the overlap nearly always predicts the previous window's end scores.
    start_scores = get_start_scores(
        _viterbi(scores[-MARGIN:], transitions, np.zeros_like(scores[0]))[1]
    )
    backptrs, end_scores = _viterbi(scores, transitions, start_scores)
    while (stale := (get_start_scores(end_scores) != start_scores).any(0)).any():
        start_scores = get_start_scores(end_scores)
        backptrs[..., stale], end_scores[:, stale] = _viterbi(
            scores[..., stale], transitions, start_scores[:, stale]
        )
    return backptrs, end_scores


def _backtrack(
    backptrs: np.ndarray, last_tags: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Backtrack each window from its last tag, repeating if the next window implies another one."""
    tags = np.empty((len(backptrs), len(last_tags)), np.uint8)
    stale = np.arange(len(last_tags))
    while len(stale):
        tag = last_tags[stale]
        for t in reversed(range(len(backptrs))):
            tags[t, stale] = tag
            tag = backptrs[t, tag, stale]
        mismatched = ~is_first[stale] & (tag != last_tags[stale - 1])
        stale = stale[mismatched] - 1
        last_tags[stale] = tag[mismatched]
    return tags


def _decode_spans(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Convert BIO tags to a (kind index, start, end) tuple per span."""
    span_positions = np.flatnonzero(tags)
    begin_indices = np.flatnonzero(tags[span_positions] % 2)
    starts = span_positions[begin_indices]
    ends = starts + np.diff(begin_indices, append=len(span_positions))
    return zip((tags[starts] // 2).tolist(), starts.tolist(), ends.tolist())
