"""Train the span tagger from labelled spans.

Spark splits the labelled texts into short snippets and collects a bounded sample. The model is
fitted to that sample in NumPy, using the forward-backward algorithm for the CRF likelihood,
backpropagation through time for the LSTMs, and the Adam optimizer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.functions.columns import column
from ledgerloom.llm.batches import slice_text_batches
from ledgerloom.llm.tagger import (
    MAX_KINDS,
    OUTSIDE_TAG,
    PADDING,
    SYMBOLS,
    Span,
    Tagger,
    Weights,
    lstm_step,
    allowed_transitions,
    encode_symbols,
)
from ledgerloom.scaling.staging import materialize, register_module_by_value
from ledgerloom.sources.store import Store

register_module_by_value(__name__)

SNIPPET_CHARS = 80

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
LABELLED_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})

_FEATURES, _BATCH, _LEARNING_RATE = 8, 48, 0.02

Example = tuple[str, Sequence[Span]]


def train_tagger(
    labelled_df: DataFrame,
    *,
    max_snippets: int = 16_000,
    steps: int = 500,
    units: int = 12,
    seed: int = 0,
    text_col: str = "text",
    spans_col: str = "spans",
) -> Tagger:
    """Train a tagger on texts whose `spans` are structs of `kind`, `start` and `end` (code points).

    Training uses at most `max_snippets` distinct snippets of up to 80 characters, sampled by hash
    from texts of any length: up to three quarters with a span, and a quarter without. Null texts
    and null span lists are treated as empty, and duplicate rows count once. Spans that have a null
    field, are out of bounds or overlap an earlier span are dropped. If there are no spans, the
    tagger predicts none.
    """
    span_structs = F.transform(
        column(spans_col), lambda span: F.struct(*(span[f] for f in Span._fields))
    )
    text = F.make_valid_utf8(column(text_col))
    texts = labelled_df.select(text.alias("text"), span_structs.alias("spans"))
    snippets = materialize(
        texts.mapInArrow(
            _generate_snippets, from_arrow_schema(LABELLED_SCHEMA)
        ).distinct()
    )
    sort_cols = [F.xxhash64("text", F.lit(seed)), "text", "spans"]
    positives = (
        snippets.where("size(spans) > 0").orderBy(sort_cols).take(max_snippets * 3 // 4)
    )
    negatives = (
        snippets.where("size(spans) = 0").orderBy(sort_cols).take(max_snippets // 4)
    )
    examples = [
        (text, [Span(*span) for span in spans]) for text, spans in positives + negatives
    ]
    return fit(examples, steps, units, seed)


def save_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Save a tagger in a single commit, overwriting any existing one at `path`."""
    model = {"kinds": pa.array([tagger.kinds], pa.list_(pa.string()))}
    for name, param in tagger.weights._asdict().items():
        model[name] = pa.array(
            [{"shape": list(param.shape), "values": param.ravel().tolist()}]
        )
    with Store(spark, path).commit() as txn:
        txn.replace("tagger", spark.createDataFrame(pa.table(model)))


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    """Load the latest tagger saved at `path`. Its predictions match the original's exactly."""
    kinds, *params = (
        Store(spark, path).read("tagger").select("kinds", *Weights._fields).first()
    )
    arrays = (np.array(values, np.float32).reshape(shape) for shape, values in params)
    return Tagger(tuple(kinds), Weights(*arrays))


def to_record_batch(examples: Sequence[Example]) -> pa.RecordBatch:
    """Convert labelled examples to an Arrow record batch with `LABELLED_SCHEMA`."""
    return pa.RecordBatch.from_struct_array(
        pa.array(examples, pa.struct(LABELLED_SCHEMA))
    )


def _generate_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        examples = []
        for text, spans in zip(*batch.to_pydict().values()):
            parsed = (Span(*span.values()) for span in spans or () if span)
            examples += split_into_snippets(
                text or "", [span for span in parsed if None not in span]
            )
        yield to_record_batch(examples)


def split_into_snippets(text: str, spans: Sequence[Span]) -> Iterator[Example]:
    """Split a text into labelled snippets. A span is split only if it is longer than a snippet."""
    pending, end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, span.end, span.kind)):
        if end <= span.start < span.end <= len(text):
            pending.append(span)
            end = span.end
    pending.reverse()
    start = 0
    while start < len(text):
        end, snippet_spans = start + SNIPPET_CHARS, []
        while pending and (span := pending[-1]).start < end:
            if span.end > end and span.start > start:
                end = span.start
                break
            snippet_spans.append(
                Span(span.kind, span.start - start, min(pending.pop().end, end) - start)
            )
            if span.end > end:
                pending.append(span._replace(start=end))
        yield text[start:end], snippet_spans
        start = end


def fit(examples: Sequence[Example], steps: int, units: int, seed: int) -> Tagger:
    """Fit a tagger for the span kinds in `examples`. Deterministic given the examples and seed."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    if len(kinds) > MAX_KINDS:
        raise ValueError(f"a tagger knows at most {MAX_KINDS} kinds, not {len(kinds)}")
    rng = np.random.default_rng(seed)
    weights = initialize_weights(2 * len(kinds) + 1, units, rng)
    symbols, tags = _encode_examples(examples, kinds, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    # Carry the LSTM state across batches to simulate starting in the middle of a long text.
    state = np.zeros((2, 2, units, _BATCH), np.float32)
    for step in range(1, steps + 1 if kinds else 0):
        batch = rng.integers(len(examples), size=_BATCH)
        _, grads = compute_loss_and_gradients(
            weights, symbols[:, batch], tags[:, batch], state
        )
        clip_scale = 1 / max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        lr = _LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * ((clip_scale * grad) ** 2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
    return Tagger(kinds, weights)


def initialize_weights(num_tags: int, units: int, rng: np.random.Generator) -> Weights:
    """Start all letters with one embedding and all digits with another, so rare ones generalize."""
    embedding = rng.normal(0, 1, (_FEATURES, SYMBOLS))
    for in_char_class in (str.isalpha, str.isdigit):
        class_symbols = [
            symbol for symbol in range(PADDING) if in_char_class(chr(symbol))
        ]
        embedding[:, class_symbols] = embedding[:, class_symbols[:1]]
    gates = rng.normal(0, 0.15, (2, 3 * units, units + _FEATURES + 1))
    gates[:, :units, -1], gates[:, units : 2 * units, -1] = np.linspace(-2, 1, units), 1
    random_params = embedding, gates, rng.normal(0, 0.1, (2, num_tags, units))
    zero_params = np.zeros((num_tags, 1)), np.zeros((num_tags, num_tags))
    return Weights(
        *(param.astype(np.float32) for param in (*random_params, *zero_params))
    )


def _encode_examples(
    examples: Sequence[Example], kinds: Sequence[str], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols and tags as (position, example). Short examples get a random offset in padding."""
    symbols = np.full((SNIPPET_CHARS, len(examples)), PADDING, np.uint8)
    tags = np.full_like(symbols, OUTSIDE_TAG)
    for i, (text, spans) in enumerate(examples):
        offset = rng.integers(SNIPPET_CHARS - len(text) + 1)
        symbols[offset : offset + len(text), i] = encode_symbols(text)
        for kind, start, end in spans:
            tags[offset + start : offset + end, i] = 2 * kinds.index(kind) + 2
            tags[offset + start, i] -= 1
    return symbols, tags


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray, state: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of a batch's tags and its gradients.

    `state` holds the initial hidden and cell states, and is updated in place with the final ones.
    """
    (seq_len, batch_size), units = symbols.shape, weights.emission.shape[-1]
    features = weights.embedding[:, symbols].swapaxes(0, 1)
    inputs = np.ones((seq_len + 1, 2, weights.gates.shape[-1], batch_size), state.dtype)
    inputs[:-1, :, units:-1] = _stack_directions(features)
    cells = np.empty((seq_len + 1, 2, units, batch_size), state.dtype)
    inputs[0, :, :units], cells[0] = state
    activations = np.empty((seq_len, 2, 3 * units, batch_size), state.dtype)
    workspace = np.empty((2, *activations.shape[1:]), state.dtype)
    for t in range(seq_len):
        cells[t + 1] = cells[t]
        activations[t] = lstm_step(
            weights.gates, inputs[t], cells[t + 1], inputs[t + 1, :, :units], workspace
        )
    hidden = inputs[1:, :, :units]
    state[:] = hidden[-1], cells[-1]

    scores = _sum_directions(weights.emission @ hidden) + weights.bias
    loss, d_scores, d_transitions = _crf_gradients(scores, weights.transitions, tags)
    d_stacked_scores = _stack_directions(d_scores)
    d_hidden = weights.emission.mT @ d_stacked_scores
    d_gates = _backprop_through_time(
        weights.gates[..., :units].mT.copy(), activations, cells, d_hidden
    )
    d_features = _sum_directions(weights.gates[..., units:-1].mT @ d_gates).swapaxes(
        0, 1
    )
    return loss, Weights(
        np.array(
            [np.bincount(symbols.ravel(), row.ravel(), SYMBOLS) for row in d_features]
        ),
        (d_gates @ inputs[:-1].mT).sum(0),
        (d_stacked_scores @ hidden.mT).sum(0),
        d_scores.sum((0, 2))[:, None],
        d_transitions,
    )


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse, for the forward and backward LSTMs."""
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sum_directions(stacked: np.ndarray) -> np.ndarray:
    """Sum the forward and backward values at each text position."""
    return stacked[:, 0] + stacked[::-1, 1]


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    activations: np.ndarray,
    cells: np.ndarray,
    d_hidden: np.ndarray,
) -> np.ndarray:
    """Backpropagate the hidden state gradients to the gate pre-activations at each time step."""
    input_gate, output_gate, candidate = np.split(activations, 3, axis=2)

    def derivative(activation: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(1 - np.abs(activation), 0))

    gated_values = (input_gate, candidate - cells[:-1]), (output_gate, cells[1:])
    local_grads = [derivative(2 * gate - 1) / 2 * value for gate, value in gated_values]
    d_gates = np.concatenate([*local_grads, derivative(candidate) * input_gate], axis=2)
    d_hidden_next = 0
    d_cell_next = 0
    for t in reversed(range(len(activations))):
        d_output = d_hidden[t] + d_hidden_next
        d_cell = d_cell_next + d_output * output_gate[t]
        d_gates[t] *= np.concatenate([d_cell, d_output, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_gates[t]
        d_cell_next = d_cell * (1 - input_gate[t])
    return d_gates


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its score and transition gradients (expected minus observed counts)."""
    seq_len, num_tags, batch_size = scores.shape
    scores = scores - scores.max(1, keepdims=True)
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64) * allowed_transitions(
        num_tags
    )
    one_hot = np.eye(num_tags)[
        np.vstack([np.full(batch_size, OUTSIDE_TAG), tags])
    ].swapaxes(1, 2)

    alpha = one_hot.copy()
    normalizers = np.empty((seq_len, 1, batch_size))
    for t in range(seq_len):
        unnormalized = exp_transitions.T @ alpha[t] * exp_scores[t]
        normalizers[t] = unnormalized.sum(0)
        alpha[t + 1] = unnormalized / normalizers[t]
    exp_scores /= normalizers
    beta = np.ones_like(exp_scores)
    for t in reversed(range(1, seq_len)):
        beta[t - 1] = exp_transitions @ (exp_scores[t] * beta[t])

    observed = (one_hot[:-1] @ one_hot[1:].mT).sum(0)
    expected = exp_transitions * (alpha[:-1] @ (exp_scores * beta).mT).sum(0)
    loss = (
        np.log(normalizers).sum()
        - (one_hot[1:] * scores).sum()
        - (observed * transitions).sum()
    )
    d_scores = (alpha[1:] * beta - one_hot[1:]).astype(scores.dtype)
    return float(loss), d_scores, expected - observed
