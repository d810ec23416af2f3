"""Name the language of texts with a recurrent network over their bytes.

Two gated recurrent layers read every window of bytes, one from each end. Both
states at a byte give it a chance for each language; a text's chances are the
means over all its bytes. The network learns by backpropagation through time
on a bounded sample of short snippets, so its cost doesn't grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
#: Stands for what follows the last byte of a text.
END = 256
#: Opens the update gate so far that :data:`END` leaves a state as it is. Its slope is 0 there.
KEEP = 50
WINDOWS_AT_ONCE = 2048
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``layers`` (forward, backward): input weights by byte for the update,
    reset and new-state gates, and recurrent weights. ``out`` and ``bias`` turn
    both states into one value for each of ``languages``."""

    languages: list[str]
    layers: list[tuple[np.ndarray, np.ndarray]]
    out: np.ndarray
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [w for layer in self.layers for w in layer] + [self.out, self.bias]


def states(layer: tuple[np.ndarray, np.ndarray], windows: np.ndarray, gates: list | None = None) -> np.ndarray:
    """State after each step of ``windows`` (steps, windows): (steps, units,
    windows). What the gates held is appended to ``gates`` for training."""
    inputs, recurrent = layer
    units = recurrent.shape[1]
    steps, count = windows.shape
    h = np.zeros((steps + 1, units, count), np.float32)
    g, m = np.empty((2, 3 * units, count), np.float32)
    for t in range(steps):
        if gates is not None:
            g, m = np.empty((2, 3 * units, count), np.float32)
        np.take(inputs, windows[t], axis=1, out=g, mode="clip")
        np.matmul(recurrent, h[t], out=m)
        update, reset, new = g[:units], g[units:2 * units], g[2 * units:]
        both = g[:2 * units]
        both += m[:2 * units]
        np.tanh(both, out=both)  # a sigmoid, but for scale and offset
        both += 1
        both *= 0.5
        new += reset * m[2 * units:]
        np.tanh(new, out=new)
        after = h[t + 1]
        np.subtract(h[t], new, out=after)
        after *= update
        after += new
        if gates is not None:
            gates.append((g, m))
    return h


def both_states(net: ByteNetwork, windows: np.ndarray, gates: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    return states(net.layers[0], windows, gates[0]), states(net.layers[1], windows[::-1], gates[1])


def position_chances(net: ByteNetwork, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Chance of every language at every byte: (steps, languages, windows)."""
    units = forward.shape[1]
    value = np.matmul(net.out[:, :units], forward[1:])
    value += np.matmul(net.out[:, units:], backward[:0:-1])
    value += net.bias[:, None]
    value -= value.max(1, keepdims=True)
    np.exp(value, out=value)
    value /= value.sum(1, keepdims=True)
    return value


def _layer_slopes(layer, windows, h, gates, wanted):
    """Slopes of one layer's weights, given ``wanted``: those of its states."""
    inputs, recurrent = layer
    units = recurrent.shape[1]
    d_inputs, d_recurrent = np.zeros_like(inputs), np.zeros_like(recurrent)
    later = np.zeros_like(h[0])
    d_gates = np.empty((len(windows), 3 * units, windows.shape[1]), np.float32)
    for t in range(len(windows) - 1, -1, -1):
        later = later + wanted[t]
        g, m = gates[t]
        update, reset, new = g[:units], g[units:2 * units], g[2 * units:]
        d = d_gates[t]
        d_new = later * (1 - update) * (1 - new * new)
        d[:units] = later * (h[t] - new) * 2 * update * (1 - update)
        d[units:2 * units] = d_new * m[2 * units:] * 2 * reset * (1 - reset)
        d[2 * units:] = d_new
        back = d.copy()
        back[2 * units:] *= reset
        d_recurrent += back @ h[t].T
        later = later * update + recurrent.T @ back
    at = windows.ravel()
    flat = d_gates.transpose(1, 0, 2).reshape(3 * units, -1)
    for row, slopes in zip(d_inputs, flat):
        row += np.bincount(at, slopes, minlength=len(row)).astype(np.float32)
    return d_inputs, d_recurrent


def slopes(net: ByteNetwork, windows: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean log loss over all bytes, and its slope for every weight."""
    gates: tuple[list, list] = ([], [])
    forward, backward = both_states(net, windows, gates)
    chances = position_chances(net, forward, backward)
    real = (windows != END)[:, None]
    total = real.sum()
    right = np.arange(len(net.languages))[:, None] == language
    loss = -(np.log(np.maximum(chances, 1e-9)) * (right & real)).sum() / total
    d = ((chances - right) * real / total).astype(np.float32)
    units = forward.shape[1]
    ahead, behind = forward[1:], backward[:0:-1]
    d_out = np.concatenate([np.einsum("tlb,tub->lu", d, s, optimize=True) for s in (ahead, behind)], axis=1)
    found = [*_layer_slopes(net.layers[0], windows, forward, gates[0], np.matmul(net.out[:, :units].T, d)),
             *_layer_slopes(net.layers[1], windows[::-1], backward, gates[1], np.matmul(net.out[:, units:].T, d)[::-1])]
    return float(loss), [*found, d_out, d.sum((0, 2))]


def train_network(snippets: list[bytes], languages: list[str], units: int = 8, steps: int = 500,
                  batch: int = 256, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit to the windows of snippets of known language. Each language has the same share of
    every batch, whatever its share of the snippets."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows, snippet = byte_windows(snippets)
    known = np.array([names.index(x) for x in languages])[snippet]
    groups = [np.flatnonzero(known == k) for k in range(len(names))]

    def weights(*shape):
        return rng.normal(0, 0.3, shape).astype(np.float32)

    net = ByteNetwork(names, [(weights(3 * units, END + 1), weights(3 * units, units)) for _ in "fb"],
                      weights(len(names), 2 * units), np.zeros(len(names), np.float32))
    for inputs, _ in net.layers:
        inputs[:units, END], inputs[units:, END] = KEEP, 0
    mean, square = ([np.zeros_like(w) for w in net.weights] for _ in "ms")
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(g, -(-batch // len(groups))) for g in groups])
        _, found = slopes(net, windows[:, chosen], known[chosen])
        size = np.sqrt(sum(float((s * s).sum()) for s in found))
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, s, m, v in zip(net.weights, found, mean, square):
            s = s / max(1.0, size)
            m += 0.1 * (s - m)
            v += 0.01 * (s * s - v)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in windows (steps, windows), and each window's
    text. A text's last window is filled up with :data:`END`."""
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = -(-lengths // WINDOW)
    filled = np.full(int(counts.sum()) * WINDOW, END, np.int64)
    starts = (np.cumsum(counts) - counts) * WINDOW
    for text, start in zip(texts, starts):
        filled[start:start + len(text)] = np.frombuffer(text, np.uint8)
    return np.ascontiguousarray(filled.reshape(-1, WINDOW).T), np.repeat(np.arange(len(texts)), counts)


def _portions(texts: pd.Series) -> Iterator[tuple[int, bytes]]:
    """Texts in pieces of at most :data:`WINDOWS_AT_ONCE` windows, with their number."""
    most = WINDOWS_AT_ONCE * WINDOW
    for i, text in enumerate(texts):
        whole = (text or "").encode("utf-8", "replace")
        for at in range(0, len(whole), most):
            yield i, whole[at:at + most]


def pooled_chances(net: ByteNetwork, texts: pd.Series) -> np.ndarray:
    """Mean chance of each language over all bytes of each text (rows); 0 for
    a text without any."""
    total, size = np.zeros((len(texts), len(net.languages))), np.zeros(len(texts))

    def add(numbers: list[int], pieces: list[bytes]) -> None:
        windows, piece = byte_windows(pieces)
        chances = position_chances(net, *both_states(net, windows))
        chances *= (windows != END)[:, None]
        np.add.at(total, np.array(numbers)[piece], chances.sum(0).T)
        np.add.at(size, numbers, [len(p) for p in pieces])

    numbers, pieces, count = [], [], 0
    for i, piece in _portions(texts):
        windows = -(-len(piece) // WINDOW)
        if count and count + windows > WINDOWS_AT_ONCE:
            add(numbers, pieces)
            numbers, pieces, count = [], [], 0
        numbers.append(i)
        pieces.append(piece)
        count += windows
    if pieces:
        add(numbers, pieces)
    return total / np.maximum(size, 1)[:, None]


def fit_language(docs: DataFrame, documents: int = 4000, snippets: int = 4, seed: int = 0, **settings) -> ByteNetwork | None:
    """Learn from ``snippets`` places in about ``documents`` of the documents
    whose ``lang`` is known, chosen by a hash of ``doc_id``. None without any."""
    known = docs.where("text IS NOT NULL AND text != '' AND lang IS NOT NULL")
    rows = known.count()
    if not rows:
        return None
    share = min(1.0, documents / rows)
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))
    places = [F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(seed + i + 1)), F.greatest(
        F.length("text") - WINDOW + 1, F.lit(1))) + 1).cast("int"), F.lit(WINDOW)) for i in range(snippets)]
    found = chosen.select(F.col("lang").cast("string").alias("lang"), F.array(*places).alias("parts")).collect()
    pairs = sorted((part.encode("utf-8", "replace")[:WINDOW], r["lang"]) for r in found for part in r["parts"])
    return train_network(*map(list, zip(*pairs)), seed=seed, **settings) if pairs else None


def language(text: Column, net: ByteNetwork | None) -> Column:
    """``lang`` and ``score`` (its mean chance over the text's bytes).

    Null texts, those without a letter, and all texts without a network get
    :data:`UNDETERMINED` and 0."""
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return nothing

    @F.pandas_udf("lang string, score double")
    def name(texts: pd.Series) -> pd.DataFrame:
        chances = pooled_chances(net, texts)
        return pd.DataFrame({"lang": np.array(net.languages, object)[chances.argmax(1)], "score": chances.max(1).clip(0, 1)})

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), name(text)).otherwise(nothing)
