"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text in both directions and labels every byte
with a probability per language; a document's probabilities are the mean over
its bytes. It is trained here, in numpy, by backpropagation through time, on a
bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.hashing import utf8_buffer
from probeflow.llm.quality import drawn, label_counts

UNKNOWN = "und"
HIDDEN = 4
WINDOW = 48  # bytes read at once
SAMPLED_TEXTS = 100  # labelled texts per language, at most about this many, each read whole
BATCH = 256
PASSES = 5
SLICE = 2048  # windows labelled at once


class ByteGru:
    """A bidirectional GRU with one softmax per byte.

    Parameters per direction: ``table`` (gate inputs for every byte value) and
    ``cell`` (previous state to gates); shared: ``out`` and ``bias``. Gates lie
    in the order update, reset, candidate. Arrays hold units in rows and
    windows in columns.
    """

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        self.weights = {f"table{d}": draw(3 * hidden, 256, scale=0.3) for d in (0, 1)}
        self.weights |= {f"cell{d}": draw(3 * hidden, hidden, scale=hidden**-0.5) for d in (0, 1)}
        self.weights |= {"out": draw(len(languages), 2 * hidden, scale=0.3), "bias": np.zeros((len(languages), 1), np.float32)}

    def _states(self, windows: np.ndarray, states: np.ndarray, direction: int, keep: list | None = None) -> None:
        """Fill ``states``, (byte, unit, window), with the state after each byte, in text order."""
        table, cell, h = self.weights[f"table{direction}"], self.weights[f"cell{direction}"], self.hidden
        columns = windows.T.astype(np.intp)
        state = np.zeros((h, len(windows)), dtype=np.float32)
        given, carried = (np.empty((3 * h, len(windows)), dtype=np.float32) for _ in range(2))
        steps = range(len(columns))
        for at in reversed(steps) if direction else steps:
            np.take(table, columns[at], axis=1, out=given, mode="clip")
            np.matmul(cell, state, out=carried)
            gates = given[: 2 * h] + carried[: 2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate = gates[h:] * carried[2 * h :]
            candidate += given[2 * h :]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((at, state, gates, candidate, carried[2 * h :].copy()))
            state = state - candidate
            state *= gates[:h]
            state += candidate
            states[at] = state

    def _both(self, windows: np.ndarray, keep: tuple = (None, None)) -> np.ndarray:
        states = np.empty((windows.shape[1], 2 * self.hidden, len(windows)), dtype=np.float32)
        for d in (0, 1):
            self._states(windows, states[:, d * self.hidden : (d + 1) * self.hidden], d, keep[d])
        return states

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte, (byte, language, window)."""
        return _softmax(self.weights["out"] @ self._both(windows) + self.weights["bias"])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
        h, kept = self.hidden, ([], [])
        states = self._both(windows, kept)
        error = _softmax(self.weights["out"] @ states + self.weights["bias"])
        error[:, labels, np.arange(len(labels))] -= 1
        error /= error.shape[0] * error.shape[2]
        found = {"out": np.einsum("tlw,tuw->lu", error, states, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
        back = self.weights["out"].T @ error
        for d in (0, 1):
            cell = self.weights[f"cell{d}"]
            table_gradient, cell_gradient = np.zeros_like(self.weights[f"table{d}"]), np.zeros_like(cell)
            later = np.zeros((h, len(windows)), dtype=np.float32)
            for at, before, gates, candidate, carried in reversed(kept[d]):
                own = back[at, d * h : (d + 1) * h] + later
                update, reset = gates[:h], gates[h:]
                to_candidate = own * (1 - update) * (1 - candidate**2)
                to_update = own * (before - candidate) * update * (1 - update)
                to_reset = to_candidate * carried * reset * (1 - reset)
                given = np.concatenate([to_update, to_reset, to_candidate])
                passed = np.concatenate([to_update, to_reset, to_candidate * reset])
                for unit in range(3 * h):
                    table_gradient[unit] += np.bincount(windows[:, at], weights=given[unit], minlength=256)
                cell_gradient += passed @ before.T
                later = own * update + cell.T @ passed
            found |= {f"table{d}": table_gradient, f"cell{d}": cell_gradient}
        return found

    def fit(self, windows: np.ndarray, labels: np.ndarray, passes: int = PASSES, rate: float = 0.02, seed: int = 2) -> ByteGru:
        """Adam over shuffled batches."""
        rng, step = np.random.default_rng(seed), 0
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for _ in range(passes):
            order = rng.permutation(len(windows))
            for low in range(0, len(order), BATCH):
                rows = order[low : low + BATCH]
                step += 1
                for name, gradient in self.gradients(windows[rows], labels[rows]).items():
                    mean[name] += 0.1 * (gradient - mean[name])
                    square[name] += 0.001 * (gradient**2 - square[name])
                    size = np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8
                    self.weights[name] -= (rate * mean[name] / (1 - 0.9**step) / size).astype(np.float32)
        return self


def _softmax(values: np.ndarray) -> np.ndarray:
    """Over the languages, in place; the network's outputs are far too small to overflow."""
    np.exp(values, out=values)
    values /= values.sum(axis=1, keepdims=True)
    return values


def windows_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: their bytes, the text of each, and the first byte that counts.

    A text's last window ends at its last byte and overlaps the one before it;
    a text shorter than a window is padded with spaces in front.
    """
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(nth * WINDOW, sizes[text] - WINDOW)
    at = (bounds[text] + start)[:, None] + np.arange(WINDOW)
    inside = at >= bounds[text][:, None]
    windows = np.where(inside, data[np.maximum(at, 0)], 32).astype(np.uint8)
    return windows, text, nth * WINDOW - start


def _slices(bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Texts ``low`` to ``high`` and their bytes, in amounts of bounded size; a long text comes in parts."""
    low, most = 0, SLICE * WINDOW
    while low < len(bounds) - 1:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + most, side="right")) - 1)
        for begin in range(int(bounds[low]), int(bounds[high]), most):
            yield low, high, begin, min(begin + most, int(bounds[high]))
        low = high


def document_probabilities(model: ByteGru, texts: pa.Array) -> np.ndarray:
    """Mean of each text's byte labels, one row per text; zeros for empty texts."""
    data, bounds = utf8_buffer(texts)
    totals = np.zeros((len(texts), len(model.languages)))
    for low, high, begin, end in _slices(bounds):
        windows, text, skip = windows_of(data[begin:end], np.clip(bounds[low : high + 1], begin, end) - begin)
        counted = (np.arange(WINDOW)[:, None] >= skip).astype(np.float32)
        pooled = np.einsum("blw,bw->lw", model.label(windows), counted)
        for language, weights in enumerate(pooled):
            totals[low:high, language] += np.bincount(text, weights=weights, minlength=high - low)
    return totals / np.maximum(np.diff(bounds), 1)[:, None]


def fit_languages(docs: DataFrame) -> ByteGru | None:
    """Train on a bounded sample of the rows of ``docs`` that have a ``lang``; None if none has."""
    labelled = docs.where("lang is not null and length(text) > 0")
    counts = label_counts(labelled, F.col("lang"))
    if not counts:
        return None
    rows = labelled.where(drawn(F.col("lang"), counts, SAMPLED_TEXTS)).select("lang", "text").collect()
    rows.sort(key=lambda row: (row["lang"], row["text"]))
    languages = sorted(counts)
    windows, text, _ = windows_of(*utf8_buffer(pa.array([row["text"] for row in rows], pa.string())))
    labels = np.array([languages.index(row["lang"]) for row in rows])[text]
    return ByteGru(languages).fit(windows, labels)


def identify_languages(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) for every row of ``docs``.

    A null text and a text without a letter have language ``und`` and score 0,
    as has every text if there is no model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = document_probabilities(model, batch.column(1))
            best = chances.argmax(axis=1)
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            names = np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN)
            scores = np.where(known, np.clip(chances[np.arange(len(best)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(text.rlike("\\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def documents_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
