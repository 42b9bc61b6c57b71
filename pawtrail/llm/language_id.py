"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in windows, once forwards and once
backwards, and gives every position a probability for each language. The
document's probabilities are the mean over its letters. Training unrolls the
network over windows of labelled texts and runs backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
HIDDEN = 6
WINDOW = 64
# So many windows at once keep the arrays of one step in the processor's cache.
WINDOWS_AT_ONCE = 2048
# Letters, and numbers such as a half or a raised two.
MAYBE_LETTER = re.compile(r"[^\W\d_]")
# Bytes of ASCII letters, and all bytes of longer characters.
LETTER_BYTES = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in the order of the output, and the weights of both directions."""

    languages: list[str]
    weights: Weights


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in MAYBE_LETTER.finditer(text))


def sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by the faster tanh."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


def read_windows(windows: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte: ``windows`` is (steps, windows), the result (steps, hidden, windows).

    ``inputs`` holds for each byte what it adds to the update gate, the reset
    gate and the candidate. ``keep`` collects what the backward pass needs.
    """
    steps, size = windows.shape
    hidden = recurrent.shape[1]
    states = np.empty((steps, hidden, size), np.float32)
    state = np.zeros((hidden, size), np.float32)
    for t in range(steps):
        given = np.take(inputs, windows[t], axis=1, mode="clip")
        passed = recurrent @ state
        gates, candidate = given[:2 * hidden], given[2 * hidden:]
        gates += passed[:2 * hidden]
        update, reset = sigmoid(gates)[:hidden], gates[hidden:]
        candidate += reset * passed[2 * hidden:]
        np.tanh(candidate, out=candidate)
        if keep is not None:
            keep.append((state, update, reset, candidate, passed[2 * hidden:]))
        new = np.subtract(state, candidate, out=states[t])
        new *= update
        new += candidate
        state = new
    return states


def position_probabilities(weights: Weights, windows: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Probabilities (steps, languages, windows) of each position, and the states of both directions."""
    forwards = read_windows(windows, weights["inputs_f"], weights["recurrent_f"], keep and keep[0])
    backwards = read_windows(windows[::-1], weights["inputs_b"], weights["recurrent_b"], keep and keep[1])[::-1]
    logits = weights["output_f"] @ forwards
    logits += weights["output_b"] @ backwards
    logits += weights["bias"][:, None]
    np.exp(logits, out=logits)  # states lie between -1 and 1, so this can't overflow
    logits /= logits.sum(axis=1, keepdims=True)
    return logits, [forwards, backwards]


def through_time(windows: np.ndarray, recurrent: np.ndarray, kept: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``recurrent`` from the errors of all states of one direction."""
    hidden = recurrent.shape[1]
    by_input = np.zeros((256, 3 * hidden), np.float32)
    by_state = np.zeros_like(recurrent)
    later = np.zeros_like(errors[0])
    for t in range(len(windows) - 1, -1, -1):
        state, update, reset, candidate, passed = kept[t]
        error = errors[t] + later
        at_candidate = error * (1 - update) * (1 - candidate ** 2)
        at_update = error * (state - candidate) * update * (1 - update)
        at_reset = at_candidate * passed * reset * (1 - reset)
        at_inputs = np.concatenate([at_update, at_reset, at_candidate])
        at_recurrent = np.concatenate([at_update, at_reset, at_candidate * reset])
        by_state += at_recurrent @ state.T
        np.add.at(by_input, windows[t], at_inputs.T)
        later = error * update + recurrent.T @ at_recurrent
    return by_input.T, by_state


def train_language_model(texts: list[str], languages: list[str], steps: int = 300, batch: int = 256,
                         rate: float = 0.02, seed: int = 7) -> LanguageModel | None:
    """Fit to labelled texts with Adam; None without any text that has letters."""
    names = sorted(set(languages))
    pieces, labels = [], []
    for text, language in zip(texts, languages):
        data = np.frombuffer(text.encode(), np.uint8)
        whole = np.pad(data, (0, -len(data) % WINDOW), constant_values=32).reshape(-1, WINDOW)
        whole = whole[LETTER_BYTES[whole].any(axis=1)]
        pieces.append(whole)
        labels += [names.index(language)] * len(whole)
    if not labels:
        return None
    pieces, labels = np.concatenate(pieces), np.array(labels)
    random = np.random.default_rng(seed)
    # Draw languages equally often, so that a frequent one is no better guess.
    chance = 1 / np.bincount(labels, minlength=len(names))[labels]
    chance /= chance.sum()
    weights: Weights = {}
    for side in "fb":
        weights[f"inputs_{side}"] = random.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
        weights[f"recurrent_{side}"] = random.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)
        weights[f"output_{side}"] = random.normal(0, 0.3, (len(names), HIDDEN)).astype(np.float32)
    weights["bias"] = np.zeros(len(names), np.float32)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    for step in range(1, steps + 1):
        drawn = random.choice(len(labels), batch, p=chance)
        windows = pieces[drawn].T.astype(np.intp, order="C")
        keep: tuple[list, list] = [], []
        probabilities, states = position_probabilities(weights, windows, keep)
        counted = LETTER_BYTES[windows]
        probabilities[:, labels[drawn], np.arange(batch)] -= 1
        errors = probabilities * (counted / counted.sum())[:, None, :].astype(np.float32)
        gradient = {"bias": errors.sum(axis=(0, 2))}
        for side, kept, own, order in zip("fb", keep, states, (1, -1)):
            gradient[f"output_{side}"] = np.einsum("tkn,thn->kh", errors, own)
            gradient[f"inputs_{side}"], gradient[f"recurrent_{side}"] = through_time(
                windows[::order], weights[f"recurrent_{side}"], kept, (weights[f"output_{side}"].T @ errors)[::order])
        for k, g in gradient.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            weights[k] = weights[k] - (pace * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return LanguageModel(names, weights)


def document_probabilities(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Mean probabilities over the letters of each text; every text needs a letter."""
    data = [t.encode() for t in texts]
    counts = np.array([-(-len(d) // WINDOW) for d in data])
    joined = np.frombuffer(b"".join(d.ljust(n * WINDOW) for d, n in zip(data, counts.tolist())), np.uint8).reshape(-1, WINDOW)
    sums = np.empty((len(joined), len(model.languages)))
    letters = np.empty(len(joined))
    for k in range(0, len(joined), WINDOWS_AT_ONCE):
        windows = joined[k:k + WINDOWS_AT_ONCE].T.astype(np.intp, order="C")
        probabilities, _ = position_probabilities(model.weights, windows)
        counted = LETTER_BYTES[windows].astype(np.float32)
        sums[k:k + WINDOWS_AT_ONCE] = np.einsum("tkn,tn->nk", probabilities, counted)
        letters[k:k + WINDOWS_AT_ONCE] = counted.sum(axis=0)
    first = np.r_[0, np.cumsum(counts)[:-1]]
    return np.add.reduceat(sums, first) / np.add.reduceat(letters, first)[:, None]


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    The whole text is read. Null texts and texts without a letter get ``und``
    and score 0, as do all texts if there is no model. Repeated rows are judged
    alike; existing columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            known = [k for k, t in enumerate(batch) if model and t and has_letter(t)]
            # Sorting isn't needed: texts are cut into equal windows. A few at a time bounds the memory.
            for k in range(0, len(known), 512):
                rows = known[k:k + 512]
                found = document_probabilities(model, [batch.iat[r] for r in rows])
                for row, own in zip(rows, found):
                    names[row], scores[row] = model.languages[int(own.argmax())], min(float(own.max()), 1.0)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return (docs.withColumn("_language", predict(F.col(text)))
            .withColumns({n: F.col(f"_language.{n}") for n in ("lang_pred", "score")}).drop("_language"))


def labelled_excerpts(docs: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text",
                      length: int = 1000) -> DataFrame:
    """``text, label`` of about ``rows`` labelled documents (twice that at most), chosen by a
    hash of their key: an excerpt of up to ``length`` characters from a place that the hash sets."""
    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    share = min(1.0, rows / max(known.count(), 1))
    number = F.xxhash64(key)
    start = F.pmod(number, F.greatest(F.length(text) - length, F.lit(1))) + 1
    return (known.where(F.pmod(number, F.lit(1_000_000)) < int(np.ceil(share * 1_000_000))).limit(2 * rows)
            .select(F.col(key).alias("_key"), F.substring(text, start, F.lit(length)).alias("text"), F.col(label).alias("label"))
            .orderBy("_key").select("text", "label"))
