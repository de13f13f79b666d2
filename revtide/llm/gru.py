"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are windows of words.  A word's vector is the mean of hashed embeddings
of the word itself and of its character n-grams, so unseen forms of a word
still look like it.  Vectors and their input projections are computed once
for each distinct word of a block of text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from revtide.llm.textblocks import SubstringHasher

BUCKETS = 1 << 14
GRAM = 4


@dataclass
class Vocabulary:
    """Distinct words of a text: ``ids`` of all words, and each distinct word's embedding rows.

    Word ``k`` owns ``features[edges[k]:edges[k + 1]]``.
    """

    ids: np.ndarray
    features: np.ndarray
    edges: np.ndarray

    def only(self, ids: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
        """The words that ``ids`` use (padding included), and ``ids`` renumbered for them."""
        used, own = np.unique(np.append(ids.ravel(), len(self.edges) - 1), return_inverse=True)
        start, counts = self.edges[used[:-1]], np.diff(self.edges)[used[:-1]]
        edges = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(edges[-1]) + np.repeat(start - edges[:-1], counts)
        return Vocabulary(own, self.features[at], edges), own[:-1].reshape(ids.shape)


def vocabulary(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Vocabulary:
    """Distinct words among ``data[start:end]``, where every byte outside a word is a space.

    Words have a space on both sides, which marks where they begin and end in
    their n-grams.
    """
    hasher = SubstringHasher(data)
    _, first, ids = np.unique(hasher(start, end), return_index=True, return_inverse=True)
    start, end = start[first], end[first]
    counts = 1 + np.maximum(end - start + 3 - GRAM, 0)
    edges = np.concatenate(([0], np.cumsum(counts)))
    left = np.arange(edges[-1]) + np.repeat(start - 2 - edges[:-1], counts)
    right = left + GRAM
    left[edges[:-1]], right[edges[:-1]] = start, end  # the first feature is the word itself
    return Vocabulary(ids, (hasher(left, right) >> np.uint64(64 - 14)).astype(np.int32), edges)


def summed(rows: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """``size`` sums of the ``rows`` of equal ``index``."""
    return np.stack([np.bincount(index, column, size) for column in rows.T], axis=1).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Weights by name; ``fit`` trains them, ``scores`` applies them to windows of word ids."""

    width: int = 16
    hidden: int = 8
    seed: int = 1
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.weights:
            rng, h = np.random.default_rng(self.seed), self.hidden
            shapes = {"embed": (BUCKETS, self.width), "attend": (2 * h,), "out": (2 * h,), "bias": (1,)}
            for side in "fb":
                shapes |= {f"in_{side}": (self.width, 3 * h), f"state_{side}": (h, 3 * h), f"bias_{side}": (3 * h,)}
            for name, shape in shapes.items():
                scale = 0.0 if "bias" in name else 0.1 if name == "embed" else shape[0] ** -0.5
                self.weights[name] = (rng.standard_normal(shape) * scale).astype(np.float32)

    def embedded(self, words: Vocabulary) -> np.ndarray:
        """Vector of each distinct word; the last row is for padding."""
        counts = np.diff(words.edges)
        longest_first = np.argsort(-counts, kind="stable")
        start, sums = words.edges[:-1][longest_first], np.zeros((len(counts), self.width), np.float32)
        more = np.searchsorted(-counts[longest_first], -np.arange(counts.max(initial=0)))
        for k, n in enumerate(more):  # the k-th feature of the n words that have one
            sums[:n] += self.weights["embed"][words.features[start[:n] + k]]
        out = np.zeros((len(counts) + 1, self.width), np.float32)
        out[longest_first] = sums / counts[longest_first, None]
        return out

    def _run(self, inputs: np.ndarray, ids: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States (time, window, hidden) of one direction; ``keep`` gathers what training needs."""
        h, state_weights = self.hidden, self.weights[f"state_{side}"]
        steps, n = ids.shape
        out, state = np.empty((steps, n, h), np.float32), np.zeros((n, h), np.float32)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            given, fed = inputs[ids[t]], state @ state_weights
            gates = sigmoid(given[:, : 2 * h] + fed[:, : 2 * h])
            reset, update = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h :] + reset * fed[:, 2 * h :])
            if keep is not None:
                keep.append((t, state, gates, new, fed[:, 2 * h :]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def _pool(self, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits = np.where(inside, states @ self.weights["attend"], -1e9)
        share = np.exp(logits - logits.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        return share, pooled, pooled @ self.weights["out"] + self.weights["bias"][0]

    def scores(self, words: Vocabulary, ids: np.ndarray, batch: int = 2048) -> np.ndarray:
        """Logit of each window (column of ``ids``, padded with the number of distinct words)."""
        vectors, pad = self.embedded(words), len(words.edges) - 1
        inputs = {side: vectors @ self.weights[f"in_{side}"] + self.weights[f"bias_{side}"] for side in "fb"}
        out = [np.zeros(0, np.float32)]
        for low in range(0, ids.shape[1], batch):
            part = ids[:, low : low + batch]
            states = np.concatenate([self._run(inputs[side], part, side) for side in "fb"], axis=2)
            out.append(self._pool(states, part != pad)[2])
        return np.concatenate(out)

    def gradients(self, words: Vocabulary, ids: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted logistic loss over the windows ``ids``."""
        words, ids = words.only(ids)
        w, h, pad = self.weights, self.hidden, len(words.edges) - 1
        vectors = self.embedded(words)
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate(
            [self._run(vectors @ w[f"in_{s}"] + w[f"bias_{s}"], ids, s, kept[s]) for s in "fb"], axis=2
        )
        share, pooled, logit = self._pool(states, ids != pad)
        slope = (weight * (sigmoid(logit) - labels) / weight.sum()).astype(np.float32)
        grads = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * w["out"]
        d_share = np.einsum("nh,tnh->tn", d_pooled, states)
        d_attend = share * (d_share - (share * d_share).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnh->h", d_attend, states)
        d_states = share[:, :, None] * d_pooled + d_attend[:, :, None] * w["attend"]
        d_vectors = np.zeros_like(vectors)
        for k, side in enumerate("fb"):
            d_given = np.empty((*ids.shape, 3 * h), np.float32)
            d_fed = np.empty_like(d_given)
            back = np.zeros((ids.shape[1], h), np.float32)
            previous = np.empty((*ids.shape, h), np.float32)
            for t, before, gates, new, fed in reversed(kept[side]):
                reset, update = gates[:, :h], gates[:, h:]
                total = d_states[t, :, k * h : (k + 1) * h] + back
                d_new = total * (1 - update) * (1 - new * new)
                d_given[t, :, :h] = d_new * fed * reset * (1 - reset)
                d_given[t, :, h : 2 * h] = total * (before - new) * update * (1 - update)
                d_given[t, :, 2 * h :] = d_new
                d_fed[t] = d_given[t]
                d_fed[t, :, 2 * h :] *= reset
                back = total * update + d_fed[t] @ w[f"state_{side}"].T
                previous[t] = before
            grads[f"state_{side}"] = np.einsum("tnh,tng->hg", previous, d_fed, optimize=True)
            d_inputs = summed(d_given.reshape(-1, 3 * h), ids.ravel(), len(vectors))
            grads[f"bias_{side}"] = d_inputs.sum(axis=0)
            grads[f"in_{side}"] = vectors.T @ d_inputs
            d_vectors += d_inputs @ w[f"in_{side}"].T
        counts = np.diff(words.edges)
        spread = np.repeat(d_vectors[:-1] / np.maximum(counts, 1)[:, None], counts, axis=0)
        grads["embed"] = summed(spread, words.features, BUCKETS)
        return grads

    def fit(self, batches, rate: float = 0.01, decay: float = 0.1) -> None:
        """Adam with decaying weights over ``batches`` of (words, ids, labels, weight)."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, batch in enumerate(batches, 1):
            for name, grad in self.gradients(*batch).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad * grad - square[name])
                scale = rate / (1 - 0.9**step)
                self.weights[name] = self.weights[name] * np.float32(1 - rate * decay) - scale * mean[name] / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
