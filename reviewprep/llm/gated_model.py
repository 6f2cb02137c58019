"""A small gated recurrent language model in numpy, trained by truncated backpropagation.

The output softmax is factored: first the class of the next token, then the token within its class.
Tokens 0 to ``words`` - 1 are single words, in classes of equal size; each further token is a class of
rare words that only its own symbol stands for. The recurrent state runs on from window to window until
a document ends, so a whole document is scored however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


LEAST_STEPS, LEAST_LANES = 60, 32
LONGEST_LESSON = 1024


@dataclass(frozen=True)
class Shape:
    """``words`` is a multiple of ``per_class``; ``rare`` counts the rare-word symbols."""

    words: int = 1024
    per_class: int = 32
    rare: int = 32
    hidden: int = 16
    lanes: int = 256
    window: int = 32

    @property
    def start(self) -> int:
        """The token put before each document."""
        return self.words + self.rare

    @property
    def word_classes(self) -> int:
        return self.words // self.per_class

    def sizes(self) -> dict[str, tuple[int, ...]]:
        h, c = self.hidden, self.word_classes
        return {"inputs": (self.start + 1, 3 * h), "state": (h, 3 * h), "classes": (h, c + self.rare),
                "class_bias": (c + self.rare,), "members": (c, h, self.per_class), "member_bias": (c, self.per_class)}


def views(flat: np.ndarray, shape: Shape) -> dict[str, np.ndarray]:
    """The named parameters as views into one vector."""
    out, at = {}, 0
    for name, size in shape.sizes().items():
        n = int(np.prod(size))
        out[name] = flat[at:at + n].reshape(size)
        at += n
    return out


def initial(shape: Shape, counts: np.ndarray, seed: int = 42) -> np.ndarray:
    """Parameters that already give every token its relative frequency in ``counts``."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(sum(int(np.prod(s)) for s in shape.sizes().values()), dtype=np.float32)
    p = views(flat, shape)
    for name in ("inputs", "state"):
        p[name][:] = rng.normal(0, 0.3, p[name].shape)
    words = counts[:shape.words].reshape(shape.word_classes, shape.per_class)
    p["member_bias"][:] = np.log(np.maximum(words, 1e-6))
    total = np.concatenate([words.sum(axis=1), counts[shape.words:]])
    p["class_bias"][:] = np.log(np.maximum(total, 0.5) / max(total.sum(), 1))
    return flat


@dataclass
class Stream:
    """Documents laid end to end; ``doc`` numbers the document of each position."""

    inputs: np.ndarray
    targets: np.ndarray
    first: np.ndarray
    doc: np.ndarray

    @classmethod
    def of(cls, docs: list[np.ndarray], shape: Shape, longest: int | None = None) -> "Stream":
        """With ``longest`` the state starts anew after so many tokens of a document, which lets a long
        document spread over several lanes."""
        sizes = np.array([len(d) for d in docs], dtype=np.int64)
        targets = np.concatenate(docs).astype(np.int32) if docs else np.zeros(0, dtype=np.int32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        inputs = np.roll(targets, 1)
        inputs[starts] = shape.start
        first = np.zeros(len(targets), dtype=bool)
        first[starts] = True
        if longest:
            place = np.arange(len(targets)) - np.repeat(starts, sizes[sizes > 0])
            first |= place % longest == 0
        return cls(inputs, targets, first, np.repeat(np.arange(len(docs)), sizes))

    def windows(self, shape: Shape, lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions, inside), each window x lane. Lanes hold whole documents and get shorter from left
        to right, so a lane that has ended falls away."""
        starts = np.flatnonzero(self.first)
        if not len(starts):
            return
        lane = starts * lanes // len(self.targets)
        begin = starts[np.unique(lane, return_index=True)[1]]
        size = np.diff(np.append(begin, len(self.targets)))
        order = np.argsort(-size, kind="stable")
        begin, size = begin[order], size[order]
        for at in range(0, int(size[0]), shape.window):
            live = int(np.searchsorted(-size, -at, side="left"))
            step = at + np.arange(min(shape.window, int(size[0]) - at))[:, None]
            inside = step < size[:live]
            yield np.where(inside, begin[:live] + step, begin[:live]), inside


def _sigmoid(x: np.ndarray, out: np.ndarray) -> None:
    np.negative(x, out=out)
    np.exp(out, out=out)
    out += 1
    np.reciprocal(out, out=out)


class GatedModel:
    """``run`` yields log probabilities window by window, and trains in passing if ``rate`` is given.

    Arrays keep the lanes last, so that numpy's inner loops run over many documents at a time.
    """

    def __init__(self, shape: Shape, flat: np.ndarray):
        self.shape, self.flat = shape, flat.astype(np.float32)
        self.p = views(self.flat, shape)

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """The natural log probability of each document."""
        stream, out = Stream.of(docs, self.shape), np.zeros(len(docs))
        for at, inside, logp in self.run(stream):
            out += np.bincount(stream.doc[at[inside]], weights=logp[inside], minlength=len(docs))
        return out

    def train(self, docs: list[np.ndarray], rate: float) -> None:
        """One pass over ``docs``. Little text gets fewer lanes, so that it still makes some hundred steps."""
        stream = Stream.of(docs, self.shape, LONGEST_LESSON)
        lanes = len(stream.targets) // (self.shape.window * LEAST_STEPS)
        for _ in self.run(stream, rate, min(max(lanes, LEAST_LANES), self.shape.lanes)):
            pass

    def run(self, stream: Stream, rate: float | None = None, lanes: int | None = None):
        h, lanes = self.shape.hidden, lanes or self.shape.lanes
        state = np.zeros((h, lanes), dtype=np.float32)
        mean, square, step = np.zeros_like(self.flat), np.zeros_like(self.flat), 0
        for at, inside in stream.windows(self.shape, lanes):
            tape = self._forward(stream.inputs[at], ~stream.first[at], state[:, :at.shape[1]])
            state = tape["after"][-1]
            hidden = tape["after"].transpose(1, 0, 2).reshape(h, -1)
            grad = np.zeros_like(self.flat) if rate else None
            logp, back = self._outputs(hidden, stream.targets[at].ravel(), inside.ravel(), grad)
            if rate:
                self._backward(tape, back.reshape(h, *at.shape), stream.inputs[at], grad)
                grad /= max(int(inside.sum()), 1)
                step += 1
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                self.flat -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
            yield at, inside, logp.reshape(at.shape)

    def _forward(self, inputs: np.ndarray, going_on: np.ndarray, state: np.ndarray) -> dict[str, np.ndarray]:
        h, u = self.shape.hidden, self.p["state"].T
        steps, lanes = inputs.shape
        before, after, new, own = (np.empty((steps, h, lanes), dtype=np.float32) for _ in range(4))
        gates = np.empty((steps, 2 * h, lanes), dtype=np.float32)
        for t in range(steps):
            given = self.p["inputs"][inputs[t]].T
            np.multiply(state, going_on[t], out=before[t])
            passed = u @ before[t]
            _sigmoid(given[:2 * h] + passed[:2 * h], out=gates[t])
            own[t] = passed[2 * h:]
            np.tanh(given[2 * h:] + gates[t, :h] * own[t], out=new[t])
            state = np.add(new[t], gates[t, h:] * (before[t] - new[t]), out=after[t])
        return {"before": before, "after": after, "new": new, "own": own, "gates": gates, "going_on": going_on}

    def _outputs(self, hidden: np.ndarray, targets: np.ndarray, inside: np.ndarray, grad: np.ndarray | None):
        """Log probabilities of ``targets`` and, with ``grad``, the gradient for ``hidden``."""
        s, p, train = self.shape, self.p, grad is not None
        g = views(grad, s) if train else {}
        # A state lies within -1 and 1, so the weights bound every logit.
        safe = all(float(np.abs(p[a]).sum(axis=-2).max() + np.abs(p[b]).max()) < 60
                   for a, b in (("classes", "class_bias"), ("members", "member_bias")))
        word = targets < s.words
        cls = np.where(word, targets // s.per_class, s.word_classes + targets - s.words)
        logp, back = _softmax(p["classes"].T @ hidden + p["class_bias"][:, None], cls, train, safe)
        d = None
        if train:
            if not inside.all():
                back *= inside
            g["classes"][:], g["class_bias"][:] = hidden @ back.T, back.sum(axis=1)
            d = p["classes"] @ back
        # Words sorted by class, so that each class is one product of matrices.
        rows = np.flatnonzero(word & inside)
        rows = rows[np.argsort(cls[rows].astype(np.int16), kind="stable")]
        ends = np.searchsorted(cls[rows], np.arange(s.word_classes + 1))
        near, member = hidden[:, rows], targets[rows] % s.per_class
        more, d_near = np.empty(len(rows), dtype=np.float32), np.empty_like(near)
        for c in np.flatnonzero(np.diff(ends)):
            own = slice(ends[c], ends[c + 1])
            more[own], back = _softmax(p["members"][c].T @ near[:, own] + p["member_bias"][c][:, None],
                                       member[own], train, safe)
            if train:
                g["members"][c], g["member_bias"][c] = near[:, own] @ back.T, back.sum(axis=1)
                d_near[:, own] = p["members"][c] @ back
        logp[rows] += more
        if train:
            d[:, rows] += d_near
        return logp, d

    def _backward(self, tape: dict[str, np.ndarray], d_after: np.ndarray, inputs: np.ndarray, grad: np.ndarray) -> None:
        h, u = self.shape.hidden, self.p["state"]
        g = views(grad, self.shape)
        steps, lanes = inputs.shape
        d_given = np.empty((steps, lanes, 3 * h), dtype=np.float32)
        d_gates, carried = np.empty((3 * h, lanes), dtype=np.float32), 0
        for t in range(steps - 1, -1, -1):
            d = d_after[:, t] + carried
            reset, keep, new = tape["gates"][t, :h], tape["gates"][t, h:], tape["new"][t]
            d_new = np.multiply(d * (1 - keep), 1 - new * new, out=d_gates[2 * h:])
            d_gates[:h] = d_new * tape["own"][t] * reset * (1 - reset)
            d_gates[h:2 * h] = d * (tape["before"][t] - new) * keep * (1 - keep)
            d_given[t] = d_gates.T
            d_new *= reset
            g["state"] += tape["before"][t] @ d_gates.T
            carried = (d * keep + u @ d_gates) * tape["going_on"][t]
        order = np.argsort(inputs.ravel().astype(np.int16), kind="stable")
        tokens, first = np.unique(inputs.ravel()[order], return_index=True)
        g["inputs"][tokens] = np.add.reduceat(d_given.reshape(-1, 3 * h)[order], first, axis=0)


def _softmax(logits: np.ndarray, target: np.ndarray, train: bool, safe: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """For each column the log probability of its target, and the gradient of its negative. ``safe``: the
    logits are known to be so small that their exponentials can't overflow."""
    at = np.arange(logits.shape[1])
    if not safe:
        logits -= logits.max(axis=0)
    chosen = logits[target, at]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if train:
        logits /= total
        logits[target, at] -= 1
    return chosen - np.log(total), logits if train else None
