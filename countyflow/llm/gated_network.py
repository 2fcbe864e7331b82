"""A small gated recurrent language model in numpy.

The next word's class comes from a softmax over classes, the word from a softmax over its
class, so a step costs a few dozen words and not the vocabulary. Many texts are read side by
side; the state of each is carried from one window of words to the next, to its end.
"""

from __future__ import annotations

import numpy as np

WINDOW = 16
LANES = 1024
BLOCK = 256
SCORED = 1 << 16
SUREST = 60
LOG2_E = np.float32(np.log2(np.e))


def sigmoid(x: np.ndarray) -> None:
    """Computed in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5


def word_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Where each class of words begins, by descending count: equal shares of the counts' roots."""
    reached = np.cumsum(np.sqrt(counts))
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, classes) / classes)
    return np.unique(np.concatenate([[0], cuts, [len(counts)]]))


def start_parameters(counts: np.ndarray, bounds: np.ndarray, units: int, seed: int) -> dict[str, np.ndarray]:
    """A network that predicts each word by its share of all counts, whatever came before."""
    rng = np.random.default_rng(seed)
    share = np.log(counts / counts.sum())
    return {
        "read": rng.normal(0, 0.3, (len(counts), 3 * units)).astype(np.float32),
        "turn": rng.normal(0, 0.3, (units, 3 * units)).astype(np.float32),
        "class": np.zeros((len(bounds) - 1, units), np.float32),
        "class_share": np.log(np.add.reduceat(counts / counts.sum(), bounds[:-1])).astype(np.float32),
        "word": np.zeros((len(counts), units), np.float32),
        "word_share": share.astype(np.float32),
    }


class GatedNetwork:
    def __init__(self, parameters: dict[str, np.ndarray], bounds: np.ndarray):
        self.p, self.bounds = parameters, bounds
        self.class_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint16)
        self.units = parameters["turn"].shape[0]

    def step(self, last: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of each text after its word ``last``, with the gates that led to it.
        States and gates have a row for each unit and a column for each text."""
        u, turn = self.units, self.p["turn"].T
        read = np.ascontiguousarray(self.p["read"].take(last, axis=0).T)
        gates = turn[: 2 * u] @ state
        gates += read[: 2 * u]
        sigmoid(gates)
        keep, reset = gates[:u], gates[u:]
        fresh = turn[2 * u :] @ (reset * state)
        fresh += read[2 * u :]
        np.tanh(fresh, out=fresh)
        return fresh + keep * (state - fresh), keep, reset, fresh

    def log_shares(self, states: np.ndarray, words: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each word after each state; with ``slopes``, also adds up
        the gradients of the output layer and returns those of the states."""
        p, u, of = self.p, self.units, self.class_of[words]
        # rows of one class lie together, so that each softmax works on a small stretch of memory
        order = np.argsort(of, kind="stable")
        of, words, found = of[order].astype(np.int64), words[order], np.zeros(len(words), np.float32)
        cuts = np.searchsorted(of, np.arange(len(self.bounds)))
        # a unit that is always 1 brings in the shares
        on = np.ones((len(words), u + 1), np.float32)
        on[:, :u] = states.take(order, axis=0)
        # scores are logarithms to base 2, whose powers numpy finds sooner than those of e
        layers = {kind: np.concatenate([p[kind].T, p[kind + "_share"][None]]) * LOG2_E for kind in ("class", "word")}
        most = np.abs(on).max(axis=0, initial=0)[:u]
        steep = {kind: (most @ np.abs(layer[:u]) + layer[u]).max() > SUREST * LOG2_E for kind, layer in layers.items()}
        if slopes is not None:
            sums, back = {kind: np.zeros_like(layer) for kind, layer in layers.items()}, np.zeros((len(words), u), np.float32)

        def add(start: int, stop: int, kind: str, among: slice, places: np.ndarray) -> None:
            layer, width = layers[kind][:, among], among.stop - among.start
            ones, weights = np.ones((width, 1), np.float32), p[kind][among]
            for first in range(start, stop, BLOCK):
                own = slice(first, min(first + BLOCK, stop))
                shares, here = on[own] @ layer, np.arange(own.stop - own.start) * width + places[own]
                flat = shares.reshape(-1)
                if steep[kind]:
                    np.minimum(shares, SUREST * LOG2_E, out=shares)
                found[own] += flat[here]
                np.exp2(shares, out=shares)
                total = shares @ ones
                found[own] -= np.log2(total[:, 0])
                if slopes is not None:
                    # the gradient of each score is its share of the total, less 1 for the word that came
                    flat[here] -= total[:, 0]
                    sums[kind][:, among] += (on[own] / total).T @ shares
                    back[own] += (shares @ weights) / total

        add(0, len(words), "class", slice(0, len(self.bounds) - 1), of)
        places = words - self.bounds[of]
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.bounds) > 1)):
            add(cuts[k], cuts[k + 1], "word", slice(self.bounds[k], self.bounds[k + 1]), places)
        found /= LOG2_E
        placed = np.empty_like(order)
        placed[order] = np.arange(len(order))
        if slopes is None:
            return found[placed], None
        for kind, slope in sums.items():
            slopes |= {kind: np.ascontiguousarray(slope[:u].T), kind + "_share": slope[u]}
        return found[placed], back.take(placed, axis=0)

    def learn(self, stream: np.ndarray, rate: float) -> None:
        """One pass over texts laid end to end, each ended by word 0, by truncated
        backpropagation: gradients go back to the start of a window, the state goes on."""
        lanes = max(1, min(LANES, len(stream) // (4 * WINDOW)))
        length = -(-len(stream) // lanes)
        words = np.full(lanes * length, -1)
        words[: len(stream)] = stream
        words = np.ascontiguousarray(words.reshape(lanes, length).T)
        before = np.concatenate([np.zeros((1, lanes), np.int64), np.maximum(words[:-1], 0)])
        state, seen, u = np.zeros((self.units, lanes), np.float32), {k: np.full_like(v, 1.0) for k, v in self.p.items()}, self.units
        for at in range(0, length, WINDOW):
            now, last = words[at : at + WINDOW], before[at : at + WINDOW]
            there = np.flatnonzero(now >= 0)
            if not len(there):
                break
            going, kept, states = (last != 0).astype(np.float32), [], np.empty((len(now), lanes, u), np.float32)
            for t in range(len(now)):
                old = state * going[t]
                state, keep, reset, fresh = self.step(last[t], old)
                kept.append((old, keep, reset, fresh))
                states[t] = state.T
            slopes: dict[str, np.ndarray] = {}
            back = np.zeros((now.size, u), np.float32)
            back[there] = self.log_shares(states.reshape(-1, u).take(there, axis=0), now.take(there), slopes)[1]
            back = np.ascontiguousarray(back.reshape(len(now), lanes, u).transpose(0, 2, 1))
            turn, later, read = self.p["turn"], np.zeros((u, lanes), np.float32), np.empty((3 * u, len(now), lanes), np.float32)
            for t in range(len(now) - 1, -1, -1):
                old, keep, reset, fresh = kept[t]
                d = back[t] + later
                d_fresh = d * (1 - keep) * (1 - fresh * fresh)
                d_inner = turn[:, 2 * u :] @ d_fresh
                read[:u, t] = d * (old - fresh) * keep * (1 - keep)
                read[u : 2 * u, t] = d_inner * old * reset * (1 - reset)
                read[2 * u :, t] = d_fresh
                later = (d * keep + d_inner * reset + turn[:, : 2 * u] @ read[: 2 * u, t]) * going[t]
            read = read.reshape(3 * u, -1)
            olds, resets = (np.stack(x, axis=1).reshape(u, -1) for x in zip(*[(old, reset * old) for old, _, reset, _ in kept], strict=True))
            slopes["turn"] = np.concatenate([olds @ read[: 2 * u].T, resets @ read[2 * u :].T], axis=1)
            # of the words read, only those of this window have gradients
            own, place = np.unique(last.reshape(-1), return_inverse=True)
            slopes["read"] = np.stack([np.bincount(place, row, len(own)) for row in read], axis=1).astype(np.float32)
            for name, slope in slopes.items():
                part = name == "read"
                values, squares = (self.p[name][own], seen[name][own]) if part else (self.p[name], seen[name])
                slope /= len(now)
                squares += slope * slope
                slope *= rate
                slope /= np.sqrt(squares)
                values -= slope
                if part:
                    self.p[name][own], seen[name][own] = values, squares

    def score(self, texts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Natural log-probability of each whole text: words texts[at[i]:at[i + 1]], word 0 last."""
        lengths = np.diff(at)
        order = np.argsort(-lengths, kind="stable")
        out, start, lengths = np.zeros(len(order)), at[:-1][order], lengths[order]
        state, last = np.zeros((self.units, len(order)), np.float32), np.zeros(len(order), np.int64)
        states, words, rows, waiting = [], [], [], 0
        for t in range(int(lengths[0]) if len(lengths) else 0):
            open_ = int(np.searchsorted(-lengths, -t))  # texts longer than t come first
            state = self.step(last[:open_], state[:, :open_])[0]
            last = texts[start[:open_] + t]
            states.append(state.T)
            words.append(last)
            rows.append(order[:open_])
            waiting += open_
            if waiting >= SCORED or t + 1 == lengths[0]:
                found, _ = self.log_shares(np.concatenate(states), np.concatenate(words))
                out += np.bincount(np.concatenate(rows), found, len(out))
                states, words, rows, waiting = [], [], [], 0
        return out
