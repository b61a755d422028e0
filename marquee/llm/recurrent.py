"""A small gated recurrent language model in numpy.

The next symbol is predicted in two steps, its class and then the symbol within
the class, so that a prediction looks at two short lists instead of the whole
vocabulary. Symbols are numbered by frequency, and classes are ranges of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASSES, MEMBERS, HIDDEN = 32, 64, 24
SYMBOLS = CLASSES * MEMBERS
#: Steps between updates in training, and between likelihood sums in scoring.
WINDOW = 16
STREAMS = 64
#: Weights updated at a time, so that they stay in the processor's cache.
UPDATED = 1 << 14
#: Classes of at most this many targets in a window are worked on together.
BATCHED = 24
#: Documents that are scored side by side, the longest first.
TOGETHER = 512
#: States that scoring holds before it looks at their predictions.
HELD = 1 << 15
#: The symbol that ends a document and is read before its first word.
END = 0

Weights = dict[str, np.ndarray]


def initial_weights(frequency: np.ndarray, seed: int = 7) -> Weights:
    """Weights that predict every symbol with its overall frequency."""
    draw = np.random.default_rng(seed)
    shares = (frequency + 0.5).reshape(CLASSES, MEMBERS)
    return {
        "read": draw.normal(0, 0.1, (SYMBOLS, 3 * HIDDEN)).astype(np.float32),
        "turn": draw.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)).astype(np.float32),
        "classes": draw.normal(0, 0.05, (HIDDEN, CLASSES)).astype(np.float32),
        "class_bias": np.log(shares.sum(1) / shares.sum()).astype(np.float32),
        "members": draw.normal(0, 0.05, (CLASSES, HIDDEN, MEMBERS)).astype(np.float32),
        "member_bias": np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32),
    }


def _layout(weights: Weights) -> tuple[np.ndarray, Weights]:
    """A copy of the weights that lies in one flat array, and the weights as parts of it."""
    flat = np.concatenate([x.ravel() for x in weights.values()])
    pieces = np.split(flat, np.cumsum([x.size for x in weights.values()])[:-1])
    return flat, {name: piece.reshape(x.shape) for (name, x), piece in zip(weights.items(), pieces, strict=True)}


def _step(turn: np.ndarray, inputs: np.ndarray, state: np.ndarray, gates: np.ndarray, fresh: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Take in one symbol per column, given as its row of "read"; ``new`` becomes the new state.

    Fills in the gates (keep, recall) and the fresh state too, and returns the turned state.
    """
    turned = turn @ state
    np.add(inputs[: 2 * HIDDEN], turned[: 2 * HIDDEN], out=gates)
    np.negative(gates, out=gates)
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    np.multiply(gates[HIDDEN:], turned[2 * HIDDEN :], out=fresh)
    fresh += inputs[2 * HIDDEN :]
    np.tanh(fresh, out=fresh)
    np.subtract(state, fresh, out=new)
    new *= gates[:HIDDEN]
    new += fresh
    return turned[2 * HIDDEN :]


def _scores(weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """One column of scores per row of states, the greatest of which is 0."""
    scores = weights.T @ hidden.T
    scores += bias[:, None]
    scores -= scores.max(0)
    return scores


def _by_class(target: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """The order of targets by class, their places within it, and the range of each class that occurs."""
    order = np.argsort((target // MEMBERS).astype(np.uint8), kind="stable")
    ordered = target[order]
    bounds = np.searchsorted(ordered, np.arange(0, SYMBOLS + 1, MEMBERS)).tolist()
    return order, ordered % MEMBERS, [(k, a, b) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]


def _errors(scores: np.ndarray, wanted: np.ndarray, weight: np.float32) -> np.ndarray:
    """Gradients of the weighted losses by the scores, written over them."""
    np.exp(scores, out=scores)
    scores *= weight / scores.sum(0)
    scores[wanted, np.arange(len(wanted))] -= weight
    return scores


def _few_members(w: Weights, out: Weights, ranges: np.ndarray, rows: np.ndarray, member: np.ndarray, weight: np.float32, d_rows: np.ndarray) -> None:
    """Gradients within classes that have few targets each, for all of these classes together."""
    kinds, first, last = ranges.T
    at = first[:, None] + np.arange((last - first).max())
    real = at < last[:, None]
    at = np.minimum(at, last[:, None] - 1)
    own, members = rows[at], w["members"][kinds]
    scores = members.transpose(0, 2, 1) @ own.transpose(0, 2, 1)
    scores += w["member_bias"][kinds][:, :, None]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (weight * real / scores.sum(1))[:, None]
    group, place = np.nonzero(real)
    at = at[real]
    scores[group, member[at], place] -= weight
    out["members"][kinds] += (scores @ own).transpose(0, 2, 1)
    out["member_bias"][kinds] += scores.sum(2)
    d_rows[at] = (members @ scores).transpose(0, 2, 1)[real]


def _gradients(w: Weights, out: Weights, symbols: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Add to ``out`` the gradients of the mean loss over a window of streams, truncated at its start."""
    read, target = symbols[:-1], symbols[1:].ravel()
    steps, streams = read.shape
    weight = np.float32(1 / len(target))
    inputs, going = np.ascontiguousarray(w["read"][read].transpose(0, 2, 1)), (read != END).astype(np.float32)
    before, fresh, turned, hidden = np.empty((4, steps, HIDDEN, streams), np.float32)
    gates, turn = np.empty((steps, 2 * HIDDEN, streams), np.float32), np.ascontiguousarray(w["turn"].T)
    for k in range(steps):
        np.multiply(state, going[k], out=before[k])
        turned[k] = _step(turn, inputs[k], before[k], gates[k], fresh[k], hidden[k])
        state = hidden[k]
    rows = hidden.transpose(0, 2, 1).reshape(-1, HIDDEN)
    d_class = _errors(_scores(w["classes"], w["class_bias"], rows), target // MEMBERS, weight)
    out["classes"] += (d_class @ rows).T
    out["class_bias"] += d_class.sum(1)
    d_rows = (w["classes"] @ d_class).T
    order, member, ranges = _by_class(target)
    ordered, d_ordered = rows[order], np.empty_like(rows)
    for k, a, b in ranges:
        if b - a > BATCHED:
            own, members = ordered[a:b], w["members"][k]
            d_member = _errors(_scores(members, w["member_bias"][k], own), member[a:b], weight)
            out["members"][k] += (d_member @ own).T
            out["member_bias"][k] += d_member.sum(1)
            np.matmul(d_member.T, members.T, out=d_ordered[a:b])
    few = np.array([x for x in ranges if x[2] - x[1] <= BATCHED]).reshape(-1, 3)
    if len(few):
        _few_members(w, out, few, ordered, member, weight, d_ordered)
    d_ordered += d_rows[order]
    d_rows[order] = d_ordered
    d_hidden = np.ascontiguousarray(d_rows.reshape(steps, streams, HIDDEN).transpose(0, 2, 1))
    # How a change of the new state reaches the gates and the fresh state, for all steps together.
    keep, recall = gates[:, :HIDDEN], gates[:, HIDDEN:]
    to_fresh = (1 - keep) * (1 - fresh * fresh)
    to_all = np.concatenate([(before - fresh) * keep * (1 - keep), turned * recall * (1 - recall) * to_fresh, to_fresh * recall], 1)
    to_all = to_all.reshape(steps, 3, HIDDEN, streams)
    d_turned = np.empty_like(to_all)
    carried = np.zeros_like(state)
    for k in range(steps - 1, -1, -1):
        carry = d_hidden[k]
        carry += carried
        np.multiply(to_all[k], carry, out=d_turned[k])
        np.multiply(carry, keep[k], out=carried)
        carried += w["turn"] @ d_turned[k].reshape(3 * HIDDEN, streams)
        carried *= going[k]
    out["turn"] += np.matmul(before, d_turned.reshape(steps, 3 * HIDDEN, streams).transpose(0, 2, 1)).sum(0)
    np.multiply(d_hidden, to_fresh, out=d_turned[:, 2])
    cells = read[:, None] * (3 * HIDDEN) + np.arange(3 * HIDDEN)[:, None]
    np.add.at(out["read"].reshape(-1), cells.ravel(), d_turned.ravel())
    return state


def train(weights: Weights, symbols: np.ndarray, rate: float = 0.01) -> Weights:
    """One pass of truncated backpropagation over documents laid end to end (Adam steps).

    They are read in up to STREAMS streams side by side. Every symbol is predicted; the
    last stream is filled up from the beginning.
    """
    flat, w = _layout(weights)
    if not len(symbols):
        return w
    count = min(STREAMS, -(-len(symbols) // WINDOW))
    length = -(-len(symbols) // count)
    filled = np.append(END, np.resize(symbols, count * length))
    streams = np.stack([filled[k * length : (k + 1) * length + 1] for k in range(count)], 1)
    gradient, found = _layout({name: np.zeros_like(x) for name, x in w.items()})
    mean, square = np.zeros((2, len(flat)), np.float32)
    state = np.zeros((HIDDEN, count), np.float32)
    updates = -(-length // WINDOW)
    for k in range(updates):
        state = _gradients(w, found, streams[k * WINDOW : (k + 1) * WINDOW + 1], state)
        step = rate * (1 - k / updates) * (1 - 0.99 ** (k + 1)) ** 0.5 / (1 - 0.9 ** (k + 1))
        for a in range(0, len(flat), UPDATED):
            _update(*(x[a : a + UPDATED] for x in (flat, gradient, mean, square)), step)
    return w


def _update(weights: np.ndarray, change: np.ndarray, mean: np.ndarray, square: np.ndarray, step: float) -> None:
    """An Adam step in place; ``change`` is used up and 0 afterwards.

    ``mean`` holds ten times the running mean, and ``square`` a hundred times that of the squares.
    """
    mean *= 0.9
    mean += change
    change *= change
    square *= 0.99
    square += change
    np.sqrt(square, out=change)
    change += 1e-5
    np.divide(mean, change, out=change)
    change *= step
    weights -= change
    change[:] = 0


def _pick_logs(scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log-share of the wanted row of each column; the scores are written over."""
    own = scores[wanted, np.arange(len(wanted))]
    return own - np.log(np.exp(scores, out=scores).sum(0))


def _target_logs(w: Weights, hidden: np.ndarray, target: np.ndarray) -> np.ndarray:
    logs = _pick_logs(_scores(w["classes"], w["class_bias"], hidden), target // MEMBERS)
    order, member, ranges = _by_class(target)
    ordered = hidden[order]
    for k, a, b in ranges:
        logs[order[a:b]] += _pick_logs(_scores(w["members"][k], w["member_bias"][k], ordered[a:b]), member[a:b])
    return logs


def log_likelihoods(w: Weights, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log-probability of every document, each of which ends with END.

    Documents of like length are read side by side, window by window. The state at the end of a
    window is where the next one goes on, so no document is cut.
    """
    order = np.argsort(-sizes, kind="stable")
    begins = np.cumsum(sizes) - sizes
    result = np.zeros(len(sizes))
    for a in range(0, len(sizes), TOGETHER):
        own = order[a : a + TOGETHER]
        for hidden, target, rows in _windows(w, symbols, begins[own], sizes[own]):
            result[own] += np.bincount(rows, _target_logs(w, hidden, target), len(own))
    return result


def _windows(w: Weights, symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """States before each symbol, the symbols and their documents, a bounded number at a time."""
    state = np.zeros((HIDDEN, len(lengths)), np.float32)
    read = np.full(len(lengths), END)
    held: list[tuple[np.ndarray, ...]] = []
    count = 0
    alive = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), "left")
    turn = np.ascontiguousarray(w["turn"].T)
    for step, n in enumerate(alive.tolist()):
        new, fresh, gates = np.empty((HIDDEN, n), np.float32), np.empty((HIDDEN, n), np.float32), np.empty((2 * HIDDEN, n), np.float32)
        _step(turn, w["read"][read[:n]].T, state[:, :n], gates, fresh, new)
        target = symbols[begins[:n] + step]
        read[:n], state = target, new
        held.append((new.T, target, np.arange(n)))
        count += n
        if count > HELD:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))
