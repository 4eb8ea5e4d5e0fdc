"""A gated recurrent network over symbols, with a class-factored softmax, in NumPy.

Many streams of symbols are read side by side. Each stream may hold several
documents; the state starts anew after an end symbol. Training goes back through
one window of steps at a time (truncated backpropagation) while the state is
carried on, so the network also learns from what lies before the window.
Symbol ``s`` is member ``s % members`` of class ``s // members``.
"""

from __future__ import annotations

import heapq

import numpy as np

END = 0
SHAPES = {"embed": (1024, 16), "feed": (16, 72), "loop": (24, 72), "shift": (72,),
          "to_class": (24, 32), "class_shift": (32,), "to_member": (32, 24, 32), "member_shift": (32, 32)}


def new_network(seed: int = 1) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    return {name: (np.zeros(shape) if "shift" in name else draw.normal(0, 0.15, shape)).astype(np.float32)
            for name, shape in SHAPES.items()}


def pack(net: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([net[name].ravel() for name in SHAPES])


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    cuts = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, cuts))}


def _steps(net: dict, read: np.ndarray, state: np.ndarray, keep: bool = False):
    """States after each step for the symbols ``read`` (steps, streams), and what training needs.

    States lie with one row per unit and one column per stream, so that every gate is one
    block of memory.
    """
    h = state.shape[0]
    states, kept = np.empty((len(read), *state.shape), state.dtype), []
    half = np.repeat(np.array([0.5, 0.5, 1], state.dtype), h)[:, None]  # the logistic function by way of tanh
    embedded = net["embed"][read]
    fed = (half * net["feed"].T) @ embedded.transpose(0, 2, 1)
    fed += half * net["shift"][:, None]
    alive = (read != END).astype(np.float32)
    loop = half * net["loop"].T
    for t in range(len(read)):
        before = state * alive[t]
        looped = loop @ before
        both = fed[t, :2 * h] + looped[:2 * h]
        np.tanh(both, out=both)
        both += 1
        both *= 0.5
        new = both[h:] * looped[2 * h:]
        new += fed[t, 2 * h:]
        np.tanh(new, out=new)
        state = np.subtract(new, before, out=states[t])
        state *= both[:h]
        state += before
        if keep:
            kept.append((before, looped[2 * h:], both, new))
    return states, state, alive, embedded, kept


def _soft(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per column, the logarithm of the chosen share; ``scores`` become exponentials, returned with their sums."""
    np.minimum(scores, 60, out=scores)
    np.maximum(scores, -60, out=scores)
    at = scores[chosen, np.arange(len(chosen))]
    np.exp(scores, out=scores)
    total = np.ones(len(scores), scores.dtype) @ scores
    return at - np.log(total), total


def _choose(net: dict, states: np.ndarray, target: np.ndarray, grad: dict | None = None):
    """Log-probabilities of ``target`` after ``states``, one column each; with ``grad``, also the slopes."""
    classes, _, members = net["to_member"].shape
    order = np.argsort((target // members).astype(np.int16), kind="stable")
    states = states.take(order, axis=1)
    group, member = np.divmod(target[order], members)
    places = np.arange(len(target))
    scores = net["to_class"].T @ states
    scores += net["class_shift"][:, None]
    logs, total = _soft(scores, group)
    back = None
    if grad is not None:
        scores /= -total
        scores[group, places] += 1
        grad["to_class"] += states @ scores.T
        grad["class_shift"] += scores.sum(axis=1)
        back = net["to_class"] @ scores
    cuts = np.searchsorted(group, np.arange(classes + 1)).tolist()
    for c, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b:
            continue
        scores = net["to_member"][c].T @ states[:, a:b]
        scores += net["member_shift"][c][:, None]
        more, total = _soft(scores, member[a:b])
        logs[a:b] += more
        if grad is not None:
            scores /= -total
            scores[member[a:b], places[:b - a]] += 1
            grad["to_member"][c] += states[:, a:b] @ scores.T
            grad["member_shift"][c] += scores.sum(axis=1)
            back[:, a:b] += net["to_member"][c] @ scores
    place = np.empty_like(order)
    place[order] = places
    return logs[place], None if back is None else back.take(place, axis=1)


def _columns(states: np.ndarray) -> np.ndarray:
    """States of all steps and streams, one column each."""
    return states.transpose(1, 0, 2).reshape(states.shape[1], -1)


def window_slopes(net: dict, read: np.ndarray, target: np.ndarray, state: np.ndarray):
    """Log-likelihood of one window, its slope in every weight, and the state after it."""
    h = state.shape[0]
    states, last, alive, embedded, kept = _steps(net, read, state, keep=True)
    grad = {name: np.zeros_like(w) for name, w in net.items()}
    logs, out = _choose(net, _columns(states), target.ravel(), grad)
    out = out.reshape(h, *read.shape)
    fed = np.empty((len(read), 3 * h, read.shape[1]), state.dtype)
    back = np.zeros_like(state)
    for t in range(len(read) - 1, -1, -1):
        before, into, both, new = kept[t]
        update, reset = both[:h], both[h:]
        back += out[:, t]
        inner = back * update
        rest = back - inner
        slope = fed[t]
        np.multiply(rest, new - before, out=slope[:h])
        slope[:h] *= update
        inner *= 1 - new * new
        slope[2 * h:] = inner
        looped = slope.copy()
        looped[2 * h:] *= reset
        np.multiply(looped[2 * h:], into, out=slope[h:2 * h])
        slope[h:2 * h] *= 1 - reset
        looped[h:2 * h] = slope[h:2 * h]
        grad["loop"] += before @ looped.T
        back = net["loop"] @ looped
        back += rest
        back *= alive[t]
    grad["shift"] = fed.sum(axis=(0, 2))
    grad["feed"] = (fed @ embedded).sum(axis=0).T
    symbols = read.ravel()
    order = np.argsort(symbols.astype(np.int16), kind="stable")
    seen, starts = np.unique(symbols[order], return_index=True)
    grad["embed"][seen] = np.add.reduceat(_columns(net["feed"] @ fed).T[order], starts, axis=0)
    return float(logs.sum()), grad, last


def train(net: dict, symbols: np.ndarray, streams: int = 256, window: int = 32, rate: float = 2e-3,
          passes: int = 1) -> dict[str, np.ndarray]:
    """Fit the network to a text of documents that each end with ``END``, by one Adam step a window."""
    streams = max(1, min(streams, len(symbols) // window))
    length = len(symbols) // streams
    if not length:
        return net
    rest = symbols[streams * length:]  # a shorter last stream, read after the others
    weights = pack(net)
    m, v, step = np.zeros_like(weights), np.zeros_like(weights), 0
    before = np.concatenate([[END], symbols[:-1]])
    whole = [a[:streams * length].reshape(streams, length).T for a in (before, symbols)]
    for _ in range(passes):
        for read, target in (whole, (before[len(symbols) - len(rest):, None], rest[:, None])):
            state = np.zeros((net["loop"].shape[0], read.shape[1]), np.float32)
            for t in range(0, len(read), window):
                x, y = read[t:t + window], target[t:t + window]
                _, grad, state = window_slopes(unpack(weights), x, y, state)
                slope, step = pack(grad) / (window * streams), step + 1
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                weights = weights + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return unpack(weights)


def log_probabilities(net: dict, symbols: np.ndarray, starts: np.ndarray, streams: int = 512,
                      window: int = 64) -> np.ndarray:
    """Natural log-probability of every symbol given all before it in its document.

    Documents begin at ``starts`` and end with ``END``. They are dealt out to streams of
    about equal length; each is read from its first symbol to its last.
    """
    out = np.zeros(len(symbols), np.float32)
    lengths = np.diff(np.append(starts, len(symbols)))
    streams = max(1, min(streams, len(starts)))
    dealt, heap = [[] for _ in range(streams)], [(0, i) for i in range(streams)]
    for d in np.argsort(-lengths, kind="stable"):
        load, i = heapq.heappop(heap)
        dealt[i].append(np.arange(starts[d], starts[d] + lengths[d]))
        heapq.heappush(heap, (load + int(lengths[d]), i))
    places = sorted((np.concatenate(p) for p in dealt if p), key=len, reverse=True)
    sizes = np.array([len(p) for p in places])
    before = np.concatenate([[END], symbols[:-1]])
    state = np.zeros((net["loop"].shape[0], len(places)), np.float32)
    for t in range(0, int(sizes.max(initial=0)), window):
        active = int((sizes > t).sum())
        at = np.full((active, window), -1)
        for i in range(active):
            part = places[i][t:t + window]
            at[i, :len(part)] = part
        at = at[:, :min(window, int(sizes[0]) - t)].T
        real = at.ravel() >= 0
        states, state, *_ = _steps(net, before[at], state[:, :active])
        logs, _ = _choose(net, _columns(states)[:, real], symbols[at.ravel()[real]])
        out[at.ravel()[real]] = logs
    return out
