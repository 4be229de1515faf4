"""A range coder for token ids that predicts each id from the ids before it.

Three predictors share the code space of a block. Order 2 guesses the id that last followed the two ids before,
order 1 the one that last followed the single id before; order 0 gives every id a probability by how often the
block has ids near it. How often each of them is right is counted per block and stored, in one byte each, ahead of
its code. Guesses are learned alike by encoder and decoder, so they are not stored.

Each block stands alone. Many blocks run in step as the lanes of numpy arrays, the longest first, and the range
coder takes `WAYS` neighbouring ids of a block at once, each by a code of its own, so that an id costs few passes.
"""

from __future__ import annotations

import numpy as np

#: Separate codes of a block, and bits of the scale of probabilities.
WAYS, SCALE = 4, 12
_FULL, _LEAST = np.uint64(2**64 - 1), np.uint64(1 << 32)
_WORD, _SCALE = np.uint64(32), np.uint64(SCALE)
_ORDER1, _ORDER2 = 11, 12  # bits of a lane's table sizes
_LANE = (1 << _ORDER1) + (1 << _ORDER2)
_STRIDE = 64  # steps whose contexts the encoder works out together
_SPLIT = 3  # bits of an id below its highest that tell ranges apart


def _ranges(vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges of ids that order 0 counts, after the symbols 0 and 1 for guesses that held: each id's range, and
    each symbol's first id and bits that tell the range's ids apart."""
    if vocabulary > 1 << 17:
        raise ValueError(f"ids must be below {1 << 17}")
    ids = np.arange(vocabulary)
    bits = np.maximum(np.frexp(ids)[1] - 1 - _SPLIT, 0)
    first, named = np.unique(ids >> bits << bits, return_inverse=True)
    return (named + 2).astype(np.uint8), np.concatenate([[0, 0], first]).astype(np.uint32), np.concatenate([[0, 0], bits[first]]).astype(np.uint64)


def _bounds(shares: np.ndarray) -> np.ndarray:
    """Where each symbol's part of the scale starts in every block, with the end last, from its stored shares."""
    shares = shares.astype(np.int64)
    used = shares > 0
    parts = used + shares * ((1 << SCALE) - used.sum(1, keepdims=True)) // np.maximum(shares.sum(1, keepdims=True), 1)
    parts[np.arange(len(parts)), shares.argmax(1)] += (1 << SCALE) - parts.sum(1)
    return np.concatenate([np.zeros((len(parts), 1), np.int64), np.cumsum(parts, axis=1)], axis=1).astype(np.uint64)


class _Followers:
    """The id that last followed each context, in every block."""

    def __init__(self, lanes: int, vocabulary: int):
        self.ids = np.zeros(lanes * _LANE, np.uint16 if vocabulary <= 1 << 16 else np.uint32)  # small, for the sake of caches
        self.base = np.arange(lanes) * _LANE + np.array([[0], [1 << _ORDER1]])

    def places(self, last: np.ndarray, older: np.ndarray) -> np.ndarray:
        """Where the followers of order 1 and 2 lie after the ids `last` and, before them, `older`."""
        one = last * np.uint32(2654435761)
        two = (one ^ (older * np.uint32(2246822519))) * np.uint32(3266489917)
        at = np.empty((2, *last.shape), np.int64)
        np.add(one >> np.uint32(32 - _ORDER1), self.base[0, :last.shape[-1]], out=at[0])
        np.add(two >> np.uint32(32 - _ORDER2), self.base[1, :last.shape[-1]], out=at[1])
        return at


def _order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes from the longest block to the shortest, and how many run at each step, for whole groups of steps."""
    order = np.argsort(-lengths, kind="stable")
    steps = -(-int(lengths.max(initial=0)) // WAYS) * WAYS
    return order, np.searchsorted(-lengths[order], -np.arange(steps), side="left")


def _symbols(steps: np.ndarray, running: np.ndarray, range_of: np.ndarray) -> np.ndarray:
    """For each id the predictor that held, order 2 before order 1, or else its range."""
    followers = _Followers(steps.shape[1], len(range_of))
    symbols = np.zeros((len(running), steps.shape[1]), np.uint8)
    for first in range(0, len(running), _STRIDE):
        some = running[first:first + _STRIDE].tolist()
        last, most = first + len(some), some[0]
        ids = steps[first + 2:last + 2, :most]
        places = followers.places(steps[first + 1:last + 1, :most], steps[first:last, :most])
        guesses = np.zeros(places.shape, followers.ids.dtype)
        for t, n in enumerate(some):
            here = places[:, t, :n]
            guesses[:, t, :n] = followers.ids.take(here, mode="clip")
            followers.ids[here] = ids[t, :n]
        found = range_of.take(ids)
        found[guesses[0] == ids] = 1
        found[guesses[1] == ids] = 0
        symbols[first:last, :most] = found
    return symbols


def encode(blocks: list[np.ndarray], vocabulary: int) -> list[bytes]:
    """The code of each block of ids."""
    lengths, lanes = np.array([len(b) for b in blocks], dtype=np.int64), len(blocks)
    order, running = _order(lengths)
    if not len(running):
        return [b""] * lanes
    steps = np.zeros((len(running) + 2, lanes), dtype=np.uint32)  # after two rows of zeros
    for lane, block in enumerate(order.tolist()):
        steps[2:lengths[block] + 2, lane] = blocks[block]
    range_of, first, bits = _ranges(vocabulary)
    symbols = _symbols(steps, running, range_of)
    size = len(first)
    inside = np.arange(len(running))[:, None] < lengths[order]
    counts = np.bincount((symbols + np.arange(lanes) * size).reshape(-1), minlength=lanes * size).reshape(lanes, size)
    counts[:, 0] -= len(running) - lengths[order]  # steps behind a block's end
    shares = -(-counts * 255 // np.maximum(counts.max(1, keepdims=True), 1))
    bounds = _bounds(shares)
    flat, base = bounds.reshape(-1), np.arange(lanes) * (size + 1)
    low, width = np.zeros((WAYS, lanes), np.uint64), np.full((WAYS, lanes), _FULL)
    words = np.zeros((len(running) + 2 * WAYS, lanes), np.uint32)
    sent, carried = np.zeros(words.shape, bool), np.zeros(words.shape, bool)
    for t in range(0, len(running), WAYS):
        n, rows = running[t], slice(t, t + WAYS)
        symbol, real = symbols[rows, :n], inside[rows, :n]
        at = symbol + base[:n]
        start, more = flat.take(at, mode="clip"), bits.take(symbol, mode="clip")
        step = width[:, :n] >> _SCALE
        span = step * (flat.take(at + 1, mode="clip") - start) >> more
        rest = np.where(symbol > 1, steps[t + 2:t + 2 + WAYS, :n] - first.take(symbol, mode="clip"), np.uint32(0))
        add = step * start + span * rest
        if not real.all():  # behind a block's end nothing changes
            add, span = np.where(real, add, np.uint64(0)), np.where(real, span, width[:, :n])
        now = low[:, :n] + add
        carried[rows, :n] = now < add
        words[rows, :n] = now >> _WORD
        sent[rows, :n] = small = span < _LEAST
        shift = small * _WORD
        low[:, :n], width[:, :n] = now << shift, span << shift
    words[-2 * WAYS:-WAYS], words[-WAYS:], sent[-2 * WAYS:] = low >> _WORD, low & (_LEAST - np.uint64(1)), True
    # From steps to codes: lane by lane, and within it way by way.
    words, sent, carried = (a.reshape(-1, WAYS, lanes).transpose(2, 1, 0).reshape(lanes * WAYS, -1) for a in (words, sent, carried))
    sizes = sent.sum(1)
    code, late = words[sent].astype(np.int64), np.flatnonzero(carried)
    np.add.at(code, np.cumsum(sent, dtype=np.int32)[late] - sent.reshape(-1)[late] - 1, 1)
    while (over := np.flatnonzero(code >> 32)).size:  # carries run on to the words before
        code[over] -= 1 << 32
        code[over - 1] += 1
    code, ends = code.astype("<u4"), np.cumsum(sizes.reshape(lanes, WAYS).sum(1)).tolist()
    sizes, shares, codes = sizes.astype("<u2").reshape(lanes, WAYS), shares.astype(np.uint8), [b""] * lanes
    for lane, block in enumerate(order.tolist()):
        if lengths[block]:
            codes[block] = shares[lane].tobytes() + sizes[lane].tobytes() + code[ends[lane - 1] if lane else 0:ends[lane]].tobytes()
    return codes


def decode(codes: list[bytes], lengths: np.ndarray, vocabulary: int) -> list[np.ndarray]:
    """The ids of each block, given how many it has."""
    order, running = _order(lengths)
    order = order[:running[0] if len(running) else 0]  # without empty blocks
    lanes, ids = len(order), [np.zeros(0, np.uint32)] * len(codes)
    if not lanes:
        return ids
    _, first, bits = _ranges(vocabulary)
    size = len(first)
    head = size + 2 * WAYS
    bounds = _bounds(np.stack([np.frombuffer(codes[b], np.uint8, size) for b in order.tolist()]))
    sizes = np.stack([np.frombuffer(codes[b], "<u2", WAYS, size) for b in order.tolist()]).astype(np.int64)
    words = np.frombuffer(b"".join([codes[b][head:] for b in order.tolist()]) + bytes(8), "<u4")
    at = (np.cumsum(sizes) - sizes.reshape(-1)).reshape(lanes, WAYS).T + 2
    value = (words.take(at - 2).astype(np.uint64) << _WORD) | words.take(at - 1)  # the code less the encoder's low end
    width = np.full((WAYS, lanes), _FULL)
    named = np.repeat(np.tile(np.arange(size, dtype=np.uint8), lanes), np.diff(bounds.astype(np.int64)).reshape(-1))
    flat, base, scale = bounds.reshape(-1), np.arange(lanes) * (size + 1), np.arange(lanes) << SCALE
    top = np.uint64((1 << SCALE) - 1)
    symbols, steps = np.zeros((len(running), lanes), np.uint8), np.zeros((len(running) + 2, lanes), np.uint32)
    for t in range(0, len(running), WAYS):
        n = running[t]
        step, now = width[:, :n] >> _SCALE, value[:, :n]
        symbol = named.take(np.minimum(now // step, top).astype(np.int64) + scale[:n])
        place = symbol + base[:n]
        start = flat.take(place, mode="clip")
        span = step * (flat.take(place + 1, mode="clip") - start) >> bits.take(symbol, mode="clip")
        now = now - step * start
        rest = now // span
        now -= span * rest
        symbols[t:t + WAYS, :n] = symbol
        steps[t + 2:t + 2 + WAYS, :n] = first.take(symbol, mode="clip") + rest.astype(np.uint32)
        small = span < _LEAST
        shift = small * _WORD
        value[:, :n] = (now << shift) | (words.take(at[:, :n], mode="clip") * small)
        width[:, :n] = span << shift
        at[:, :n] += small
    followers = _Followers(lanes, vocabulary)
    for t, n in enumerate(running.tolist()):
        here, found, symbol = followers.places(steps[t + 1, :n], steps[t, :n]), steps[t + 2, :n], symbols[t, :n]
        guesses = followers.ids.take(here, mode="clip")
        np.copyto(found, guesses[0], where=symbol == 1)
        np.copyto(found, guesses[1], where=symbol == 0)
        followers.ids[here] = found
    for lane, block in enumerate(order.tolist()):
        ids[block] = steps[2:lengths[block] + 2, lane].copy()
    return ids
