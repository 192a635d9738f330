"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks of a fixed number of ids. Each block starts from an empty model and carries
its own checksum, so any block decodes alone. Within a block every id is predicted by

* order 2: the id that last followed the same two ids,
* order 1: the id that last followed the same id,
* order 0: how often each id has come so far, refreshed every so often,

and the three are mixed by how often each was right when they were as sure as they are now. The mixture
splits the coder's range; ids that are new to the block are listed beside the code in order of appearance.

Blocks are independent, so a whole group of them is coded in step, one id of every
block at a time, as NumPy arrays with one lane per block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
_PAIRS = 2048
_MASS_BITS, _ROOM_BITS = 12, 13
_MASS, _ROOM = 1 << _MASS_BITS, 1 << _ROOM_BITS
_TOTAL_BITS = np.uint64(_MASS_BITS + _ROOM_BITS)
_TOP, _LOW, _SHIFT, _DIGIT = np.uint64(1 << 32), np.uint64((1 << 32) - 1), np.uint64(16), np.uint64(32)
_HEAD = struct.Struct("<IIII")
#: What an id turned out to be: as order 2 said, as order 1 said, known to order 0, new to the block, or seen since the refresh.
_BY_2, _BY_1, _BY_0, _NEW, _RECENT = range(5)
#: They add up to the whole mass and always will: what one outcome gains, the others give.
_START_WEIGHTS = (400, 300, 1300, 1500, 596)


class _Mixer:
    """The model of every lane; ids are numbered in order of first appearance within the block."""

    def __init__(self, lanes: int, decoding: bool):
        self.lanes = np.arange(lanes)
        self.known = np.zeros(lanes, np.int64)
        self.refreshed = np.zeros(lanes, np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        #: Per lane and context the id that followed and, in the two low bits, how sure that is; 0 is none.
        self.order = [np.zeros(lanes * n, np.int16) for n in (_PAIRS, BLOCK)]
        self.counts = np.zeros(lanes * BLOCK, np.int16)
        self.edges = np.zeros((lanes, BLOCK + 1), np.int16)
        self.slots = np.zeros((lanes, _ROOM), np.int16) if decoding else None
        self.weights = [np.full(lanes * 16, w, np.int64) for w in _START_WEIGHTS]

    def refresh(self, n: int, seen: int) -> None:
        """Turn the counts of the first ``n`` lanes into order-0 intervals."""
        width = int(self.known[:n].max())
        held = np.arange(width) < self.known[:n, None]
        size = np.where(held, 1 + self.counts.reshape(-1, BLOCK)[:n, :width].astype(np.int64) * (_ROOM - width) // seen, 0)
        size[:, 0] += _ROOM - size.sum(axis=1)
        self.edges[:n, 1:width + 1] = np.cumsum(size, axis=1)
        self.refreshed[:n] = self.known[:n]
        if self.slots is not None:
            self.slots[:n] = np.repeat(np.tile(np.arange(width, dtype=np.int16), n), size.ravel()).reshape(n, _ROOM)

    def predict(self, n: int) -> None:
        """Mix the predictions for the next id of the first ``n`` lanes into five intervals."""
        lanes, last = self.lanes[:n], self.last[:n]
        self.at = (lanes * _PAIRS + ((self.before[:n] * 2477 + last * 31) & (_PAIRS - 1)), lanes * BLOCK + last)
        held = [t.take(i) for t, i in zip(self.order, self.at)]
        self.said = [(h >> 2) - (h == 0) for h in held]
        self.trust = [h & 3 for h in held]
        self.row = lanes * 16 + self.trust[0] * 4 + self.trust[1]
        self.mass, self.upto = np.empty((5, n), np.int64), np.empty((5, n), np.int64)
        for k, w in enumerate(self.weights):
            w.take(self.row, out=self.mass[k], mode="clip")
            np.add(self.upto[k - 1] if k else 0, self.mass[k], out=self.upto[k])

    def interval(self, n: int, kind: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of an outcome within the whole range."""
        chosen = kind * n + self.lanes[:n]
        mass = self.mass.take(chosen)
        start = (self.upto.take(chosen) - mass) << _ROOM_BITS
        size = mass << _ROOM_BITS
        i = np.flatnonzero(kind == _BY_0)
        low = self.edges[i, slot[i]].astype(np.int64)
        start[i] += mass[i] * low
        size[i] = mass[i] * (self.edges[i, slot[i] + 1] - low)
        i = np.flatnonzero(kind == _RECENT)
        if len(i):
            each = _ROOM // (self.known[i] - self.refreshed[i])
            start[i] += mass[i] * each * (slot[i] - self.refreshed[i])
            size[i] = mass[i] * each
        return start.astype(np.uint64), size.astype(np.uint64)

    def learn(self, n: int, kind: np.ndarray, slot: np.ndarray, step: int) -> None:
        """Take in the id that came."""
        given = self.mass >> 5
        self.mass -= given
        self.mass.ravel()[kind * n + self.lanes[:n]] += given[0] + given[1] + given[2] + given[3] + given[4]
        for w, mass in zip(self.weights, self.mass):
            w[self.row] = mass
        for table, at, said, trust in zip(self.order, self.at, self.said, self.trust):
            right = said == slot
            keep = right | (trust > 1)
            sure = np.where(right, np.minimum(trust + 1, 3), np.maximum(trust - 1, 1))
            table[at] = (np.where(keep, said, slot) << 2) | sure
        self.counts[self.lanes[:n] * BLOCK + slot] += 1
        self.known[:n] = np.maximum(self.known[:n], slot + 1)
        self.before[:n] = self.last[:n]
        self.last[:n] = slot
        step += 1
        if step % 512 == 0 or (step >= 16 and step & (step - 1) == 0):
            self.refresh(n, step)


def _active(lengths: np.ndarray, step: int) -> int:
    """Lanes still running; only the last block of a group may be shorter."""
    return len(lengths) - (step >= lengths[-1])


def encode(ids: np.ndarray) -> bytes:
    """Code a sequence of ids below 2^32 as blocks: their heads, then new ids, then code."""
    ids = np.asarray(ids, dtype=np.uint32)
    parts = [ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK)]
    if not parts:
        return b""
    lengths = np.array([len(p) for p in parts])
    slots = np.zeros((len(parts), BLOCK), np.int64)
    fresh = []
    for lane, part in enumerate(parts):
        values, first, inverse = np.unique(part, return_index=True, return_inverse=True)
        order = np.argsort(first)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        slots[lane, :len(part)] = rank[inverse]
        fresh.append(values[order])
    lanes = len(parts)
    model = _Mixer(lanes, decoding=False)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 48, np.uint64)
    digits, at = np.zeros((lanes, 2 * BLOCK + 4), np.uint32), np.zeros(lanes, np.int64)

    def emit(i):
        digits[i, at[i]] = low[i] >> _DIGIT
        at[i] += 1
        low[i] = (low[i] & _LOW) << _SHIFT

    for step in range(int(lengths[0])):
        n = _active(lengths, step)
        slot = slots[:n, step]
        model.predict(n)
        kind = np.where(slot < model.refreshed[:n], _BY_0, np.where(slot < model.known[:n], _RECENT, _NEW))
        kind = np.where(model.said[0] == slot, _BY_2, np.where(model.said[1] == slot, _BY_1, kind))
        start, size = model.interval(n, kind, slot)
        unit = span[:n] >> _TOTAL_BITS
        low[:n] += unit * start
        span[:n] = unit * size
        small = np.flatnonzero(span[:n] < _TOP)
        while len(small):
            emit(small)
            span[small] <<= _SHIFT
            small = small[span[small] < _TOP]
        model.learn(n, kind, slot, step)
    for _ in range(3):
        emit(np.arange(lanes))
    while (digits >> 16).any():
        carry = digits >> 16
        digits &= 0xFFFF
        digits[:, :-1] += carry[:, 1:]
    heads = [_HEAD.pack(len(p), len(f), at[k], zlib.crc32(p.astype("<u4").tobytes())) for k, (p, f) in enumerate(zip(parts, fresh))]
    code = [f.astype("<u4").tobytes() + digits[k, :at[k]].astype("<u2").tobytes() for k, f in enumerate(fresh)]
    return b"".join(heads + code)


def decode(data: bytes, n_ids: int) -> np.ndarray:
    """The ids of ``encode``; raises ValueError when a block doesn't match its checksum."""
    lanes = -(-n_ids // BLOCK)
    if not lanes:
        return np.zeros(0, np.uint32)
    heads = [_HEAD.unpack_from(data, k * _HEAD.size) for k in range(lanes)]
    lengths, n_new, n_code = (np.array([h[k] for h in heads], np.int64) for k in range(3))
    fresh = np.zeros((lanes, max(1, n_new.max())), np.uint32)
    digits = np.zeros((lanes, n_code.max() + 4), np.uint64)
    at = lanes * _HEAD.size
    for k in range(lanes):
        fresh[k, :n_new[k]] = np.frombuffer(data, "<u4", n_new[k], at)
        at += 4 * n_new[k]
        digits[k, :n_code[k]] = np.frombuffer(data, "<u2", n_code[k], at)
        at += 2 * n_code[k]
    model = _Mixer(lanes, decoding=True)
    code = (digits[:, 0] << _DIGIT) | (digits[:, 1] << _SHIFT) | digits[:, 2]
    span, read = np.full(lanes, 1 << 48, np.uint64), np.full(lanes, 3, np.int64)
    out = np.zeros((lanes, BLOCK), np.int64)
    last = np.uint64((1 << int(_TOTAL_BITS)) - 1)
    for step in range(int(lengths[0])):
        n = _active(lengths, step)
        model.predict(n)
        unit = span[:n] >> _TOTAL_BITS
        value = np.minimum(code[:n] // unit, last).astype(np.int64)
        kind = (model.upto[:4] <= (value >> _ROOM_BITS)).sum(axis=0)
        slot = np.where(kind == _BY_2, model.said[0], np.where(kind == _BY_1, model.said[1], model.known[:n])).astype(np.int64)
        i = np.flatnonzero((kind == _BY_0) | (kind == _RECENT))
        mass = model.mass[kind[i], i]
        room = (value[i] - ((model.upto[kind[i], i] - mass) << _ROOM_BITS)) // mass
        recent = model.known[i] - model.refreshed[i]
        late = model.refreshed[i] + room // np.maximum(_ROOM // np.maximum(recent, 1), 1)
        slot[i] = np.where(kind[i] == _BY_0, model.slots[i, np.minimum(room, _ROOM - 1)], np.minimum(late, BLOCK - 1))
        if slot.min() < 0 or slot.max() >= BLOCK:
            raise ValueError("damaged code")
        start, size = model.interval(n, kind, slot)
        if not size.all():
            raise ValueError("damaged code")
        code[:n] -= unit * start
        span[:n] = unit * size
        small = np.flatnonzero(span[:n] < _TOP)
        while len(small):
            code[small] = (code[small] << _SHIFT) | digits[small, np.minimum(read[small], digits.shape[1] - 1)]
            read[small] += 1
            span[small] <<= _SHIFT
            small = small[span[small] < _TOP]
        out[:n, step] = slot
        model.learn(n, kind, slot, step)
    ids = [fresh[k, np.minimum(out[k, :lengths[k]], fresh.shape[1] - 1)] for k in range(lanes)]
    for k, part in enumerate(ids):
        if zlib.crc32(part.astype("<u4").tobytes()) != heads[k][3]:
            raise ValueError(f"block {k} doesn't match its checksum")
    return np.concatenate(ids)
