"""Compressed blocks of token ids, coded with an adaptive mixture of three contexts.

A block stands alone: its model starts empty, and a checksum guards its ids. The ids
are laid out in parallel lanes, which a range coder codes side by side, one id a lane
and step. Three predictions share the coder's range for every id:

* order 2 - the id that last followed the same two ids,
* order 1 - the id that last followed the same id,
* order 0 - how often each id has occurred so far.

How much of the range the first two get depends on how often they were right lately
in the same context, and on how well such contexts have done in this block. The model
learns after each of a growing series of steps, from ids that the decoder has as well.

Layout, all numbers little-endian: ``IDS1``, number of ids (u32), number of lanes
(u32), CRC-32 of the ids as u32 (u32), length in words of each lane (u32 a lane), and
the lanes' 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS1"
MOST_LANES = 2_048
#: Ids have to be smaller than this.
ALPHABET = 1 << 16

_COUNT_BITS = 20  # order-0 counts are scaled to this total
_SHARE_BITS = 8  # shares of the range for the three orders
_PAIRS = 1 << 18  # places for order-2 contexts
_TRUST = 8  # steps of trust in a context's prediction

_U = np.uint64
_WORD = _U(0xFFFF_FFFF)
_SHIFT = _U(32)


def _steps(total: int) -> list[tuple[int, int]]:
    """Ranges of steps between two updates of the model: short at first, then longer."""
    cuts, size = [0], 1
    while cuts[-1] < total:
        cuts.append(min(total, cuts[-1] + size))
        size = min(64, size + (size + 1) // 2)
    return list(zip(cuts[:-1], cuts[1:], strict=True))


class _Model:
    """What a block's earlier ids say about the next ones; coder and decoder build the same."""

    def __init__(self) -> None:
        self.counts = np.zeros(ALPHABET, dtype=np.int64)
        self.after_one = np.zeros(ALPHABET, dtype=np.int32)
        self.after_two = np.zeros(_PAIRS, dtype=np.int32)
        self.trust_one = np.zeros(ALPHABET, dtype=np.int8)
        self.trust_two = np.zeros(_PAIRS, dtype=np.int8)
        # Outcomes by trust in both predictions: order 2 right, else order 1 right, else neither.
        self.outcomes = np.tile(np.array([1.0, 1.0, 6.0]), (_TRUST * _TRUST, 1))
        self._tables()

    def _tables(self) -> None:
        # Every id keeps a little room, so that any id can be coded at any time.
        room = (1 << _COUNT_BITS) - ALPHABET
        seen = int(self.counts.sum())
        width = 1 + (self.counts * room // max(1, seen))
        if not seen:
            width += room // ALPHABET
        width[int(width.argmax())] += (1 << _COUNT_BITS) - int(width.sum())
        self.width = width.astype(_U)
        self.start = (np.cumsum(width) - width).astype(_U)
        shares = self.outcomes / self.outcomes.sum(axis=1, keepdims=True) * ((1 << _SHARE_BITS) - 3)
        self.two = 1 + shares[:, 0].astype(np.int64)
        self.one = 1 + shares[:, 1].astype(np.int64)

    def owner(self) -> np.ndarray:
        """The id at each place of the order-0 range."""
        return np.repeat(np.arange(ALPHABET, dtype=np.int32), self.width.astype(np.int64))

    @staticmethod
    def pair(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
        return (older * 40_503 + newer * 26_821) & (_PAIRS - 1)

    def contexts(self, older: np.ndarray, newer: np.ndarray) -> tuple[np.ndarray, ...]:
        """Predictions of both orders and their shares of the range."""
        pair = self.pair(older, newer)
        trust = self.trust_two[pair] * np.int64(_TRUST) + self.trust_one[newer]
        return self.after_two[pair], self.after_one[newer], self.two[trust], self.one[trust]

    def learn(self, older: np.ndarray, newer: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ids of some steps, each with the two ids before it."""
        pair = self.pair(older, newer)
        trust = self.trust_two[pair] * np.int64(_TRUST) + self.trust_one[newer]
        right_two, right_one = self.after_two[pair] == ids, self.after_one[newer] == ids
        outcome = np.where(right_two, 0, np.where(right_one, 1, 2))
        self.outcomes *= 0.98
        self.outcomes += np.bincount(trust * 3 + outcome, minlength=self.outcomes.size).reshape(-1, 3)
        self.counts += np.bincount(ids, minlength=ALPHABET)
        for after, trusted, context, right in ((self.after_two, self.trust_two, pair, right_two),
                                               (self.after_one, self.trust_one, newer, right_one)):
            # Of several equal contexts the last one counts.
            trusted[context] = np.where(right, np.minimum(trusted[context] + 1, _TRUST - 1), trusted[context] // 2)
            after[context] = ids
        self._tables()


def _matrix(n: int, lanes: int) -> int:
    """Steps that ``n`` ids need in so many lanes."""
    return -(-n // lanes)


def _before(ids: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """The two ids before each id of the steps from ``start``; ``ids`` has two steps of zeros in front."""
    return ids[start:stop], ids[start + 1:stop + 1]


def encode_block(ids: np.ndarray) -> bytes:
    """Code ids from 0 to 65,535. An empty block is a bare header."""
    n = len(ids)
    if n and (ids.min() < 0 or ids.max() >= ALPHABET):
        raise ValueError(f"ids must lie between 0 and {ALPHABET - 1}")
    lanes = max(1, min(MOST_LANES, n // 64))
    steps = _matrix(n, lanes)
    # Row i + 2 holds step i of all lanes; the lanes' unused ends hold id 0.
    table = np.zeros((steps + 2, lanes), dtype=np.int64)
    padded = np.zeros(steps * lanes, dtype=np.int64)
    padded[:n] = ids
    table[2:] = padded.reshape(lanes, steps).T

    low, size = np.zeros(lanes, _U), np.full(lanes, 0xFFFF_FFFF_FFFF_FFFF, _U)
    words: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    model = _Model()
    total = _U(_COUNT_BITS + _SHARE_BITS)
    for start, stop in _steps(steps):
        older, newer = _before(table, start, stop)
        now = table[start + 2:stop + 2]
        by_two, by_one, two, one = model.contexts(older, newer)
        rest = (1 << _SHARE_BITS) - two - one
        right_two, right_one = by_two == now, by_one == now
        # Each id's part of the range, as a start and a width out of 2 ** total.
        begin = np.where(right_two, 0, np.where(right_one, two << _COUNT_BITS,
                         ((two + one) << _COUNT_BITS) + model.start[now].astype(np.int64) * rest)).astype(_U)
        width = np.where(right_two, two << _COUNT_BITS, np.where(right_one, one << _COUNT_BITS,
                         model.width[now].astype(np.int64) * rest)).astype(_U)
        for b, w in zip(begin, width, strict=True):
            unit = size >> total
            low += unit * b
            size = unit * w
            full = np.flatnonzero(size <= _WORD)
            if len(full):
                words.append(_shift_out(low, size, full))
                owners.append(full)
        model.learn(older.ravel(), newer.ravel(), now.ravel())
    every = np.arange(lanes)
    for part in (low >> _SHIFT, low & _WORD) if n else ():
        words.append(part)
        owners.append(every)
    owner = np.concatenate(owners) if owners else np.empty(0, np.int64)
    flat = np.concatenate(words) if words else np.empty(0, _U)
    streams = flat[np.argsort(owner, kind="stable")].astype("<u4")
    lengths = np.bincount(owner, minlength=lanes).astype("<u4")
    head = struct.pack("<4sIII", MAGIC, n, lanes, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + lengths.tobytes() + streams.tobytes()


def _shift_out(low: np.ndarray, size: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Take the top word from the lanes ``full``, whose range has become small, and widen them again."""
    here, width = low[full], size[full]
    # A range that crosses a word's border is cut there, so that the top word is settled.
    room = (_WORD - (here & _WORD)) + _U(1)
    width = np.minimum(width, room)
    low[full] = (here & _WORD) << _SHIFT
    size[full] = np.where(width > _WORD, ~_U(0), width << _SHIFT)
    return here >> _SHIFT


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block. Damage raises ``ValueError``."""
    if len(data) < 16 or data[:4] != MAGIC:
        raise ValueError("not a block of ids")
    _, n, lanes, check = struct.unpack_from("<4sIII", data)
    lengths = np.frombuffer(data, "<u4", lanes, 16).astype(np.int64)
    flat = np.frombuffer(data, "<u4", -1, 16 + 4 * lanes).astype(_U)
    if lengths.sum() != len(flat):
        raise ValueError("a block of ids is cut short")
    steps = _matrix(n, lanes)
    table = np.zeros((steps + 2, lanes), dtype=np.int64)
    if n:
        _decode_lanes(table, flat, lengths)
    ids = np.ascontiguousarray(table[2:].T).reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of ids is damaged")
    return ids


def _decode_lanes(table: np.ndarray, flat: np.ndarray, lengths: np.ndarray) -> None:
    steps, lanes = table.shape[0] - 2, table.shape[1]
    at = np.cumsum(lengths) - lengths
    last = len(flat) - 1
    # Only the distance of the code from the range's start is needed.
    code = (flat[at] << _SHIFT) | flat[np.minimum(at + 1, last)]
    at += 2
    low, size = np.zeros(lanes, _U), np.full(lanes, 0xFFFF_FFFF_FFFF_FFFF, _U)
    model = _Model()
    total, counts = _U(_COUNT_BITS + _SHARE_BITS), _U(_COUNT_BITS)
    most = _U((1 << (_COUNT_BITS + _SHARE_BITS)) - 1)
    for start, stop in _steps(steps):
        owner = model.owner()
        for step in range(start, stop):
            by_two, by_one, two, one = model.contexts(table[step], table[step + 1])
            first, second = two.astype(_U) << counts, (two + one).astype(_U) << counts
            rest = ((1 << _SHARE_BITS) - two - one).astype(_U)
            unit = size >> total
            place = np.minimum((code - low) // unit, most)
            slot = np.where(place >= second, place - second, _U(0)) // rest
            plain = owner[np.minimum(slot, _U((1 << _COUNT_BITS) - 1)).astype(np.int64)]
            in_two, in_one = place < first, place < second
            now = np.where(in_two, by_two, np.where(in_one, by_one, plain))
            begin = np.where(in_two, _U(0), np.where(in_one, first, second + model.start[plain] * rest))
            width = np.where(in_two, first, np.where(in_one, second - first, model.width[plain] * rest))
            low += unit * begin
            size = unit * width
            table[step + 2] = now
            full = np.flatnonzero(size <= _WORD)
            if len(full):
                _shift_out(low, size, full)
                code[full] = (code[full] << _SHIFT) | flat[np.minimum(at[full], last)]
                at[full] += 1
        older, newer = _before(table, start, stop)
        model.learn(older.ravel(), newer.ravel(), table[start + 2:stop + 2].ravel())
