"""Adaptive context-mixing range coder for token ids.

A block of ids is coded on its own, starting from an empty model, and carries a
checksum.  Three predictions are mixed for each id: how often every
id has occurred (order 0), the id that last followed the one before (order 1)
and the one that last followed the two before (order 2).  How much weight the
latter two get is learned from how often they were right so far.

The ids of a block are laid out in lanes that are coded side by side, one id of
each lane a step; the lanes share the model, and each has a range coder of its
own.  Writer and reader go through the same steps, so the model never has to be
stored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

#: Ids of a block at most, lanes of a block at most, and steps that a lane should have.
BLOCK_IDS, LANES, STEPS = 1 << 21, 8192, 256

#: Parts that the order-0 prediction is divided into, and entries for pairs of ids.
SLOTS, PAIRS = 1 << 18, 1 << 17

#: The most parts that an order-1 or order-2 prediction can add.
MOST = 1 << 28

WORD, LOW_WORD = np.uint64(32), np.uint64(2**32 - 1)

#: A little less than one, so that a quotient in floating point is never too large.
ALMOST = 1 - 2**-50

#: Ids, 32-bit words and checksum of a block, before its words.
BLOCK_HEAD = struct.Struct("<III")


class DamagedBlock(ValueError):
    """A block that is cut off or doesn't have the checksum written with it."""


def look_up(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``table[at]``, the fastest way for positions that are known to exist."""
    return table.take(at, mode="wrap")


def choose(condition: np.ndarray, yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """``np.where`` for whole numbers, several times as fast for mixed conditions."""
    return no + condition * (yes - no)


class MixedModel:
    """What is known after some steps of a block, for ids below ``ids``.

    All numbers of a lane fit in 32 bits, which halves what has to be kept near the
    processor.  An entry for a context holds the id that followed it and, in the two lowest
    bits, how sure that is: an id is replaced only when it has lost all trust.
    """

    def __init__(self, ids: int):
        self.ids = ids
        self.after_one = np.zeros(ids, np.int32)
        self.after_two = np.zeros(PAIRS, np.int32)
        self.seen = np.zeros(ids, np.int64)
        self.unseen: list[np.ndarray] = []  # steps not yet counted in ``seen``
        self.coded = self.next_count = 0
        # By trust in both predictions and whether they agree: neither, order 1 and order 2 right.
        self.right = np.ones((32, 3))
        self.share_slots()
        self.weigh()

    def share_slots(self) -> None:
        """Give each id slots in proportion to its count, and at least one."""
        if self.unseen:
            self.seen += np.bincount(np.concatenate(self.unseen), minlength=self.ids)
            self.unseen = []
        width = 1 + self.seen * (SLOTS - self.ids) // max(self.coded, 1)
        width[0] += SLOTS - width.sum()
        self.width, self.first = width.astype(np.int32), (np.cumsum(width) - width).astype(np.int32)
        self.owner = np.repeat(np.arange(self.ids, dtype=np.int32), width)

    def weigh(self) -> None:
        odds = np.minimum(self.right[:, 1:] * (SLOTS / self.right[:, :1]), MOST).astype(np.int32)
        self.weight_one, self.weight_two = odds[:, 0].copy(), odds[:, 1].copy()

    def predict(self, last: np.ndarray, before: np.ndarray) -> None:
        """Look up what followed ``last``, and ``before`` with ``last``, in each lane."""
        self.last = last
        self.pair = (last * 0x2C1B3C6D ^ before * 0x297A2D39) >> 15 & (PAIRS - 1)
        self.known_one, self.known_two = look_up(self.after_one, last), look_up(self.after_two, self.pair)
        self.one, self.two = self.known_one >> 2, self.known_two >> 2
        self.kind = (self.known_one & 3) | (self.known_two & 3) << 2 | (self.one == self.two).astype(np.int32) << 4
        self.add_one, self.add_two = look_up(self.weight_one, self.kind), look_up(self.weight_two, self.kind)
        self.total = self.add_one + self.add_two + SLOTS

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id among all parts of the mixed prediction."""
        start = look_up(self.first, ids) + self.add_one * (self.one < ids) + self.add_two * (self.two < ids)
        return start, look_up(self.width, ids) + self.add_one * (self.one == ids) + self.add_two * (self.two == ids)

    def find(self, part: np.ndarray) -> np.ndarray:
        """The id whose span holds each part."""
        low, high = np.minimum(self.one, self.two), np.maximum(self.one, self.two)
        add_low = choose(self.one < self.two, self.add_one, self.add_two)
        add_high = self.add_one + self.add_two - add_low
        # What the two predictions add lies before the slots of their ids.
        slot = part - np.minimum(np.maximum(part - look_up(self.first, low), 0), add_low)
        slot -= np.minimum(np.maximum(slot - look_up(self.first, high), 0), add_high)
        return look_up(self.owner, slot)

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids of a step."""
        one, two, fresh = self.one == ids, self.two == ids, ids << 2
        outcome = self.kind * 3 + one + two * (2 - one.astype(np.int32))
        self.right += np.bincount(outcome, minlength=96).reshape(32, 3)
        for entries, at, known, hit in (
            (self.after_one, self.last, self.known_one, one), (self.after_two, self.pair, self.known_two, two),
        ):
            trust = known & 3
            entries[at] = choose(hit, known + (trust < 3), choose(trust > 0, known - 1, fresh))
        self.unseen.append(ids)
        self.coded += len(ids)
        if self.coded >= self.next_count:
            self.share_slots()
            self.next_count = self.coded * 5 // 4
        self.weigh()


class Ranges:
    """The interval of each lane, as its lower end and its width."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.width = np.full(lanes, 2**64 - 1, np.uint64)

    def parts(self, total: np.ndarray) -> np.ndarray:
        """How wide each of ``total`` equal parts of a lane's interval is."""
        return (self.width * (ALMOST / total)).astype(np.uint64)

    def part_of(self, code: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Number of the part that holds ``code``."""
        offset = code - self.low
        found = (offset / part).astype(np.uint64)
        found -= found * part > offset
        found += (found + np.uint64(1)) * part <= offset
        return found.astype(np.int64)

    def narrow(self, part: np.ndarray, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each lane to a span of parts; the lanes that now settle a word, and these words."""
        self.low += part * start.astype(np.uint64)
        self.width = part * width.astype(np.uint64)
        settled = np.flatnonzero(self.width <= LOW_WORD)
        low = self.low[settled]
        # An interval across a word's boundary is cut there, so that no later carry can occur.
        kept = np.minimum(self.width[settled], (~low & LOW_WORD) + np.uint64(1))
        self.low[settled], self.width[settled] = low << WORD, kept << WORD
        return settled, (low >> WORD).astype(np.uint32)


def lanes_of(count: int) -> int:
    return min(LANES, max(1, count // STEPS))


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """A block of ids below ``vocabulary``, as header and words."""
    lanes = lanes_of(len(ids))
    steps = -(-len(ids) // lanes)
    grid = np.zeros((lanes, steps), np.int32)
    grid.reshape(-1)[: len(ids)] = ids
    model, ranges = MixedModel(vocabulary), Ranges(lanes)
    last = before = np.zeros(lanes, np.int32)
    every, at, words = np.arange(lanes), [], []
    for step in np.ascontiguousarray(grid.T):
        model.predict(last, before)
        settled, out = ranges.narrow(ranges.parts(model.total), *model.span(step))
        at.append(settled)
        words.append(out)
        model.learn(step)
        last, before = step, last
    words += [(ranges.low >> WORD).astype(np.uint32), (ranges.low & LOW_WORD).astype(np.uint32)]
    # A reader holds two words of each lane and takes the next one when a word is settled.
    written = np.argsort(np.concatenate(at + [every, every]), kind="stable")
    read = np.argsort(np.concatenate([every, every] + at), kind="stable")
    stream = np.empty(len(written), "<u4")
    stream[read] = np.concatenate(words)[written]
    data = stream.tobytes()
    return BLOCK_HEAD.pack(len(ids), len(stream), checksum_of(ids.astype("<u4"), data)) + data


def checksum_of(ids: np.ndarray, words: bytes) -> int:
    return zlib.crc32(words, zlib.crc32(ids.tobytes()))


def decode_block(data: bytes, start: int, vocabulary: int) -> tuple[np.ndarray, int]:
    """The ids of the block at ``start`` of ``data``, and where it ends."""
    count, size, checksum = BLOCK_HEAD.unpack_from(data, start)
    start += BLOCK_HEAD.size
    if start + 4 * size > len(data):
        raise DamagedBlock("the block is cut off")
    lanes = lanes_of(count)
    # Words behind the end are only read from a damaged block.
    words = np.append(np.frombuffer(data, "<u4", size, start), np.zeros(lanes, np.uint32)).astype(np.uint64)
    grid = np.empty((-(-count // lanes), lanes), np.int32)
    model, ranges = MixedModel(vocabulary), Ranges(lanes)
    code, at = words[:lanes] << WORD | words[lanes : 2 * lanes], 2 * lanes
    last = before = np.zeros(lanes, np.int32)
    for step in range(len(grid)):
        model.predict(last, before)
        part = ranges.parts(model.total)
        grid[step] = ids = model.find(np.minimum(ranges.part_of(code, part), model.total - 1).astype(np.int32))
        settled, _ = ranges.narrow(part, *model.span(ids))
        if at + len(settled) > len(words):
            raise DamagedBlock("the block has too few words")
        code[settled] = code[settled] << WORD | words[at : at + len(settled)]
        at += len(settled)
        model.learn(ids)
        last, before = ids, last
    ids = grid.T.reshape(-1)[:count].astype("<u4")
    if checksum_of(ids, data[start : start + 4 * size]) != checksum:
        raise DamagedBlock("the block doesn't have the checksum written with it")
    return ids, start + 4 * size


def encode_ids(ids: np.ndarray, vocabulary: int) -> Iterator[bytes]:
    """Blocks of at most ``BLOCK_IDS`` ids, in order; none for no ids."""
    for start in range(0, len(ids), BLOCK_IDS):
        yield encode_block(ids[start : start + BLOCK_IDS], vocabulary)


def decode_ids(data: bytes, start: int, stop: int, vocabulary: int) -> np.ndarray:
    """The ids of all blocks in ``data[start:stop]``."""
    blocks = [np.zeros(0, "<u4")]
    while start < stop:
        ids, start = decode_block(data, start, vocabulary)
        blocks.append(ids)
    return np.concatenate(blocks)
