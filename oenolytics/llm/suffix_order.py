"""Suffix sorting by induction, with queues that move to disk when they outgrow memory.

The suffixes that begin a rising stretch are sorted first, through the names of the
stretches they consist of. All others follow from them: scanned in order, each suffix puts
the one that is a letter longer into the queue of that letter, where it is in its place.
The queues hold each suffix with the number of letters that it shares with the one before
it: one more than the fewest shared by neighbours since the queue's last entry was made.
"""

from __future__ import annotations

import tempfile

import numpy as np

ENTRY = np.int32  # positions and shared lengths in the queues; a text has under 2 GB


class LetterQueues:
    """One first-in, first-out queue per letter of (position, letters shared with the entry before).

    Blocks beyond ``memory`` bytes go to disk.
    """

    def __init__(self, memory: int):
        self.blocks: list[list] = [[] for _ in range(256)]
        self.memory, self.held, self.file = memory, 0, None

    def push(self, letter: int, block: np.ndarray) -> None:
        if self.held + block.nbytes <= self.memory:
            self.held += block.nbytes
            self.blocks[letter].append(block)
            return
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.file.seek(0, 2)
        self.blocks[letter].append((self.file.tell(), block.nbytes))
        self.file.write(block.tobytes())

    def pop(self, letter: int) -> np.ndarray:
        """Everything that waits in the letter's queue."""
        found = [np.zeros((0, 2), dtype=ENTRY)]
        for block in self.blocks[letter]:
            if isinstance(block, tuple):
                self.file.seek(block[0])
                block = np.frombuffer(self.file.read(block[1]), dtype=ENTRY).reshape(-1, 2)
            else:
                self.held -= block.nbytes
            found.append(block)
        self.blocks[letter] = []
        return np.concatenate(found)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the end of the text is smallest."""
    steps = np.flatnonzero(text[1:] != text[:-1])
    up = np.append(text[steps] < text[steps + 1], False)
    return np.repeat(up, np.diff(steps, prepend=-1, append=len(text) - 1))


def _range_minima(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Smallest value of each range; a very large number for an empty one."""
    closed = np.append(values, ENTRY(np.iinfo(ENTRY).max - 1))
    return np.minimum.reduceat(closed, np.stack([starts, ends], axis=1).ravel())[::2]


class _Scan:
    """One pass over sorted suffixes that queues those of one kind that are a letter longer."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, memory: int):
        self.text, self.wanted, self.waiting = text, wanted, LetterQueues(memory)
        self.fewest = np.full(256, -1, dtype=ENTRY)  # shared by neighbours since each queue's last entry; -1 before the first

    def extend(self, batch: np.ndarray, letter: int) -> np.ndarray:
        """Queue what follows from the next suffixes of the pass; what begins with ``letter`` is returned."""
        if not len(batch):
            return batch
        places, shared = batch[:, 0] - 1, batch[:, 1]
        before, self.fewest = self.fewest, np.minimum(self.fewest, shared.min())
        at = np.flatnonzero((places >= 0) & self.wanted[places])
        if not len(at):
            return batch[:0]
        letters = self.text[places[at]]
        order = np.argsort(letters, kind="stable")
        at, letters = at[order], letters[order]
        firsts = np.concatenate([[0], np.flatnonzero(letters[1:] != letters[:-1]) + 1, [len(at)]])
        present = letters[firsts[:-1]]

        # Fewest shared since the entry before of the same letter, which may be from an earlier batch.
        since = np.append(0, at[:-1] + 1)
        since[firsts[:-1]] = 0
        least = _range_minima(shared, since, at + 1)
        least[firsts[:-1]] = np.minimum(least[firsts[:-1]], before[present])
        self.fewest[present] = _range_minima(shared, at[firsts[1:] - 1] + 1, np.full(len(present), len(batch)))

        entries = np.stack([places[at], least + 1], axis=1)
        same = entries[:0]
        for low, high, found in zip(firsts[:-1].tolist(), firsts[1:].tolist(), present.tolist()):
            if found == letter:
                same = entries[low:high]
            else:
                self.waiting.push(found, entries[low:high])
        return same


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, shared: np.ndarray, memory: int) -> np.ndarray:
    """All suffixes in order, each with the letters it shares with the one before.

    They follow from the ``seeds``, which begin the rising stretches, in order and with what they share.
    """
    steps = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)

    def meet(before: np.ndarray, batch: np.ndarray) -> np.ndarray:
        """The batch after suffixes of the other kind: they share the shorter of their runs of the first letter."""
        if len(batch) and len(before):
            places = np.array([before[-1, 0], batch[0, 0]])
            batch = batch.copy()
            batch[0, 1] = (steps[np.searchsorted(steps, places)] - places + 1).min()
        return batch

    letters = np.flatnonzero(np.bincount(text)).tolist()
    entries = np.stack([seeds, shared], axis=1).astype(ENTRY)
    by_letter = np.searchsorted(text[seeds], np.arange(257))
    falling = LetterQueues(memory)
    up, down = _Scan(text, ~rising, memory), _Scan(text, rising, memory)
    try:
        up.waiting.push(int(text[-1]), np.array([[len(text) - 1, 0]], dtype=ENTRY))
        up.fewest[text[-1]] = len(text)
        for letter in letters:  # falling suffixes, smallest first
            batch, last = up.waiting.pop(letter), entries[:0]
            while len(batch):
                falling.push(letter, batch)
                last, batch = batch[-1:], up.extend(batch, letter)
            up.extend(meet(last, entries[by_letter[letter]:by_letter[letter + 1]]), letter)
        parts = []
        for letter in letters[::-1]:  # rising suffixes, largest first
            batch, last = down.waiting.pop(letter), entries[:0]
            while len(batch):
                parts.append(batch)
                last, batch = batch[-1:], down.extend(batch, letter)
            batch = falling.pop(letter)[::-1]
            batch[1:, 1], batch[:1, 1] = batch[:-1, 1].copy(), 0
            parts.append(meet(last, batch))
            down.extend(parts[-1], letter)
        found = np.concatenate(parts)[::-1]
        return np.stack([found[:, 0], np.roll(found[:, 1], 1)], axis=1)
    finally:
        for queue in (falling, up.waiting, down.waiting):
            queue.close()


def suffix_order(text: np.ndarray, depth: int, memory: int = 1 << 28) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes of a byte array, sorted by at least their first ``depth`` bytes.

    With them comes how many bytes each shares with the one before it; from ``depth`` on this is a lower bound.
    """
    if not len(text):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    rising = _rising(text)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    shared = np.zeros(len(seeds), dtype=np.int64)
    if len(seeds) > 1:
        # From seeds sorted by one letter, a first pass sorts the stretches that end with one.
        by_letter = seeds[np.argsort(text[seeds], kind="stable")]
        shared[1:] = text[by_letter[1:]] == text[by_letter[:-1]]
        names = _names(text, seeds, *_induce(text, rising, by_letter, shared, memory).T)
        levels = _name_levels(names, int((np.searchsorted(seeds, seeds + depth) - np.arange(len(seeds))).max()))
        order = np.argsort(levels[-1], kind="stable")
        shared[1:] = _shared_by_seeds(text, seeds, order, levels, depth)
        seeds = seeds[order]
    return tuple(_induce(text, rising, seeds, shared, memory).T)


def _names(text: np.ndarray, seeds: np.ndarray, order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Number of the stretch from each seed to the next, equal for equal stretches, in sorted order."""
    number = np.full(len(text), -1)
    number[seeds] = np.arange(len(seeds))
    at = number[order]
    places = np.flatnonzero(at >= 0)
    at = at[places]
    lengths = np.diff(seeds, append=len(text))[at] + 1  # with the first letter of the next stretch
    common = np.minimum.reduceat(shared[:places[-1] + 1], places[:-1] + 1)
    last = at == len(seeds) - 1  # ends with the text, so no other equals it
    new = (lengths[1:] != lengths[:-1]) | (common < lengths[1:]) | last[1:] | last[:-1]
    names = np.empty(len(at), dtype=np.int64)
    names[at] = np.append(0, np.cumsum(new))
    return names


def _name_levels(names: np.ndarray, reach: int) -> list[np.ndarray]:
    """Names of single stretches, of pairs, of fours and so on, in sorted order, until all differ or span ``reach``."""
    levels, span = [names], 1
    while span < reach and names.max() < len(names) - 1:
        after = np.zeros(len(names), dtype=np.int64)
        after[:-span] = names[span:] + 1
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        levels.append(names)
        span *= 2
    return levels


def _shared_by_seeds(text: np.ndarray, seeds: np.ndarray, order: np.ndarray, levels: list[np.ndarray], depth: int) -> np.ndarray:
    """Bytes that each seed in order shares with the one before: those of equal names, then one by one."""
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.full(len(a), depth)
    left = np.flatnonzero(levels[-1][a] != levels[-1][b])  # the others are equal as far as ``depth``
    a, b, first = a[left], b[left], seeds[a[left]]
    for level in range(len(levels) - 2, -1, -1):
        equal = (levels[level][a] == levels[level][b]).astype(np.int64) << level
        a += equal
        b += equal
    a, b = seeds[a], seeds[b]
    shared[left] = a - first
    for step in range(depth):
        inside = np.maximum(a, b) + step < len(text)
        a, b, left = a[inside], b[inside], left[inside]
        same = text[a + step] == text[b + step]
        a, b, left = a[same], b[same], left[same]
        if not len(left):
            break
        shared[left] += 1
    return shared
