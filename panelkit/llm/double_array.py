"""A double-array trie whose transitions numpy takes for many states at once."""

from __future__ import annotations

import numpy as np


class DoubleArrayTrie:
    """Transitions (state, symbol) -> target, all positive integers; 0 is no state.

    One array names the transition that a slot holds, the other its target. A
    transition stands in the first slot that was free from its own place on.
    At least half of the slots stay free, so few are looked at, and all
    transitions are placed together: building takes time in proportion to their
    number, however many symbols a state has.
    """

    def __init__(self, states: np.ndarray, symbols: np.ndarray, targets: np.ndarray):
        cells, targets = self.cells(states, symbols), np.asarray(targets, np.int32)
        self.bits = max(6, (2 * len(cells)).bit_length())
        self.owner = np.zeros(1 << self.bits, np.int64)
        self.target = np.zeros(1 << self.bits, np.int32)
        slots = self.places(cells)
        while len(cells):
            free = self.owner[slots] == 0
            self.owner[slots[free]] = cells[free]  # one of those that want the same slot gets it
            placed = self.owner[slots] == cells
            self.target[slots[placed]] = targets[placed]
            cells, targets, slots = cells[~placed], targets[~placed], self.next(slots[~placed])

    @staticmethod
    def cells(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """State and symbol as one number."""
        return np.asarray(states, np.int64) << 32 | np.asarray(symbols, np.int64)

    def places(self, cells: np.ndarray) -> np.ndarray:
        """The slot from which each transition is looked for; neighbouring numbers get distant ones."""
        mixed = cells.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - self.bits)).view(np.int64)

    def next(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & (1 << self.bits) - 1

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The state after each symbol, 0 where there is none."""
        reached = np.zeros(len(states), np.int32)
        asked = np.flatnonzero((states > 0) & (symbols > 0))
        cells = self.cells(states[asked], symbols[asked])
        slots = self.places(cells)
        while len(asked):
            owner = self.owner[slots]
            found = owner == cells
            reached[asked[found]] = self.target[slots[found]]
            more = ~found & (owner != 0)
            asked, cells, slots = asked[more], cells[more], self.next(slots[more])
        return reached
