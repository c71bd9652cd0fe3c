"""Find the minimum-cost path through a sequence of steps, breaking ties lexicographically by the path's letters.

Dynamic programming tracks the best path to each state. Copying the letters at every step would be quadratic, so a path
is a persistent linked list: each node holds the last letter and a pointer to a prefix shared with other paths. Nodes
also store their ancestors at every power of two (binary lifting) and a rolling hash of their letters. To break a tie, a
binary search over the ancestors finds the longest prefix with matching hashes, which is then checked for collisions.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1


class Transition(NamedTuple):
    """A possible transition for one step, from state `entry` to state `exit`."""

    entry: int
    exit: int
    cost: int
    letters: str


class Path:
    """An immutable string stored as its last letter and a pointer to a shared parent prefix."""

    __slots__ = ("letter", "length", "digest", "ancestors")

    def __init__(self, parent: "Path | None" = None, letter: str = ""):
        self.letter = letter
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.digest = (parent.digest * HASH_BASE + ord(letter)) % HASH_MODULUS
            self.ancestors = ancestors = [parent]
            for level in range(self.length.bit_length() - 1):
                ancestors.append(ancestors[level].ancestors[level])

    def extended(self, letters: str) -> "Path":
        """Return this path with `letters` appended."""
        path = self
        for letter in letters:
            path = Path(path, letter)
        return path

    def prefix(self, length: int) -> "Path":
        """Return the prefix of up to `length` letters in O(log n) time."""
        path = self
        while path.length > length:
            path = path.ancestors[(path.length - length).bit_length() - 1]
        return path

    def __str__(self) -> str:
        letters, path = [], self
        while path.length:
            letters.append(path.letter)
            path = path.ancestors[0]
        return "".join(reversed(letters))

    def __lt__(self, other: "Path") -> bool:
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        # Different hashes guarantee a mismatch at or before that position, so no jump skips the first mismatch.
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Equal hashes may be a collision, so walk up to the common ancestor. Without a collision, that is the parent.
        is_less = self.length < other.length
        while left is not right and left.length:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less


def find_min_cost_paths(
    steps: Iterable[Sequence[Transition]], entry: int
) -> Mapping[int, tuple[int, Path]]:
    """Return the minimum cost and its path for each state reachable by taking one transition per step.

    Ties are broken by choosing the lexicographically smallest path.
    """
    best = {entry: (0, Path())}
    for transitions in steps:
        next_best = {}
        for transition in transitions:
            if transition.entry in best:
                cost = best[transition.entry][0] + transition.cost
                current = next_best.get(transition.exit)
                if current is None or cost <= current[0]:
                    path = best[transition.entry][1].extended(transition.letters)
                    if current is None or cost < current[0] or path < current[1]:
                        next_best[transition.exit] = cost, path
        best = next_best
    return best


def collapse_steps(steps: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Collapse all steps into the best transition for each pair of states.

    Each transition has a single letter encoding its path's rank among those with the same entry state. Ranks preserve
    the order of the paths when more steps are appended, provided that no path is a proper prefix of another.
    """
    transitions = []
    for entry in sorted({transition.entry for transition in steps[0]}):
        sorted_paths = sorted(
            find_min_cost_paths(steps, entry).items(), key=lambda item: item[1][1]
        )
        transitions += [
            Transition(entry, state, cost, chr(ord("a") + rank))
            for rank, (state, (cost, _)) in enumerate(sorted_paths)
        ]
    return transitions


def find_best_transitions(
    steps: Sequence[Sequence[Transition]], entry: int, exit_state: int
) -> list[Transition]:
    """Return the transition taken at each step of the best path from `entry` to `exit_state`.

    Within a step, the letters of transitions leaving the same state must be prefix-free.
    """
    letters, offset, transitions = (
        str(find_min_cost_paths(steps, entry)[exit_state][1]),
        0,
        [],
    )
    for step in steps:
        transitions.append(
            next(
                t
                for t in step
                if t.entry == entry and letters.startswith(t.letters, offset)
            )
        )
        entry, offset = transitions[-1].exit, offset + len(transitions[-1].letters)
    return transitions
