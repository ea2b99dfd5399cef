"""Weighted acyclic automata over phrases: small, sorted tables of counts that answer for every prefix.

An automaton accepts a sorted set of phrases, word by word. States with the same
continuations are one state. Phrases are numbered in their order, and each has a weight;
all phrases with a common beginning are successive, so the weight of a beginning is the
sum over a range of numbers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

Phrase = tuple[str, ...]
#: The columns that hold an automaton in a DataFrame.
COLUMNS = "labels array<string>, targets array<int>, arcs array<int>, finals array<boolean>, weights array<long>"


class CountAutomaton:
    """Arcs lead from a state to earlier ones; those of state s are arcs[s - 1] to arcs[s], sorted by label. The last state is the start."""

    def __init__(self, labels: list[str], targets: list[int], arcs: list[int], finals: list[bool], weights: list[int]) -> None:
        self.labels, self.targets, self.arcs, self.finals, self.weights = labels, targets, arcs, finals, weights

    @classmethod
    def build(cls, phrases: Iterable[tuple[Phrase, int]]) -> CountAutomaton:
        """Add phrases one by one; they must be sorted and different."""
        made = cls([], [], [], [], [])
        known: dict[tuple, int] = {}
        # The states along the latest phrase may still get arcs: [accepts, arcs as (label, target)].
        path: list[list] = [[False, []]]
        latest: Phrase = ()

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                accepts, arcs = path.pop()
                path[-1][1].append((latest[len(path) - 1], made._state(known, accepts, tuple(arcs))))

        for phrase, weight in phrases:
            same = 0
            while same < len(latest) and same < len(phrase) and latest[same] == phrase[same]:
                same += 1
            settle(same)
            path += [[False, []] for _ in phrase[same:]]
            path[-1][0] = True
            made.weights.append(weight)
            latest = phrase
        settle(0)
        made._state(known, path[0][0], tuple(path[0][1]), start=True)
        return made

    def _state(self, known: dict[tuple, int], accepts: bool, arcs: tuple, start: bool = False) -> int:
        """The number of the state with these continuations, which is made if there is none."""
        number = known.get((accepts, arcs))
        if number is None or start:
            number = known[accepts, arcs] = len(self.finals)
            self.finals.append(accepts)
            self.labels += [label for label, _ in arcs]
            self.targets += [target for _, target in arcs]
            self.arcs.append(len(self.labels))
        return number

    def totals(self) -> list[tuple[Phrase, int]]:
        """Every beginning of a phrase, the empty one included, with its summed weight; in order."""
        found: list[tuple[Phrase, int]] = []
        weights = iter(self.weights)

        def walk(state: int, phrase: Phrase) -> int:
            place = len(found)
            found.append((phrase, 0))
            total = next(weights) if self.finals[state] else 0
            for arc in range(self.arcs[state - 1] if state else 0, self.arcs[state]):
                total += walk(self.targets[arc], (*phrase, self.labels[arc]))
            found[place] = (phrase, total)
            return total

        walk(len(self.finals) - 1, ())
        return found

    def items(self) -> list[tuple[Phrase, int]]:
        """The phrases with their weights, in order."""
        found: list[Phrase] = []

        def walk(state: int, phrase: Phrase) -> None:
            if self.finals[state]:
                found.append(phrase)
            for arc in range(self.arcs[state - 1] if state else 0, self.arcs[state]):
                walk(self.targets[arc], (*phrase, self.labels[arc]))

        walk(len(self.finals) - 1, ())
        return list(zip(found, self.weights, strict=True))

    def look_up(self, beginnings: Iterable[Phrase]) -> list[int]:
        """The summed weight of all phrases with each beginning; 0 if there are none."""
        sizes: list[int] = []
        skipped: list[int] = []
        for state, accepts in enumerate(self.finals):
            size = int(accepts)
            for arc in range(self.arcs[state - 1] if state else 0, self.arcs[state]):
                skipped.append(size)
                size += sizes[self.targets[arc]]
            sizes.append(size)
        sums = [0, *accumulate(self.weights)]
        found = []
        for phrase in beginnings:
            state, number = len(self.finals) - 1, 0
            for word in phrase:
                end = self.arcs[state]
                arc = bisect_left(self.labels, word, self.arcs[state - 1] if state else 0, end)
                if arc == end or self.labels[arc] != word:
                    found.append(0)
                    break
                number += skipped[arc]
                state = self.targets[arc]
            else:
                found.append(sums[number + sizes[state]] - sums[number])
        return found


def union(automata: Iterable[CountAutomaton]) -> CountAutomaton:
    """One automaton with the phrases of all, their weights added up."""
    total: Counter[Phrase] = Counter()
    for automaton in automata:
        for phrase, weight in automaton.items():
            total[phrase] += weight
    return CountAutomaton.build(sorted(total.items()))
