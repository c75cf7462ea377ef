"""Formats of credentials learned as probabilistic automata.

Labelled examples become a prefix tree with counts.  States whose endings and
next characters are statistically alike are then merged, so that the tree
turns into a small automaton that generalises to unseen credentials of the
format.  The automaton gives any string a likelihood per character.

A string must also be far likelier under a format than as an ordinary token.
That likelihood comes from how characters follow each other in a sample of
tokens that no one labelled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from math import inf, log, sqrt

#: Likelihood of a character that a state has never seen.
UNSEEN = 1e-4
#: A credential must be so many times likelier than an ordinary token, as credentials are rare.
ODDS = 1e6


class _State:
    __slots__ = ("total", "ends", "next")

    def __init__(self):
        self.total = self.ends = 0
        self.next: dict[str, list] = {}  # character: [times, state]


def _prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for character in example:
            state.total += 1
            arc = state.next.setdefault(character, [0, None])
            arc[0] += 1
            arc[1] = state = arc[1] or _State()
        state.total += 1
        state.ends += 1
    return root


def _alike(one: _State, two: _State, width: float) -> bool:
    """Whether two states, and those they lead to, differ no more than chance allows."""
    pairs = [(one, two)]
    while pairs:
        a, b = pairs.pop()
        bound = width * (1 / sqrt(a.total) + 1 / sqrt(b.total))
        if abs(a.ends / a.total - b.ends / b.total) > bound:
            return False
        for character in a.next.keys() | b.next.keys():
            left, right = a.next.get(character), b.next.get(character)
            if abs((left[0] if left else 0) / a.total - (right[0] if right else 0) / b.total) > bound:
                return False
            if left and right:
                pairs.append((left[1], right[1]))
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add the counts of a tree to a state and those it leads to."""
    pairs = [(into, tree)]
    while pairs:
        state, other = pairs.pop()
        state.total += other.total
        state.ends += other.ends
        for character, (times, target) in other.next.items():
            if arc := state.next.get(character):
                arc[0] += times
                pairs.append((arc[1], target))
            else:
                state.next[character] = [times, target]


class Format:
    """A probabilistic automaton of one kind of credential.

    ``confidence`` is the chance of keeping two states apart that are alike.
    """

    def __init__(self, examples: Sequence[str], confidence: float = 0.01):
        width = sqrt(0.5 * log(2 / confidence))
        root = _prefix_tree(examples)
        settled = [root]
        while True:
            known = {id(state) for state in settled}
            arcs = [arc for state in settled for arc in state.next.values()
                    if id(arc[1]) not in known]
            if not arcs:
                break
            arc = max(arcs, key=lambda found: found[1].total)
            same = next((state for state in settled if _alike(state, arc[1], width)), None)
            if same is None:
                settled.append(arc[1])
            else:
                tree, arc[1] = arc[1], same
                _fold(same, tree)
        number = {id(state): i for i, state in enumerate(settled)}
        self.ends = [log(max(state.ends / state.total, UNSEEN)) for state in settled]
        self.arcs = [{character: (log(times / state.total), number[id(target)])
                      for character, (times, target) in state.next.items()} for state in settled]

    def score(self, text: str, least: float = -inf) -> float:
        """Mean log likelihood of the characters of ``text`` and its end.

        Once it can only end up below ``least``, the rest is not looked at.
        """
        total, state, unseen = 0.0, 0, log(UNSEEN)
        stop = least * (len(text) + 1)
        for character in text:
            gain, state = self.arcs[state].get(character, (unseen, state))
            total += gain
            if total < stop:
                return -inf
        return (total + self.ends[state]) / (len(text) + 1)


class Ordinary:
    """How likely a string is as an ordinary token, from pairs of characters; digits count as one."""

    def __init__(self, tokens: Sequence[str], characters: int = 64):
        pairs = Counter(pair for token in tokens for pair in self._pairs(token))
        firsts = Counter()
        for pair, times in pairs.items():
            firsts[pair[0]] += times
        self.known = {pair: log((times + 1) / (firsts[pair[0]] + characters))
                      for pair, times in pairs.items()}
        self.others = {first: -log(times + characters) for first, times in firsts.items()}
        self.unknown = -log(characters)

    @staticmethod
    def _pairs(token: str) -> list[str]:
        shape = " " + "".join("0" if character.isdigit() else character for character in token) + " "
        return [shape[i:i + 2] for i in range(len(shape) - 1)]

    def score(self, text: str) -> float:
        """Mean log likelihood of the characters of ``text`` and its end."""
        total = sum(self.known.get(pair) or self.others.get(pair[0], self.unknown)
                    for pair in self._pairs(text)) - log(10) * sum(map(str.isdigit, text))
        return total / (len(text) + 1)


class Detector:
    """Tells strings that look like one of several kinds of labelled credentials.

    A fifth of each kind's examples is held back, and a string passes if it
    scores no worse than all but ``missed`` of those, and is ``ODDS`` times
    likelier under that kind than as one of the ``ordinary`` tokens.  Kinds with
    fewer than ``least`` examples are left out.  No string shorter than the
    shortest example of a kind is of that kind.
    """

    def __init__(self, examples: dict[str, Sequence[str]], ordinary: Sequence[str] = (),
                 missed: float = 0.01, least: int = 20):
        self.ordinary = Ordinary(ordinary)
        self.formats: list[tuple[Format, float, int]] = []
        for own in examples.values():
            if len(own) >= least:
                learned = Format([text for i, text in enumerate(own) if i % 5])
                held = sorted(learned.score(text) for text in own[::5])
                self.formats.append((learned, held[int(missed * len(held))], min(map(len, own))))

    def accepts(self, text: str) -> bool:
        for learned, bound, shortest in self.formats:
            if len(text) >= shortest and (score := learned.score(text, bound)) >= bound:
                if (score - self.ordinary.score(text)) * (len(text) + 1) >= log(ODDS):
                    return True
        return False
