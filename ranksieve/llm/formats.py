"""Infer a token format from examples as a probabilistic automaton.

Implements ALERGIA (Carrasco and Oncina, 1994). The examples form a prefix tree with counts.
Starting at the root, a state is merged into an earlier one if their suffix distributions are
indistinguishable under the Hoeffding bound. A fixed prefix remains a chain of states, while a
random body collapses into a loop.

Each state's counts are smoothed towards its proportions of digits, uppercase and lowercase letters,
weighted by the number of distinct symbols observed (Witten and Bell, 1991). A small set of examples
is therefore generalised to its character classes rather than memorised.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

ALPHABET = f"{digits}{ascii_uppercase}{ascii_lowercase}+/_.=-"

_END_SYMBOL = "$"

# States are also compared by character class, to detect differences spread over many symbols.
_CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase)

# Pseudocount added to every symbol in every state.
_SMOOTHING = 0.1

# Pseudocount distributed over a character class for each of its distinct symbols seen in a state.
_NOVELTY_WEIGHT = 2


class _State:
    """A prefix tree state, with next-symbol counts (including the end symbol) and transitions.

    Children are built lazily, so a long example is never expanded into a full chain up front.
    """

    def __init__(self, examples: Sequence[str], depth: int = 0):
        self._examples, self._depth = examples, depth
        self.counts = Counter(
            [example[depth : depth + 1] or _END_SYMBOL for example in examples]
        )

    @cached_property
    def next(self) -> dict[str, _State]:
        """The successor states, keyed by symbol."""
        by_symbol = defaultdict(list)
        for example in self._examples:
            by_symbol[example[self._depth : self._depth + 1]].append(example)
        return {
            s: _State(examples, self._depth + 1)
            for s, examples in by_symbol.items()
            if s
        }


def _are_states_compatible(state: _State, subtree: _State, significance: float) -> bool:
    pairs = [(state, subtree)]
    while pairs:
        left, right = pairs.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = math.sqrt(math.log(2 / significance) / 2) * (n**-0.5 + m**-0.5)
        if bound >= 1:
            continue
        diffs = {
            s: left.counts[s] / n - right.counts[s] / m
            for s in left.counts | right.counts
        }
        class_diffs = [
            sum(diffs.get(symbol, 0) for symbol in symbols) for symbols in _CHAR_CLASSES
        ]
        if max(map(abs, [*diffs.values(), *class_diffs])) > bound:
            return False
        pairs += [(left.next[s], right.next[s]) for s in right.next if s in left.next]
    return True


def _fold_subtree(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        while source.next:
            symbol, child = source.next.popitem()
            if target.next.setdefault(symbol, child) is not child:
                pairs.append((target.next[symbol], child))


def _merge_states(root: _State, significance: float) -> dict[_State, int]:
    """Merge compatible states, most frequent candidate first, and map those remaining to ids."""
    ids = {root: 0}
    while frontier := [
        (src, s, dst) for src in ids for s, dst in src.next.items() if dst not in ids
    ]:
        parent, symbol, state = max(
            frontier, key=lambda edge: (edge[2].counts.total(), edge[1])
        )
        compatible = (
            s for s in (parent, *ids) if _are_states_compatible(s, state, significance)
        )
        if target := next(compatible, None):
            parent.next[symbol] = target
            _fold_subtree(target, state)
        else:
            ids[state] = len(ids)
    return ids


def _log_probabilities(counts: Counter[str]) -> dict[str, float]:
    """Return the smoothed log-probability of every symbol, given a state's counts."""
    weights = {symbol: counts[symbol] + _SMOOTHING for symbol in ALPHABET + _END_SYMBOL}
    for symbols in _CHAR_CLASSES:
        n_distinct = sum(counts[symbol] > 0 for symbol in symbols)
        for symbol in symbols:
            weights[symbol] += _NOVELTY_WEIGHT * n_distinct / len(symbols)
    total = sum(weights.values())
    return {symbol: math.log(weight / total) for symbol, weight in weights.items()}


class FormatAutomaton:
    """An automaton inferred from examples. With no examples, all symbols are equally likely.

    ``worst_fit`` is the minimum per-character log-likelihood over the examples. Each is scored with
    its own counts held out, as an unseen token would be.
    """

    def __init__(self, examples: Sequence[str], significance: float = 0.05):
        state_ids = _merge_states(_State(sorted(examples)), significance)
        self.counts = [state.counts for state in state_ids]
        self._steps = [
            {
                symbol: (log_probability, state_ids[state.next.get(symbol, state)])
                for symbol, log_probability in _log_probabilities(state.counts).items()
            }
            for state in state_ids
        ]
        self.n_states = len(state_ids)
        self.min_length = min(map(len, examples), default=0)
        self.worst_fit = min(map(self._held_out_fit, examples), default=-math.inf)

    def _path(self, token: str) -> Iterator[tuple[int, str]]:
        state = 0
        for symbol in token + _END_SYMBOL:
            yield state, symbol
            state = self._steps[state][symbol][1]

    def _held_out_fit(self, example: str) -> float:
        example_counts, total = defaultdict(Counter), 0.0
        for state, symbol in self._path(example):
            example_counts[state][symbol] += 1
        for state, held_out in example_counts.items():
            log_probs = _log_probabilities(self.counts[state] - held_out)
            total += sum(n * log_probs[symbol] for symbol, n in held_out.items())
        return total / len(example)

    def log_likelihood(self, token: str) -> float:
        """Return the natural log of the probability that the automaton generates ``token``."""
        state, total = 0, 0.0
        for symbol in token + _END_SYMBOL:
            log_probability, state = self._steps[state][symbol]
            total += log_probability
        return total
