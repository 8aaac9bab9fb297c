"""Stochastic grammar inference: probabilistic automata from example strings.

The examples form a prefix tree with counts. States whose next-symbol frequencies
agree within a Hoeffding bound, all the way down, are merged.
"""

from __future__ import annotations

import math

STOP = ""
#: Symbols that any string may hold, so that likelihoods under different automata can be compared.
ALPHABET = 68


class Automaton:
    """Counts of each state's next symbols (``STOP``: the string ends) and the states they lead to."""

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for text in examples:
            self._insert(text)
        self.sizes = [sum(c.values()) for c in self.counts]
        self._width = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _insert(self, text: str) -> None:
        state = 0
        for symbol in text:
            self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.counts.append({})
            state = self.next[state][symbol]
        self.counts[state][STOP] = self.counts[state].get(STOP, 0) + 1

    def _compatible(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.sizes[a], self.sizes[b]
            bound = self._width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound < 1:
                for symbol in self.counts[a].keys() | self.counts[b].keys():
                    if abs(self.counts[a].get(symbol, 0) / n - self.counts[b].get(symbol, 0) / m) > bound:
                        return False
            waiting += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree under ``b`` to the automaton at ``a``."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            for symbol, n in self.counts[b].items():
                self.counts[a][symbol] = self.counts[a].get(symbol, 0) + n
            self.sizes[a] += self.sizes[b]
            for symbol, state in self.next[b].items():
                if symbol in self.next[a]:
                    waiting.append((self.next[a][symbol], state))
                else:
                    self.next[a][symbol] = state

    def _merge_states(self) -> None:
        final, seen = [0], {0}
        while True:
            border = [(-self.sizes[t], q, s, t) for q in final for s, t in self.next[q].items() if t not in seen]
            if not border:
                return
            _, state, symbol, target = min(border)
            for other in final:
                if self._compatible(other, target):
                    self.next[state][symbol] = other
                    self._fold(other, target)
                    break
            else:
                final.append(target)
                seen.add(target)

    def likelihood(self, text: str) -> float:
        """Mean log probability per symbol, the end of the string included."""
        state, total = 0, 0.0
        for symbol in [*text, STOP]:
            n = self.counts[state].get(symbol, 0) if state >= 0 else 0
            size = self.sizes[state] if state >= 0 else 0
            total += math.log((n + 0.05) / (size + 0.05 * (ALPHABET + 1)))
            state = self.next[state].get(symbol, -1) if state >= 0 else -1
        return total / (len(text) + 1)
