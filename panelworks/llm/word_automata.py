"""Compile templates with optional and replaceable regions into word-level finite automata.

Templates use SPDX license template markup:

- ``<<beginOptional>> ... <<endOptional>>`` must either match in full or be absent. Optional regions can be nested.
- ``<<var;name="holder";match=".+">>`` is a wildcard for one or more words, and ``match=".*"`` for zero or more.
  ``words="12"`` sets the maximum number of words.
- ``<<var;match="this software|the work">>`` matches one of the listed alternatives.

All other text is required. A word is a sequence of digits, letters and non-ASCII characters. Matching ignores ASCII
case and treats whitespace and ASCII punctuation as delimiters, so line breaks and comment markers have no effect.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from panelworks.llm.arrays import run_starts

# Default word limit for a wildcard without a ``words`` attribute.
MAX_WILDCARD_WORDS = 24
# Labels for wildcard and epsilon transitions. Neither can collide with a real word.
ANY_WORD, NOTHING = b"*", b""

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_TAG = re.compile(r'<<(\w+)((?:;\w+="[^"]*")*)>>')
_ATTRIBUTE = re.compile(r';(\w+)="([^"]*)"')


class Runs(NamedTuple):
    """Automaton runs over the word ranges ``[start, end)``. ``exact`` counts the words matched literally."""

    start: np.ndarray
    end: np.ndarray
    exact: np.ndarray

    def take(self, indexer: np.ndarray) -> Runs:
        return Runs(*(values[indexer] for values in self))


def _best_runs_by_key(runs: Runs, key: np.ndarray) -> Runs:
    """Keep one run per key, preferring the most literal matches and then the shortest length."""
    order = np.lexsort((runs.end - runs.start, -runs.exact, key))
    return runs.take(order[run_starts(key[order])])


class Automaton:
    """An NFA for a template, with states in topological order from the start state to the accepting state.

    Raises ``ValueError`` for invalid markup, and for a template that can start with a wildcard or be empty, since it
    would match everywhere.
    """

    def __init__(self, template: str) -> None:
        self.edges: list[list[tuple[bytes, int]]] = [[]]
        optional_stack, parts = [], _TAG.split(template)
        self._add_wording(parts[0])
        for tag, attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
            if tag == "var":
                self._add_replaceable(dict(_ATTRIBUTE.findall(attributes)))
            elif tag == "beginOptional":
                optional_stack.append(self._last)
            elif tag == "endOptional" and optional_stack:
                self._join([optional_stack.pop(), self._last])
            else:
                raise ValueError(f"<<{tag}>> is unknown or out of place")
            self._add_wording(text)
        if optional_stack:
            raise ValueError("an optional region is never closed")
        self.first_words = self._readable_from(0)
        if self.first_words & {ANY_WORD, NOTHING}:
            raise ValueError("a template must begin with some wording of its own")

    @property
    def _last(self) -> int:
        return len(self.edges) - 1

    @property
    def words(self) -> set[bytes]:
        """All literal words in the template."""
        return {word for edges in self.edges for word, _ in edges} - {ANY_WORD, NOTHING}

    def _join(self, sources: list[int], label: bytes = NOTHING) -> int:
        """Add a state with an edge from each of ``sources``."""
        self.edges.append([])
        for source in sources:
            self.edges[source].append((label, self._last))
        return self._last

    def _add_wording(self, text: str) -> int:
        if "<<" in text:
            raise ValueError(f"malformed markup at {text[text.index('<<') :][:40]!r}")
        for word in _WORD.findall(text.encode().lower()):
            self._join([self._last], word)
        return self._last

    def _add_replaceable(self, attributes: Mapping[str, str]) -> None:
        entry_state = self._last
        pattern = attributes.get("match", ".+")
        end_states = [entry_state] if pattern == ".*" else []
        if pattern in (".+", ".*"):
            end_states += [
                self._join([self._last], ANY_WORD)
                for _ in range(int(attributes.get("words", MAX_WILDCARD_WORDS)))
            ]
        elif set(pattern) & set("()[]{}*+?\\"):
            raise ValueError(
                f"match must be .+ or .* or plain wordings between bars, not {pattern!r}"
            )
        else:
            for alternative in pattern.split("|"):
                self._join([entry_state])
                end_states.append(self._add_wording(alternative))
        self._join(end_states)

    def _readable_from(self, state: int) -> set[bytes]:
        """Return the labels that can be consumed next, plus ``NOTHING`` if ``state`` can accept without more input."""
        if state == self._last:
            return {NOTHING}
        return set().union(
            *(
                {word} if word else self._readable_from(target)
                for word, target in self.edges[state]
            )
        )

    def find(
        self,
        token_ids: np.ndarray,
        starts: np.ndarray,
        vocabulary: Mapping[bytes, int],
        eos_id: int,
    ) -> Runs:
        """Return the accepted runs that begin at ``starts``, keeping the best per end and then the best per start.

        ``token_ids`` holds texts encoded with ``vocabulary``, each terminated by ``eos_id``. All runs advance through
        the states together. Runs that reach the same state at the same position behave identically from there, so only
        the best is kept. This bounds the number of runs per state by the number of words.
        """
        pending = {0: Runs(starts, starts, np.zeros_like(starts))}
        empty_runs = pending[0].take(slice(0))
        while pending and (state := min(pending)) < self._last:
            runs = pending.pop(state)
            for word, target in self.edges[state]:
                next_runs = runs
                if word:
                    next_ids = token_ids[runs.end]
                    next_runs = runs.take(
                        next_ids != eos_id
                        if word == ANY_WORD
                        else next_ids == vocabulary[word]
                    )
                    next_runs = Runs(
                        next_runs.start,
                        next_runs.end + 1,
                        next_runs.exact + (word != ANY_WORD),
                    )
                if len(next_runs.end) and target in pending:
                    merged = Runs(*map(np.concatenate, zip(pending[target], next_runs)))
                    pending[target] = _best_runs_by_key(merged, merged.end)
                elif len(next_runs.end):
                    pending[target] = next_runs
        accepted = pending.get(self._last, empty_runs)
        return _best_runs_by_key(accepted, accepted.start)
