"""A word-level generalised suffix automaton (Blumer et al., 1985), stored as flat arrays.

It accepts every n-gram of a set of texts. Running a query text through it gives that text's
matching statistics: for each word, the length of the longest indexed n-gram that ends there.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortkit.llm.ragged import expand_ranges, lengths_to_row_indices
from cohortkit.llm.words import Words

_ROOT_STATE = 0
_UNKNOWN = -1
_LANE_WORDS = 512


@dataclass(frozen=True)
class SuffixAutomaton:
    """An immutable suffix automaton with a sorted transition table.

    State `s` represents the n-grams of `depth[link[s]] + 1` to `depth[s]` words that share the same
    set of end positions.
    """

    vocabulary: pa.Array
    edges: (
        np.ndarray
    )  # Sorted `state * len(vocabulary) + symbol` keys, followed by a sentinel
    targets: np.ndarray
    link: np.ndarray
    depth: np.ndarray
    first_owner: (
        np.ndarray
    )  # Minimum owner id among the texts containing the state's n-grams

    @classmethod
    def build(cls, words: Words, owner_ids: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton from the texts in `words`, which must be sorted by `owner_ids`."""
        encoded = words.to_arrow().dictionary_encode()
        symbols = encoded.indices.to_numpy()
        transitions = [{}]
        link = [-1]
        depth = [0]
        owner = [np.iinfo(np.int64).min]

        def add_state(
            outgoing: dict, suffix_link: int, max_length: int, owner_id: int
        ) -> int:
            transitions.append(outgoing)
            link.append(suffix_link)
            depth.append(max_length)
            owner.append(owner_id)
            return len(transitions) - 1

        def get_or_clone_target(state: int, symbol: int) -> int:
            """Return the target of `symbol`, cloning it unless its depth is `depth[state] + 1`."""
            target = transitions[state][symbol]
            if depth[target] == depth[state] + 1:
                return target
            clone = add_state(
                transitions[target].copy(),
                link[target],
                depth[state] + 1,
                owner[target],
            )
            link[target] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]
            return clone

        for text_owner, (start, end) in zip(owner_ids.tolist(), pairwise(words.bounds)):
            last = _ROOT_STATE
            for symbol in symbols[start:end].tolist():
                if symbol in transitions[last]:
                    last = get_or_clone_target(last, symbol)
                    continue
                state, last = last, add_state(
                    {}, _ROOT_STATE, depth[last] + 1, text_owner
                )
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol] = last
                    state = link[state]
                if state >= 0:
                    link[last] = get_or_clone_target(state, symbol)

        link[_ROOT_STATE] = _ROOT_STATE
        sources = lengths_to_row_indices(np.fromiter(map(len, transitions), np.int64))
        edges = sources * len(encoded.dictionary) + np.fromiter(
            chain(*transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges)
        return cls(
            encoded.dictionary,
            np.append(edges[order], np.iinfo(np.int64).max),
            np.append(targets[order], np.int32(_ROOT_STATE)),
            np.array(link, np.int32),
            np.array(depth, np.int32),
            np.array(owner, np.int64),
        )

    def matching_statistics(
        self, words: Words, min_length: int = 1, owner_limits: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each word.

        Lengths below `min_length` may be reported as 0. `owner_limits` has one value per text in
        `words` and restricts that text to matches with a strictly smaller owner id.

        Matching is vectorized across lanes: in each iteration, every lane either consumes a word
        or follows a suffix link.
        """
        symbols = (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        lengths, states = np.zeros((2, len(words)), np.int32)
        pos, start, end = self._lanes(words, symbols != _UNKNOWN, min_length)
        state, length = np.zeros((2, len(pos)), np.int64)
        while len(pos):
            edge_key = state * len(self.vocabulary) + symbols[pos]
            edge_idx = np.searchsorted(self.edges, edge_key)
            found = self.edges[edge_idx] == edge_key
            target = self.targets[edge_idx]
            if owner_limits is not None:
                found &= self.first_owner[target] < owner_limits[words.text_of[pos]]

            should_advance = found | (state == _ROOT_STATE)
            fallback = self.link[state]
            state = np.where(found, target, fallback).astype(np.int64)
            length = np.where(found, length + 1, self.depth[fallback])
            matched = np.flatnonzero(found & (pos >= start))
            lengths[pos[matched]], states[pos[matched]] = (
                length[matched],
                state[matched],
            )
            pos += should_advance
            if not (active := pos < end).all():
                pos, start, end, state, length = (
                    v[active] for v in (pos, start, end, state, length)
                )
        return lengths, states

    def suffix_states(self, states: np.ndarray, length: int) -> np.ndarray:
        """Return the state of each match's `length`-word suffix. Matches must not be shorter."""
        states = states.astype(np.int64)
        active = np.arange(len(states))
        while len(active := active[self.depth[self.link[states[active]]] >= length]):
            states[active] = self.link[states[active]]
        return states

    def _lanes(
        self, words: Words, in_vocab: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, ...]:
        """Split the words into lanes, i.e. ranges that can be matched independently.

        No match crosses a text boundary or an out-of-vocabulary word, so both delimit segments.
        Long segments are split into several lanes, each scanned from before its first word with an
        overlap of the maximum match length. Returns the scan starts, lane starts and lane ends.
        """
        is_continuation = np.zeros(len(in_vocab) + 1, bool)
        is_continuation[1:-1] = in_vocab[1:] & in_vocab[:-1]
        is_continuation[words.bounds] = False
        starts = np.flatnonzero(in_vocab & ~is_continuation[:-1])
        ends = np.flatnonzero(in_vocab & ~is_continuation[1:]) + 1
        starts, ends = (
            starts[ends - starts >= min_length],
            ends[ends - starts >= min_length],
        )

        overlap = int(self.depth.max())
        stride = max(_LANE_WORDS, overlap)
        lane_counts = -(-(ends - starts) // stride)
        starts = np.repeat(starts, lane_counts)
        ends = np.repeat(ends, lane_counts)
        lane_starts = starts + expand_ranges(0, lane_counts) * stride
        return (
            np.maximum(lane_starts - overlap, starts),
            lane_starts,
            np.minimum(lane_starts + stride, ends),
        )
