"""Fuzzy matching of words against a lexicon, by intersecting Levenshtein automata with its trie.

Each word has a nondeterministic Levenshtein automaton, stored as one bitmask per edit count (Wu and Manber 1992):
bit ``i`` is set if the word's first ``i`` letters can be transformed into the letters read so far. The automata for
all words traverse the trie together from its root, pruning a branch as soon as no state is active.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

MAX_EDITS = 2
MAX_TERM_LETTERS = 60
STEM_WILDCARD = "*"
NO_MATCH = MAX_EDITS + 1
_LETTERS_PER_EDIT = 4
_STATE_BATCH_SIZE = 1 << 18


def allowed_edits(term: str) -> int:
    """Allow one edit per four letters, up to ``MAX_EDITS``. Stems already match more broadly, so get one fewer."""
    edits = min(len(term.removesuffix(STEM_WILDCARD)) // _LETTERS_PER_EDIT, MAX_EDITS)
    return max(edits - term.endswith(STEM_WILDCARD), 0)


class Lexicon:
    """A trie of terms. A term ending in ``*`` is a stem and is matched as a prefix."""

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(set(terms))
        literals = [term.removesuffix(STEM_WILDCARD) for term in self.terms]
        if not all(0 < len(literal) <= MAX_TERM_LETTERS for literal in literals):
            raise ValueError(f"a term needs between 1 and {MAX_TERM_LETTERS} letters")
        # Number the nodes in breadth-first order so that each node's children are contiguous.
        prefixes = {
            literal[:end] for literal in literals for end in range(1, len(literal) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted({"", *prefixes}, key=lambda p: (len(p), p))
            )
        }
        self._child_counts = np.bincount(
            [nodes[prefix[:-1]] for prefix in prefixes], minlength=len(nodes)
        )
        self._first_child = lengths_to_offsets(self._child_counts)[:-1] + 1
        self._alphabet, self._letters = np.unique(
            [ord(prefix[-1:] or " ") for prefix in nodes], return_inverse=True
        )
        self._widest_level = np.bincount([len(prefix) for prefix in nodes]).max()
        self._reach = max(map(len, nodes)) + MAX_EDITS + 1

        self._word_edits, self._stem_edits, self._edits_below = np.full(
            (3, len(nodes)), -1
        )
        for term, literal in zip(self.terms, literals):
            (self._word_edits if term == literal else self._stem_edits)[
                nodes[literal]
            ] = allowed_edits(term)
            path = [nodes[literal[:end]] for end in range(len(literal) + 1)]
            self._edits_below[path] = np.maximum(
                self._edits_below[path], allowed_edits(term)
            )

    def distances(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's minimum edit distance to a term, within that term's edit limit, or ``NO_MATCH``."""
        batch_size = max(_STATE_BATCH_SIZE // self._widest_level // 8, 1)
        results = [
            self._intersect(words[start : start + batch_size])
            for start in range(0, len(words), batch_size)
        ]
        return np.concatenate([np.empty(0, np.int64), *results])

    def _intersect(self, words: Sequence[str]) -> np.ndarray:
        # Truncate long words: letters this far past the longest term cannot affect a distance within the edit limit.
        letters = (
            np.array(words, f"U{self._reach}")
            .view(np.uint32)
            .reshape(len(words), self._reach)
        )
        accept_masks = np.uint64(1) << np.count_nonzero(letters, axis=1).astype(
            np.uint64
        )
        valid_masks = accept_masks | accept_masks - np.uint64(1)
        letter_masks = self._letter_masks(letters)

        min_distances = np.full(len(words), NO_MATCH)
        word_ids = np.arange(len(words))
        node_ids = np.zeros(len(words), np.int64)
        states = [
            valid_masks & np.uint64((2 << edits) - 1) for edits in range(MAX_EDITS + 1)
        ]
        while len(word_ids):
            fan_out = self._child_counts[node_ids]
            word_ids = np.repeat(word_ids, fan_out)
            node_ids = concat_ranges(self._first_child[node_ids], fan_out)
            prev_states = [np.repeat(state, fan_out) for state in states]
            match_masks = letter_masks[word_ids, self._letters[node_ids]]
            states, word_masks = [prev_states[0] << 1 & match_masks], valid_masks[
                word_ids
            ]
            for same_edits, fewer_edits in zip(prev_states[1:], prev_states):
                states.append(
                    (
                        same_edits << 1 & match_masks
                        | fewer_edits
                        | (fewer_edits | states[-1]) << 1
                    )
                    & word_masks
                )

            active = np.flatnonzero(np.choose(self._edits_below[node_ids], states))
            word_ids, node_ids, states = (
                word_ids[active],
                node_ids[active],
                [state[active] for state in states],
            )
            for edits, state in enumerate(states):
                is_full_match = (self._word_edits[node_ids] >= edits) & (
                    state & accept_masks[word_ids] != 0
                )
                matched = word_ids[
                    is_full_match | (self._stem_edits[node_ids] >= edits) & (state != 0)
                ]
                min_distances[matched] = np.minimum(min_distances[matched], edits)
        return min_distances

    def _letter_masks(self, letters: np.ndarray) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, with bit ``i + 1`` set if the word has that letter at ``i``."""
        word_ids, positions = np.nonzero(letters)
        symbols = np.minimum(
            np.searchsorted(self._alphabet, letters[word_ids, positions]),
            len(self._alphabet) - 1,
        )
        bits = (self._alphabet[symbols] == letters[word_ids, positions]).astype(
            np.uint64
        ) << (positions + 1).astype(np.uint64)
        masks = np.zeros(len(letters) * len(self._alphabet), np.uint64)
        np.add.at(masks, word_ids * len(self._alphabet) + symbols, bits)
        return masks.reshape(len(letters), -1)
