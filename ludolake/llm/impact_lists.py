"""Top-k search over one document shard using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

Each term has a posting list sorted by descending impact. A document read from one list is looked up in all others,
marking its positions there as seen. A list's best position is the end of its contiguous prefix of seen positions,
so it can be ahead of the last one read. The impacts after the best positions bound the score of any unseen document.
"""

from typing import NamedTuple

import numpy as np

from ludolake.llm.arrays import spread

_LOOKUPS_PER_STEP = 2**20


class Leaders(NamedTuple):
    """The running top-k results: at most `k` documents, sorted by descending score, then ascending id."""

    k: int
    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)

    @property
    def least_score(self) -> int:
        """The minimum score needed to enter the top k. Ties are broken by id."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def joined_by(self, doc_ids: np.ndarray, scores: np.ndarray) -> "Leaders":
        """Return the top k after merging in the given documents."""
        meets_threshold = scores >= self.least_score
        doc_ids = np.append(self.doc_ids, doc_ids[meets_threshold])
        scores = np.append(self.scores, scores[meets_threshold])
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        return Leaders(self.k, doc_ids[top_indices], scores[top_indices])


class ImpactIndex:
    """Concatenated posting lists for all terms. Each posting holds a term, a row index into `doc_ids` and an impact."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        rows: np.ndarray,
        impacts: np.ndarray,
    ):
        order = np.lexsort((-impacts, terms))
        self._doc_ids = doc_ids
        self._terms = terms[order]
        self._rows = rows[order]
        self._impacts = impacts[order]
        keys = self._terms * len(doc_ids) + self._rows
        self._position_of_key = np.argsort(keys)
        self._keys = keys[self._position_of_key]
        self.documents_scored = 0

    def _score(
        self, rows: np.ndarray, terms: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Score the documents against each term's posting list, marking the matched positions in `seen`."""
        lookup_keys = terms[:, None] * len(self._doc_ids) + rows
        key_indices = np.searchsorted(self._keys[:-1], lookup_keys)
        positions = self._position_of_key[key_indices]
        found = self._keys[key_indices] == lookup_keys
        seen[positions[found]] = True
        self.documents_scored += len(rows)
        return self._impacts[positions].sum(axis=0, where=found)

    def search(self, terms: np.ndarray, top_k: Leaders) -> Leaders:
        """Return `top_k` merged with this shard's results. Query terms must be distinct.

        Each round reads a growing batch of positions after the best positions, skipping those already seen, so no
        document is scored twice. Exhausted posting lists contain no unseen documents and are dropped.
        """
        cursors, ends = np.searchsorted(self._terms, [terms, terms + 1])
        seen = np.zeros(len(self._rows), bool)
        batch_size = 2
        while True:
            terms, cursors, ends = (
                array[cursors < ends] for array in (terms, cursors, ends)
            )
            if self._impacts[cursors].sum() < top_k.least_score:
                return top_k
            list_indices, offsets = spread(np.minimum(ends - cursors, batch_size))
            positions = cursors[list_indices] + offsets
            candidates = np.unique(self._rows[positions[~seen[positions]]])
            for rows in np.array_split(
                candidates, 1 + len(candidates) * len(terms) // _LOOKUPS_PER_STEP
            ):
                top_k = top_k.joined_by(
                    self._doc_ids[rows], self._score(rows, terms, seen)
                )
            # The position at each cursor is now seen, so an argmin of 0 means the list is exhausted.
            cursors = cursors + [
                seen[start:end].argmin() or end - start
                for start, end in zip(cursors, ends)
            ]
            batch_size += batch_size // 2
