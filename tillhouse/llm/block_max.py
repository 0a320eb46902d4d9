"""Exact top-k search in a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.words import lengths_to_offsets, concat_ranges

BLOCK_ROWS = 64
_INITIAL_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex(NamedTuple):
    """Posting lists of sparse vectors with positive weights, in blocks of `BLOCK_ROWS` rows.

    A run is one term's postings in one block. Its maximum weight gives an upper bound on the term's
    contribution to the inner product of any row in the block.
    """

    term_runs: np.ndarray
    """Start offset of each term's runs, followed by the final end offset."""
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    run_postings: np.ndarray
    """Start offset of each run's postings, followed by the final end offset."""
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, term_count: int
    ) -> "BlockMaxIndex":
        """Build an index from the `(row, term, weight)` entries of a sparse matrix."""
        order = np.lexsort((rows, terms))
        rows = rows[order]
        terms = terms[order]
        weights = weights[order]
        blocks = rows // BLOCK_ROWS
        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        term_runs = lengths_to_offsets(
            np.bincount(terms[run_starts], minlength=term_count)
        )
        maxima = np.maximum.reduceat(weights, run_starts)
        return cls(
            term_runs,
            blocks[run_starts],
            maxima,
            np.append(run_starts, len(rows)),
            rows,
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive inner product, along with their scores.

        Ties go to the lower row index. Blocks are scored in descending order of upper bound, in
        growing batches, until no remaining bound reaches the k-th best score.
        """
        counts = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = concat_ranges(self.term_runs[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self.run_maxima[runs])
        candidates = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(candidates):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[candidates[:batch_size]] = True
            batch_rows, batch_scores = self._products(
                runs[block_mask[blocks]], query_weights[block_mask[blocks]]
            )
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            if len(rows) == k:
                candidates = candidates[
                    upper_bounds[candidates] + _ROUNDING_TOLERANCE >= scores[-1]
                ]
        return rows, scores

    def _products(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self.run_postings[runs + 1] - self.run_postings[runs]
        postings = concat_ranges(self.run_postings[runs], counts)
        scores = np.bincount(
            self.rows[postings],
            self.weights[postings] * np.repeat(query_weights, counts),
        )
        rows = np.flatnonzero(scores > 0)
        return rows, scores[rows]
