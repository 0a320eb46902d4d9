"""Candidate filtering and verification for one tile of shingle sets in the Jaccard join."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import lengths_to_offsets, concat_ranges

LINKS_SCHEMA = "doc_id bigint, other_id bigint, intersection bigint, jaccard double"
SUFFIX_ZONES = 64
"""Number of ranges into which the suffix filter partitions the ordered shingles."""

_MISSING_SENTINEL = np.iinfo(np.int32).max


def ceil_fraction(values: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Compute `ceil(values * fraction)` in integer arithmetic to avoid floating-point error."""
    return -(-values * fraction.numerator // fraction.denominator)


def find_tile_links(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """The similar pairs between a tile's two chunks, or within its only one.

    A row has `size` shingles, of which those that other documents have too are listed in `shared`,
    rarest first. A pair belongs to this tile if the first prefix shingle it has in common is in
    `owned`. With `spanning`, a pair that earlier links already connect is not verified.
    """
    tile = tile.sort_by([("chunk", "ascending"), ("doc_id", "ascending")])
    ids = tile["doc_id"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    probe_rows = np.flatnonzero(chunks == tile["low"][0].as_py())
    target_rows = np.flatnonzero(chunks == tile["high"][0].as_py())
    sets = _ShingleSets(tile, threshold)
    component = np.arange(len(tile))
    links = [np.empty((3, 0), np.int64)]
    for row in probe_rows:
        candidates = target_rows[
            (target_rows > row) & (component[target_rows] != component[row])
        ]
        if not len(candidates):
            continue
        candidates, overlaps = sets.similar(row, candidates)
        if spanning and len(candidates):
            matched_components, first_indices = np.unique(
                component[candidates], return_index=True
            )
            component[np.isin(component, matched_components)] = component[row]
            candidates = candidates[first_indices]
            overlaps = overlaps[first_indices]
        links.append(np.stack([np.full(len(candidates), row), candidates, overlaps]))
    left, right, overlaps = np.concatenate(links, axis=1)
    return pa.table(
        {
            "doc_id": np.minimum(ids[left], ids[right]),
            "other_id": np.maximum(ids[left], ids[right]),
            "intersection": overlaps,
            "jaccard": overlaps / (sets.sizes[left] + sets.sizes[right] - overlaps),
        }
    )


class _ShingleSets:
    """A tile's sets in a flat array, with shingles encoded as order-preserving, zero-based ids."""

    def __init__(self, tile: pa.Table, threshold: Fraction) -> None:
        self.overlap_share = threshold / (1 + threshold)
        self.sizes = tile["size"].to_numpy()
        self.lengths = pc.list_value_length(tile["shared"]).to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.prefix_lengths = self.lengths - ceil_fraction(self.sizes, threshold) + 1
        vocabulary, self.shingles = np.unique(
            pc.list_flatten(tile["shared"]), return_inverse=True
        )
        self.owned = np.isin(
            vocabulary, pc.list_flatten(tile["owned"]).unique(), assume_unique=True
        )
        self.position = np.full(len(vocabulary), _MISSING_SENTINEL, np.int32)

        zone_ids = np.repeat(np.arange(len(tile)) * SUFFIX_ZONES, self.lengths)
        zone_ids += self.shingles * SUFFIX_ZONES // len(vocabulary)
        self.zones = np.bincount(zone_ids, minlength=len(tile) * SUFFIX_ZONES).reshape(
            len(tile), -1
        )

    def similar(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidates whose similarity to `row` meets the threshold, and their overlaps."""
        row_shingles = self.shingles[self.starts[row] :][: self.lengths[row]]
        self.position[row_shingles] = np.arange(len(row_shingles))
        min_overlaps = ceil_fraction(self.sizes[row] + self.sizes, self.overlap_share)
        # Each step computes a tighter but more expensive upper bound on the overlap.
        for bound_fn in (
            self._length_bound,
            self._position_bound,
            self._suffix_bound,
            self._overlap,
        ):
            overlaps = bound_fn(row, candidates)
            meets_threshold = overlaps >= min_overlaps[candidates]
            candidates = candidates[meets_threshold]
            overlaps = overlaps[meets_threshold]
            if not len(candidates):
                break
        self.position[row_shingles] = _MISSING_SENTINEL
        return candidates, overlaps

    def _length_bound(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return np.minimum(self.sizes[row], self.sizes[candidates])

    def _position_bound(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Bound the overlap by the shorter remaining length from the first common prefix shingle.

        The bound is 0 if there is no such shingle or this tile does not own it.
        """
        starts = self.starts[candidates]
        lengths = self.prefix_lengths[candidates]
        prefix_indices = concat_ranges(starts, lengths)
        is_common = (
            self.position[self.shingles[prefix_indices]] < self.prefix_lengths[row]
        )
        first_common = np.minimum.reduceat(
            np.where(is_common, prefix_indices, _MISSING_SENTINEL),
            lengths_to_offsets(lengths)[:-1],
        )
        shingle = self.shingles.take(first_common, mode="clip")
        remaining = np.minimum(
            self.lengths[row] - self.position[shingle],
            starts + self.lengths[candidates] - first_common,
        )
        return np.where(
            (first_common < _MISSING_SENTINEL) & self.owned[shingle], remaining, 0
        )

    def _suffix_bound(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Bound the overlap by summing the smaller of the two sets' shingle counts in each zone."""
        return np.minimum(self.zones[row], self.zones[candidates]).sum(axis=1)

    def _overlap(self, row: int, candidates: np.ndarray) -> np.ndarray:
        lengths = self.lengths[candidates]
        positions = self.position[
            self.shingles[concat_ranges(self.starts[candidates], lengths)]
        ]
        return np.add.reduceat(
            positions < self.lengths[row],
            lengths_to_offsets(lengths)[:-1],
            dtype=np.int64,
        )
