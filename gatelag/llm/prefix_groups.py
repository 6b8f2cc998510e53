"""Per-task logic of the grouped prefix join: filter pairs of groups, expand them, and verify their members.

A *record* is a distinct shingle set: its ``size`` and the ranks of its ``shared`` shingles, rarest first. Unshared
shingles sort before those and can never match, so they are omitted from the prefix. Records with the same size and
prefix form a *group* and are stored contiguously in *blocks* of bounded weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gatelag.llm import arrays

LINKS_SCHEMA = "node long, root long, links long"


def cut_into_blocks(
    batches: Iterator[pa.RecordBatch], block_weight: int
) -> Iterator[pa.RecordBatch]:
    """Add ``block`` and ``group`` columns to sorted records. Each block and group takes the id of its first record.

    A group that overflows its block continues as a new group in the next block.
    """
    block = group = last_prefix = None
    remaining_capacity = 0
    for batch in batches:
        blocks, groups = [], []
        for record, prefix, weight in zip(
            *(batch[name].to_pylist() for name in ("record", "prefix_hash", "weight"))
        ):
            if remaining_capacity <= 0:
                block = record
                remaining_capacity = block_weight
                last_prefix = None
            if prefix != last_prefix:
                group, last_prefix = record, prefix
            remaining_capacity -= weight
            blocks.append(block)
            groups.append(group)
        yield batch.append_column("block", pa.array(blocks, pa.int64())).append_column(
            "group", pa.array(groups, pa.int64())
        )


class Tile:
    """A local join between one block's ``resident`` records (build side) and the ``probing`` records (probe side).

    Records with the same ``node`` are already connected, so they are compared only when ``count_links`` is set.
    """

    def __init__(self, records: pa.Table, percent: int, count_links: bool):
        records = records.sort_by([("resident", "descending"), ("record", "ascending")])
        self._percent = percent
        self._count_links = count_links
        self._sizes = records["size"].to_numpy().astype(np.int64)
        self._copies = records["copies"].to_numpy()
        self._probing = records["probing"].to_numpy()
        self._nodes = records["node"].to_numpy()
        self._roots = self._nodes.copy()
        self._links = np.zeros(len(records), np.int64)

        ranks, self._offsets = arrays.from_list_array(records["shared"])
        vocabulary, self._shingles = np.unique(ranks, return_inverse=True)
        self._lengths = np.diff(self._offsets)
        self._marked = np.zeros(len(vocabulary), bool)

        group_offsets = arrays.run_offsets(records["group"].to_numpy())
        self._leaders = group_offsets[:-1]
        self._members = np.diff(group_offsets)
        self._index_prefixes(int(records["resident"].to_numpy()[self._leaders].sum()))

    def join(self) -> pa.Table:
        """Return the node, root (smallest node in its connected component) and link count of each linked record."""
        for group in np.flatnonzero(self._probing[self._leaders]).tolist():
            candidate_groups = self._partner_groups(group)
            candidates = arrays.expand_ranges(
                self._leaders[candidate_groups], self._members[candidate_groups]
            )
            for record in range(
                self._leaders[group], self._leaders[group] + self._members[group]
            ):
                self._link(record, candidates[candidates < record])
        result = pa.table(
            {"node": self._nodes, "root": self._roots, "links": self._links}
        )
        return result.filter((self._nodes != self._roots) | (self._links > 0))

    def _index_prefixes(self, n_resident_groups: int) -> None:
        """Flatten each group's prefix into entries and build an inverted index of the resident entries by shingle.

        An entry's *reach* is the size of the largest set that can still match if no earlier entry matches.
        """
        sizes = self._sizes[self._leaders]
        prefix_lengths = (
            self._lengths[self._leaders] - (sizes * self._percent + 99) // 100 + 1
        )
        positions = arrays.expand_ranges(self._offsets[self._leaders], prefix_lengths)
        self._entry_offsets = arrays.lengths_to_offsets(prefix_lengths)
        self._entry_groups = arrays.offsets_to_segment_ids(self._entry_offsets)
        self._entry_shingles = self._shingles[positions]
        self._entry_sizes = sizes[self._entry_groups]
        remaining = self._offsets[self._leaders + 1][self._entry_groups] - positions
        self._entry_reaches = (
            remaining * (100 + self._percent) // self._percent - self._entry_sizes
        )

        resident_shingles = self._entry_shingles[
            : self._entry_offsets[n_resident_groups]
        ]
        self._index = np.argsort(resident_shingles)
        self._index_lengths = np.bincount(
            resident_shingles, minlength=len(self._marked)
        )
        self._index_offsets = arrays.lengths_to_offsets(self._index_lengths)

    def _partner_groups(self, group: int) -> np.ndarray:
        """Return the resident groups that pass the prefix, size and positional filters against ``group``."""
        entries = slice(self._entry_offsets[group], self._entry_offsets[group + 1])
        prefix = self._entry_shingles[entries]
        lengths = self._index_lengths[prefix]
        hits = self._index[arrays.expand_ranges(self._index_offsets[prefix], lengths)]
        passes_filters = self._entry_sizes[hits] <= np.repeat(
            self._entry_reaches[entries], lengths
        )
        passes_filters &= self._entry_sizes[entries.start] <= self._entry_reaches[hits]
        return np.flatnonzero(np.bincount(self._entry_groups[hits[passes_filters]]))

    def _link(self, record: int, candidates: np.ndarray) -> None:
        if self._count_links:
            matches = self._verify(record, candidates)
            self._links[record] += self._copies[matches].sum()
            self._links[matches] += self._copies[record]
            return
        unconnected = candidates[self._roots[candidates] != self._roots[record]]
        if len(unconnected):
            # Verify one representative per component first, which usually avoids checking the other members.
            _, first_indices = np.unique(self._roots[unconnected], return_index=True)
            self._verify(record, unconnected[first_indices])
            remaining = np.delete(unconnected, first_indices)
            self._verify(
                record, remaining[self._roots[remaining] != self._roots[record]]
            )

    def _verify(self, record: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that meet the Jaccard threshold with ``record``, and merge their components with it."""
        if not len(candidates):
            return candidates
        record_shingles = self._shingles[
            self._offsets[record] : self._offsets[record + 1]
        ]
        lengths = self._lengths[candidates]
        self._marked[record_shingles] = True
        in_both = self._marked[
            self._shingles[arrays.expand_ranges(self._offsets[candidates], lengths)]
        ]
        self._marked[record_shingles] = False
        overlap = arrays.segment_sums(in_both, arrays.lengths_to_offsets(lengths))
        matches = candidates[
            100 * overlap
            >= self._percent * (self._sizes[record] + self._sizes[candidates] - overlap)
        ]
        if len(matches):
            merged_roots = np.unique(
                np.append(self._roots[matches], self._roots[record])
            )
            self._roots[np.isin(self._roots, merged_roots, kind="sort")] = merged_roots[
                0
            ]
        return matches
