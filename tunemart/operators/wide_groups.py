"""Pair selection within one `cooccurrence` task, for a block of items and a block of partners.

A wide group generates a partner as a candidate only if the pair could be selected because of that group. The
partner's other memberships are deferred and looked up only for existing candidate pairs. Each task processes one
item at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Numbers = TypeVar("Numbers")


@dataclass(frozen=True)
class TopKSelector:
    places: int

    def offers(self, groups: list[np.ndarray], degrees: np.ndarray) -> list[np.ndarray]:
        """Return a mask of candidate partners for each of `groups`, which must be ordered widest first.

        Within a group, two partners are equivalent if they belong to the same wider groups. Consider the narrowest
        group an item shares with a partner. Every equivalent partner there shares at least as many groups with the
        item, and ranks higher if it has a lower degree (belongs to fewer groups overall). So only the few
        lowest-degree partners in each equivalence class are needed.
        """
        class_ids = np.zeros(len(degrees), np.int64)
        num_classes = 1
        candidate_masks = []
        for members in groups:
            order = np.lexsort((members, degrees[members], class_ids[members]))
            _, class_starts, class_indices = np.unique(
                class_ids[members[order]], return_index=True, return_inverse=True
            )
            candidate_masks.append(
                (np.arange(len(members)) - class_starts[class_indices] <= self.places)[
                    np.argsort(order)
                ]
            )
            class_ids[members[order]], num_classes = (
                num_classes + class_indices,
                num_classes + len(class_starts),
            )
        return candidate_masks

    def pick(
        self, item: int, partners: np.ndarray, overlaps: np.ndarray, degrees: np.ndarray
    ) -> np.ndarray:
        similarity = np.where(
            partners == item,
            0,
            overlaps / (degrees[item] + degrees[partners] - overlaps),
        )
        cutoff_index = max(len(partners) - self.places, 0)
        candidates = np.flatnonzero(
            (similarity >= np.partition(similarity, cutoff_index)[cutoff_index])
            & (similarity > 0)
        )
        return candidates[
            np.lexsort((-overlaps[candidates], -similarity[candidates]))[: self.places]
        ]


@dataclass(frozen=True)
class ThresholdSelector:
    threshold: Fraction

    def reached(
        self, overlap: Numbers, item_degree: Numbers, partner_degree: Numbers
    ) -> Numbers:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (item_degree + partner_degree) * numerator
        )

    def offers(self, groups: list[np.ndarray], degrees: np.ndarray) -> list[np.ndarray]:
        """Return a mask of candidate partners for each of `groups`, which must be ordered widest first.

        The partner is the side of the pair that belongs to fewer groups. The threshold implies a minimum overlap of
        ``n`` groups, so the partner's ``n - 1`` widest can be deferred (the prefix filter of Chaudhuri et al., 2006).
        """
        seen_counts = np.zeros(len(degrees), np.int64)
        candidate_masks = []
        for members in groups:
            seen_counts[members] += 1
            candidate_masks.append(
                self.reached(seen_counts[members], degrees[members], degrees[members])
            )
        return candidate_masks

    def pick(
        self, item: int, partners: np.ndarray, overlaps: np.ndarray, degrees: np.ndarray
    ) -> np.ndarray:
        is_smaller = degrees[partners] < degrees[item] + (partners < item)
        return np.flatnonzero(
            is_smaller & self.reached(overlaps, degrees[item], degrees[partners])
        )


PairSelector = TopKSelector | ThresholdSelector


class _AdjacencyLists:
    """A CSR-style mapping from each integer key in ``range(size)`` to its `values`."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, size: int) -> None:
        self._values = values[np.argsort(keys)]
        self._sizes = np.bincount(keys, minlength=size)
        self._ends = np.cumsum(self._sizes)

    def __getitem__(self, key: int) -> np.ndarray:
        return self._values[self._ends[key] - self._sizes[key] : self._ends[key]]

    def gather(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of `keys` and the number of values per key."""
        sizes = self._sizes[keys]
        return (
            self._values[
                np.repeat(self._ends[keys] - np.cumsum(sizes), sizes)
                + np.arange(sizes.sum())
            ],
            sizes,
        )


def select_pairs(cell: pa.Table, selector: PairSelector) -> pa.Table:
    """Return the pairs in `cell` chosen by `selector`, with their full overlap counts.

    Each row of `cell` holds either the membership of an ``item`` or ``partner`` in a wide ``group``, or the number
    of narrow groups ``shared`` by the two.
    """
    item_labels = (
        pc.unique(pa.chunked_array([*cell["item"].chunks, *cell["partner"].chunks]))
        .drop_null()
        .sort()
    )
    group_labels = pc.unique(cell["group"]).drop_null()
    item_ids, partner_ids, group_ids = (
        pc.index_in(cell[column], labels).fill_null(-1).to_numpy()
        for column, labels in (
            ("item", item_labels),
            ("partner", item_labels),
            ("group", group_labels),
        )
    )
    degrees = np.zeros(len(item_labels) + 1, np.int64)
    degrees[item_ids], degrees[partner_ids] = (
        cell[column].fill_null(0).to_numpy() for column in ("reach", "partner_reach")
    )

    groups_by_item = _AdjacencyLists(
        item_ids[partner_ids < 0], group_ids[partner_ids < 0], len(item_labels)
    )
    partner_overlaps = np.column_stack(
        [partner_ids, cell["shared"].fill_null(0).to_numpy()]
    )
    narrow_overlaps_by_item = _AdjacencyLists(
        item_ids[group_ids < 0], partner_overlaps[group_ids < 0], len(item_labels)
    )
    candidates_by_group, deferred_by_partner = _split_memberships(
        group_ids[item_ids < 0],
        partner_ids[item_ids < 0],
        len(group_labels),
        degrees,
        selector,
    )

    selected_pairs = [np.empty((0, 3), np.int64)]
    is_item_group = np.zeros(len(group_labels), bool)
    for item in np.unique(item_ids[item_ids >= 0]):
        item_groups, (narrow_partners, narrow_overlaps) = (
            groups_by_item[item],
            narrow_overlaps_by_item[item].T,
        )
        partners, overlaps = np.unique(
            np.append(candidates_by_group.gather(item_groups)[0], narrow_partners),
            return_counts=True,
        )
        if not len(partners):
            continue
        overlaps[np.searchsorted(partners, narrow_partners)] += narrow_overlaps - 1
        is_item_group[item_groups] = True
        deferred_groups, sizes = deferred_by_partner.gather(partners)
        overlaps += np.bincount(
            np.repeat(np.arange(len(partners)), sizes)[is_item_group[deferred_groups]],
            minlength=len(partners),
        )
        is_item_group[item_groups] = False
        selected_indices = selector.pick(item, partners, overlaps, degrees)
        selected_pairs.append(
            np.column_stack(
                [
                    np.full(len(selected_indices), item),
                    partners[selected_indices],
                    overlaps[selected_indices],
                ]
            )
        )

    items, partners, overlaps = np.concatenate(selected_pairs).T
    columns = [
        item_labels.take(items),
        item_labels.take(partners),
        degrees[items],
        degrees[partners],
        overlaps,
    ]
    return pa.table(columns, ["item", "partner", "reach", "partner_reach", "shared"])


def _split_memberships(
    group_ids: np.ndarray,
    partner_ids: np.ndarray,
    num_groups: int,
    degrees: np.ndarray,
    selector: PairSelector,
) -> tuple[_AdjacencyLists, _AdjacencyLists]:
    """Split memberships into candidate partners per group and deferred groups per partner."""
    widest_first = np.lexsort((group_ids, -np.bincount(group_ids)[group_ids]))
    group_ids = group_ids[widest_first]
    partner_ids = partner_ids[widest_first]
    is_candidate = np.concatenate(
        selector.offers(
            np.split(partner_ids, np.flatnonzero(np.diff(group_ids)) + 1), degrees
        )
    )
    return _AdjacencyLists(
        group_ids[is_candidate], partner_ids[is_candidate], num_groups
    ), _AdjacencyLists(
        partner_ids[~is_candidate], group_ids[~is_candidate], len(degrees)
    )
