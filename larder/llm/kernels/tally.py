"""Aggregation of a tile's linked pairs into one row per member."""

import numpy as np
import pyarrow as pa


class LinkAccumulator:
    """Tracks link counts and connected components for a tile's `members` (key, copies)."""

    def __init__(self, members: pa.Table):
        self._keys = members["key"]
        self._copies = members["copies"].to_numpy()
        self._links = np.zeros(members.num_rows, np.int64)
        self._roots = np.arange(members.num_rows)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link rows `left[i]` and `right[i]`. Each pair must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def connected_to(self, is_selected: np.ndarray) -> np.ndarray:
        """Return a mask of the members whose connected component contains a selected member."""
        return np.isin(self._roots, self._roots[is_selected])

    def table(self) -> pa.Table:
        """Return each linked member's `key` with its tile-local `root` key and `n_links`."""
        linked = np.flatnonzero(self._links)
        keys = self._keys.take(linked)
        roots = self._keys.take(self._roots[linked])
        return pa.table({"key": keys, "root": roots, "n_links": self._links[linked]})
