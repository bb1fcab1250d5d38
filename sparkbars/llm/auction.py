"""Shortest paths through a layered lattice using the auction algorithm (Bertsekas, SIAM J. Optimization 1991).

Every node has a price, and no arc may cost less than the price drop along it. The algorithm maintains a single path
from an origin. Each iteration either extends the path along a tight arc (one whose cost equals the price drop), or
raises the terminal node's price and contracts the path. Once the path reaches the destination, the prices solve the
dual problem, and the shortest paths are those made up of tight arcs.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf
from typing import Any, NamedTuple

# Prices are computed for this many layers at a time, working backwards from the destination. A single auction over the
# whole lattice would traverse all of it again every time the origin's price increases.
_LAYERS_PER_AUCTION = 8


class Arc(NamedTuple):
    """An arc to `node + step`, in the same or the next layer. Costs must be non-negative, with no zero-cost cycles."""

    label: Any
    cost: int
    step: int


class Auction:
    """Computes node prices for a lattice where `arcs[node]` lists each node's outgoing arcs in order of preference.

    Nodes are arranged in layers of `width`, and the destination follows the last layer. Every node in the first layer
    is an origin: its price is the cost of its shortest path, or infinity if the destination is unreachable.
    """

    def __init__(self, arcs: Sequence[Sequence[Arc]], width: int) -> None:
        self._arcs = arcs
        self._is_settled = bytearray(len(arcs)) + b"\1"
        self.prices = [inf] * len(arcs) + [0]
        nodes_per_auction = width * _LAYERS_PER_AUCTION
        for start in reversed(range(0, len(arcs), nodes_per_auction)):
            end = min(start + nodes_per_auction, len(arcs))
            initial_price = min(self.prices[end : end + width])
            for layer_start in reversed(range(start, end, width)):
                self._open(range(layer_start, layer_start + width), initial_price)
            for origin in range(start, start + width):
                if self.prices[origin] < inf:
                    self._bid_from(origin)

    def trace(self, origin: int) -> list[Any]:
        """Return the arc labels of the shortest path from `origin`, breaking ties by arc preference.

        Bidding always extends along the first tight arc and prices never fall, so that arc never leads to a dead end.
        """
        node, labels, prices = origin, [], self.prices
        while node < len(self._arcs):
            arc = next(
                arc
                for arc in self._arcs[node]
                if prices[node] == arc.cost + prices[node + arc.step] < inf
            )
            labels.append(arc.label)
            node += arc.step
        return labels

    def _open(self, layer: range, initial_price: float) -> None:
        """Initialize the prices of nodes that can reach the destination. The rest are excluded from every path."""
        prices = self.prices
        for _ in layer:
            for node in layer:
                if prices[node] == inf and any(
                    prices[node + arc.step] < inf for arc in self._arcs[node]
                ):
                    prices[node] = initial_price

    def _bid_from(self, origin: int) -> None:
        """Extend and contract a path until it reaches the destination or a known shortest path to it."""
        prices, path = self.prices, [origin]
        while not self._is_settled[node := path[-1]]:
            candidate_prices = [
                cost + prices[node + step] for _, cost, step in self._arcs[node]
            ]
            min_price = min(candidate_prices)
            if prices[node] == min_price:
                path.append(
                    node + self._arcs[node][candidate_prices.index(min_price)].step
                )
            else:
                prices[node] = min_price
                if node != origin:
                    path.pop()
        for node in path:
            self._is_settled[node] = True
