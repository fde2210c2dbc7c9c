"""Fixed-radius neighbour search: find each profile's candidate cells and fully covered cliques.

A clique (*clump*) is a group of cells whose points are all within the radius of each other, as
happens when many users are nearly identical. A profile whose radius covers a whole clique uses its
aggregates instead of scanning its cells, which keeps the cost linear in the clique's size rather
than quadratic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.vectors import split_batch, to_matrix
from marketloom.operators.clustering.cells import (
    Batches,
    KdPartitioner,
    compute_cell_stats,
    cogroup_skewed_cells,
)
from marketloom.operators.clustering.kd_tree import NODES, Tree

# Expected number of candidate cells per profile. Used to size batches; not a limit.
_EXPECTED_VISITS = 512

_NODE_STATS_SCHEMA = "users double, lowest_user string"


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-d tree index over ``cells``, with a user count and clique flag for each node.

    As in the partitioner, only the ``top`` tree is broadcast; the ``subtrees`` stay distributed.
    """

    cells: KdPartitioner
    top: _AggregateTree
    subtrees: DataFrame | None

    @classmethod
    def among(
        cls, points: DataFrame, partitioner: KdPartitioner, radius: float
    ) -> NeighbourIndex:
        """Aggregate weighted, partitioned ``points`` by cell and roll the stats up the trees."""
        aggregations = F.sum("weight").alias("users"), F.min("user_id").alias("lowest")
        by_region = points.withColumn("cell", partitioner.region())
        top = _AggregateTree.of(
            partitioner.top,
            compute_cell_stats(by_region, partitioner, *aggregations).toArrow(),
            radius,
        )
        if partitioner.subtrees is None:
            return cls(partitioner, top, None)

        def aggregate_subtree(
            region: int, tree: Tree, cell_stats: pa.Table
        ) -> pa.Table:
            root_label = top.lowest_user[top.tree.leaves[region]].as_py()
            return _AggregateTree.of(tree, cell_stats, radius, root_label).to_rows()

        schema = f"{NODES}, {_NODE_STATS_SCHEMA}, is_clump boolean"
        cell_stats = compute_cell_stats(points, partitioner, *aggregations)
        return cls(
            partitioner,
            top,
            partitioner.map_subtrees(cell_stats, aggregate_subtree, schema),
        )

    def visits(self, profiles: DataFrame) -> DataFrame:
        """Return one row per profile and candidate ``cell``, except cells covered by ``clumps``."""
        return (
            self._arrivals(profiles)
            .filter("cell is not null")
            .drop("users", "lowest_user")
        )

    def clumps(self, profiles: DataFrame) -> DataFrame:
        """Return ``users`` and ``lowest_user`` per profile and clique fully within its radius."""
        has_subtree_cliques = (
            self.subtrees is not None and not self.subtrees.filter("is_clump").isEmpty()
        )
        queries = (
            profiles
            if has_subtree_cliques or self.top.is_clump.any()
            else profiles.limit(0)
        )
        return self._arrivals(queries).filter("cell is null").drop("cell")

    def _arrivals(self, profiles: DataFrame) -> DataFrame:
        top = self.top
        first_cells = self.cells.first_cells
        columns = profiles.columns
        schema = f"{profiles.schema.toDDL()}, cell int, {_NODE_STATS_SCHEMA}"
        top_matches = profiles.mapInArrow(top.walk, schema)
        if self.subtrees is None:
            return top_matches

        def search_subtree(nodes: pa.RecordBatch, query_batches: Batches) -> Batches:
            tree = _AggregateTree.from_rows(
                nodes, first_cells[nodes["cell"][0].as_py()], top.radius
            )
            return tree.walk(batch.select(columns) for batch in query_batches)

        nodes = self.subtrees.withColumnRenamed("region", "cell")
        subtree_queries = top_matches.filter("cell is not null")
        subtree_matches = cogroup_skewed_cells(
            nodes, subtree_queries, len(top.tree.leaves), search_subtree, schema
        )
        return subtree_matches.union(top_matches.filter("cell is null"))


@dataclass(frozen=True)
class _AggregateTree:
    """A k-d tree with a tight bounding box, user count and lowest user id for each node."""

    tree: Tree
    users: np.ndarray
    lowest_user: pa.Array
    is_clump: np.ndarray
    radius: float

    @classmethod
    def of(
        cls,
        tree: Tree,
        cell_stats: pa.Table,
        radius: float,
        root_label: str | None = None,
    ) -> _AggregateTree:
        tree, is_internal = tree.fitted(cell_stats), tree.first_child >= 0
        user_counts = np.zeros(len(is_internal))
        min_user_ids = np.full(len(is_internal), None)
        leaves = tree.nodes_of(cell_stats)
        user_counts[leaves], min_user_ids[leaves] = (
            cell_stats["users"].to_numpy(),
            cell_stats["lowest"].to_numpy(),
        )
        for node in np.flatnonzero(is_internal)[::-1]:
            children = slice(tree.first_child[node], tree.first_child[node] + 2)
            user_counts[node] = user_counts[children].sum()
            min_user_ids[node] = min(
                (user_id for user_id in min_user_ids[children] if user_id is not None),
                default=None,
            )
        is_clique = is_internal & (
            np.linalg.norm(tree.fitted_high - tree.fitted_low, axis=1) <= radius
        )
        # A nested clique inherits the outer clique's label, which may come from the parent tree.
        if root_label is not None:
            min_user_ids[0] = root_label
        for node in np.flatnonzero(is_clique):
            min_user_ids[tree.first_child[node]] = min_user_ids[
                tree.first_child[node] + 1
            ] = min_user_ids[node]
        return cls(
            tree, user_counts, pa.array(min_user_ids, pa.string()), is_clique, radius
        )

    @classmethod
    def from_rows(
        cls, nodes: pa.RecordBatch, first_cell: int, radius: float
    ) -> _AggregateTree:
        nodes = nodes.sort_by("node")
        user_counts, is_clique = (
            np.asarray(nodes[name]) for name in ("users", "is_clump")
        )
        return cls(
            Tree.from_rows(nodes, first_cell),
            user_counts,
            nodes["lowest_user"],
            is_clique,
            radius,
        )

    def to_rows(self) -> pa.Table:
        rows = self.tree.to_rows().append_column("users", [self.users])
        rows = rows.append_column("lowest_user", self.lowest_user)
        return rows.append_column("is_clump", [self.is_clump])

    def walk(self, batches: Batches) -> Batches:
        """Yield one row per profile and matching leaf or clique. ``cell`` is null for cliques."""
        expected_cells = min(len(self.tree.leaves), _EXPECTED_VISITS)
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, expected_cells)
        ):
            rows, nodes = self._descend(to_matrix(chunk["profile"]))
            cells = pa.array(self.tree.number[nodes], mask=self.is_clump[nodes])
            matches = chunk.take(rows).append_column("cell", cells)
            matches = matches.append_column("users", pa.array(self.users[nodes]))
            yield matches.append_column("lowest_user", self.lowest_user.take(nodes))

    def _descend(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = self.tree.fitted_low
        high = self.tree.fitted_high

        def covers_clique(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            is_covered = np.zeros(len(rows), bool)
            is_clique = self.is_clump[nodes]
            queries = points[rows[is_clique]]
            clique_nodes = nodes[is_clique]
            to_far_corner = np.maximum(
                queries - low[clique_nodes], high[clique_nodes] - queries
            )
            is_covered[is_clique] = np.linalg.norm(to_far_corner, axis=1) <= self.radius
            return is_covered

        return self.tree.reach(
            points, np.full(len(points), self.radius), stops=covers_clique
        )
