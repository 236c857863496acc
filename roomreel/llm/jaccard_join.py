"""Jaccard similarity self-join on word shingles, with LSH forest candidate generation and exact verification.

1. Rows with identical shingle sets collapse into one node, so exact duplicates are never compared pairwise.
2. The forest is truncated at the greatest depth that meets the target recall for a pair exactly at the threshold.
   Nodes that share a branch (LSH bucket) at that depth must be compared. Most share none and are pruned.
3. Candidates are grouped into blocks of bounded size, and a large family (coarse cluster) spans many blocks. Two
   blocks that share a branch form a tile, which receives the texts of the nodes on the shared branches. Each text
   is therefore shuffled once per tile rather than once per pair, and each pair belongs to exactly one tile.
4. Each tile sorts its labels into tries and progressively shortens the matched prefix, verifying each new pair.
   The search runs at least to the depth from step 2, and continues while the links (verified pairs) added by a
   step show that recall before that step was below the target.

A large family of near-duplicates would still need a tile for every pair of its blocks. However, Jaccard distance is
a metric, so all texts within half the maximum distance of the family's consensus are linked to each other. They
form a clique whose links are counted without being enumerated, and only links to texts outside it need tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from roomreel.llm import arrays, lsh_forest, tasks
from roomreel.llm.corpus import join_texts, row_key
from roomreel.llm.shingles import ShingleSets
from roomreel.llm.text import to_bytes_list
from roomreel.operators.graph import connected_components
from roomreel.operators.joins import join_skewed, disable_broadcast, union_all
from roomreel.operators.ranges import explode_range
from roomreel.session import get_shuffle_partitions
from roomreel.sources import scratch

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SIGNATURE_SCHEMA = "key struct<doc_id: long, text: long>, digest_high long, digest_low long, shingles long, labels array<long>"
_LINKS_SCHEMA = "left_id long, right_id long, similarity double"
_SUMMARY_SCHEMA = "node long, root long, links long"
# Minimum weight of a node when sizing blocks. This bounds a tile's pair count as well as its size in bytes.
_MIN_SHINGLES = 2048
_ROUNDING_ERROR = 1e-12

Links = tuple[np.ndarray, np.ndarray, np.ndarray]
Report = Callable[[pa.RecordBatch, Links], tasks.Columns]


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose shingle sets (`shingle_words`-grams) have a Jaccard similarity of at least `threshold`.

    There are no false positives, and each true link is found with probability at least `target_recall`.
    `block_shingles` only controls task size: the number of candidates or matches per text is not capped.

    A text with too few words forms a single shingle, so null, empty and blank texts are all duplicates of each other.
    Long texts are shingled in full. Rows with null or duplicate ids are processed normally, and null ids sort
    first. Empty input returns no rows. Other columns never affect the result, regardless of name.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    trees: int = 32
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= 1
            and 1 <= self.trees <= lsh_forest.MAX_TREES
        ):
            raise ValueError(
                f"need 0 < threshold <= 1, shingle_words >= 1 and 1 <= trees <= {lsh_forest.MAX_TREES}"
            )
        if not self._meets_target(1):
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall} at {self.threshold}"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id` and `n_links` (the number of other rows it is linked to) for each row.

        A class is a connected component of the similarity graph, identified by its smallest `doc_id`.
        """
        signatures, nodes = self._sign(docs)
        classified = join_skewed(
            signatures.select("key", *_DIGEST_COLUMNS),
            self._classify(docs, nodes).drop("key"),
            _DIGEST_COLUMNS,
        )
        return classified.select(
            "key.doc_id", col("first_key.doc_id").alias("class_id"), "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest `doc_id` in each class, preserving all columns."""
        classified = self._classify(docs, self._sign(docs)[1])
        keys_to_keep = scratch.materialize(
            classified.filter(col("key") == col("first_key")).select("key")
        )
        keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
        return (
            join_texts(keyed_docs, keys_to_keep, "left_semi")
            .dropDuplicates(["key"])
            .select("row.*")
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between representatives (`left_id`, `right_id`, `similarity`) and a row mapping.

        The mapping has `doc_id` and `representative_id`, the smallest id among rows with the same shingle set.
        """
        signatures, nodes = self._sign(docs)
        branches = self._shared_branches(nodes)
        candidates = self._candidates(docs, nodes, branches)
        blocks = self._blocks(candidates.withColumn("in_clique", lit(False)))
        links = self._search(
            candidates, _seats(branches, blocks), _list_links, _LINKS_SCHEMA
        )
        representatives = nodes.select(
            *_DIGEST_COLUMNS, col("key.doc_id").alias("representative_id")
        )
        return links, join_skewed(signatures, representatives, _DIGEST_COLUMNS).select(
            "key.doc_id", "representative_id"
        )

    def _meets_target(self, depth: int) -> bool:
        return (
            lsh_forest.recall(self.threshold, depth, self.trees) >= self.target_recall
        )

    def _sign(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-row digests and LSH labels, and one `node` per digest with its minimum `key` and `copies` count."""

        def compute_signatures(batch: pa.RecordBatch) -> tasks.Columns:
            shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
            labels = arrays.matrix_to_list_array(
                lsh_forest.compute_labels(shingle_sets, self.trees)
            )
            return {
                "key": batch["key"],
                **dict(zip(_DIGEST_COLUMNS, shingle_sets.digests())),
                "shingles": shingle_sets.sizes,
                "labels": labels,
            }

        signatures = scratch.materialize(
            tasks.map_texts(
                docs.select(row_key().alias("key"), "text"),
                compute_signatures,
                _SIGNATURE_SCHEMA,
            )
        )
        agg_exprs = (first(name).alias(name) for name in ("shingles", "labels"))
        nodes = signatures.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("key").alias("key"), count("*").alias("copies"), *agg_exprs
        )
        return signatures, scratch.materialize(
            nodes.withColumn("node", monotonically_increasing_id())
        )

    def _shared_branches(self, nodes: DataFrame) -> DataFrame:
        """Return (`branch`, `node`) rows for branches with multiple nodes, with the branch's minimum node as `hub`."""
        depth = max(filter(self._meets_target, range(1, lsh_forest.DEPTH + 1)))
        labels = nodes.select("node", explode("labels").alias("label"))
        leaves = labels.select(
            "node", shiftright("label", lsh_forest.suffix_bits(depth)).alias("branch")
        )
        branches = leaves.groupBy("branch").agg(
            F.min("node").alias("hub"), count("*").alias("leaves")
        )
        shared_branches = branches.filter(col("leaves") > 1).drop("leaves")
        return scratch.materialize(
            join_skewed(leaves, disable_broadcast(shared_branches), "branch")
        )

    def _candidates(
        self, docs: DataFrame, nodes: DataFrame, branches: DataFrame
    ) -> DataFrame:
        """Return the nodes on shared branches with their `text` and `family` (the minimum hub, followed for two hops).

        Family assignment does not affect the links. This heuristic co-locates most neighbours, reducing the tile count.
        """
        hubs = branches.groupBy("node").agg(F.min("hub").alias("hub"))
        families = nodes.drop(*_DIGEST_COLUMNS).join(
            join_skewed(hubs, hubs.toDF("hub", "family"), "hub").drop("hub"), "node"
        )
        texts = docs.select(row_key().alias("key"), "text")
        return scratch.materialize(
            join_texts(texts, families, "inner").dropDuplicates(["key"])
        )

    def _dealt(self, candidates: DataFrame, group_col: str) -> DataFrame:
        """Hash-partition each group into blocks, adding the block count (`blocks`) and block index (`part`)."""
        weight = F.sum(greatest("shingles", lit(_MIN_SHINGLES)))
        block_counts = candidates.groupBy(group_col).agg(
            ceil(weight / self.block_shingles).alias("blocks")
        )
        return join_skewed(candidates, block_counts, group_col).withColumn(
            "part", pmod(xxhash64("node"), "blocks")
        )

    def _blocks(self, candidates: DataFrame) -> DataFrame:
        """Assign each `node` to a `block`. Each `group`, keyed by (`family`, `in_clique`), gets consecutive block ids."""
        grouped = candidates.withColumn(
            "group", shiftrightunsigned(xxhash64("family", "in_clique"), 2)
        )
        block = (col("group") + col("part")).alias("block")
        return scratch.materialize(
            self._dealt(grouped, "group").select("node", "group", "in_clique", block)
        )

    def _cliques(self, candidates: DataFrame) -> DataFrame:
        """Find the nodes close to the consensus of each multi-block family, with the family id as `clique`."""

        def compute_consensus(block: pa.RecordBatch) -> tasks.Columns:
            consensus = ShingleSets.of(block["text"], self.shingle_words).consensus()
            return {
                "family": block["family"][:1],
                "blocks": block["blocks"][:1],
                "consensus": [consensus.tobytes()],
            }

        def filter_clique_members(batch: pa.RecordBatch) -> tasks.Columns:
            consensus = np.frombuffer(
                b"".join(to_bytes_list(batch["consensus"])), np.uint64
            )
            block = batch.filter(batch["node"].is_valid())
            similarities = ShingleSets.of(
                block["text"], self.shingle_words
            ).similarities_to(consensus)
            members = block.filter(
                similarities > (1 + self.threshold) / 2 + _ROUNDING_ERROR
            )
            return {
                "node": members["node"],
                "copies": members["copies"],
                "clique": members["family"],
            }

        large_families = self._dealt(candidates, "family").filter(col("blocks") > 1)
        large_families = scratch.materialize(
            large_families.select("family", "blocks", "part", "node", "copies", "text")
        )
        consensus = tasks.map_groups(
            large_families.filter(col("part") == 0),
            ["family"],
            compute_consensus,
            "family long, blocks long, consensus binary",
        )
        with_consensus = union_all(
            [
                large_families,
                explode_range(consensus, "part", lit(0), col("blocks") - 1),
            ]
        )
        members = tasks.map_groups(
            with_consensus,
            ["family", "part"],
            filter_clique_members,
            "node long, copies long, clique long",
        )
        return scratch.materialize(members)

    def _search(
        self,
        candidates: DataFrame,
        tile_assignments: DataFrame,
        report: Report,
        schema: str,
    ) -> DataFrame:
        """Find the links in each tile and convert them to output rows with `report`."""
        tile_nodes = tile_assignments.join(
            candidates.select("node", "key", "copies", "labels", "text"), "node"
        )
        # Tiles from large families are the most expensive, so distribute them round-robin instead of by hash.
        num_partitions = get_shuffle_partitions(tile_assignments.sparkSession)
        low = least("block", "other_block")
        high = greatest("block", "other_block")
        partition_id = (
            (low + (high - low) % num_partitions * math.isqrt(num_partitions))
            % num_partitions
        ).cast("int")
        tile_cols = {"task": partition_id, "low_block": low, "high_block": high}
        tiles = tile_nodes.withColumns(tile_cols).repartitionById(
            num_partitions, "task"
        )
        return tasks.map_groups(
            tiles,
            list(tile_cols),
            lambda batch: report(batch, self._links_in(batch)),
            schema,
        )

    def _links_in(self, tile: pa.RecordBatch) -> Links:
        """Return matching row pairs and their similarities between the tile's two blocks, which may be the same."""
        shingle_sets = ShingleSets.of(tile["text"], self.shingle_words)
        labels = arrays.list_array_to_matrix(tile["labels"], self.trees)
        blocks = tile["block"].to_numpy()
        query_rows, indexed_rows = (
            np.flatnonzero(blocks == tile[side].to_numpy())
            for side in ("low_block", "high_block")
        )
        links, num_links = [], 0
        for depth, left, right in lsh_forest.iter_candidate_pairs(
            labels[query_rows], labels[indexed_rows]
        ):
            left = query_rows[left]
            right = indexed_rows[right]
            is_unique_pair = (left < right) | (blocks[left] != blocks[right])
            links.append(
                shingle_sets.similar(
                    left[is_unique_pair], right[is_unique_pair], self.threshold
                )
            )
            num_added = len(links[-1][0])
            num_links += num_added
            if (
                self._meets_target(depth)
                and num_links - num_added >= self.target_recall * num_links
            ):
                break
        return tuple(np.concatenate(column) for column in zip(*links))

    def _classify(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each node's digest, `key`, minimum key in its class (`first_key`) and per-row `n_links`."""
        branches = self._shared_branches(nodes)
        candidates = self._candidates(docs, nodes, branches)
        cliques = self._cliques(candidates)
        in_clique = col("clique").isNotNull()
        blocks = self._blocks(
            candidates.join(cliques, "node", "left").withColumn("in_clique", in_clique)
        )
        tile_summaries = self._search(
            candidates, _seats(branches, blocks), _summarise_links, _SUMMARY_SCHEMA
        )
        summaries = scratch.materialize(
            tile_summaries.union(_summarise_cliques(cliques))
        )

        components = connected_components(
            summaries.select(col("node").alias("a"), col("root").alias("b"))
        )
        linked_nodes = (
            summaries.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node", "left")
            .withColumn("component", coalesce("component", "node"))
            .join(nodes.select("node", "key"), "node")
        )
        min_keys = linked_nodes.groupBy("component").agg(
            F.min("key").alias("first_key")
        )
        return nodes.join(
            join_skewed(linked_nodes, min_keys, "component").drop("key"), "node", "left"
        ).select(
            *_DIGEST_COLUMNS,
            "key",
            coalesce("first_key", "key").alias("first_key"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )


def _seats(branches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign nodes to tiles: return each `node` with its `block` and every `other_block` to compare it against.

    For each group, the blocks on a node's branches are collapsed into one range, so a large group that shares many
    branches does not repeat its blocks once per branch. Nodes are not compared against their own clique.
    """
    node_blocks = branches.join(blocks, "node")
    block_ranges = node_blocks.groupBy("branch", col("group").alias("other_group")).agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    return (
        join_skewed(node_blocks, block_ranges, "branch")
        .filter((col("group") != col("other_group")) | ~col("in_clique"))
        .groupBy("node", "block", "other_group")
        .agg(sequence(F.min("first"), F.max("last")).alias("other_blocks"))
        .select("node", "block", explode("other_blocks").alias("other_block"))
    )


def _summarise_cliques(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return join_skewed(cliques, totals, "clique").select(
        "node", "root", col("rows") - col("copies")
    )


def _list_links(tile: pa.RecordBatch, links: Links) -> tasks.Columns:
    left, right, similarity = links
    doc_ids = tile["key"].field("doc_id")
    return {
        "left_id": doc_ids.take(left),
        "right_id": doc_ids.take(right),
        "similarity": similarity,
    }


def _summarise_links(tile: pa.RecordBatch, links: Links) -> tasks.Columns:
    """Aggregate links to one row per linked node, with its linked row count and its component root within the tile."""
    left, right, _ = links
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(counts, src, tile["copies"].to_numpy()[dst])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    linked = np.flatnonzero(counts)
    return {
        "node": tile["node"].take(linked),
        "root": tile["node"].take(roots[linked]),
        "links": counts[linked],
    }
