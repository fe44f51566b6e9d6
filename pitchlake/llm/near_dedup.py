"""Cluster near-duplicate documents using MinHash LSH with star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. In each band bucket, members are compared only with the most representative member, the centre.
   A bucket of n documents thus yields n - 1 candidates, and near duplicates link to their original.
3. Members that remain disconnected may still be similar to each other. Exact bounds prune nearly
   all of them, and each remaining one becomes the centre of a star. Bucket sizes are not capped.

Every edge is verified on the full shingle sets, so false negatives only occur for pairs that share
no band. With 32 bands of 4 bins, the rate is 5 in a million pairs at a similarity of 0.75, and 5 in
100 million at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchlake.llm.arrays import run_start_mask, flatten_lists, runs, to_lists
from pitchlake.llm.dataflow import deduplicate_by_key, store, select_texts, without
from pitchlake.llm.minhash import PARITY_WORDS, ShingleSets
from pitchlake.llm.texts import Texts, Words, chunk_batches
from pitchlake.operators.components import connected_components
from pitchlake.operators.skew import build_lookup_table
from pitchlake.relational import aggregate

_SHINGLES_PER_BATCH = 250_000


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. ``percent`` is the Jaccard threshold on sets of word shingles."""

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows_per_band: int = 4

    def suffices(self, overlap: str, total_size: str) -> str:
        """Build the SQL threshold predicate for two sets whose sizes sum to ``total_size``."""
        return (
            f"{100 + self.percent}L * ({overlap}) >= {self.percent}L * ({total_size})"
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size, digest and band buckets of each document's shingle set."""
        for doc_ids, sets in self._sets(batches):
            buckets = _matrix_to_lists(sets.buckets(self.bands, self.rows_per_band))
            columns = [
                doc_ids,
                sets.sizes,
                pa.array(sets.digests(), pa.binary()),
                buckets,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "buckets"]
            )

    def spell_out(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's full shingle set with its size and parity bitmap."""
        for doc_ids, sets in self._sets(batches):
            shingles = to_lists(sets.hashes.view(np.int64), sets.sizes)
            columns = [doc_ids, sets.sizes, shingles, _matrix_to_lists(sets.parities())]
            yield pa.record_batch(columns, ["doc_id", "n", "shingles", "parity"])

    def _sets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, ShingleSets]]:
        for batch in chunk_batches(batches):
            words = Words(Texts(pc.ascii_lower(batch["text"])))
            yield batch["doc_id"], ShingleSets.of(words, self.shingle_words)


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Only
    ASCII letters are lower-cased. A text shorter than the shingle width forms a single shingle.
    Null texts and texts without words never match.
    """
    texts = select_texts(deduplicate_by_key(docs))
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = store(texts.mapInArrow(similarity.sketch, schema)).rows

    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = build_lookup_table(
        non_empty, ["digest"], "min(doc_id) AS first", "count(*) AS copies"
    )
    duplicates = non_empty.join(digest_groups.filter("copies > 1"), "digest").filter(
        "doc_id != first"
    )
    duplicate_lookup = store(duplicates.select("doc_id", "first")).lookup()
    deduplicated = non_empty.join(duplicate_lookup, "doc_id", "left_anti")
    members = deduplicated.selectExpr("doc_id", "explode(buckets) AS bucket")

    components = _label_components(_build_similarity_edges(members, texts, similarity))
    node_expr = "coalesce(first, doc_id) AS node"
    doc_nodes = sketches.join(duplicate_lookup, "doc_id", "left").selectExpr(
        "*", node_expr
    )
    return doc_nodes.join(components, "node", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, node) AS component_id",
        "doc_id = coalesce(smallest, node) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster."""
    docs = deduplicate_by_key(docs)
    return without(docs, near_duplicate_classes(docs, similarity).filter("NOT kept"))


def _build_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges from ``doc_id`` to ``centre`` that connect all similar members of a bucket."""
    bucket_sizes = build_lookup_table(members, ["bucket"], "count(*) AS size").filter(
        "size > 1"
    )
    collisions = store(members.join(bucket_sizes, "bucket")).rows
    # The document with the most bucket collisions is the most representative and ranks first.
    ranks = store(
        aggregate(
            collisions, ["doc_id"], "struct(-sum(size) AS rarity, doc_id) AS rank"
        )
    )
    ranked = collisions.join(ranks.lookup(), "doc_id")
    centres = build_lookup_table(ranked, ["bucket"], "min(rank) AS best")
    leaves = store(
        ranked.join(centres, "bucket").filter("rank != best").drop("size")
    ).rows

    schema = "doc_id long, n long, shingles array<long>, parity array<long>"
    candidate_texts = texts.join(ranks.lookup(), "doc_id", "left_semi")
    sets = store(candidate_texts.mapInArrow(similarity.spell_out, schema)).rows
    candidates = leaves.selectExpr("doc_id", "best.doc_id AS centre", "best")
    edges = _confirmed(candidates, sets, similarity)

    # Documents with the same best-ranked centre are already connected and need no direct edge.
    best_centres = store(aggregate(edges, ["doc_id"], "min(best) AS partner")).lookup()
    clustered = leaves.join(best_centres, "doc_id", "left").selectExpr(
        "bucket", "doc_id", "coalesce(partner, rank) AS circle"
    )
    cross_edges = _confirmed(
        _find_cross_cluster_candidates(clustered, sets, similarity), sets, similarity
    )
    return edges.select("doc_id", "centre").unionByName(cross_edges)


def _find_cross_cluster_candidates(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find same-bucket pairs from different clusters (``circle``) that could meet the threshold."""
    bucket_flags = build_lookup_table(
        members, ["bucket"], "min(circle) != max(circle) AS divided"
    )
    members = store(
        members.join(bucket_flags.filter("divided"), "bucket", "left_semi")
    ).rows

    # The overlap is bounded by the number of a set's shingles that also occur in another cluster.
    clusters = store(
        members.selectExpr("doc_id", "circle.doc_id AS owner").distinct()
    ).lookup()
    shared_counts = _count_shared_shingles(sets.join(clusters, "doc_id"))
    eligible = sets.drop("shingles").join(shared_counts, "doc_id")
    eligible = store(
        eligible.filter(similarity.suffices("shared", "n + shared"))
    ).lookup()
    members = store(members.join(eligible, "doc_id")).rows

    # The best-ranked cluster, often nearly the whole bucket, needs no centres.
    bucket_stats = build_lookup_table(
        members, ["bucket"], "min(circle) AS lead", "min(n) AS smallest"
    )
    centres = members.join(bucket_stats, "bucket").filter("circle > lead")
    centres = store(centres.filter(similarity.suffices("shared", "n + smallest"))).rows
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(PARITY_WORDS)
    )
    max_overlap = f"least(a.shared, b.shared, (a.n + b.n - ({hamming_distance})) DIV 2)"
    is_candidate = (
        f"a.circle > b.circle AND {similarity.suffices(max_overlap, 'a.n + b.n')}"
    )
    candidates = (
        centres.alias("a").join(members.alias("b"), "bucket").filter(is_candidate)
    )
    return candidates.selectExpr("b.doc_id", "a.doc_id AS centre")


def _count_shared_shingles(sets: DataFrame) -> DataFrame:
    """Count each document's shingles that are ``shared`` with another cluster (``owner``).

    Each shingle is shuffled once per batch, however many near duplicates contain it. Shingles with
    the same posting list, such as those of a quoted passage, are aggregated before the lists are
    exploded back to documents.
    """
    schema = "shingle long, low long, high long, holders array<long>"
    postings = sets.select("doc_id", "owner", "shingles").mapInArrow(
        _build_shingle_index, schema
    )
    shared = build_lookup_table(
        postings, ["shingle"], "min(low) != max(high) AS common"
    ).filter("common")
    posting_counts = aggregate(
        postings.join(shared, "shingle", "left_semi"), ["holders"], "count(*) AS shared"
    )
    partial_counts = posting_counts.selectExpr("explode(holders) AS doc_id", "shared")
    return aggregate(partial_counts, ["doc_id"], "sum(shared) AS shared")


def _build_shingle_index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a per-batch inverted index from shingle to min and max ``owner`` and document ids."""
    for batch in batches:
        ends = np.cumsum(batch["shingles"].value_lengths().to_numpy(), dtype=np.int64)
        for start, count in zip(*runs(run_start_mask(ends // _SHINGLES_PER_BATCH))):
            sets = batch.slice(start, count)
            row_indices, shingles = flatten_lists(sets["shingles"])
            order = np.argsort(shingles, kind="stable")
            row_indices, shingles = row_indices[order], shingles[order]
            run_starts, run_lengths = runs(run_start_mask(shingles))
            cluster_ids, doc_ids = (
                sets[name].to_numpy()[row_indices] for name in ("owner", "doc_id")
            )
            low, high = (
                ufunc.reduceat(cluster_ids, run_starts)
                for ufunc in (np.minimum, np.maximum)
            )
            columns = [shingles[run_starts], low, high, to_lists(doc_ids, run_lengths)]
            yield pa.record_batch(columns, ["shingle", "low", "high", "holders"])


def _confirmed(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``candidates`` whose full shingle sets meet the Jaccard threshold."""
    shingles = sets.select("doc_id", "shingles")
    pairs = (
        candidates.distinct()
        .join(shingles, "doc_id")
        .join(shingles.toDF("centre", "theirs"), "centre")
    )
    overlap = "size(array_intersect(shingles, theirs))"
    total_size = "size(shingles) + size(theirs)"
    return store(
        pairs.filter(similarity.suffices(overlap, total_size)).select(
            *candidates.columns
        )
    ).rows


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the ``smallest`` id in its connected component."""
    nodes = edges.selectExpr("explode(array(doc_id, centre)) AS node").distinct()
    labelled = store(connected_components(nodes, edges.toDF("node", "neighbour"))).rows
    min_ids = build_lookup_table(labelled, ["component"], "min(node) AS smallest")
    return store(labelled.join(min_ids, "component").drop("component")).lookup()


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel().view(np.int64), np.full(*matrix.shape))
