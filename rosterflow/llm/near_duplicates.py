"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification on the full shingle sets.

1. Compute band hashes and an odd sketch for each text. Documents with identical shingle sets share one node.
2. Documents that share a band are candidates if their sketches are similar. Only enough edges to connect
   a bucket are kept, never all pairs. Their connected components are the candidate clusters.
3. Shuffle each cluster's texts together once, and verify pairs that pass the sketch filter on the full sets.

No bucket or cluster is truncated or collected in full. Documents in an oversized bucket, which usually
share a template, are rebucketed by their rarest shingles (prefix filtering); this loses no matches.
A large cluster is verified in blocks against its most central document, the anchor. Documents left
unanchored are compared with the rest, unless they have too many unique shingles to match anything.
The joins on bucket, cluster and fingerprint rely on adaptive query execution to split skewed keys.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.components import find_component_roots
from rosterflow.llm.minhash import MinHashLSH
from rosterflow.llm.ragged import Ragged, find_runs
from rosterflow.llm.scratch import Scratch
from rosterflow.llm.tables import (
    document_key,
    key_by_document,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from rosterflow.llm.workers import Columns, iter_chunks, map_batches
from rosterflow.operators.joins import Lookup, semi_join
from rosterflow.session import materialize

_SIGNATURE_SCHEMA = "key struct<doc_id: long, text_hash: long>, n_shingles long, fingerprint binary, buckets array<long>, sketch binary"

# Comparing up to this many unanchored blocks with all others is cheaper than counting the cluster's shingles.
_FEW_BLOCKS = 2


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. They affect the execution plan, but not the resulting groups.

    Sketches are compared within buckets of up to `bucket_docs` documents. A block holds about `block_shingles`
    shingles, with each document counted as at least `doc_shingles`. Shingles that account for at least 1 in
    `counted_shingles` of the repeated occurrences in oversized buckets are broadcast, at 16 bytes each.
    """

    bucket_docs: int = 128
    block_shingles: int = 1 << 18
    doc_shingles: int = 512
    counted_shingles: int = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashLSH = MinHashLSH(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. `component_id` is the
    smallest integer `doc_id` in the connected component, and that document is marked `kept`. The similarity
    threshold is inclusive. A row with a null id, a null text or no words matches nothing and is kept.
    Duplicate rows get identical results, and different texts with the same id are evaluated
    independently. Other columns are ignored, and empty input returns no rows.
    """
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash()).alias(
        "key"
    )
    texts = docs.select(key, text_or_empty().cast("binary").alias("text"))
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.keep(
            map_batches(
                texts, partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
            )
        )
        signature_aggs = (
            F.any_value(name).alias(name)
            for name in ("n_shingles", "buckets", "sketch")
        )
        classes = scratch.keep(
            signatures.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(F.min("key").alias("key"), *signature_aggs)
            .withColumn("node", F.monotonically_increasing_id())
        )
        search = _NearDuplicateSearch(texts, classes, similarity, limits, scratch)
        grouped = search.confirm(search.clusters()).join(
            classes.select("node", "key.doc_id"), "node"
        )
        min_ids = scratch.keep(
            grouped.groupBy("root").agg(F.min("doc_id").alias("first_id"))
        )
        components = classes.join(grouped.join(min_ids, "root"), "node", "left").select(
            "fingerprint", F.coalesce("first_id", "key.doc_id").alias("first_id")
        )
        component_id = F.coalesce("first_id", "key.doc_id")
        result_cols = component_id.alias("component_id"), component_id.eqNullSafe(
            F.col("key.doc_id")
        ).alias("kept")
        return materialize(
            signatures.join(components, "fingerprint", "left").select(
                "key.*", "n_shingles", *result_cols
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashLSH = MinHashLSH()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups`, with all columns. Duplicate rows appear once."""
    groups = find_near_duplicate_groups(docs, similarity).withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    row_counts = groups.groupBy("doc_id", "text_hash", "kept").count()
    duplicates = materialize(row_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = Lookup.of(duplicates.filter("kept").select(document_key()))
    if not repeated_keys.row_count:
        return unique_docs
    return unique_docs.union(
        semi_join(key_by_document(docs), repeated_keys, ["key"])
        .dropDuplicates(["key"])
        .select("row.*")
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Find near-duplicate groups among `classes`, the equivalence classes of identical shingle sets.

    Each class is a graph `node` and carries the `key` of one representative text.
    """

    texts: DataFrame
    classes: DataFrame
    similarity: MinHashLSH
    limits: TaskLimits
    scratch: Scratch

    def clusters(self) -> DataFrame:
        """Return `node`, `cluster` and `crowd` (total size of its shared buckets) for each node with a candidate."""
        members = self._shared_buckets(self.classes)
        edges = self._sketch_links(members)
        is_oversized = F.col("size") > self.limits.bucket_docs
        nodes_to_rebucket = Lookup.of(
            self.classes.select("node", "key").join(
                members.filter(is_oversized), "node", "semi"
            )
        )
        if nodes_to_rebucket.row_count:
            rebucketed = self._shared_buckets(self._rarest_shingles(nodes_to_rebucket))
            fallback_edges = rebucketed.filter(is_oversized).select("node", "first")
            edges = edges.union(self._sketch_links(rebucketed)).union(fallback_edges)
        clusters = find_component_roots(edges, self.scratch).toDF("node", "cluster")
        return clusters.join(
            members.groupBy("node").agg(F.sum("size").alias("crowd")), "node"
        )

    def confirm(self, clusters: DataFrame) -> DataFrame:
        """Verify candidate clusters and return `node` and `root`, the smallest node reachable over verified edges."""
        members = self.scratch.keep(
            clusters.join(self.classes.drop("fingerprint", "buckets"), "node")
        )
        anchor = F.max_by("node", F.struct("crowd", "node")).alias("anchor")
        layout = self.scratch.keep(
            members.groupBy("cluster").agg(
                self._blocks(F.lit(True)).alias("blocks"), anchor
            )
        )
        texts = self._texts_of(Lookup.of(members.select("key")))
        cluster_docs = self.scratch.keep(
            members.join(layout, "cluster").join(texts, "key")
        )

        is_anchor = F.col("node") == F.col("anchor")
        block_ids = F.when(is_anchor, _index_range("blocks")).otherwise(
            F.array(_hash_block_id("blocks"))
        )
        entries = cluster_docs.withColumns(
            {
                "tile": F.explode(block_ids),
                "label": F.col("node"),
                "side": (~is_anchor).cast("int"),
            }
        )
        labels = self.scratch.keep(self._confirmed(entries, across_sides=False))
        single_block_roots = (
            labels.filter("blocks = 1")
            .groupBy("node")
            .agg(F.min("label").alias("root"))
        )
        multi_block = labels.filter("blocks > 1")
        if multi_block.isEmpty():
            return single_block_roots
        edges = multi_block.union(
            self._confirm_loose(cluster_docs, multi_block)
        ).select(F.col("node").alias("a"), "label")
        return single_block_roots.union(
            find_component_roots(edges.toDF("a", "b"), self.scratch)
        )

    def _texts_of(self, doc_keys: Lookup) -> DataFrame:
        """Return deduplicated texts for `doc_keys`, with few false positives. The rest of the corpus isn't shuffled."""
        return doc_keys.sift(self.texts, ["key"]).dropDuplicates(["key"])

    def _shared_buckets(self, bucketed: DataFrame) -> DataFrame:
        """Return `bucket`, `node`, `size` and `first` (smallest node) for buckets with at least two members."""
        entries = bucketed.select("node", F.explode("buckets").alias("bucket"))
        sizes = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("node").alias("first")
        )
        return self.scratch.keep(
            entries.join(self.scratch.keep(sizes.filter(F.col("size") > 1)), "bucket")
        )

    def _sketch_links(self, members: DataFrame) -> DataFrame:
        small_bucket_members = members.filter(F.col("size") <= self.limits.bucket_docs)
        with_sketches = small_bucket_members.join(
            self.classes.select("node", "sketch"), "node"
        )
        buckets = (
            with_sketches.groupBy("bucket")
            .agg(F.collect_list(F.struct("node", "sketch")))
            .drop("bucket")
        )
        return map_batches(
            buckets, partial(_link_bucket_members, self.similarity), "a long, b long"
        )

    def _rarest_shingles(self, node_keys: Lookup) -> DataFrame:
        """Return each `node` with its rarest shingles as new `buckets`.

        Prefix filtering is exact for any shingle order; ordering by frequency only keeps the buckets small.
        """
        texts = self.scratch.keep(
            self._texts_of(node_keys)
            .join(node_keys.hinted(), "key")
            .select("node", "text")
        )
        counts = self._shingle_counts(texts, least_per_chunk=2).drop("node")
        is_frequent = (
            F.col("holders")
            >= counts.agg(F.sum("holders")).scalar() / self.limits.counted_shingles
        )
        frequent = counts.filter(is_frequent).toArrow()
        frequent_bc = texts.sparkSession.sparkContext.broadcast(
            frequent.sort_by("shingle")
        )
        prefixes = map_batches(
            texts,
            partial(_compute_shingle_prefixes, self.similarity, frequent_bc),
            "node long, buckets array<long>",
        )
        return self.scratch.keep(prefixes)

    def _confirm_loose(self, cluster_docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Compare documents not connected to their anchor with the rest of their cluster, block by block."""
        node_labels = labels.groupBy("node").agg(
            F.min("label").alias("label"), F.min("anchored").alias("anchored")
        )
        rows = cluster_docs.filter("blocks > 1").join(node_labels, "node")
        is_unanchored = ~F.col("anchored")
        block_counts = self._blocks(is_unanchored).alias("loose"), self._blocks(
            ~is_unanchored
        ).alias("firm")
        sizes = self.scratch.keep(
            rows.groupBy("cluster").agg(
                *block_counts, F.min("n_shingles").alias("smallest")
            )
        )
        clusters_to_prune = sizes.filter(F.col("loose") > _FEW_BLOCKS)
        if not clusters_to_prune.isEmpty():
            rows = rows.join(
                self._too_individual(rows.join(clusters_to_prune, "cluster")),
                "node",
                "anti",
            )
            sizes = self.scratch.keep(rows.groupBy("cluster").agg(*block_counts))
        rows = rows.join(sizes.filter(F.col("loose") > 0), "cluster")
        block_id = F.when(is_unanchored, _hash_block_id("loose")).otherwise(
            F.col("loose") + _hash_block_id("firm")
        )
        partner_ids = _index_range(
            F.when(is_unanchored, F.col("loose") + F.col("firm")).otherwise(
                F.col("loose")
            )
        )
        paired = rows.withColumns(
            {"block": block_id, "partner": F.explode(partner_ids)}
        )
        # A block paired with itself appears on both sides of the comparison.
        sides = F.sequence(
            (F.col("block") > F.col("partner")).cast("int"),
            F.expr("int(block >= partner)"),
        )
        entries = paired.withColumns(
            {
                "tile": F.sort_array(F.array("block", "partner")),
                "label": F.when(is_unanchored, F.col("label")).otherwise(
                    F.col("anchor")
                ),
                "side": F.explode(sides),
            }
        )
        return self._confirmed(entries, across_sides=True)

    def _too_individual(self, rows: DataFrame) -> DataFrame:
        """Return nodes with too few shared shingles to match even the `smallest` set in their cluster."""
        counts = self._shingle_counts(rows.select("node", "text"), least_per_chunk=1)
        unique_counts = counts.filter(F.col("holders") == 1).groupBy("node").count()
        percent = self.similarity.min_percent
        size = F.col("n_shingles")
        is_below_threshold = (100 + percent) * (size - F.col("count")) < percent * (
            size + F.col("smallest")
        )
        return self.scratch.keep(
            rows.join(unique_counts, "node").filter(is_below_threshold).select("node")
        )

    def _shingle_counts(self, texts: DataFrame, least_per_chunk: int) -> DataFrame:
        """Return each `shingle`, its document frequency (`holders`) and one `node` that contains it.

        A chunk only contributes if at least `least_per_chunk` of its documents contain the shingle.
        """
        count_chunks = partial(
            _count_document_frequencies, self.similarity, least_per_chunk
        )
        partial_counts = map_batches(
            texts, count_chunks, "shingle long, holders long, node long"
        )
        return partial_counts.groupBy("shingle").agg(
            F.sum("holders").alias("holders"), F.min("node").alias("node")
        )

    def _confirmed(self, entries: DataFrame, across_sides: bool) -> DataFrame:
        """Merge labels over verified edges within each tile. `anchored` marks entries sharing the first one's label."""
        documents = F.sort_array(
            F.collect_list(F.struct("side", "node", "label", "sketch", "text"))
        )
        # Use a struct key: with cluster as a separate grouping key, Spark would reuse an earlier join's
        # partitioning and leave all of a cluster's tiles in one partition.
        keyed = entries.withColumn("tile", F.struct("cluster", "tile"))
        tiles = keyed.groupBy("tile", "blocks").agg(documents).drop("tile")
        merge_labels = partial(_link_tile_documents, self.similarity, across_sides)
        return map_batches(
            tiles, merge_labels, "blocks long, node long, label long, anchored boolean"
        )

    def _blocks(self, condition: Column) -> Column:
        weight = F.when(
            condition, F.greatest("n_shingles", F.lit(self.limits.doc_shingles))
        ).otherwise(0)
        return F.ceil(F.sum(weight) / self.limits.block_shingles)


def _hash_block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _index_range(limit: Column | str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.try_subtract(limit, F.lit(1)))


def _compute_signatures(
    similarity: MinHashLSH, keys: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    for chunk in iter_chunks(texts):
        shingle_sets = similarity.shingle_sets(texts[chunk])
        buckets, sketches = similarity.summarize(shingle_sets)
        fingerprints = [
            hashlib.sha256(shingles).digest()[:16] if len(shingles) and has_id else None
            for shingles, has_id in zip(
                shingle_sets, keys[chunk].field("doc_id").is_valid().to_pylist()
            )
        ]
        sizes = [len(shingles) for shingles in shingle_sets]
        yield keys[chunk], sizes, fingerprints, list(buckets), [
            sketch.tobytes() for sketch in sketches
        ]


def _decode_sketches(members: pa.StructArray) -> np.ndarray:
    return (
        Ragged.of_texts(members.field("sketch"))
        .values.view(np.uint64)
        .reshape(len(members), -1)
    )


def _link_bucket_members(
    similarity: MinHashLSH, buckets: pa.ListArray
) -> Iterator[Columns]:
    """Run union-find over similar sketches in each bucket, linking each member to its component's smallest node."""
    members = buckets.flatten()
    nodes = members.field("node").to_numpy()
    sketches = _decode_sketches(members)
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    parent = np.arange(len(members))
    left = np.arange(len(members))
    for offset in count(1):
        left = left[left + offset < bucket_ends[left]]
        if not len(left):
            break
        unmerged = left[parent[left] != parent[left + offset]]
        matches = unmerged[
            similarity.may_be_linked(sketches[unmerged], sketches[unmerged + offset])
        ]
        while len(matches):
            root_pairs = np.sort([parent[matches], parent[matches + offset]], axis=0)
            parent[root_pairs[1]] = root_pairs[0]
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            matches = matches[parent[matches] != parent[matches + offset]]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, parent, nodes)
    has_edge = min_nodes[parent] != nodes
    yield nodes[has_edge], min_nodes[parent][has_edge]


def _count_document_frequencies(
    similarity: MinHashLSH, least: int, nodes: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    for chunk in iter_chunks(texts):
        shingle_sets = similarity.shingle_sets(texts[chunk])
        shingles, first_indices, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        first_nodes = np.repeat(
            nodes[chunk].to_numpy(), [len(shingle_set) for shingle_set in shingle_sets]
        )[first_indices]
        yield tuple(
            column[counts >= least]
            for column in (shingles.view(np.int64), counts, first_nodes)
        )


def _compute_shingle_prefixes(
    similarity: MinHashLSH, frequent: Broadcast, nodes: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    frequent_shingles = np.append(
        frequent.value["shingle"].to_numpy(), np.iinfo(np.int64).max
    )
    counts = np.append(frequent.value["holders"].to_numpy(), 0)

    def compute_prefix(shingles: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(frequent_shingles, shingles)
        return similarity.prefix(
            shingles, counts[indices] * (frequent_shingles[indices] == shingles)
        )

    for chunk in iter_chunks(texts):
        yield nodes[chunk], [
            compute_prefix(shingles.view(np.int64))
            for shingles in similarity.shingle_sets(texts[chunk])
        ]


def _link_tile_documents(
    similarity: MinHashLSH, across_sides: bool, blocks: pa.Array, tiles: pa.Array
) -> Iterator[Columns]:
    """Compare each document with later ones in its tile (the other side if `across_sides`), unless already connected."""
    texts = tiles.flatten().field("text")
    shingle_set_iter = (
        shingles
        for chunk in iter_chunks(texts)
        for shingles in similarity.shingle_sets(texts[chunk])
    )
    tile_labels = []
    for tile in tiles:
        members = tile.values
        shingle_sets, sketches = [
            next(shingle_set_iter) for _ in range(len(members))
        ], _decode_sketches(members)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        labels = members.field("label").to_numpy().copy()
        left_end = (
            np.searchsorted(members.field("side").to_numpy(), 1)
            if across_sides
            else len(members) - 1
        )
        for i in np.flatnonzero(sizes[:left_end]):
            start = left_end if across_sides else i + 1
            candidates = start + np.flatnonzero(labels[start:] != labels[i])
            min_sizes = np.minimum(sizes[candidates], sizes[i])
            max_sizes = np.maximum(sizes[candidates], sizes[i])
            candidates = candidates[
                100 * min_sizes >= similarity.min_percent * max_sizes
            ]
            for j in candidates[
                similarity.may_be_linked(sketches[candidates], sketches[i])
            ]:
                if labels[j] != labels[i] and similarity.is_linked(
                    shingle_sets[i], shingle_sets[j]
                ):
                    labels[labels == max(labels[i], labels[j])] = min(
                        labels[i], labels[j]
                    )
        tile_labels.append(labels)
    anchored = np.concatenate([labels == labels[0] for labels in tile_labels])
    n_blocks = np.repeat(blocks.to_numpy(), tiles.value_lengths().to_numpy())
    yield n_blocks, tiles.flatten().field("node"), np.concatenate(tile_labels), anchored
