"""Cluster near-duplicate documents with Order MinHash and keep one document per cluster.

1. Deduplicate documents with identical word sequences.
2. Bucket texts by their LSH band keys, and deduplicate buckets with the same members.
3. Align each bucket's texts in one task and emit only spanning edges. Candidate pairs are never materialized.
4. Split oversized buckets into blocks and search each separately. If a bucket still has several clusters, compare
   every text outside the largest cluster with all others, two blocks at a time. This loses no connections and
   keeps the cost of a single very large cluster linear.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fieldpost.llm.batches import slice_batches, offsets_to_segment_ids, to_binary
from fieldpost.llm.order_minhash import (
    compute_bucket_keys,
    compute_fingerprints,
    shingle_texts,
    find_spanning_edges,
)
from fieldpost.llm.rows import passthrough_struct, text_or_empty
from fieldpost.llm.tasks import set_default_arrow_batch_size
from fieldpost.operators.components import connected_components
from fieldpost.operators.skew import (
    HotGroups,
    lookup_join,
    salted_join,
    get_shuffle_partitions,
)
from fieldpost.storage import materialize

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    shingle_words, similarity: the words per shingle, and the minimum fraction of matches in a shingle alignment.
    bands, sampled: long texts with similarity s share a bucket with a probability of about
        ``1 - (1 - s ** sampled) ** bands``. The defaults give 99.96% recall at 0.8.
    block_texts, block_shingles: the block size. A task holds at most two blocks. These do not affect the result.
    short_tiers: extra bands for short texts, as ``(max shingles, bands, sampled)``. A band samples without
        replacement, so with fewer shingles it is more likely to pick one that differs. The defaults maintain
        99.96% recall at every length.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 20
    sampled: int = 5
    block_texts: int = 1_000
    block_shingles: int = 500_000
    short_tiers: tuple[tuple[int, int, int], ...] = ((256, 4, 5), (16, 10, 2))


def near_duplicate_classes(
    docs: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``class_size`` for each row of ``docs``.

    A cluster is a connected component of the near-duplicate graph. Matching ignores case and the type of whitespace,
    and texts are never truncated. A text shorter than one shingle matches only exact duplicates; null and blank texts
    form one cluster. Repeated rows count as duplicates. Different texts with the same id are clustered independently.
    ``class_id`` is null only if every id in the cluster is. Other columns are ignored, and empty input returns no rows.
    """
    return (
        _NearDuplicateSearch(docs, settings)
        .classes()
        .select("doc_id", col("keeper.doc_id").alias("class_id"), "class_size")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row, with all columns, per ``near_duplicate_classes`` cluster: the one with id ``class_id``."""
    search = _NearDuplicateSearch(docs, settings)
    duplicates = search.classes().filter(col("class_size") > 1)
    keep_flags = materialize(
        duplicates.select(
            "identity", (col("identity") == col("keeper")).alias("stays")
        ).distinct()
    )
    rows = docs.select(passthrough_struct(docs), _row_key())
    unique_rows = search.join_documents(rows, keep_flags, "left_anti")
    canonical_rows = search.join_documents(
        rows, keep_flags.filter("stays"), "left_semi"
    )
    return unique_rows.unionByName(canonical_rows.dropDuplicates(["identity"])).select(
        "row.*"
    )


def _row_key() -> Column:
    """Build a composite key that distinguishes texts with duplicate or null ids and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return struct(*fields).alias("identity")


class _NearDuplicateSearch:
    """A single near-duplicate search. Each distinct text is a graph ``node``, and each cluster has a ``root`` node."""

    def __init__(self, docs: DataFrame, settings: OrderMinHash):
        set_default_arrow_batch_size(docs.sparkSession)
        self._settings = settings
        self._docs = docs.select(_row_key(), text_or_empty())
        self._sketches = materialize(self._sketched())
        distinct_texts = self._sketches.groupBy(
            "fingerprint", "n_shingles", "keys"
        ).agg(F.min("identity").alias("identity"), count("*").alias("copies"))
        self._texts = materialize(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )

    def classes(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``identity``, with its cluster's ``keeper`` and ``class_size``."""
        members = materialize(self._bucket_members())
        blocks = members.select(
            "node",
            col("node").alias("root"),
            xxhash64("key", _block("blocks")).alias("tile"),
        )
        roots = connected_components(self._links(blocks))
        roots = self._join_across_blocks(
            members.filter(col("blocks") > 1).drop("blocks"), roots
        )

        nodes = materialize(
            _with_roots(
                self._texts.select("node", "fingerprint", "identity", "copies"), roots
            )
        )
        cluster_stats = nodes.groupBy("root").agg(
            F.min("identity").alias("keeper"), F.sum("copies").alias("class_size")
        )
        large_clusters = HotGroups(nodes, ["root"])
        clustered_texts = salted_join(
            nodes.select("root", "fingerprint"),
            cluster_stats,
            large_clusters,
            ["fingerprint"],
        )
        rows = self._sketches.select("identity.doc_id", "identity", "fingerprint")
        return salted_join(
            rows,
            clustered_texts,
            HotGroups(nodes, ["fingerprint"], size="copies"),
            ["identity"],
        )

    def join_documents(self, docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join document rows to ``lookup`` on ``identity``, spreading skewed keys across tasks."""
        return lookup_join(
            docs, lookup, ["identity"], [], how, fact_keys=self._sketches
        )

    def _sketched(self) -> DataFrame:
        settings = self._settings
        tiers = [(math.inf, settings.bands, settings.sampled), *settings.short_tiers]

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", _SLICE_BYTES):
                shingles, offsets = shingle_texts(batch["text"], settings.shingle_words)
                yield pa.record_batch(
                    {
                        "identity": batch["identity"],
                        "fingerprint": compute_fingerprints(shingles, offsets),
                        "n_shingles": np.diff(offsets),
                        "keys": compute_bucket_keys(shingles, offsets, tiers),
                    }
                )

        identity_type = self._docs.schema["identity"].dataType.simpleString()
        schema = f"identity {identity_type}, fingerprint binary, n_shingles bigint, keys array<bigint>"
        return self._docs.mapInArrow(compute_sketches, schema)

    def _bucket_members(self) -> DataFrame:
        """Return the members of each bucket with multiple nodes, and the number of ``blocks`` to split it into."""
        entries = self._texts.select("node", "n_shingles", explode("keys").alias("key"))
        buckets = entries.groupBy("key").agg(
            *_sizes(), bit_xor(xxhash64("node")).alias("membership")
        )
        candidate_buckets = buckets.filter(col("texts") > 1).withColumn(
            "blocks", self._blocks_for("texts", "shingles")
        )
        # Don't deduplicate oversized buckets: each is split differently, which connects the blocks of a large cluster.
        by_membership = candidate_buckets.groupBy(
            "membership", "texts", "blocks", when(col("blocks") > 1, col("key"))
        )
        deduped = materialize(
            by_membership.agg(F.min("key").alias("key")).select(
                "key", "blocks", "texts"
            )
        )
        return salted_join(
            entries,
            deduped.drop("texts"),
            HotGroups(deduped, ["key"], size="texts"),
            ["node"],
            "inner",
        )

    def _join_across_blocks(
        self, oversized_buckets: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Merge clusters that are connected by edges between different blocks of an oversized bucket."""
        if oversized_buckets.isEmpty():
            return roots
        members = materialize(
            _with_roots(
                oversized_buckets.join(
                    self._loners(oversized_buckets), "node", "left_anti"
                ),
                roots,
            )
        )
        largest = F.max(struct("texts", "shingles", "root"))
        cluster_sizes = members.groupBy("key", "root").agg(*_sizes())
        buckets = cluster_sizes.groupBy("key").agg(
            largest.root.alias("largest"),
            self._blocks_for(largest.texts, largest.shingles).alias("inner"),
            self._blocks_for(
                F.sum("texts") - largest.texts, F.sum("shingles") - largest.shingles
            ).alias("outer"),
        )
        multi_cluster_buckets = materialize(buckets.filter(col("outer") > 0))
        if multi_cluster_buckets.isEmpty():
            return roots

        # Blocks outside the largest cluster are numbered first and paired with all others. The rest need no comparing.
        in_largest = col("root") == col("largest")
        block = col("block")
        n_outer_blocks = col("outer")
        with_blocks = lookup_join(
            members, multi_cluster_buckets, ["key"], ["node"], "inner"
        ).withColumn(
            "block",
            when(in_largest, n_outer_blocks + _block("inner")).otherwise(
                _block("outer")
            ),
        )
        partner_blocks = sequence(
            lit(0),
            when(in_largest, n_outer_blocks).otherwise(n_outer_blocks + col("inner"))
            - 1,
        )
        block_pairs = with_blocks.withColumn(
            "partner", explode(array_remove(partner_blocks, block))
        )
        tile_id = xxhash64("key", least(block, "partner"), greatest(block, "partner"))
        merged_roots = connected_components(
            self._links(block_pairs.select("node", "root", tile_id.alias("tile")))
        )
        remapped = lookup_join(
            roots, merged_roots.toDF("root", "new_root"), ["root"], ["node"]
        )
        return remapped.select(
            "node", coalesce("new_root", "root").alias("root")
        ).unionByName(merged_roots)

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return the nodes with too many unique shingles to match any other node in ``members``.

        Texts that share only boilerplate inflate a bucket without being near duplicates. A single shingle count
        prunes them before the cross-block comparison, without losing any matches.
        """
        width = self._settings.shingle_words

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", _SLICE_BYTES):
                shingles, offsets = shingle_texts(batch["text"], width)
                text_indices = offsets_to_segment_ids(offsets)
                columns = [
                    batch["node"].take(text_indices),
                    shingles.view(np.int64),
                    (1 / np.diff(offsets))[text_indices],
                ]
                yield pa.record_batch(columns, ["node", "shingle", "share"])

        node_shingles = self._texts_of(members).mapInArrow(
            explode_shingles, "node bigint, shingle bigint, share double"
        )
        shingle_stats = node_shingles.groupBy("shingle").agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            F.sum("share").alias("share"),
        )
        unique_fractions = (
            shingle_stats.filter(col("node") == col("last"))
            .groupBy("node")
            .agg(F.sum("share").alias("share"))
        )
        return unique_fractions.filter(
            col("share") > 1 - self._settings.similarity + 1e-6
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Align the texts within each ``tile`` and return edges between the roots of matching nodes."""
        width = self._settings.shingle_words
        threshold = self._settings.similarity

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", _SLICE_BYTES):
                shingles, offsets = shingle_texts(batch["text"], width)
                truncated_hashes = to_binary(shingles.astype(np.uint32), offsets)
                yield pa.record_batch(
                    {"node": batch["node"], "shingles": truncated_hashes}
                )

        def find_tile_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns))
            )
            for _, tile_rows in groupby(rows, itemgetter(0)):
                _, roots, shingles = zip(*tile_rows)
                texts = [np.frombuffer(buffer, np.uint32) for buffer in shingles]
                if edges := list(find_spanning_edges(texts, roots, threshold)):
                    yield pa.record_batch(
                        list(np.array(edges, np.int64).T), ["node", "other"]
                    )

        node_shingles = self._texts_of(tiles).mapInArrow(
            compute_shingles, "node bigint, shingles binary"
        )
        tile_shingles = tiles.join(node_shingles, "node").select(
            "tile", "root", "shingles"
        )
        partitioned = tile_shingles.repartition(
            get_shuffle_partitions(tiles.sparkSession), "tile"
        ).sortWithinPartitions("tile")
        return partitioned.mapInArrow(find_tile_edges, "node bigint, other bigint")

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        """Look up the text of each distinct node in ``nodes``."""
        node_keys = materialize(
            self._texts.join(nodes.select("node"), "node", "left_semi").select(
                "node", "identity"
            )
        )
        return (
            self.join_documents(self._docs, node_keys, "inner")
            .select("node", "text")
            .dropDuplicates(["node"])
        )

    def _blocks_for(self, n_texts: Column | str, n_shingles: Column | str) -> Column:
        blocks_by_texts = try_divide(n_texts, lit(self._settings.block_texts))
        return ceil(
            greatest(
                blocks_by_texts,
                try_divide(n_shingles, lit(self._settings.block_shingles)),
            )
        )


def _sizes() -> list[Column]:
    return [count("*").alias("texts"), F.sum("n_shingles").alias("shingles")]


def _block(block_count_col: str) -> Column:
    return pmod(xxhash64("key", "node"), col(block_count_col))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
