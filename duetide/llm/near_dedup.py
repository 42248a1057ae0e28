"""Cluster near-duplicates with an LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures.

Identical shingle sets are deduplicated first. Each tree then sorts the documents by its own slice
of their signatures. A ``region`` is an LSH bucket: the documents that share a minimum-depth prefix
in one tree. The search runs in two passes:

1. Top-down, each region is split until its nodes are small. Each document is compared with its
   nearest neighbour by common prefix length, and with the most central nearby document (its hub).
   This takes linear time and connects nearly every duplicate group, regardless of size.
2. Bottom-up, regions that still contain multiple clusters are searched exhaustively, in tiles,
   for cross-cluster pairs only. The first pass therefore does not reduce recall.

Every edge is verified on the full shingle sets. Edges and components are never collected to the
driver.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from duetide.llm.minhash import (
    LABEL_BYTES,
    PAIR_BATCH_SCHEMA,
    PAIR_SIDE_COLUMNS,
    SKETCH_SCHEMA,
    LshForest,
)
from duetide.llm.overlaps import count_cross_cluster_shingles
from duetide.llm.runtime import store, workspace
from duetide.llm.texts import batched_text_udf, to_utf8_bytes
from duetide.operators.graphs import connected_components
from duetide.operators.joins import lookup_join
from duetide.operators.ranking import first_per_group
from duetide.operators.running import running_sum, with_running_aggregates
from duetide.operators.skew import repartition_for_parallelism

_ROW_KEY = ["doc_id", "digest"]
_TILE_KEY = ["low", "high"]

# Minimum weight of a document in a block. This bounds the number of pairs between two blocks.
_MIN_WEIGHT = 256
_SIGNATURES_PER_CALL = 1 << 13


def cluster_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents match if their sets of ASCII-lowercased word shingles meet the similarity threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. A text with fewer words than the shingle size forms a single shingle. A text that is null
    or has no words matches nothing. Texts are never truncated for comparison.

    The result has one row per id. Rows that share an id are treated as one document, using the text
    with the most shingles. Rows with a null id match nothing, have no component and are all kept.
    Other columns are ignored, and empty input produces an empty result.
    """
    null_id_docs = docs.where(isnull("doc_id")).select(
        _minhash_sketch(forest)["n_shingles"].alias("n_shingles"),
        lit(True).alias("kept"),
    )
    return (
        _cluster_documents(docs, forest)
        .drop("digest")
        .unionByName(null_id_docs, allowMissingColumns=True)
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return one row per kept document, plus all rows with a null id, with columns unchanged.

    Ties between rows with the same id and text go to the row whose other columns sort first when
    cast to a string.
    """
    kept_docs = _cluster_documents(docs, forest).where("kept")
    tiebreaker = col("row").dropFields("text").cast("string")
    unique_rows = first_per_group(
        _select_with_row_key(docs, struct("*").alias("row")), _ROW_KEY, [tiebreaker]
    )
    return (
        unique_rows.join(kept_docs, _ROW_KEY, "left_semi")
        .select("row.*")
        .union(docs.where(isnull("doc_id")))
    )


def _select_with_row_key(docs: DataFrame, content: Column) -> DataFrame:
    digest = xxhash64(to_utf8_bytes("text")).alias("digest")
    return docs.where(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint"), digest, content
    )


def _minhash_sketch(forest: LshForest) -> Column:
    return batched_text_udf(forest.sketch, SKETCH_SCHEMA)(to_utf8_bytes("text"))


def _cluster_documents(docs: DataFrame, forest: LshForest) -> DataFrame:
    with workspace(docs.sparkSession) as store_result:
        row_sketches = _select_with_row_key(
            docs, _minhash_sketch(forest).alias("sketch")
        ).select(*_ROW_KEY, "sketch.*")
        longest_per_id = first_per_group(
            row_sketches, ["doc_id"], [desc("n_shingles"), "digest"]
        )
        sketches = store(longest_per_id, "sketches")
        non_empty_sketches = sketches.where(col("n_shingles") > 0)
        unique_sketches = store(
            first_per_group(non_empty_sketches, ["fingerprint"], ["doc_id"]),
            "originals",
        )
        texts = first_per_group(
            _select_with_row_key(docs, to_utf8_bytes("text").alias("data")),
            _ROW_KEY,
            [length("data")],
        )
        components = _find_duplicate_components(unique_sketches, texts, forest)
        fingerprint_clusters = _with_clusters(unique_sketches, components).select(
            "fingerprint", "cluster"
        )
        component_id = coalesce("cluster", "doc_id")
        assignments = lookup_join(
            sketches.drop("signature"), fingerprint_clusters, ["fingerprint"]
        ).select(
            *_ROW_KEY,
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )
        return store_result(assignments, "classes")


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Map each matched document (``node``) to its ``component``, omitting each component's smallest id."""
    entries = _find_colliding_entries(sketches, forest)
    hubs = store(_assign_hubs(entries), "hubs")
    doc_blocks = store(_assign_blocks(sketches.join(hubs, "doc_id"), forest), "members")
    texts = store(
        texts.join(doc_blocks.select(*_ROW_KEY), _ROW_KEY).drop("digest"), "texts"
    )

    hub_pairs = hubs.where(col("votes") > 1).select("doc_id", "hub")
    initial_candidates = _batch_pairs_by_tile(
        _neighbours(entries, forest).union(hub_pairs), doc_blocks
    )
    singleton_clusters = texts.withColumn("cluster", col("doc_id"))
    components = connected_components(
        _verify_candidate_pairs(initial_candidates, singleton_clusters, forest)
    )

    texts = _with_clusters(texts, components)
    remaining_candidates = _find_remaining_candidates(
        _with_clusters(entries, components), doc_blocks, texts, forest
    )
    return connected_components(
        components.union(_verify_candidate_pairs(remaining_candidates, texts, forest))
    )


def _with_clusters(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "cluster"), "doc_id", "left")
    return joined.withColumn("cluster", coalesce("cluster", "doc_id"))


def _path_prefix(depth: int) -> Column:
    return substring("path", 1, LABEL_BYTES * depth)


def _node_hash(depth: int) -> Column:
    return xxhash64("tree", _path_prefix(depth))


def _find_colliding_entries(sketches: DataFrame, forest: LshForest) -> DataFrame:
    """Return each document's ``path`` in every tree where its ``region`` has ``population`` > 1."""
    path_bytes = LABEL_BYTES * forest.max_depth
    paths = [
        substring("signature", 1 + tree * path_bytes, path_bytes)
        for tree in range(forest.trees)
    ]
    entries = sketches.select("doc_id", posexplode(array(*paths)).alias("tree", "path"))
    entries = entries.withColumn("region", _node_hash(forest.min_depth))
    region_sizes = entries.groupBy("region").agg(count("*").alias("population"))
    colliding_regions = store(region_sizes.where(col("population") > 1), "regions")
    return store(entries.join(colliding_regions, "region"), "entries")


def _neighbours(entries: DataFrame, forest: LshForest) -> DataFrame:
    """Pair each document with the predecessor sharing the longest prefixes, summed over all trees.

    A document's leaf is the first node on its path with at most ``leaf_size`` documents. Nodes still
    oversized at maximum depth are salted by id, so no sort handles much more than ``leaf_size`` rows.
    """
    depths = range(forest.min_depth, forest.max_depth + 1)
    path_counts = (
        entries.where(col("population") > forest.leaf_size)
        .groupBy("tree", "path")
        .count()
    )
    nodes = path_counts.select(
        explode(array(*map(_node_hash, depths))).alias("leaf"), "count"
    )
    node_sizes = nodes.groupBy("leaf").agg(F.sum("count").alias("count"))
    oversized_nodes = store(node_sizes.where(col("count") > forest.leaf_size), "full")
    salt = pmod(xxhash64("doc_id", "tree"), ceil(col("count") / forest.leaf_size))
    leaves = entries.withColumn("leaf", col("region"))
    for child_node in [*map(_node_hash, depths[1:]), xxhash64("leaf", salt)]:
        leaf = when(isnull("count"), col("leaf")).otherwise(child_node)
        leaves = (
            leaves.join(oversized_nodes, "leaf", "left")
            .withColumn("leaf", leaf)
            .drop("count")
        )

    leaf_window = Window.partitionBy("leaf").orderBy("path", "doc_id")
    predecessor = lag(struct("doc_id", "path")).over(leaf_window)
    matching_depths = [
        when(col("before.path").startswith(_path_prefix(depth)), depth)
        for depth in depths
    ]
    common_prefix_length = coalesce(*reversed(matching_depths))
    scored_pairs = (
        leaves.withColumn("before", predecessor)
        .groupBy("doc_id", col("before.doc_id").alias("neighbour"))
        .agg(F.sum(common_prefix_length).alias("common"))
        .where(col("common") >= forest.max_depth)
    )
    return first_per_group(
        scored_pairs, ["doc_id"], [desc("common"), "neighbour"]
    ).drop("common")


def _assign_hubs(entries: DataFrame) -> DataFrame:
    """Assign each document the most frequent ``hub`` among its regions, with that count as ``votes``.

    A region's hub is the document whose regions have the largest total size. In a group of edited
    copies this is the original, since each copy is more similar to it than to the other copies.
    """
    centrality = entries.groupBy("doc_id").agg(F.sum("population").alias("standing"))
    scored_entries = entries.select("doc_id", "region").join(centrality, "doc_id")
    hubs = first_per_group(scored_entries, ["region"], [desc("standing"), "doc_id"])
    entries_with_hubs = lookup_join(
        entries, hubs.select("region", col("doc_id").alias("hub")), ["region"]
    )
    votes = entries_with_hubs.groupBy("doc_id", "hub").agg(count("*").alias("votes"))
    return first_per_group(votes, ["doc_id"], [desc("votes"), "hub"])


def _assign_blocks(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Co-locate documents that share a hub in the same or consecutive blocks to reduce replication."""
    aggregates = {"weight": running_sum(f"greatest(n_shingles, {_MIN_WEIGHT})")}
    cumulative_weights = with_running_aggregates(
        docs, [], ["hub", "doc_id"], aggregates
    )
    block = floor(col("weight") / forest.block_shingles).alias("block")
    return cumulative_weights.select(*_ROW_KEY, "n_shingles", "signature", block)


def _batch_pairs_by_tile(pairs: DataFrame, doc_blocks: DataFrame) -> DataFrame:
    pairs = pairs.toDF(*PAIR_SIDE_COLUMNS).where(
        col(PAIR_SIDE_COLUMNS[0]) != col(PAIR_SIDE_COLUMNS[1])
    )
    block_cols = [f"{side}_block" for side in PAIR_SIDE_COLUMNS]
    for side, block_col in zip(PAIR_SIDE_COLUMNS, block_cols):
        pairs = pairs.join(
            doc_blocks.select("doc_id", "block").toDF(side, block_col), side
        )
    pair_batches = pairs.select(
        least(*block_cols), greatest(*block_cols), *map(array, PAIR_SIDE_COLUMNS)
    )
    return pair_batches.toDF(*_TILE_KEY, *PAIR_SIDE_COLUMNS)


def _verify_candidate_pairs(
    pair_batches: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Verify candidate pairs and return the resulting edges between clusters.

    Pairs are grouped by tile (a pair of blocks), and each text is shuffled to a tile only once.
    """
    pair_batches = store(pair_batches, "pairs")
    tile_doc_ids = pair_batches.select(
        *_TILE_KEY, explode(array_union(*PAIR_SIDE_COLUMNS)).alias("doc_id")
    ).distinct()

    def verify_tile(tile_texts: pa.Table, tile_pairs: pa.Table) -> pa.Table:
        return forest.confirm(tile_texts, tile_pairs)

    return (
        repartition_for_parallelism(
            texts.join(store(tile_doc_ids, "needed"), "doc_id"), _TILE_KEY
        )
        .groupBy(*_TILE_KEY)
        .cogroup(
            repartition_for_parallelism(pair_batches, _TILE_KEY).groupBy(*_TILE_KEY)
        )
        .applyInArrow(verify_tile, "node bigint, component bigint")
    )


def _find_remaining_candidates(
    entries: DataFrame, doc_blocks: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Return all cross-cluster pairs that share a region and could meet the similarity threshold."""
    multi_cluster_entries = _find_multi_cluster_entries(entries)
    is_dense_region = col("others") > forest.leaf_size
    dense_texts = texts.join(
        multi_cluster_entries.where(is_dense_region).select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    overlap_counts = store(
        count_cross_cluster_shingles(store(dense_texts, "suspects"), forest), "reach"
    )
    doc_stats = doc_blocks.join(overlap_counts, "doc_id", "left")
    # The overlap bound is computed from documents in dense regions, so it is only valid there.
    max_overlap = when(is_dense_region, zeroifnull("reach")).otherwise(
        col("n_shingles")
    )
    bounded_entries = multi_cluster_entries.join(
        doc_stats.drop("signature"), "doc_id"
    ).withColumn("reach", max_overlap)
    eligible_entries = bounded_entries.where(
        100 * col("reach") >= forest.percent * col("n_shingles")
    )

    multi_cluster_entries = _find_multi_cluster_entries(eligible_entries, "reach")
    n_udf_calls = (
        _replicate_to_tiles(multi_cluster_entries, forest).count()
        // _SIGNATURES_PER_CALL
        + 1
    )
    with_signatures = multi_cluster_entries.join(
        doc_blocks.select("doc_id", "n_shingles", "signature", "block"), "doc_id"
    )
    tiles = _replicate_to_tiles(with_signatures, forest).withColumn(
        "call", pmod(xxhash64("region", *_TILE_KEY), n_udf_calls)
    )
    return (
        repartition_for_parallelism(tiles, ["call"])
        .groupBy("call")
        .applyInArrow(
            lambda tile_entries: forest.plausible_pairs(tile_entries), PAIR_BATCH_SCHEMA
        )
    )


def _find_multi_cluster_entries(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the entries of regions that contain multiple clusters.

    Adds the region's ``largest`` cluster, its size, and the number of entries outside it (``others``).
    """
    entries = store(
        entries.select("region", "tree", "doc_id", "cluster", *extra_cols), "seats"
    )
    cluster_sizes = entries.groupBy("region", "cluster").agg(count("*").alias("size"))
    region_stats = cluster_sizes.groupBy("region").agg(
        max_by("cluster", "size").alias("largest"),
        F.max("size").alias("largest_size"),
        (F.sum("size") - F.max("size")).alias("others"),
    )
    # Materialize so that a task retry cannot break a tie for the largest cluster differently.
    return store(
        entries.join(store(region_stats.where("others > 0"), "regions"), "region"),
        "undecided",
    )


def _replicate_to_tiles(entries: DataFrame, forest: LshForest) -> DataFrame:
    """Split regions into partitions and replicate each to the tiles pairing it with itself or another.

    The largest cluster gets dedicated partitions, which are never paired with each other.
    """
    n_mixed_partitions = ceil(col("others") / forest.tile_texts)
    n_largest_partitions = ceil(col("largest_size") / forest.tile_texts)
    in_largest_cluster = col("cluster") == col("largest")
    doc_hash = xxhash64("doc_id")
    partition_id = when(
        in_largest_cluster, n_mixed_partitions + pmod(doc_hash, n_largest_partitions)
    ).otherwise(pmod(doc_hash, n_mixed_partitions))
    n_replicas = when(in_largest_cluster, n_mixed_partitions).otherwise(
        n_mixed_partitions + n_largest_partitions
    )
    replicated = entries.withColumn("part", partition_id).withColumn(
        "partner", explode(sequence(lit(0), n_replicas - 1))
    )
    tile_key = {"low": least("part", "partner"), "high": greatest("part", "partner")}
    return replicated.withColumns(tile_key).drop(
        "partner", "largest", "largest_size", "others"
    )
