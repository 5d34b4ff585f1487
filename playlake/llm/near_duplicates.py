"""Near-duplicate clustering using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each representative is indexed by the (coordinate, value) pairs of its signature. Two signatures with enough
   collisions must share a *prefix* list, one of the few shortest posting lists of each. The long posting lists
   produced by common passages therefore generate no candidates.
3. Prefix lists with the same smallest document id form a *neighbourhood*, so duplicates are compared once rather
   than once per list.
4. Neighbourhoods are split into blocks of bounded size. Within each block, collisions are counted and pairs that
   reach the match threshold are verified on their full shingle sets (`MinHash.link`).
5. This connects most of a large cluster. Among the documents left outside their neighbourhood's largest group,
   those with too many unique shingles cannot match and are pruned. Only the rest are compared with all other
   blocks, so no edge is lost and candidate pairs are never materialized.

Tables with one row per key are materialized before being joined back. Both sides of the join are then plain
shuffles, which lets Spark split a skewed key across many tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playlake.llm.arrays import parent_indices
from playlake.llm.components import find_connected_components
from playlake.llm.documents import (
    map_texts,
    deduplicate_by_id,
    apply_text_udf,
    select_texts,
)
from playlake.llm.minhash import SKETCH_SCHEMA, MinHash
from playlake.runtime.scratch import materialize, materialize_with_cleanup

BLOCK_SHINGLES = 400_000

# Fixed weight added to each document's shingle count, which bounds the number of documents per block.
_DOCUMENT_OVERHEAD_SHINGLES = 2500


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle uses all its
    words as a single shingle. A null text, or one with no words, has no shingles and matches nothing. Texts are never
    truncated, and the similarity threshold is inclusive. Null and duplicate ids are handled by `deduplicate_by_id`,
    and empty input returns no rows. `block_shingles` bounds per-task memory and does not affect the result.
    """
    texts = select_texts(deduplicate_by_id(documents))
    return materialize_with_cleanup(
        documents.sparkSession, lambda: _cluster_texts(texts, minhash, block_shingles)
    )


def remove_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, preserving all columns."""
    duplicates = cluster_near_duplicates(documents, minhash).filter(
        col("doc_id") != col("component_id")
    )
    unique_docs = deduplicate_by_id(documents)
    return unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _cluster_texts(
    texts: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    sketched = texts.select(
        "doc_id", apply_text_udf(minhash.sketch, SKETCH_SCHEMA, "text").alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    representatives = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), any_value("signature").alias("signature"))
    )
    candidates = materialize(
        _build_prefix_postings(representatives, minhash.needed_matches()).join(
            texts, "doc_id"
        )
    )
    components = _cluster_candidates(candidates, minhash, block_shingles)

    labels = representatives.join(components, "doc_id", "left").select(
        "digest", _component_id().alias("component_id")
    )
    members = sketches.drop("signature").join(labels, "digest", "left")
    return members.select("doc_id", "n_shingles", _component_id().alias("component_id"))


def _component_id() -> Column:
    return coalesce("component_id", "doc_id")


def _build_prefix_postings(representatives: DataFrame, min_matches: int) -> DataFrame:
    """Return documents in at least `min_matches` shared posting `lists` (shortest first), with their prefix length."""
    postings = representatives.select(
        "doc_id", "n_shingles", posexplode("signature").alias("coordinate", "value")
    )
    list_stats = postings.groupBy("coordinate", "value").agg(
        count("*").alias("length"), F.min("doc_id").alias("head")
    )
    shared_postings = postings.join(
        materialize(list_stats.filter(col("length") > 1)), ["coordinate", "value"]
    )
    lists_by_length = sort_array(
        collect_list(struct("length", "coordinate", "value", "head"))
    )
    return (
        shared_postings.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), lists_by_length.alias("lists"))
        .withColumn("prefix", size("lists") - min_matches + 1)
        .filter(col("prefix") > 0)
        .withColumn("heads", array_distinct(F.slice("lists.head", 1, col("prefix"))))
    )


def _cluster_candidates(
    candidates: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return (doc_id, component_id) for candidates connected, directly or transitively, to a smaller id."""
    collisions = aggregate(
        "lists.length", lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    memberships = candidates.select(
        "doc_id",
        "n_shingles",
        collisions.alias("collisions"),
        explode("heads").alias("head"),
    )
    neighbourhoods = memberships.groupBy("head").agg(
        count("*").alias("members"),
        F.min("n_shingles").alias("fewest_shingles"),
        max_by("doc_id", struct("collisions", "doc_id")).alias("centre"),
        _block_count(_total_weight(), count("*"), block_shingles).alias("blocks"),
    )
    members = memberships.join(
        materialize(neighbourhoods.filter(col("members") > 1)), "head"
    )
    components = find_connected_components(
        _links(_build_intra_block_tiles(members), candidates, minhash)
    )

    multi_block = members.filter(col("blocks") > 1).join(components, "doc_id", "left")
    multi_block = materialize(
        multi_block.select(
            "head",
            "doc_id",
            "n_shingles",
            "fewest_shingles",
            _component_id().alias("group"),
        )
    )
    if multi_block.isEmpty():
        return components
    tiles = _build_cross_block_tiles(
        materialize(_prune_by_similarity_bound(multi_block, candidates, minhash)),
        block_shingles,
    )
    cross_block_edges = materialize(_links(tiles, candidates, minhash))
    return (
        components
        if cross_block_edges.isEmpty()
        else find_connected_components(cross_block_edges.union(components))
    )


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + _DOCUMENT_OVERHEAD_SHINGLES)


def _block_count(weight: Column, n_members: Column, block_shingles: int) -> Column:
    return least(ceil(weight / block_shingles), n_members)


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("head", "doc_id"), n_blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the member with the most collisions to every block to connect them."""
    n_blocks = col("blocks")
    is_centre = col("doc_id") == col("centre")
    block_ids = when(is_centre, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_block_id(n_blocks))
    )
    assignments = members.select(
        "head",
        "doc_id",
        col("doc_id").alias("group"),
        explode(block_ids).alias("block"),
    )
    return assignments.withColumn("partner", col("block"))


def _prune_by_similarity_bound(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity reaches the threshold.

    The bound assumes that a single other document contains all of a member's shared shingles. This avoids comparing
    the many documents that derive from the same template or text but differ slightly too much to match.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> dict:
        shingles, offsets = minhash.shingle_sets(chunk["text"])
        return {
            "doc_id": chunk["doc_id"].take(parent_indices(offsets)),
            "shingle": shingles.view("int64"),
        }

    texts = candidates.select("doc_id", "text").join(members, "doc_id", "left_semi")
    by_shingle = map_texts(
        texts, explode_shingles, "doc_id bigint, shingle bigint"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    ).filter(col("holders") == 1)
    with_counts = members.join(
        unique_shingles.groupBy("doc_id").agg(count("*").alias("own")), "doc_id", "left"
    ).fillna(0, "own")
    n_shared = col("n_shingles") - col("own")
    return with_counts.filter(
        n_shared / (col("own") + greatest(n_shared, "fewest_shingles"))
        >= minhash.similarity
    )


def _build_cross_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that compare each document outside its neighbourhood's largest group with every other member."""
    groups = members.groupBy("head", "group").agg(
        _total_weight().alias("weight"), count("*").alias("members")
    )
    largest = F.max(struct("weight", "members", "group"))
    outer_block_count = _block_count(
        F.sum("weight") - largest.weight,
        F.sum("members") - largest.members,
        block_shingles,
    )
    layout = groups.groupBy("head").agg(
        largest.group.alias("largest"),
        outer_block_count.alias("outer_blocks"),
        _block_count(largest.weight, largest.members, block_shingles).alias(
            "inner_blocks"
        ),
    )
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    in_largest = col("group") == col("largest")
    block = when(in_largest, n_outer + _block_id(n_inner)).otherwise(_block_id(n_outer))
    partners = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    unresolved = members.join(materialize(layout.filter(n_outer > 0)), "head")
    return unresolved.select(
        "head",
        "doc_id",
        "group",
        block.alias("block"),
        explode(partners).alias("partner"),
    )


def _links(tiles: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the verified edges in `tiles`, where each row pairs a document's `block` with a `partner` block."""

    def to_posting(entry: Column, index: Column) -> Column:
        is_short = (index < col("prefix")) & (entry["head"] == col("head"))
        return struct(
            entry.coordinate.alias("coordinate"),
            entry.value.alias("value"),
            is_short.alias("is_short"),
        )

    def link_tile(tile: pa.Table) -> pa.Table:
        return minhash.link(tile.sort_by("doc_id"))

    block, partner = col("block"), col("partner")
    tile_rows = tiles.join(candidates, "doc_id").select(
        "head",
        least(block, partner).alias("probing_block"),
        greatest(block, partner).alias("probed_block"),
        (block <= partner).alias("is_probing"),
        (block >= partner).alias("is_probed"),
        "doc_id",
        "group",
        transform("lists", to_posting).alias("postings"),
        "text",
    )
    return tile_rows.groupBy("head", "probing_block", "probed_block").applyInArrow(
        link_tile, "a bigint, b bigint"
    )
