"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Identical shingle sets are deduplicated into one node, which is indexed under each of its
(coordinate, value) pairs. Two nodes that share T posting lists must share one that is not among
the T - 1 longest of either. Prefix filtering therefore merges only the short lists; collisions in
the long ones are counted from the signatures. Pairs with at least T collisions are verified
against their full shingle sets.

A posting list is never expanded into all its pairs. Each member is first compared with the list's
most central node, which connects a cluster of near duplicates in linear time. Lists that still
span several components are then split into bounded-size tiles to compare the unconnected nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fxspark.llm.batches import make_document_udf, map_groups
from fxspark.llm.components import connected_components
from fxspark.llm.corpus import Corpus, with_aggregate
from fxspark.llm.memory import small_batches
from fxspark.llm.minhash import SKETCH_SCHEMA, Similarity
from fxspark.llm.words import utf8
from fxspark.workspace import stage_as_parquet

# A node with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_PLACE = 4096


def with_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_size: int = 256
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's smallest `doc_id`) and `kept`.

    Exactly one row per group is marked `kept`, and it has that id; null ids sort last. Texts
    without words never match, even when identical. Each tile compares two blocks of about
    `block_size` documents; the block size does not affect the result.
    """
    corpus = Corpus.of(documents)
    sketch = make_document_udf(similarity.sketch, SKETCH_SCHEMA)(utf8()).alias("sketch")
    with small_batches(documents.sparkSession):
        sketches = stage_as_parquet(
            corpus.select("doc_id", sketch).select("row", "doc_id", "sketch.*")
        )
        nodes = stage_as_parquet(
            sketches.where(col("n_shingles") > 0)
            .groupBy("content", "n_shingles")
            .agg(F.min("row").alias("node"), first("signature").alias("signature"))
        )
        components = _components(corpus, nodes, similarity, block_size)
    return corpus.with_facts(_assign_duplicate_groups(sketches, nodes, components))


def _components(
    corpus: Corpus, nodes: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return each matched node's `component`, using edges to list centres, then within tiles."""
    prefixes = stage_as_parquet(_prefixes(nodes, similarity))
    shingles = make_document_udf(similarity.shingles, "binary")("text").alias(
        "shingles"
    )
    texts = (
        corpus.select(utf8()).toDF("node", "text").join(prefixes, "node", "left_semi")
    )
    shingle_sets = stage_as_parquet(texts.select("node", shingles))

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        tiles = candidates.join(shingle_sets, "node")
        return map_groups(
            tiles, ["tile"], similarity.confirmed, "node long, component long"
        )

    initial_components = connected_components(
        verify_candidates(_centre_candidate_pairs(prefixes, similarity))
    )
    tiles = _build_tiles(prefixes, initial_components, block_size)
    candidate_schema = "tile string, node long, component long, partners array<long>"
    tile_edges = verify_candidates(
        map_groups(tiles, ["tile"], similarity.proposals, candidate_schema)
    )
    return connected_components(initial_components.union(tile_edges))


def _prefixes(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return nodes with enough collisions to be candidates, each with its shortest posting `lists`.

    A list's key packs the coordinate into the high 32 bits and the value into the low 32 bits.
    Singleton lists count toward the prefix but generate no candidates.
    """
    coordinate = col("pos").cast("long")
    value = col("col").cast("long") + 2**31
    postings = nodes.select("node", posexplode("signature")).select(
        "node", (shiftleft(coordinate, 32) + value).alias("list")
    )
    list_lengths = postings.groupBy("list").count().where(col("count") > 1)
    shared_lists = (
        with_aggregate(postings, list_lengths, "list")
        .repartition("node")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("count", "list"))).alias("shared"))
        .where(size("shared") >= similarity.min_matches)
    )
    return shared_lists.select(
        "node",
        F.slice("shared.list", 1, size("shared") - similarity.min_matches + 1).alias(
            "lists"
        ),
        aggregate("shared.count", lit(0.0), lambda acc, n: acc + log(n)).alias(
            "centrality"
        ),
    ).join(nodes.drop("content"), "node")


def _centre_candidate_pairs(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a two-node tile for each (node, list centre) pair with enough signature collisions."""
    postings = prefixes.select("node", "centrality", explode("lists").alias("list"))
    centre = F.max(struct("centrality", "node"))["node"].alias("centre")
    signatures = prefixes.select("node", "signature")
    num_matches = size(
        array_remove(zip_with("signature", "theirs", lambda a, b: a == b), False)
    )
    pairs = (
        with_aggregate(postings, postings.groupBy("list").agg(centre), "list")
        .where(col("node") != col("centre"))
        .select("node", "centre")
        .distinct()
        .join(signatures, "node")
        .join(signatures.toDF("centre", "theirs"), "centre")
        .where(num_matches >= similarity.min_matches)
    )
    members = pairs.select(
        concat_ws(" ", "node", "centre").alias("tile"),
        explode(array("node", "centre")).alias("node"),
        array("centre").alias("partners"),
    )
    return members.withColumn("component", col("node"))


def _build_tiles(
    prefixes: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Split posting lists that span several components into tiles, one row per member and tile.

    The largest component of a long list is assigned to the trailing blocks, which do not need to
    be compared with each other.
    """
    postings = prefixes.join(components, "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        "signature",
        "n_shingles",
        transform("lists", lambda key: shiftright(key, 32).cast("short")).alias(
            "coordinates"
        ),
        posexplode("lists").alias("rank", "list"),
    )
    num_slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_PLACE)).alias("places")
    multi_component_lists = (
        postings.groupBy("list", "component")
        .agg(num_slots)
        .groupBy("list")
        .agg(
            F.sum("places").alias("all"),
            F.max(struct("places", "component")).alias("largest"),
        )
        .where(col("all") > col("largest.places"))
        .withColumn("largest", when(col("all") > block_size, col("largest")))
    )
    largest_size = coalesce("largest.places", lit(0))
    leading_blocks = ceil((col("all") - largest_size) / block_size)
    trailing_blocks = ceil(largest_size / block_size)
    in_largest = col("component").eqNullSafe(col("largest.component"))

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("node"), num_blocks)

    block = when(in_largest, leading_blocks + hash_to_block(trailing_blocks)).otherwise(
        hash_to_block(leading_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, leading_blocks).otherwise(leading_blocks + trailing_blocks)
        - 1,
    )
    assignments = with_aggregate(postings, multi_component_lists, "list").select(
        "*", block.alias("block"), explode(paired_blocks).alias("met")
    )
    return assignments.select(
        concat_ws(" ", "list", least("block", "met"), greatest("block", "met")).alias(
            "tile"
        ),
        when(col("block") == col("met"), 1).otherwise(2).alias("blocks"),
        "block",
        "node",
        "component",
        "signature",
        "n_shingles",
        F.slice("coordinates", 1, col("rank")).alias("earlier"),
    )


def _assign_duplicate_groups(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    groups = nodes.join(components, "node", "left").select(
        "content", coalesce("component", "node").alias("group")
    )
    group_id = coalesce("group", "row")
    members = sketches.join(groups, "content", "left").withColumn("group", group_id)
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "row")).alias(
        "first"
    )
    return with_aggregate(
        members, members.groupBy("group").agg(representative), "group"
    ).select(
        "row",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
    )
