"""Near-duplicate detection over word shingles, using SetSketch and locality-sensitive hashing (LSH).

1. Sketch each document. Documents with identical shingle sets collapse into one node, so exact duplicates add
   no further cost.
2. Assign nodes that match on a whole band of registers to the same LSH bucket.
3. Within each bucket, use the joint likelihood of two sketches to test whether their sets could reach the
   similarity threshold. The connected components of these candidate pairs are called neighbourhoods.
4. Fetch the full sets of each neighbourhood once, and verify its edges with exact Jaccard similarity.

No step materializes all pairs in a bucket or group: tasks emit spanning forests instead.

Joins between tables that grow with the corpus use a sort-merge hint. Without it, Spark estimates sizes from the
compressed files, ignores that each sketch is exploded into bands, and collects millions of rows for a broadcast.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import (
    Columns,
    append_columns,
    sizes_to_offsets,
    map_groups,
    pack_binary,
    unpack_binary,
)
from crossledger.llm.components import find_roots, find_local_components
from crossledger.llm.set_links import (
    BLOCK_ELEMENTS,
    LINKS_SCHEMA,
    find_exact_jaccard_roots,
    build_star_links,
    add_neighbourhood_loads,
)
from crossledger.llm.set_sketch import SetSketch
from crossledger.llm.tables import row_key, store
from crossledger.llm.words import Words, combine_hashes, split_words
from crossledger.storage.workspace import materialize

# Probability that a pair exactly at the threshold shares no band. It falls steeply for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# Maximum bucket size, in nodes, for sketch comparison. Larger buckets go straight to exact verification.
MAX_ESTIMATED_BUCKET = 128


def build_shingle_sets(texts: pa.Array, size: int) -> Words:
    """Return the distinct ``size``-word shingles of each text. A shorter text yields one shingle of all its words."""
    words = split_words(texts)
    ngrams = words.ngrams(size)
    short_rows = np.flatnonzero((words.sizes > 0) & (words.sizes < size))
    short_hashes = words.hashes[words.bounds[short_rows]]
    for offset in range(1, size - 1):
        has_word = words.sizes[short_rows] > offset
        short_hashes[has_word] = combine_hashes(
            short_hashes[has_word],
            words.hashes[words.bounds[short_rows[has_word]] + offset],
        )
    hashes = np.insert(ngrams.hashes, ngrams.bounds[short_rows], short_hashes)
    return Words(
        hashes, sizes_to_offsets(np.maximum(ngrams.sizes, words.sizes > 0))
    ).distinct()


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    sketch: SetSketch = SetSketch(),
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Group documents by linking those whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. For every row, returns its ``key`` (see
    ``row_key``), ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``leader``, the key of the group's representative row. ``block_elements`` controls the task size for
    exact verification and never changes the result.

    A null or blank text has no shingles and is never linked. The threshold is inclusive. Rows that share an id
    are each compared by their own text. A row with a null id represents a group only if all the group's ids are
    null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError("similarity must lie in (0, 1], and a shingle needs a word")
    keyed_df = documents.select(row_key().alias("key"), "text")
    sketch_batch = partial(_compute_sketches, shingle_words, sketch)
    sketches_df = store(
        append_columns(
            keyed_df,
            sketch_batch,
            "size long, content binary, registers binary",
            ["text"],
        ),
        "sketches",
    )

    # Structs compare field by field, so the minimum is the row with the smallest non-null id.
    precedence = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    representative = F.min(
        F.struct(precedence.alias("precedence"), "size", "registers")
    )
    nodes_df = (
        sketches_df.where("size > 0")
        .groupBy("content")
        .agg(representative.alias("first"))
    )
    nodes_df = store(
        nodes_df.select(
            F.monotonically_increasing_id().alias("node"), "content", "first.*"
        ),
        "distinct-sets",
    )

    def regroup(placed: DataFrame) -> DataFrame:
        return _find_candidate_neighbourhoods(
            _find_shared_buckets(placed), nodes_df, sketch, similarity
        )

    buckets = _find_shared_buckets(
        _assign_lsh_buckets(
            nodes_df, sketch, sketch.band_size(similarity, MAX_FALSE_NEGATIVE_RATE)
        )
    )
    members_df = _build_member_sets(
        _find_candidate_neighbourhoods(buckets, nodes_df, sketch, similarity),
        buckets,
        nodes_df,
        keyed_df,
        shingle_words,
    )
    roots_df = find_exact_jaccard_roots(
        members_df,
        Fraction(similarity).limit_denominator(10**6),
        block_elements,
        regroup,
    )

    linked_df = materialize(
        roots_df.join(nodes_df.select("node", "precedence").hint("merge"), "node")
    )
    leaders_df = materialize(
        linked_df.groupBy("root").agg(F.min("precedence")["key"].alias("leader"))
    )
    node_leaders_df = nodes_df.join(
        linked_df.join(leaders_df, "root").select("node", "leader"), "node", "left"
    )
    node_leaders_df = node_leaders_df.select(
        "content", F.coalesce("leader", "precedence.key").alias("leader")
    )
    leader = F.coalesce("leader", "key")
    return sketches_df.join(node_leaders_df, "content", "left").select(
        "key",
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        leader.alias("leader"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the row with the smallest id and all its columns."""
    groups_df = group_near_duplicates(documents, shingle_words, similarity)
    keyed_df = documents.select(
        row_key().alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_df.join(groups_df.where("key = leader"), "key", "left_semi").select(
        "row.*"
    )


def _compute_sketches(
    shingle_words: int, sketch: SetSketch, batch: pa.RecordBatch
) -> Columns:
    shingle_sets = build_shingle_sets(batch["text"], shingle_words)
    content_hashes = [
        xxhash.xxh3_128_digest(elements)
        for elements in pack_binary(shingle_sets.hashes, shingle_sets.bounds)
    ]
    return {
        "size": shingle_sets.sizes,
        "content": content_hashes,
        "registers": [row.tobytes() for row in sketch.registers(shingle_sets)],
    }


def _assign_lsh_buckets(
    nodes_df: DataFrame, sketch: SetSketch, band_size: int
) -> DataFrame:
    band = F.col("band")
    bands_df = nodes_df.select(
        "node",
        "registers",
        F.explode(F.lit(list(range(sketch.size // band_size)))).alias("band"),
    )
    bucket = F.xxhash64(band, F.substring("registers", band * band_size + 1, band_size))
    return bands_df.select(bucket.alias("bucket"), "node")


def _find_shared_buckets(placed: DataFrame) -> DataFrame:
    """Keep the rows of buckets with multiple nodes, adding the bucket size (``members``) and minimum node (``first``)."""
    bucket_stats_df = placed.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("first")
    )
    return materialize(
        placed.hint("merge").join(
            materialize(bucket_stats_df.where("members > 1")), "bucket"
        )
    )


def _find_candidate_neighbourhoods(
    buckets: DataFrame, nodes_df: DataFrame, sketch: SetSketch, similarity: float
) -> DataFrame:
    """Return the ``neighbourhood`` of each ``node`` that has a candidate match in one of its buckets."""
    is_oversized = F.col("members") > MAX_ESTIMATED_BUCKET
    # Near duplicates collide in most bands, so deduplicate buckets with identical members to compare them only once.
    node_sets_df = (
        buckets.where(~is_oversized)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    node_sets_df = node_sets_df.groupBy("nodes").agg(F.min("bucket").alias("bucket"))
    sketches_df = node_sets_df.select("bucket", F.explode("nodes").alias("node"))
    sketches_df = sketches_df.join(
        nodes_df.select("node", "size", "registers").hint("merge"), "node"
    )
    estimated_links_df = map_groups(
        sketches_df, ["bucket"], partial(_estimate, sketch, similarity), LINKS_SCHEMA
    )
    candidates_df = estimated_links_df.unionByName(
        buckets.where(is_oversized).select("node", F.col("first").alias("neighbour"))
    )
    return find_roots(candidates_df).withColumnRenamed("root", "neighbourhood")


def _estimate(
    sketch: SetSketch, similarity: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    registers = unpack_binary(batch["registers"], np.uint8)[0].reshape(-1, sketch.size)
    sizes = batch["size"].to_numpy()

    def is_candidate(start: int, source: int, targets: np.ndarray) -> np.ndarray:
        source, targets = start + source, start + targets
        return (
            sketch.upper_bound(
                registers[source], sizes[source], registers[targets], sizes[targets]
            )
            >= similarity - 1e-9
        )

    bucket_ranges = zip(bounds, bounds[1:])
    roots = [
        start + find_local_components(end - start, partial(is_candidate, start))
        for start, end in bucket_ranges
    ]
    return build_star_links(batch["node"].to_numpy(), np.concatenate(roots))


def _build_member_sets(
    neighbourhoods_df: DataFrame,
    buckets: DataFrame,
    nodes_df: DataFrame,
    keyed_df: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Build the input for ``find_exact_jaccard_roots``. A node's centrality is the total size of its buckets."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        return {"elements": pack_binary(shingle_sets.hashes, shingle_sets.bounds)}

    centrality_df = buckets.groupBy("node").agg(F.sum("members").alias("centrality"))
    members_df = neighbourhoods_df.hint("merge").join(centrality_df, "node")
    members_df = materialize(
        members_df.join(
            nodes_df.select("node", "precedence.key", "size").hint("merge"), "node"
        )
    )
    texts_df = (
        keyed_df.hint("merge")
        .join(add_neighbourhood_loads(members_df), "key")
        .dropDuplicates(["key"])
        .drop("key")
    )
    return store(
        append_columns(texts_df, shingle_batch, "elements binary", ["text"]),
        "candidate-sets",
    )
