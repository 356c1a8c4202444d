"""Cluster documents by the exact Jaccard similarity of their word shingle sets.

Unrelated documents are all at Jaccard distance 1 from each other, so pivots cannot partition them. The metric join
therefore starts from *candidate groups* built by prefix filtering. With shingles ordered by ascending frequency, two
similar sets must share a shingle in their prefixes (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
joins in data cleaning", 2006). A candidate group is a connected component of sets that share prefix shingles. This
step has no false negatives and only generates candidates: ``metric_join`` finds the actual links.
"""

import dataclasses
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
)

from shelfmargin.llm import ragged
from shelfmargin.llm.corpus import (
    BLOCK_BYTES,
    Blocks,
    Workspace,
    documents,
    restore_columns,
)
from shelfmargin.llm.metric_join import LEAF_PAIRS, REGION_ITEMS, Sets, join_regions
from shelfmargin.llm.parcels import HashedCounter, count_keys
from shelfmargin.llm.texts import Texts
from shelfmargin.operators.graph import connected_components
from shelfmargin.operators.joins import lookup
from shelfmargin.sources.scratch import checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8
_BYTES_PER_WORD = 5
_POSITION_BITS = 32
_SIGNATURE_SCHEMA = "row long, doc_id long, n_shingles long, n_shared long, fingerprint binary, rarest array<long>, items binary"


def similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    region_items: int = REGION_ITEMS,
    leaf_pairs: int = LEAF_PAIRS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words yields one
    shingle. Shingles are compared by 64-bit hash. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its connected component) and, with ``count_links``, ``n_links`` (the number of
    other rows it is directly linked to). Counting requires an all-pairs comparison within clusters of heavily edited
    copies. The last three arguments bound per-task memory and do not affect the result.

    Null or blank texts have no shingles and no links, and long texts are never truncated. Rows with null or duplicate
    ids are treated as ordinary documents, so duplicate rows are linked. ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input produces an empty result.
    """
    blocks = Blocks.of(documents(docs), block_bytes)
    options = {
        "count_links": count_links,
        "region_items": region_items,
        "leaf_pairs": leaf_pairs,
    }
    groups = _group(blocks, threshold, shingle_words, **options)
    return groups.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
    region_items: int = REGION_ITEMS,
) -> DataFrame:
    """Keep one row with the smallest id from each ``similar_documents`` component, preserving all columns.

    Links are not counted, so near-duplicates that are already known to be connected are not compared.
    """
    rows = documents(docs, carry=True)
    blocks = Blocks.of(rows, block_bytes)
    groups = _group(
        blocks, threshold, shingle_words, count_links=False, region_items=region_items
    )
    duplicates = groups.filter(col("row") != col("first_row")).select(
        shiftright("row", _POSITION_BITS).alias("to"),
        (col("row") % (1 << _POSITION_BITS)).alias("place"),
    )

    def drop_rows(block_id: int, block: pa.Table, to_drop: pa.Table) -> pa.Table:
        return block.filter(
            ~np.isin(np.arange(len(block)), to_drop["place"].to_numpy())
        )

    return restore_columns(
        blocks.map_with(duplicates, drop_rows, rows.schema.toDDL()), docs
    )


def _group(
    blocks: Blocks, threshold: float, shingle_words: int, **join_options: int
) -> DataFrame:
    """Return the result for each ``row`` (a packed block id and position), with its component's ``first_row``."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    shingler = _Shingler(
        shingle_words,
        similarity,
        HashedCounter.sized(blocks.count, blocks.num_bytes / _BYTES_PER_WORD, 8),
    )
    with Workspace(blocks.dealt.sparkSession) as workspace:
        shingle_counts = count_keys(
            blocks, lambda block: shingler.sets(block).items, shingler.tally
        )
        signatures = workspace.keep(
            blocks.map_with(shingle_counts, shingler.sign, _SIGNATURE_SCHEMA)
        )
        candidates = signatures.filter(isnotnull("fingerprint"))

        # Collapse all rows with identical shingle sets into a single node.
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "row")
        nodes = workspace.keep(
            candidates.groupBy("fingerprint", "n_shingles", "n_shared").agg(
                F.min("row").alias("node"),
                count("*").alias("weight"),
                F.min(sort_key).alias("first"),
            )
        )
        sets = candidates.select(col("row").alias("node"), "rarest", "items")
        regions = _find_candidate_groups(
            sets.join(nodes, "node", "left_semi"), workspace
        ).withColumnRenamed("group", "region")
        members = sets.join(
            workspace.keep(_prune_candidates(regions.join(nodes, "node"), similarity)),
            "node",
        ).drop("rarest")
        links = workspace.keep(
            join_regions(members, similarity, workspace, **join_options)
        )

        grouped = workspace.keep(
            nodes.join(
                _find_connected_components(links.select("node", "label"), workspace),
                "node",
                "left",
            )
            .join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .select(
                "fingerprint",
                "first",
                coalesce("group", "node").alias("group"),
                (col("weight") - 1 + coalesce("links", lit(0))).alias("n_links"),
            )
        )
        assignments = lookup(
            grouped.drop("first"),
            grouped.groupBy("group").agg(F.min("first").alias("first")),
            "group",
        )
        singletons = signatures.filter(isnull("fingerprint")).withColumns(
            {"first": sort_key, "n_links": lit(0)}
        )
        output_cols = [
            *("row", "doc_id", "n_shingles", "n_links"),
            col("first.doc_id").alias("component_id"),
            col("first.row").alias("first_row"),
        ]
        return checkpoint(
            lookup(candidates, assignments, "fingerprint")
            .select(*output_cols)
            .union(singletons.select(*output_cols))
        )


def _find_candidate_groups(sets: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign a candidate ``group`` to each node that shares a prefix shingle with another node."""
    postings = sets.select("node", explode("rarest").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("label"), count("*").alias("holders")
    )
    labels = lookup(
        postings, shingle_stats.filter(col("holders") > 1), "shingle", "inner"
    ).select("node", "label")
    return _find_connected_components(workspace.keep(labels.distinct()), workspace)


def _prune_candidates(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Drop sets that share too few shingles with the whole corpus to match even the smallest set in their group."""
    min_sizes = members.groupBy("region").agg(F.min("n_shingles").alias("smallest"))
    # The intersection of two linked sets is at least this fraction of the sum of their sizes.
    ratio = similarity / (1 + similarity)
    can_match = (
        col("n_shared") * ratio.denominator
        >= (col("n_shingles") + col("smallest")) * ratio.numerator
    )
    return (
        lookup(members, min_sizes, "region")
        .filter(can_match)
        .select("node", "region", "weight")
    )


def _find_connected_components(labels: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign one ``group`` to nodes connected by shared labels. Only multi-label nodes need a graph traversal."""
    label_bounds = workspace.keep(
        labels.groupBy("node").agg(
            F.min("label").alias("first"), F.max("label").alias("last")
        )
    )
    multi_label_nodes = label_bounds.filter(col("first") != col("last"))
    if multi_label_nodes.isEmpty():
        return label_bounds.select("node", col("first").alias("group"))
    components = connected_components(
        labels.join(multi_label_nodes, "node").select("first", "label")
    ).toDF("first", "component")
    return lookup(label_bounds, components, "first").select(
        "node", coalesce("component", "first").alias("group")
    )


@dataclasses.dataclass(frozen=True)
class _Shingler:
    width: int
    threshold: Fraction
    tally: HashedCounter

    def sign(
        self, block_id: int, block: pa.Table, shingle_counts: pa.Table
    ) -> pa.Table:
        """Compute document signatures. A document with only unique prefix shingles cannot match and gets no fingerprint."""
        sets = self.sets(block)
        doc_freqs = self.tally.totals(sets.items, shingle_counts)
        min_overlap = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        num_unique = ragged.count_true(doc_freqs == 1, sets.offsets)
        shared_prefix_sizes = np.where(
            sets.sizes > 0, np.maximum(sets.sizes - min_overlap + 1 - num_unique, 0), 0
        )

        sizes = np.where(shared_prefix_sizes > 0, sets.sizes, 0)
        item_indices = ragged.concat_ranges(sets.offsets[:-1], sizes)
        candidates = Sets(sets.items[item_indices], ragged.lengths_to_offsets(sizes))
        # Each set is already sorted by hash, so a stable sort breaks frequency ties by hash.
        freq_order = np.argsort(
            ragged.parent_indices(candidates.offsets) << 32 | doc_freqs[item_indices],
            kind="stable",
        )
        prefixes = candidates.items[
            freq_order[
                ragged.concat_ranges(
                    candidates.offsets[:-1] + num_unique, shared_prefix_sizes
                )
            ]
        ]
        items = candidates.to_arrow()
        fingerprints = [
            xxhash.xxh3_128_digest(content) if content else None
            for content in items.to_pylist()
        ]
        return pa.table(
            {
                "row": (block_id << _POSITION_BITS) + np.arange(len(block)),
                "doc_id": block["doc_id"],
                "n_shingles": sets.sizes,
                "n_shared": sets.sizes - num_unique,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "rarest": ragged.list_array(
                    ragged.lengths_to_offsets(shared_prefix_sizes),
                    prefixes.view(np.int64),
                ),
                "items": items,
            }
        )

    def sets(self, block: pa.Table) -> Sets:
        words = Texts.of(block["text"]).lowered().split()
        # Zero-pad each text so that a short text still yields one full-width shingle.
        padded_offsets = ragged.lengths_to_offsets(words.counts + self.width)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[ragged.concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.width + 1, np.minimum(words.counts, 1))
        shingles = ragged.ngram_hashes(padded, self.width)[
            ragged.concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = ragged.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = ragged.run_offsets(ragged.parent_indices(offsets), shingles)[:-1]
        return Sets(shingles[distinct], np.searchsorted(distinct, offsets))
