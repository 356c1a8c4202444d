"""Extract the article from each web page using a wrapper induced from all pages on the same host.

Each page is parsed once into its *layout* (the DOM tree without text) and its text blocks. A host's most common layout
is its template. Other layouts are aligned to it so that corresponding nodes share a *slot*. Slots are then classified
across the host's pages: text repeated across different articles is boilerplate, and varying text is content.

Ads and comments also vary, and a host may have only one page, so ``article_nodes`` uses markup signals to select the
article from the varying slots.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmargin.llm.article_nodes import SlotStats, article_nodes
from shelfmargin.llm.corpus import select_aliased, materialize, extract_url_part
from shelfmargin.llm.dom import BoilerplateLevel, Node, Page, inherited, subtree_sums
from shelfmargin.llm.texts import split_batches_by_bytes
from shelfmargin.llm.tree_matching import align
from shelfmargin.operators.joins import lookup
from shelfmargin.sources.scratch import new_folder

# Text in a content slot is boilerplate if it appears there on at least this fraction of the host's pages, across
# different articles.
CONSTANT_TEXT_THRESHOLD = 0.9

_BLOCK_TYPE = pa.struct(
    [
        ("node", pa.int32()),
        ("text", pa.string()),
        ("linked", pa.int32()),
        ("is_new", pa.bool_()),
    ]
)
_PARSED_SCHEMA = "tree string, article long, blocks array<struct<node: int, text: string, linked: int, is_new: boolean>>"


def extract_articles(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks are joined with
    newlines in document order. The result reads the parsed pages and wrappers from the shared scratch directory.

    Null or empty HTML yields empty text, and truncated or malformed HTML is parsed on a best-effort basis. Pages are
    parsed and aligned in full, regardless of length, width or depth. Pages whose URL has no host are grouped as one
    host. IDs may be null or duplicated. Duplicate rows each get their text, since copies of the same article do not
    count as boilerplate. Other columns are ignored, and empty input yields an empty result.
    """
    scratch_dir = new_folder(pages_df.sparkSession, "wrappers")
    parsed_df = materialize(_parse_pages(pages_df), f"{scratch_dir}/pages")
    layouts_df = materialize(_align_layouts(parsed_df), f"{scratch_dir}/layouts")
    wrappers_df = materialize(
        _induce_wrappers(layouts_df, _extract_slot_texts(parsed_df, layouts_df)),
        f"{scratch_dir}/wrappers",
    )

    def is_content(block: Column) -> Column:
        is_constant = array_contains(
            col("constants")[block["node"]], xxhash64(block["text"])
        )
        return col("is_content")[block["node"]] & ~is_constant

    text = array_join(F.filter("blocks", is_content)["text"], "\n")
    return lookup(parsed_df, wrappers_df, "layout").select(
        "page_id", "url", text.alias("text")
    )


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page into ``host``, ``layout``, ``tree``, ``blocks`` and an ``article`` hash shared by duplicates."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            pages = [Page(html or "") for html in batch["text"].to_pylist()]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "tree",
                    pa.array([json.dumps(page.nodes) for page in pages], pa.string()),
                )
                .append_column(
                    "article",
                    pa.array([_article_hash(page) for page in pages], pa.int64()),
                )
                .append_column(
                    "blocks",
                    pa.array(
                        [_flag_first_occurrences(page) for page in pages],
                        pa.list_(_BLOCK_TYPE),
                    ),
                )
            )

    html_df = select_aliased(
        pages_df, page_id="page_id", url="url", text="html"
    ).withColumns(
        {
            "url": col("url").cast("string"),
            "text": make_valid_utf8(col("text").cast("string")),
        }
    )
    host = extract_url_part(col("url"), "host")
    parsed_df = html_df.mapInArrow(
        parse, f"{html_df.drop('text').schema.toDDL()}, {_PARSED_SCHEMA}"
    )
    return parsed_df.withColumns({"host": host, "layout": xxhash64(host, "tree")})


def _align_layouts(parsed_df: DataFrame) -> DataFrame:
    """Return each host's distinct layouts with their node ``slots``, page ``count`` and total ``host_pages``."""

    @arrow_udf("array<long>")
    def compute_slots(
        hosts: pa.Array, trees: pa.Array, templates: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (hosts, trees, templates))
        return pa.array(map(_assign_slots, *columns), pa.list_(pa.int64()))

    layouts_df = parsed_df.groupBy("host", "layout", "tree").count()
    templates_df = layouts_df.groupBy("host").agg(
        F.max(struct("count", "tree"))["tree"].alias("template"),
        F.sum("count").alias("host_pages"),
    )
    joined_df = lookup(layouts_df, templates_df, "host")
    return joined_df.select(
        "layout",
        "tree",
        "count",
        "host_pages",
        compute_slots("host", "tree", "template").alias("slots"),
    )


def _extract_slot_texts(parsed_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return one row per page, ``slot`` and distinct text, with the text hashed to keep rows narrow."""
    digests = transform(
        F.filter("blocks", lambda block: block["is_new"]),
        lambda block: struct(
            block["node"].alias("node"),
            xxhash64(block["text"]).alias("digest"),
            length(block["text"]).alias("chars"),
            block["linked"].alias("linked"),
        ),
    )
    digests_df = lookup(
        parsed_df.select("layout", "article", digests.alias("blocks")),
        layouts_df.drop("tree"),
        "layout",
    )
    return digests_df.select("*", inline("blocks")).withColumn(
        "slot", col("slots")[col("node")]
    )


def _slot_statistics(slot_texts_df: DataFrame) -> DataFrame:
    """Compute each slot's ``recurring`` text fraction and its ``constants`` across all pages on the host."""
    text_stats_df = slot_texts_df.groupBy("slot", "digest", "host_pages").agg(
        count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        (F.min("article") != F.max("article")).alias("recurs"),
    )

    def char_fraction(condition: Column) -> Column:
        return F.sum(when(condition, col("chars")).otherwise(0)) / F.sum("chars")

    is_constant = col("recurs") & (
        col("pages") >= CONSTANT_TEXT_THRESHOLD * col("host_pages")
    )
    # A content slot that is mostly constant means the host's pages are near-duplicates, so keep its text.
    constants = when(
        char_fraction(is_constant) < 0.5, collect_list(when(is_constant, col("digest")))
    )
    return text_stats_df.groupBy("slot").agg(
        char_fraction(col("recurs")).alias("recurring"), constants.alias("constants")
    )


def _induce_wrappers(layouts_df: DataFrame, slot_texts_df: DataFrame) -> DataFrame:
    """Build a wrapper for each layout, with an ``is_content`` flag and the ``constants`` to exclude for each node."""

    @arrow_udf("array<boolean>")
    def flag_content_nodes(trees: pa.Array, slots: pa.Array) -> pa.Array:
        slot_stats = (
            [
                SlotStats(*(slot[name] for name in SlotStats._fields))
                for slot in layout_slots
            ]
            for layout_slots in slots.to_pylist()
        )
        return pa.array(
            map(article_nodes, map(_deserialize_nodes, trees.to_pylist()), slot_stats),
            pa.list_(pa.bool_()),
        )

    node_totals_df = slot_texts_df.groupBy("layout", "node").agg(
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
        (count("*") / F.max("count")).alias("blocks"),
    )
    nodes_df = layouts_df.select("layout", posexplode("slots").alias("node", "slot"))
    node_stats_df = lookup(
        nodes_df.join(node_totals_df, ["layout", "node"], "left"),
        _slot_statistics(slot_texts_df),
        "slot",
    ).fillna(0)
    slot = struct(
        "node", *SlotStats._fields, coalesce("constants", array()).alias("constants")
    )
    layout_stats_df = node_stats_df.groupBy("layout").agg(
        sort_array(collect_list(slot)).alias("nodes")
    )
    return layout_stats_df.join(layouts_df, "layout").select(
        "layout",
        flag_content_nodes("tree", "nodes").alias("is_content"),
        col("nodes.constants").alias("constants"),
    )


def _deserialize_nodes(tree: str) -> list[Node]:
    return [Node(*node) for node in json.loads(tree)]


def _article_hash(page: Page) -> int:
    h1_counts = subtree_sums(page.nodes, (node.tag == "h1" for node in page.nodes))
    is_boilerplate = inherited(
        page.nodes,
        (
            node.mark >= BoilerplateLevel.NAMED and not h1_count
            for node, h1_count in zip(page.nodes, h1_counts)
        ),
    )
    return xxhash.xxh32_intdigest(
        "".join(
            text for node, text, _ in page.blocks if not is_boilerplate[node]
        ).encode()
    )


def _flag_first_occurrences(page: Page) -> list[tuple[int, str, int, bool]]:
    """Flag the first block for each (node, text) pair, so that repeated text is counted once per page."""
    first_indices: dict[tuple[int, str], int] = {}
    return [
        (*block, first_indices.setdefault(block[:2], idx) == idx)
        for idx, block in enumerate(page.blocks)
    ]


def _assign_slots(host: str, tree: str, template: str) -> list[int]:
    """Assign a slot ID to each node. Unmatched nodes are keyed by parent slot, label and occurrence index."""
    nodes = _deserialize_nodes(tree)
    slots = []
    occurrences = Counter()
    matched = align(nodes, _deserialize_nodes(template))
    for idx, node in enumerate(nodes):
        if idx in matched:
            slots.append(_hash(host, matched[idx]))
        else:
            slots.append(_hash(slots[node.parent], *node[1:], occurrences[node]))
            occurrences[node] += 1
    return slots


def _hash(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest(json.dumps(parts).encode()) >> 1
