"""Allow or block URLs using host and path rules, without joining or shuffling the pages.

Candidate keys combine each host suffix and path prefix in the corpus whose label count and path length match some rule.
Bloom cascades built over this complete key universe determine exactly which keys are rules and which rules block.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from shelfmargin.llm.bloom_cascade import BloomCascade
from shelfmargin.llm.corpus import (
    lower_ascii,
    select_aliased,
    restore_columns,
    extract_url_part,
)
from shelfmargin.sources.scratch import checkpoint

# Keeps the filters serialized with each task under about 30 MB.
RULES_PER_PASS = 5_000_000


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1).select(explode(rules_array).alias("cells"))
    return rules_df.select(
        *(
            col("cells")[idx].alias(name)
            for idx, name in enumerate(("verdict", "host", "path"))
        )
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule``, and the ``verdict``.

    A rule has a ``verdict`` (allow or block), a ``host`` and a ``path``. It matches URLs on that host or its subdomains
    by path prefix, so a null or empty rule path matches every path. The longest rule takes precedence, then the one
    with the longer host, then block. If no rule matches, the verdict is ``default``. Rule sets larger than
    ``rules_per_pass`` are applied in multiple passes. Pages are read more than once and must not change between reads.

    The host follows the first ``://``, with ASCII letters lowercased. A null URL, or one without ``://``, has an empty
    host and path and matches no rule. Duplicate rules are allowed. Rules with a missing host, an unknown verdict or a
    non-empty path without a leading slash are ignored. All rows are preserved, including duplicates, as are all input
    columns except those replaced by the four output columns. URLs are never truncated, and empty inputs are supported.
    """
    no_rule = lit(None).cast(
        "struct<length: int, host_length: int, key: string, blocks: boolean>"
    )
    url_parts = {part: extract_url_part(col("url"), part) for part in ("host", "path")}
    urls_df = select_aliased(pages_df, carry=True, url="url").withColumns(
        {**url_parts, "best": no_rule}
    )

    valid_rules_df = checkpoint(_normalize_rules(rules_df))
    num_passes = math.ceil(valid_rules_df.count() / rules_per_pass)
    for pass_idx in range(num_passes):
        pass_rules_df = valid_rules_df.filter(
            pmod(xxhash64("key"), num_passes) == pass_idx
        )
        urls_df = _apply_rules(
            checkpoint(urls_df) if pass_idx else urls_df, pass_rules_df
        )

    verdict = (
        when(isnull("best"), default)
        .when(col("best.blocks"), "block")
        .otherwise("allow")
    )
    classified_df = urls_df.withColumns({"rule": col("best.key"), "verdict": verdict})
    return restore_columns(classified_df, pages_df, "host", "path", "rule", "verdict")


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    """Return valid, deduplicated rules with their ``key``, ``shape`` and ``blocks`` flag."""
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    shape = array(size(split(host, r"\.")), length(path))
    return (
        rules_df.filter(
            (host != "")
            & ((path == "") | path.startswith("/"))
            & col("verdict").isin("allow", "block")
        )
        .groupBy(concat(host, path).alias("key"), shape.alias("shape"))
        .agg(F.max(col("verdict") == "block").alias("blocks"))
    )


def _apply_rules(pages_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Update each page's ``best`` rule if ``rules_df`` contains a match with higher precedence."""
    # A shape is a (host label count, path length) pair. There are few distinct shapes, regardless of the rule count.
    shapes = lit(
        sorted(shape for (shape,) in rules_df.select("shape").distinct().collect())
    ).cast("array<array<int>>")
    candidate_keys = transform(
        shapes,
        lambda shape: concat(
            call_function("substring_index", col("host"), lit("."), -shape[0]),
            substring("path", 1, shape[1]),
        ),
    )
    rule_filter = BloomCascade.build(
        rules_df, universe=pages_df.select(explode(candidate_keys).alias("key"))
    )
    block_filter = BloomCascade.build(rules_df.filter("blocks"), universe=rules_df)
    matching_rules = transform(
        F.filter(array_distinct(candidate_keys), rule_filter.contains),
        lambda key: struct(
            length(key).alias("length"),
            length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            block_filter.contains(key).alias("blocks"),
        ),
    )
    return pages_df.withColumn("best", greatest("best", array_max(matching_rules)))
