import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmargin.llm.corpus import Blocks, documents
from shelfmargin.llm.jaccard_join import drop_near_duplicates, similar_documents
from shelfmargin.llm.phrase_dedup import remove_repeated_phrases
from shelfmargin.llm.ragged import dense_ranks
from shelfmargin.llm.suffix_dedup import find_repeats
from tests.llm import brute_force
from tests.llm.corpora import bag, edited, generate_text, table

HOT_TEXT = generate_text("hot", 90)
SKEWED_ROWS = (
    [(None, HOT_TEXT)] * 150
    + [(4, generate_text(4, 60))] * 70
    + [(None, None)] * 200
    + [(1, edited(HOT_TEXT, 1, 1)), (2, "b")]
)


@pytest.mark.parametrize("other_column", ["0", "id", "map(1, id % 2)"])
def test_duplicate_id_and_text_do_not_skew_block_sizes(spark, other_column):
    docs = spark.range(50_000).selectExpr(
        "bigint(null) doc_id", "repeat('x', 136) text", f"{other_column} other"
    )
    blocks = Blocks.of(documents(docs, carry=True), block_bytes=1_000_000)
    sizes_df = blocks.map(
        lambda block_id, block: pa.table({"rows": [len(block)]}), "rows long"
    )
    total_rows, max_rows = sizes_df.agg(F.sum("rows"), F.max("rows")).first()
    assert blocks.count == 10 and total_rows == 50_000 and max_rows < 5300


@pytest.mark.parametrize(
    ("operator", "plain"),
    [
        (similar_documents, brute_force.similar_documents),
        (find_repeats, brute_force.repeated_bytes),
        (remove_repeated_phrases, brute_force.repeated_phrases),
    ],
)
def test_duplicate_rows_across_blocks_match_brute_force(spark, operator, plain):
    assert bag(operator(table(spark, SKEWED_ROWS), block_bytes=10_000)) == bag(
        plain(SKEWED_ROWS)
    )


def test_deduplication_keeps_one_of_many_identical_rows(spark):
    deduped_df = drop_near_duplicates(table(spark, SKEWED_ROWS), block_bytes=10_000)
    assert bag(deduped_df.filter("text is not null").select("doc_id")) == bag(
        [(1,), (2,), (4,)]
    )


@pytest.mark.parametrize(
    "keys",
    [[], [0], [7, 0, 7, 3, 0], [2**60 - 1, 5, 2**60 - 1, 0], [2**63 - 1, 5, 2**62, 5]],
)
def test_dense_ranks_are_ascending_for_keys_of_any_magnitude(keys):
    assert dense_ranks(np.array(keys, np.int64)).tolist() == [
        sorted(set(keys)).index(key) for key in keys
    ]
