"""Transform documents for fill-in-the-middle (FIM) training using a secondary sort.

Each document is split into a prefix, a middle and a suffix, and emitted as small chunks keyed by document and output
position. Chunks are partitioned by document and sorted by position, so they stream in output order and are hashed
incrementally. The sentinels in that stream then determine each chunk's original position, and a second sort, which
needs no shuffle, verifies that the text can be restored. See Bavarian et al., "Efficient training of language models
to fill in the middle", 2022.
"""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from shelfmargin.llm.corpus import documents, estimate_row_bytes
from shelfmargin.llm.texts import between

PREFIX, MIDDLE, SUFFIX = SENTINELS = b"<P>", b"<M>", b"<S>"
PLAIN = "plain"
# The order of the parts in each format.
FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PARTITION_BYTES = 16 << 20

_SENTINEL = re.compile(b"(%b)" % b"|".join(SENTINELS))
_PARTIAL_SENTINEL = re.compile(rb"<[PMS]?\Z")
# The position of a document's header record, which sorts before its chunks.
_HEADER_KEY = (-1, 0)
# The offset between the first row IDs of consecutive partitions. It is prime, so their round-robin assignment starts
# at different tasks.
_PARTITION_STRIDE = 2**61 - 1
_OUTPUT_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, text string, "
    "restored_sha256 string"
)

# The key is (row ID, part index, chunk index); the value is a text chunk or the document's header.
Record = tuple[tuple[int, int, int], bytes | tuple]


@dataclass(frozen=True)
class FimConfig:
    """Settings for the FIM transform.

    ``moved_percent`` of the documents are transformed, and ``suffix_first_percent`` of those begin with the suffix.
    All random choices derive from ``seed`` and ``doc_id``. ``chunk_units`` limits the chunk size and does not affect
    the result.
    """

    seed: int = 1
    moved_percent: int = 90
    suffix_first_percent: int = 20
    chunk_units: int = 2048

    def draws(self, doc_id: int | None) -> list[int]:
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        return [int.from_bytes(digest[start : start + 4]) for start in range(0, 16, 4)]


def fill_in_middle(
    docs: DataFrame,
    cuts: FimConfig = FimConfig(),
    keep_text: bool = True,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Split each text at two random unit boundaries. A unit is a run of ASCII letters or any other single character.

    Returns one row per input row: ``doc_id``, the unit count ``n``, ``form``, ``prefix_chars`` and ``middle_chars``
    (code points, null if plain), ``output_sha256``, the output ``text`` if ``keep_text`` is set, and
    ``restored_sha256``, the hash of the text restored from the output and its format. The format ``psm`` is
    ``<P>prefix<S>suffix<M>middle``, ``spm`` is ``<S>suffix<P>prefix<M>middle``, and ``plain`` is the unchanged text.

    A null text is treated as empty. Empty texts and those that contain a sentinel stay plain, and texts are never
    truncated. A null ID is hashed as an empty string. Duplicate rows are preserved and spread across tasks. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = _cast_text_to_binary(documents(docs))
    sort = partial(
        _repartition_and_sort, num_partitions=_num_partitions(rows, partition_bytes)
    )
    output_rdd = sort(
        _assign_row_ids(rows).mapPartitions(partial(_split_documents, cuts))
    )
    restored_rdd = sort(
        output_rdd.mapPartitions(
            partial(_read_outputs, keep_text), preservesPartitioning=True
        )
    )
    result = docs.sparkSession.createDataFrame(
        restored_rdd.mapPartitions(_digest_texts), _OUTPUT_SCHEMA, verifySchema=False
    )
    return result if keep_text else result.drop("text")


def restore_texts(
    fim_df: DataFrame, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the original ``text`` of each ``fill_in_middle`` row, using only ``text`` and ``form``."""

    def split_outputs(rows: Iterator[tuple]) -> Iterator[Record]:
        for row_id, doc_id, output, fim_format in rows:
            yield (row_id, *_HEADER_KEY), (doc_id,)
            yield from _restore_original_positions(row_id, fim_format, [output])

    def concat_chunks(records: Iterator[Record]) -> Iterator[tuple]:
        return (
            (*header, b"".join(chunks).decode())
            for _, header, chunks in _group_by_document(records)
        )

    rows = _cast_text_to_binary(documents(fim_df, form="form"))
    chunks_rdd = _repartition_and_sort(
        _assign_row_ids(rows).mapPartitions(split_outputs),
        _num_partitions(rows, partition_bytes),
    )
    return fim_df.sparkSession.createDataFrame(
        chunks_rdd.mapPartitions(concat_chunks), "doc_id long, text string"
    )


def _cast_text_to_binary(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "text", make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    )


def _num_partitions(rows: DataFrame, partition_bytes: int) -> int:
    (num_bytes,) = rows.agg(F.sum(estimate_row_bytes())).first()
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil((num_bytes or 0) / partition_bytes), min_partitions)


def _repartition_and_sort(records: RDD, num_partitions: int) -> RDD:
    return records.repartitionAndSortWithinPartitions(
        num_partitions, _document_partition_key
    )


def _document_partition_key(key: tuple[int, int, int]) -> int:
    return key[0]


def _assign_row_ids(rows: DataFrame) -> RDD:
    """Prepend a unique ID to each row. Rows are sorted first, so a retried task assigns the same IDs."""

    def assign_ids(
        partition_index: int, sorted_rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        for row_id, (doc_id, text, *rest) in enumerate(
            sorted_rows, partition_index * _PARTITION_STRIDE
        ):
            yield row_id, doc_id, bytes(text), *rest

    return rows.sortWithinPartitions(*rows.columns).rdd.mapPartitionsWithIndex(
        assign_ids
    )


def _split_documents(cuts: FimConfig, rows: Iterator[tuple]) -> Iterator[Record]:
    for row_id, doc_id, text in rows:
        bounds = _unit_bounds(text)
        num_units, (*split_draws, fim_draw, format_draw) = len(bounds) - 1, cuts.draws(
            doc_id
        )
        if not text or _SENTINEL.search(text) or fim_draw % 100 >= cuts.moved_percent:
            header = (PLAIN, None, None)
            parts = [(b"", 0, num_units)]
        else:
            first, second = sorted(draw % (num_units + 1) for draw in split_draws)
            fim_format = (
                "spm" if format_draw % 100 < cuts.suffix_first_percent else "psm"
            )
            spans = dict(zip(SENTINELS, pairwise((0, first, second, num_units))))
            header = (
                fim_format,
                len(text[: bounds[first]].decode()),
                len(text[bounds[first] : bounds[second]].decode()),
            )
            parts = [
                (sentinel, *spans[sentinel]) for sentinel in FIM_FORMATS[fim_format]
            ]
        yield (row_id, *_HEADER_KEY), (doc_id, num_units, *header)
        for part_index, (sentinel, start, stop) in enumerate(parts):
            for chunk_index, unit in enumerate(
                range(start, max(stop, start + 1), cuts.chunk_units)
            ):
                chunk = text[bounds[unit] : bounds[min(unit + cuts.chunk_units, stop)]]
                yield (row_id, part_index, chunk_index), (
                    chunk if chunk_index else sentinel + chunk
                )


def _unit_bounds(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each unit, followed by the end offset of the text."""
    data = np.frombuffer(text + b" ", np.uint8)
    is_letter = between(data | np.uint8(32), "a", "z")
    starts_unit = data >> 6 != 0b10
    starts_unit[1:] &= ~(is_letter[1:] & is_letter[:-1])
    return np.flatnonzero(starts_unit)


def _group_by_document(
    records: Iterator[Record],
) -> Iterator[tuple[int, tuple, Iterator[bytes]]]:
    for row_id, group in groupby(records, key=lambda record: record[0][0]):
        values = (value for _, value in group)
        yield row_id, next(values), values


def _read_outputs(keep_text: bool, records: Iterator[Record]) -> Iterator[Record]:
    for row_id, header, chunks in _group_by_document(records):
        yield from _read_output(row_id, header, chunks, keep_text)


def _read_output(
    row_id: int, header: tuple, chunks: Iterator[bytes], keep_text: bool
) -> Iterator[Record]:
    digest, output_chunks, (_, _, fim_format, *_) = hashlib.sha256(), [], header

    def hash_and_buffer(chunk: bytes) -> bytes:
        digest.update(chunk)
        if keep_text:
            output_chunks.append(chunk)
        return chunk

    yield from _restore_original_positions(
        row_id, fim_format, map(hash_and_buffer, chunks)
    )
    yield (row_id, *_HEADER_KEY), (
        *header,
        digest.hexdigest(),
        b"".join(output_chunks).decode(),
    )


def _restore_original_positions(
    row_id: int, fim_format: str | None, chunks: Iterable[bytes]
) -> Iterator[Record]:
    part_index = 0
    for chunk_index, chunk in enumerate(
        _split_at_sentinels(chunks) if fim_format in FIM_FORMATS else chunks
    ):
        if fim_format in FIM_FORMATS and chunk in SENTINELS:
            part_index = SENTINELS.index(chunk)
        elif chunk:
            yield (row_id, part_index, chunk_index), chunk


def _split_at_sentinels(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Rechunk the byte stream so that each sentinel is its own chunk, even if it spanned a chunk boundary."""
    pending = b""
    for chunk in chunks:
        *complete, last = _SENTINEL.split(pending + chunk)
        partial_match = _PARTIAL_SENTINEL.search(last, max(len(last) - 2, 0))
        pending = partial_match[0] if partial_match else b""
        yield from complete
        yield last[: len(last) - len(pending)]
    yield pending


def _digest_texts(records: Iterator[Record]) -> Iterator[tuple]:
    for _, header, chunks in _group_by_document(records):
        digest = hashlib.sha256()
        for chunk in chunks:
            digest.update(chunk)
        yield *header, digest.hexdigest()
