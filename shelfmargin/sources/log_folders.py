"""Tiered compaction for log tables, which have one folder per load, or per day partition of a load.

Once a day has ``FOLD_AT`` folders at the same compaction level, they are merged into one. The folder count per day and
write amplification therefore grow logarithmically with the number of loads. With one load per minute, that is at most
35 folders per day and three writes per row.
"""

from collections import Counter
from collections.abc import Collection

FOLD_AT = 16

_COMPACTION_MARKER = "-fold"


def day_of(folder: str) -> str:
    """Return the folder's ``day`` partition value, or an empty string if the log is not partitioned by day."""
    return folder.partition("/day=")[2]


def select_folders_to_compact(folders: Collection[str]) -> frozenset[str]:
    """Return the eligible folders at the lowest compaction level, to be compacted in one write across all days."""
    counts = Counter(
        (_get_compaction_level(folder), day_of(folder)) for folder in folders
    )
    eligible = [
        folder
        for folder in folders
        if counts[_get_compaction_level(folder), day_of(folder)] >= FOLD_AT
    ]
    min_level = min(map(_get_compaction_level, eligible), default=0)
    return frozenset(
        folder for folder in eligible if _get_compaction_level(folder) == min_level
    )


def get_compaction_suffix(folded: Collection[str]) -> str:
    """Return the name suffix for the compacted folder that replaces the given folders."""
    return (
        f"{_COMPACTION_MARKER}{max(map(_get_compaction_level, folded)) + 1}"
        if folded
        else ""
    )


def _get_compaction_level(folder: str) -> int:
    return int(folder.partition("/")[0].partition(_COMPACTION_MARKER)[2] or 0)
