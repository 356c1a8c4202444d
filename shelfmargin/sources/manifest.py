"""Manifests: sequentially numbered JSON files that list the current folders of every table."""

import json
import threading
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from shelfmargin.sources.files import Folder

_publish_lock = threading.Lock()


class ConcurrentChangeError(RuntimeError):
    """Raised when another run has modified a table that this run is about to commit."""


@dataclass(frozen=True)
class TableFiles:
    """A table version, consisting of all rows in ``folders``.

    A bucketed table has one folder per non-empty bucket, and ``buckets`` is the total bucket count.
    In a date-partitioned log, each folder holds one day.
    """

    version: int
    format: str
    columns: str
    folders: list[str]
    buckets: int


@dataclass(frozen=True)
class Manifest:
    """A snapshot of the committed table versions.

    ``source`` is the fallback location for unlisted tables. ``finished`` maps each resumable step to the last run
    that committed it.
    """

    number: int = 0
    source: str | None = None
    tables: dict[str, TableFiles] = field(default_factory=dict)
    finished: dict[str, str] = field(default_factory=dict)


def read_latest_manifest(folder: Folder) -> Manifest:
    """Read the latest manifest, or return an empty one if none exists.

    Manifest numbers have no gaps, so an exponential search avoids listing the entire history.
    """
    number, stride = 0, 1
    while stride:
        if folder.exists(_manifest_file_name(number + stride)):
            number, stride = number + stride, stride * 2
        else:
            stride //= 2
    if number == 0:
        return Manifest()
    payload = json.loads(folder.read_text(_manifest_file_name(number)))
    tables = {name: TableFiles(**files) for name, files in payload["tables"].items()}
    return Manifest(number, payload["source"], tables, payload["finished"])


def publish_manifest(
    folder: Folder,
    base: Manifest,
    updates: Mapping[str, TableFiles],
    finished: Mapping[str, str],
) -> Manifest:
    """Commit the updated tables in a new manifest. Fail if another run has modified any of them since ``base``."""
    with _publish_lock:
        latest = read_latest_manifest(folder)
        if conflicts := [
            name for name in updates if latest.tables.get(name) != base.tables.get(name)
        ]:
            raise ConcurrentChangeError(
                f"Changed by another run: {', '.join(conflicts)}"
            )
        manifest = Manifest(
            latest.number + 1,
            base.source,
            {**latest.tables, **updates},
            {**latest.finished, **finished},
        )
        folder.publish_text(
            _manifest_file_name(manifest.number), json.dumps(asdict(manifest), indent=1)
        )
        return manifest


def _manifest_file_name(number: int) -> str:
    return f"{number:010d}.json"
