"""Version markers: small files that mark a folder as fully written and record its version, a note and its size.

Spark's readers ignore the marker. They also cannot detect lost data files and would silently return fewer rows.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from mailgauge import storage

VERSION_MARKER_FILE = "_STAMP"


class CorruptStateError(RuntimeError):
    """Persisted state is unreadable. Resetting it instead of failing would lose history or double-count files."""


@dataclass(frozen=True, order=True)
class VersionMarker:
    """Metadata of a committed ``folder``: its ``version`` number, the writer's ``note`` and its ``size`` in bytes."""

    version: int
    note: str
    size: int
    folder: str


def has_version_marker(spark: SparkSession, folder: str) -> bool:
    return storage.exists(spark, f"{folder}/{VERSION_MARKER_FILE}")


def read_version_marker(spark: SparkSession, folder: str) -> VersionMarker | None:
    """Return the folder's version marker, or None if it is missing or the write is incomplete."""
    marker_json = storage.read_text(spark, f"{folder}/{VERSION_MARKER_FILE}")
    try:
        return (
            VersionMarker(**json.loads(marker_json), folder=folder)
            if marker_json
            else None
        )
    except (ValueError, TypeError) as error:
        raise CorruptStateError(f"The stamp of {folder} cannot be read") from error


def validate_version_size(spark: SparkSession, marker: VersionMarker) -> None:
    actual_size = storage.size(spark, marker.folder) - storage.size(
        spark, f"{marker.folder}/{VERSION_MARKER_FILE}"
    )
    if actual_size < marker.size:
        raise CorruptStateError(
            f"{marker.folder} has only {actual_size} of the {marker.size} bytes it was written with"
        )


def mark_in_progress(spark: SparkSession, folder: str) -> None:
    storage.write_text(spark, f"{folder}/{VERSION_MARKER_FILE}", "")


@contextmanager
def stamping(
    spark: SparkSession, folder: str, version: int, note: str = ""
) -> Iterator[None]:
    """Mark a folder as in progress while the block writes to it, then write its version marker on success."""
    mark_in_progress(spark, folder)
    yield
    metadata = {"version": version, "note": note, "size": storage.size(spark, folder)}
    storage.write_text(spark, f"{folder}/{VERSION_MARKER_FILE}", json.dumps(metadata))
