"""Versioned state that each run reads and then fully replaces.

Overwriting a state table in place would lose it if the run failed. Each new version is therefore written to a
separate slot directory and becomes visible only once its version marker is written. Slots are reused in rotation,
so storage does not grow with the number of versions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mailgauge import storage
from mailgauge.operators.lookup import join_null_safe
from mailgauge.sources.stamps import (
    CorruptStateError,
    VersionMarker,
    mark_in_progress,
    read_version_marker,
    validate_version_size,
    stamping,
)
from mailgauge.sources.tables import create_empty_table, read_table

# One slot for the in-progress write, one for the current version, and one for slow readers of the previous version.
NUM_SLOTS = 3
# Redundant record of the latest version. Without it, a lost marker would look like an incomplete write.
COMMIT_FILE = "_COMMITTED"


def get_data_path(slot: str) -> str:
    """Return the slot's data subdirectory, which Spark can overwrite without deleting the version marker."""
    return f"{slot}/data"


@dataclass(frozen=True)
class VersionStore:
    """Manages the numbered versions of a dataset under a path, in any file format."""

    spark: SparkSession
    path: str

    def latest(self, before: int | None = None) -> VersionMarker | None:
        """Return the latest version's marker, optionally below version ``before``. Raise if its data is incomplete."""
        marker = max(
            (m for m in self._stamps() if before is None or m.version < before),
            default=None,
        )
        if marker:
            validate_version_size(self.spark, marker)
        return marker

    def store(
        self,
        write_fn: Callable[[str], None],
        version: int | None = None,
        note: str = "",
    ) -> str:
        """Overwrite a slot with ``write_fn``, commit it as ``version`` (default: the next), and return its data path.

        Existing versions at or above that number are left over from an attempt being retried and are invalidated.
        """
        markers = self._stamps()
        if version is None:
            version = markers[-1].version + 1 if markers else 1
        prior_markers = [m for m in markers if m.version < version]
        for stale_marker in markers[len(prior_markers) :]:
            self._record_commit(prior_markers[-1].version if prior_markers else None)
            mark_in_progress(self.spark, stale_marker.folder)

        retained_slots = [m.folder for m in prior_markers[1 - NUM_SLOTS :]]
        slot = next(slot for slot in self._slots() if slot not in retained_slots)
        with stamping(self.spark, slot, version, note):
            write_fn(get_data_path(slot))
        self._record_commit(version)
        return get_data_path(slot)

    def _slots(self) -> list[str]:
        return [f"{self.path}/slot-{index}" for index in range(NUM_SLOTS)]

    def _record_commit(self, version: int | None) -> None:
        storage.write_text(
            self.spark,
            f"{self.path}/{COMMIT_FILE}",
            "" if version is None else str(version),
        )

    def _stamps(self) -> list[VersionMarker]:
        committed_version = storage.read_text(self.spark, f"{self.path}/{COMMIT_FILE}")
        markers = sorted(
            filter(
                None, (read_version_marker(self.spark, slot) for slot in self._slots())
            )
        )
        if committed_version and committed_version not in {
            str(m.version) for m in markers
        }:
            raise CorruptStateError(
                f"{self.path} has lost its version {committed_version}"
            )
        return markers


@dataclass(frozen=True)
class VersionedTable(VersionStore):
    """A versioned Parquet table."""

    columns: Mapping[str, str]

    def rows_of(self, marker: VersionMarker | None) -> DataFrame:
        if marker is None:
            return create_empty_table(self.spark, self.columns)
        return read_table(self.spark, get_data_path(marker.folder), self.columns)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the ``latest`` version, or return an empty DataFrame if there is none."""
        return self.rows_of(self.latest(before))

    def write(
        self, df: DataFrame, version: int | None = None, note: str = ""
    ) -> DataFrame:
        """Write ``df`` as a new version and read it back. ``df`` may be derived from the previous version."""
        data_path = self.store(
            df.select(*self.columns).write.mode("overwrite").parquet, version, note
        )
        return read_table(self.spark, data_path, self.columns)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``updates_df`` by key and write the result as a new version. ``updates_df`` is evaluated twice."""
        unchanged_df = join_null_safe(
            self.read(), updates_df.select(*keys), keys, how="left_anti"
        )
        return self.write(unchanged_df.unionByName(updates_df).hint("rebalance"))
