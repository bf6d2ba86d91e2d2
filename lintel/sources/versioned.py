"""A versioned, keyed Parquet table with exactly-once batch upserts.

Each batch is written to its own directory and is visible only once its commit marker exists, so an
interrupted write can safely be retried. A batch contains only the changed rows; periodic full
snapshots bound the number of directories a read must scan. Files are sorted by key, so key lookups
skip data outside the requested range. Data is never overwritten or deleted. Only one job may write
to a table at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from lintel.functions.arithmetic import all_of
from lintel.operators.lookup import Lookup, estimate_table_bytes
from lintel.operators.ranking import first_per_group
from lintel.sources import files
from lintel.workspace import ObservedTable, checkpoint_with_metrics

SNAPSHOT_EVERY = 16
VERSION_COLUMN = "table_version"

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class Commit(NamedTuple):
    """A committed batch. ``edition`` distinguishes revisions that share a batch id."""

    version: int
    kind: str
    attempt: str
    batch: int
    edition: int = 0
    # Legacy markers have no recorded size, so treat their keys as too large to broadcast.
    key_bytes: int = 2**62

    @classmethod
    def named(cls, name: str) -> "Commit":
        """Parse a commit from its marker file name."""
        version, kind, attempt, *numeric_fields = name.split("_")
        return cls(int(version), kind, attempt, *map(int, numeric_fields))

    @property
    def folder(self) -> str:
        """The name of the batch's data directory."""
        return f"{self.version:08d}_{self.kind}_{self.attempt}_{self.batch}"

    @property
    def name(self) -> str:
        """The name of the commit marker file."""
        return f"{self.folder}_{self.edition}_{self.key_bytes}"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, with one current row per combination of ``keys``."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit.named(name)
            for name in files.list_names(self.spark, f"{self.path}/commits")
        ]

    def batches(self) -> list[int]:
        """Return the batch ids in commit order."""
        return [commit.batch for commit in self.commits()]

    def holds(self, batch_id: int, edition: int = 0) -> bool:
        """Return whether ``edition`` is the latest committed edition of ``batch_id``."""
        return {commit.batch: commit.edition for commit in self.commits()}.get(
            batch_id
        ) == edition

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows.

        If given, ``matching`` is a single-column DataFrame of values to filter the first key on.
        """
        active = self._since_snapshot(self.commits())
        snapshot = self._scan(active[:1])
        changes = self._scan(active[1:])
        if matching is not None and active:
            key = self.keys[0]
            distinct_keys = matching.distinct()
            distinct_keys, metrics = checkpoint_with_metrics(
                distinct_keys,
                size=estimate_table_bytes(distinct_keys),
                low=F.min(key),
                high=F.max(key),
            )
            key_lookup = Lookup(distinct_keys, [key], metrics["size"])
            in_range = col(key).between(lit(metrics["low"]), lit(metrics["high"]))
            snapshot = key_lookup.attach(snapshot.filter(in_range), "inner")
            changes = key_lookup.attach(changes.filter(in_range), "inner")
        if len(active) > 1:
            snapshot = self._overlay(
                snapshot, changes, sum(commit.key_bytes for commit in active[1:])
            )
        return snapshot.select(*self.schema.names)

    def written_by(self, batch: int | Commit) -> DataFrame:
        """Return the rows inserted or updated by a commit, or by a batch id's latest commit."""
        *_, commit = [
            commit for commit in self.commits() if batch in (commit, commit.batch)
        ]
        return (
            self._scan([commit])
            .filter(col(VERSION_COLUMN) == commit.version)
            .drop(VERSION_COLUMN)
        )

    def superseded(self) -> list[str]:
        """List directories older than the latest snapshot, safe to delete between completed runs."""
        active = self._since_snapshot(self.commits())
        snapshot_prefix = f"{active[0].version:08d}" if active else ""
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name[0].isdigit() and name < snapshot_prefix
        ]

    def upsert(self, batch_id: int, df: DataFrame, edition: int = 0) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        commits = self.commits()
        active = self._since_snapshot(commits)
        df = self._stamped(df, len(commits))
        kind = _CHANGES if active else _SNAPSHOT
        if len(active) >= SNAPSHOT_EVERY:
            df, metrics = checkpoint_with_metrics(
                df, size=estimate_table_bytes(df, self.keys)
            )
            key_bytes = metrics["size"] + sum(commit.key_bytes for commit in active[1:])
            changes = self._scan(active[1:]).unionByName(df)
            df = self._overlay(self._scan(active[:1]), changes, key_bytes)
            kind = _SNAPSHOT
        self._commit(len(commits), kind, batch_id, edition, df)

    def replace(self, batch_id: int, df: DataFrame, edition: int = 0) -> None:
        """Replace the table's contents by committing ``df`` as a new snapshot."""
        version = len(self.commits())
        self._commit(version, _SNAPSHOT, batch_id, edition, self._stamped(df, version))

    @staticmethod
    def _since_snapshot(commits: list[Commit]) -> list[Commit]:
        start = max((c.version for c in commits if c.kind == _SNAPSHOT), default=0)
        return commits[start:]

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(VERSION_COLUMN, LongType())]
        )
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        # A false filter marks a new table as empty, so the optimizer prunes the first batch's joins.
        return self.spark.read.schema(schema).parquet(*paths).filter(lit(bool(commits)))

    def _overlay(
        self, snapshot: DataFrame, changes: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Merge the latest change for each key into the snapshot.

        Only the changes are ranked. If their keys can be broadcast, the snapshot is not shuffled.
        """
        key_lookup = Lookup(changes.select(*self.keys), self.keys, key_bytes)
        changed_keys = (
            broadcast(key_lookup.table) if key_lookup.is_small else key_lookup.table
        )
        join_condition = all_of(
            snapshot[key].eqNullSafe(changed_keys[key]) for key in self.keys
        )
        latest_changes = first_per_group(changes, self.keys, [desc(VERSION_COLUMN)])
        return snapshot.join(changed_keys, join_condition, "left_anti").unionByName(
            latest_changes
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*columns, lit(version).cast("long").alias(VERSION_COLUMN))

    def _commit(
        self, version: int, kind: str, batch_id: int, edition: int, df: DataFrame
    ) -> None:
        if self.holds(batch_id, edition):
            raise ValueError(f"batch {batch_id} is already in {self.path}")
        commit = Commit(version, kind, uuid.uuid4().hex[:8], batch_id, edition)
        observed = ObservedTable(
            df.sortWithinPartitions(*self.keys),
            size=estimate_table_bytes(df, self.keys),
        )
        observed.table.write.parquet(f"{self.path}/{commit.folder}")
        commit = commit._replace(key_bytes=observed.figures()["size"])
        files.write_json(
            self.spark, f"{self.path}/commits/{commit.name}", commit._asdict()
        )
