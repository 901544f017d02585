"""Versioned output folders with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new numbered subfolder, which is committed only once it contains a `_SUCCESS` marker:

    silver_product/commit=00000001-snapshot/    the full table
    silver_product/commit=00000002-delta/       rows added or changed since
    silver_product/commit=00000034-fold/        a compaction of the preceding deltas

A table consists of its latest committed snapshot plus the compactions and deltas committed after it. Files are
never overwritten or deleted, so a job can read the table it is replacing, and readers see the previous version
until the new one is committed. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators.joins import KeySet, split_by_keys
from shelflake.operators.ranking import get_latest_per_key
from shelflake.session import unsorted_subfolders
from shelflake.sources import filesystem
from shelflake.sources.literals import create_literal_table
from shelflake.sources.schemas import TableSpec

SNAPSHOT = "snapshot"
DELTA = "delta"
COMPACTION = "fold"

_COMMIT_NAME = re.compile(rf"commit=[0-9]+-({SNAPSHOT}|{DELTA}|{COMPACTION})")
# A direct read would treat commits as partitions and union them. A conflicting partition column makes it fail.
_READ_GUARD_PATH = "holds=several-versions/README.txt"
_READ_GUARD_TEXT = "Each commit folder is one version. Read this through shelflake.lake.Lake, or run publish_outputs.\n"


def commit_name(folder: str) -> str:
    """Return the `commit` partition value of a commit folder."""
    return folder.rpartition("/commit=")[2]


class VersionedOutput:
    """The numbered commits of one output: a table, an export or a model.

    An append-only output (`only_grows`) is the union of its commits, so streams can read its folder directly.
    """

    def __init__(self, spark: SparkSession, path: str, only_grows: bool = False):
        self.spark = spark
        self.path = path
        self._only_grows = only_grows
        self._known_complete: set[str] = set()

    @contextmanager
    def commit(self, commit_type: str = SNAPSHOT) -> Iterator[str]:
        """Yield a new commit folder to write to. It becomes visible if the context exits without an error."""
        last_version = max(
            (
                int(commit_name(folder).partition("-")[0])
                for folder in self._subfolders()
            ),
            default=0,
        )
        folder = f"{self.path}/commit={last_version + 1:08d}-{commit_type}"
        if last_version and not self._only_grows:
            filesystem.write_text_if_absent(
                self.spark, f"{self.path}/{_READ_GUARD_PATH}", _READ_GUARD_TEXT
            )
        yield folder
        filesystem.touch(self.spark, f"{folder}/_SUCCESS")

    def write(
        self,
        df: DataFrame,
        commit_type: str = SNAPSHOT,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Commit `df` as Parquet and return a DataFrame that reads the new files."""
        with self.commit(commit_type) as folder, (
            unsorted_subfolders(df.sparkSession) if partition_by else nullcontext()
        ):
            df.write.partitionBy(*partition_by).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)

    def current(self) -> list[str]:
        """Return the commit folders of the current version, oldest first, or an empty list if there is none."""
        folders = []
        for folder in reversed(self._subfolders()):
            if folder.endswith(DELTA) and folders and folders[-1].endswith(COMPACTION):
                continue
            if folder in self._known_complete or filesystem.exists(
                self.spark, f"{folder}/_SUCCESS"
            ):
                folders.append(folder)
                if folder.endswith(SNAPSHOT):
                    break
        self._known_complete.update(folders)
        return folders[::-1]

    def latest(self) -> str:
        """Return the folder of the latest successful commit."""
        current_folders = self.current()
        if not current_folders:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return current_folders[-1]

    def written_at(self) -> int:
        """Return the completion time of the latest successful commit, in epoch milliseconds."""
        return filesystem.last_modified(self.spark, f"{self.latest()}/_SUCCESS")

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need: replaced commits and aborted writes."""
        current_folders = set(self.current())
        latest_commit = max(current_folders, default="")
        return [
            folder
            for folder in self._subfolders()
            if folder < latest_commit and folder not in current_folders
        ]

    def unfinished(self) -> list[str]:
        """Return the folders after the latest successful commit. These writes are aborted or still in progress."""
        latest_commit = max(self.current(), default="")
        return [folder for folder in self._subfolders() if folder > latest_commit]

    def _subfolders(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if _COMMIT_NAME.fullmatch(name)]


def find_outputs(spark: SparkSession, root: str) -> list[VersionedOutput]:
    """Find the versioned outputs in `root` and its direct subfolders, such as `models`."""
    commits = (
        folder
        for pattern in ("*", "*/*")
        for folder in filesystem.glob(spark, f"{root}/{pattern}/commit=*")
    )
    return [
        VersionedOutput(spark, path)
        for path in sorted({folder.rpartition("/")[0] for folder in commits})
    ]


class Table:
    """A Parquet table that supports replace, append and upsert."""

    def __init__(self, folder: VersionedOutput, spec: TableSpec):
        self.folder = folder
        self.spec = spec

    def exists(self) -> bool:
        return bool(self.folder.current())

    def read(
        self, columns: Sequence[str] = (), keys: DataFrame | KeySet | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to `columns` and `keys`. A missing table reads as empty."""
        spec = self.spec
        columns = columns or self.spec.columns
        folders = self.folder.current()
        if not folders:
            return create_literal_table(self.folder.spark, [], spec.ddl).select(
                *columns
            )
        keys = KeySet(keys) if isinstance(keys, DataFrame) else keys
        if not spec.key or len(folders) == 1:
            df = self._scan(folders, keys)
        elif keys is None and folders[0].endswith(SNAPSHOT):
            # Deltas are small relative to the snapshot, so most snapshot rows can skip the shuffle.
            deltas_df = self._scan(folders[1:])
            matched_df, unmatched_df = split_by_keys(
                self._scan(folders[:1]), deltas_df, spec.key
            )
            merged_df = self._latest(matched_df.unionByName(deltas_df), columns)
            df = merged_df.unionByName(unmatched_df.select(*merged_df.columns))
        else:
            df = self._latest(self._scan(folders, keys), columns)
        return df.filter("is_deleted IS NOT TRUE").select(*columns)

    def replace(self, df: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        """Replace the table contents with `df` and return the written rows.

        `notes` lists extra metadata columns for this commit only. They are stored and returned, but `read` ignores them.
        """
        return self._write(df.select(*self.spec.columns, *notes), SNAPSHOT)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` atomically and return the written rows."""
        return self._write_delta(df.select(*self.spec.columns))

    def upsert(self, df: DataFrame, delete_if: Column | None = None) -> DataFrame:
        """Insert, update or delete by key and return the written rows. `df` must have one row per key.

        Only `df` is written, so the cost scales with the size of the change rather than the table. The operation
        is idempotent.
        """
        flagged_df = df.withColumn(
            "is_deleted", F.lit(False) if delete_if is None else delete_if
        )
        return self._write_delta(flagged_df).drop("is_deleted")

    def _write(self, df: DataFrame, commit_type: str) -> DataFrame:
        # Sorting by id lets selective key lookups skip most Parquet pages. The rows are mostly sorted already.
        if self.spec.key and self.spec.fields[self.spec.key[0]] == "bigint":
            df = df.sortWithinPartitions(self.spec.key[0])
        return self.folder.write(df, commit_type, self.spec.partition_by)

    def _write_delta(self, df: DataFrame) -> DataFrame:
        # A keyed table's first write is the full table, so commit it as a snapshot, which reads without a shuffle.
        written_df = self._write(
            df, SNAPSHOT if self.spec.key and not self.exists() else DELTA
        )
        folders = self.folder.current()
        if (
            self.spec.max_deltas
            and sum(not folder.endswith(COMPACTION) for folder in folders)
            > self.spec.max_deltas
        ):
            self._tidy(folders)
        return written_df

    def _tidy(self, folders: Sequence[str]) -> None:
        """Compact the deltas, or fully rewrite a keyed table once its changes are as large as its base snapshot."""
        deltas_df = self._scan([folder for folder in folders if folder.endswith(DELTA)])
        if self.spec.key:
            base_bytes, *change_bytes = (
                filesystem.size(self.folder.spark, folder) for folder in folders
            )
            if sum(change_bytes) >= base_bytes:
                self.replace(self.read())
                return
            deltas_df = self._latest(deltas_df, self.spec.columns)
        self._write(deltas_df.drop("commit"), COMPACTION)

    def _scan(self, folders: Sequence[str], keys: KeySet | None = None) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{self.spec.ddl}, is_deleted boolean, commit string"
        )
        df = reader.option("basePath", self.folder.path).parquet(*folders)
        return df if keys is None else keys.select_from(df)

    def _latest(self, versions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        order_by = self.spec.recency or ("commit",)
        required_columns = dict.fromkeys(
            (*self.spec.key, *columns, *order_by, "is_deleted")
        )
        return get_latest_per_key(
            versions_df.select(*required_columns), self.spec.key, order_by
        )
