"""A warehouse of Parquet tables below one root folder, loaded only with validated batches.

A table is a series of versions. Data files are written once, into a folder of their own that is
never written again. A version is published by adding one small marker file to
``<root>/_versions/log`` that names its folders, and one marker can publish several tables: readers
then see the new version of all of them or of none. Readers take the newest version, so a load that
fails at any point leaves the tables as they were:

1. the batch is written to a new folder, sorted by the table's sort key (so files hold disjoint
   key ranges for data skipping);
2. the written batch is checked against the table spec (NOT NULL columns and byte widths);
3. a clean batch is published, by mode:

   * ``replace``: the table becomes exactly the batch (an empty batch empties it);
   * ``replace_if_nonempty``: as replace, but an empty batch leaves the table alone;
   * ``append``: the batch's folder joins those of the last version; small folders that have gathered
     are merged into one sorted folder, so many small appends leave few files;
   * ``upsert``: old rows whose key appears in the batch are dropped, the batch added.

A table with a ``bucket_width`` is stored by ranges of its key, one folder per range. An upsert
rewrites only the ranges that the batch touches and keeps the folders of all others.

A load may carry a ``batch_id``; a batch that was published before is not loaded again, which
makes replays after a failure harmless. Folders of old versions stay until an operator removes
them. One writer per table is assumed.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans.quality import validate
from encore.tables import ALL_TABLES, TableSpec

log = logging.getLogger(__name__)

# One published version of a table: its number, its folders (below the root, or whole paths) with
# their rows where those were counted, and the batch that made it.
_MARKER = "name string, version long, folders array<string>, sizes array<long>, batch_id string"

#: Appended folders that are merged into one, at least.
RUNS = 8

MODES = ("replace", "replace_if_nonempty", "append", "upsert")


class LoadRejected(ValueError):
    def __init__(self, table: str, violations: list[tuple[str, str, int]]):
        detail = ", ".join(f"{c} {p} x{n}" for c, p, n in violations)
        super().__init__(f"load of {table} rejected: {detail}")
        self.table = table
        self.violations = violations


@dataclass
class LoadResult:
    table: str
    mode: str
    loaded: bool
    batch_rows: int
    # (column, problem, rows) for every constraint the batch breaks.
    violations: list[tuple[str, str, int]] = field(default_factory=list)
    # The batch as written, loaded or not; None for a batch that was loaded before.
    batch: DataFrame | None = field(default=None, repr=False)

    def raise_if_rejected(self) -> None:
        if self.violations:
            raise LoadRejected(self.table, self.violations)


@dataclass(frozen=True)
class Change:
    """Rows to take out of a table, named by the values of one column, and rows to add."""

    column: str
    gone: DataFrame
    added: DataFrame | None = None


def insert_columns(df: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Align ``df`` to the table by position, as ``INSERT INTO t [(cols)] query`` does.

    The query's columns fill ``columns`` (default: all of the table's) in order, whatever
    their names; table columns not listed are NULL. Values are cast to the table's types.
    """
    targets = list(columns or spec.columns)
    if len(targets) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(targets)} columns of {spec.name}")
    unknown = [c for c in targets if c not in spec.columns]
    if unknown:
        raise ValueError(f"{spec.name} has no columns {unknown}")
    renamed = df.toDF(*targets)
    return renamed.select(
        *[
            (F.col(f.name) if f.name in targets else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.schema
        ]
    )


def write_sorted(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Lay rows out by the table's sort key: range-partitioned and sorted within each
    partition, so every written file covers its own key range."""
    order = [*(["bucket"] if "bucket" in df.columns else []), *spec.sort_key]
    if not order:
        return df
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def read_if_there(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet files below ``path``, or no rows if there is no such folder. Any other failure to
    read them is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _bucket(spec: TableSpec) -> F.Column:
    """The range that a row's key lies in, as part of a folder's name."""
    number = F.floor(F.col(spec.key[0]) / spec.bucket_width)
    return F.coalesce(number.cast("string"), F.lit("none")).alias("bucket")


def runs_to_merge(sizes: Sequence[int]) -> int:
    """How many of the last folders to merge into one: as many as hold at least twice the rows of the
    largest among them, ``RUNS`` at least, or none. So a row is only rewritten when its folder doubles."""
    for runs in range(len(sizes), RUNS - 1, -1):
        if sum(sizes[-runs:]) >= 2 * max(sizes[-runs:]):
            return runs
    return 0


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> DataFrame:
        return read_if_there(self.spark, f"{self.root}/_versions/log", _MARKER)

    def _newest(self, *names: str) -> dict[str, Row]:
        """The newest version of each table that has one, all from one look at the log."""
        newest = F.max_by(F.struct("*"), "version").alias("newest")
        own = self._versions().where(F.col("name").isin(*names))
        return {row.newest.name: row.newest for row in own.groupBy("name").agg(newest).collect()}

    def _path(self, folder: str) -> str:
        return folder if folder.startswith("/") or ":/" in folder else f"{self.root}/{folder}"

    def write_aside(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` into a new folder of the table, seen by nobody until it is published;
        returns the folder, relative to the root."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        return folder

    def read_folder(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(self._path(folder))

    def publish(self, name: str, folders: Sequence[str], batch_id: str | None = None) -> None:
        """Make ``folders`` the table's rows."""
        self.publish_together({name: folders}, batch_id)

    def publish_together(
        self,
        tables: Mapping[str, Sequence[str]],
        batch_id: str | None = None,
        sizes: Mapping[str, Sequence[int]] | None = None,
    ) -> None:
        """Give every table its new folders at once: one file, which is there or not, names them all."""
        newest = self._newest(*tables)
        markers = [
            (name, newest[name].version + 1 if name in newest else 1, list(folders), (sizes or {}).get(name), batch_id)
            for name, folders in tables.items()
        ]
        self.spark.createDataFrame(markers, _MARKER).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_versions/log"
        )

    def exists(self, name: str) -> bool:
        return name in self._newest(name)

    def _rows(self, spec: TableSpec, version: Row | None) -> DataFrame:
        return self._rows_in(spec, version.folders if version else [])

    def _rows_in(self, spec: TableSpec, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        rows = self.spark.read.schema(spec.schema).parquet(*map(self._path, folders))
        return rows.select(*spec.columns)

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's rows; an absent table reads as empty."""
        return self._rows(spec, self._newest(spec.name).get(spec.name))

    def read_together(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Several tables as they were at one moment. What is published later, all at once or table
        by table, changes none of them."""
        specs = list(specs)
        newest = self._newest(*[spec.name for spec in specs])
        return {spec.name: self._rows(spec, newest.get(spec.name)) for spec in specs}

    def batches_of(self, specs: Iterable[TableSpec]) -> dict[str, str | None]:
        """The id of the batch that made each table's newest version."""
        return {name: version.batch_id for name, version in self._newest(*[spec.name for spec in specs]).items()}

    def read_table(self, name: str) -> DataFrame:
        """The rows of a table that was written with ``write_table``."""
        return self.read_folder(self._newest(name)[name].folders[0])

    def create_tables(self, specs: Iterable[TableSpec] = ALL_TABLES) -> list[str]:
        """Create every absent table empty; existing tables are left as they are."""
        names = [spec.name for spec in specs]
        there = self._newest(*names)
        created = [name for name in names if name not in there]
        if created:
            self.publish_together({name: [] for name in created})
        return created

    def register_views(self, specs: Iterable[TableSpec] = ALL_TABLES) -> list[str]:
        """Register each existing table as a temporary view under its name, for SQL."""
        names = []
        for spec in specs:
            if self.exists(spec.name):
                self.read(spec).createOrReplaceTempView(spec.name)
                names.append(spec.name)
        return names

    def drop_views(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Remove the temporary views of the tables; their files stay."""
        for spec in specs:
            self.spark.catalog.dropTempView(spec.name)

    def clear(self, spec: TableSpec) -> None:
        """Remove every row of the table and keep its schema."""
        self.publish(spec.name, [])

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a side table (quarantine, report) and return it read back."""
        folder = self.write_aside(name, df)
        self.publish(name, [folder])
        return self.read_folder(folder)

    def _write_batch(self, spec: TableSpec, rows: DataFrame) -> str:
        """Write typed rows aside in the table's layout; returns the folder."""
        if spec.bucket_width:
            return self.write_aside(spec.name, write_sorted(rows.select("*", _bucket(spec)), spec), "bucket")
        return self.write_aside(spec.name, write_sorted(rows, spec))

    def _stage(self, spec: TableSpec, batch: DataFrame) -> tuple[str, LoadResult]:
        """Write and validate a batch; nobody sees it yet."""
        rows = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema])
        folder = self._write_batch(spec, rows)
        staged = self._rows_in(spec, [folder])
        # One aggregation over the written batch. (Observed metrics during the write would
        # save this pass, but once a session has used them Spark cannot ship ML models that
        # keep a training summary, so they are avoided.)
        count, violations = validate(staged, spec)
        if violations:
            log.warning("load of %s rejected: %s", spec.name, violations)
        return folder, LoadResult(spec.name, "replace", False, count, violations, staged)

    def _stage_together(self, batches: Mapping[TableSpec, DataFrame]) -> dict[TableSpec, tuple[str, LoadResult]]:
        """``_stage`` every batch, all at the same time: while the last tasks of one table run, the others
        use the free cores."""
        with ThreadPoolExecutor(max(len(batches), 1)) as pool:
            # Wrapped one by one, as each thread needs job properties of its own.
            jobs = {
                spec: pool.submit(inheritable_thread_target(self.spark)(self._stage), spec, batch)
                for spec, batch in batches.items()
            }
        return {spec: job.result() for spec, job in jobs.items()}

    def _buckets(self, folder: str) -> list[str]:
        """The folders of a batch's key ranges."""
        ranges = self.spark.read.schema("bucket string").parquet(self._path(folder)).distinct()
        return sorted(f"{folder}/bucket={row.bucket}" for row in ranges.collect())

    def _whole(self, spec: TableSpec, folder: str) -> list[str]:
        return self._buckets(folder) if spec.bucket_width else [folder]

    def _upserted(self, spec: TableSpec, old: Row | None, folder: str, staged: DataFrame, keys: list[str]) -> list[str]:
        """The table's folders after an upsert. Of a table kept by key ranges, only the ranges of the
        batch are read and rewritten."""
        folders = list(old.folders) if old else []
        if spec.bucket_width and keys[0] == spec.key[0]:
            touched = {path.rsplit("/", 1)[1] for path in self._buckets(folder)}
            stay = [path for path in folders if path.rsplit("/", 1)[1] not in touched]
        else:
            stay = []
        rewritten = [path for path in folders if path not in stay]
        if not rewritten:
            return stay + self._whole(spec, folder)
        kept = self._rows_in(spec, rewritten).join(staged.select(*keys).distinct(), keys, "left_anti")
        merged = kept.select(*spec.columns).unionByName(staged)
        return stay + self._whole(spec, self._write_batch(spec, merged))

    def _appended(self, spec: TableSpec, old: Row | None, folder: str, count: int) -> tuple[list[str], list[int] | None]:
        """The table's folders and their sizes after an append, small ones merged."""
        folders = [*(old.folders if old else []), *self._whole(spec, folder)]
        if spec.bucket_width or (old and old.folders and old.sizes is None):
            return folders, None
        sizes = [*(old.sizes or [] if old else []), count]
        runs = runs_to_merge(sizes)
        if runs:
            folders[-runs:] = [self._write_batch(spec, self._rows_in(spec, folders[-runs:]))]
            sizes[-runs:] = [sum(sizes[-runs:])]
        return folders, sizes

    def load(
        self,
        spec: TableSpec,
        batch: DataFrame,
        mode: str = "replace",
        key: Sequence[str] | None = None,
        batch_id: str | None = None,
    ) -> LoadResult:
        """Validate ``batch`` and load it into the table in ``mode`` (see the module doc).

        Returns what happened; a rejected batch leaves the table untouched. ``upsert`` uses
        ``key`` (default: the spec's key). A ``batch_id`` published before is left out.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        keys = list(key or spec.key)
        if mode == "upsert" and not keys:
            raise ValueError(f"upsert into {spec.name} needs a key")
        same_batch = (F.col("name") == spec.name) & (F.col("batch_id") == batch_id)
        if batch_id is not None and not self._versions().where(same_batch).isEmpty():
            log.info("batch %s of %s was loaded before", batch_id, spec.name)
            return LoadResult(spec.name, mode, False, 0)
        folder, result = self._stage(spec, batch)
        result.mode, count = mode, result.batch_rows
        if result.violations:
            return result
        if count == 0 and mode != "replace":
            log.info("empty batch for %s in mode %s: table unchanged", spec.name, mode)
            return result
        old = self._newest(spec.name).get(spec.name)
        sizes = None
        if mode == "append":
            folders, sizes = self._appended(spec, old, folder, count)
        elif mode == "upsert":
            folders = self._upserted(spec, old, folder, result.batch, keys)
        else:
            folders = self._whole(spec, folder)
            sizes = None if spec.bucket_width else [count]
        self.publish_together({spec.name: folders}, batch_id, sizes and {spec.name: sizes})
        log.info("loaded %d rows into %s (%s)", count, spec.name, mode)
        result.loaded = True
        return result

    def replace_together(
        self, batches: Mapping[TableSpec, DataFrame], batch_id: str | None = None, strict: bool = True
    ) -> dict[str, LoadResult]:
        """Replace several tables with their batches in one step.

        All batches are written and validated before any table changes, and one marker publishes
        them. With ``strict`` a single rejected batch keeps every table as it is; otherwise only the
        rejected tables keep their rows.
        """
        staged = self._stage_together(batches)
        results = {spec.name: result for spec, (_, result) in staged.items()}
        good = {spec: folder for spec, (folder, result) in staged.items() if not result.violations}
        if good and (len(good) == len(staged) or not strict):
            self.publish_together({spec.name: self._whole(spec, folder) for spec, folder in good.items()}, batch_id)
            for spec in good:
                results[spec.name].loaded = True
        return results

    def change_together(
        self, changes: Mapping[TableSpec, Change], replaced: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Take rows out of several tables and add others, and replace whole side tables, in one step.

        A table that only gains rows gets a new folder; one that loses rows is written anew without
        them, and one without any change isn't touched. A row with NULL in the named column stays.
        Nothing is validated: the tables hold what they held, and what the caller adds.
        """
        newest = self._newest(*[spec.name for spec in changes])
        folders = {name: [self.write_aside(name, df)] for name, df in (replaced or {}).items()}
        sizes = {}
        for spec, change in changes.items():
            old = newest.get(spec.name)
            rows = self._rows(spec, old)
            found = rows.join(change.gone.select(change.column).distinct(), change.column, "left_semi")
            added = change.added.select(*spec.columns) if change.added is not None else None
            if not found.isEmpty():
                kept = rows.join(change.gone.select(change.column).distinct(), change.column, "left_anti")
                kept = kept.select(*spec.columns)
                kept = kept.unionByName(added) if added is not None else kept
                folders[spec.name] = self._whole(spec, self._write_batch(spec, kept))
            elif added is not None:
                folder = self._write_batch(spec, added)
                count = self._rows_in(spec, [folder]).count()
                if count:
                    folders[spec.name], sizes[spec.name] = self._appended(spec, old, folder, count)
        if folders:
            self.publish_together(folders, sizes=sizes)

    def folders_in_use(self, names: Iterable[str]) -> list[str]:
        """The folders that hold the tables' rows now. All else below ``<root>/<table>`` belongs to old
        versions and rejected batches, and an operator may remove it."""
        return sorted(self._path(folder) for row in self._newest(*names).values() for folder in row.folders)

    def load_or_raise(self, spec: TableSpec, batch: DataFrame, mode: str = "replace",
                      key: Sequence[str] | None = None) -> LoadResult:
        result = self.load(spec, batch, mode, key)
        result.raise_if_rejected()
        return result
