"""A folder of Parquet tables: ``<root>/<name>.parquet``.

That is a Parquet file or folder that something else wrote, read as it is.  What is stored
here goes into ``<root>/<name>.parts``, one part for each load, and a commit log says which
parts count (see ``commits``): a load becomes visible in all its tables at once, a failed
one never.
A warehouse may sit on top of a read-only ``base`` warehouse: reads see the base table
plus everything stored here, writes go here only.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pawstar.schema import DIMENSIONS, WRITTEN_BY
from pawstar.sources.commits import CommitLog, Part, hadoop_path

LOAD_COLUMN = "load_id"
ORDER_COLUMN = "load_no"  # the number of the load's commit, 0 in the base table
MEMBER_IDS = {spec.table: spec.id_col for spec in DIMENSIONS}
ID_COLUMNS = MEMBER_IDS | {"fact_sales": "sale_id"}
APPLIED_MESSAGES = "stream_offsets"
FACT_SUMS = "fact_sums"
SUMMED_UPTO = "summed_upto"  # the number of the last commit whose facts are in the sums
# Two loads that change one of these have to know of each other: ids continue, and messages count once.
EXCLUSIVE = frozenset({*ID_COLUMNS, APPLIED_MESSAGES})
_LARGEST = ID_COLUMNS | {FACT_SUMS: SUMMED_UPTO}  # columns whose maximum the log keeps
_PART = "part"


def latest_versions(rows: DataFrame, id_col: str) -> DataFrame:
    """Of each member, the version of the load committed last."""
    others = [c for c in rows.columns if c not in (id_col, ORDER_COLUMN)]
    latest = rows.groupBy(id_col).agg(F.max(F.struct(ORDER_COLUMN, *others)).alias("_v"))
    return latest.select(id_col, *(F.col(f"_v.{c}").alias(c) for c in [ORDER_COLUMN, *others]))


def _typed_columns(df: DataFrame, schema: str) -> DataFrame:
    """The columns that ``schema`` names.  Only ``written_by`` may be missing, since
    tables that no message has changed don't have it."""
    fields = [field.split() for field in schema.split(",")]
    return df.select(*(F.lit(None).cast(f[1]).alias(f[0]) if f[0] == WRITTEN_BY and f[0] not in df.columns else F.col(f[0]) for f in fields))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = hadoop_path(spark, path)
    return bool(fs.exists(found))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table; a missing table reads as empty, other errors raise."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


class Load:
    """Parts of several tables that are committed together."""

    def __init__(self, warehouse: "Warehouse", load_id: str):
        self._warehouse, self.load_id, self.parts = warehouse, load_id, []

    def append(self, name: str, df: DataFrame, versions: bool = False) -> int:
        """Write ``df`` as this load's part of table ``name``; returns its rows."""
        return self._store(name, df, versions=versions)

    def replace(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the table's whole content from now on; returns its rows."""
        return self._store(name, df, replaces=True)

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> int:
        """``replace`` or ``append``, by mode."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown write mode {mode!r}")
        return self._store(name, df, replaces=mode == "overwrite")

    def _store(self, name: str, df: DataFrame, **marks: bool) -> int:
        folder, seen = f"{_PART}=p{uuid.uuid4().hex}", Observation()
        largest = F.max(_LARGEST[name]) if _LARGEST.get(name) in df.columns else F.lit(None).cast("bigint")
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), largest.alias("largest"))
        counted.write.parquet(f"{self._warehouse.parts_path(name)}/{folder}")
        found = seen.get
        self.parts.append(Part(name, self.load_id, folder, int(found["rows"]), found["largest"], **marks))
        return int(found["rows"])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: "Warehouse | None" = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.log = CommitLog(spark, self.root)
        self.upto: int | None = None
        self._base_largest: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def parts_path(self, name: str) -> str:
        return f"{self.root}/{name}.parts"

    def as_committed(self) -> "Warehouse":
        """This warehouse as of its newest commit, whatever is stored later."""
        pinned = copy.copy(self)
        pinned.upto = self.log.newest() if self.upto is None else self.upto
        return pinned

    def parts(self, name: str) -> list[Part]:
        """The parts that make up the table now, in the order of their commits."""
        parts = [p for p in self.log.parts(self.upto) if p.table == name]
        last = max((i for i, p in enumerate(parts) if p.replaces), default=0)
        return parts[last:]

    def has(self, name: str) -> bool:
        return bool(self.parts(name)) or path_exists(self.spark, self.path(name)) or (self.base is not None and self.base.has(name))

    def read(self, name: str, schema: str | None = None, among: DataFrame | None = None) -> DataFrame:
        """The table as stored: base rows plus rows stored here.  Of a dimension member
        that later loads changed, only the latest version is returned.

        With ``among``, only rows that agree with one of its rows in all its columns are
        read.  In a dimension these must be key columns, which versions have in common.

        A table missing everywhere raises unless ``schema`` is given, in
        which case it reads as an empty table of that schema.
        """
        parts = self.parts(name)
        if name in MEMBER_IDS and any(p.versions for p in parts):
            versions = self._versions(name, schema, parts).drop(LOAD_COLUMN)
            versions = versions if among is None else versions.join(among, among.columns, "left_semi")
            out = latest_versions(versions, MEMBER_IDS[name]).drop(ORDER_COLUMN)
        else:
            out = self._rows(name, schema, parts)
            if out is None:
                return self.spark.read.parquet(self.path(name)) if schema is None else self.spark.createDataFrame([], schema)
            out = out if among is None else out.join(among, among.columns, "left_semi")
        return out if schema is None else _typed_columns(out, schema)

    def below(self, name: str, schema: str | None, parts: list[Part]) -> DataFrame | None:
        """What lies under the parts: a table stored whole, or the base's."""
        if parts and parts[0].replaces:
            return None
        if path_exists(self.spark, self.path(name)):
            return self.spark.read.parquet(self.path(name))
        return self.base.read(name, schema) if self.base is not None and self.base.has(name) else None

    def _stored(self, name: str, parts: list[Part]) -> DataFrame:
        folders = [f"{self.parts_path(name)}/{p.folder}" for p in parts]
        # Only some parts of a dimension say which message wrote a member.
        return self.spark.read.option("basePath", self.parts_path(name)).option("mergeSchema", name in MEMBER_IDS).parquet(*folders)

    def read_parts(self, name: str, parts: list[Part]) -> DataFrame:
        """What some loads stored in the table."""
        return self._stored(name, parts).drop(_PART)

    def _rows(self, name: str, schema: str | None, parts: list[Part]) -> DataFrame | None:
        below = self.below(name, schema, parts)
        if not parts:
            return below
        own = self.read_parts(name, parts)
        return own if below is None else below.unionByName(own, allowMissingColumns=True)

    def _versions(self, name: str, schema: str | None, parts: list[Part]) -> DataFrame | None:
        """All rows with the name and the number of their load."""
        below = self.below(name, schema, parts)
        if below is not None:
            below = below.withColumns({LOAD_COLUMN: F.lit(""), ORDER_COLUMN: F.lit(0).cast("bigint")})
        if not parts:
            return below
        # One row per load since the table was last written whole.
        loads = self.spark.createDataFrame(
            [(p.folder.split("=")[1], p.load_id, p.number) for p in parts], f"{_PART} string, {LOAD_COLUMN} string, {ORDER_COLUMN} bigint"
        )
        own = self._stored(name, parts).join(F.broadcast(loads), _PART).drop(_PART)
        return own if below is None else below.unionByName(own, allowMissingColumns=True)

    def read_versions(self, name: str, schema: str | None = None) -> DataFrame:
        """All stored rows with their ``load_id`` ('' for base rows) and ``load_no``,
        the order in which loads were committed."""
        found = self._versions(name, schema, self.parts(name))
        if schema is None:
            return self.spark.read.parquet(self.path(name)) if found is None else found
        schema = f"{schema}, {LOAD_COLUMN} string, {ORDER_COLUMN} bigint"
        return self.spark.createDataFrame([], schema) if found is None else _typed_columns(found, schema)

    def loads(self, name: str) -> list[str]:
        """Names of the loads stored here for table ``name``, in the order of their commits."""
        return [p.load_id for p in self.log.parts(self.upto) if p.table == name]

    def load_done(self, name: str, load_id: str) -> bool:
        return load_id in self.loads(name)

    def stored_loads(self, name: str) -> int:
        """How many loads a reader of the table has to put together."""
        return len(self.parts(name))

    def largest_id(self, name: str) -> int:
        """The largest id that the table ever had, 0 if none.  The log knows those of its
        loads; only what lies below them has to be read, once."""
        if name not in self._base_largest:
            below = self.below(name, None, [])
            found = below.agg(F.max(ID_COLUMNS[name])).first()[0] if below is not None else None
            self._base_largest[name] = int(found or 0)
        return max([self._base_largest[name], *(p.largest or 0 for p in self.log.parts(self.upto) if p.table == name)])

    def superseded(self, name: str) -> list[str]:
        """Paths of the table's files here that later loads have replaced whole.  Only
        readers of earlier commits still open them."""
        now = self.parts(name)
        old = [f"{self.parts_path(name)}/{p.folder}" for p in self.log.parts(self.upto) if p.table == name and p not in now]
        whole = bool(now) and now[0].replaces and path_exists(self.spark, self.path(name))
        return [self.path(name), *old] if whole else old

    @contextmanager
    def load(self, load_id: str, alone: Iterable[str] = ()) -> Iterator[Load]:
        """Store several tables as one load.  What is appended inside the block becomes
        visible when it ends; if it fails, nothing does.  Raises ``ConcurrentLoad`` if
        another load has changed the same star tables since this warehouse was pinned
        (see ``as_committed``) or, if it isn't, since the block began.  The same holds for
        the tables named in ``alone``."""
        since = self.log.newest() if self.upto is None else self.upto
        load = Load(self, load_id)
        yield load
        if load.parts:
            self.log.add(load.parts, since, EXCLUSIVE.union(alone))

    def append(self, name: str, df: DataFrame, load_id: str) -> int | None:
        """Append ``df`` as load ``load_id``; returns the rows written, or None
        when that load is already stored (nothing is written)."""
        if self.load_done(name, load_id):
            return None
        with self.load(load_id) as load:
            return load.append(name, df)

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> int:
        """Write a whole table (``overwrite``) or add to it (``append``);
        returns the rows written."""
        load = Load(self, uuid.uuid4().hex)
        rows = load.write(name, df, mode)
        self.log.add(load.parts)
        return rows
