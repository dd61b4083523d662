"""Raw sale CSV files: header, comma separator, quoted fields that may hold line breaks.

Whether a line begins inside a quoted field depends on all lines before it, yet a large
file is read by many tasks.  So each block of it works out both cases, a pass over the
blocks (one row each) tells which one holds, and the blocks' lines become records.
A small file is read whole by one task instead, which needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawstar.schema import RAW_TEXT_COLUMNS
from pawstar.session import materialize

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'  # without its end
WHOLE_FILE = 8 << 20  # bytes up to which a file is read whole
_FIELD = rf'(?:{_QUOTED}"[^,\n]*+|[^",\n][^,\n]*+)?+'
# A record with its line end; a quote that is never closed takes the rest of the text.
RECORD = rf'(?:{_FIELD}(?:,{_FIELD})*+(?:\n|\z)|(?:{_FIELD},)*+{_QUOTED}\z)'
# A line that ends inside a quoted field: whole fields, then one that stays open.  Text
# behind a closing quote belongs to the field, and quotes in other fields are plain text.
STAYS_OPEN = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}\z'


def _decoded(path: Column) -> Column:
    """A file's path as it is on disk; Spark reports it URL-encoded, a plus sign as itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _with_state(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``open_0`` and ``open_1``: whether a row begins inside quotes if its group
    begins outside or inside.  ``after_0`` and ``after_1`` say the same of the row's end,
    if the row itself begins so.

    A row whose two ends are equal settles the state; later rows can only turn it round.
    """
    ordered = Window.partitionBy(*group).orderBy(order)
    turns = (F.col("after_0") & ~F.col("after_1")).cast("int")
    rows = rows.withColumn("_turns", F.sum(turns).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    settled = F.when(F.col("after_0") == F.col("after_1"), F.col("after_0").cast("int") + F.col("_turns"))
    rows = rows.withColumn("_settled", F.last(settled, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    state = {f"open_{i}": (F.coalesce("_settled", F.lit(i)) + F.col("_turns") - turns) % 2 == 1 for i in (0, 1)}
    return rows.withColumns(state).drop("_turns", "_settled")


def whole_files(spark: SparkSession, pattern: str, upto: int) -> DataFrame:
    """The matching files of at most ``upto`` bytes: ``file``, its header record ``head``,
    and all its ``records`` in order, the header first.  Empty lines don't count."""
    texts = spark.read.text(pattern, wholetext=True).where(F.col("_metadata.file_size") <= upto)
    filled = F.filter(F.regexp_extract_all("value", F.lit(RECORD), F.lit(0)), lambda r: ~r.isin("", "\n", "\r", "\r\n"))
    head = F.regexp_extract("value", rf"\A(?:\r?\n)*+({RECORD})", 1)
    return texts.select(F.col("_metadata.file_path").alias("file"), _without_end(head).alias("head"), filled.alias("records"))


def _without_end(record: str | Column) -> Column:
    return F.regexp_replace(record, r"\r?\n\z|\r\z", "")


def csv_records(spark: SparkSession, pattern: str, above: int = -1) -> tuple[DataFrame, DataFrame]:
    """The records of all matching files of more than ``above`` bytes as text, and the
    files' header records, both with ``file``, ``number`` (1 for the header) and ``record``.

    Empty lines between records don't count.  A quote that is never closed makes the rest
    of its file one record, as for any CSV reader.
    """
    lines = spark.read.option("lineSep", "\n").text(pattern).where(F.col("_metadata.file_size") > above).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        F.col("value").rlike(STAYS_OPEN).alias("after_0"),
        F.concat(F.lit('"'), "value").rlike(STAYS_OPEN).alias("after_1"),
    )
    blank = F.col("text").isin("", "\r")
    upto = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = _with_state(lines, ["file", "block"], "line").withColumns(
        {f"n_{i}": F.count_if(~F.col(f"open_{i}") & ~blank).over(upto) for i in (0, 1)}
    )
    lines = materialize(lines, "csv-lines")

    ends = [F.when(F.col(f"open_{i}"), F.col("after_1")).otherwise(F.col("after_0")).alias(f"after_{i}") for i in (0, 1)]
    blocks = lines.groupBy("file", "block").agg(F.max(F.struct("line", *ends, "n_0", "n_1")).alias("last"))
    begun = _with_state(blocks.select("file", "block", "last.*"), ["file"], "block").withColumn("inside", F.col("open_0"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.when(F.col("inside"), F.col("n_1")).otherwise(F.col("n_0"))).over(earlier), F.lit(0))
    begun = begun.select("file", "block", "inside", before.alias("before"))

    one_of = lambda name: F.when(F.col("inside"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))
    placed = lines.join(F.broadcast(begun), ["file", "block"]).select(
        "file", (F.col("before") + one_of("n")).alias("number"), "block", "line", "text", "after_0", one_of("open").alias("open")
    )
    alone = placed.where(~F.col("open") & ~F.col("after_0") & ~blank).select("file", "number", "text")
    records = alone.unionAll(_joined(placed.where("open or after_0")))
    heads = _joined(lines.where("block = 0 and n_0 = 1").where(F.col("open_0") | ~blank).withColumn("number", F.col("n_0")))
    return tuple(df.select("file", "number", F.regexp_replace("text", r"\r\z", "").alias("record")) for df in (records, heads))


def _joined(lines: DataFrame) -> DataFrame:
    """Records from their lines."""
    own = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    return lines.groupBy("file", "number").agg(F.array_join(F.transform(own, lambda x: x["text"]), "\n").alias("text"))


def read_sales_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every file matching ``pattern`` (for example ``.../MOCK_DATA*.csv``).

    Columns are bound by each file's own header, in whatever order it has them, and
    kept as untrimmed text; a doubled quote inside a quoted field is a literal quote,
    an unquoted empty field is NULL and a quoted empty field is an empty string.
    ``source_file`` is the file's base name as it is on disk; where a file has no
    ``id`` column, a record's number in its file takes its place.
    """
    upto = min(WHOLE_FILE, int(spark.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")))
    small, (records, heads) = whole_files(spark, pattern, upto), csv_records(spark, pattern, above=upto)
    every = small.select("head").unionAll(heads.select("record"))
    width = every.agg(F.max(F.size(F.split("head", ",")))).first()[0] or 1
    fields = [f"c{i}" for i in range(width)]
    columns = [c for c in RAW_TEXT_COLUMNS if c != "source_file"]

    def values(text: Column) -> Column:
        options = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        return F.from_csv(text, ", ".join(f"{f} string" for f in fields), options)

    def with_places(files: DataFrame, head: str) -> DataFrame:
        """Add where each column stands in its file, -1 if nowhere."""
        names = files.withColumn("h", values(F.regexp_replace(head, "^\uFEFF", ""))).withColumn("names", F.array(*(f"h.{f}" for f in fields)))
        return names.withColumn("places", F.array(*(F.array_position("names", c).cast("int") - 1 for c in columns)))

    whole = with_places(small, "head").select("file", "places", F.posexplode("records").alias("pos", "text"))
    whole = whole.select("file", (F.col("pos") + 1).cast("bigint").alias("number"), _without_end("text").alias("record"), "places")
    parts = records.join(F.broadcast(with_places(heads, "record").select("file", "places")), "file")
    rows = whole.unionByName(parts).where("number > 1").withColumn("v", values(F.col("record")))
    rows = rows.select("file", "number", "places", F.array(*(f"v.{f}" for f in fields)).alias("values"))
    found = {c: F.get("values", F.get("places", F.lit(i))) for i, c in enumerate(columns)}
    found["id"] = F.when(F.get("places", F.lit(columns.index("id"))) >= 0, found["id"]).otherwise((F.col("number") - 1).cast("string"))
    found["source_file"] = F.regexp_extract(_decoded(F.col("file")), r"([^/]+)$", 1)
    return rows.select(*(found[c].alias(c) for c in RAW_TEXT_COLUMNS))


def write_sales_csv(df: DataFrame, folder: str) -> None:
    """Write raw text rows as CSV files readable by ``read_sales_csv``.

    Every value is quoted, so an empty string stays distinct from NULL (an
    unquoted empty field), and white space is written as given.
    """
    (
        df.drop("source_file")
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
