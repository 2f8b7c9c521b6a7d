"""CSV sinks and sources, partitioned and clustered Parquet layouts, snapshots.

CSV conventions (both directions): a null is a bare empty field, an empty
string is a quoted empty field, quotes inside values are doubled, values
holding the separator, quotes or line breaks are quoted, and spaces at either
end are kept.  Readers always take an explicit schema.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# A null marker that never occurs in data, so that only bare empty fields read as null.
NULL_SENTINEL = "\u0000"


def _csv_options(sep: str, header: bool) -> dict[str, str]:
    return {"sep": sep, "header": str(header).lower(), "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": TS_FORMAT, "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, sep: str = ";", header: bool = True, quote_all: bool = False,
              null_as_empty_quoted: bool = False) -> None:
    """Write a CSV folder; ``null_as_empty_quoted`` writes nulls as quoted empty fields."""
    opts = _csv_options(sep, header)
    if quote_all:
        opts["quoteAll"] = "true"
    if null_as_empty_quoted:
        df = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])
    df.write.options(**opts).csv(path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV folder as text: ``file``, ``first`` (the number of the record's first line) and ``record``.

    Large files are read by several tasks.  A line belongs to the record before it when an odd number of quotes
    stands before it in its file, so quotes and lines are counted per split, and each split adds up those before it.
    Only records with line breaks are put together from several lines, also across splits.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("line"), F.regexp_count("value", F.lit('"')).cast("bigint").alias("quotes")))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = (lines.groupBy("file", "split").agg(F.sum("quotes").alias("q"), F.count("*").alias("n"))
              .select("file", "split", F.coalesce(F.sum("q").over(earlier), F.lit(0)).alias("quotes_before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before")))
    so_far = Window.partitionBy("file", "split").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    placed = (lines.withColumn("seen", F.sum("quotes").over(so_far)).withColumn("at", F.count("*").over(so_far))
              .join(before, ["file", "split"])
              .select("file", "split", "value", (F.col("lines_before") + F.col("at")).alias("at"),
                      ((F.col("quotes_before") + F.col("seen") - F.col("quotes")) % 2 == 1).alias("continues"),
                      ((F.col("quotes_before") + F.col("seen")) % 2 == 1).alias("goes_on")))
    whole = placed.where("not continues and not goes_on").select("file", F.col("at").alias("first"), F.col("value").alias("record"))
    parts = placed.where("continues or goes_on").withColumn("start", F.when(~F.col("continues"), F.col("at")))
    carried = (parts.groupBy("file", "split").agg(F.max("start").alias("start"))
               .select("file", "split", F.max("start").over(earlier).alias("carried")))
    in_split = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    joined = (parts.withColumn("start", F.max("start").over(in_split)).join(carried, ["file", "split"])
              .groupBy("file", F.coalesce("start", "carried").alias("first"))
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("lines"))
              .select("file", "first", F.array_join("lines.value", "\n").alias("record")))
    return whole.unionByName(joined)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";",
             header: bool = True) -> DataFrame:
    """Read a CSV folder with an explicit schema, binding fields by position.

    Bare empty fields read as null and quoted empty fields as empty strings.
    Quoted line breaks stay inside their value; empty lines between records are skipped.
    """
    opts = _csv_options(sep, header)
    opts.update({"nullValue": NULL_SENTINEL, "multiLine": "true", "mode": "FAILFAST"})
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    # A carriage return at the end of a record stands outside quotes, so it belongs to the line end.
    records = csv_records(spark, path).withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")
    if header:
        records = records.where("first > 1")
    return records.select(F.from_csv("record", ddl, opts).alias("row")).select("row.*")


def with_defaults(df: DataFrame, target: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Shape ``df`` to ``target``: absent columns take their default (or null), in target order."""
    defaults = defaults or {}
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def nullify_empty(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn empty strings into nulls in the chosen columns only."""
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c) for c in df.columns])


# --------------------------------------------------------------------------- partitioned layouts

def split_by_ranges(df: DataFrame, column: str, bounds: list[tuple[str, str]], label: str = "year"):
    """Route rows into half-open ``[lo, hi)`` ranges of a timestamp column.

    Returns (accepted rows with ``label`` = the range's lower-bound year, rejected rows).
    """
    c = F.col(column)
    label_col = None
    for lo, hi in bounds:
        hit = (c >= F.lit(lo).cast("timestamp")) & (c < F.lit(hi).cast("timestamp"))
        value = F.lit(int(lo[:4]))
        label_col = F.when(hit, value) if label_col is None else label_col.when(hit, value)
    tagged = df.withColumn(label, label_col.cast("int"))
    return tagged.where(F.col(label).isNotNull()), tagged.where(F.col(label).isNull()).drop(label)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """One folder per value of ``by``; rows are sorted by it inside each task so each task keeps one open file."""
    df.sortWithinPartitions(by).write.partitionBy(by).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: list[str], files: int | None = None) -> None:
    """Range-partition and sort by ``keys`` so each file and row group covers a narrow key range.

    Parquet min/max statistics then let a selective lookup skip most files.
    A hot key spreads over several ranges because later keys split it.
    """
    out = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    out.sortWithinPartitions(*keys).write.parquet(path)


def interleaved_key(df: DataFrame, keys: list[str], bits: int = 6) -> Column:
    """A sort key that mixes the leading bits of every key's rank, so that near keys of each column stay near.

    Ranks are equal shares of the rows, split at up to ``2 ** bits`` approximate quantiles per column; nulls come first.
    """
    numbers = [F.col(k).cast("double") for k in keys]
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    bounds = df.agg(*[F.percentile_approx(n, shares, 10_000).alias(f"b{i}") for i, n in enumerate(numbers)]).first()
    code = F.lit(0).cast("bigint")
    for i, n in enumerate(numbers):
        below = F.array(*[F.lit(float(b)) for b in bounds[i] or []]).cast("array<double>")
        rank = F.coalesce(F.size(F.filter(below, lambda b: b <= n)), F.lit(0)).cast("bigint")
        for bit in range(bits):
            code = code.bitwiseOR(F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(keys) + len(keys) - 1 - i))
    return code


def write_interleaved(df: DataFrame, path: str, keys: list[str], files: int | None = None) -> None:
    """Like ``write_clustered``, but a lookup by any one of ``keys`` alone skips most files too.

    A hot key's rows are spread by the other keys.
    """
    order = ["_order", *keys]
    keyed = df.withColumn("_order", interleaved_key(df, keys))
    out = keyed.repartitionByRange(files, *order) if files else keyed.repartitionByRange(*order)
    out.sortWithinPartitions(*order).drop("_order").write.parquet(path)


def write_snapshot(tables: dict[str, DataFrame], folder: str, codec: str = "zstd") -> None:
    """A compressed, self-contained copy of several tables, one sub-folder each."""
    for name, df in tables.items():
        df.write.option("compression", codec).parquet(os.path.join(folder, name))


def row_fingerprint(df: DataFrame) -> DataFrame:
    """(rows, h1, h2): order-insensitive sums of two independent all-column row hashes, nulls marked."""
    cols = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    h1 = F.xxhash64(*cols)
    h2 = F.hash(*cols)
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(h1.cast("decimal(38,0)")).alias("h1"),
                  F.sum(h2.cast("decimal(38,0)")).alias("h2"))
