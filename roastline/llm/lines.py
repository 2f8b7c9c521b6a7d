"""Line dedup: passages of three lines or more that occurred before are removed.

Every run of three consecutive lines is one window.  Windows are hashed and counted over the
whole corpus; the first place of a window keeps it, and the lines that any later place covers go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", span: int = 3) -> DataFrame:
    """Replace ``text`` by what is left of it and add ``n_lines`` and ``n_removed``.

    Lines are compared without surrounding white space; blank lines are not part of any window
    and stay.  The first place is the one with the smallest id, then the smallest position (a null
    id comes first).  Texts of fewer than ``span`` lines, empty and null texts stay as they are.
    Rows that repeat both id and text are one document and are treated alike.  An empty table gives
    an empty result.  Input columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    numbered = F.filter(F.transform(F.split(text, "\n"), lambda x, i: F.struct(F.btrim(x, F.lit(BLANKS)).alias("s"), i.alias("i"))),
                        lambda x: x["s"] != "")
    full = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), numbered.alias("_lines")).where(F.size("_lines") >= span)
    # Lines side by side with those that follow, so that every window is made in one step.
    side_by_side = F.arrays_zip(*[F.slice("_lines", k + 1, F.size("_lines") - span + 1).alias(f"l{k}") for k in range(span)])
    windows = (full.select("_id", "_hash", F.explode(F.transform(side_by_side, lambda x: F.struct(
                   F.xxhash64(*[x[f"l{k}"]["s"] for k in range(span)]).alias("w"), F.array(*[x[f"l{k}"]["i"] for k in range(span)]).alias("covers")))).alias("_w"))
               .select("_id", "_hash", F.col("_w.w").alias("_window"), F.col("_w.covers").alias("_covers"), F.col("_w.covers")[0].alias("_k")))
    place = F.struct("_id", "_hash", "_k")
    repeated = (windows.groupBy("_window").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
                .where("_first != _last").select(F.col("_window").alias("_again"), "_first"))
    later = windows.join(repeated, F.col("_window") == F.col("_again")).where(~place.eqNullSafe(F.col("_first")))
    covered = (later.groupBy(F.col("_id").alias("_doc"), F.col("_hash").alias("_text"))
               .agg(F.array_distinct(F.flatten(F.collect_set("_covers"))).alias("_gone")))
    own = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_whole"), F.xxhash64(text).alias("_own"))
    joined = own.join(covered, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_own") == F.col("_text")), "left")
    left = F.when(F.col("_gone").isNull(), F.col("_whole")).otherwise(_without(F.col("_whole"), F.col("_gone")))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*[left.alias(c) if c == text else F.col("_row")[c].alias(c) for c in kept],
                         F.coalesce(F.size(F.split("_whole", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"))


def _without(text: Column, gone: Column) -> Column:
    """The lines of ``text`` but for those with the numbers in ``gone``, in time proportional to n log n.

    Line i is written as 2i + 1 and a removed line also as 2i, so in sorted order every removed line follows its mark.
    """
    lines = F.split(text, "\n")
    marks = F.sort_array(F.concat(F.transform(gone, lambda i: i * 2), F.transform(lines, lambda x, i: i * 2 + 1)))
    flags = F.filter(F.zip_with(marks, F.concat(F.array(F.lit(-1)), marks), lambda mark, last: F.when(mark % 2 == 1, last == mark - 1)), lambda x: x.isNotNull())
    return F.array_join(F.zip_with(lines, flags, lambda line, removed: F.when(~removed, line)), "\n")
