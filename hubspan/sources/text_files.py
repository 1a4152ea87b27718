"""Raw text files as (file_name, line_no, line) rows, numbered without reading a file in one task.

Spark splits large text files into blocks; a line that crosses a block
boundary belongs to the split where it starts, and all rows of one split are
read, in order, by one task. Each row gets ``monotonically_increasing_id``,
which is consecutive within a task, so a line's index inside its split is its
id minus the smallest id of the split. Each split's first line number is the
running count of lines in the earlier splits of the same file (a small table,
one row per split). The result feeds the feed and point-file parsers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubspan.session import cut_lineage


def read_text_lines(
    spark: SparkSession, path: str, strip_prefix: str | None = None, recursive: bool = False
) -> DataFrame:
    """Lines of the text files under ``path`` with file_name and 1-based line_no.

    ``strip_prefix`` removes a leading part of the file path (for example the
    folder the files were delivered to) from ``file_name``; ``recursive`` also
    reads files in sub-folders.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    raw = cut_lineage(raw)
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_path", "_block", "_first", "_offset")
    numbered = raw.join(offsets, ["_path", "_block"])
    name = F.col("_path")
    if strip_prefix:
        name = F.regexp_replace(name, "^.*?" + _regex_literal(strip_prefix.rstrip("/") + "/"), "")
    return numbered.select(
        name.alias("file_name"),
        (F.col("_seq") - F.col("_first") + F.col("_offset") + 1).cast("long").alias("line_no"),
        "line",
    )


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
