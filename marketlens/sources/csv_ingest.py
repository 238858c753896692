"""Loading the raw marketplace exports from headered CSV files.

Columns are matched by header name and cast to the fixed schema; extra columns are
ignored. Timestamp text that does not parse becomes null. Quoted fields may hold commas,
quotes and line breaks, files may start with a byte-order mark and use CRLF line ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from marketlens.sources.tables import TABLE_NAMES, TABLE_SCHEMAS


def parse_timestamp_text(text: Column) -> Column:
    """Timestamp from text; surrounding spaces are ignored and text that does not name a valid
    time (impossible dates, words, empty text) becomes null."""
    return F.trim(text).try_cast("timestamp_ntz")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def csv_paths(csv_dir: str) -> dict[str, str]:
    return {name: f"{csv_dir.rstrip('/')}/{name}.csv" for name in TABLE_NAMES}


def check_csv_files(spark: SparkSession, csv_dir: str) -> None:
    """Raise one error naming every missing input file."""
    missing = [p for p in csv_paths(csv_dir).values() if not _path_exists(spark, p)]
    if missing:
        raise FileNotFoundError("missing input files: " + ", ".join(missing))


RECORD_SCHEMA = "file string, block long, begins boolean, ends boolean, record string"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each byte range to records, without the header; pieces of records that cross its ends are marked."""
    file = block = None
    inside, begins, waiting, header = False, True, [], False

    def rows(records: list[str], begins: bool = True, ends: bool = True) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_pydict({
            "file": pa.array([file] * n, pa.string()), "block": pa.array([block] * n, pa.int64()),
            "begins": pa.array([begins] * n, pa.bool_()), "ends": pa.array([ends] * n, pa.bool_()), "record": pa.array(records, pa.string())})

    for batch in batches:
        files, blocks = batch["file"].to_numpy(zero_copy_only=False), batch["block"].to_numpy()
        cuts = np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)] if len(batch) else []):
            if (files[start], blocks[start]) != (file, block):
                if waiting:
                    yield rows(["\n".join(waiting)], begins, ends=False)
                file, block, inside = files[start], int(blocks[start]), batch["inside"][start].as_py()
                begins, waiting, header = False, [], block == 0
            lines = batch["value"].slice(start, end - start)
            after = (pc.count_substring(lines, '"').to_numpy().cumsum() + inside) % 2 == 1
            before = np.append(inside, after[:-1])
            # Most records are one line and pass as they are.
            single = np.flatnonzero(~before & ~after)
            if header and len(single) and single[0] == 0:
                single, header = single[1:], False
            if len(single):
                yield rows(lines.take(pa.array(single)).to_pylist())
            for i in np.flatnonzero(before | after):
                if not before[i]:
                    begins = True
                waiting.append(lines[i].as_py())
                if not after[i]:
                    if not header:
                        yield rows(["\n".join(waiting)], begins)
                    begins, waiting, header = False, [], False
            inside = bool(after[-1])
    if waiting:
        yield rows(["\n".join(waiting)], begins, ends=False)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Column ``record``: the text of each CSV record of a file or folder, without headers.

    A line break inside quotes belongs to its record, so whether a line starts a record depends on all quotes before it. Spark's
    text reader cuts large files into byte ranges. A first pass counts the quotes of each range, which
    tells whether the next one starts inside a quoted field; then every range joins its own lines.
    Only the pieces of records that cross a range's end are shuffled. Quotes must be doubled inside quoted fields and
    not occur in others.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each byte range, so a few bytes for every hundred megabytes.
    ranges = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n")).select(
        "file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    known = F.coalesce("inside", F.raise_error(F.lit("the byte ranges changed between two reads; read again")).cast("boolean"))
    pieces = lines.join(F.broadcast(ranges), ["file", "block"], "left").select("file", "block", known.alias("inside"), "value").mapInArrow(_join_lines, RECORD_SCHEMA)
    whole = F.col("begins") & F.col("ends")
    order = Window.partitionBy("file").orderBy("block", "begins")
    cut = pieces.where(~whole).withColumn("number", F.sum(F.col("begins").cast("int")).over(order))
    parts = F.array_sort(F.collect_list(F.struct("block", "begins", "record")))
    joined = cut.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
    return pieces.where(whole).select("record").unionByName(joined.where("number > 0").select("record"))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV export as text, then cast each named column to its fixed type.

    ``path`` is a file, or a folder of files with the same header. A large file is read by many tasks, see ``csv_records``.

    Records are split on LF only, so a CRLF inside a quoted field keeps its exact bytes. In
    a file with CRLF line ends (the header row shows it) the CR at the end of each record is cut off.
    """
    options = {"escape": '"', "lineSep": "\n", "multiLine": "true"}
    header = spark.read.options(header=True, escape='"', lineSep="\n").csv(path).columns
    record = F.col("record")
    if header and header[-1].endswith("\r"):
        record = F.regexp_replace(record, r"\r\z", "")
    fields = ", ".join(f"c{i} string" for i in range(len(header)))
    raw = csv_records(spark, path).select(record.alias("record")).where("record != ''").select(F.from_csv("record", fields, options).alias("r")) if header else None
    present = {c.lstrip("\ufeff").rstrip("\r"): f"r.c{i}" for i, c in enumerate(header)}
    cols = []
    for f in StructType.fromDDL(TABLE_SCHEMAS[name]).fields:
        text = F.col(present[f.name]) if f.name in present else F.lit(None).cast("string")
        text = F.when(text == "", F.lit(None)).otherwise(text)
        if isinstance(f.dataType, TimestampNTZType):
            cols.append(parse_timestamp_text(text).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(text.alias(f.name))
        else:
            cols.append(text.cast(f.dataType).alias(f.name))
    return raw.select(*cols) if header else spark.createDataFrame([], TABLE_SCHEMAS[name])


def ingest_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Check all files, read and type each table, write it as Parquet and report its shape.

    Returns one row per table: name, data rows read, typed columns, null timestamp cells.
    """
    check_csv_files(spark, csv_dir)
    reports = []
    for name, path in csv_paths(csv_dir).items():
        typed = read_csv_table(spark, path, name)
        target = f"{out_dir.rstrip('/')}/{name}.parquet"
        typed.write.mode("errorifexists").parquet(target)
        written = spark.read.parquet(target)
        ts_cols = [f.name for f in written.schema.fields if isinstance(f.dataType, TimestampNTZType)]
        nulls = sum((F.col(c).isNull().cast("long") for c in ts_cols), F.lit(0).cast("long"))
        reports.append(written.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.lit(len(written.columns)).cast("int").alias("column_count"),
            F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_timestamps")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
