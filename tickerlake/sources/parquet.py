"""Reading many Parquet files of one logical table whose footers disagree.

Files landed one per source file carry the schema their converter inferred:
raw header spellings, High and Low in either order, a Date stored as a date,
as text or as an integer yyyyMMdd, all-NULL columns typed ``null``, and
files with no rows. A plain multi-path read, ``mergeSchema`` or a declared
schema all fail or bind wrongly on such a folder, so the scan:

1. lists the files (``binaryFile`` metadata only) and reads each footer on
   the executors (``mapInPandas`` with PyArrow, no data pages),
2. groups files by stored schema and skips files without rows,
3. reads each group with one multi-path scan and conforms it by normalised
   column name, never by position, to the target names and types,
4. unions the groups by name.

Only paths and schemas reach the driver; the number of scans is the number
of distinct schemas, not the number of files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.headers import canonical_header
from tickerlake.schemas import WIDE_PRICE_TYPES
from tickerlake.sources.storage import open_path

FOOTER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("stored_type", T.StringType()),
])


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    for batch in batches:
        rows = []
        for uri in batch["path"]:
            fs, path = open_path(uri)
            with fs.open_input_file(path) as fh:
                meta = pq.ParquetFile(fh)
                schema = meta.schema_arrow
                n = meta.metadata.num_rows
            for i, field in enumerate(schema):
                rows.append((uri, n, i + 1, field.name, str(field.type)))
            if len(schema) == 0:
                rows.append((uri, n, 0, None, None))
        yield pd.DataFrame(rows, columns=FOOTER_SCHEMA.fieldNames())


def parquet_footers(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """One row per (file, column) of every Parquet file under ``root`` (a
    folder or a list of files): path, row count, 1-based position, stored
    name and Arrow type."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    return files.mapInPandas(_read_footers, FOOTER_SCHEMA)


def schema_groups(footers: DataFrame) -> list[tuple[list[tuple[str, str]], list[str]]]:
    """Files with rows grouped by stored schema: ``[(schema, paths)]`` where
    a schema is the ordered list of (name, arrow type)."""
    per_file = (footers.where(F.col("num_rows") > 0).groupBy("path")
                .agg(F.sort_array(F.collect_list(F.struct("position", "name", "stored_type"))).alias("cols")))
    sig = per_file.select("path", F.transform("cols", lambda c: F.struct(c["name"], c["stored_type"])).alias("sig"))
    grouped = sig.groupBy("sig").agg(F.collect_list("path").alias("paths")).collect()
    return [([(c[0], c[1]) for c in g["sig"]], list(g["paths"])) for g in grouped]


def _date_from(col: Column, arrow_type: str) -> Column:
    """A real date from a stored Date column: dates as they are, text parsed
    exactly as yyyy-MM-dd, integers read as yyyyMMdd; anything else NULL."""
    if arrow_type.startswith("date32") or arrow_type.startswith("date64"):
        return col.cast("date")
    if arrow_type.startswith("timestamp"):
        return F.to_date(col)
    if arrow_type in ("string", "large_string"):
        parsed = F.try_to_date(col, "yyyy-MM-dd")
        return F.when(F.date_format(parsed, "yyyy-MM-dd") == col, parsed)
    if arrow_type.startswith("int") or arrow_type.startswith("uint"):
        text = col.cast("string")
        parsed = F.try_to_date(text, "yyyyMMdd")
        return F.when(F.date_format(parsed, "yyyyMMdd") == text, parsed)
    return F.lit(None).cast("date")


def _agreeing(target: str, values: list[Column]) -> Column:
    """The one value that a row has under several spellings of a column; the job fails where
    two of them hold different values, rather than drop one."""
    value = F.coalesce(*values)
    if len(values) == 1:
        return value
    clash = reduce(Column.__or__, [v.isNotNull() & (v != value) for v in values[1:]])
    message = F.concat(F.lit(f"{target} has several values in one row: "), F.concat_ws(", ", *[v.cast("string") for v in values]))
    return F.when(clash, F.raise_error(message)).otherwise(value)


def conform(df: DataFrame, schema: list[tuple[str, str]], targets: dict[str, T.DataType],
            date_as_text: bool = False) -> list[Column]:
    """Select list mapping a group's stored columns to ``targets`` by
    canonical name; absent targets become typed NULLs. Columns that are
    spellings of one target are merged row by row."""
    by_name: dict[str, list[tuple[str, str]]] = {}
    for name, typ in schema:
        by_name.setdefault(canonical_header(name), []).append((name, typ))
    out = []
    for target, dtype in targets.items():
        if target not in by_name:
            out.append(F.lit(None).cast(dtype).alias(target))
            continue
        if target == "Date":
            value = _agreeing(target, [_date_from(F.col(f"`{name}`"), typ) for name, typ in by_name[target]])
            out.append((F.date_format(value, "yyyy-MM-dd") if date_as_text else value).alias(target))
        else:
            value = _agreeing(target, [F.col(f"`{name}`").cast(dtype) for name, _ in by_name[target]])
            out.append(value.alias(target))
    return out


def logical_source(path: Column, root: str, extension: str) -> Column:
    """The landed file a lake file stands for: its path under the lake root,
    with the original extension instead of ``.parquet``."""
    rel = F.regexp_replace(path, r"^.*?" + _root_pattern(root), "")
    return F.regexp_replace(rel, r"\.parquet$", extension)


def _root_pattern(root: str) -> str:
    import re
    stripped = root[len("file:"):] if root.startswith("file:") else root
    return re.escape(stripped.rstrip("/")) + "/"


def scan_groups(spark: SparkSession, root: str, targets: dict[str, T.DataType] | None,
                date_as_text: bool = False, with_source: str | None = None, by: str = "name") -> DataFrame:
    """Union of every schema group under ``root``, conformed to ``targets``
    (stored names and types kept when ``targets`` is None).

    ``by="name"`` binds stored columns by normalised name. ``by="position"``
    renames each file's columns to the target names in order first, as a
    positional union would, for files known to share one column order.
    """
    if by not in ("name", "position"):
        raise ValueError(f"by must be 'name' or 'position', not {by!r}")
    groups = schema_groups(parquet_footers(spark, root))
    if by == "position" and targets is not None:
        order = list(targets)
        groups = [([(n, t) for (_, t), n in zip(schema, order)], paths) for schema, paths in groups]
    parts = []
    for schema, paths in sorted(groups, key=lambda g: g[1][0]):
        df = spark.read.parquet(*paths)
        if by == "position" and targets is not None:
            df = df.toDF(*[n for n, _ in schema], *df.columns[len(schema):])
        cols = [F.col(f"`{n}`") for n, _ in schema] if targets is None else conform(df, schema, targets, date_as_text)
        if with_source is not None:
            file_path = F.url_decode(F.col("_metadata.file_path"))
            cols = [logical_source(file_path, root, with_source).alias("source_file"), *cols]
        parts.append(df.select(*cols))
    if not parts:
        raise ValueError(f"no Parquet file with rows under {root}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=targets is None)
    return out


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """All rows of all Parquet files under ``root`` under their stored names;
    files differing only in column types are widened by the union."""
    return scan_groups(spark, root, None)


DECLARED_TYPES: dict[str, T.DataType] = {
    "Date": T.StringType(), "Symbol": T.StringType(), "Series": T.StringType(),
    **{c: T.DoubleType() for c in ("PrevClose", "Open", "High", "Low", "Last", "Close", "VWAP")},
    "Volume": T.LongType(), "Turnover": T.DoubleType(), "Trades": T.LongType(),
    "DeliverableVolume": T.LongType(), "PercentDeliverable": T.DoubleType(),
}


def parquet_scan_declared(spark: SparkSession, root: str) -> DataFrame:
    """Drifted price files read against the declared 15-field price schema,
    names matched after normalisation so stored values are never replaced by
    NULL, Date as text yyyy-MM-dd, numbers as DOUBLE or BIGINT."""
    return scan_groups(spark, root, DECLARED_TYPES, date_as_text=True)


def union_price_files(spark: SparkSession, root: str, extension: str = ".csv", by: str = "name") -> DataFrame:
    """Every row of every price file under ``root`` in the canonical wide
    names and types, with the landed file it came from. Columns bind by
    normalised name; ``by="position"`` binds them in file order instead."""
    return scan_groups(spark, root, WIDE_PRICE_TYPES, with_source=extension, by=by)

