"""Schema repair: find the price files whose stored schema drifted from the
wide price schema and rewrite them, all at once, with canonical names,
declared types and a real date.

The audit reads every footer first. A file is clean when, after name
normalisation, it holds exactly the 15 price columns with the expected
stored types; every other file is drifted. Drifted files are conformed by
name and written together as one repaired table in a separate folder, with
the landed file each row came from, so the originals are never touched or
shadowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.headers import canonical_header
from tickerlake.schemas import PRICE_COLUMNS, WIDE_PRICE_TYPES
from tickerlake.sources.parquet import conform, logical_source, parquet_footers, schema_groups
from tickerlake.sources.sinks import refuse_nested

# Stored Arrow type each wide price column is expected to have.
EXPECTED_ARROW = {
    "Date": "date32[day]", "Symbol": "string", "Series": "string",
    **{c: "double" for c in ("PrevClose", "Open", "High", "Low", "Last", "Close", "VWAP", "Turnover",
                             "PercentDeliverable")},
    "Volume": "int64", "Trades": "int64", "DeliverableVolume": "int64",
}


def is_drifted(schema: list[tuple[str, str]]) -> bool:
    """True when a stored schema differs from the wide price schema after
    name normalisation: a missing, extra or retyped column."""
    stored = {canonical_header(n): t for n, t in schema}
    if len(stored) != len(schema) or set(stored) != set(PRICE_COLUMNS):
        return True
    return any(stored[c] != EXPECTED_ARROW[c] for c in PRICE_COLUMNS)


def _conformed(spark: SparkSession, root: str, schema, paths, extension: str) -> DataFrame:
    df = spark.read.parquet(*paths)
    source = logical_source(F.url_decode(F.col("_metadata.file_path")), root, extension).alias("source_file")
    return df.select(source, *conform(df, schema, WIDE_PRICE_TYPES))


def repair_schema(spark: SparkSession, root: str, out_dir: str, extension: str = ".csv",
                  mode: str = "errorifexists") -> DataFrame:
    """Audit every file under ``root``, rewrite the drifted ones into
    ``out_dir`` (outside ``root``) and return the repaired rows of every file:
    the rewritten ones read back, the clean ones conformed in place."""
    refuse_nested(out_dir, root)
    groups = schema_groups(parquet_footers(spark, root))
    drifted = [(s, p) for s, p in groups if is_drifted(s)]
    clean = [(s, p) for s, p in groups if not is_drifted(s)]
    parts = []
    if drifted:
        repaired = _conformed(spark, root, *drifted[0], extension)
        for s, p in drifted[1:]:
            repaired = repaired.unionByName(_conformed(spark, root, s, p, extension))
        repaired.write.mode(mode).parquet(out_dir)
        parts.append(spark.read.parquet(out_dir))
    for s, p in clean:
        parts.append(_conformed(spark, root, s, p, extension))
    if not parts:
        raise ValueError(f"no price file with rows under {root}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_file", *PRICE_COLUMNS)
