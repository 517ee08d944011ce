"""The consolidation job: a landed folder of per-stock price files and one
company metadata file -> the published daily history table.

Steps: list the folder (paths only), route the file whose path holds
``stock_metadata`` (a single file, or the part files of one table folder of
that name) as the metadata and every other Parquet file as prices,
read the price files by schema group with every header spelling mapped to
the canonical names (never by position), join and number them as in
:mod:`tickerlake.plans.history`, and publish with an explicit save mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.headers import normalize_headers
from tickerlake.plans.history import stock_history
from tickerlake.schemas import PRICE_TO_BAR, WIDE_PRICE_TYPES
from tickerlake.sources.listing import METADATA_MARK, list_objects
from tickerlake.sources.parquet import conform, parquet_footers, schema_groups
from tickerlake.session import warehouse_dir
from tickerlake.sources.sinks import publish_table, refuse_nested, require_connector, save_with_connector

METADATA_TO_LAKE = {"CompanyName": "company_name", "Industry": "industry", "Symbol": "symbol",
                    "Series": "series", "ISINCode": "isin_code"}


def _relative(path: str, root: str) -> str:
    """A listed file's path below the folder that was listed."""
    from urllib.parse import unquote
    plain = unquote(path[len("file:"):] if path.startswith("file:") else path)
    base = (root[len("file:"):] if root.startswith("file:") else root).rstrip("/") + "/"
    at = plain.find(base)
    return plain[at + len(base):] if at >= 0 else plain


def route_folder(spark: SparkSession, source_dir: str) -> tuple[list[str], list[str]]:
    """(price file paths, metadata file paths) of a landed folder: a file is
    metadata when its path below the folder holds ``stock_metadata``."""
    paths = [r["path"] for r in list_objects(spark, source_dir, ".parquet").select("path").collect()]
    meta = [p for p in paths if METADATA_MARK in _relative(p, source_dir)]
    prices = [p for p in paths if p not in meta]
    return prices, meta


def _metadata_tables(paths: list[str], source_dir: str) -> set[str]:
    """Distinct metadata tables among metadata files: a file, or the folder
    whose part files make one table."""
    tables = set()
    for p in paths:
        rel = _relative(p, source_dir)
        parts = rel.split("/")
        named = [i for i, part in enumerate(parts) if METADATA_MARK in part]
        tables.add("/".join(parts[:named[0] + 1]))
    return tables


def read_prices(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Price files in lake form (snake_case bar columns), every header
    spelling accepted, files without rows skipped."""
    parts = []
    for schema, group in schema_groups(parquet_footers(spark, paths)):
        df = spark.read.parquet(*group)
        parts.append(df.select(*conform(df, schema, WIDE_PRICE_TYPES)))
    if not parts:
        raise ValueError("the price files hold no rows")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(c).alias(PRICE_TO_BAR[c]) for c in WIDE_PRICE_TYPES])


def read_metadata(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The company metadata file in lake form; extra columns are tolerated."""
    meta = normalize_headers(spark.read.parquet(*paths))
    missing = [c for c in ("Symbol", "CompanyName", "Industry", "ISINCode") if c not in meta.columns]
    if missing:
        raise ValueError(f"the metadata file lacks the columns {missing}")
    return meta.select(*[F.col(c).cast("string").alias(s) for c, s in METADATA_TO_LAKE.items() if c in meta.columns])


def read_stock_history(spark: SparkSession, source_dir: str, profile: str = "compact", how: str = "inner") -> DataFrame:
    """The daily history of the landed folder ``source_dir``, any URI that Spark reads."""
    prices, meta = route_folder(spark, source_dir)
    if not prices:
        raise ValueError(f"no price file under {source_dir}")
    if not meta:
        raise ValueError(f"no company metadata file (a name holding {METADATA_MARK!r}) under {source_dir}")
    if len(_metadata_tables(meta, source_dir)) > 1:
        raise ValueError(f"more than one company metadata file under {source_dir}: "
                         f"{sorted(_metadata_tables(meta, source_dir))}")
    return stock_history(read_prices(spark, prices), read_metadata(spark, meta), profile=profile, how=how)


def publish_stock_history(spark: SparkSession, source_dir: str, output_table: str,
                          mode: str = "errorifexists", profile: str = "compact", how: str = "inner",
                          partition_by_year: bool = False, location_root: str | None = None) -> DataFrame:
    """Publish the daily history of the landed folder ``source_dir`` as
    ``output_table``; returns the published rows read back by name."""
    refuse_nested(f"{location_root or warehouse_dir(spark)}/{output_table}", source_dir)
    publish_table(read_stock_history(spark, source_dir, profile, how), output_table, mode=mode,
                  location_root=location_root, partition_by=["Year"] if partition_by_year else ())
    return spark.table(output_table)


def publish_to_warehouse(spark: SparkSession, source_dir: str, connector: str, output_table: str,
                         mode: str = "errorifexists", profile: str = "compact", **options: str) -> DataFrame:
    """Publish the daily history of the landed folder ``source_dir`` through a warehouse
    connector; returns the table read back through it (see :func:`save_with_connector`)."""
    require_connector(spark, connector)
    history = read_stock_history(spark, source_dir, profile)
    return save_with_connector(history, connector, output_table, mode, **options).select(*history.columns)
