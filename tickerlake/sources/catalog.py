"""Catalog registration: names for lake folders, without copying data.

Registered tables are unmanaged: the catalog points at the folder, dropping
the name leaves the files, and a read after new files land sees them once
the table is refreshed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.headers import table_name_of
from tickerlake.sources.sinks import plain_path


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                            schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Register ``name`` over the folder and format that were written, and return
    the table read through the name.

    Registering the same again changes nothing. A name that stands for another
    folder or format is registered anew, and the files there stay; a name that is
    not an external table's is refused.
    """
    if spark.catalog.tableExists(name):
        known = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if known.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        if plain_path(known["Location"]) != plain_path(path) or known["Provider"].lower() != fmt.lower():
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        if fmt == "csv":
            options = {"header": "true", "escape": '"', "multiLine": "true", **options}
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def lake_table_names(paths: list[str]) -> list[tuple[str, str]]:
    """(table name, lake location) for each landed path ``<dataset>/<file>``;
    two paths giving one name are an error raised before anything happens."""
    out: dict[str, str] = {}
    for path in sorted(set(paths)):
        dataset = path.split("/", 1)[0] if "/" in path else ""
        name = table_name_of(path)
        stem = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
        location = f"{dataset}/{stem}" if dataset else stem
        if name in out and out[name] != location:
            raise ValueError(f"files {out[name]} and {location} both map to table name {name}")
        out[name] = location
    return sorted(out.items())


def register_lake_tables(spark: SparkSession, paths: list[str], lake_root: str,
                         fmt: str = "parquet", database: str | None = None) -> DataFrame:
    """Register one external table per landed file, named after the file,
    creating only tables that are absent. Returns (table_name, location)."""
    names = lake_table_names(paths)
    for name, location in names:
        qualified = f"{database}.{name}" if database else name
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(qualified, path=f"{lake_root.rstrip('/')}/{location}", source=fmt)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("location", T.StringType())])
    return spark.createDataFrame(names, schema)


def landed_csv_paths(listing: DataFrame, dataset: str) -> DataFrame:
    """Distinct CSV paths of one dataset in a landing listing."""
    return (listing.where((F.col("dataset") == dataset) & F.col("path").endswith(".csv"))
            .select("path").distinct())
