"""Reading tables laid out as ``<root>/<name>.parquet`` with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise import schemas
from meterwise.operators.catalog import flat_catalog


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (never inferred)."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_catalog(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in schemas.CATALOG_TABLES}


def read_flat_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The four catalog tables read once and flattened into one tag dimension."""
    cat = read_catalog(spark, root)
    return flat_catalog(cat["buildings"], cat["locations"], cat["measure_types"], cat["tags"])


def logger_cells(spark: SparkSession, root: str, prefix: str = "archive/") -> DataFrame:
    """Cells of archived logger workbooks (the catalog workbook lives elsewhere)."""
    cells = read_table(spark, root, "sheet_cells")
    return cells.filter(cells.file.startswith(prefix))
