"""Sensor catalog: cleaning a workbook revision, checking constraints, and lookups.

The catalog is four small dimensions (buildings, locations, measure types and
tags). A revision arrives as four named tables of a workbook; it is typed,
checked against every constraint of the stored schema, and only a revision
without any breach may replace the stored catalog.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.values import cell_text, integer_of, numeric_text, number_text
from meterwise.schemas import BOUND
from meterwise.session import cut_lineage

# Named tables of the catalog workbook, by catalog table.
NAMED_TABLES = {
    "buildings": "tbl_buildings",
    "locations": "tbl_locations",
    "measure_types": "tbl_measure_types",
    "tags": "tbl_tags",
}

# Id names a header may contain (e.g. 'building_id.1'); buildings are left as is.
ID_HEADERS = {
    "tbl_locations": ("building_id", "location_id"),
    "tbl_measure_types": ("measure_type_id",),
    "tbl_tags": ("tag_id", "building_id", "location_id", "measure_type_id"),
}

# The column a row needs for it to count as a row at all.
ROW_KEYS = {
    "buildings": "building_name",
    "locations": "location_name",
    "measure_types": "measure_type_name",
    "tags": "tag_code",
}

# Longest allowed text, in characters.
MAX_LENGTH = {("measure_types", "unit"): 5, ("tags", "tag_code"): 10}


class CatalogError(ValueError):
    """A catalog revision cannot be read as a table."""


def column_names(named: DataFrame) -> DataFrame:
    """Map each header of each named table to its column name.

    A header containing an id name, in a table that has that id, takes that name.
    Matching is a case-sensitive substring test.
    """
    headers = named.select("table_name", "header").distinct()
    header, table = F.col("header"), F.col("table_name")
    expr: Column | None = None
    for tbl, names in ID_HEADERS.items():
        for name in names:
            cond = (table == tbl) & header.contains(name)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return headers.withColumn("column_name", expr.otherwise(header))


def header_collisions(mapping: DataFrame) -> DataFrame:
    """Tables in which two headers map to one column name."""
    return (
        mapping.filter(F.col("column_name").isNotNull())
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def refuse_collisions(mapping: DataFrame) -> None:
    """Raise :class:`CatalogError` if two headers of a table map to one column name."""
    clash = header_collisions(mapping).limit(1).collect()
    if clash:
        raise CatalogError(f"{clash[0]['table_name']}: several headers map to {clash[0]['column_name']!r}")


def _present(cell: Column) -> Column:
    return cell.isNotNull() & ~((cell["kind"] == "string") & (cell["text"] == ""))


def _as_text(cell: Column) -> Column:
    """Text of a cell as stored; a number becomes its integer text when whole."""
    return F.when(
        _present(cell),
        F.when(cell["kind"] == "number", number_text(cell["num"])).otherwise(
            cell_text(cell["kind"], cell["num"], cell["text"], cell["dt"])
        ),
    )


def _as_id(cell: Column) -> Column:
    return integer_of(cell["kind"], cell["num"], cell["text"])


def _as_bound(cell: Column) -> Column:
    raw = F.when(cell["kind"] == "number", cell["num"]).when(
        cell["kind"] == "string", numeric_text(cell["text"])
    )
    finite = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) < F.lit(1e7))
    return F.when(finite, F.round(raw, 3)).try_cast(BOUND)


def _rows(named: DataFrame, table: str, wanted: Iterable[str]) -> DataFrame:
    """One row per sheet row of a named table, with one cell struct per wanted column."""
    mapping = column_names(named)
    refuse_collisions(mapping.filter(F.col("table_name") == NAMED_TABLES[table]))
    cells = named.filter(F.col("table_name") == NAMED_TABLES[table]).join(
        mapping, ["table_name", "header"], "inner"
    )
    cell = F.struct("kind", "num", "text", "dt")
    aggs = [
        F.first(F.when(F.col("column_name") == name, cell), ignorenulls=True).alias(name)
        for name in wanted
    ]
    rows = cells.groupBy("row").agg(*aggs)
    return rows.filter(_present(F.col(ROW_KEYS[table])))


def clean_buildings(named: DataFrame) -> DataFrame:
    rows = _rows(named, "buildings", ["building_id", "building_name"])
    return rows.select(
        "row",
        _as_id(F.col("building_id")).alias("building_id"),
        _as_text(F.col("building_name")).alias("building_name"),
    )


def clean_locations(named: DataFrame) -> DataFrame:
    rows = _rows(named, "locations", ["location_id", "building_id", "location_name", "floor"])
    return rows.select(
        "row",
        _as_id(F.col("location_id")).alias("location_id"),
        _as_id(F.col("building_id")).alias("building_id"),
        _as_text(F.col("location_name")).alias("location_name"),
        _as_text(F.col("floor")).alias("floor"),
    )


def clean_measure_types(named: DataFrame) -> DataFrame:
    rows = _rows(named, "measure_types", ["measure_type_id", "measure_type_name", "unit"])
    return rows.select(
        "row",
        _as_id(F.col("measure_type_id")).alias("measure_type_id"),
        _as_text(F.col("measure_type_name")).alias("measure_type_name"),
        _as_text(F.col("unit")).alias("unit"),
    )


def clean_tags(named: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed tag rows; the sheet has no activity column, so every tag is active."""
    ids = ["tag_id", "building_id", "location_id", "measure_type_id"]
    rows = _rows(named, "tags", ids + ["tag_code", "min_value", "max_value"])
    stamp = F.lit(now).cast("timestamp")
    return rows.select(
        "row",
        *[_as_id(F.col(c)).alias(c) for c in ids],
        _as_text(F.col("tag_code")).alias("tag_code"),
        _as_bound(F.col("min_value")).alias("min_value"),
        _as_bound(F.col("max_value")).alias("max_value"),
        F.lit(True).alias("is_active"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def clean_catalog(named: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """All four cleaned revision tables, each materialized once.

    The constraint checks read every table many times; a revision is
    dimension-sized, so writing it to the checkpoint folder once is cheap and
    keeps the check plan from recomputing the workbook extraction. Raises
    :class:`CatalogError` if two headers of a table map to one column name.
    """
    named = cut_lineage(named)
    refuse_collisions(column_names(named))
    return {
        "buildings": cut_lineage(clean_buildings(named)),
        "locations": cut_lineage(clean_locations(named)),
        "measure_types": cut_lineage(clean_measure_types(named)),
        "tags": cut_lineage(clean_tags(named, now)),
    }


def with_audit(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Stamp both audit columns with ``now``."""
    stamp = F.lit(now).cast("timestamp")
    return df.withColumns({"created_at": stamp, "updated_at": stamp})


# Checks of the stored schema, per table.
NOT_NULL = {
    "buildings": ["building_id", "building_name"],
    "locations": ["location_id", "building_id", "location_name", "floor"],
    "measure_types": ["measure_type_id", "measure_type_name", "unit"],
    "tags": ["tag_id", "building_id", "location_id", "measure_type_id", "tag_code"],
}
PRIMARY_KEYS = {
    "buildings": "building_id",
    "locations": "location_id",
    "measure_types": "measure_type_id",
    "tags": "tag_id",
}
UNIQUE_KEYS = {
    "buildings": [["building_name"]],
    "locations": [["building_id", "location_name", "floor"]],
    "tags": [["tag_code"]],
}
FOREIGN_KEYS = {
    "locations": [("building_id", "buildings")],
    "tags": [("building_id", "buildings"), ("location_id", "locations"), ("measure_type_id", "measure_types")],
}


def _violation(df: DataFrame, table: str, rule: str, key: Column, n: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.alias("key_value"), n.alias("n")
    )


def _grouped(df: DataFrame, table: str, rule: str, cols: list[str], having_more_than: int) -> DataFrame:
    keyed = df
    for c in cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    counted = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > having_more_than)
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    return _violation(counted, table, rule, key, F.col("n"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every breach of the stored schema's constraints by a cleaned revision.

    Columns ``table_name, rule, key_value, n``; one row per table, rule and
    offending value (the sheet row for a null).
    """
    parts: list[DataFrame] = []
    for table, cols in NOT_NULL.items():
        df = tables[table]
        for c in cols:
            parts.append(_violation(
                df.filter(F.col(c).isNull()), table, f"not_null:{c}",
                F.col("row").cast("string"), F.lit(1).cast("long"),
            ))
    for (table, c), limit in MAX_LENGTH.items():
        long_values = tables[table].filter(F.length(F.col(c)) > limit)
        counted = long_values.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        parts.append(_violation(counted, table, f"max_length:{c}", F.col(c), F.col("n")))
    for table, pk in PRIMARY_KEYS.items():
        parts.append(_grouped(tables[table], table, "primary_key", [pk], 1))
    for table, keys in UNIQUE_KEYS.items():
        for cols in keys:
            parts.append(_grouped(tables[table], table, "unique:" + ",".join(cols), cols, 1))
    for table, refs in FOREIGN_KEYS.items():
        for c, parent in refs:
            parent_ids = tables[parent].select(F.col(PRIMARY_KEYS[parent]).alias(c)).filter(F.col(c).isNotNull())
            dangling = tables[table].filter(F.col(c).isNotNull()).join(parent_ids, c, "left_anti")
            counted = dangling.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
            parts.append(_violation(counted, table, f"foreign_key:{c}", F.col(c).cast("string"), F.col("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flat_catalog(buildings: DataFrame, locations: DataFrame, measure_types: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per tag with its building (the tag's own), location and measure type.

    Tags whose building, location or type is missing give no row.
    """
    b = buildings.select("building_id", "building_name")
    loc = locations.select("location_id", "location_name", "floor")
    mt = measure_types.select("measure_type_id", "measure_type_name", "unit")
    return (
        tags.select("tag_id", "tag_code", "min_value", "max_value", "is_active",
                    "building_id", "location_id", "measure_type_id")
        .join(b, "building_id", "inner")
        .join(loc, "location_id", "inner")
        .join(mt, "measure_type_id", "inner")
        .select("tag_id", "tag_code", "min_value", "max_value", "is_active", "building_id", "building_name",
                "location_id", "location_name", "floor", "measure_type_id", "measure_type_name", "unit")
    )


def count_changes(before: DataFrame, after: DataFrame) -> tuple[int, int, int]:
    """How many tags of a flat catalog were added, removed and changed in any column."""
    side = lambda flat, name: flat.select("tag_id", F.struct(*flat.columns).alias(name))
    old, new = F.col("old"), F.col("new")
    both = side(before, "old").join(side(after, "new"), "tag_id", "full")
    return tuple(both.agg(
        F.count_if(old.isNull()), F.count_if(new.isNull()), F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new))
    ).first())


def active_tags(tags: DataFrame) -> DataFrame:
    """Tags that feed the rollups: ``is_active`` true; false and null are left out."""
    return tags.filter(F.col("is_active") == F.lit(True)).select(
        "tag_id", "tag_code", "building_id", "location_id", "measure_type_id"
    )


def of_type(tags: DataFrame, measure_types: DataFrame, names: Iterable[str]) -> DataFrame:
    """Tags whose measure-type name equals one of ``names`` exactly, whatever the unit."""
    mt = measure_types.filter(F.col("measure_type_name").isin(list(names))).select(
        "measure_type_id", "measure_type_name", "unit"
    )
    return tags.select("tag_id", "measure_type_id").join(mt, "measure_type_id", "inner").select(
        "tag_id", "measure_type_id", "measure_type_name", "unit"
    )


def find_tags(
    flat: DataFrame,
    building_id: int | None = None,
    floor: str | None = None,
    location_id: int | None = None,
    measure_type_id: int | None = None,
) -> DataFrame:
    """Sensors under a node of the building / floor / location / type hierarchy."""
    out = flat
    for name, value in (("building_id", building_id), ("floor", floor),
                        ("location_id", location_id), ("measure_type_id", measure_type_id)):
        if value is not None:
            out = out.filter(F.col(name) == F.lit(value))
    return out.select("tag_id", "tag_code", "building_id", "building_name", "location_id", "location_name",
                      "floor", "measure_type_id", "measure_type_name", "is_active")
