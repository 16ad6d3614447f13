"""Reading input tables and checking them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, TimestampNTZType, TimestampType

from ledgerloom.operators.joins import memory_bytes, with_size_bound
from ledgerloom.sources.schemas import INPUT_SCHEMAS
from ledgerloom.sources.store import _FS


class SchemaError(ValueError):
    """An input table lacks a required column or has it with the wrong type."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _type_ok(actual: DataType, required: str) -> bool:
    if required == "timestamp":
        return isinstance(actual, (TimestampType, TimestampNTZType))
    if required.startswith("decimal"):
        return isinstance(actual, DecimalType) and actual.simpleString() == required
    return actual.simpleString() == required


def schema_report(df: DataFrame, required: list[tuple[str, str]]) -> list[tuple[str, bool, bool]]:
    """(column, present, type_ok) for each required column; names are case-sensitive."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, type_ in required:
        present = name in fields
        out.append((name, present, present and _type_ok(fields[name], type_)))
    return out


def check_schema(df: DataFrame, table: str, required: list[tuple[str, str]] | None = None) -> DataFrame:
    """Raise ``SchemaError`` unless every required column is present with its type."""
    required = required if required is not None else INPUT_SCHEMAS[table]
    bad = [(c, p, ok) for c, p, ok in schema_report(df, required) if not ok]
    if bad:
        detail = ", ".join(f"{c} ({'mistyped' if p else 'missing'})" for c, p, _ in bad)
        raise SchemaError(f"table {table}: {detail}")
    return df


def read_table(spark: SparkSession, source_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table (Parquet) and check its declared columns.

    The table's size is recorded on the DataFrame; tables derived from it by filters and
    projections are no larger, so broadcast decisions on them need no job.
    """
    path = table_path(source_dir, name)
    df = spark.read.parquet(path)
    df = check_schema(df, name) if check and name in INPUT_SCHEMAS else df
    return with_size_bound(df, memory_bytes(df, _FS(spark, path).size(path)))


def read_catalog_table(spark: SparkSession, table_name: str, name: str) -> DataFrame:
    """Read the input table ``name`` from the catalog, where it is called ``table_name``.

    The size of a stored table comes from Spark's statistics.  A view gets none, as Spark only
    estimates it: a bounded count then decides whether it is small enough to broadcast.
    """
    df = check_schema(spark.table(table_name), name)
    if spark.catalog.getTable(table_name).tableType in ("VIEW", "TEMPORARY"):
        return df
    return with_size_bound(df, memory_bytes(df, int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())))


def read_catalog_inputs(spark: SparkSession, table_names: dict[str, str]) -> dict[str, DataFrame]:
    """The input tables from the catalog; ``table_names`` maps each to its table or view there."""
    return {name: read_catalog_table(spark, table_name, name) for name, table_name in table_names.items()}


def read_inputs(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    names = names or list(INPUT_SCHEMAS)
    return {n: read_table(spark, source_dir, n) for n in names}


def input_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (table_name, column_name) required, with presence and type checks.

    Only table footers are read; no data is scanned.
    """
    rows = []
    for table, required in INPUT_SCHEMAS.items():
        df = spark.read.parquet(table_path(source_dir, table))
        for col, present, ok in schema_report(df, required):
            rows.append((table, col, present, ok))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, type_ok boolean"
    ).orderBy(F.col("table_name"), F.col("column_name"))
