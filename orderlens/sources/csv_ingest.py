"""Loading headered CSV exports into the typed tables.

Each file is read with every column as text, columns are picked by header name (in any
order, extra columns ignored, known misspellings accepted) and cast to the declared type
with ``try_cast``. A row is rejected when a non-empty field does not fit its type or a
money value carries more than two decimals. A file is parsed once: accepted rows land typed in
one partition of the table's folder, and rejected rows, as text and with the names of the failing
columns, in another. Repeated rows and broken keys load: they are the data-quality jobs' business.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.schemas import COLUMN_ALIASES, SCHEMAS

# Money is checked against an exact decimal wide enough to expose extra decimals.
_EXACT = T.DecimalType(38, 18)


def read_text_table(spark: SparkSession, path: str, plain: bool = False) -> DataFrame:
    """Read a headered CSV with a declared all-text schema built from its own header.

    Quoted fields may hold line breaks and doubled quotes, so one task reads a file. Many tasks share
    a file that is declared ``plain``: free of line breaks within fields.
    """
    quoting = {"header": True, "quote": '"', "escape": '"', "multiLine": not plain}
    header = spark.read.options(**quoting).csv(path).columns
    schema = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
    return (
        spark.read.schema(schema)
        .options(**quoting)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _source_column(columns: list[str], name: str) -> str:
    by_lower = {c.strip().lower(): c for c in columns}
    if name in by_lower:
        return by_lower[name]
    for alias, target in COLUMN_ALIASES.items():
        if target == name and alias in by_lower:
            return by_lower[alias]
    raise ValueError(f"no column {name!r} in header {columns}")


def type_columns(raw: DataFrame, table: str) -> DataFrame:
    """Typed declared columns, their text originals, and ``failed_columns`` per row."""
    typed, failures, originals = [], [], []
    for field in SCHEMAS[table].fields:
        text = F.col(_source_column(raw.columns, field.name))
        originals.append(text.alias(f"raw_{field.name}"))
        if isinstance(field.dataType, T.StringType):
            typed.append(text.alias(field.name))
            continue
        value = text.try_cast(field.dataType)
        bad = text.isNotNull() & value.isNull()
        if isinstance(field.dataType, T.DecimalType):
            exact = text.try_cast(_EXACT)
            bad = bad | (exact.isNotNull() & (exact != value))
        typed.append(value.alias(field.name))
        failures.append(F.when(bad, F.lit(field.name)))
    failed = F.filter(F.array(*failures), lambda c: c.isNotNull()) if failures else F.array()
    return raw.select(*typed, *originals, failed.alias("failed_columns"))


def _layout(table: str) -> T.StructType:
    """Stored columns: the table's own, then the texts and failing columns of rejected rows."""
    own = SCHEMAS[table].fields
    texts = [T.StructField(f"raw_{field.name}", T.StringType()) for field in own]
    return T.StructType([*own, *texts, T.StructField("failed_columns", T.ArrayType(T.StringType())), T.StructField("rejected", T.BooleanType())])


def _stored(spark: SparkSession, table: str, out_root: str) -> DataFrame:
    return spark.read.schema(_layout(table)).parquet(f"{out_root}/{table}")


def loaded_rows(spark: SparkSession, table: str, out_root: str) -> DataFrame:
    """The typed rows that an ingest accepted."""
    return _stored(spark, table, out_root).where("not rejected").select(*SCHEMAS[table].names)


def rejected_rows(spark: SparkSession, table: str, out_root: str) -> DataFrame:
    """The rows that an ingest set aside, as text under ``raw_`` names, with ``failed_columns``."""
    return _stored(spark, table, out_root).where("rejected").select(*(f"raw_{name}" for name in SCHEMAS[table].names), "failed_columns")


def ingest_table(spark: SparkSession, table: str, path: str, out_root: str, plain: bool = False) -> DataFrame:
    """Load one CSV into ``out_root/<table>``.

    Returns one row: table_name, rows_read, rows_loaded, rows_rejected, counted from what was written.
    """
    checked = type_columns(read_text_table(spark, path, plain), table)
    rejected = F.size("failed_columns") > 0
    texts = [F.when(rejected, F.col(f"raw_{name}")).alias(f"raw_{name}") for name in SCHEMAS[table].names]
    rows = checked.select(*SCHEMAS[table].names, *texts, F.when(rejected, F.col("failed_columns")).alias("failed_columns"), rejected.alias("rejected"))
    rows.write.partitionBy("rejected").parquet(f"{out_root}/{table}")
    return _stored(spark, table, out_root).agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("rejected")).alias("rows_loaded"),
        F.count_if("rejected").alias("rows_rejected"),
    )


def ingest_csv(spark: SparkSession, paths: dict[str, str], out_root: str, plain: Iterable[str] = ()) -> DataFrame:
    """Ingest one CSV per table (``paths``: table name to file) under ``out_root``; one report row per table.

    ``plain`` names the tables whose files hold no line break within a field.
    """
    report = None
    for table, path in paths.items():
        row = ingest_table(spark, table, path, out_root, table in plain)
        report = row if report is None else report.unionByName(row)
    return report
