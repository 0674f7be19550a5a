"""Headed CSV files as typed tables, and their loading into a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import DECLARED, table_path

MISSING = ["", "NA"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV with declared types; the header must name the same columns.

    Empty fields and ``NA`` are missing, quoted or not, and so are NaN numbers;
    all else is a value. Quoted text may hold commas, line breaks and doubled
    quotes, and keeps the spaces at its ends. As a line break may be text, one
    file is read by one task, so large tables should come in several files.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text).option("header", True).option("enforceSchema", False)
           .option("multiLine", True).option("escape", '"').csv(path))

    def typed(f: T.StructField) -> F.Column:
        value = F.when(~F.col(f"`{f.name}`").isin(MISSING), F.col(f"`{f.name}`")).cast(f.dataType)
        number = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        return (F.nanvl(value, F.lit(None).cast(f.dataType)) if number else value).alias(f.name)

    return raw.select(*map(typed, schema.fields))


def missing_report(df: DataFrame, name: str) -> list[tuple]:
    """(table, column, type, rows, missing values) of every column, from one pass."""
    counts = df.agg(F.count(F.lit(1)), *(F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns)).first()
    return [(name, f.name, f.dataType.simpleString(), counts[0], missing)
            for f, missing in zip(df.schema.fields, counts[1:])]


def load_tables(spark: SparkSession, source: str, target: str, names: list[str]) -> DataFrame:
    """Store ``source``/NAME.csv (a file or folder each) as typed tables of the dataset folder ``target``.

    All jobs can start from that folder. Returns one row per table and column:
    table_name, column_name, column_type, rows and missing.
    """
    report = []
    for name in names:
        read_csv(spark, f"{source}/{name}.csv", DECLARED[name]).write.parquet(table_path(target, name))
        report += missing_report(spark.read.parquet(table_path(target, name)), name)
    return spark.createDataFrame(
        report, "table_name string, column_name string, column_type string, rows bigint, missing bigint")
