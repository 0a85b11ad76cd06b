"""Catalogue readers: a declared schema, NaN turned into null, unknown columns kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlens.functions.values import nan_to_null
from orbitlens.schemas import CATALOGUE_SCHEMA, ORBIT_CLASS_SCHEMA


def _declared_plus_extras(spark: SparkSession, path: str, fmt: str) -> T.StructType:
    """The declared catalogue schema followed by any further columns the files hold."""
    known = set(CATALOGUE_SCHEMA.fieldNames())
    # File metadata only, no data pass; every file counts, since a later one may have a new column.
    footer = spark.read.format(fmt).option("mergeSchema", True).load(path).schema
    extras = [f for f in footer.fields if f.name not in known]
    return T.StructType(CATALOGUE_SCHEMA.fields + extras)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column; other columns are untouched."""
    return df.select([
        nan_to_null(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.DoubleType)
        else F.col(f"`{f.name}`") for f in df.schema.fields
    ])


def read_catalogue(spark: SparkSession, path: str, nan_as_null_values: bool = True,
                   fmt: str = "parquet", prefilter: Column | None = None, multi_line: bool = True) -> DataFrame:
    """Read the catalogue extract with the declared schema.

    Every row is kept, repeats included.  With ``nan_as_null_values`` (the
    default) every NaN in a double column becomes null, which is what all
    reports expect; validation reads with it off so it can see the NaNs.

    ``prefilter`` is applied to the stored values, before the NaN
    conversion, so it reaches the Parquet scan (row-group skipping).  It must
    keep every row the job's own filter keeps: a comparison or null test
    that rejects nulls qualifies, since a NaN it lets through becomes null
    and fails the job's filter afterwards.

    ``multi_line`` is for CSV files, see ``csv_scan``.
    """
    df = csv_scan(spark, path, multi_line=multi_line) if fmt == "csv" else \
        spark.read.schema(_declared_plus_extras(spark, path, fmt)).format(fmt).load(path)
    if prefilter is not None:
        df = df.filter(prefilter)
    return nan_as_null(df) if nan_as_null_values else df


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = CATALOGUE_SCHEMA,
             header: bool = True, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV extract; with ``schema=None`` types are inferred (one extra pass).

    Columns are found by their header; those that ``schema`` doesn't know come as text.
    Quoted text may hold commas, doubled quotes and line breaks, so each file is read
    by one task.  With ``multi_line`` off, for extracts without line breaks inside
    quotes, large files are split among tasks.
    """
    reader = spark.read.option("header", header).option("multiLine", multi_line).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        types = {f.name: f.dataType for f in schema.fields}
        names = reader.csv(path).columns if header else schema.fieldNames()
        reader = reader.schema(T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names]))
        reader = reader.option("enforceSchema", not header)
    return reader.csv(path)


def read_orbit_classes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORBIT_CLASS_SCHEMA).parquet(path)


def named_table(df: DataFrame, name: str = "neo_data", cache: bool = False) -> DataFrame:
    """Register the table for SQL under ``name``, replacing an earlier one."""
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.catalog.cacheTable(name)
    return df.sparkSession.table(name)


# Reference SQL: a CTE ``cat`` over the table ``sbdb_catalogue`` with NaN read as null.
CATALOGUE_NAN_AS_NULL_SQL = (
    "cat AS (SELECT * REPLACE ("
    + ", ".join(f"nullif(\"{f.name}\", 'NaN'::DOUBLE) AS \"{f.name}\""
                for f in CATALOGUE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType))
    + ") FROM sbdb_catalogue)"
)
