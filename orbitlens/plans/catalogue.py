"""Catalogue jobs.  Each takes the landing folder and returns its result.

Reports read the catalogue with the declared schema (NaN as null) and select
only what they need, so every scan is pruned to a few columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlens.operators import cleaning, families, profile, quality, reports, solutions
from orbitlens.operators.reports import size_order
from orbitlens.operators.windows import trailing_stats
from orbitlens.session import fresh_dir
from orbitlens.sources.catalogue import read_catalogue, read_orbit_classes
from orbitlens.sources.landing import CATALOGUE, ORBIT_CLASSES, table_path
from orbitlens.sources.sinks import FolderSink



def catalogue(spark: SparkSession, source_dir: str, nan_as_null: bool = True, prefilter=None) -> DataFrame:
    return read_catalogue(spark, table_path(source_dir, CATALOGUE), nan_as_null, prefilter=prefilter)


def _present(*columns: str):
    """Null-rejecting scan predicate: every column stored (NaN still passes, then fails later)."""
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _sink(spark: SparkSession, sink, name: str):
    return sink if sink is not None else FolderSink(fresh_dir(spark, name))


def catalogue_ingest(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """Typed catalogue with NaN as null, written as the table ``catalogue``."""
    sink = _sink(spark, sink, "catalogue_ingest")
    sink.write(catalogue(spark, source_dir), "catalogue")
    return sink.read(spark, "catalogue")


def catalogue_csv_load(spark: SparkSession, csv_path: str, sink=None, multi_line: bool = True) -> DataFrame:
    """Headed CSV files as the typed table that the other jobs read from the sink's folder.

    Turn ``multi_line`` off for files without line breaks inside quotes, so that Spark can split them.
    """
    sink = _sink(spark, sink, "catalogue_csv_load")
    name = f"{CATALOGUE}.parquet"
    sink.write(read_catalogue(spark, csv_path, fmt="csv", multi_line=multi_line), name)
    return sink.read(spark, name)


REPORTS = (("largest_asteroids", reports.largest_asteroids), ("pha_avg_h", reports.pha_avg_h),
           ("neo_group_set", reports.neo_group_set), ("perh_dist", reports.perh_dist),
           ("hazardous_asteroids", reports.hazardous_asteroids),
           ("close_hazardous_asteroids", reports.close_hazardous_asteroids))


def publish_reports(cat: DataFrame, sink, parallelism: int = 4) -> DataFrame:
    """Write the labelled catalogue as ``neo``, then the six reports; returns the labelled table.

    Each report re-reads only the columns it needs from the columnar source
    instead of caching the full labelled table.  A table that already exists
    fails the run unless the sink's mode says otherwise.
    """
    labelled = cleaning.label_catalogue(cat)
    tables = [("neo", labelled)] + [(name, report(cat)) for name, report in REPORTS]
    # The seven writes are independent jobs; up to ``parallelism`` run at once.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda item: sink.write(item[1], item[0]), tables))
    return labelled


def catalogue_report_run(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """The batch job: the labelled table ``neo``, six reports, and the table ``neo_share``."""
    sink = _sink(spark, sink, "catalogue_report_run")
    cat = catalogue(spark, source_dir)
    labelled = publish_reports(cat, sink)
    sink.write(reports.neo_share(cat), "neo_share")
    return labelled


def catalogue_exploration(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """Profile and class summary written alongside; returns id, name, H and diameter of every row."""
    sink = _sink(spark, sink, "catalogue_exploration")
    cat = catalogue(spark, source_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(lambda: sink.write(profile.column_profile(cat), "column_profile")),
                pool.submit(lambda: sink.write(reports.class_summary(cat), "class_summary"))]
        for f in done:
            f.result()
    return reports.select_columns(cat, ["id", "full_name", "H", "diameter"])


def catalogue_dedup(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    sink = _sink(spark, sink, "catalogue_dedup")
    sink.write(quality.catalogue_dedup(catalogue(spark, source_dir)), "catalogue_current")
    return sink.read(spark, "catalogue_current")


def catalogue_validation(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """Valid rows to ``catalogue_valid``; failing rows with reasons to ``catalogue_quarantine``."""
    sink = _sink(spark, sink, "catalogue_validation")
    raw = catalogue(spark, source_dir, nan_as_null=False)
    classes = read_orbit_classes(spark, table_path(source_dir, ORBIT_CLASSES))
    checked = quality.validation_reasons(raw, classes)
    valid, quarantine = quality.split_valid(checked)
    sink.write(valid, "catalogue_valid")
    sink.write(quarantine, "catalogue_quarantine")
    return sink.read(spark, "catalogue_quarantine").select("id", "reasons")


def class_code_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per class code of the lookup, plus one row for classes matching no code."""
    classes = read_orbit_classes(spark, table_path(source_dir, ORBIT_CLASSES))
    return quality.class_code_coverage(catalogue(spark, source_dir), classes)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact profile of every catalogue column."""
    return profile.column_profile(catalogue(spark, source_dir))


def column_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column with sketch quartiles and approximate distinct counts."""
    return profile.column_profile_approx(catalogue(spark, source_dir))


def diameter_quantiles_by_class_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count and sketch quartiles of diameter per orbit class."""
    return (profile.quantiles_by_group_approx(catalogue(spark, source_dir), "class", "diameter")
            .withColumnRenamed("n_values", "n_diameters"))


def catalogue_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty rows in id order."""
    return reports.preview(catalogue(spark, source_dir))


def largest_asteroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest bodies with running albedo statistics."""
    return reports.largest_asteroids(catalogue(spark, source_dir, prefilter=_present("diameter")))


def pha_avg_h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean H per hazard flag and ten-day epoch bucket."""
    return reports.pha_avg_h(catalogue(spark, source_dir, prefilter=_present("H")))


def neo_group_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """NEO means of diameter, albedo and q per label combination."""
    return reports.neo_group_set(catalogue(spark, source_dir))


def perh_dist(spark: SparkSession, source_dir: str, min_diameter: float = 1000.0,
              max_q: float = 0.5) -> DataFrame:
    """Large bodies close to the Sun, counted per class."""
    scan = (F.col("diameter") > min_diameter) & (F.col("q") < max_q)
    return reports.perh_dist(catalogue(spark, source_dir, prefilter=scan), min_diameter, max_q)


def hazardous_asteroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Potentially hazardous bodies, closest orbit first."""
    return reports.hazardous_asteroids(catalogue(spark, source_dir))


def close_hazardous_asteroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """NEOs by days between orbit epoch and the reference day."""
    return reports.close_hazardous_asteroids(catalogue(spark, source_dir))


def neo_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentages of NEO and other rows."""
    return reports.neo_share(catalogue(spark, source_dir))


def cleaning_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total rows next to the rows the classification cleaning keeps."""
    return reports.cleaning_loss(catalogue(spark, source_dir))


def class_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean H and largest diameter per class."""
    return reports.class_summary(catalogue(spark, source_dir))


def trailing_albedo_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class, mean and deviation of albedo over each body and the nine next larger."""
    rows = catalogue(spark, source_dir, prefilter=_present("diameter")).filter(F.col("diameter").isNotNull())
    return trailing_stats(rows, "albedo", size_order(), partition_by=["class"],
                          columns=["class", "id", "diameter", "albedo"])


def trailing_albedo_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """As by class, over the whole catalogue, without a single-partition window."""
    rows = catalogue(spark, source_dir, prefilter=_present("diameter")).filter(F.col("diameter").isNotNull())
    return trailing_stats(rows, "albedo", size_order(), columns=["id", "diameter", "albedo"])


def _profile_sql() -> str:
    """Reference SQL of the exact catalogue profile, built from the declared schema."""
    from orbitlens.schemas import CATALOGUE_SCHEMA
    from pyspark.sql import types as T
    numeric = [f.name for f in CATALOGUE_SCHEMA.fields
               if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))]
    parts = []
    for f in CATALOGUE_SCHEMA.fields:
        c = f'"{f.name}"'
        if f.name in numeric:
            stats = (f"avg(CAST({c} AS DOUBLE)), stddev_samp(CAST({c} AS DOUBLE)), "
                     f"min(CAST({c} AS DOUBLE)), max(CAST({c} AS DOUBLE))")
        else:
            stats = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
        parts.append(f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                     f"count(*) AS n_rows, count(*) - count({c}) AS n_null, {stats} FROM cat")
    stats_sql = " UNION ALL ".join(parts)
    casts = ", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in numeric)
    return f"""
long AS (UNPIVOT (SELECT {casts} FROM cat) ON COLUMNS(*) INTO NAME column_name VALUE value),
ranked AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rn,
                  count(*) OVER (PARTITION BY column_name) AS n FROM long),
quartiles AS (SELECT column_name, max(value) FILTER (WHERE rn = ceil(0.25 * n)) AS q1,
                     max(value) FILTER (WHERE rn = ceil(0.5 * n)) AS median,
                     max(value) FILTER (WHERE rn = ceil(0.75 * n)) AS q3 FROM ranked GROUP BY 1),
stats(column_name, data_type, n_rows, n_null, mean, stddev, min, max) AS ({stats_sql})
SELECT s.column_name, data_type, n_rows, n_null, mean, stddev, min, q1, median, q3, max
FROM stats s LEFT JOIN quartiles q USING (column_name)"""


COLUMN_PROFILE_SQL = _profile_sql()


def neo_class_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class code, rows whose NEO flag contradicts the class."""
    classes = read_orbit_classes(spark, table_path(source_dir, ORBIT_CLASSES))
    return quality.neo_class_consistency(catalogue(spark, source_dir), classes)


def orbit_class_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class code: rows, bodies, NEOs, PHAs and mean orbital elements."""
    classes = read_orbit_classes(spark, table_path(source_dir, ORBIT_CLASSES))
    return quality.orbit_class_summary(catalogue(spark, source_dir), classes)


def diameter_unit_repair(spark: SparkSession, source_dir: str, sink=None) -> DataFrame:
    """The catalogue in one unit as ``catalogue_repaired``, the changed rows with their old values as ``repairs``."""
    sink = _sink(spark, sink, "diameter_unit_repair")
    repaired = solutions.repaired_diameters(catalogue(spark, source_dir))
    values = {"repaired_diameter": "diameter", "repaired_sigma": "diameter_sigma"}
    sink.write(repaired.drop("in_metres", *values.values()).withColumnsRenamed(values), "catalogue_repaired")
    sink.write(repaired.filter("in_metres").select("id", *values.values(), *values), "repairs")
    return repaired.filter("diameter is not null").select("id", "diameter", "in_metres", *values)


def catalogue_solution_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """From which epoch to which each orbit solution of a body held, and what it changed."""
    return solutions.solution_history(catalogue(spark, source_dir))


def catalogue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, bodies and hazardous bodies per class, brightness and size, with all subtotals."""
    return solutions.catalogue_cube(catalogue(spark, source_dir))


def orbit_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Families of bodies on similar orbits, as many as the catalogue holds."""
    return families.orbit_families(catalogue(spark, source_dir))
