"""Reading the raw ("bronze") source tables.

A source folder holds one file per entity, either Parquet or CSV with a
header. CSV is read with every column as text and **no schema inference**:
inference costs a full extra pass over the files, and it is unstable (a column
of clock times becomes a timestamp on the day of the run). Typing happens
afterwards, by name, in :mod:`paddock.plans.silver`; only columns that are not
declared there are typed by their values.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalar import MISSING_TOKEN

# The twelve entities that every source folder is expected to hold, under the
# silver name they are stored as.
SOURCE_TABLES = (
    "status",
    "circuits",
    "constructors",
    "drivers",
    "races",
    "results",
    "sprint_results",
    "qualifying",
    "lap_times",
    "pit_stops",
    "driver_standings",
    "constructor_standings",
)

# Entities a full source folder also holds; they are read when present.
OPTIONAL_TABLES = ("seasons", "constructor_results")

# Formats of source files, in the order they are looked for.
SOURCE_FORMATS = ("parquet", "csv")

# Entities whose file may carry another name; tried in this order.
FILE_NAMES = {"status": ("statuses", "status")}


def source_path(source_dir: str, file_name: str, fmt: str) -> str:
    return f"{source_dir.rstrip('/')}/{file_name}.{fmt}"


def read_csv(spark: SparkSession, path: str, null_token: str | None = MISSING_TOKEN,
             infer_schema: bool = False, multi_line: bool = True) -> DataFrame:
    """Read a CSV file, or a folder of them, with a header.

    By default every column is text and typing is left to the silver specs.
    ``null_token`` is the text the files use for a missing value; the reader
    turns it into NULL, while empty and blank fields stay text. With
    ``infer_schema`` Spark samples the values to choose column types (an extra
    pass over the files); a column holding the token then stays text unless
    ``null_token`` is given.

    Quoted values may hold line breaks, so each file is read by one task. Where none
    does, ``multi_line=False`` lets Spark split large files.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", infer_schema)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
    )
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    return reader.csv(path)


# Numbers in text that can be typed without losing anything (no leading zeros, no plus sign).
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)$"
DECIMAL_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE]-?[0-9]+)?$"


def type_by_values(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """``df`` with those text ``columns`` as numbers that hold nothing else, found in one pass.

    Whole numbers become int, or bigint if any needs it, and decimals double. Columns
    without values stay text.
    """
    if not columns:
        return df
    text = {c: F.col(f"`{c}`") for c in columns}

    def fits(c: str, pattern: str, target: str):
        # NULL where the text is NULL, so that missing values do not count
        return F.bool_and(F.when(text[c].isNotNull(), text[c].rlike(pattern) & text[c].try_cast(target).isNotNull()))

    shapes = (("int", WHOLE_NUMBER), ("bigint", WHOLE_NUMBER), ("double", DECIMAL_NUMBER))
    found = df.agg(*[
        F.coalesce(*[F.when(fits(c, pattern, target), target) for target, pattern in shapes], F.lit("string")).alias(c)
        for c in columns
    ]).first().asDict()
    return df.select(*[F.col(f"`{c}`").cast(found.get(c, "string")).alias(c) for c in df.columns])


def read_source(spark: SparkSession, source_dir: str, table: str, fmt: str | None = None,
                declared: Collection[str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read one bronze entity from ``source_dir``. With ``declared``, the columns of a CSV
    file that are not among these names are typed by their values. Without ``multi_line``, large CSV
    files are split; no value may then hold a line break.

    ``table`` is the silver name; alternative file names are tried in turn. Without
    ``fmt``, a Parquet file is read if there is one, else a CSV file. Only a file that
    does not exist counts as missing; one that cannot be read is an error.
    """
    last_error: Exception | None = None
    for kind in (fmt,) if fmt else SOURCE_FORMATS:
        for name in FILE_NAMES.get(table, (table,)):
            path = source_path(source_dir, name, kind)
            try:
                if kind != "csv":
                    return spark.read.format(kind).load(path)
                df = read_csv(spark, path, multi_line=multi_line)
                return df if declared is None else type_by_values(df, [c for c in df.columns if c not in declared])
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                last_error = exc
    raise FileNotFoundError(f"no {fmt or 'Parquet or CSV'} source for {table!r} under {source_dir}") from last_error


def read_sources(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES,
                 fmt: str | None = None, multi_line: bool = True) -> dict[str, DataFrame]:
    """Read several bronze entities into a name -> DataFrame mapping (lazily)."""
    return {t: read_source(spark, source_dir, t, fmt, multi_line=multi_line) for t in tables}


def read_all_sources(spark: SparkSession, source_dir: str, fmt: str | None = None,
                     multi_line: bool = True) -> dict[str, DataFrame]:
    """Every required entity, plus the optional ones whose files exist."""
    frames = read_sources(spark, source_dir, SOURCE_TABLES, fmt, multi_line)
    for table in OPTIONAL_TABLES:
        try:
            frames[table] = read_source(spark, source_dir, table, fmt, multi_line=multi_line)
        except FileNotFoundError:
            continue
    return frames
