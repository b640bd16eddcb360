"""Text-file sources and table sinks.

CSV extracts are read into the declared schema of their table. Published tables are written as Parquet into fresh
version folders and only then made current together by adding a small
manifest file, so readers never see a half-written table and a failed run
leaves the previously published versions in place.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from . import fs
from .tables import schema_of


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files of ``table`` (header line, comma separated, ``"`` quoting, columns in table order).

    Text stays as written, white space and line breaks included; an empty field
    is NULL. A field of a whole-number column that holds no whole number is NULL
    too, and its row stays ("12.0" is 12). Quoted line breaks keep a file from
    being split, so large extracts should come as several files."""
    schema = schema_of(table)
    text = StructType([StructField(f.name, StringType()) for f in schema])
    raw = (spark.read.schema(text).option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("mode", "PERMISSIVE").csv(path))

    def typed(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return F.nullif(F.col(field.name), F.lit(""))
        if isinstance(field.dataType, IntegralType):
            number = F.col(field.name).try_cast("decimal(38,9)")
            return F.when(number == F.floor(number), number.try_cast(field.dataType))
        return F.col(field.name).try_cast(field.dataType)

    return raw.select(*[typed(f).alias(f.name) for f in schema])


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a table as CSV files with a header line each; NULL and empty text are empty fields."""
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", "").option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("maxRecordsPerFile", rows_per_file).csv(path))


def stage_table(df: DataFrame, root: str, name: str, counts: dict[str, int] | None = None) -> str:
    """Write ``df`` into a new, unpublished version folder of table ``name``;
    with ``counts``, also record the written row count (observed during the
    write, no second pass)."""
    path = new_folder(root, name)
    if counts is None:
        df.write.mode("errorifexists").parquet(path)
        return path
    seen = Observation(f"rows_{name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    counts[name] = int(seen.get["rows"])
    return path


def new_folder(root: str, name: str) -> str:
    """Path of a new version folder of table ``name``."""
    return f"{root.rstrip('/')}/{name}/v-{_stamp()}"


def _stamp() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, staged: dict[str, str]) -> None:
    """Make staged versions current, all at once, after every one of them has
    been written: a new manifest naming the folder of every table of the
    latest version is added; nothing is overwritten or deleted."""
    current = _latest_manifest(spark, root)
    current.update(staged)
    fs.write_text(spark, f"{root.rstrip('/')}/_published/{_stamp()}.json", json.dumps(current))


def _latest_manifest(spark: SparkSession, root: str) -> dict[str, str]:
    folder = f"{root.rstrip('/')}/_published"
    names = [p for p in fs.list_files(spark, folder) if p.endswith(".json")]
    if not names:
        return {}
    return json.loads(fs.read_text(spark, sorted(names)[-1]) or "{}")


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the published version of table ``name``, or None."""
    return _latest_manifest(spark, root).get(name)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no published version under {root}")
    return spark.read.parquet(*path.split(","))


def stage_beside(df: DataFrame, root: str, name: str) -> str:
    """Write rows to add to table ``name``; returns its folders with the new one, for publishing."""
    return ",".join(filter(None, [current_path(df.sparkSession, root, name), stage_table(df, root, name)]))


def stage_tables(tables: dict[str, DataFrame], root: str, parallelism: int = 4,
                 counts: dict[str, int] | None = None) -> dict[str, str]:
    """Write every table into a new, unpublished folder (several write jobs at
    once); returns the folders. With ``counts``, row counts are recorded in it."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = {name: pool.submit(stage_table, df, root, name, counts) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def write_tables(tables: dict[str, DataFrame], root: str, parallelism: int = 4,
                 counts: dict[str, int] | None = None) -> dict[str, str]:
    """Stage every table, then publish them together once all of them succeeded."""
    spark = next(iter(tables.values())).sparkSession
    staged = stage_tables(tables, root, parallelism, counts)
    publish(spark, root, staged)
    return staged
