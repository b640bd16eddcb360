"""SQL surface: published warehouse tables as named views, and parameterised
SQL with bound values (never spliced into the query text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..sources.files import read_published
from .warehouse import TABLE_NAMES


def register_views(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """Register the nine published tables as temporary views under their
    report names (DimDepartment ... FactReview)."""
    views = {}
    for table, view in TABLE_NAMES.items():
        df = read_published(spark, warehouse_dir, table)
        df.createOrReplaceTempView(view)
        views[view] = df
    return views


def run_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) bound by Spark; DECIMAL
    results (sums and averages) come back as double."""
    df = spark.sql(query, args=args or {})
    return df.select(*[F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType)
                       else F.col(f.name) for f in df.schema.fields])


def view_row_counts(spark: SparkSession) -> DataFrame:
    """Row count of every registered warehouse view, through SQL."""
    parts = [f"SELECT '{view}' AS view_name, COUNT(*) AS row_count FROM {view}" for view in TABLE_NAMES.values()]
    return spark.sql(" UNION ALL ".join(parts))
