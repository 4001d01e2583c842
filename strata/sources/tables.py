"""Reading the workload's tables from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "indicator_sources",
    "landed_lines",
    "bronze_rows",
    "bronze_manifest",
    "envelope_docs",
    "object_listing",
)


# Tables whose rows are parsed one by one (records, lines, documents).
ROW_HEAVY_TABLES = ("bronze_rows", "landed_lines", "envelope_docs")

# A session setting: deal the rows of those tables out to so many tasks where the scan has less than half as
# many.  It helps where a table is one large row group, which a single task would parse; a table of many files
# is read by many tasks anyway, and dealing it out would only shuffle it whole.  Unset, rows stay as scanned.
PARSE_TASKS = "strata.parseTasks"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``: ``<root>/<name>.parquet``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    tasks = int(spark.conf.get(PARSE_TASKS, None) or 0)
    return df.repartition(tasks) if name in ROW_HEAVY_TABLES and 2 * df.rdd.getNumPartitions() < tasks else df


@dataclass(frozen=True)
class DatasetSpec:
    """One registered dataset: where its CSV comes from and how its measure column is named."""

    dataset_name: str
    source_url: str
    measure_column: str
    measure: str
    silver_name: str
    bronze_prefix: str
    unit: str | None
    enabled: bool

    @property
    def measure_key(self) -> str:
        """The measure column as record keys are matched: lower-cased."""
        return self.measure_column.lower()


def load_registry(sources: DataFrame) -> list[DatasetSpec]:
    """Collect the dataset registry (indicator_sources) to the driver, ordered by dataset name."""
    cols = ["dataset_name", "source_url", "measure_column", "measure", "silver_name", "bronze_prefix", "unit", "enabled"]
    rows = sources.select(*cols).orderBy("dataset_name").collect()
    return [DatasetSpec(**r.asDict()) for r in rows]


def registry_frame(spark: SparkSession, registry: list[DatasetSpec]) -> DataFrame:
    """The registry as a small DataFrame, for joins and anti-joins."""
    schema = (
        "dataset_name string, source_url string, measure_column string, measure string, "
        "silver_name string, bronze_prefix string, unit string, enabled boolean"
    )
    data = [
        (s.dataset_name, s.source_url, s.measure_column, s.measure, s.silver_name, s.bronze_prefix, s.unit, s.enabled)
        for s in registry
    ]
    return spark.createDataFrame(data, schema)


def lookup_map(pairs: dict[str, str]):
    """A literal map column from a small dict; looking a key up costs no join."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
