"""Daily distinct order and customer counts, stored as HyperLogLog sketches so late records can be merged in."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.functions.times import utc_date
from lateflow.operators.layout import filter_not_null
from lateflow.sources.keyed_table import KeyedTable
from lateflow.sources.paths import Location
from lateflow.sources.tables import BatchKey

# 2^14 registers: about 8 KB per sketch, for a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_SKETCH_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


class DailySummaries:
    """A table with one summary row per UTC event date."""

    def __init__(self, spark: SparkSession, path: Location):
        self.table = KeyedTable(spark, path, ["event_date"])

    def absorb(self, orders: DataFrame, batch_key: BatchKey | None = None) -> None:
        """Incrementally merge ``orders`` into the daily summaries, without rereading earlier orders."""
        summaries = (
            filter_not_null(orders, "event_ts")
            .groupBy(utc_date("event_ts").alias("event_date"))
            .agg(
                F.count("*").alias("row_count"),
                *(
                    _build_hll_sketch(c).alias(name)
                    for name, c in _SKETCH_COLUMNS.items()
                ),
            )
        )
        if self.table.exists():
            summaries = (
                summaries.withColumn("changed", F.lit(True))
                .unionByName(self.table.read(), allowMissingColumns=True)
                .groupBy("event_date")
                .agg(*_rollup_measures(), F.bool_or("changed").alias("changed"))
                .filter("changed")
                .drop("changed")
            )
        self.table.upsert(summaries, batch_key)

    def estimates(self) -> DataFrame:
        """Return exact row counts and approximate distinct counts per day (scope ``day``) and overall (``all``)."""
        return (
            self.table.read()
            .rollup("event_date")
            .agg(*_rollup_measures())
            .select(
                F.when(F.col("event_date").isNull(), "all")
                .otherwise("day")
                .alias("scope"),
                "event_date",
                "row_count",
                *(
                    F.hll_sketch_estimate(name).alias(f"approx_{name}")
                    for name in _SKETCH_COLUMNS
                ),
            )
        )


def _build_hll_sketch(column: str) -> Column:
    # Hash ids first because sketches ignore the empty string, which is a valid id here.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )


def _rollup_measures() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    ]
