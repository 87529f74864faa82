"""An isolated pipeline deployment, seeded from a dataset."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from lateflow.functions.times import time_bucket
from lateflow.sources.datasets import input_path, load, load_for_parsing
from lateflow.sources.landing import LandingFolder
from lateflow.sources.order_table import OrderTable
from lateflow.sources.scratch import create_scratch_folder
from lateflow.sources.sizes import repartition_small_input
from lateflow.streaming.consumer import AGGREGATE, RAW
from lateflow.streaming.replay import HALF_DAY, Replay


class Workspace:
    """The jobs' working directories, initially empty and located in a new scratch folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = create_scratch_folder(spark)
        self.table_dir = self.root / RAW
        self.aggregate_dir = self.root / AGGREGATE
        self.output_dir = self.root / "output"
        self.topic_dir = self.root / "topic"
        self.landing_dir = self.root / "landing"
        self.archive_dir = self.root / "archive"
        self.checkpoint_dir = self.root / "checkpoints"
        self.table = OrderTable(spark, self.table_dir)
        self.landing = LandingFolder(spark, self.landing_dir)

    def with_stored_orders(self) -> "Workspace":
        """Initialize the order table from the dataset's ``raw_orders``."""
        self.table.adopt(input_path(self.data_dir, "raw_orders"))
        return self

    def with_landed_files(self) -> "Workspace":
        """Populate the landing folder with the dataset's ``landing_files``."""
        self.landing.restore(
            load_for_parsing(self.spark, self.data_dir, "landing_files")
        )
        return self

    def file_deliveries(self, delivery: Column) -> Iterator[DataFrame]:
        """Stage ``landing_files`` partitioned by ``delivery`` number and yield each partition in ascending order."""
        files = load(self.spark, self.data_dir, "landing_files")
        staging_dir = self.root / "deliveries"
        files.withColumn("delivery", delivery).write.parquet(
            str(staging_dir), partitionBy="delivery"
        )
        name_parts = (name.partition("=") for name in staging_dir.child_names())
        for delivery_id in sorted(
            int(value) for key, _, value in name_parts if key == "delivery"
        ):
            partition_dir = staging_dir / f"delivery={delivery_id}"
            yield repartition_small_input(
                self.spark.read.schema(files.schema).parquet(str(partition_dir)),
                partition_dir.total_bytes(),
            )

    def replay(self, delivery: Column | None = None) -> Replay:
        """Prepare a replay of the dataset's ``order_messages``, batched by UTC half-day by default."""
        messages = load(self.spark, self.data_dir, "order_messages")
        return Replay(
            messages,
            time_bucket("broker_ts", HALF_DAY) if delivery is None else delivery,
            self.topic_dir,
        )

    def output(self) -> DataFrame:
        """Read the rows that a stream has appended to the output folder."""
        return self.spark.read.parquet(str(self.output_dir))
