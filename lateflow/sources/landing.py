"""The landing folder, which stores late orders as JSON files until the backfill ingests them."""

import logging
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateflow.operators.codec import decode_documents
from lateflow.schema import ORDER_SCHEMA
from lateflow.sources import file_tasks
from lateflow.sources.paths import Location, SharedPath
from lateflow.sources.scratch import force_evaluation
from lateflow.sources.tables import BatchKey

log = logging.getLogger(__name__)

FILE_COLUMNS = tuple(file_tasks.FILE_IDENTITY.names)
FILE_SCHEMA = "file_path string, file_bytes long, modified_ns long"

_INPUT_SUFFIX = ".json"
_MAX_NAME_BYTES = 255
_LEAST_FILES_PER_TASK = 250
_MOST_FILES_PER_TASK = 10_000
_NAME_BYTES_PER_LISTING_TASK = 256 << 10
_MAX_LISTING_TASKS = 64
_LEAST_MOVERS, _CORES_PER_MOVER = 2, 4


def in_subfolder() -> Column:
    """Check whether ``file_path`` is in a subfolder of the landing folder."""
    return F.col("file_path").contains("/")


def is_input_file() -> Column:
    """Check whether ``file_path`` is a backfill input: a top-level file ending in lowercase ``.json``."""
    return F.col("file_path").endswith(_INPUT_SUFFIX) & ~in_subfolder()


@cache
def is_restorable() -> Column:
    """Check whether ``file_path`` is a valid, normalized path in the folder, unlike ``../x``, ``./x`` or ``a//x``."""

    def is_valid_segment(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & ~segment.contains("\0")
            & (F.octet_length(segment) <= _MAX_NAME_BYTES)
        )

    return F.forall(F.split("file_path", "/"), is_valid_segment)


class LandingFolder:
    """A landing folder whose files are listed, read, written and moved on the executors."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.root = SharedPath(spark, path)

    def all_files(self, suffix: str = "") -> DataFrame:
        """Recursively list the path, size and modification time of every file that ends in ``suffix``."""
        return _list_files(self.root, recursive=True, suffix=suffix)

    def waiting_files(self) -> DataFrame:
        """List the path, size and modification time of pending input files, including unreadable ones."""
        return _list_files(self.root, recursive=False, suffix=_INPUT_SUFFIX)

    def read_files(self, files: DataFrame, file_count: int | None = None) -> DataFrame:
        """Add each file's ``content``, or null if unreadable. If given, ``file_count`` determines the task count."""
        reader = partial(file_tasks.read_files, str(self.root))
        return _repartition_by_file_count(
            files.select(*FILE_COLUMNS), file_count
        ).mapInArrow(reader, f"{FILE_SCHEMA}, content binary")

    def read_records(self, schema: StructType = ORDER_SCHEMA) -> DataFrame:
        """Parse the pending files into orders, each with its ``file_path`` and ``record_no``."""
        return decode_documents(
            self.read_files(self.waiting_files()).select("file_path", "content"), schema
        )

    def move_files(self, files: DataFrame, target: SharedPath) -> DataFrame:
        """Lazily move ``files`` to ``target``, preserving their names, and add a ``moved`` column.

        On a mounted filesystem, each host serializes renames with a lock, and contention slows the task
        that holds it. Parallelism is therefore limited to a fraction of the cores in that case.
        """
        if self.root.scheme == "file":
            files = files.coalesce(
                max(
                    _LEAST_MOVERS,
                    self.spark.sparkContext.defaultParallelism // _CORES_PER_MOVER,
                )
            )
        return _move_files(files, F.col("file_path"), self.root, target)

    def land(self, orders: DataFrame, batch: BatchKey) -> None:
        """Write a micro-batch of orders, given as one column of JSON objects, to the folder exactly once.

        JSON array files are committed to an outbox and then moved into place. A replayed batch moves only
        the remaining files, so there are no duplicates even if the backfill has already ingested the others.
        """
        batch_label = f"{batch.writer}_{batch.number:012d}"
        documents = orders.toDF("value").mapInArrow(
            file_tasks.pack_documents, "value string"
        )
        writer = documents.write.option("maxRecordsPerFile", 1)
        outbox = (self.root / "_outbox").create_once(
            batch_label,
            lambda staging_dir: writer.text(str(staging_dir), compression="none"),
        )
        part_files = _list_files(outbox, recursive=False).filter(
            F.col("file_path").startswith("part-") & (F.col("file_bytes") > 0)
        )
        target_name = F.regexp_replace(
            "file_path",
            r"^part-(\d+)-.*-c(\d+)\.txt$",
            f"late_orders_{batch_label}_$1_$2.json",
        )
        force_evaluation(
            _move_files(
                _repartition_by_file_count(part_files), target_name, outbox, self.root
            )
        )

    def restore(self, snapshot: DataFrame) -> None:
        """Recreate files from a table of ``file_path`` and ``content``; null content produces an empty file.

        Intended for replaying a snapshot: files are written in place, so a backfill must not run on the
        folder concurrently. Paths that fail :func:`is_restorable` are skipped with a warning.
        """
        rejected = Observation()
        files = snapshot.observe(
            rejected, F.count_if(~is_restorable()).alias("paths")
        ).filter(is_restorable())
        files = files.select("file_path", F.col("content").cast("binary"))
        force_evaluation(
            files.mapInArrow(
                partial(file_tasks.write_files, str(self.root)), "file_path string"
            )
        )
        if rejected.get["paths"]:
            log.warning(
                "Refused to restore %d paths that name no file in %s",
                rejected.get["paths"],
                self.root,
            )


def _list_files(folder: SharedPath, recursive: bool, suffix: str = "") -> DataFrame:
    """List files, sharding large mounted folders across tasks because each file needs a metadata request."""
    parallelism = folder.spark.sparkContext.defaultParallelism
    num_shards = min(
        folder.size() // _NAME_BYTES_PER_LISTING_TASK + 1,
        parallelism,
        _MAX_LISTING_TASKS,
    )
    lister = partial(
        file_tasks.list_files, str(folder), recursive, num_shards, suffix=suffix
    )
    return folder.spark.range(num_shards, numPartitions=num_shards).mapInArrow(
        lister, FILE_SCHEMA
    )


def _move_files(
    files: DataFrame, target_name: Column, source: SharedPath, target: SharedPath
) -> DataFrame:
    moves = files.select(*FILE_COLUMNS, target_name.alias("target_name"))
    mover = partial(file_tasks.move_files, str(source), str(target))
    return moves.mapInArrow(mover, f"{FILE_SCHEMA}, target_name string, moved boolean")


def _repartition_by_file_count(
    files: DataFrame, file_count: int | None = None
) -> DataFrame:
    """Repartition based on file count, since AQE would size partitions by the small path strings."""
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    if file_count is not None:
        task_waves = file_count // (num_partitions * _MOST_FILES_PER_TASK) + 1
        num_partitions = min(
            num_partitions * task_waves, file_count // _LEAST_FILES_PER_TASK + 1
        )
    return files.repartition(num_partitions, "file_path")
