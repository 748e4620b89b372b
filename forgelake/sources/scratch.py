"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from forgelake.errors import LakeError
from forgelake.session import is_local
from forgelake.sources import files


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise LakeError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="forgelake-"))
    return context.getCheckpointDir()


class Scratch:
    """A randomly named temporary directory under the checkpoint root.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the application ends, so that
    lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = files.join(
            checkpoint_root(spark), f"forgelake-{uuid.uuid4().hex}"
        )
        self._file_system, self._location = files.locate(spark, self._folder)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self._steps = count(1)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch directory."""
        return files.join(self._folder, name)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet to avoid recomputation, truncate lineage and give the optimizer their size."""
        return self._round_trip(rows, self._next_path())

    def save_measured(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` like :meth:`save` and also return the number of bytes written.

        Compression and dictionary encoding are disabled so that the byte count reflects the raw data size.
        """
        path = self._next_path()
        saved_df = self._round_trip(
            rows, path, {"compression": "none", "parquet.enable.dictionary": "false"}
        )
        return saved_df, files.total_bytes(self.spark, path)

    def _next_path(self) -> str:
        return self.path(f"step-{next(self._steps)}")

    def _round_trip(
        self, rows: DataFrame, path: str, options: dict[str, str] | None = None
    ) -> DataFrame:
        rows.write.options(**options or {}).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
