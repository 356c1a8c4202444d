"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfmargin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchTables:
    """Temporary Parquet tables, removed when the ``with`` block exits.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size statistics.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[str] = []

    def new_folder(self) -> str:
        self._written.append(path := new_folder(self._spark, "scratch"))
        return path

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize the DataFrame as a temporary Parquet table for reuse."""
        path = self.new_folder()
        # Dictionary encoding costs more than it saves on files that are read only a few times.
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression=compression
        )
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        while self._written:
            parent, _, name = self._written.pop().rpartition("/")
            Folder(self._spark, parent).remove(name)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.clear()
