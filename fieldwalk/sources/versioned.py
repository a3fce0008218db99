"""Small commit log for tables that are replaced version by version.

Each version of a table is written to a fresh folder; only after the write
has finished is a one-line commit record appended, naming the step (batch
or epoch) and the folder.  Readers take the newest committed folder, so a
job stopped half-way leaves an uncommitted folder that nobody reads, and a
restart knows which steps are done.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "step long, folder string, through long"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"

    def new_folder(self, step: int) -> str:
        return f"{self.root}/step={step:08d}-{uuid.uuid4().hex[:12]}"

    def commit(self, step: int, folder: str, through: int | None = None) -> None:
        """Record a finished step; ``through`` says how far its input reaches, if that is a number."""
        record = self.spark.createDataFrame([(int(step), folder, through)], RECORD)
        record.coalesce(1).write.mode("append").json(self.log)

    def entries(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log):
            return None
        return self.spark.read.schema(RECORD).json(self.log)

    def through(self) -> int | None:
        """How far the input of all finished steps reaches."""
        entries = self.entries()
        return None if entries is None else entries.agg(F.max("through")).first()[0]

    def last(self) -> tuple[int, str] | None:
        entries = self.entries()
        if entries is None:
            return None
        row = entries.agg(F.max(F.struct("step", "folder")).alias("m")).first()["m"]
        return None if row is None else (int(row["step"]), row["folder"])

    def done(self, step: int) -> bool:
        entries = self.entries()
        return entries is not None and entries.where(F.col("step") == step).limit(1).count() > 0
