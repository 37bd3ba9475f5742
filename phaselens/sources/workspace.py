"""The shared work folder: where reports, exports and lineage-cutting tables are written.

On a cluster it is the folder named by ``spark.checkpoint.dir`` (or set with
``SparkContext.setCheckpointDir``), which every executor can reach. Only a local session may fall back to a fresh temporary folder, and only when the
setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = "_row"

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir())
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="phaselens-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/checkpoints")
    return _LOCAL_ROOTS[key]


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the work root that no earlier call has used."""
    return f"{work_root(spark)}/phaselens/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str = "stage"):
    """Write ``df`` once as a Parquet table in a new folder under the shared work folder and
    return it read back. This computes the plan a single time (a reliable ``checkpoint()``
    computes it again to write its files), cuts the lineage, and survives executor loss."""
    spark = df.sparkSession
    path = new_folder(spark, f"stage/{label}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a column ``_row`` that is unique and the same in every scan: the file and the
    position in it. What is not plainly a stored Parquet table is written first."""
    relation = df._jdf.queryExecution().analyzed()
    stored = relation.nodeName() == "LogicalRelation" and "parquet" in relation.simpleString(5).lower()
    table = df if stored else materialize(df, "keyed-rows")
    return table.withColumn(ROW_KEY, F.concat_ws(":", "_metadata.row_index", "_metadata.file_path"))
