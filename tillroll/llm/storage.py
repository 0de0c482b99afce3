"""Intermediate tables kept in the cluster's shared folder."""

import tempfile

from tillroll.session import work_folder


def stored(df, name):
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read
    back: later steps start from files that survive lost executors.  A local
    session without that setting gets a new temporary folder."""
    spark = df.sparkSession
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
