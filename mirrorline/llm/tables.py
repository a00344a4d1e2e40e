"""Reading tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_IN_BATCH = 500


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_batches(spark: SparkSession) -> None:
    """Let Python tasks get at most ``TEXTS_IN_BATCH`` rows at a time, unless the session sets a number itself.

    Spark's own limit, 10,000 rows, is meant for numbers. Of whole texts, a batch
    of that size is held several times over, by the executor and by Python.
    """
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, TEXTS_IN_BATCH)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and a result that is used twice is computed once. The files
    stay until the owner of the checkpoint folder removes them, because the
    returned DataFrame is lazy.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name
