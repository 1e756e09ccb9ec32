"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ..session import FREED_SHUFFLES, ensure_checkpoint_dir, settings

#: For queries whose rows are stored: they leave no shuffle files and hand texts to Python in batches of 4 MB, not of 10,000 rows.
_SPARING = FREED_SHUFFLES | {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def _write(df: DataFrame, options: dict[str, str]) -> tuple[DataFrame, str]:
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.options(**options).mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later stages then start from the stored rows: they neither compute ``df``
    again nor depend on files that a lost executor held.
    """
    return _write(df, {})[0]


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``written`` with options for the writer, after which Spark gives up the shuffle files that led to the stored rows."""
    with settings(df.sparkSession, _SPARING):
        return _write(df, options)[0]


@contextmanager
def for_a_while(df: DataFrame, **options: str) -> Iterator[DataFrame]:
    """``stored``, but the table is deleted after the block; what follows from it must be stored by then."""
    spark = df.sparkSession
    with settings(spark, _SPARING):
        table, path = _write(df, options)
    yield table
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def text_volume(df: DataFrame, column: str = "text") -> int:
    """Bytes of text in ``df``, which the number of partitions and groups follows."""
    row = df.selectExpr(f"sum(cast(octet_length(`{column}`) as bigint)) as volume").first()
    return int(row["volume"] or 0)
