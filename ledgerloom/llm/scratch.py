"""Intermediate tables in the folder all executors share, and memory of Python workers.

Multi-pass operators write what the next pass reads as Parquet below
``spark.checkpoint.dir``: it cuts the lineage, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.sources.store import shared_dir


def new_folder(df: DataFrame, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Return freed memory to the system.

    Python workers live on from one stage to the next, and the C library keeps what large arrays have
    left behind: without this, every worker stays as large as its largest task made it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
    if trim:
        trim(0)
