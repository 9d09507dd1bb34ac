"""Reading the text tables and staging intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from daybatch.session import shared_work_dir
from daybatch.sinks.storage import remove_own_dir
from daybatch.sources.tables import table_path


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# The tables staged within each open block of short_lived_tables, innermost last.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within this block at its end, so that steps that are done hold no
    disk.  A table staged with ``keep`` stays until the end of the block around this one, or for
    good if there is none."""
    paths: list[str] = []
    outer = _blocks.set((*_blocks.get(), paths))
    try:
        yield
    finally:
        _blocks.reset(outer)
        for path in paths:
            remove_own_dir(spark, path)


def staged(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and read it back: later steps use the rows without
    computing them again, and a lost executor loses none of them."""
    path = shared_work_dir(df.sparkSession, name)
    blocks = _blocks.get()[:-1] if keep else _blocks.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
