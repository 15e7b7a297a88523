"""Run this package's Python steps in Spark tasks, and keep intermediate tables safe."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar, copy_context
from functools import wraps
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatwise.frames import fits_broadcast
from seatwise.llm.ragged import Ragged
from seatwise.sources.files import Files
from seatwise.sources.scratch import new_scratch_folder, get_checkpoint_folder

# Text that a task works on at a time; its temporary arrays then stay in the processor's cache.
CHUNK_BYTES = 1 << 18

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped, _shipping = WeakSet(), Lock()
_scratch_dir: ContextVar[str | None] = ContextVar("workshop", default=None)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    package = Path(__file__).parents[1]
    with _shipping:
        # A library that is no folder came as an archive, which Spark has handed out already.
        if spark.sparkContext in _shipped or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        file = f"{new_scratch_folder(spark, 'library')}.zip"
        Files(spark).create_once(file, content.getvalue())
        spark.sparkContext.addPyFile(Files(spark).qualified(file))
        _shipped.add(spark.sparkContext)


def map_batches(
    frame: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """``frame.mapInArrow`` for a step that uses this library."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        # The worker lives on, and would otherwise hold on to the most that it ever needed.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    ship_library(frame.sparkSession)
    return frame.mapInArrow(run, schema)


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Consecutive rows with about ``size`` bytes of ``text``, and those bytes, null as empty."""
    for batch in batches:
        done = 0
        for texts in Ragged.from_binary(batch["text"]).chunks(size):
            yield batch.slice(done, len(texts)), texts
            done += len(texts)


def map_texts(
    docs: DataFrame,
    compute: Callable[[Ragged], Sequence],
    columns: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One row per row of ``docs``: its ``keep`` columns, then ``columns`` (in DDL).

    ``compute`` gets the UTF-8 bytes of several texts, null as empty, and returns one array per
    new column. A new column takes the place of a kept one with its name.
    """
    added = StructType.fromDDL(columns)
    keep = [name for name in keep if name.lower() not in added.names]
    names = [*keep, *added.names]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            yield pa.record_batch([*rows.select(keep).columns, *compute(texts)], names)

    inputs = docs.select(*dict.fromkeys([*keep, "text"]))
    return map_batches(inputs, step, StructType([*docs.select(*keep).schema, *added]))


def checkpoint_to_storage(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, so that lost executors lose nothing.

    The shuffle files behind it are freed at once. A join with the result can be split by
    adaptive execution where a key is hot, which a join with an aggregate cannot.
    """
    spark = frame.sparkSession
    workshop = _scratch_dir.get()
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    folder = (
        f"{workshop}/{purpose}-{uuid4().hex}"
        if workshop
        else new_scratch_folder(spark, purpose)
    )
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(frame.schema).parquet(folder)


def leaving_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Give an operator a temporary folder for the tables that it stores on the way."""

    @wraps(operator)
    def run(docs: DataFrame, *arguments, **options) -> DataFrame:
        spark, inside = docs.sparkSession, copy_context()
        with Files(spark).temporary_folder(get_checkpoint_folder(spark)) as folder:
            inside.run(_scratch_dir.set, folder)
            return checkpoint_to_storage(
                inside.run(operator, docs, *arguments, **options), operator.__name__
            )

    return run


def join_text_metadata(
    texts: DataFrame, facts: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join wide rows with narrow facts, which are stored and measured first.

    While the facts are small enough to broadcast, the texts stay where they are. Beyond that both
    are shuffled, and adaptive execution splits any hot key.
    """
    facts = checkpoint_to_storage(facts, "facts")
    return texts.join(F.broadcast(facts) if fits_broadcast(facts) else facts, keys, how)


def doc_id() -> Column:
    """The document's id as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """The document's text, null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def digest(text: Column) -> Column:
    """The SHA-256 of a text, as 32 bytes."""
    return F.unhex(F.sha2(text, 256)).alias("digest")


def row_key() -> Column:
    """What a result is joined back on: equal for repeated rows only, even if the id is null."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )
