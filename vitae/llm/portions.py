"""A corpus in portions that several passes can go back to.

What one pass finds out about a text is often wanted where the text lies, by another pass.
Texts are therefore written once, in files of about equal size in the shared folder, and
every pass works on the list of these files.  A portion and the place of a word in it then
name a passage everywhere, and texts never have to be shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.llm.hashing import small_batches
from vitae.llm.token_files import open_folder

SIZE = 1 << 22  #: bytes of text in a portion, about


def write_portions(docs: DataFrame, folder: str, size: int = SIZE) -> DataFrame:
    """Writes ``docs``, which has a column ``text``, to one file of each task in ``folder``.

    Returns the list of portions, ``portion`` (a number) and ``path``, the file and the
    number of the row group.  Files of lost or repeated tasks aren't in the list.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, path, groups = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.parquet", 0
        store, name = open_folder(path)
        writer = None
        for table in joined_batches(batches, size):
            writer = writer or pq.ParquetWriter(name, table.schema, filesystem=store, compression="zstd", use_dictionary=False)
            writer.write_table(table, row_group_size=len(table))
            groups += 1
        if writer:
            writer.close()
        numbers, paths = [(task << 24) + i for i in range(groups)], [f"{path}#{i}" for i in range(groups)]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, "int64"), pa.array(paths, "string")], ["portion", "path"])

    store, name = open_folder(folder)
    store.create_dir(name, recursive=True)
    docs.mapInArrow(run, "portion long, path string").write.parquet(f"{folder}/list")
    return docs.sparkSession.read.parquet(f"{folder}/list")


def joined_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of about ``size`` bytes of text."""
    held, n = [], 0
    for batch in small_batches(batches, "text", size):
        held.append(batch)
        n += batch["text"].nbytes
        if n >= size:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def read_portion(path: str) -> pa.Table:
    path, _, group = path.rpartition("#")
    store, name = open_folder(path)
    with store.open_input_file(name) as file:
        return pq.ParquetFile(file).read_row_group(int(group)).combine_chunks()


def one_task_each(portions: DataFrame) -> DataFrame:
    """The same list, dealt so that every portion is a task of its own, or nearly so."""
    return portions.repartition(max(1, portions.count()))


def answer(portions: DataFrame, found: DataFrame, run: Callable[[int, str, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Applies ``run`` to the number and path of every portion and the rows of ``found`` with its number."""
    columns = [name for name in found.columns if name != "portion"]
    blank = [F.lit(None).cast(found.schema[name].dataType).alias(name) for name in columns]
    rows = found.select("portion", F.lit(None).cast("string").alias("path"), *columns)
    rows = rows.union(portions.select("portion", "path", *blank))

    def grouped(table: pa.Table) -> pa.Table:
        is_file = pa.compute.is_valid(table["path"])
        file = table.filter(is_file)
        return run(file["portion"][0].as_py(), file["path"][0].as_py(), table.filter(pa.compute.invert(is_file)))

    return rows.repartition(max(1, 2 * portions.count()), "portion").groupBy("portion").applyInArrow(grouped, schema)


def packed_by(name: str, key: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Parallel arrays as one row for each value of ``key``, as bytes in their order.

    Ascending columns are named ``..._steps`` and held as the steps between their values,
    which compress well.
    """
    order = np.argsort(key, kind="stable")
    keys, starts = np.unique(key[order], return_index=True)
    packed = {name: pa.array(keys, "int64")}
    for column, values in columns.items():
        parts = np.split(values[order], starts[1:]) if len(keys) else []
        if column.endswith("_steps"):
            parts = [np.diff(part, prepend=part.dtype.type(0)) for part in parts]
        packed[column] = pa.array([part.tobytes() for part in parts], "binary")
    return pa.table(packed)


def unpacked(table: pa.Table, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The columns of ``packed_by`` from many rows, and ``portion``, that of each value."""
    arrays = {}
    for column, kind in kinds.items():
        parts = [np.frombuffer(v, kind) for v in table[column].to_pylist()]
        if column.endswith("_steps"):
            parts = [part.cumsum(dtype=kind) for part in parts]
        arrays[column] = np.concatenate([*parts, np.empty(0, kind)])
    return arrays | {"portion": np.repeat(table["portion"].to_numpy(), [len(part) for part in parts])}
