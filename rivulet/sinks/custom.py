"""User-supplied writers with open, per-row and close hooks, run once per partition.

A writer follows Spark's ``ForeachWriter`` protocol: ``open(partition_id,
epoch_id)`` returns whether to process the partition, ``process(row)`` is called
per row and ``close(error)`` always runs, with the exception if one occurred.
The same object serves ``foreachPartition`` on tables and ``writeStream.foreach``
on streams.
"""

from __future__ import annotations

import json
import time
import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row


def run_writer(df: DataFrame, writer_factory, epoch_id: int | None = None) -> None:
    """Hand every partition of ``df`` to a fresh writer from ``writer_factory``.

    All attempts of a task see one ``epoch_id``. It defaults to the time of the call,
    so that each call has its own.

    Rows reach Python as Arrow batches (``mapInArrow``) and are handed to the
    writer one by one as ``Row`` objects of plain Python values; ``close`` runs
    even when a hook fails.
    """

    epoch_id = time.time_ns() if epoch_id is None else epoch_id

    def each_partition(batches):
        writer = writer_factory()
        pid = TaskContext.get().partitionId()
        error = None
        try:
            if writer.open(pid, epoch_id):
                for batch in batches:
                    for record in batch.to_pylist():
                        writer.process(Row(**record))
        except Exception as exc:
            error = exc
            raise
        finally:
            writer.close(error)
        yield pa.RecordBatch.from_pydict({"rows": pa.array([], pa.int64())})

    df.mapInArrow(each_partition, "rows BIGINT").write.format("noop").mode("overwrite").save()


class JsonLinesWriter:
    """Writes each partition's rows as JSON lines into its own file under a folder.

    The folder is a URI with a scheme that Arrow understands (local, HDFS, object
    stores); ``session.qualified`` gives the one that Spark means by a path. A file
    is written under a temporary name and renamed on a clean close, so a failed task
    leaves no partial file. Its final name is made of epoch and partition: a task
    that runs again finds its rows in place and adds none.
    """

    def __init__(self, folder: str):
        if "://" not in folder:
            raise ValueError(f"the folder needs a scheme, such as file:// or hdfs://: {folder}")
        self.folder = folder
        self.fs = None
        self.stream = None
        self.tmp = None
        self.final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs

        self.fs, root = fs.FileSystem.from_uri(self.folder)
        self.fs.create_dir(root, recursive=True)
        name = f"part-{epoch_id:05d}-{partition_id:05d}.jsonl"
        self.final = f"{root}/{name}"
        if self._written():
            return False
        self.tmp = f"{root}/.{name}.{uuid.uuid4().hex[:8]}.inprogress"
        self.stream = self.fs.open_output_stream(self.tmp)
        return True

    def _written(self) -> bool:
        return self.fs.get_file_info(self.final).is_file

    def process(self, row) -> None:
        self.stream.write((json.dumps(row.asDict(), default=str) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self.stream is None:
            return
        self.stream.close()
        self.stream = None
        if error is None and not self._written():
            self.fs.move(self.tmp, self.final)
        else:
            self.fs.delete_file(self.tmp)
