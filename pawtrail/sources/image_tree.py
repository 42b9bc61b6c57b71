"""A file-tree sink: one file per row, written by executors.

Spark's ``image`` and ``binaryFile`` sources cannot write, so files are
written from an Arrow-batched map. Each row carries ``relative_path`` and
``content``; the file is written as ``<root>/<relative_path>``. Folders are
created as needed. Every file is first written under a unique hidden name in
its folder and then renamed over the target, so a retried or speculative task
leaves whole files only and a rerun replaces them. An I/O error fails the task.

The map yields each row without its bytes, so one pass over the input both
writes the tree and produces its manifest (write the manifest to run it).

The root must be a file-system path that all executors see (a shared mount).
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame


def _write_file(root: str, relative_path: str, content: bytes) -> None:
    target = os.path.join(root, relative_path)
    folder, name = os.path.split(target)
    os.makedirs(folder, exist_ok=True)
    staging = os.path.join(folder, f".{uuid.uuid4().hex}.{len(name)}.part")
    with open(staging, "wb") as out:
        out.write(content)
    os.replace(staging, target)


def written_files(rows: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``<root>/<relative_path>``; the rows without ``content``.

    Lazy like any transformation: the files are written when the result is
    computed, so compute it once (e.g. by writing it as the manifest).
    Recomputing rewrites the same files, which is harmless.
    """
    kept = [f for f in rows.schema.fields if f.name != "content"]
    names = [f.name for f in kept]

    def write_batches(batches):
        for batch in batches:
            # One file at a time leaves Arrow's memory.
            for rel, blob in zip(batch.column("relative_path"), batch.column("content")):
                _write_file(root, rel.as_py(), blob.as_py())
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names], names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(write_batches, schema)
