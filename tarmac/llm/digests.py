"""Digests of groups of texts, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

NOTHING = sha256().hexdigest()


def joined_digests(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """The SHA-256 of each group's texts, joined in order: ``key``, ``sha256``.

    Texts pass through the digest one by one, so no group is ever held.  Null
    texts count as empty, and null keys as one group."""
    between = separator.encode()
    schema = StructType([rows.schema[key], StructField("sha256", StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running, kind = None, None, None
        for batch in batches:
            found, kind = [], batch.schema.field(0).type
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is not None and name == last:
                    running.update(between)
                else:
                    if running is not None:
                        found.append((last, running.hexdigest()))
                    last, running = name, sha256()
                running.update((part or "").encode())
            if found:
                yield _rows(found, kind)
        if running is not None:
            yield _rows([(last, running.hexdigest())], kind)

    def _rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], kind), pa.array([x[1] for x in found])], names=[key, "sha256"])

    ordered = rows.select(key, text, order).repartition(key).sortWithinPartitions(key, order)
    return ordered.select(key, text).mapInArrow(digest, schema)
