"""Token ids in binary record files, with an index of offsets for shuffled reads.

A record file holds, for each document in ascending order of id::

    length of the body   8 bytes, little-endian
    its masked checksum  4 bytes
    body                 document id (8 bytes), then the token ids
    its masked checksum  4 bytes

A checksum is the body's CRC-32, rotated by 15 bits and shifted by a constant,
so that a checksum stored inside a body doesn't weaken the outer one. The index
file beside it holds a pair of 8-byte integers for each record: document id and
offset. A table of files (``path, first_id, records, tokens, start, width``)
puts the files in order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.config import new_run_dir
from claimflow.llm.tables import stored
from claimflow.llm.tokens import encoder
from claimflow.llm.words import pieces

_HEAD, _SUM, _ID = 12, 4, 8  # bytes of a length and its checksum, of a checksum, of a document id
_FILES = "path string, first_id long, number int, records long, tokens long, width int"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"


def masked_checksum(data: bytes) -> int:
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    size = len(body).to_bytes(8, "little")
    return b"".join((size, masked_checksum(size).to_bytes(_SUM, "little"), body, masked_checksum(body).to_bytes(_SUM, "little")))


def unframe(data: memoryview, offset: int) -> memoryview:
    """The body of the record at ``offset``; ValueError if a checksum doesn't match."""
    size, check = struct.unpack_from("<QI", data, offset)
    start = offset + _HEAD
    if masked_checksum(data[offset : offset + 8]) != check or start + size + _SUM > len(data):
        raise ValueError(f"damaged record length at byte {offset}")
    body = data[start : start + size]
    if masked_checksum(body) != int.from_bytes(data[start + size : start + size + _SUM], "little"):
        raise ValueError(f"damaged record at byte {offset}")
    return body


def write_records(docs: DataFrame, tokenizer: str, end_id: int, file_bytes: int = 64 << 20) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the record files.

    Documents are dealt out by ranges of ``doc_id``, so files follow each other
    in id order. A file ends after ``file_bytes``. Returns the table of files;
    ``start`` counts the tokens in all earlier files. A null text is empty; rows
    that repeat a ``doc_id`` get a record each; rows without one are left out.
    A task that runs again writes new files, and only those it reports count.
    """
    spark = docs.sparkSession
    folder = f"{new_run_dir(spark, 'llm')}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encode, index, parts, written, first_tokens, number = encoder(tokenizer), [], [], 0, 0, 0

        def finish() -> pa.RecordBatch:
            name = f"{root}/{uuid.uuid4().hex}"
            with store.open_output_stream(f"{name}.records") as out:
                for part in parts:
                    out.write(part)
            with store.open_output_stream(f"{name}.index") as out:
                out.write(np.array(index, "<i8").tobytes())
            row = {"path": f"{folder}/{name.rsplit('/', 1)[1]}", "first_id": index[0][0], "number": number, "records": len(index), "tokens": first_tokens, "width": encode.width.itemsize}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("number", pa.int32()), ("records", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]))

        end = np.array([end_id], encode.width).tobytes()
        for batch in pieces(batches):
            ids, at = encode.encode(batch.column("text"))
            for doc_id, start, stop in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                record = frame(doc_id.to_bytes(_ID, "little", signed=True) + ids[start:stop].tobytes() + end)
                index.append((doc_id, written))
                parts.append(record)
                written += len(record)
                first_tokens += stop - start + 1
                if written >= file_bytes:
                    yield finish()
                    index, parts, written, first_tokens, number = [], [], 0, 0, number + 1
        if index:
            yield finish()

    rows = docs.select("doc_id", "text").where("doc_id is not null")
    files = stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, _FILES), "files")
    # A row for each file: few, and they need one order. All files that one id fills are from one task, which numbers them.
    before = Window.orderBy("first_id", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_records(files: DataFrame) -> DataFrame:
    """Read record files back: one row per document, with all its ids and their place in the whole."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_stream(f"{path}.records") as source:
                    data = memoryview(source.read())
                with store.open_input_stream(f"{path}.index") as source:
                    index = np.frombuffer(source.read(), "<i8").reshape(-1, 2)
                start = row["start"]
                for first in range(0, len(index), 2000):
                    out: list[tuple] = []
                    for doc_id, offset in index[first : first + 2000].tolist():
                        body = unframe(data, offset)
                        if int.from_bytes(body[:_ID], "little", signed=True) != doc_id:
                            raise ValueError(f"the index of {path} names another document at byte {offset}")
                        ids = np.frombuffer(body[_ID :], f"<u{row['width']}").astype("<u4")
                        out.append((doc_id, start, len(ids), zlib.crc32(ids), ids))
                        start += len(ids)
                    doc_ids, starts, sizes, sums, ids = zip(*out, strict=True)
                    lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(ids).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (doc_ids, starts, sizes, sums)), lists], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, _DOCUMENTS)


def read_record(path: str, place: int, width: int = 2) -> tuple[int, np.ndarray]:
    """Document id and token ids of the record at ``place`` in a file, read through its index alone."""
    store, path = fs.FileSystem.from_uri(path)
    with store.open_input_file(f"{path}.index") as index, store.open_input_file(f"{path}.records") as source:
        doc_id, offset = struct.unpack("<qq", index.read_at(16, 16 * place))
        size = int.from_bytes(source.read_at(8, offset), "little")
        body = unframe(memoryview(source.read_at(_HEAD + size + _SUM, offset)), 0)
    return doc_id, np.frombuffer(body[_ID :], f"<u{width}")
