"""Training sequences as Arrow stream files that are read in place.

All documents' token ids follow each other in ascending order of ``doc_id`` and
are cut into sequences of equal length.  A part file holds one range of
documents as record batches of two fixed-size-list columns: ``ids``, and
``mask``, which is false behind the last document.  As every row has the same
width, a token's place follows from its number, so a memory-mapped file gives
any sequence without reading or copying the others.  A second stream beside
each part lists where its documents start.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationrank.llm.storage import new_folder, one_task_each, open_folder, stored
from stationrank.llm.token_ids import text_encoder

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
PARTS = "part string, first_doc long, n_docs long, n_tokens long"
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


class _PartWriter:
    """Writes one part file and its index; ids wait until a whole batch is there."""

    def __init__(self, folder: str, length: int):
        self.name, self.length = uuid.uuid4().hex, length
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self._files = [system.open_output_stream(f"{path}/{self.name}{end}") for end in (".arrows", ".docs.arrows")]
        self._ids = pa.ipc.new_stream(self._files[0], _schema(length))
        self._index = pa.ipc.new_stream(self._files[1], _INDEX)
        self._waiting: list[np.ndarray] = []
        self._rows: list[tuple[int, int, int]] = []
        self._count = self.first = None
        self.n_docs = self.n_tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.first = doc_id if self.first is None else self.first
        self._rows.append((doc_id, self.n_tokens, len(ids)))
        self._waiting.append(ids)
        self.n_docs, self.n_tokens = self.n_docs + 1, self.n_tokens + len(ids)
        self._count = (self._count or 0) + len(ids)
        if self._count >= self.length * SEQUENCES_PER_BATCH:
            self._flush()

    def _flush(self, last: bool = False) -> None:
        ids, size = np.concatenate([*self._waiting, np.zeros(0, "<u2")]), self.length * SEQUENCES_PER_BATCH
        whole = len(ids) - len(ids) % size
        for start in range(0, whole, size):
            self._write(ids[start : start + size], size)
        self._waiting, self._count = [ids[whole:]], len(ids) - whole
        if last and self._count:
            self._write(ids[whole:], self._count)
        if self._rows:
            self._index.write_batch(pa.record_batch([pa.array(c, pa.int64()) for c in zip(*self._rows)], schema=_INDEX))
            self._rows = []

    def _write(self, ids: np.ndarray, real: int) -> None:
        size = -(-len(ids) // self.length) * self.length
        mask = np.arange(size) < real
        ids = np.concatenate([ids, np.zeros(size - len(ids), "<u2")])
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self._ids.write_batch(pa.record_batch(columns, schema=_schema(self.length)))

    def close(self) -> tuple[str, int | None, int, int]:
        self._flush(last=True)
        for x in (self._ids, self._index, *self._files):
            x.close()
        return self.name, self.first, self.n_docs, self.n_tokens


class SequencePart:
    """One part file, memory-mapped if it is local; slices of ids are views of the file where they can be."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        local = system.type_name == "local"
        opened = [pa.memory_map(f) if local else system.open_input_file(f) for f in (f"{path}/{name}.arrows", f"{path}/{name}.docs.arrows")]
        self._sequences = pa.ipc.open_stream(opened[0])
        self.length = self._sequences.schema.field("ids").type.list_size
        self._batches = self._sequences.read_all().to_batches()
        self._flat = [b.column("ids").flatten().to_numpy() for b in self._batches]
        self.documents = pa.ipc.open_stream(opened[1])

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch, row = self._batches[number // SEQUENCES_PER_BATCH], number % SEQUENCES_PER_BATCH
        return tuple(batch.column(c).slice(row, 1).flatten().to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask"))

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the part on."""
        size, found = self.length * SEQUENCES_PER_BATCH, []
        while count:
            piece = self._flat[start // size][start % size :][:count]
            found.append(piece)
            start, count = start + len(piece), count - len(piece)
        return found[0] if len(found) == 1 else np.concatenate([*found, np.zeros(0, "<u2")])


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Writes all documents' ids, each with ``end_id`` behind it, and returns the parts in order.

    The result has a row per part file: its name, first document, sizes and
    ``start``, the number of ids before it.  A null text is empty and so has the
    end id alone; documents that share a ``doc_id`` stay neighbours.  A task that
    runs again writes new files, and only files of finished tasks are listed.
    Ids must be below 65,536.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = text_encoder(tokenizer), None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer = writer or _PartWriter(folder, length)
                ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                if len(ids) and ids.max() > 65_535:
                    raise ValueError("this file format holds ids below 65,536")
                writer.add(doc_id, np.append(ids, end_id).astype("<u2"))
        if writer:
            row = writer.close()
            yield pa.record_batch([pa.array([x]) for x in row[:1]] + [pa.array([x], pa.int64()) for x in row[1:]], names=["part", "first_doc", "n_docs", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, PARTS)
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(parts, "parts").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(parts: DataFrame, folder: str) -> DataFrame:
    """Every document of the given parts: its place among all ids, its size and the checksum of its ids.

    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = SequencePart(folder, name)
                for docs in part.documents:
                    starts, sizes = docs.column("start").to_numpy(), docs.column("n_tokens").to_numpy()
                    sums = [zlib.crc32(part.tokens(s, n).astype("<u4")) for s, n in zip(starts.tolist(), sizes.tolist())]
                    yield pa.record_batch([docs.column("doc_id"), pa.array(starts + first), docs.column("n_tokens"), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    files = one_task_each(parts.select("part", "start"))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def round_trip(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Writes ``docs`` to a new folder and returns what the files hold of each document."""
    folder = new_folder(docs.sparkSession, "sequences")
    return read_documents(write_sequences(docs, folder, tokenizer, end_id), folder)
