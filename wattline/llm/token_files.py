"""Token files: equal-length token sequences in the Arrow file format.

Each file holds record batches with these columns, one row per sequence:

ids      fixed-size list of `SEQUENCE` token ids (16 bits wide when the
         vocabulary allows it, else 32)
mask     fixed-size list of booleans, false for the padding at a file's end
doc_ids  the documents whose last token lies in this sequence
stops    the positions in this sequence just after those last tokens

Batches are stored uncompressed, so a mapped file gives any sequence and its
mask as a view, without copying. Texts follow one another without gaps.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.tables import freeze, whole_text
from wattline.llm.tokens import encoder, runs, tokenizer_path
from wattline.session import run_dir
from wattline.sources.tables import read_table

SEQUENCE = 2048
BATCH = 512
FILES = "path string, part int, n_tokens long, n_docs long"


class SequenceWriter:
    """Writes documents' ids to one file, a record batch at a time."""

    def __init__(self, path: str, wide: bool, length: int = SEQUENCE):
        self.length, self.dtype = length, np.uint32 if wide else np.uint16
        id_type = pa.uint32() if wide else pa.uint16()
        self.schema = pa.schema([
            ("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())), ("stops", pa.list_(pa.int32()))])
        store, at = fs.FileSystem.from_uri(path)
        store.create_dir(at.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(at)
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.held: list[np.ndarray] = []
        self.n_held = self.n_tokens = self.n_docs = self.written = 0
        self.ends: list[tuple[int, int | None]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append one document; it must hold at least one id."""
        self.held.append(ids.astype(self.dtype))
        self.n_held += len(ids)
        self.n_tokens += len(ids)
        self.n_docs += 1
        self.ends.append((self.n_tokens, doc_id))
        if self.n_held >= BATCH * self.length:
            self._flush(self.n_held // self.length)

    def _flush(self, rows: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, self.dtype)
        for low in range(0, rows, BATCH):
            n = min(BATCH, rows - low)
            part = ids[low * self.length:(low + n) * self.length]
            mask = np.ones(n * self.length, bool)
            mask[len(part):] = False
            part = np.concatenate([part, np.zeros(n * self.length - len(part), self.dtype)])
            docs, stops = [[] for _ in range(n)], [[] for _ in range(n)]
            done = 0
            for end, doc_id in self.ends:
                row, stop = divmod(end - self.written - 1, self.length)
                if row >= n:
                    break
                docs[row].append(doc_id)
                stops[row].append(stop + 1)
                done += 1
            del self.ends[:done]
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(part), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
                pa.array(docs, pa.list_(pa.int64())), pa.array(stops, pa.list_(pa.int32()))],
                schema=self.schema))
            self.written += n * self.length
        rest = ids[rows * self.length:]
        self.held, self.n_held = [rest], len(rest)

    def close(self) -> None:
        self._flush(-(-self.n_held // self.length))
        self.file.close()
        self.out.close()


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a token file; a local one is mapped into memory."""
    store, at = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(at) if local else store.open_input_file(at))


def read_documents(path: str) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """Each document of a file with its ids, as views of the sequences' rows."""
    reader, open_ = open_sequences(path), []
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        ids = batch["ids"].values.to_numpy()
        length, at = batch["ids"].type.list_size, 0
        for row, (docs, stops) in enumerate(zip(batch["doc_ids"].to_pylist(),
                                                batch["stops"].to_pylist())):
            for doc_id, stop in zip(docs, stops):
                yield doc_id, [*open_, ids[at:row * length + stop]]
                open_, at = [], row * length + stop
        if k + 1 < reader.num_record_batches:
            open_.append(ids[at:])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      spaced: bool) -> DataFrame:
    """Write documents (doc_id, text) in ascending doc_id order as token files.

    Returns the stored list of files: path, part (their order), n_tokens,
    n_docs. Each task writes a file of its own name, and only files of tasks
    that succeeded are listed, so a repeated task does no harm. Null texts are
    empty and hold only the end id; a null doc_id comes first; rows with equal
    ids stand next to each other.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, out = encoder(tokenizer, spaced), None
        end = np.array([end_id], np.uint32)
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for run in runs(batch):
                for doc_id, got in zip(run["doc_id"].to_pylist(), codec.encode(run["text"].to_pylist())):
                    if out is None:
                        wide = codec.tokenizer.get_vocab_size() > 1 << 16
                        out = SequenceWriter(path, wide)
                    out.add(doc_id, np.concatenate([np.frombuffer(got, "<u4"), end]))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({
                "path": [path], "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "n_tokens": [out.n_tokens], "n_docs": [out.n_docs]})

    ordered = (docs.select("doc_id", whole_text().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return freeze(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed token files back: for each document its doc_id, start (ids
    of all documents before it), n_tokens and the crc32 of its ids as
    little-endian 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, parts in read_documents(path):
                    crc = n = 0
                    for part in parts:
                        crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                        n += len(part)
                    rows.append((doc_id, start, n, crc))
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as byte-level token files, each closed by id 0, and
    return what the files hold for each document."""
    files = write_token_files(
        read_table(spark, sf_dir, "documents"), run_dir(spark, "token-sequences"),
        tokenizer_path("byte_bpe_50k.json"), end_id=0, spaced=True)
    return read_token_files(files)
