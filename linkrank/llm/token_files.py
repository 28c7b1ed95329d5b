"""Token ids in Arrow files of equal-length sequences, for random access without copies.

All documents' ids, each document closed by an end id, form one long row in
ascending ``doc_id`` order. It is written in parts; a part holds record batches
of ``BATCH`` sequences of ``length`` ids (a fixed-size list) with a mask that is
false only on the padding at the part's end. Sequence ``k`` of a part is row
``k % BATCH`` of batch ``k // BATCH`` and can be memory-mapped. Beside each part
lies a file that gives every document's first place and length in it.

Tasks that run twice write files of their own, and only the finished one's are
listed, so lost executors do no harm. Defined cases: a null text is empty and
gives only the end id; repeated rows are written each; an empty table gives no
files and no rows.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.settle import settle

BATCH = 64
FILES = "part int, path string, n_docs long, n_tokens long"

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words, and what follows them up to white space: the tokenizer's own split pattern cuts there too.
_PIECE = re.compile(rf" ?[^\W\d_]+|[^{_SPACE}]+| [^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece only once.

    The tokenizer treats pieces apart from each other, so the joined ids are
    those of the whole text. Texts that spell out one of its added tokens are
    the exception and are encoded whole. Known pieces (about 250 bytes each) are
    forgotten once there are more than ``most_pieces``.
    """

    def __init__(self, path: str, most_pieces: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        self.most_pieces, self.known = most_pieces, {}
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, a thousand in a call: a line feed between two words is a piece of its own."""
        words = [p for p in pieces if not p.isspace()]
        for at in range(0, len(words), 1_000):
            some = words[at:at + 1_000]
            ids = np.array(self.tokenizer.encode("\n".join(some), add_special_tokens=False).ids, self.kind)
            cuts = (np.flatnonzero(ids == self.line_feed) * ids.itemsize).tolist()
            held = ids.tobytes()
            self.known.update((p, held[start:end]) for p, start, end in zip(
                some, [0, *(c + ids.itemsize for c in cuts)], [*cuts, len(held)], strict=True))
        for piece in pieces:
            if piece.isspace():
                ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
                self.known[piece] = np.array(ids, self.kind).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        whole = {i for i, t in enumerate(texts) if t and any(a in t for a in self.added)}
        split = [[] if i in whole else _PIECE.findall(t or "") for i, t in enumerate(texts)]
        if len(self.known) > self.most_pieces:
            self.known.clear()
        self._learn(list(set().union(*split).difference(self.known)))
        return [np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, self.kind) if i in whole
                else np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), self.kind)
                for i, pieces in enumerate(split)]


@cache
def _encoder(tokenizer: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the common pieces."""
    return PieceEncoder(tokenizer)


def _open(path: str, write: bool = False):
    """A file of any store that Arrow knows, by URI or plain path."""
    uri = re.sub(r"^file:/+", "/", path)
    system, inner = fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
    if write:
        system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        return system.open_output_stream(inner)
    return system.open_input_file(inner)


def _writer(folder: str, tokenizer: str, length: int, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _encoder(tokenizer)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}"
        ids = pa.from_numpy_dtype(encoder.kind)
        sequences = pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])
        places = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        total = n_docs = 0
        rest = np.empty(0, encoder.kind)

        def put(out, row: np.ndarray, n: int) -> None:
            mask = pa.array(np.arange(len(row)) < n)
            out.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(row), length),
                 pa.FixedSizeListArray.from_arrays(mask, length)], schema=sequences))

        with (_open(f"{path}.arrow", True) as a, _open(f"{path}.docs.arrow", True) as b,
              pa.ipc.new_file(a, sequences) as out, pa.ipc.new_file(b, places) as index):
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    some = batch.slice(at, 500)
                    rows = encoder.encode(some.column("text").to_pylist())
                    sizes = np.array([len(r) + 1 for r in rows], dtype=np.int64)
                    starts = total + np.cumsum(sizes) - sizes
                    index.write_batch(pa.RecordBatch.from_arrays(
                        [some.column("doc_id").cast(pa.int64()), pa.array(starts), pa.array(sizes)], schema=places))
                    total, n_docs = total + int(sizes.sum()), n_docs + len(rows)
                    end = np.array([end_id], encoder.kind)
                    rest = np.concatenate([rest, *(x for r in rows for x in (r, end))])
                    while len(rest) >= BATCH * length:
                        put(out, rest[:BATCH * length], BATCH * length)
                        rest = rest[BATCH * length:]
            if len(rest):
                put(out, np.pad(rest, (0, -len(rest) % length)), len(rest))
        if n_docs:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [path], "n_docs": [n_docs], "n_tokens": [total]})
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048,
                      end_id: int = 2) -> DataFrame:
    """Write all documents below ``folder``; ``part, path, n_docs, n_tokens, start`` per part.

    ``folder`` must be open to all executors. ``start`` counts the ids of all parts before.
    """
    files = settle(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(_writer(folder, tokenizer, length, end_id), FILES))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            with _open(f"{file['path']}.arrow") as a, _open(f"{file['path']}.docs.arrow") as b:
                sequences, index = pa.ipc.open_file(a), pa.ipc.open_file(b)
                held, row = -1, np.empty(0, np.uint16)
                for i in range(index.num_record_batches):
                    docs = index.get_batch(i)
                    sums = []
                    for start, n in zip(docs.column("start").to_pylist(), docs.column("n_tokens").to_pylist()):
                        crc, at = 0, start
                        while at < start + n:
                            size = BATCH * sequences.schema.field("ids").type.list_size
                            if at // size != held:
                                held = at // size
                                row = sequences.get_batch(held).column("ids").flatten().to_numpy()
                            some = row[at % size:at % size + start + n - at]
                            crc, at = zlib.crc32(some.astype("<u4").tobytes(), crc), at + len(some)
                        sums.append(crc)
                    yield pa.RecordBatch.from_arrays(
                        [docs.column("doc_id"), pa.compute.add(docs.column("start"), file["start"]),
                         docs.column("n_tokens"), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the files.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    # A task per part: the rows that name the files are too small for Spark to see the work behind them.
    return files.select("path", "start", "part").repartition(max(1, files.count()), "part").mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")
