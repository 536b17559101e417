"""Token ids in seekable zstandard files.

Documents are written in ascending order of their id. Each one is an independent
zstandard frame of little-endian 32-bit token ids, so a reader decompresses only
the documents it asks for. After the frames a file holds two skippable frames: the
doc_ids, and the public seek table with the sizes and the checksum of each frame.
Any zstandard tool reads such a file as one stream of ids.

A task writes a file under a name of its own and reports it when complete. Only
reported files count, so a lost or repeated task leaves no false data behind.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.llm.common import ROWS_AT_ONCE, read_documents, scratch_path, tokenizer_path, written

SEEK_FRAME, IDS_FRAME = 0x184D2A5E, 0x184D2A50  # skippable frames of the seek table and of the doc_ids
SEEK_FOOTER = 0x8F92EAB1
CHECKSUMS = 0x80  # flag of a seek table with a checksum per frame
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
CACHED_PIECES = 600_000
STOPS = re.compile(rb"(?<=[A-Za-z])([.,])(?=[ \t-\r]|\Z)")


class PieceEncoder(dict):
    """Ids of texts by the tokenizers library, with a bounded table of the pieces seen so far.

    The tokenizer drops white space and no token reaches over it, so the pieces
    between white space can be encoded one by one, each only once.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        if len(self) > CACHED_PIECES:
            self.clear()
        cut = [self.pieces(text or "") for text in texts]
        self.learn(list({piece for pieces in cut for piece in pieces if piece not in self}))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in cut]

    def pieces(self, text: str) -> list[bytes]:
        """Parts of a text between which no token reaches: what lies between white space, without a last full stop
        or comma after a letter. Letter case makes no difference, except in the names of special tokens."""
        raw = text.encode()
        return STOPS.sub(rb" \1", raw if b"<|" in raw else raw.lower()).split()

    def learn(self, new: list[bytes]) -> None:
        """Encode pieces and add them to the table."""
        texts = [piece.decode() for piece in new]
        # A piece of letters is one word, whose last token is marked; so many can be encoded as one text.
        words = [i for i, text in enumerate(texts) if text.isalpha()]
        ids = self.tokenizer.encode_batch_fast([" ".join(texts[i] for i in words)], add_special_tokens=False)[0].ids
        ids = np.array(ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            raw, cuts = ids.tobytes(), (4 * ends).tolist()
            self.update((new[i], raw[a:b]) for i, a, b in zip(words, [0, *cuts], cuts))
        rest = [i for i, piece in enumerate(new) if piece not in self]
        found = self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)
        self.update((new[i], np.array(own.ids, "<u4").tobytes()) for i, own in zip(rest, found))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a location, local or in any store that Arrow knows."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:7] != "/" else path)


class FrameWriter:
    """Writes one seekable file."""

    def __init__(self, path: str):
        system, inner = opened(path)
        if isinstance(system, fs.LocalFileSystem):
            system.create_dir(os.path.dirname(inner), recursive=True)
        self.file, self.packer = system.open_output_stream(inner, compression=None), zstandard.ZstdCompressor(write_checksum=True)
        self.doc_ids, self.entries = [], []

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.file.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        owners = np.array(self.doc_ids, "<i8").tobytes()
        self.file.write(struct.pack("<II", IDS_FRAME, len(owners)) + owners)
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEK_FOOTER)
        self.file.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
        self.file.close()


class FrameReader:
    """Reads documents of one seekable file, each without the others."""

    def __init__(self, path: str):
        system, inner = opened(path)
        self.file = system.open_input_file(inner)
        end = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEK_FOOTER or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        at = end - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(count * ENTRY.itemsize, at), ENTRY)
        self.doc_ids = np.frombuffer(self.file.read_at(count * 8, at - 8 - count * 8), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def document(self, i: int) -> bytes:
        """Token ids of the i-th document."""
        packed = self.file.read_at(int(self.entries["packed"][i]), int(self.starts[i]))
        ids = self.unpacker.decompress(packed, max_output_size=int(self.entries["size"][i])) if self.entries["size"][i] else b""
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.entries["checksum"][i]:
            raise ValueError(f"checksum of document {self.doc_ids[i]} differs")
        return ids


def write_token_files(docs: DataFrame, path: str, folder: str, end_id: int) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) under ``folder``; one row for each file written.

    Every document ends with ``end_id``; a null or empty text has that alone.
    Documents stand in ascending order of doc_id within and across files. Rows
    that repeat a doc_id are all written, in any order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, writer, end = f"{folder}/tokens-{uuid.uuid4().hex}.zst", None, struct.pack("<I", end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                writer = writer or FrameWriter(name)
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                for doc_id, ids in zip(doc_ids, piece_encoder(path).encode(texts)):
                    writer.add(doc_id, ids + end)
        if writer:
            writer.close()
            total = sum(size for _, size, _ in writer.entries) // 4
            columns = [pa.array([v]) for v in (name, writer.doc_ids[0], len(writer.entries), total)]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "first_doc", "docs", "n_tokens"])

    ordered = docs.select("doc_id", "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(
        write, "file string, first_doc long, docs long, n_tokens long"
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files that ``files`` lists.

    ``start`` counts the ids of all documents before it. The running sum runs over
    one row per file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                reader = FrameReader(name)
                sizes = reader.entries["size"].astype(np.int64) // 4
                starts = start + np.cumsum(sizes) - sizes
                sums = np.array([zlib.crc32(reader.document(i)) for i in range(len(sizes))], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (reader.doc_ids, starts, sizes, sums)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(files.sparkSession.sparkContext.defaultParallelism, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files with the 49k word vocabulary and read them back."""
    path, out = tokenizer_path("word_bpe_49k.json"), scratch_path(spark, "token-files")
    files = write_token_files(read_documents(spark, folder), path, out, end_id=2)
    return read_token_files(written(spark, files, "token-file-list"))
