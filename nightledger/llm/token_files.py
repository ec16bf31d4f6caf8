"""Files of token ids, compressed with a shared frequency table and readable in parallel.

A folder of token files has two parts. ``frequencies`` is a small Parquet table of the
scaled frequency of every id. ``ids`` holds the files, whose ids follow one another in
ascending order of ``doc_id``. Each file is a row of sections, and each section is

* a head of little-endian numbers: the mark ``TIDS``, the file's place and the
  section's place in it, the number of documents, ids, blocks and words, and the packed
  length of the list of documents;
* that list (zlib): which documents have an id, the ids, and how many tokens each has;
* for every block its checkpoint (the states of its lanes and its number of words) and the
  CRC-32 of its ids;
* the words of all blocks, and a line feed.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value
from nightledger.llm.rans import BLOCK, LANES, Coder, scaled_frequencies
from nightledger.llm.tables import keep, table
from nightledger.llm.tokenised import id_type, token_ids
from nightledger.storage import new_work_dir

ship_by_value(__name__)

IDS_A_FILE = 1 << 24
IDS_A_SECTION = 1 << 20
_HEAD = "<4sIIIQIQI"


def _tally(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            if len(found) > len(counts):
                counts = np.concatenate([counts, np.zeros(len(found) - len(counts), np.int64)])
            counts[:len(found)] += found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    return tally


def _section(coder: Coder, part: int, place: int, docs: list, ids: list[bytes], kind: str) -> bytes:
    tokens = np.frombuffer(b"".join(ids), kind).astype("<u4")
    states, sizes, words = coder.encode(tokens)
    sums = [zlib.crc32(tokens[k:k + BLOCK]) for k in range(0, len(tokens), BLOCK)]
    named = np.array([d is not None for d in docs])
    listed = zlib.compress(np.packbits(named).tobytes() + np.array([d or 0 for d in docs], "<i8").tobytes()
                           + np.array([len(x) // np.dtype(kind).itemsize for x in ids], "<i8").tobytes(), 1)
    head = struct.pack(_HEAD, b"TIDS", part, place, len(docs), len(tokens), len(sizes), len(words), len(listed))
    return b"".join([head, listed, states.astype("<u8").tobytes(), sizes.astype("<u4").tobytes(), np.array(sums, "<u4").tobytes(),
                     words.astype("<u4").tobytes()])


def _packer(frequencies: np.ndarray, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, place = Coder(frequencies), TaskContext.get().partitionId(), 0
        docs, ids, held = [], [], 0

        def section() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([_section(coder, part, place, docs, ids, kind)], pa.binary())], ["value"])

        for batch in batches:
            for doc, tokens in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                docs.append(doc)
                ids.append(tokens)
                held += len(tokens) // np.dtype(kind).itemsize
                if held >= IDS_A_SECTION:
                    yield section()
                    docs, ids, held, place = [], [], 0, place + 1
        if docs:
            yield section()

    return pack


def write_token_files(docs: DataFrame, path: str, settings: str, end: int = 0) -> None:
    """Tokenise ``docs(doc_id, text)`` and write their ids, each text's followed by ``end``.

    ``settings`` is the content of a tokenizer file. NULL and empty texts have only the end
    id. Rows without a doc_id come first; those that share one stand next to each other,
    ordered by their ids. Only the counts of the vocabulary reach the driver.
    """
    tokens, kind = keep(token_ids(docs, settings, end), "token-ids"), id_type(settings)
    counted = tokens.select("ids").mapInArrow(_tally(kind), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(max(counted.column("id").to_pylist(), default=0)) + 1, np.int64)
    counts[counted.column("id").to_numpy()] = counted.column("n").to_numpy()
    frequencies = scaled_frequencies(counts)
    used = np.flatnonzero(frequencies)
    (docs.sparkSession.createDataFrame(pa.table({"id": used, "frequency": frequencies[used]}), "id bigint, frequency bigint")
     .coalesce(1).write.parquet(f"{path}/frequencies"))
    files = -(-int(counts.sum()) // IDS_A_FILE) or 1
    (tokens.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(_packer(frequencies, kind), "value binary").select(F.col("value").cast("string").alias("value"))
     .write.text(f"{path}/ids"))


def _sections(content: memoryview) -> Iterator[tuple[tuple, memoryview]]:
    """The head and the body of each section of a file."""
    at = 0
    while at < len(content):
        head = struct.unpack_from(_HEAD, content, at)
        if head[0] != b"TIDS":
            raise ValueError("not a file of token ids")
        _, _, _, _, _, blocks, words, listed = head
        size = listed + blocks * (LANES * 8 + 8) + 4 * words
        at += struct.calcsize(_HEAD)
        yield head, content[at:at + size]
        at += size + 1


def _unpacked(coder: Coder, head: tuple, body: memoryview) -> tuple[list, np.ndarray, np.ndarray]:
    """A section's documents, how many ids each has, and the ids. Every block is checked."""
    _, _, _, docs, count, blocks, words, listed = head
    marks = -(-docs // 8)
    listing = zlib.decompress(body[:listed])
    named = np.unpackbits(np.frombuffer(listing, np.uint8, marks))[:docs]
    names, sizes = np.frombuffer(listing, "<i8", 2 * docs, marks).reshape(2, docs)
    at = listed
    states = np.frombuffer(body, "<u8", blocks * LANES, at).reshape(blocks, LANES)
    lengths, sums = np.frombuffer(body, "<u4", 2 * blocks, at + states.nbytes).reshape(2, blocks)
    stream = np.frombuffer(body, "<u4", words, at + states.nbytes + 8 * blocks)
    ids = coder.decode(states.astype(np.uint64), lengths.astype(np.int64), stream).ravel()[:count].astype("<u4")
    if any(zlib.crc32(ids[k * BLOCK:(k + 1) * BLOCK]) != int(right) for k, right in enumerate(sums)):
        raise ValueError("a block of token ids is damaged")
    return [int(d) if known else None for d, known in zip(names, named, strict=True)], sizes, ids


def _reader(frequencies: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for content in batch.column("content"):
                before = 0
                for head, body in _sections(memoryview(content.as_buffer())):
                    docs, sizes, ids = _unpacked(coder, head, body)
                    edges = np.concatenate(([0], np.cumsum(sizes)))
                    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(4 * edges), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([head[1]] * len(docs), pa.int64()), pa.array(docs, pa.int64()), pa.array(before + edges[:-1]),
                         pa.array(sizes), column.cast(pa.binary())], ["file", "doc_id", "place", "n_tokens", "ids"])
                    before += len(ids)

    return read


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, doc_id, place, n_tokens, ids`` of every document in a folder of token files:
    ``place`` is how many ids stand before the document's in its file, ``ids`` are its own as
    little-endian unsigned 32-bit integers. A damaged block raises an error."""
    listed = spark.read.parquet(f"{path}/frequencies").toArrow()
    frequencies = np.zeros(int(max(listed.column("id").to_pylist(), default=-1)) + 1, np.int64)
    frequencies[listed.column("id").to_numpy()] = listed.column("frequency").to_numpy()
    return (spark.read.format("binaryFile").load(f"{path}/ids").select("content")
            .mapInArrow(_reader(frequencies), "file bigint, doc_id bigint, place bigint, n_tokens bigint, ids binary"))


def tokenizer_settings(path: str | None = None) -> str:
    """The content of a tokenizer file, by default of the one in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def tokenised_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of the whole ``documents`` table as token files, and list what the files
    hold: where each document starts, how many ids it has, and their CRC-32."""
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_settings(tokenizer))
    read = keep(read_token_files(spark, path).select("file", "doc_id", "place", "n_tokens", F.crc32("ids").alias("ids_crc32")), "read-back")
    # One row for each file of some sixteen million ids.
    sizes = sorted(tuple(r) for r in read.groupBy("file").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = spark.createDataFrame([(f, b) for (f, _), b in zip(sizes, before)], "file bigint, before bigint")
    return read.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
