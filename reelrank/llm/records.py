"""Token ids in binary record files, with an offset index for shuffled reads.

A record is the length of its data (8 bytes), that length's checksum (4), the data
and the data's checksum (4), all little-endian.  Checksums are CRC-32C, rotated by 15
bits and shifted by a constant, so that a checksum of data with checksums in it keeps
its strength.  Readers of the common TFRecord format can read the files.  The data of
a record are one document's token ids, as 16-bit numbers if the vocabulary allows, else 32.

Each task writes one file of a range of ids.  The index is a Parquet table written by
Spark; it names only files of finished tasks, so what a lost executor left behind is
never read.  Records can be read in any order of index rows.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import common
from reelrank.sources import workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
#: CRC-32C's polynomial, bits reversed.
POLYNOMIAL = 0x82F63B78
MASK_SHIFT = 0xA282EAD8
#: Bytes whose checksum is computed step by step; all blocks take each step at once.
BLOCK = 64
#: Bytes read or checked at once.
GROUP_BYTES = 8 << 20
FRAME = 16

#: Before it, letters are the same in every version of Unicode.
LATIN_END = "\u0250"
#: A blank before another character always starts a new word.
BORDER = re.compile(r" (?=\S)")
#: Blanks that start none.
LOOSE = re.compile(r" (?!\S)")
#: A single line feed between other characters is a token of its own.
LINE = re.compile(r"(?<=\S)\n(?=\S)")
#: A word, maybe the first of its line, and ASCII marks behind it.
MARKED = re.compile(r"(\n?[^\W\d_]+)([!-/:-@\[-`{-~]+)")


def is_plain(word: str) -> bool:
    """Does ``word`` consist of letters alone, by every version of Unicode?"""
    return word.isalpha() and (word.isascii() or max(word) < LATIN_END)


class WordIds(dict):
    """Token ids, as bytes, of what stands between two borders, with the blank before it.

    A byte-level tokenizer treats these parts of a text separately, and in them lines, words
    and the marks behind words.  Most words need no splitting.  What follows a line feed
    instead of a blank is kept with it.  Short words are kept while there is ``room``.
    """

    def __init__(self, tokenizer: str, room: int = 1_000_000):
        super().__init__()
        whole = Tokenizer.from_str(tokenizer)
        self.split, self.model, self.room = whole.pre_tokenizer.pre_tokenize_str, whole.model, room
        self.kind = token_type(whole.get_vocab_size())
        self.marks = functools.lru_cache(10_000)(self.encode)
        self.written = byte_letters()

    def pack(self, words: list[str]) -> bytes:
        return array(self.kind, [token.id for word in words for token in self.model.tokenize(word)]).tobytes()

    def encode(self, text: str) -> bytes:
        return self.pack([word for word, _ in self.split(text)])

    def __missing__(self, part: str) -> bytes:
        if "\n" in part and len(lines := LINE.split(part)) > 1:
            return b"".join([self[lines[0]], *(self[f"\n{line}"] for line in lines[1:])])
        if (marked := MARKED.fullmatch(part)) and is_plain(marked[1].lstrip("\n")):
            return self[marked[1]] + self.marks(marked[2])
        if is_plain(part):
            ids = self.pack([f" {part}".encode().decode("latin-1").translate(self.written)])
        else:
            ids = self.encode(part if part[0] == "\n" else f" {part}")
        if len(part) <= 64 and len(self) < self.room:
            self[part] = ids
        return ids

    def of(self, texts: list[str], end: bytes) -> list[bytes]:
        """The ids of each text and ``end``; a word is looked up once for all of them."""
        firsts, words, counts = [], [], []
        for text in texts:
            first, *rest = BORDER.split(text) if LOOSE.search(text) else text.split(" ")
            firsts.append(self.encode(first))
            words += rest
            counts.append(len(rest))
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        known = [self[word] for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        stops = np.cumsum(np.array(counts, np.int64) + 2)
        heads = np.r_[0, stops[:-1]]
        order = np.full(stops[-1], len(known) + len(firsts))
        order[heads] = len(known) + np.arange(len(firsts))
        between = np.ones(len(order), bool)
        between[heads] = between[stops - 1] = False
        order[between] = coded.indices
        joined = pa.array([*known, *firsts, end], pa.large_binary()).take(pa.array(order))
        _, offsets, data = joined.buffers()
        ends = np.frombuffer(offsets, np.int64)[stops].tolist()
        return [data[a:b].to_pybytes() for a, b in zip([0, *ends], ends)]


def token_type(vocabulary: int) -> str:
    """The smallest type for ids, 16 or 32 bits, as ``array`` and numpy name it."""
    return "H" if vocabulary <= 1 << 16 else "I"


def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write each byte: visible characters as they are, others from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {b: 256 + k for k, b in enumerate(hidden)}


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One table for all tasks of a Python worker."""
    return WordIds(tokenizer)


@functools.cache
def _byte_steps() -> np.ndarray:
    """The checksum of each byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


@functools.cache
def _opening() -> np.ndarray:
    """Four bytes that lead from zero to the state in which checksums start, all ones."""
    steps, state = _byte_steps().tolist(), 2**32 - 1
    for _ in range(4):
        byte = next(b for b, s in enumerate(steps) if s >> 24 == state >> 24)
        state = (state ^ steps[byte]) << 8 & 2**32 - 1 | byte
    return np.array([state], "<u4").view(np.uint8)


def _apply(images: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """A linear map of checksums, given by its values for each of their four bytes."""
    return functools.reduce(np.bitwise_xor, (images[k][(sums >> np.uint32(8 * k)) & 255] for k in range(4)))


@functools.cache
def _skip(power: int) -> np.ndarray:
    """The map that adds ``BLOCK * 2**power`` zero bytes to a checksum's data."""
    sums = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if power:
        half = _skip(power - 1)
        return _apply(half, _apply(half, sums))
    for _ in range(BLOCK):
        sums = _byte_steps()[sums & 255] ^ (sums >> 8)
    return sums


def masked_checksums(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Of each piece of ``data``, bytes that ``ends`` cuts.

    Checksums are linear: a piece's is the sum of its blocks', each moved by the blocks after it.
    """
    starts = np.r_[0, ends[:-1]]
    counts = -(-(ends - starts + 4) // BLOCK)
    last = np.cumsum(counts)
    blocks = np.zeros(int(last[-1]) * BLOCK if len(last) else 0, np.uint8)
    for start, end, stop in zip(starts.tolist(), ends.tolist(), (last * BLOCK).tolist()):
        blocks[stop - (end - start) : stop] = data[start:end]
        blocks[stop - (end - start) - 4 : stop - (end - start)] = _opening()
    steps, sums = _byte_steps(), np.zeros(len(blocks) // BLOCK, np.uint32)
    for column in np.ascontiguousarray(blocks.reshape(-1, BLOCK).T):
        sums = steps[(sums ^ column) & 255] ^ (sums >> 8)
    after = np.repeat(last, counts) - np.arange(len(sums)) - 1
    for power in range(int(after.max(initial=0)).bit_length()):
        moved = np.nonzero(after >> power & 1)[0]
        sums[moved] = _apply(_skip(power), sums[moved])
    sums = ~np.bitwise_xor.reduceat(sums, last - counts) if len(last) else sums
    return ((sums >> 15) | (sums << 17)) + np.uint32(MASK_SHIFT)


def frame(records: list[bytes]) -> bytes:
    """The records one after another as they stand in a file."""
    lengths = np.array([len(r) for r in records], "<u8")
    heads = masked_checksums(lengths.view(np.uint8), 8 * np.arange(1, len(records) + 1)).astype("<u4")
    tails = masked_checksums(np.frombuffer(b"".join(records), np.uint8), np.cumsum(lengths).astype(np.int64)).astype("<u4")
    return b"".join(part for row in zip(map(bytes, lengths[:, None]), map(bytes, heads[:, None]), records, map(bytes, tails[:, None])) for part in row)


def unframe(data: bytes, lengths: list[int]) -> list[bytes]:
    """The records of ``lengths`` that ``data`` holds, checked."""
    ends = np.cumsum(np.array(lengths, np.int64) + FRAME)
    records = [data[end - 4 - n : end - 4] for end, n in zip(ends.tolist(), lengths)]
    if frame(records) != data:
        raise ValueError("damaged record")
    return records


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Where ``folder`` is, and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _groups(sizes: list[int]) -> Iterator[slice]:
    """Neighbours that hold about ``GROUP_BYTES`` together."""
    start = end = held = 0
    for end, size in enumerate(sizes, 1):
        held += size
        if held >= GROUP_BYTES:
            yield slice(start, end)
            start, held = end, 0
    if start < end:
        yield slice(start, end)


INDEX = "doc_id long, shard int, file string, offset long, length long, n_tokens long, tokens_before long"


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the tokens of each row of ``docs`` (doc_id, text) in order of its id; return the index.

    ``tokenizer`` is the text of a byte-level tokenizer's file; names of special tokens
    are ordinary text.  ``end_id`` closes each document, so that a null or empty text is a
    record of one token.  Null ids come first, and rows that repeat an id stand together
    in the order of a hash of their text.  An empty table gives an empty index.
    ``folder`` must be new and open to all executors.  The index has one row for each
    record: its file (``shard`` counts the files in order), its place there and
    the number of tokens in the file before it.
    """
    spark = docs.sparkSession
    workspace.ensure_importable(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    kind = token_type(Tokenizer.from_str(tokenizer).get_vocab_size())
    end, width = array(kind, [end_id]).tobytes(), array(kind).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard = word_ids(shared.value), TaskContext.get().partitionId()
        system, base = _file_system(f"{folder}/records")
        name, offset, before, out = f"{shard:06d}-{uuid.uuid4().hex}.tfrecord", 0, 0, None
        for batch in batches:
            if out is None:
                system.create_dir(base)
                out = system.open_output_stream(f"{base}/{name}")
            for part in _groups(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()):
                rows = batch.slice(part.start, part.stop - part.start)
                records = table.of([t or "" for t in rows["text"].to_pylist()], end)
                out.write(frame(records))
                lengths = np.array([len(r) for r in records], np.int64)
                ends = np.cumsum(lengths + FRAME)
                counts = lengths // width
                tokens = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].cast(pa.int64()),
                        pa.array(np.full(len(records), shard, np.int32)),
                        pa.array([name] * len(records)),
                        pa.array(offset + ends - lengths - FRAME),
                        pa.array(lengths),
                        pa.array(counts),
                        pa.array(before + tokens - counts),
                    ],
                    ["doc_id", "shard", "file", "offset", "length", "n_tokens", "tokens_before"],
                )
                offset, before = offset + int(ends[-1]), before + int(tokens[-1])
        if out is not None:
            out.close()

    order = ["doc_id", "__order"]
    sorted_docs = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("__order")).repartitionByRange(*order).sortWithinPartitions(*order)
    )
    workspace.write_table(sorted_docs.select("doc_id", "text").mapInArrow(write, INDEX), f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index in ``folder`` with ``start``: the number of tokens in all records before."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    return index.join(F.broadcast(files), "shard").withColumn("start", F.col("tokens_before") + F.col("__before")).drop("__before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Add ``tokens`` to rows of the index, in their order: the record's ids as 32-bit numbers, checked.

    Neighbours in a file are read at once, so rows in the index's own order take one
    pass over the files.  A damaged record ends the job.
    """
    workspace.ensure_importable(index.sparkSession)
    columns = index.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(f"{folder}/records")
        name, source = None, None
        for batch in batches:
            files, offsets = batch["file"].to_pylist(), np.asarray(batch["offset"])
            lengths, counts = np.asarray(batch["length"]), np.asarray(batch["n_tokens"])
            for part in _groups(lengths.tolist()):
                tokens: list[bytes] = []
                ends = offsets[part] + lengths[part] + FRAME
                breaks = [k for k in range(1, len(ends)) if files[part.start + k] != files[part.start + k - 1] or offsets[part.start + k] != ends[k - 1]]
                for low, high in zip([0, *breaks], [*breaks, len(ends)]):
                    at = part.start + low
                    if files[at] != name:
                        name, source = files[at], system.open_input_file(f"{base}/{files[at]}")
                    data = source.read_at(int(ends[high - 1] - offsets[at]), int(offsets[at]))
                    tokens += unframe(data, lengths[at : part.start + high].tolist())
                wide = [np.frombuffer(t, f"<u{len(t) // n}").astype("<u4").tobytes() for t, n in zip(tokens, counts[part].tolist())]
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(wide, pa.binary())], [*columns, "tokens"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{types}, tokens binary")


def records_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to record files and describe each record as it is read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    target = workspace.run_dir(spark, "token_records")
    index = write_records(common.documents(spark, folder), tokenizer, target)
    records = read_records(index.select("doc_id", "start", "file", "offset", "length", "n_tokens"), target)
    return records.select(
        "doc_id", "start", F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
