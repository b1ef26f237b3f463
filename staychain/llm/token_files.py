"""Texts as token ids in compressed files that give quick access to single documents.

The ids of each document are one zstandard frame. All frames share a dictionary trained on
id arrays, so that short documents compress well on their own. Frames stand one after
another in blocks, in order of doc_id, and each block lists where its documents start.
A folder of token files holds three Parquet tables:

- ``blocks``: frames, their offsets and the hash of the dictionary they need;
- ``shards``: ids before each shard, a shard being the blocks that one task wrote;
- ``dictionary``: the dictionary and its hash.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from unicodedata import is_normalized

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staychain.llm.tables import read_table
from staychain.session import work_folder

ID_BYTES = 4
# The dictionary is trained on the ids of so many texts, none longer than that.
SAMPLE_TEXTS, SAMPLE_CHARS = 1_000, 8_000
DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 1 << 20
# Ids that reading hands on at a time.
OUTPUT_BYTES = 1 << 22
# A task remembers the ids of up to twice as many words, besides those of one text.
KNOWN_WORDS = 150_000
# Punctuation that is never joined with letters before it; an apostrophe may be.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Letters(dict):
    """How a tokenizer spells each letter for its model, by code point; a line feed for what it does not keep in one word."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        word = self.tokenizer.normalizer.normalize_str(f"a{chr(code)}a")
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(word)
        self[code] = pieces[0][0][1:-1] if len(pieces) == 1 else "\n"
        return self[code]


class KnownWords(dict):
    """Ids by word, found where they are missing."""

    def __init__(self, tokenizer, letters: Letters, earlier: dict):
        self.tokenizer, self.model, self.letters, self.earlier = tokenizer, tokenizer.model, letters, earlier

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            stem = word.rstrip(MARKS)
            plain, text = stem.lower(), stem.decode()
            spelled = "\n"
            if text.isalpha() and is_normalized("NFC", text):
                if plain != word:
                    ids = self[word] = self[plain] + self[word[len(stem) :]] if len(stem) < len(word) else self[plain]
                    return ids
                spelled = text.translate(self.letters)
            if "\n" in spelled:
                ids = _bytes(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
            else:
                ids = _bytes([token.id for token in self.model.tokenize(spelled)])
        self[word] = ids
        return ids


class Encoder:
    """Ids of texts as little-endian 32-bit integers, with ``end_id`` after each text.

    ``by_word`` is for tokenizers that drop white space, ignore case and keep letters apart from
    punctuation. Texts are then cut at ASCII white space, known words are not encoded again,
    and words of letters only go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: str, end_id: int | None, by_word: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end = b"" if end_id is None else _bytes([end_id])
        self.words = KnownWords(self.tokenizer, Letters(self.tokenizer), {}) if by_word else None

    def __call__(self, text: str) -> bytes:
        if self.words is None:
            return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids) + self.end
        if len(self.words) > KNOWN_WORDS:
            self.words.earlier = {}
            self.words = KnownWords(self.tokenizer, self.words.letters, self.words)
        return b"".join(map(self.words.__getitem__, text.encode().split())) + self.end


def _dictionary(docs: DataFrame, encoder: tuple) -> bytes:
    """A dictionary for the id arrays of ``docs``; empty where there is too little text to train one."""
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS)).orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_TEXTS)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = Encoder(*encoder)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([ids_of(t) for t in batch.column("text").to_pylist()], pa.binary())], ["ids"])

    samples = [bytes(row.ids) for row in short.select("text").mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None, by_word: bool = False) -> None:
    """Write the token ids of every text of ``docs`` to the new folder ``path``, in ascending order of doc_id.

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer_file`` is a file of the
    ``tokenizers`` library, read on the machine that runs the Spark driver. ``end_id`` follows
    the ids of each document. Set ``by_word`` for a tokenizer that drops white space, ignores case
    and keeps letters apart from punctuation: ids stay the same, and repeated words are encoded once. Null texts count as empty. Rows with
    equal doc_id are kept, in order of their texts; a null doc_id comes first. Bytes that are not
    UTF-8 count as U+FFFD. Texts of any length are encoded whole.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = (file.read(), end_id, by_word)
    dictionary = _dictionary(docs, encoder)
    dictionary_hash = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(dictionary_hash, dictionary)], "dictionary_hash string, dictionary binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((encoder, dictionary))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"shard int, first_doc {doc_id}, last_doc {doc_id}, dictionary_hash string, "
              f"documents array<struct<doc_id: {doc_id}, start: bigint, n_ids: bigint, offset: bigint, n_bytes: bigint>>, frames binary")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, dictionary = shared.value
        ids_of = Encoder(*encoder)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        start, entries, frames, size = 0, [], [], 0

        def block() -> pa.RecordBatch:
            row = {"shard": TaskContext.get().partitionId(), "first_doc": entries[0]["doc_id"], "last_doc": entries[-1]["doc_id"],
                   "dictionary_hash": dictionary_hash, "documents": entries, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        for batch in batches:
            arrow_id = batch.schema.field("doc_id").type
            fields = [("doc_id", arrow_id), ("start", pa.int64()), ("n_ids", pa.int64()), ("offset", pa.int64()), ("n_bytes", pa.int64())]
            arrow_schema = pa.schema([("shard", pa.int32()), ("first_doc", arrow_id), ("last_doc", arrow_id),
                                      ("dictionary_hash", pa.string()), ("documents", pa.list_(pa.struct(fields))), ("frames", pa.binary())])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = ids_of(text.as_py())
                frame = compress(ids)
                entries.append({"doc_id": doc_id, "start": start, "n_ids": len(ids) // ID_BYTES, "offset": size, "n_bytes": len(frame)})
                frames.append(frame)
                start, size = start + len(ids) // ID_BYTES, size + len(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    entries, frames, size = [], [], 0
        if entries:
            yield block()

    ordered = docs.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    # Frames are compressed already.
    ordered.mapInArrow(pack, schema).write.option("compression", "none").parquet(f"{path}/blocks")
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks")
    n_ids = F.aggregate("documents.n_ids", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote blocks.
    shards = blocks.groupBy("shard").agg(F.sum(n_ids).alias("n_ids"))
    shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"), "n_ids").write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence | None = None) -> DataFrame:
    """(doc_id, start, ids) of all documents in the token files at ``path``, or of ``doc_ids`` only.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian 32-bit
    integers. For single documents only the blocks that can hold them are read.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary.dictionary))
    blocks = spark.read.parquet(f"{path}/blocks").where(F.col("dictionary_hash") == dictionary.dictionary_hash)
    if doc_ids is not None:
        holds = [(F.col("first_doc") <= i) & (F.col("last_doc") >= i) for i in doc_ids]
        blocks = blocks.where(reduce(or_, holds, F.lit(False)))
    documents = F.col("documents") if doc_ids is None else F.filter("documents", lambda d: d["doc_id"].isin(list(doc_ids)))
    # One row for each task that wrote blocks.
    shards = F.broadcast(spark.read.parquet(f"{path}/shards").select("shard", "shard_start"))
    blocks = blocks.join(shards, "shard").select("shard_start", documents.alias("documents"), "frames")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value)).decompress
        for batch in batches:
            for shard_start, listed, frames in zip(batch.column("shard_start").to_pylist(), batch.column("documents"), batch.column("frames")):
                # Frames are cut out of their block here, where a slice copies nothing but itself.
                entries, frames, at = listed.values, memoryview(frames.as_buffer()), 0
                starts, offsets, sizes = (entries.field(c).to_numpy() for c in ("start", "offset", "n_bytes"))
                while at < len(entries):
                    ids, size = [], 0
                    while at + len(ids) < len(entries) and size < OUTPUT_BYTES:
                        first = offsets[at + len(ids)]
                        ids.append(decompress(frames[first : first + sizes[at + len(ids)]]))
                        size += len(ids[-1])
                    end = at + len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [entries.field("doc_id").slice(at, end - at), pa.array(starts[at:end] + shard_start), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
                    at = end

    doc_id = blocks.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()
    return blocks.mapInArrow(unpack, f"doc_id {doc_id}, start bigint, ids binary")


def run_token_files(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all ``documents``, read back: where each starts, its number of ids and their checksum.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = work_folder(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, source, "documents"), path, tokenizer, end_id=1, by_word=True)
    n_ids = F.octet_length("ids").cast("long") / ID_BYTES
    return read_token_files(spark, path).select("doc_id", "start", n_ids.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
