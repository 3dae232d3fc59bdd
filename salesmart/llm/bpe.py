"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Documents are read in chunks of a few MB. Each chunk sends its distinct words, dealt out by a
hash, to the tasks that encode them; there a word that many chunks hold is encoded once. The
ids are stored and go back to the chunks, which put them in the order of their texts. Only
distinct words travel, not every occurrence, and no task holds more than a chunk and the ids
of the words it has lately seen.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import shuffle_partitions, shuffles_freed
from salesmart.llm.packing import WordIds
from salesmart.llm.tokens import read_ranks, split_words
from salesmart.sources.storage import new_job_dir

CHUNK_BYTES = 8 << 20  # of text; a longer text is a chunk of its own


@cache
def _token_bytes(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents in slices of about ``CHUNK_BYTES``, none of them empty."""
    for batch in batches:
        ends = np.cumsum(np.array(pa.compute.binary_length(batch["text"]).fill_null(0), np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            after = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield batch.slice(first, after - first)
            first = after


def _key(texts: list[str]) -> bytes:
    """Equal for chunks of the same texts only."""
    digest = hashlib.blake2b(digest_size=16)
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        digest.update(len(data).to_bytes(8, "little"))
        digest.update(data)
    return digest.digest()


def _texts(chunk: pa.RecordBatch) -> list[str]:
    return [text or "" for text in chunk["text"].to_pylist()]


def _distinct_words(split: Iterable[list[str]], shares: int) -> list[list[str]]:
    """The distinct words of split texts in ``shares`` sorted lists, dealt by a hash."""
    distinct: set[str] = set()
    for words in split:
        distinct.update(words)
    lists: list[list[str]] = [[] for _ in range(shares)]
    for word in sorted(distinct):
        lists[zlib.crc32(word.encode("utf-8", "surrogatepass")) % shares].append(word)
    return lists


def _join(parts: list[bytes]) -> bytes:
    """Byte strings as one, compressed, after their number and their lengths."""
    lengths = np.fromiter(map(len, parts), "<u4", len(parts)).tobytes()
    return zlib.compress(b"".join([len(parts).to_bytes(4, "little"), lengths, *parts]), 1)


def _split(joined: bytes) -> list[bytes]:
    """Undo ``_join``."""
    data = zlib.decompress(joined)
    first = 4 + 4 * int.from_bytes(data[:4], "little")
    ends = accumulate(np.frombuffer(data[4:first], "<u4").tolist(), initial=first)
    return [data[a:b] for a, b in pairwise(ends)]


def _pack(chunk: pa.RecordBatch) -> bytes:
    """The documents of a chunk, compressed."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in chunk.columns], schema=chunk.schema))
    return sink.getvalue().to_pybytes()


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int), one row per document.

    A null or empty text has no ids; repeated rows are encoded each; null ids are kept;
    columns other than ``doc_id`` and ``text`` are ignored. Names of special tokens inside
    a text are ordinary text.

    The documents are read twice, and the shuffles of the first pass are gone when the second
    begins. A chunk is known by its texts: if rows are dealt out otherwise in the second pass,
    the chunks without an answer encode their words themselves.
    """
    spark, shares = docs.sparkSession, shuffle_partitions(docs.sparkSession)
    documents = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(_texts, _chunks(batches)):
            lists, key = _distinct_words(map(split_words, chunk), shares), _key(chunk)
            rows = [(share, _join([w.encode("utf-8", "surrogatepass") for w in words]))
                    for share, words in enumerate(lists) if words]
            if rows:
                share, words = zip(*rows)
                yield pa.record_batch([pa.array([key] * len(rows)), pa.array(share, pa.int32()), pa.array(words)],
                                      ["chunk", "share", "words"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds(ranks_path)
        for batch in batches:
            ids = [[known[word.decode("utf-8", "surrogatepass")] for word in _split(words)] for words in batch["words"]]
            yield pd.DataFrame({"chunk": batch["chunk"], "share": batch["share"], "ids": list(map(_join, ids))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield pa.record_batch([pa.array([_key(_texts(chunk))]), pa.array([_pack(chunk)])], ["chunk", "documents"])

    def reassemble(packed: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        done, known = [], WordIds(ranks_path)
        for chunk_bytes in packed["documents"]:
            chunk = pa.ipc.open_stream(chunk_bytes).read_all().combine_chunks()
            texts = _texts(chunk)
            if not known and len(answers):
                lists = _distinct_words(map(split_words, texts), shares)
                for share, ids in zip(answers["share"], answers["ids"]):
                    known.update(zip(lists[share], _split(ids)))
            ids = [np.frombuffer(b"".join(map(known.__getitem__, split_words(text))), np.int32) for text in texts]
            done.append(pd.DataFrame({"doc_id": chunk["doc_id"].to_pandas(integer_object_nulls=True), "ids": ids}))
        return pd.concat(done) if done else pd.DataFrame({"doc_id": [], "ids": []})

    folder, schema = new_job_dir(spark, "encoded_words"), "chunk binary, share int, ids binary"
    with shuffles_freed(spark):
        (documents.mapInArrow(ask, "chunk binary, share int, words binary").repartition("share")
         .mapInPandas(encode, schema).write.option("compression", "zstd").parquet(folder))
    answers = spark.read.schema(schema).parquet(folder)
    chunks = documents.mapInArrow(pack, "chunk binary, documents binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        reassemble, "doc_id long, ids array<int>")


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of ids stands for: each id is looked up in the vocabulary's
    table of token bytes, which every worker holds (its size is fixed by the vocabulary)."""

    @F.pandas_udf("binary")
    def decode(arrays: pd.Series) -> pd.Series:
        table = _token_bytes(ranks_path)
        return pd.Series([b"".join(map(table.__getitem__, one.tolist())) for one in arrays], dtype=object)

    return decode(ids)
