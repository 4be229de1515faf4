"""Writing documents as compressed token ids, and reading them back.

Documents are range-partitioned by id, encoded and cut into blocks of at most `block` ids, at document ends
where possible. A file is a Parquet table with one block a row: the range-coded ids, their checksum, and
which documents they belong to. Blocks stand alone, so any of them can be read, checked or lost by itself.

Defined cases: a null or empty text is its end id alone; rows with one id lie next to each other in an
unspecified order; null ids come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cifload.llm import range_coder
from cifload.llm.staging import staged
from cifload.llm.text_arrays import slices

_PARTS = [("doc_id", pa.int64()), ("before", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("total", pa.int64())]
_BLOCK = pa.schema([("part", pa.int64()), ("n_ids", pa.int64()), ("vocabulary", pa.int64()), ("checksum", pa.int64()), ("code", pa.binary()),
                    ("documents", pa.list_(pa.struct(_PARTS)))])
BLOCK_SCHEMA = ("part long, n_ids long, vocabulary long, checksum long, code binary, "
                "documents array<struct<doc_id: long, before: long, offset: long, length: long, total: long>>")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _blocks(starts: np.ndarray, names: list, before: int, block: int) -> list[tuple[int, int, list[dict]]]:
    """Cut a run of documents into blocks: (first id, end, documents in it)."""
    out, held, first = [], [], 0
    for name, a, b in zip(names, starts[:-1].tolist(), starts[1:].tolist()):
        if held and b - first > block:
            out.append((first, a, held))
            held, first = [], a
        for begin in range(a, b, block):
            end = min(b, begin + block)
            held.append({"doc_id": name, "before": before + a, "offset": begin - a, "length": end - begin, "total": b - a})
            if end < b:
                out.append((begin, end, held))
                held, first = [], end
    return out + ([(first, int(starts[-1]), held)] if held else [])


def write_token_ids(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2, block: int = 4096,
                    id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of all documents, in ascending order of document id, to a new folder."""
    vocabulary_file = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from cifload.llm import tokens

        encoder, part, before = tokens.encoder(vocabulary_file, remember=1_000_000), TaskContext.get().partitionId(), 0
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        for batch in batches:
            for rows in slices(batch, "text", 12 << 20, rows=1 << 20):
                ids, starts = tokens.with_end(*encoder.encode(rows.column("text")), end_id)
                cuts = _blocks(starts, rows.column("doc_id").to_pylist(), before, block)
                codes = range_coder.encode([ids[a:b] for a, b, _ in cuts], vocabulary)
                yield from pa.Table.from_pylist(
                    [{"part": part, "n_ids": b - a, "vocabulary": vocabulary, "checksum": zlib.crc32(code), "code": code, "documents": held}
                     for (a, b, held), code in zip(cuts, codes)], _BLOCK).to_batches()
                before += int(starts[-1])

    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = named.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and,
    `with_ids`, the ids as little-endian 32-bit numbers. A damaged block is an error."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1200):
                rows = batch.slice(at, 1200)
                codes = rows.column("code").to_pylist()
                if [zlib.crc32(c) for c in codes] != rows.column("checksum").to_pylist():
                    raise ValueError(f"a block of part {rows.column('part')[0]} is damaged")
                blocks = range_coder.decode(codes, rows.column("n_ids").to_numpy(), rows.column("vocabulary")[0].as_py())
                out = []
                for part, ids, held in zip(rows.column("part").to_pylist(), blocks, rows.column("documents").to_pylist()):
                    raw, place = memoryview(ids.astype("<u4").tobytes()), 0
                    for d in held:
                        piece = raw[place:place + 4 * d["length"]]
                        place += 4 * d["length"]
                        whole = d["length"] == d["total"]
                        out.append({"part": part, **d, "ids_crc32": zlib.crc32(piece) if whole else None,
                                    "ids": bytes(piece) if with_ids or not whole else None})
                yield from pa.Table.from_pylist(out, pa.schema([("part", pa.int64()), *_PARTS, ("ids_crc32", pa.int64()), ("ids", pa.binary())])).to_batches()

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per range of documents: few enough for a single task and a broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    # Written, so that both kinds of documents below come from one pass of the decoder.
    pieces = staged(blocks.mapInArrow(decode, "part long, doc_id long, before long, offset long, length long, total long, ids_crc32 long, ids binary"), "decoded-ids")
    # Documents that span blocks are put together again, each from its own pieces.
    joined = F.aggregate(F.sort_array(F.collect_list(F.struct("offset", "ids"))), F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    keyed = pieces.withColumn("piece", F.when(F.col("length") < F.col("total"), F.col("before")))
    whole = keyed.where("piece is null").select("part", "doc_id", "before", "total", "ids_crc32", "ids")
    cut = (keyed.where("piece is not null").groupBy("part", "doc_id", "before", "total").agg(joined.alias("ids"))
           .select("part", "doc_id", "before", "total", F.crc32("ids").alias("ids_crc32"), "ids"))
    out = whole.unionByName(cut).join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), F.col("total").alias("n_tokens"), "ids_crc32", "ids")
    return out if with_ids else out.drop("ids")
