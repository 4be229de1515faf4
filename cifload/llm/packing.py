"""Packing documents into fixed-length token sequences by concatenating and cutting.

Pass one encodes each document and writes its ids with its position inside its partition. Prefix
sums over the partitions' token totals then give every document its place in one endless row of
ids, which pass two cuts every `length` ids. A window that a task holds completely is ready; the
parts of windows that cross task borders are joined by a small shuffle. Only the last sequence can
fall short, so padding never exceeds one sequence.

Defined cases: a null or empty text gives its end id alone; repeated rows are packed as often as
they come; an empty table gives no sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cifload.llm.staging import staged
from cifload.llm.text_arrays import slices

WINDOWS = ("sequence_id long, offset long, length long, ids array<int>, pieces array<struct<doc_id: long, start: long, "
           "length: long, ids_crc32: long, doc_tokens: long, sequence_id: long, offset: long>>")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Byte strings cut from one array of numbers at the given places."""
    width = values.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(starts * width, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document its ids (little-endian 32-bit), their number, its partition and the ids before it there."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from cifload.llm import tokens

        encoder, part, before = tokens.encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", 2 << 20):
                pa.default_memory_pool().release_unused()
                ids, starts = tokens.with_end(*encoder.encode(rows.column("text")), end_id)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(rows.num_rows, part)), pa.array(before + starts[:-1]),
                     pa.array(np.diff(starts)), _binary(ids.astype("<u4"), starts)],
                    ["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(starts[-1])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(encode, "doc_id long, part long, before long, n_tokens long, ids binary"))


def _cut(length: int, with_ids: bool):
    """Cut the documents of each batch into windows; `complete` windows hold all their ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from cifload.llm import tokens

        tokens.release()  # all ids are written by now
        for batch in batches:
            for rows in slices(batch, "ids", 8 << 20):
                begin = rows.column("begin").to_numpy()
                size = rows.column("n_tokens").to_numpy()
                names = rows.column("doc_id").to_pylist()
                blobs = rows.column("ids")
                order = np.argsort(begin, kind="stable")
                pieces: dict[int, list] = {}
                parts: dict[int, list] = {}
                for i in order.tolist():
                    at, total, blob, start = int(begin[i]), int(size[i]), memoryview(blobs[i].as_buffer()), 0
                    while start < total:
                        sequence, offset = divmod(at + start, length)
                        n = min(length - offset, total - start)
                        piece = blob[4 * start:4 * (start + n)]
                        pieces.setdefault(sequence, []).append(
                            {"doc_id": names[i], "start": start, "length": n, "ids_crc32": zlib.crc32(piece),
                             "doc_tokens": total, "sequence_id": sequence, "offset": offset})
                        if with_ids:
                            parts.setdefault(sequence, []).append((offset, np.frombuffer(piece, dtype="<i4")))
                        start += n
                # Neighbouring documents of a window stay one record; a gap starts another.
                records = []
                for sequence, found in pieces.items():
                    first = 0
                    for k in range(1, len(found) + 1):
                        if k == len(found) or found[k]["offset"] != found[k - 1]["offset"] + found[k - 1]["length"]:
                            run = found[first:k]
                            ids = np.concatenate([p for _, p in parts[sequence][first:k]]) if with_ids else None
                            records.append({"sequence_id": sequence, "offset": run[0]["offset"],
                                            "length": sum(p["length"] for p in run), "ids": ids, "pieces": run})
                            first = k
                yield from pa.Table.from_pylist(records, _ARROW_WINDOWS).to_batches()

    return cut


_PIECE = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])
_ARROW_WINDOWS = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.list_(pa.int32())), ("pieces", pa.list_(_PIECE))])


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 2, pad_id: int = 0,
         with_ids: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per sequence: sequence_id, n_tokens, pieces (which part of which document lies where)
    and, `with_ids`, the ids themselves. The last sequence is padded to the next power of two."""
    encoded = staged(encode_documents(docs, tokenizer or default_tokenizer(), end_id, id_column, text_column), "token-ids")
    # One row per partition: few enough for a single task and a broadcast.
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id", "n_tokens", (F.col("base") + F.col("before")).alias("begin"), "ids")
    windows = staged(placed.mapInArrow(_cut(length, with_ids), WINDOWS), "windows")
    whole = windows.where(F.col("length") == length).select("sequence_id", F.col("length").alias("n_tokens"), "ids", "pieces")
    crossing = (windows.where(F.col("length") < length).groupBy("sequence_id")
                .agg(F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("parts"))
                .select("sequence_id", "n_tokens", F.flatten("parts.ids").alias("ids"), F.flatten("parts.pieces").alias("pieces")))
    out = whole.unionByName(crossing)
    if not with_ids:
        return out.drop("ids")
    room = F.pow(F.lit(2), F.ceil(F.log2("n_tokens"))).cast("int")
    padding = F.array_repeat(F.lit(pad_id), F.when(F.col("n_tokens") < length, F.least(room, F.lit(length)) - F.col("n_tokens"))
                             .otherwise(0).cast("int"))
    return out.withColumn("ids", F.when(F.col("n_tokens") < length, F.concat("ids", padding)).otherwise(F.col("ids")))
