"""Finding benchmark passages in training documents with suffix arrays over the training text.

Each run of documents a task reads is a shard. The shard's suffixes, as word sequences, are sorted, and
every suffix of every benchmark item is looked up by binary search. Suffixes that start with a word pair
found in no benchmark item are left out of the sort, as no lookup can end there. The occurrences give the
words to blame, the items they come from, and the longest verbatim match with its place.

Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. An item's windows are its
runs of `window` words; a shorter item is one window. Items go to the executors in blocks of bounded size.

Defined cases: a null or empty text has no words and no match; repeated rows are judged one by one; items
without words, or an empty benchmark, match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifload.llm.exact_dedup import text_digest
from cifload.llm.staging import free_names
from cifload.llm.text_arrays import PUNCTUATION, freeing, hash_words, mix, slices
from cifload.llm.word_runs import WordRuns

BLOCK_WORDS = 5_000_000
#: Places in a text and in the items that are compared at once.
PAIRS = 1_000_000
#: Stands for the word before a window where there is none in the text, or one that no item holds.
_STRANGE = (1 << 32) - 1
SPANS = "array<struct<begin: long, end: long>>"
_FOUND = (f"doc_id long, row long, digest string, n_words long, spans {SPANS}, items array<string>, "
          "longest struct<length: long, begin: long, item_id: string>")


class TestSuffixes:
    """The windows of a block of benchmark items, by length, with the places they come from."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        words = [np.frombuffer(blob, dtype=np.uint64) for _, blob in items]
        self.names = np.array([name for name, _ in items], dtype=object)
        self.vocabulary = np.unique(np.concatenate(words))
        self.first = _bitmap(self.vocabulary)
        self.pairs = _bitmap(np.concatenate([_pair(w) for w in words]))
        sizes = np.array([len(w) for w in words])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        whole = np.concatenate(words)
        self.runs = WordRuns(whole, bounds)
        rank = np.searchsorted(self.vocabulary, whole)
        self.by_length = {}
        for length in np.unique(np.minimum(sizes, window)).tolist():
            chosen = np.flatnonzero(np.minimum(sizes, window) == length)
            many = sizes[chosen] - length + 1
            item = np.repeat(chosen, many)
            place = np.arange(many.sum()) + np.repeat(bounds[chosen] - np.cumsum(many) + many, many)
            unique, key = np.unique(_keys(rank, place, length), return_inverse=True)
            # Places of one window are ordered by the word before them, 0 at an item's start.
            before = np.where(place > bounds[item], rank[place - 1] + 1, 0)
            lead = key.astype(np.int64) << 32 | before
            order = np.argsort(lead, kind="stable")
            start = np.searchsorted(key[order], np.arange(len(unique) + 1))
            self.by_length[length] = unique, start, item[order], place[order], lead[order]


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 22, dtype=bool)
    table[hashes >> np.uint64(42)] = True
    return table


def _pair(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _keys(rank: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Word sequences as byte strings whose order is that of the sequences."""
    out = np.empty((len(starts), length), dtype=">u4")
    for k in range(length):
        out[:, k] = rank[starts + k] + 1
    return out.reshape(-1).view(f"S{4 * length}") if len(starts) else np.zeros(0, f"S{4 * length}")


def _look_up(tests: TestSuffixes, words: np.ndarray, bounds: np.ndarray):
    """Where windows occur in a shard: for each window length the places and the windows' numbers."""
    known = tests.first[words >> np.uint64(42)]
    follows = np.zeros(len(words), dtype=bool)
    follows[:-1] = tests.pairs[_pair(words) >> np.uint64(42)]
    follows[bounds[1:][bounds[1:] > 0] - 1] = False  # a text's last word has no follower
    breaks = np.flatnonzero(~follows)
    run = breaks[np.searchsorted(breaks, np.arange(len(words)))] - np.arange(len(words)) if len(words) else follows
    out = {}
    for length, (keys, *_) in tests.by_length.items():
        suffixes = np.flatnonzero(known & (run >= length - 1))
        if not len(suffixes):
            continue
        used = np.zeros(len(words), dtype=bool)
        for k in range(length):
            used[suffixes + k] = True
        near = np.flatnonzero(used)
        rank = np.searchsorted(tests.vocabulary, words[near]).clip(max=len(tests.vocabulary) - 1)
        real = tests.vocabulary[rank] == words[near]
        keyed = _keys(np.where(real, rank, len(tests.vocabulary)), np.searchsorted(near, suffixes), length)
        order = np.argsort(keyed, kind="stable")
        suffixes, keyed = suffixes[order], keyed[order]
        low, high = np.searchsorted(keyed, keys, "left"), np.searchsorted(keyed, keys, "right")
        hit = np.flatnonzero(high > low)
        many = high[hit] - low[hit]
        which = np.repeat(hit, many)
        at = suffixes[np.repeat(low[hit] - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())]
        out[length] = at, which
    return out


def _expand(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers of the ranges start to stop, one range after another."""
    many = stop - start
    return np.arange(many.sum()) + np.repeat(start - np.cumsum(many) + many, many)


def _longest(tests: TestSuffixes, found: dict, words: np.ndarray, bounds: np.ndarray) -> dict[int, tuple[int, int, int]]:
    """Per text the longest match: (length, minus its place, item). A match is measured once, from its first word: a
    place in an item with the same word before it as in the text belongs to a match that began earlier."""
    runs, best = WordRuns(words, bounds), {}
    for length, (at, key) in found.items():
        _, start, item, place, lead = tests.by_length[length]
        before = words[at - 1]
        rank = np.searchsorted(tests.vocabulary, before).clip(max=len(tests.vocabulary) - 1)
        first = np.isin(at, bounds)
        before = np.where(~first & (tests.vocabulary[rank] == before), rank + 1, _STRANGE)
        same = key.astype(np.int64) << 32 | before
        # The places before and behind those with the same word.
        starts = np.concatenate([start[key], np.searchsorted(lead, same, "right")])
        stops = np.concatenate([np.searchsorted(lead, same, "left"), start[key + 1]])
        ats = np.concatenate([at, at])
        filled = stops > starts
        starts, stops, ats = starts[filled], stops[filled], ats[filled]
        if not len(ats):
            continue
        # Blocks of about PAIRS comparisons, however often a window occurs.
        block = np.cumsum(stops - starts) // PAIRS
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]])
        for i, j in zip(cuts[:-1], cuts[1:]):
            pairs = _expand(starts[i:j], stops[i:j])
            here = np.repeat(ats[i:j], stops[i:j] - starts[i:j])
            total = runs.common(here, tests.runs, place[pairs], length)
            doc = np.searchsorted(bounds, here, side="right") - 1
            order = np.lexsort((-here, total, doc))
            last = order[np.flatnonzero(np.diff(doc[order], append=-1))]
            for d, *match in zip(doc[last].tolist(), total[last].tolist(), (-here[last]).tolist(), item[pairs[last]].tolist()):
                best[d] = max(best.get(d, (0, 0, 0)), tuple(match))
    return best


def _matches(tests: TestSuffixes, texts: pa.Array) -> list[dict]:
    """For each text: its words, the spans of hit words, the items found and the longest match."""
    words, bounds = hash_words(texts, PUNCTUATION)
    out = [{"n_words": int(n), "spans": [], "items": [], "longest": None} for n in np.diff(bounds)]
    found = _look_up(tests, words, bounds)
    if not any(len(at) for at, _ in found.values()):
        return out
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    for length, (at, _) in found.items():
        edge[at] += 1  # a window length occurs at a place once at most
        edge[at + length] -= 1
    hit = np.cumsum(edge[:-1]) > 0
    owner = np.repeat(np.arange(len(out)), np.diff(bounds))
    opens = np.flatnonzero(hit & ~(np.concatenate([[False], hit[:-1]]) & (np.concatenate([[-1], owner[:-1]]) == owner)))
    closes = np.flatnonzero(hit & ~(np.concatenate([hit[1:], [False]]) & (np.concatenate([owner[1:], [-1]]) == owner))) + 1
    for a, b in zip(opens.tolist(), closes.tolist()):
        out[owner[a]]["spans"].append({"begin": a - int(bounds[owner[a]]), "end": b - int(bounds[owner[a]])})
    items: dict[int, list[np.ndarray]] = {}
    for length, (at, key) in found.items():
        _, start, item, *_ = tests.by_length[length]
        doc = np.searchsorted(bounds, at, side="right") - 1
        for d, k in np.unique(np.stack([doc, key], axis=1), axis=0).tolist():
            items.setdefault(d, []).append(item[start[k]:start[k + 1]])
    for d, several in items.items():
        out[d]["items"] = tests.names[np.unique(np.concatenate(several))].tolist()
    for d, (length, at, item) in _longest(tests, found, words, bounds).items():
        out[d]["longest"] = {"length": length, "begin": -at - int(bounds[d]), "item_id": tests.names[item]}
    return out


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, bounds = hash_words(part.column("text"), PUNCTUATION)
            blobs = [words[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(np.diff(bounds)), pa.array(blobs, pa.binary())],
                                             ["item_id", "n_words", "words"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_hit, n_items, items (sorted ids), spans (hit words, from 0),
    longest match and contaminated. Benchmark items are sent in blocks of about `block_words` words."""
    return _passages(docs, benchmark, window, block_words, id_column, text_column, F.lit(None).cast("string")).drop("digest")


def _passages(docs: DataFrame, benchmark: DataFrame, window: int, block_words: int, id_column: str, text_column: str,
              digest: Column) -> DataFrame:
    """The rows of find_passages with `digest`, a value worked out from each document."""
    spark = docs.sparkSession
    items = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
             .mapInArrow(_item_words, "item_id string, n_words long, words binary").where("n_words > 0"))
    total = items.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_words))
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                        F.monotonically_increasing_id().alias("row"), digest.alias("digest"))

    def search(k: int) -> DataFrame:
        block = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == k).select("item_id", "words").collect()
        tests = spark.sparkContext.broadcast(TestSuffixes([tuple(r) for r in block], window) if block else None)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    if tests.value is None:
                        found = [{"n_words": int(n), "spans": [], "items": [], "longest": None}
                                 for n in np.diff(hash_words(part.column("text"), PUNCTUATION)[1])]
                    else:
                        found = _matches(tests.value, part.column("text"))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), part.column("row"), part.column("digest"), *(pa.array([f[n] for f in found], kind) for n, kind in _ARROW.items())],
                        ["doc_id", "row", "digest", *_ARROW])

        return named.mapInArrow(freeing(scan), _FOUND)

    found = reduce(DataFrame.unionByName, map(search, range(blocks)))
    if blocks > 1:
        found = found.groupBy("row", "doc_id", "digest").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items"), F.max("longest").alias("longest"))
    # Spans of several blocks may overlap: count each word once.
    hit = F.expr("aggregate(sort_array(spans), struct(0L as upto, 0L as hit), (s, x) -> struct(greatest(s.upto, x.end) as upto, "
                 "s.hit + greatest(0L, x.end - greatest(s.upto, x.begin)) as hit), s -> s.hit)")
    items_found = F.array_sort(F.array_distinct("items"))
    return found.select(F.col("doc_id").alias(id_column), "digest", "n_words", hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
                        items_found.alias("items"), "spans", "longest", (F.size("spans") > 0).alias("contaminated"))


_ARROW = {"n_words": pa.int64(), "spans": pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])),
          "items": pa.list_(pa.string()), "longest": pa.struct([("length", pa.int64()), ("begin", pa.int64()), ("item_id", pa.string())])}


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns. Each is judged by its own
    text, also where ids are null or repeated."""
    digest = text_digest(F.col(text_column))
    bad = _passages(docs, benchmark, window, BLOCK_WORDS, id_column, text_column, digest).where("contaminated")
    bad_id, bad_digest = free_names(docs, "bad_id", "bad_digest")
    bad = bad.select(F.col(id_column).alias(bad_id), F.col("digest").alias(bad_digest)).distinct()
    return docs.join(bad, F.col(id_column).eqNullSafe(F.col(bad_id)) & (digest == F.col(bad_digest)), "left_anti")
