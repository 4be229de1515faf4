"""Exact set-similarity join of documents on word shingles, by partitioning the shingle universe.

Two sets with Jaccard similarity t or more differ in at most H = s(1-t)/t shingles, s being the
smaller set's size. Hashing cuts the universe into segments; H differences cannot reach more than H
of them, so similar sets agree wholly on some segment. The method has four parts:

- Size bands. All sets of a band use one partition of the universe, made for the band's largest set.
  A set is indexed in its own band, and in every band below that can hold smaller partners.
- Segment subsets. A set's shingles inside one segment give one 64-bit key; similar sets share a key.
- One-deletion neighbourhoods. A double-width segment tolerates one difference: it is indexed as it
  is and with each single shingle left out. `allocate` weighs how many keys that costs against the
  chance that small segments of unrelated sets agree.
- Spare segments. There are more segments than differences, and a set leaves out as many of its emptiest as
  the spare ones allow. Segments with no or one shingle say little: unrelated sets agree on them, ever
  more as documents are added. All sets rank segments alike, so the best one that two similar sets share stays.

Keys shared by few sets give candidate pairs, keys shared by many give blocks of sets. Sketches of about a
bit a shingle rule out most of them: they bound the difference from below, so no link is lost. What is left
falls into families, whose whole sets are compared block by block; a block passes on a spanning forest of
its links, so a large group of copies yields links in proportion to its size.

Defined cases: a text with fewer words than a shingle is one shingle of all its words; a text without
words has no shingles and no links; equal sets count as one until the end; rows that share an id, or have
none, are compared one by one, and a group of rows without ids has a null component_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifload.llm.components import connected_components
from cifload.llm.staging import free_names, staged
from cifload.llm.text_arrays import WHITE_SPACE, freeing, hash_words, mix, slices, text_bytes

#: Largest set size of the first band and growth from band to band.
FIRST_BAND, GROWTH = 8, 1.4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _constant(i: int) -> np.uint64:
    return np.uint64(i * int(_ODD) % 2**64)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and where each text's begin."""
    hashes, bounds = hash_words(texts, WHITE_SPACE)
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    width = np.minimum(counts, words)
    # Word i opens a shingle if the text has enough words after it; short texts have one shingle.
    last = bounds[1:] - width
    opens = np.arange(len(hashes)) <= last[rows]
    grams = np.zeros(len(hashes), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        part = mix(padded[k:k + len(hashes)] + _constant(k + 1))
        grams += np.where(width[rows] > k, part, np.uint64(0))
    grams, rows = mix(grams[opens]), rows[opens]
    starts = np.searchsorted(rows, np.arange(len(counts) + 1))
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        grams[a:b].sort()
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[fresh], np.searchsorted(rows[fresh], np.arange(len(counts) + 1))


def band_limits(largest: int) -> list[int]:
    """Largest set size of each band, up to one that holds `largest`."""
    limits = [FIRST_BAND]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, int(limits[-1] * GROWTH)))
    return limits


@cache
def segment_votes(largest: int, similar: int) -> tuple[int, bool]:
    """Into how many parts a band cuts the universe, and whether its sets can then leave out their empty segments. If
    twice the possible differences allow it, they can leave out those with one shingle, too."""
    differences = largest * (100 - similar) // similar
    for votes in range(differences + 2, 2 * differences + 3):
        mean = largest / votes
        empty, spare = votes * math.exp(-mean), votes - differences - 1
        if spare >= empty * (1 + mean):
            break
    return votes, spare >= empty


def allocate(smallest: int, votes: int, documents: int) -> int:
    """How many double-width segments a band gets: the number with the least expected cost, counted in keys per set.
    Two unrelated sets agree on a segment mostly when both have hardly any shingles there; `documents` counts
    those that index such segments."""
    def small(mean: float) -> float:
        return math.exp(-mean) * (1 + mean + mean * mean / 2)

    mean = smallest / votes
    def cost(wide: int) -> float:
        single = votes - 2 * wide
        return single + wide * (1 + 2 * mean) + 1e-5 * documents * (single * small(mean) + wide * small(2 * mean))

    return min((0, votes // 2), key=cost) if documents else 0


def _index(grams: np.ndarray, starts: np.ndarray, docs: np.ndarray, band: int, limits: list[int], similar: int,
           documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the given documents in one band: (document, key) arrays."""
    size = starts[docs + 1] - starts[docs]
    # Similar sets differ in no more shingles than this, whichever of them is looked at.
    differences = np.minimum(size, limits[band]) * (100 - similar) // similar
    docs, size, differences = (x[differences > 0] for x in (docs, size, differences))
    if not len(docs):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)  # only equal sets are similar
    votes, spared = segment_votes(limits[band], similar)
    wide = allocate(limits[band - 1] + 1 if band else 1, votes, 0 if spared else documents)
    segments = votes - wide
    at = np.repeat(starts[docs] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    own, x = np.repeat(np.arange(len(docs)), size), grams[at]
    vote = (((x >> np.uint64(32)) * np.uint64(votes)) >> np.uint64(32)).astype(np.int64)
    segment = np.where(vote < 2 * wide, vote // 2, vote - wide)
    cell = own * segments + segment  # ascending, as shingles are sorted by hash
    value = mix(x * _ODD)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    total, count = np.zeros(len(docs) * segments, np.uint64), np.zeros(len(docs) * segments, np.uint64)
    total[cell[first]] = np.add.reduceat(value, first)
    count[cell[first]] = np.diff(np.concatenate([first, [len(cell)]]))
    salt = mix(_constant(band * 1_000_003 + 1) + np.arange(segments, dtype=np.uint64))
    total = total.reshape(-1, segments) + salt
    found = mix(total)
    # Of the single segments at least votes - differences agree if no double one does, so as many but one can go:
    # those with the fewest shingles, ranked by what they hold, which is the same for all sets that agree.
    rank = np.minimum(count, np.uint64(255)).reshape(-1, segments) << np.uint64(56) | found >> np.uint64(8)
    rank[:, :wide] = np.iinfo(np.uint64).max
    stay = wide + np.maximum(differences + 1 - 2 * wide, 0)
    least = np.sort(rank, axis=1)[np.arange(len(docs)), segments - stay]
    rows, places = np.nonzero(rank >= least[:, None])
    keys = found[rows, places]
    if wide:
        double = segment < wide
        rows = np.concatenate([rows, own[double]])
        keys = np.concatenate([keys, mix(total.ravel()[cell[double]] - value[double])])
    return docs[rows], keys


def _set_hashes(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per set, the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ _ODD), dtype=np.uint64)])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64) * _ODD).view(np.int64)


def _parities(grams: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each set's sketch: whether an odd number of its shingles falls on each of 64, 128, 256 ... bits, at
    least one bit a shingle. Two sketches differ in no more bits than their sets do in shingles."""
    size = np.diff(starts)
    bits = 64 << np.ceil(np.log2(np.maximum(size, 64) / 64)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    at = np.repeat(ends[:-1], size) + (grams & np.repeat(bits - 1, size).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=ends[-1]) & 1).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((ends // 8).astype(np.int32)),
                                                          pa.py_buffer(np.packbits(odd, bitorder="little"))])


def _signatures(words: int):
    """Per document: its text's hash, its set's size, the set's own hash and its sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                grams, starts = shingles(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(starts)), pa.array(_set_hashes(grams, starts)), _parities(grams, starts)],
                    ["doc_id", "text_hash", "n_shingles", "set_id", "sketch"])

    return sign


def _packed(keys: np.ndarray, sets: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row per part of the key space: the lower halves of its keys and the sets that have them."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    filled, counts = np.unique(part, return_counts=True)
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    low, sets = keys[order].astype(np.uint32), sets[order]
    return pa.RecordBatch.from_arrays(
        [pa.array(filled), *(pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(ends * x.itemsize), pa.py_buffer(x)])
                             for x in (low, sets))], ["part", "keys", "sets"])


def _index_keys(words: int, similar: int, documents: int, parts: int, together: int = 1 << 21):
    """The index keys of all sets, packed by part of the key space."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                grams, starts = shingles(part.column("text"), words)
                size, sets = np.diff(starts), _set_hashes(grams, starts)
                # Equal sets have equal keys: one of a task is enough.
                new = np.array([n > 0 and not (s in seen or seen.add(s)) for s, n in zip(sets.tolist(), size.tolist())], dtype=bool)
                limits = band_limits(int(size.max(initial=1)))
                bands = np.searchsorted(limits, size)
                for band in np.unique(bands[new]).tolist():
                    docs = np.flatnonzero(new & (bands == band))
                    for place in range(band, -1, -1):
                        chosen = docs[size[docs] * similar <= limits[place] * 100]
                        if not len(chosen):
                            break
                        rows, keys = _index(grams, starts, chosen, place, limits, similar, documents)
                        held.append((keys, sets[rows]))
                if sum(len(k) for k, _ in held) > together:
                    yield _packed(*map(np.concatenate, zip(*held)), parts)
                    held = []
        if held:
            yield _packed(*map(np.concatenate, zip(*held)), parts)

    return index


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that several sets have, with these sets. A key is remembered with its first set alone, so
    a frequent key takes no more memory than a rare one."""
    known, firsts, told = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    for batch in batches:
        for rows in slices(batch, "sets", 8 << 20, rows=1 << 20):
            low, ends = text_bytes(rows.column("keys"))
            upper = np.repeat(rows.column("part").to_numpy().astype(np.int64) << 32, np.diff(ends) // 4)
            keys = np.concatenate([known, upper | np.frombuffer(low.tobytes(), np.uint32)])
            sets = np.concatenate([firsts, np.frombuffer(text_bytes(rows.column("sets"))[0].tobytes(), np.int64)])
            told = np.concatenate([told, np.zeros(len(keys) - len(told), bool)])
            order = np.argsort(keys, kind="stable")
            keys, sets, told = keys[order], sets[order], told[order]
            opens = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
            at = np.flatnonzero(opens)
            other = sets != np.repeat(sets[at], np.diff(np.append(at, len(keys))))
            shared = told[at] | (np.logical_or.reduceat(other, at) if len(at) else told[at])
            other[at] = shared & ~told[at]
            yield pa.RecordBatch.from_arrays([pa.array(keys[other]), pa.array(sets[other])], ["key", "set_id"])
            known, firsts, told = keys[at], sets[at], shared


def _sketch_words(sketches: pa.Array, width: int) -> np.ndarray:
    """Sketches of one length as rows of 64-bit words, folded to `width` of them."""
    data, _ = text_bytes(sketches)
    rows = np.frombuffer(data.tobytes(), np.uint64).reshape(len(sketches), -1)
    while rows.shape[1] > width:
        rows = rows[:, :rows.shape[1] // 2] ^ rows[:, rows.shape[1] // 2:]
    return rows


def _near_pairs(similar: int):
    """Leave out the pairs whose sketches differ more than similar sets can."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            wide = [pc.binary_length(c).to_numpy() // 8 for c in (x, y)]
            total, apart = batch.column("shingles").to_numpy(), np.zeros(batch.num_rows, np.int64)
            for u, v in set(zip(wide[0].tolist(), wide[1].tolist())):
                rows = np.flatnonzero((wide[0] == u) & (wide[1] == v))
                left, right = (_sketch_words(c.take(pa.array(rows)), min(u, v)) for c in (x, y))
                apart[rows] = np.bitwise_count(left ^ right).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array((100 + similar) * apart <= (100 - similar) * total))

    return compare


def _forest(ids: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Links among the given sets as a spanning forest: every linked set with the first of its group."""
    np.fill_diagonal(linked, True)
    group, before = np.arange(len(ids)), None
    while before is None or (group != before).any():
        before, group = group, np.where(linked, group[None, :], len(ids)).min(axis=1)
        group = group[group]
    far = group != np.arange(len(ids))
    return pa.table({"a": ids[group[far]], "b": ids[far]})


def _near_in_block(similar: int):
    """Sets of a block whose sketches differ no more than those of similar sets can, as a spanning forest."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sketches, size = table.column("sketch").combine_chunks(), table.column("n_shingles").to_numpy()
        wide = pc.binary_length(sketches).to_numpy() // 8
        near = np.zeros((len(size), len(size)), dtype=bool)
        for u in np.unique(wide).tolist():
            for v in np.unique(wide[wide >= u]).tolist():
                left, right = np.flatnonzero(wide == u), np.flatnonzero(wide == v)
                x, y = (_sketch_words(sketches.take(pa.array(rows)), u) for rows in (left, right))
                apart = np.zeros((len(left), len(right)), np.int64)
                for word in range(u):
                    apart += np.bitwise_count(x[:, word, None] ^ y[None, :, word])
                close = (100 + similar) * apart <= (100 - similar) * (size[left, None] + size[None, right])
                near[np.ix_(left, right)] = close
                near[np.ix_(right, left)] = close.T
        return _forest(table.column("set_id").to_numpy(), near)

    return compare


def _whole_sets(words: int):
    """The shingles of each wanted set, from the text of a document that has it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                grams, starts = shingles(part.column("text"), words)
                found = pa.RecordBatch.from_arrays(
                    [part.column("set_id"), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(grams.view(np.int64)))],
                    ["set_id", "shingles"])
                # Repeated rows give a set several times: one of a task is enough.
                yield found.filter(pa.array([not (s in seen or seen.add(s)) for s in part.column("set_id").to_pylist()], pa.bool_()))

    return read


def _compare_block(similar: int):
    """Links between the whole sets of a block, as a spanning forest."""
    def compare(table: pa.Table) -> pa.Table:
        once = np.unique(table.column("set_id").to_numpy(), return_index=True)[1]
        table = table.take(once) if len(once) < len(table) else table
        ids = table.column("set_id").to_numpy()
        sets = [s.values.to_numpy() for s in table.column("shingles").combine_chunks()]
        size = np.array([len(s) for s in sets])
        rows = np.repeat(np.arange(len(sets)), size)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        width = 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [start, start + width])
            dense = np.zeros((len(sets), width), dtype=np.float32)
            dense[rows[a:b], column[a:b] - start] = 1
            common += dense @ dense.T
        linked = 100 * common >= similar * (size[:, None] + size[None, :] - common)
        return _forest(ids, linked)

    return compare


def _block_pairs(members: DataFrame, group: str, block: int) -> DataFrame:
    """Deal the sets of each group into blocks and pair these, so that any two sets meet in some (group, i, j)
    with about `block` sets at most."""
    counted = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / (block // 2)).cast("int").alias("blocks"))
    mine = members.join(counted, group).withColumn("mine", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (mine.select(group, "set_id", "mine", "blocks", other.alias("other")).where("other != mine or blocks = 1")
            .select(group, "set_id", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))


def _short_list(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A written list of ids, to be broadcast if it is short: then the texts it is joined with stay in place."""
    return F.broadcast(ids) if ids.count() <= most else ids


def similar_groups(docs: DataFrame, words: int = 5, similar: int = 80, id_column: str = "doc_id", text_column: str = "text",
                   few: int = 32, block: int = 256) -> DataFrame:
    """One row per document: its id, n_shingles and component_id, the smallest id reachable over links of
    at least `similar` percent. Keys shared by up to `few` sets give pairs, others blocks of sketches;
    whole sets are compared in blocks of `block`."""
    return _grouped(docs, words, similar, id_column, text_column, few, block).select(
        F.col("doc_id").alias(id_column), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def _row_key() -> Column:
    """What tells a row from others, whether its id is null, repeated or neither; null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")


def _grouped(docs: DataFrame, words: int, similar: int, id_column: str, text_column: str, few: int = 32, block: int = 256) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles and the least row key of its group, null without shingles."""
    spark = docs.sparkSession
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                        _text_hash(F.col(text_column)).alias("text_hash"))
    signed = staged(named.mapInArrow(freeing(_signatures(words)), "doc_id long, text_hash long, n_shingles long, set_id long, sketch binary"), "signatures")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = named.select("text").mapInArrow(freeing(_index_keys(words, similar, signed.count(), parts)), "part int, keys binary, sets binary")
    members = staged(packed.repartitionById(parts, F.col("part")).mapInArrow(freeing(_shared_keys), "key long, set_id long").distinct(), "shared-keys")
    sized = members.join(members.groupBy("key").agg(F.count(F.lit(1)).alias("sets")), "key")
    small = sized.where(F.col("sets") <= few).select("key", "set_id")
    pairs = (small.withColumnRenamed("set_id", "a").join(small.withColumnRenamed("set_id", "b"), "key")
             .where("a < b").select("a", "b").distinct())
    sketches = staged(signed.where("n_shingles > 0").select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"]), "sketches")
    near = (pairs.join(sketches.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("x")), "a")
            .join(sketches.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("y")), "b")
            .select("a", "b", "x", "y", (F.col("n") + F.col("m")).alias("shingles")).mapInArrow(freeing(_near_pairs(similar)), "a long, b long"))
    crowded = (_block_pairs(sized.where(F.col("sets") > few).select("key", "set_id"), "key", 4 * block).join(sketches, "set_id")
               .groupBy("key", "i", "j").applyInArrow(_near_in_block(similar), "a long, b long"))
    # Similar sets lie in one family; the whole sets of its members decide.
    family = staged(connected_components(near.unionByName(crowded)).select("root", F.col("node").alias("set_id")), "families")
    holders = staged(signed.select("set_id", _row_key().alias("key")).join(family, "set_id", "left_semi")
                     .groupBy("set_id").agg(F.min("key").alias("key"))
                     .select("set_id", F.col("key.doc_id").alias("_id"), F.col("key.text_hash").alias("_hash")), "holders")
    held = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    sets = (named.join(_short_list(holders), held).select("set_id", "text")
            .mapInArrow(freeing(_whole_sets(words)), "set_id long, shingles array<long>"))
    linked = connected_components(_block_pairs(family, "root", block).join(sets, "set_id")
                                  .groupBy("root", "i", "j").applyInArrow(_compare_block(similar), "a long, b long"))
    classes = (signed.where("n_shingles > 0").groupBy("set_id").agg(F.min(_row_key()).alias("first"))
               .join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("set_id", "first", F.coalesce("root", "set_id").alias("root")))
    least = classes.drop("first").join(classes.groupBy("root").agg(F.min("first").alias("first")), "root")
    named_sets = staged(least.select("set_id", "first"), "components")
    return signed.select("doc_id", "text_hash", "n_shingles", "set_id").join(named_sets, "set_id", "left").drop("set_id")


def drop_similar(docs: DataFrame, words: int = 5, similar: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group of similar ones, with all its columns; null ids come
    last, and of repeated rows with the same id and text one stays."""
    marked_id, marked_hash = free_names(docs, "marked_id", "marked_hash")
    marks = staged(_grouped(docs, words, similar, id_column, text_column).where("n_shingles > 0")
                   .select(F.col("doc_id").alias(marked_id), F.col("text_hash").alias(marked_hash), F.col("first").eqNullSafe(_row_key()).alias("kept"))
                   .groupBy(marked_id, marked_hash, "kept").agg(F.count(F.lit(1)).alias("rows")).where("not kept or rows > 1"), "lost")
    match = F.col(id_column).cast("long").eqNullSafe(F.col(marked_id)) & (_text_hash(F.col(text_column)) == F.col(marked_hash))
    stay = docs.join(_short_list(marks.where("not kept").select(marked_id, marked_hash)), match, "left_anti")
    repeated = marks.where("kept").select(marked_id, marked_hash)
    if not repeated.isEmpty():
        once = stay.join(_short_list(repeated), match, "left_semi").dropDuplicates([id_column, text_column])
        stay = stay.join(_short_list(repeated), match, "left_anti").unionByName(once)
    return stay
