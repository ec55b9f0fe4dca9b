"""Similarity join of texts by the Jaccard similarity of their word n-grams, as a chosen-path join.

Texts with the same set of n-grams are one entry. Each entry is described by
tokens, the smallest n-gram hash under each of several hash functions, so that two
entries share a token with a probability equal to their similarity. In each run,
entries are split into buckets by tokens sampled for the bucket, and large
buckets are split again, each entry following more than one sampled token so
that similar entries still meet. Small buckets are compared by brute force on the
whole n-gram sets. Runs are repeated until a pair at the threshold meets with
the target recall. Buckets that stay large, as a crowd of near copies does, are
compared in blocks spread over many tasks, so no pair in them is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.decontamination import row_key
from kerbside.llm.sieve import possible, without
from kerbside.llm.storage import stored
from kerbside.llm.words import grams, mixed, words_of
from kerbside.operators.components import connected_components

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Tokens by which an entry is known, and how many of them the first split of a run takes.
TOKENS = 24
FIRST_SPLIT = 2
#: Larger buckets are split again, at most so many times, each entry following so many tokens.
BUCKET = 256
SPLITS = 2
PATHS = 2
#: Buckets that stay larger than this are compared in pairs of blocks of about this size.
BLOCK = 1024

_MULTIPLIERS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_SETS = f"doc_id long, row_key long, set_key long, n_grams int, grams binary, {', '.join(f't{i} long' for i in range(TOKENS))}"


def _gram_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Per text: its distinct n-grams as sorted 32-bit hashes, a key of that set, and its tokens."""
    names = ["doc_id", "row_key", "set_key", "n_grams", "grams", *(f"t{i}" for i in range(TOKENS))]
    for batch in batches:
        ids, row_keys = batch.column(0), batch.column(1)
        for words in words_of(batch.column(2)):
            hashed = grams(words.hashes, n) >> np.uint64(32)
            sets = []
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                own = hashed[a:b - n + 1] if b - a >= n else grams(words.hashes[a:b], b - a) >> np.uint64(32) if b > a else hashed[:0]
                own = np.sort(own)
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
            sizes = np.array([len(x) for x in sets])
            full = np.flatnonzero(sizes)
            every = np.concatenate(sets) if len(full) else np.zeros(0, np.uint64)
            heads = (np.cumsum(sizes) - sizes)[full]
            own_ids = ids.slice(words.first_row, words.last_row - words.first_row)
            keys = mixed(own_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            tokens = np.zeros((TOKENS, len(sets)), dtype=np.int64)
            if len(full):
                spread = mixed(every + np.uint64(1))
                keys[full] = mixed(np.add.reduceat(spread, heads) + sizes[full].astype(np.uint64))
                for i, factor in enumerate(_MULTIPLIERS):
                    tokens[i, full] = np.minimum.reduceat((spread * factor) >> np.uint64(16), heads).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [own_ids, row_keys.slice(words.first_row, len(own_ids)), pa.array(keys.view(np.int64)), pa.array(sizes.astype(np.int32)),
                 pa.array([x.astype(np.uint32).tobytes() for x in sets], pa.binary()), *map(pa.array, tokens)], names)


def _runs(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has shared a first bucket with the wanted probability."""
    missed = 1 - similarity ** FIRST_SPLIT
    return min(TOKENS // FIRST_SPLIT, max(1, math.ceil(math.log(1 - recall) / math.log(missed))))


def _buckets(rows: DataFrame) -> DataFrame:
    """Buckets of at least two entries; members is equal for buckets that hold the same entries."""
    return (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("path").alias("path"),
                                       F.bit_xor(F.xxhash64("set_key")).alias("members")).where("size > 1"))


def _sampled(entry: Column, bucket: Column, path: int) -> Column:
    """The token that the bucket's hash samples from an entry's tokens, for one of the paths."""
    return F.element_at(entry, (F.pmod(F.xxhash64(bucket, F.lit(path)), F.lit(TOKENS)) + 1).cast("int"))


def bucket_entries(entries: DataFrame, runs: int, bucket_size: int) -> DataFrame:
    """(set_key, bucket, path, size): the buckets in which entries are to be compared.

    path numbers the run and the branches taken. Buckets that hold exactly the same
    entries are compared once.
    """
    firsts = [F.struct(F.lit(r * PATHS ** SPLITS).alias("path"), F.xxhash64(
        F.lit(r), *[F.col(f"t{r * FIRST_SPLIT + i}") for i in range(FIRST_SPLIT)]).alias("bucket")) for r in range(runs)]
    rows = entries.select("set_key", F.inline(F.array(*firsts)))
    tokens = entries.select("set_key", F.array(*[f"t{i}" for i in range(TOKENS)]).alias("_tokens"))
    done = []
    for level in range(SPLITS + 1):
        sized = stored(rows.join(_buckets(rows).drop("path"), "bucket"), "similarity-buckets")
        last = level == SPLITS
        done.append(sized if last else sized.where(F.col("size") <= bucket_size))
        if not last:
            step = PATHS ** (SPLITS - level - 1)
            branches = [F.struct((F.col("path") + i * step).alias("path"),
                                 F.xxhash64("bucket", F.lit(i), _sampled(F.col("_tokens"), F.col("bucket"), i)).alias("bucket"))
                        for i in range(PATHS)]
            rows = sized.where(F.col("size") > bucket_size).join(tokens, "set_key").select(
                "set_key", F.inline(F.array(*branches)))
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    kept = (found.groupBy("members", "size").agg(F.min(F.struct("path", "bucket")).alias("first"))
                 .select(F.col("first.bucket").alias("bucket")))
    return found.select("set_key", "bucket", "path", "size").join(kept, "bucket")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each two of the sets share."""
    sizes = [len(x) for x in sets]
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.concatenate(([True], every[1:] != every[:-1]))
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], (np.cumsum(new & common) - 1)[common]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        counts += has @ has.T
    return counts


def _compare(group: pa.Table, slots: int, similarity: float) -> list[tuple[int, int, int]]:
    """(set_key, root, links) of the entries in one bucket, or in two blocks of one, that have a similar partner.

    A pair that meets in several buckets adds to links only in the first of them.
    """
    keys, first = np.unique(group["set_key"].to_numpy(), return_index=True)
    if len(keys) < 2:
        return []
    group = group.take(pa.array(first))
    sets = [np.frombuffer(x, dtype=np.uint32) for x in group["grams"].to_pylist()]
    n = np.array([len(x) for x in sets], dtype=np.float32)
    shared = _shared_counts(sets)
    alike = shared >= np.float32(similarity) * (n[:, None] + n[None, :] - shared) - np.float32(1e-3)
    np.fill_diagonal(alike, False)
    block, pair = group["block"].to_numpy(), group["pair"][0].as_py()
    if pair["low"] != pair["high"]:
        alike &= block[:, None] != block[None, :]
    if not alike.any():
        return []
    places = np.zeros((slots, len(keys)), dtype=np.int64)
    for i, (paths, buckets) in enumerate(zip(group["paths"].to_pylist(), group["buckets"].to_pylist(), strict=True)):
        places[paths, i] = buckets
    earlier = np.zeros_like(alike)
    for place in places[:group["path"][0].as_py()]:
        if place.any():
            earlier |= (place[:, None] == place[None, :]) & (place[:, None] != 0)
    copies = group["copies"].to_numpy()
    links = (alike & ~earlier) @ copies
    root = np.arange(len(keys))
    while True:
        lower = np.minimum(root, np.where(alike, root[None, :], len(keys)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return [(int(keys[i]), int(keys[root[i]]), int(links[i])) for i in np.flatnonzero(alike.any(axis=1))]


def _compare_sorted(batches: Iterator[pa.RecordBatch], slots: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Runs _compare on each group of rows that are equal in bucket and pair; the rows come sorted by these."""
    def out(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                          ["set_key", "root", "links"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        group = batch.column("group").to_numpy()
        cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
        rows, start = [], 0
        for cut in [*cuts.tolist(), len(batch)]:
            if held and group[start] != last:
                rows += _compare(pa.Table.from_batches(held), slots, similarity)
                held = []
            held.append(batch.slice(start, cut - start))
            last, start = group[start], cut
        if rows:
            yield out(rows)
    if held:
        yield out(_compare(pa.Table.from_batches(held), slots, similarity))


def similar_texts(docs: DataFrame, text: str = "text", id_col: str = "doc_id", n: int = NGRAM,
                  similarity: float = SIMILARITY, recall: float = RECALL, bucket_size: int = BUCKET) -> DataFrame:
    """One row per input row: id, class_id, n_links and n_grams.

    Two texts are linked if the Jaccard similarity of their sets of word n-grams is at
    least ``similarity``; a text of fewer than n words, but not none, is one n-gram. A
    class holds all texts connected by links; class_id is the smallest id in it, and
    n_links the number of other rows a row is linked with. Copies count as links without
    being listed in pairs. Texts without words (null and empty ones too) are a class
    of their own with no links. Rows repeated with the same id count as copies. Null
    ids are allowed. Other columns are ignored, and an empty table gives an empty result.
    """
    return _classes(docs, text, id_col, n, similarity, recall, bucket_size).select("doc_id", "class_id", "n_links", "n_grams")


def _classes(docs: DataFrame, text: str, id_col: str, n: int = NGRAM, similarity: float = SIMILARITY,
             recall: float = RECALL, bucket_size: int = BUCKET) -> DataFrame:
    """similar_texts with row_key, the row's id and text, and first_key, the row_key of the one row that may stand for the class."""
    sets = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text).alias("row_key"), F.col(text).alias("text"))
                      .mapInArrow(lambda batches: _gram_sets(batches, n), _SETS)
                      .withColumn("place", F.monotonically_increasing_id()), "similarity-sets")
    # Filled ids come before null ones.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    entries = stored(sets.where("n_grams > 0").groupBy("set_key").agg(
        F.min(order).alias("first"), F.min("place").alias("place"), F.count(F.lit(1)).alias("copies"),
        *[F.min(f"t{i}").alias(f"t{i}") for i in range(TOKENS)]), "similarity-entries")
    runs = _runs(similarity, recall)
    places = stored(bucket_entries(entries, runs, bucket_size), "similarity-places")
    compared = stored(_compared(places, entries, sets, runs * PATHS ** SPLITS, similarity), "similarity-links")

    classes = connected_components(compared.select("set_key", "root"))
    known = (entries.select("set_key", "first", "copies")
                    .join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
                    .join(compared.groupBy("set_key").agg(F.sum("links").alias("links")), "set_key", "left")
                    .withColumn("component", F.coalesce("component", "set_key")))
    least = known.groupBy("component").agg(F.min("first").alias("least"))
    known = known.join(least, "component").select(
        "set_key", F.col("least.doc_id").alias("class_id"), F.col("least.row_key").alias("first_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sets.select("doc_id", "row_key", "set_key", "n_grams").join(known, "set_key", "left").select(
        "doc_id", "row_key", F.coalesce("class_id", "doc_id").alias("class_id"), "first_key",
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_grams")


def one_of_each(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents with their columns, but of each class of similar texts only the one with the smallest id.

    Rows are told apart by id and text, so null ids and ids given to several texts are allowed. Of
    rows repeated with the same id and text one stays. Texts without words all stay.
    """
    found = stored(_classes(docs, text, id_col).where("n_links > 0").groupBy("row_key").agg(
        (F.min("first_key") == F.col("row_key")).alias("first"), (F.count(F.lit(1)) > 1).alias("repeated")), "similar-rows")
    key = row_key(id_col, text)
    others = found.where(~F.col("first") | F.col("repeated")).select(F.col("row_key").alias("_key"))
    again = stored(found.where(F.col("first") & F.col("repeated")).select(F.col("row_key").alias("_key")), "repeated-rows")
    rest = without(docs, key, others)
    once = possible(docs, key, again).join(again, key == F.col("_key"), "left_semi")
    return rest.union(once.withColumn("_key", key).dropDuplicates(["_key"]).drop("_key"))


def _compared(places: DataFrame, entries: DataFrame, sets: DataFrame, slots: int, similarity: float) -> DataFrame:
    """(set_key, root, links) from each bucket; large buckets are compared in pairs of blocks."""
    # All else about an entry is gathered first, so that its n-grams are shuffled only twice: to the entry and to its buckets.
    # Only those of entries with a possible partner are, and of equal sets only one.
    of_entry = places.groupBy("set_key").agg(F.collect_list(F.struct("path", "bucket", "size")).alias("at"))
    wanted = stored(of_entry.join(entries.select("set_key", "place", "copies"), "set_key"), "similarity-wanted")
    grams = possible(sets.select("place", "grams"), F.xxhash64("place"), wanted.select(F.xxhash64("place").alias("key")))
    members = grams.join(wanted, "place").select("set_key", "grams", "copies", F.col("at.path").alias("paths"),
                                                 F.col("at.bucket").alias("buckets"), F.inline("at"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("set_key", F.lit(1)), blocks).cast("int")
    pairs = F.expr("transform(sequence(0, blocks - 1), b -> struct(least(b, block) AS low, greatest(b, block) AS high))")
    spread = (members.withColumn("blocks", blocks).withColumn("block", block)
                     .select("set_key", "grams", "copies", "paths", "buckets", "bucket", "path", "block", F.explode(pairs).alias("pair"))
                     .withColumn("group", F.xxhash64("bucket", "pair")))
    return (spread.repartition("group").sortWithinPartitions("group")
                  .mapInArrow(lambda batches: _compare_sorted(batches, slots, similarity), "set_key long, root long, links long"))
