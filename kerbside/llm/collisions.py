"""Near-duplicate texts by an inverted join on the coordinates of MinHash signatures.

A text is a set of word shingles. Each coordinate of its signature holds the smallest shingles under
HASHES hash functions, so two texts agree in a coordinate with a probability of their Jaccard similarity
to the power of HASHES: often if they are near copies, hardly ever if they only share common phrases.
Every set is posted under its coordinate-value pairs, and
sets that collide in enough of them are candidates. Three rules keep this small:

- Values that only one set has are never posted, and a set with too few shared values
  cannot have a partner.
- Prefix: two sets that agree in ``matches`` of their shared values also agree in one of
  the rarest; so only the rarest are posted, and the long lists of common values are skipped.
- Skip: within a list, two sets that are already connected are not compared, so a crowd
  of near copies costs about one comparison each. No list of pairs is ever written.

Candidates end up in crowds, within which the whole sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.decontamination import row_key
from kerbside.llm.groups import whole_groups
from kerbside.llm.sieve import possible
from kerbside.llm.storage import stored
from kerbside.llm.words import grams, mixed, words_of
from kerbside.operators.components import connected_components

SHINGLE = 2
#: Shared shingles times 100 must reach so many times the shingles of both texts together.
PERCENT = 80
COORDINATES = 32
HASHES = 4
#: The greatest chance that a pair just at the threshold is missed.
MISSED = 1e-5
#: Groups of more sets than this are compared in parts: signatures, and whole texts.
SIGNATURE_BLOCK = 8192
TEXT_BLOCK = 2048

#: Words end only at ASCII white space.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[*range(0x09, 0x0E), 0x20]] = False
_FACTORS = mixed(np.arange(1, 1025, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
_SIGNATURES = "doc_id long, row_key long, set_key long, n_shingles long, places array<long>"
_LINKS = "key long, other long"


def least_matches(coordinates: int = COORDINATES, percent: int = PERCENT, missed: float = MISSED) -> int:
    """The most collisions that a pair at the threshold reaches with a probability of 1 - ``missed`` or more."""
    alike, below = (percent / 100) ** HASHES, 0.0
    for matches in range(coordinates):
        below += comb(coordinates, matches) * alike ** matches * (1 - alike) ** (coordinates - matches)
        if below > missed:
            return max(1, matches)
    return coordinates


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted 64-bit hashes of the distinct shingles of each text) for parts of a text column."""
    for words in words_of(texts, IN_WORD):
        every = grams(words.hashes, size)
        sets = []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            own = np.sort(every[a:b - size + 1] if b - a >= size else grams(words.hashes[a:b], max(1, b - a)))
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
        yield words.first_row, sets


def _signatures(batches: Iterator[pa.RecordBatch], size: int, coordinates: int) -> Iterator[pa.RecordBatch]:
    """Per text: a key of its set, the set's size, and a number for each coordinate-value pair."""
    names = ["doc_id", "row_key", "set_key", "n_shingles", "places"]
    for batch in batches:
        for first, sets in shingle_sets(batch.column(2), size):
            sizes = np.array([len(x) for x in sets])
            full = np.flatnonzero(sizes)
            keys = np.zeros(len(sets), dtype=np.uint64)
            places = np.zeros((len(sets), coordinates), dtype=np.int64)
            if len(full):
                every = np.concatenate(sets)
                heads = (np.cumsum(sizes) - sizes)[full]
                keys[full] = mixed(np.add.reduceat(mixed(every + np.uint64(1)), heads) + sizes[full].astype(np.uint64))
                for i in range(coordinates):
                    values = np.zeros(len(full), dtype=np.uint64)
                    for factor in _FACTORS[i * HASHES:(i + 1) * HASHES]:
                        values = mixed(values ^ np.minimum.reduceat(every * factor, heads))
                    values >>= np.uint64(16)
                    places[full, i] = (values | np.uint64(i) << np.uint64(48)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), batch.column(1).slice(first, len(sets)), pa.array(keys.view(np.int64)),
                 pa.array(sizes), pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * coordinates, places.ravel())],
                names)


def connected_rows(group: np.ndarray, label: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(rows, first row connected with each): what is connected through alike rows within each group.

    Equal groups stand together. ``alike`` compares the rows at two arrays of positions.
    Rows with equal labels in a group count as connected from the start, and one of them stands for all.
    """
    order = np.lexsort((label, group))
    root = np.arange(len(group))
    known = (group[order][1:] == group[order][:-1]) & (label[order][1:] == label[order][:-1])
    heads = order[np.maximum.accumulate(np.where(np.concatenate(([True], ~known)), np.arange(len(group)), 0))]
    root[order] = heads
    heads = root == np.arange(len(group))
    active = np.arange(len(group))
    shift = 1
    while len(active := active[active + shift < len(group)]):
        active = active[group[active] == group[active + shift]]
        apart = active[root[active] != root[active + shift]]
        if len(apart):
            for a in apart[alike(apart, apart + shift)].tolist():
                x, y = a, a + shift
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                root[max(x, y)] = min(x, y)
            while (root != root[root]).any():
                root = root[root]
        if shift & (shift - 1) == 0:  # now and then, leave out the groups that are all connected
            first = np.concatenate(([True], group[1:] != group[:-1]))
            number = np.cumsum(first) - 1
            split = np.zeros(number[-1] + 1, dtype=bool)
            split[number[root != root[np.flatnonzero(first)][number]]] = True
            active = active[split[number[active]]]
        shift += 1
    moved = np.flatnonzero(heads & (root != np.arange(len(group))))
    return moved, root[moved]


def _links(batches: Iterator[pa.RecordBatch], compare: Callable) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, "group"):
        if len(rows) < 2:
            continue
        keys, group = rows["key"].to_numpy(), rows["group"].to_numpy()
        found, first = connected_rows(group, rows["label"].to_numpy(), compare(rows["content"].combine_chunks()))
        yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(keys[first])], ["key", "other"])


def _compare_signatures(places: pa.Array, matches: int) -> Callable:
    places = places.flatten().to_numpy().reshape(len(places), -1)
    return lambda a, b: (places[a] == places[b]).sum(axis=1) >= matches


def _compare_texts(texts: pa.Array, size: int, percent: int) -> Callable:
    sets = [own for _, part in shingle_sets(texts, size) for own in part]
    sizes = np.array([len(x) for x in sets])

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
        for i in np.flatnonzero(out):
            both = np.concatenate((sets[a[i]], sets[b[i]]))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out[i] = 100 * shared >= percent * (len(both) - shared)
        return out
    return alike


def connected_within(groups: DataFrame, contents: DataFrame, compare: Callable, block: int, name: str) -> DataFrame:
    """(node, component) of the keys that are connected through alike members of the same group.

    ``groups`` has group and key, ``contents`` key and content. A large group is first compared in parts
    that share one member, which connects a crowd of near copies. Then only the members that are
    still apart from that one are compared with all others, in pairs of blocks.
    """
    def linked(rows: DataFrame) -> DataFrame:
        # Once written, the small side's size is known, and the contents need no exchange where it can be broadcast.
        return (stored(rows, f"{name}-groups").join(contents, "key").repartition("group").sortWithinPartitions("group")
                    .mapInArrow(lambda batches: _links(batches, compare), _LINKS))

    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min("key").alias("leader")).where("size > 1")
    members = stored(groups.join(sizes, "group").withColumn("parts", F.ceil(F.col("size") / block).cast("int")), f"{name}-members")
    parts = F.when(F.col("key") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")))
    first = stored(linked(members.withColumn("part", F.explode(parts)).select(
        F.xxhash64("group", "part").alias("group"), "key", F.col("key").alias("label"))), f"{name}-links")
    classes = connected_components(first)
    large = members.where("parts > 1")
    if large.isEmpty():
        return classes
    labels = large.join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("component", "key"))
    leaders = labels.where("key = leader").select("group", F.col("label").alias("main"))
    sides = stored(labels.join(leaders, "group").select("group", "key", "label", (F.col("label") != F.col("main")).alias("apart")),
                   f"{name}-sides")
    if sides.where("apart").isEmpty():
        return classes
    blocks = sides.groupBy("group").agg(F.ceil(F.count_if("apart") / block).cast("int").alias("n_apart"),
                                        F.ceil(F.count_if(~F.col("apart")) / block).cast("int").alias("n_rest")).where("n_apart > 0")
    at = F.when(F.col("apart"), F.pmod(F.xxhash64("key"), F.col("n_apart"))).otherwise(
        F.col("n_apart") + F.pmod(F.xxhash64("key"), F.col("n_rest"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("apart"), F.col("n_apart") + F.col("n_rest")).otherwise(F.col("n_apart")) - 1)
    pairs = (sides.join(blocks, "group").withColumn("at", at).withColumn("with", F.explode(others))
                  .select(F.xxhash64("group", F.least("at", "with"), F.greatest("at", "with")).alias("group"), "key", "label"))
    return connected_components(first.union(stored(linked(pairs), f"{name}-more-links")))


def rare_postings(sets: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """(group, set_key): the sets under each of their rarest coordinate-value pairs.

    Of its values that other sets have too, a set leaves out the ``matches`` - 1 most common.
    Lists of the same sets are kept once.
    """
    rows = sets.select("set_key", F.explode("places").alias("place"))
    common = rows.groupBy("place").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    rarest = F.expr(f"slice(array_sort(collect_list(struct(sets, place))), 1, greatest(0, count(1) - {matches - 1}))")
    posted = stored(rows.join(common, "place").groupBy("set_key").agg(rarest.alias("kept"))
                        .select("set_key", F.explode("kept.place").alias("group")), "signature-postings")
    lists = posted.groupBy("group").agg(F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("set_key")).alias("members"))
    once = lists.where("sets > 1").groupBy("sets", "members").agg(F.min("group").alias("group")).select("group")
    return posted.join(once, "group")


def near_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle: int = SHINGLE,
                    percent: int = PERCENT, coordinates: int = COORDINATES, missed: float = MISSED) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Two texts are linked if ``percent`` % or more of the distinct shingles of both are shared.
    Words are split at white space and A to Z are lowered; a text of fewer words than a shingle,
    but not none, is one shingle. component_id is the smallest id that links lead to, and the row
    with that id is kept. Null and empty texts have no shingles and no links. Rows repeated with
    the same id get the same result; a null id is linked like others and never kept if its
    component has a filled id, and counts as kept if not. Other columns are ignored, and an empty table gives an
    empty result. A pair just at the threshold is missed with a chance of ``missed`` at most.
    """
    matches = least_matches(coordinates, percent, missed)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text).alias("row_key"), F.col(text).alias("text"))
    rows = stored(source.mapInArrow(lambda batches: _signatures(batches, shingle, coordinates), _SIGNATURES), "signatures")
    sets = stored(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("places").alias("places")), "signature-sets")

    lists = rare_postings(sets, coordinates, matches).select("group", F.col("set_key").alias("key"))
    candidates = connected_within(lists, sets.select(F.col("set_key").alias("key"), F.col("places").alias("content")),
                                  partial(_compare_signatures, matches=matches), SIGNATURE_BLOCK, "signature")
    crowds = stored(candidates.join(sets.select(F.col("set_key").alias("node"), "row_key"), "node"), "crowds")
    texts = possible(source.drop("doc_id"), F.col("row_key"), crowds.select("row_key"))
    classes = connected_within(crowds.select(F.col("component").alias("group"), F.col("row_key").alias("key")),
                               texts.select(F.col("row_key").alias("key"), F.col("text").alias("content")),
                               partial(_compare_texts, size=shingle, percent=percent), TEXT_BLOCK, "near-duplicate")

    known = (sets.select("set_key", "row_key", "doc_id")
                 .join(classes.withColumnRenamed("node", "row_key"), "row_key", "left")
                 .withColumn("component", F.coalesce("component", "row_key")))
    least = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = known.join(least, "component").select("set_key", "component_id")
    return (rows.drop("places", "row_key").join(classes, "set_key", "left")
                .withColumn("component_id", F.coalesce("component_id", "doc_id"))
                .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
