"""Joining documents whose sets of word n-grams are nearly equal, with signature trees.

Two sets that may link differ in few members.  Cut into more parts than they may differ
in, they share a whole part, so a hash of each part brings them together.  Sets that
share a part form a candidate group, named by its smallest set.  Within a group a signature tree holds, at each
node, the combined bitmaps and the range of sizes of the sets below it.  Pairs of nodes
are followed from the top, and dropped where even the largest overlap that bitmaps and
sizes allow is too small.  What is left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.anchors import keep_texts, with_text_key
from modelyard.llm.blocks import lower_ascii, mix, span_hashes, text_blocks, window_starts, word_hashes, word_spans
from modelyard.llm.components import components
from modelyard.session import job_store, read_table

#: Words of an n-gram, and the least similarity in hundredths.
WORDS, PERCENT = 3, 90
#: Sets that are compared in one go; larger candidate groups are compared as pairs of such parts.
GROUP_SETS = 4000
LEAF, BITS = 16, 1024
#: From so many members on, a part is hardly shared by chance.
FULL_PART = 3
#: Keys that one task sorts when sets are brought together.
KEYS_PER_TASK = 1_000_000


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, one after another, and where each text's begin.

    A text of fewer than ``n`` words has its whole sequence as the one member; without words the set is empty.
    """
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    at = window_starts(first, n)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < n))
    text = np.concatenate([np.repeat(np.arange(len(counts)), counts)[at], short])
    grams = np.concatenate([span_hashes(hashes, at, at + n), span_hashes(hashes, first[short], first[short + 1])])
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.append(True, (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])) if len(text) else np.zeros(0, bool)
    text, grams = text[new], grams[new]
    return grams, np.searchsorted(text, np.arange(len(counts) + 1))


def set_names(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets of the given similarity share one, unless they are equal.

    Sets of up to twice a power of two members are cut into the same number of parts; a
    set near the next power also gives the keys of that class.  Parts of few members are
    shared by chance, so they give keys only in sets where the larger ones are not enough;
    where all filled parts are not enough either, the smallest members do, of which linked
    sets share one as well.
    """
    n = len(grams)
    most = n * (100 - percent) // percent  # members in which a linked set may differ
    if not most:
        return np.zeros(0, np.uint64)
    keys = []
    level = n.bit_length()
    for size in (level, level + 1) if n * 100 >= percent << level else (level,):
        parts = int((1 << size) * (100 - percent) / percent * 1.15) + 1
        part = (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        own = mix(np.add.reduceat(mix(grams), first) + part[first] * np.uint64(64) + np.uint64(size))
        full = np.diff(np.append(first, n)) >= FULL_PART
        keys.append(own if full.sum() <= most else own[full])
        if len(first) <= most:
            keys.append(mix(grams[: n - -(-n * percent // 100) + 1] + np.uint64(size)))
    return np.concatenate(keys)


class SignatureTree:
    """Sets in the order of their sizes, with nodes over runs of them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITS), bool)
        for row, members in zip(bits, sets):
            row[(members & np.uint64(BITS - 1)).astype(np.int64)] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def node(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Bits that any, and bits that every set of a run has."""
        if (low, high) not in self.nodes:
            if high - low <= LEAF:
                run = self.bits[low:high]
                made = np.bitwise_or.reduce(run), np.bitwise_and.reduce(run)
            else:
                middle = (low + high) // 2
                a, b = self.node(low, middle), self.node(middle, high)
                made = a[0] | b[0], a[1] & b[1]
            self.nodes[low, high] = made
        return self.nodes[low, high]

    def may_link(self, a: tuple[int, int], b: tuple[int, int], percent: int) -> bool:
        """Whether the largest overlap of a set below ``a`` with one below ``b`` can be enough."""
        (any_a, all_a), (any_b, all_b) = self.node(*a), self.node(*b)
        least_a, most_a = self.sizes[a[0]], self.sizes[a[1] - 1]
        least_b, most_b = self.sizes[b[0]], self.sizes[b[1] - 1]
        only_a, only_b = (int(np.bitwise_count(x).sum()) for x in (all_a & ~any_b, all_b & ~any_a))
        overlap = min(most_a - only_a, most_b - only_b)
        union = max(least_a + only_b, least_b + only_a, overlap)
        return 100 * overlap >= percent * union


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of the given similarity, at most one less than there are sets.

    Pairs that other links connect already are not compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    tree = SignatureTree([sets[i] for i in order])
    root = np.arange(len(sets))
    links = []
    waiting = [((0, len(sets)), (0, len(sets)))]
    while waiting:
        a, b = waiting.pop()
        own = root[a[0]: a[1]]
        if a != b or a[1] - a[0] > 1:
            if (own == own[0]).all() and (root[b[0]: b[1]] == own[0]).all():
                continue
        if not tree.may_link(a, b, percent):
            continue
        if max(a[1] - a[0], b[1] - b[0]) > LEAF:
            halves = [[(low, (low + high) // 2), ((low + high) // 2, high)] for low, high in (a, b)]
            waiting += [(x, y) for x in halves[0] for y in halves[1] if x <= y and x[0] < x[1] and y[0] < y[1]]
            continue
        sizes, bits = tree.sizes[b[0]: b[1]], tree.bits[b[0]: b[1]]
        for i in range(*a):
            only_i = np.bitwise_count(tree.bits[i] & ~bits).sum(axis=1)
            only_j = np.bitwise_count(bits & ~tree.bits[i]).sum(axis=1)
            overlap = np.minimum(tree.sizes[i] - only_i.astype(np.int64), sizes - only_j.astype(np.int64))
            enough = 100 * overlap >= percent * (tree.sizes[i] + sizes - overlap)
            for j in np.flatnonzero(enough) + b[0]:
                if j <= i and a == b or root[i] == root[j]:
                    continue
                x, y = tree.sets[i], tree.sets[j]
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                if 100 * both >= percent * (len(x) + len(y) - both):
                    links.append((order[i], order[j]))
                    root[root == root[j]] = root[i]
    return links


def _groups(batches, n: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Set numbers and sets of each group, from rows sorted by group."""
    last, nodes, sets = None, [], []
    for rows, data, offsets in text_blocks(batches):
        grams, first = ngram_sets(data, offsets, n)
        keys = zip(*(rows.column(c).to_pylist() for c in ("root", "i", "j", "node")))
        for k, (*group, node) in enumerate(keys):
            if group != last and nodes:
                yield nodes, sets
                nodes, sets = [], []
            last = group
            nodes.append(node)
            sets.append(grams[first[k]: first[k + 1]].copy())
    if nodes:
        yield nodes, sets


def sets_that_meet(keyed: DataFrame, tasks: int) -> DataFrame:
    """(node, root) for every set that shares a key with another one; ``root`` is the smallest set with that key.

    ``keyed`` has a set's ``node`` and its list of ``keys``.  Hardly any key is shared, so
    keys are sent once and sorted where they arrive.
    """
    keys = keyed.select("node", F.explode("keys").alias("key")).repartition(tasks, "key")
    same = Window.partitionBy("key")
    return keys.select("node", F.min("node").over(same).alias("root"), F.max("node").over(same).alias("top")).where(
        "root <> top").select("node", "root").distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's set size and group: (doc_id, text_key, n_shingles, component_id, component_key).

    Two documents link when their sets of word n-grams share ``percent`` hundredths of all
    their members, and a group is all that links connect.  ``component_id`` is the smallest
    id of the group.  Documents without words have empty sets and link with nothing, not
    even with each other.  Repeated rows link like any equal texts; a null id never names a
    group unless all its ids are null.  ``component_key`` is the smallest ``text_key`` that
    the group has with that id, since different texts may carry one id.
    """
    store = job_store(docs.sparkSession, "jaccard_join")
    keyed = with_text_key(docs)

    def describe(batches):
        for rows, data, offsets in text_blocks(batches):
            grams, first = ngram_sets(data, offsets, words)
            sizes, nodes = np.diff(first), set_names(grams, first)
            yield pa.record_batch([rows.column("doc_id"), rows.column("text_key"), pa.array(sizes), pa.array(nodes)],
                                  ["doc_id", "text_key", "n_shingles", "node"])

    def cut(batches):
        for _, data, offsets in text_blocks(batches):
            grams, first = ngram_sets(data, offsets, words)
            nodes = set_names(grams, first)
            # Equal sets have equal keys: one of them in a block is enough.
            nodes, own = np.unique(nodes, return_index=True)
            keys = [part_keys(grams[first[i]: first[i + 1]], percent).view(np.int64) for i in own]
            yield pa.record_batch(
                [pa.array(nodes), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()),
                                                           pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
                ["node", "keys"])

    described = keep_texts(keyed.mapInArrow(
        describe, "doc_id long, text_key long, n_shingles long, node long"), f"{store}/sets")
    # Keys are about as many as members.  They take more room than the texts, so they are never stored.
    members = described.agg(F.sum("n_shingles")).first()[0] or 0
    meetings = sets_that_meet(keyed.mapInArrow(cut, "node long, keys array<long>"), members // KEYS_PER_TASK + 1)
    meetings = keep_texts(meetings, f"{store}/meetings")

    counts = meetings.groupBy("root").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("m"))
    part, other = F.pmod(F.xxhash64("node"), F.col("m")).cast("int"), F.col("other")
    places = (meetings.join(counts, "root").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("m") - 1)))
              .groupBy("node").agg(F.collect_list(F.struct("root", F.least("part", other).alias("i"),
                                                           F.greatest("part", other).alias("j"))).alias("places")))
    one = described.groupBy("node").agg(F.min("text_key").alias("text_key")).join(places, "node")
    met = keep_texts(keyed.select("text_key", "text").join(one, "text_key").select("node", "text", "places"), f"{store}/met")
    groups = met.select("node", "text", F.explode("places").alias("p")).select("p.root", "p.i", "p.j", "node", "text")

    def compare(batches):
        for nodes, sets in _groups(batches, words):
            pairs = linked(sets, percent) if len(nodes) > 1 else []
            yield pa.record_batch([pa.array([nodes[i] for i, _ in pairs], pa.int64()),
                                   pa.array([nodes[j] for _, j in pairs], pa.int64())], ["a", "b"])

    links = groups.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").mapInArrow(compare, "a long, b long")
    joined = components(keep_texts(links, f"{store}/found"), f"{store}/links")
    rows = described.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    least = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min_by("text_key", named).alias("component_key"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(least, "root").select(
        "doc_id", "text_key", "n_shingles", own.alias("component_id"), "component_key")


def keep_one_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with its own columns.

    Different texts that carry one id are documents of their own.  Documents without words
    all stay.  Of repeated rows one is kept; rows without an id all stay, since nothing
    tells them apart.
    """
    groups = near_duplicates(docs, words, percent)
    gone = groups.where("n_shingles > 0 AND doc_id IS NOT NULL AND text_key <> component_key").select(
        F.col("doc_id").alias("__gone"), F.col("text_key").alias("__gone_key")).distinct()
    keyed = docs.withColumn("__key", F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))))
    kept = keyed.join(gone, (keyed["doc_id"] == gone["__gone"]) & (keyed["__key"] == gone["__gone_key"]), "left_anti")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)) & F.col("doc_id").isNotNull()
    return kept.where(~has_words).unionByName(kept.where(has_words).dropDuplicates(["doc_id", "__key"])).drop("__key")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates (three-word n-grams, 90 %) that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key", "component_key")
