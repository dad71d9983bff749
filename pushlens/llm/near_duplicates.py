"""Near-duplicate documents: one-permutation MinHash, banded buckets, and star-shaped candidate pairs.

Each document's set of word shingles is hashed once; the hashes fall into BINS bins, and the smallest of
each bin forms the signature. Empty bins borrow from others in an order fixed per bin, which keeps the
estimate unbiased (optimal densification). Sets that agree on a band of ROWS bins share a bucket.

Within a bucket, members are compared with hubs only, never all with all. The first hub is the member that
shares most buckets overall: copies edited from one original link to that original, not always to one
another. Where a bucket still spans several groups, later rounds draw DRAWS groups of it and one hub of each,
until hardly any pair of a round is linked. Drawing groups, not members, lets a lone text meet every member of a large group.
Sets that never met a hub they are linked to are found last, by an exact join on the rarest shingles of all sets
whose buckets still hold several groups.
Links are confirmed on the full shingle sets. Before that, pairs go whose sets must differ too much: shingles are
dealt over cells, and each cell that is odd in one set and even in the other holds a shingle that they do not
share. This never loses a link. Buckets carry a few COARSE cells; pairs are then sifted by the FINE ones, which still
tell long texts apart. Equal sets are handled as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushlens.llm.sifting import perhaps_among, surely_not_among
from pushlens.llm.storage import discard, stored
from pushlens.llm.text_arrays import Block, blocks, grouped_order, mix, shingle_hashes

#: A pair at the limit of 80% shares a given band with probability 0.41, and none of the 24 in three cases of a million.
ROWS, BANDS = 4, 24
BINS = ROWS * BANDS
DRAWS = 3
COARSE, FINE = 128, 1024
LOAN_ORDERS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), 1)


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text number, hash), in ascending order.

    A shingle is `size` consecutive words, A-Z lower-cased; fewer words form one shingle together.
    """
    starts, ends = block.words()
    words = block.hashes(starts, ends, lower=True)
    bounds = np.searchsorted(starts, block.bounds)
    n_words = np.diff(bounds)
    text = np.repeat(np.arange(len(block)), n_words)
    whole = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else np.zeros(0, np.int64)
    rows, hashes = [text[whole]], [shingle_hashes(words, size)[whole]]
    for length in range(1, size):
        short = np.flatnonzero(n_words == length)
        rows.append(short)
        hashes.append(shingle_hashes(words, length)[bounds[short]])
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order, first = grouped_order(rows, hashes)
    return rows[order[first]], hashes[order[first]]


def band_hashes(rows: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """BANDS hashes for each text from its ascending distinct shingle hashes; meaningless for texts without any."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (bins[1:] != bins[:-1])
    minima, filled = np.zeros((n_texts, BINS), np.uint64), np.zeros((n_texts, BINS), bool)
    minima[rows[first], bins[first]], filled[rows[first], bins[first]] = hashes[first], True
    text, place = np.nonzero(~filled & filled.any(1)[:, None])
    signature = minima.copy()
    for loan in LOAN_ORDERS.T:
        if not len(text):
            break
        lends = filled[text, loan[place]]
        signature[text[lends], place[lends]] = minima[text[lends], loan[place[lends]]]
        text, place = text[~lends], place[~lends]
    total = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(n_texts, 0)
    for row in range(ROWS):
        total = mix(total ^ signature[:, row::ROWS])
    return total


def odd_cells(rows: np.ndarray, hashes: np.ndarray, n_texts: int, n_cells: int) -> pa.Array:
    """A bit for each cell of each text, in lists of 64-bit numbers: whether its shingles in the cell are odd in number."""
    cells = rows * n_cells + (hashes % np.uint64(n_cells)).astype(np.int64)
    odd = np.bincount(cells, minlength=n_texts * n_cells).astype(np.uint8) & 1
    return lists(np.packbits(odd).view(np.int64), n_cells // 64)


def lists(values: np.ndarray, size: int) -> pa.Array:
    """The values in lists of `size`."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, size, dtype=np.int32)), pa.array(values))


def set_ids(rows: np.ndarray, hashes: np.ndarray, n_texts: int) -> pa.Array:
    """16 bytes that name each text's shingle set; null where it is empty."""
    bounds = np.searchsorted(rows, np.arange(n_texts + 1))
    sums = [np.diff(np.concatenate(([np.uint64(0)], np.cumsum(x)))[bounds]) for x in (mix(hashes + np.uint64(1)), mix(~hashes))]
    data = np.stack(sums, 1).tobytes()
    return pa.array([data[16 * i : 16 * i + 16] if n else None for i, n in enumerate(np.diff(bounds).tolist())], pa.binary())


def signatures(docs: DataFrame, key: str, size: int) -> DataFrame:
    """`key`, n_shingles, set_id, bands and odd COARSE cells of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch):
                rows, hashes = shingle_sets(block, size)
                bands = band_hashes(rows, hashes, len(block)).view(np.int64)
                yield pa.record_batch([
                    batch.column(key).slice(start, end - start), pa.array(np.bincount(rows, minlength=len(block))),
                    set_ids(rows, hashes, len(block)),
                    lists(bands.ravel(), BANDS), odd_cells(rows, hashes, len(block), COARSE),
                ], names=[key, "n_shingles", "set_id", "bands", "odd"])

    schema = f"`{key}` {dict(docs.dtypes)[key]}, n_shingles bigint, set_id binary, bands array<bigint>, odd array<bigint>"
    return docs.select(key, "text").mapInArrow(sign, schema)


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """set_id, n_shingles, odd FINE cells and the sorted shingles of every text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in blocks(batch):
                rows, hashes = shingle_sets(block, size)
                bounds = np.searchsorted(rows, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.record_batch([
                    set_ids(rows, hashes, len(block)), pa.array(np.diff(bounds).astype(np.int64)), odd_cells(rows, hashes, len(block), FINE),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64))),
                ], names=["set_id", "n_shingles", "odd", "shingles"])

    return docs.select("text").mapInArrow(collect, "set_id binary, n_shingles bigint, odd array<bigint>, shingles array<bigint>")


def connected(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node reachable over the links (a, b), for all nodes but the roots themselves.

    Alternates large-star and small-star steps, each of which hangs nodes on smaller neighbours, until
    every node hangs on its root alone. Every step is a few shuffles of the links; each is stored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    large = None
    while True:
        edges = stored(edges, "edges")
        if large:
            discard(large)
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above")).union(edges.select("b", F.lit(0)))
        chained = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least")).where("above > 1 OR above = 1 AND least = 0")
        if chained.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large, "edges")
        discard(edges)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        edges = small.where("a != b").distinct()


def may_be_linked(a: Column | dict[str, Column], b: Column | dict[str, Column], percent: int, n_cells: int) -> Column:
    """Whether two sets are in different groups and neither their sizes nor their odd cells rule out `percent`."""
    differing = sum(F.bit_count(a["odd"][i].bitwiseXOR(b["odd"][i])) for i in range(n_cells // 64))
    n, m = a["n_shingles"], b["n_shingles"]
    return ((a["root"] != b["root"]) & (100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * differing <= (100 - percent) * (n + m)))


def star_pairs(buckets: DataFrame, ranks: list[Column], percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's members with its hubs, the members of least rank by each of `ranks`.

    Left out are pairs within a group and those whose sizes or odd cells rule out `percent`.
    """
    hubs = buckets.groupBy("band", "bucket").agg(F.array_distinct(F.array(
        *[F.min_by(F.struct("set_id", "root", "n_shingles", "odd"), rank) for rank in ranks])).alias("hubs"))

    def possible(hub: Column) -> Column:
        return may_be_linked({c: F.col(c) for c in ("root", "n_shingles", "odd")}, hub, percent, COARSE)

    pairs = buckets.join(hubs, ["band", "bucket"]).withColumn("hub", F.explode(F.filter("hubs", possible)))
    member, hub = F.struct("set_id", "root"), F.struct("hub.set_id", "hub.root")
    return pairs.select(F.least(member, hub).alias("a"), F.greatest(member, hub).alias("b")).distinct()


def sifted(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose odd FINE cells rule out `percent`."""
    def of(side: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(f"id_{side}"), F.struct("n_shingles", "odd").alias(f"of_{side}"))

    both = pairs.join(of("a"), F.col("a.set_id") == F.col("id_a")).join(of("b"), F.col("b.set_id") == F.col("id_b"))
    a, b = ({"root": F.col(f"{side}.root")} | {c: F.col(f"of_{side}.{c}") for c in ("n_shingles", "odd")} for side in "ab")
    return both.where(may_be_linked(a, b, percent, FINE)).select("a", "b")


def rare_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members in different groups, with every pair whose sets share `percent` of their union.

    Two such sets also share one of their first shingles in any order common to all. At the first that they share,
    what is left of either set, this shingle included, must still suffice for the link. In the order taken here,
    shingles of a single group come first, as they make no pair, and the rarest of the others follow.
    """
    members = members.select("set_id", "root").join(perhaps_among(sets, ["set_id"], members), "set_id")
    shingles = members.select("set_id", "root", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.max_by("root", F.struct("n", "root")).alias("largest"))
    common = shingles.join(counts.where("groups > 1"), "shingle").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle", "largest"))).alias("common"))
    size = F.col("n_shingles")
    first = size - F.ceil(size * percent / F.lit(100)) + 1
    alone = size - F.size("common")
    ranked = members.drop("shingles").join(common, "set_id").where(first > alone).select(
        "set_id", "root", "n_shingles", "odd", F.size("common").alias("n_common"),
        F.posexplode(F.slice("common", F.lit(1), (first - alone).cast("int"))).alias("at", "rare"))
    ranked = stored(ranked.select("set_id", "root", "n_shingles", "odd", (F.col("n_common") - F.col("at")).alias("left"),
                                  "rare.shingle", (F.col("root") == F.col("rare.largest")).alias("in_largest")), "rare-shingles")
    # The largest group of a shingle meets the others only, so that its members are never paired among themselves.
    a, b = ranked.where("NOT in_largest").alias("a"), ranked.alias("b")
    suffice = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.n_shingles") + F.col("b.n_shingles"))

    def columns(side: str) -> dict[str, Column]:
        return {c: F.col(f"{side}.{c}") for c in ("root", "n_shingles", "odd")}

    once = F.col("b.in_largest") | (F.col("a.set_id") < F.col("b.set_id"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & once & suffice & may_be_linked(columns("a"), columns("b"), percent, FINE))
    one, other = F.struct("a.set_id", "a.root"), F.struct("b.set_id", "b.root")
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The groups (a, b) of the pairs whose full shingle sets share `percent` of their union."""
    sets = perhaps_among(sets, ["set_id"], pairs.select("a.set_id").union(pairs.select("b.set_id")))
    both = (pairs.join(sets.select(F.col("set_id").alias("id_a"), F.col("shingles").alias("of_a")), F.col("a.set_id") == F.col("id_a"))
            .join(sets.select(F.col("set_id").alias("id_b"), F.col("shingles").alias("of_b")), F.col("b.set_id") == F.col("id_b")))
    sizes = both.select(F.col("a.root").alias("a"), F.col("b.root").alias("b"), F.size(F.array_intersect("of_a", "of_b")).alias("common"),
                        (F.size("of_a") + F.size("of_b")).alias("sum"))
    return sizes.where(100 * F.col("common") >= percent * (F.col("sum") - F.col("common"))).select("a", "b")


def regrouped(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows with each `root` that is a node of `merged` replaced by that node's root."""
    merged = merged.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return rows.join(merged, "root", "left").withColumn("root", F.coalesce("new_root", "root")).drop("new_root")


def near_duplicates(docs: DataFrame, key: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Each row's `key`, n_shingles and component_id, the smallest key reachable over links.

    Two documents are linked when their shingle sets share `percent` of their union. A null text, or one
    without words, has no shingles and stands alone; an empty table gives no rows.
    """
    signed = stored(signatures(docs, key, size), "signatures")
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id")
    members = sets.agg(F.first("bands").alias("bands")).select("set_id", F.posexplode("bands").alias("band", "bucket"))
    shared = stored(members.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    crowded = stored(perhaps_among(members, ["band", "bucket"], shared).join(shared, ["band", "bucket"]), "buckets")
    facts = sets.agg(F.min(key).alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("odd").alias("odd"))
    facts = facts.join(crowded.groupBy("set_id").agg(F.sum("n").alias("company")), "set_id")
    facts = stored(facts.withColumn("root", F.col("set_id")), "sets")
    buckets = stored(crowded.join(facts.drop("doc"), "set_id"), "buckets")

    texts = perhaps_among(docs, [key], facts.select(F.col("doc").alias(key)))
    candidates = perhaps_among(full_sets(texts, size), ["set_id"], facts).join(facts.select("set_id"), "set_id", "left_semi")
    candidates = stored(candidates.dropDuplicates(["set_id"]), "shingle-sets")
    discard(shared, crowded, facts)

    grouped, draw = signed.select(key, "n_shingles", "set_id", F.col("set_id").alias("root")), 0
    ranks = [F.struct(-F.col("company"), "set_id")]
    while True:
        # Stored, so that Spark knows how few the pairs of later rounds are and leaves the sets in place.
        pairs = stored(star_pairs(buckets, ranks, percent), "pairs")
        close = stored(sifted(pairs, candidates, percent), "pairs")
        found = stored(confirmed(close, candidates, percent), "links")
        few = 100 * found.count() <= pairs.count()
        discard(pairs, close)
        ranks = [F.struct(F.xxhash64("root", "band", F.lit(i)), F.xxhash64("set_id", "band", F.lit(i))) for i in range(draw, draw + DRAWS)]
        draw += DRAWS
        # Links join whole groups, so that each round works on the groups that the last one left.
        merged, before = connected(found), buckets
        grouped, buckets = regrouped(grouped, merged), regrouped(buckets, merged)
        mixed = buckets.groupBy("band", "bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        buckets = stored(buckets.join(mixed.select("band", "bucket"), ["band", "bucket"], "left_semi"), "buckets")
        discard(before, found)
        if few and draw > DRAWS:
            break

    # The two sets of a bucket of two have met.
    members = buckets.where("n > 2").select("set_id", "root").distinct()
    pairs = stored(rare_pairs(members, candidates, percent), "pairs")
    links = stored(confirmed(pairs, candidates, percent), "links")
    grouped = regrouped(grouped, connected(links))

    discard(pairs, links, buckets, candidates)
    grouped = stored(grouped, "groups")
    smallest = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min(key).alias("component_id"))
    return grouped.join(smallest, "root", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, in their columns, with one of each group of near duplicates: the smallest doc_id.

    Of rows that share id and text, one stays. Documents without words are all kept.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text")).alias("key"), "text", F.struct(*docs.columns).alias("row"))
    groups = near_duplicates(keyed, "key", size, percent).select("key", (F.col("key") == F.col("component_id")).alias("kept"))
    keys = stored(groups.groupBy("key").agg(F.count("*").alias("n"), F.first("kept").alias("kept")), "keys")
    # Most documents stay, each in its one row: they are not shuffled.
    others, rows = keys.where("n > 1 OR NOT kept"), keyed.select("key", "row")
    chosen = perhaps_among(rows, ["key"], others).join(keys.where("kept").select("key"), "key").dropDuplicates(["key"])
    return surely_not_among(rows, ["key"], others).union(chosen).select("row.*")
