"""Exact n-gram Jaccard self-join of a corpus, reduced to groups of linked documents.

The documents by n-grams incidence matrix is multiplied with its transpose in
blocks, and only where the product can reach the bound that follows from the
sizes of two sets. Two sets that link differ in few n-grams, so under any order
of all n-grams they share one of their first few. The order puts n-grams that
are rare in the corpus first: passages that many documents share then bring
only those documents together that hold little else. Sets meet only others of
like size.

Groups of any size stay cheap: a block first multiplies one pivot row with its
other rows. Only blocks that still hold several groups then compare rows across
them, first each with its nearest and then with all, by sketches: for each bucket, whether it holds an odd number of the set's
n-grams. Two sets differ in at least as many n-grams as their sketches differ in
bits, so this discards most pairs that cannot link, and none that can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.hashing import mix, word_runs, words_of
from strata.llm.scratch import Scratch

#: Small sides are broadcast up to this many rows, and joined through a shuffle beyond.
BROADCAST_ROWS = 2_000_000
#: Bits of the table of n-gram frequencies. A coarser table means more work, never another result.
TABLE_BITS, TABLE_PARTS = 20, 16
#: Rows of one block that meet in one task, and keys that one task pairs.
TILE, KEYS_PER_BLOCK = 2048, 2_000_000
#: Blocks of as many rows first pair each row with its nearest only, since all their pairs would be too many.
CROWD = 32


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's n-word runs; a shorter text is one run, an empty one none."""
    words = words_of(text)
    return np.unique(word_runs(words, min(n, len(words)))) if words else np.empty(0, np.uint64)


def set_hash(grams: np.ndarray) -> int:
    """One number for the whole set."""
    return int(mix(mix(grams).sum(keepdims=True)).astype(np.int64)[0])


def bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def size_level(size: int, percent: int) -> tuple[int, int]:
    """(level, its smallest size); sets that can link lie in one level or in neighbouring ones."""
    level, low = 0, 1
    while (high := low * 100 // percent) < size:
        level, low = level + 1, high + 1
    return level, low


def block_keys(grams: np.ndarray, table: np.ndarray, percent: int) -> np.ndarray:
    """The rarest n-grams of a set, so many that each set linked to it has one of them among its own.

    They are marked with the set's size level, and with the level below for
    partners there, so that only sets of like size meet.
    """
    size = len(grams)
    if not size:
        return grams
    level, low = size_level(size, percent)
    ranked = grams[np.lexsort((grams, table[bucket(grams)]))]
    keys = []
    for at, least in ((level, low), (level - 1, -(-percent * size // 100))):
        if at == level or least < low:
            shared = -(-percent * (size + least) // (100 + percent))  # with the smallest partner there
            keys.append(mix(ranked[: size - shared + 1] ^ mix(np.array([at + 1], np.uint64))))
    return np.concatenate(keys)


def sketch(grams: np.ndarray) -> np.ndarray:
    """For each of about as many buckets as n-grams, a bit that tells whether it holds an odd number of them.

    The halves of a longer sketch, put together by exclusive or, are the sketch of half the length.
    """
    bits = max(512, 1 << (len(grams) - 1).bit_length())
    counts = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8))


def _frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each bucket occur in the corpus, as the fourth root of two's power; one byte each."""
    part = (1 << TABLE_BITS) // TABLE_PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << TABLE_BITS, np.int64)
        for docs in batches:
            for text in docs["text"]:
                words = words_of(text)
                if words:
                    np.add.at(total, bucket(word_runs(words, min(n, len(words)))), 1)
        small = np.minimum(total, 65535).astype("<u2").reshape(TABLE_PARTS, part)
        yield pd.DataFrame({"part": range(TABLE_PARTS), "counts": [x.tobytes() for x in small]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for number, counts in zip(rows["part"], rows["counts"], strict=True):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts, "<u2").astype(np.int64)
        levels = [np.rint(4 * np.log2(x + 1)).astype(np.uint8).tobytes() for x in sums.values()]
        yield pd.DataFrame({"part": list(sums), "counts": levels})

    table = np.zeros((TABLE_PARTS, part), np.uint8)
    schema = "part int, counts binary"
    for row in docs.mapInPandas(count, schema).repartition(TABLE_PARTS, "part").mapInPandas(add, schema).collect():
        table[row.part] = np.frombuffer(row.counts, np.uint8)
    return table.ravel()


def _describe(n: int, percent: int, table: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            rows = []
            for doc, text in zip(docs["id"], docs["text"], strict=True):
                grams = ngram_set(text, n)
                rows.append((doc, len(grams), set_hash(grams), block_keys(grams, table, percent).view(np.int64),
                             sketch(grams).tobytes() if len(grams) else None))
            yield pd.DataFrame(rows, columns=["id", "size", "set_id", "keys", "sketch"])

    return run


def _pairs_with_pivot(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by (key, set): where each key starts, and its other sets paired with the first one."""
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    pivot = sets[np.flatnonzero(first)[np.cumsum(first) - 1]]
    other = sets != pivot
    pairs = np.unique(np.stack([pivot[other], sets[other]], 1), axis=0)
    return np.flatnonzero(first), pairs[:, 0], pairs[:, 1]


def _to_blocks(blocks: int):
    """Pair the sets of each batch by key, and send one set per key on to the key's column block."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            docs = docs.drop_duplicates("set_id")
            keys = np.concatenate([np.empty(0, np.int64), *docs["keys"]]).view(np.uint64)
            if not len(keys):
                continue
            sets = np.repeat(docs["set_id"].to_numpy(), docs["keys"].map(len).to_numpy())
            order = np.lexsort((sets, keys))
            keys, sets = keys[order], sets[order]
            starts, a, b = _pairs_with_pivot(keys, sets)
            keys, sets = keys[starts], sets[starts]
            block = (keys >> np.uint64(32)).astype(np.int64) * blocks >> 32
            cuts = np.concatenate([np.flatnonzero(np.diff(block, prepend=-1)), [len(keys)]])
            rows = [(int(block[i]), keys[i:j].tobytes(), sets[i:j].tobytes(), None)
                    for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            if len(a):
                rows.append((int(block[len(block) // 2]), None, a.tobytes(), b.tobytes()))
            yield pd.DataFrame(rows, columns=["block", "keys", "a", "b"])

    return run


def _pair_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    keys, sets = [], []
    for rows in batches:
        paired = rows["b"].notna()
        for a, b in zip(rows["a"][paired], rows["b"][paired], strict=True):
            yield pd.DataFrame({"a": np.frombuffer(a, np.int64), "b": np.frombuffer(b, np.int64)})
        keys += list(rows["keys"][~paired])
        sets += list(rows["a"][~paired])
    if keys:
        k, s = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(sets), np.int64)
        order = np.lexsort((s, k))
        _, a, b = _pairs_with_pivot(k[order], s[order])
        yield pd.DataFrame({"a": a, "b": b})


def _room(percent: int):
    """The pairs whose sketches leave room for a link."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keep = []
            for x, y, both in zip(rows["sketch_a"], rows["sketch_b"], rows["size_a"] + rows["size_b"], strict=True):
                x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
                y = y if len(x) == len(y) else y[: len(x)] ^ y[len(x):]  # like sizes, so at most twice as long
                keep.append(int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) * (100 + percent) <= both * (100 - percent))
            yield rows.loc[keep, ["a", "b"]]

    return run


def _small(df: DataFrame) -> DataFrame:
    """A saved table, to be broadcast if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _multiply(percent: int):
    """Rows sorted by block, each block's own row first: the overlaps of that row with the others, cut at the bound."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot, own = None, np.empty(0, np.uint64)
        for rows in batches:
            a, b = rows["a"].to_numpy(), rows["b"].to_numpy()
            cuts = [*np.flatnonzero(np.diff(a) != 0) + 1, len(a)]
            start, kept = 0, []
            for end in cuts:
                if a[start] == b[start]:
                    pivot, own = a[start], np.frombuffer(rows["grams"].iloc[start], np.uint64)
                grams = [np.frombuffer(g, np.uint64) for g in rows["grams"].iloc[start:end]]
                sizes = np.array([len(g) for g in grams])
                flat = np.concatenate(grams)
                at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
                common = np.add.reduceat((own[at] == flat).astype(np.int64), np.cumsum(sizes) - sizes)
                links = (100 * common >= percent * (len(own) + sizes - common)) & (b[start:end] != pivot)
                kept.append(np.flatnonzero(links) + start)
                start = end
            yield rows.iloc[np.concatenate(kept)][["a", "b"]]

    return run


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int, work: Scratch) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough; sets tells which document holds the text of each set.

    A block is one row of the matrix with up to TILE others. Each row travels once per block.
    """
    def grams_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            grams = [ngram_set(text, n) for text in rows["text"]]
            same = [set_hash(g) == s for g, s in zip(grams, rows["set_id"], strict=True)]  # an id may repeat
            yield pd.DataFrame({"b": rows["set_id"], "grams": [g.tobytes() for g in grams]})[same]

    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = _small(work.saved(sets.join(ends, "set_id", "left_semi").select("id", "set_id")))
    grams = docs.join(chosen, "id").select("set_id", "text").mapInPandas(grams_of, "b long, grams binary")
    tiles = pairs.groupBy("a").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    others = pairs.join(tiles, "a").select("a", F.pmod(F.xxhash64("b"), "tiles").alias("tile"), "b")
    own = tiles.select("a", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), F.col("a").alias("b"))
    return (grams.join(_small(work.saved(own.union(others))), "b").repartition("a", "tile")
            .sortWithinPartitions("a", "tile", F.col("a") != F.col("b")).select("a", "b", "grams")
            .mapInPandas(_multiply(percent), "a long, b long"))


def _across(percent: int, nearest: bool):
    """Rows sorted by (key, cell): pairs of different groups in one cell that sizes and sketches leave room to link.

    With `nearest`, each row is paired only with the one whose sketch differs least.
    """
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        cell = (rows["key"].to_numpy() != rows["key"].shift().to_numpy()) | (rows["cell"] != rows["cell"].shift()).to_numpy()
        cell, words = np.cumsum(cell), rows["sketch"].map(len).to_numpy() // 8
        group, size, sets = (rows[c].to_numpy() for c in ("group", "size", "set_id"))
        found = []
        for width in np.unique(words):
            own = np.flatnonzero((words == width) | (words == 2 * width))  # sizes that link have no other widths
            folded = np.empty((len(own), width), np.uint64)
            for i, s in enumerate(rows["sketch"].iloc[own]):
                s = np.frombuffer(s, np.uint64)
                folded[i] = s if len(s) == width else s[:width] ^ s[width:]
            c, g, z, single = cell[own], group[own], size[own], words[own] == width
            for step in range(1, len(own)):
                i = np.flatnonzero(c[step:] == c[:-step])
                if not len(i):
                    break
                j = i + step
                fit = (g[i] != g[j]) & (single[i] | single[j])
                fit &= 100 * np.minimum(z[i], z[j]) >= percent * np.maximum(z[i], z[j])
                i, j = i[fit], j[fit]
                differ = np.bitwise_count(folded[i] ^ folded[j]).sum(1, dtype=np.int64)
                fit = differ * (100 + percent) <= (z[i] + z[j]) * (100 - percent)
                found.append(np.stack([sets[own[i[fit]]], sets[own[j[fit]]], differ[fit]], 1))
        a, b, differ = np.concatenate([np.empty((0, 3), np.int64), *found]).T
        if nearest:
            a, b, differ = np.append(a, b), np.append(b, a), np.append(differ, differ)
            order = np.lexsort((b, differ, a))
            a, b = a[order], b[order]
            first = np.append(True, a[1:] != a[:-1])[: len(a)]
            a, b = a[first], b[first]
        both = np.unique(np.sort(np.stack([a, b], 1), 1), axis=0)
        return pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            last = ((rows["key"] == rows["key"].iloc[-1]) & (rows["cell"] == rows["cell"].iloc[-1])).to_numpy()
            rest = rows[last]
            if not last.all():
                yield pairs(rows[~last].reset_index(drop=True))
        if rest is not None:
            yield pairs(rest.reset_index(drop=True))

    return run


def _members(placed: DataFrame, least: int, work: Scratch) -> DataFrame:
    """(key, cell, set_id, group) of the blocks of `least` rows or more that hold several groups, dealt out to cells.

    The members of its largest group need not meet each other, so they are dealt
    into tiles of their own, and each meets every tile of the other members.
    """
    split = work.saved(placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                                 F.count("*").alias("n"))
                       .where((F.col("low") != F.col("high")) & (F.col("n") >= least)).select("key", "n"))
    large = split.where(F.col("n") > TILE)
    groups = placed.join(_small(work.saved(large)), "key").groupBy("key", "group").count()
    largest = work.saved(groups.groupBy("key").agg(F.max_by("group", "count").alias("main"), F.max("count").alias("n_main")))
    split = _small(work.saved(split.join(largest, "key", "left").select(
        "key", "main", F.ceil(F.coalesce("n_main", F.lit(0)) / TILE).alias("mains"),
        F.ceil((F.col("n") - F.coalesce("n_main", F.lit(0))) / TILE).alias("others"))))
    is_main = F.coalesce(F.col("group") == F.col("main"), F.lit(False))
    own = F.pmod(F.xxhash64("set_id"), F.when(is_main, F.col("mains")).otherwise(F.col("others")))
    cell = lambda kind, i, j: F.concat_ws(",", F.lit(kind), i, j)
    upto = lambda n: F.filter(F.sequence(F.lit(0).cast("long"), n), lambda i: i < n)
    meets = F.when(is_main, F.transform(upto(F.col("others")), lambda j: cell("main", F.col("own"), j))).otherwise(F.concat(
        F.transform(upto(F.col("mains")), lambda i: cell("main", i, F.col("own"))),
        F.transform(upto(F.col("others")), lambda j: cell("other", F.least("own", j), F.greatest("own", j)))))
    return (placed.join(split, "key").withColumn("own", own)
            .select("key", F.explode(meets).alias("cell"), "set_id", "group"))


def link_documents(docs: DataFrame, n: int = 3, percent: int = 90, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per document: the smallest id it is linked to, directly or through others.

    Documents link when the n-word runs they share make up at least `percent`
    hundredths of all their runs. Words lie between ASCII white space and A-Z is
    lower-cased; a text of fewer words is one run. Null and empty texts have no
    runs and link with nothing. Ids are integers; repeated ids count as copies
    of one document if their texts link, and a null id stays alone.
    """
    work = Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = work.saved(docs.mapInPandas(_describe(n, percent, _frequencies(docs.select("text"), n)),
                                            "id long, size long, set_id long, keys array<long>, sketch binary"))

    n_keys = described.agg(F.sum(F.size("keys"))).first()[0] or 0
    blocks = max(64, n_keys // KEYS_PER_BLOCK)
    candidates = work.saved(
        described.select("set_id", "keys").mapInPandas(_to_blocks(blocks), "block long, keys binary, a binary, b binary")
        .repartition(blocks, "block").mapInPandas(_pair_blocks, "a long, b long").distinct())
    ends = candidates.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    facts = ("size", "sketch")
    sets = work.saved(described.join(ends, "set_id", "left_semi").where("id IS NOT NULL").groupBy("set_id")
                      .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in facts]))
    a, b = (sets.select(F.col("set_id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in facts]) for s in "ab")
    near = (candidates.join(a, "a").join(b, "b")
            .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
            .mapInPandas(_room(percent), "a long, b long"))
    links = work.saved(_linked(work.saved(near), sets, docs, n, percent, work))
    groups = _small(connected_components(links))

    # Blocks that still hold several groups: compare across the groups.
    named = _small(work.saved(sets.select("set_id", "id")))
    grouped = lambda rows: rows.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "key", "set_id", F.coalesce("label", "set_id").alias("group"))
    rows = described.join(named, ["set_id", "id"]).select("set_id", F.explode("keys").alias("key"))
    split = grouped(rows).groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    rows = work.saved(rows.join(_small(work.saved(split.select("key"))), "key"))
    for nearest in (True, False):  # the nearest rows link most groups, which leaves few pairs to the full comparison
        members = _members(grouped(rows), CROWD if nearest else 2, work).join(sets.drop("id"), "set_id")
        across = work.saved(members.repartition("key", "cell").sortWithinPartitions("key", "cell")
                            .mapInPandas(_across(percent, nearest), "a long, b long").distinct()
                            .join(candidates, ["a", "b"], "left_anti"))
        links = work.saved(links.union(_linked(across, sets, docs, n, percent, work)))
        groups = _small(connected_components(links))
        candidates = candidates.union(across)

    known = described.select("id", "size", "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
    known = known.withColumn("group", F.when(F.col("size") > 0, F.coalesce("label", "set_id")))
    smallest = known.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("first"))
    return work.finish(known.join(smallest, "group", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias("component_id")))
