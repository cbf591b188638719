"""Set-similarity joins on character trigrams, and shared-keyword joins.

``blocked_similarity_join`` compares records only within equal blocking keys.
``similarity_join`` needs no blocking: it is an exact prefix-filtered join
(Bayardo, Ma and Srikant, WWW 2007) with position and bitmap filters.  Trigrams are ordered globally from the
rarest to the most common; two sets with Jaccard similarity of at least t must
share a trigram among the first |A| - ceil(t|A|) + 1 of either, so candidate
pairs come from an equi-join on those prefix trigrams, which are rare by
construction.  Candidates are then measured exactly.  ``lsh_similarity_join``
is the approximate banded-MinHash variant, also verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import char_ngrams
from ledgerline.session import broadcast_if_small, materialize

# Words of 64 bits in the bitmap of a record's grams.
BITMAP_WORDS = 4
# Rows of either side that are compared at once where a gram is frequent.
GROUP_ROWS = 50_000
# Rows of rarer grams that are handed to a task together.
BUNDLE_ROWS = 5_000
# Pairs whose bitmaps are compared in one step, so that the result fits a core's cache, and the right rows among them.
BLOCK_PAIRS, BLOCK_ROWS = 65_536, 4_096
# Candidate pairs that a task hands on together.
BATCH_PAIRS = 100_000


def with_grams(df: DataFrame, key: str, n: int = 3, grams: str = "grams") -> DataFrame:
    """Add the distinct character n-grams of ``key`` and their count."""
    return df.withColumn(grams, char_ngrams(key, n)).withColumn(f"{grams}_n", F.size(grams))


def jaccard_distance(a: Column, b: Column) -> Column:
    """1 - |A n B| / |A u B| for two arrays of distinct elements."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return F.lit(1.0) - inter.cast("double") / union.cast("double")


def blocked_similarity_join(left: DataFrame, right: DataFrame, blocks: Sequence[tuple[str, str]],
                            left_grams: str, right_grams: str, max_distance: float) -> DataFrame:
    """Pairs with equal blocking keys whose gram sets are closer than ``max_distance``.

    Sets with no grams (keys shorter than n) match nothing.
    """
    cond = None
    for lcol, rcol in blocks:
        c = F.col(lcol) == F.col(rcol)
        cond = c if cond is None else cond & c
    lq = left.filter(F.size(left_grams) > 0)
    rq = right.filter(F.size(right_grams) > 0)
    dist = jaccard_distance(F.col(left_grams), F.col(right_grams))
    return lq.join(rq, cond).withColumn("distance", dist).filter(F.col("distance") < F.lit(max_distance))


def gram_ranks(left: DataFrame, right: DataFrame, left_grams: str, right_grams: str,
               max_broadcast_grams: int = 1_000_000) -> DataFrame:
    """(gram, rank): every gram of either side numbered 1.. from the rarest.

    The table has one row per distinct gram, so its size is bounded by the
    alphabet (37^3 for lower-case letters, digits and space); it is numbered
    with one small window and broadcast after a size check.
    """
    freq = (left.select(F.explode(left_grams).alias("gram"))
            .unionByName(right.select(F.explode(right_grams).alias("gram")))
            .groupBy("gram").agg(F.count(F.lit(1)).alias("freq")))
    ranked = freq.withColumn("rank", F.row_number().over(Window.orderBy("freq", "gram")).cast("int"))
    return broadcast_if_small(ranked.select("gram", "rank"), max_broadcast_grams)


def shuffle_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def gram_ids(df: DataFrame, id_col: str, grams: str, ranks: DataFrame, out: str = "_ids") -> DataFrame:
    """(id, sorted array of gram ranks, bitmap): the record's grams as integers, rarest first.

    The bitmap, in columns _bits0, _bits1 and so on, has the bit rank mod 256 set for every gram.
    The rows are spread by record id over the configured number of shuffle
    partitions; this exchange is the one the grouping needs anyway, and
    because its size is explicit, adaptive execution keeps the candidate
    work downstream on all of those partitions even when the arrays are
    small in bytes.  Ids are unique per record, so no partition is hot.
    """
    exploded = df.select(id_col, F.explode(grams).alias("gram")).join(ranks, "gram")
    spread = exploded.repartition(shuffle_partitions(df), id_col)
    bits = [F.bit_or(F.expr(f"if((rank >> 6) % {BITMAP_WORDS} = {w}, shiftleft(1L, rank & 63), 0L)")).alias(f"_bits{w}")
            for w in range(BITMAP_WORDS)]
    return spread.groupBy(id_col).agg(F.array_sort(F.collect_list("rank")).alias(out), *bits)


def _bitmap(tag: str) -> list[Column]:
    return [F.col(f"_bits{w}").alias(f"_{tag}bits{w}") for w in range(BITMAP_WORDS)]


def _bitmaps_near(threshold: float) -> Column:
    """False only for pairs whose bitmaps show that they are less similar than ``threshold``.

    Sets with Jaccard similarity t differ in at most (1-t)/(1+t) (|A| + |B|) grams, and
    every bit that differs stands for at least one of these.
    """
    differing = [F.bit_count(F.col(f"_lbits{w}").bitwiseXOR(F.col(f"_rbits{w}"))) for w in range(BITMAP_WORDS)]
    limit = F.lit((1 - threshold) / (1 + threshold)) * (F.col("_ln") + F.col("_rn")) + F.lit(1e-6)
    return sum(differing[1:], differing[0]) <= limit


def _prefix(ids: DataFrame, id_col: str, threshold: float) -> DataFrame:
    """(id, rank, size, grams from there on, half bitmaps) rows for the prefix of each record.

    A half bitmap is two words XORed, so two records differ in no more of its bits than of theirs.
    """
    n = F.size("_ids")
    plen = n - F.ceil(n * F.lit(threshold) - F.lit(1e-9)).cast("int") + 1
    half = BITMAP_WORDS // 2
    folded = [reduce(Column.bitwiseXOR, [F.col(f"_bits{w}") for w in range(i * half, (i + 1) * half)]).alias(f"_half{i}") for i in range(2)]
    rows = ids.select(id_col, n.alias("_n"), *folded, F.posexplode(F.slice("_ids", F.lit(1), plen)).alias("_pos", "rank"))
    return rows.withColumn("_rest", F.col("_n") - F.col("_pos")).drop("_pos")


GROUP = ["_bundle", "_lpiece", "_rpiece"]


def _in_groups(lrows: DataFrame, rrows: DataFrame, left_id: str, right_id: str, max_broadcast_grams: int) -> DataFrame:
    """The rows of both sides dealt into groups in which every left row meets every right row of its gram once.

    Rare grams share a group (_bundle).  Where a gram has more than ``GROUP_ROWS`` rows of one side,
    these are dealt over pieces, and each piece of the left side meets each of the right side.
    """
    pieces = lambda c: F.ceil(F.col(c) / GROUP_ROWS).cast("int")
    counts = (lrows.groupBy("rank").agg(F.count("*").alias("_l")).join(rrows.groupBy("rank").agg(F.count("*").alias("_r")), "rank"))
    # like the ranks, one row per distinct gram
    before = F.sum(F.col("_l") + F.col("_r")).over(Window.orderBy("rank"))
    groups = broadcast_if_small(materialize(counts.select(
        "rank", F.floor(before / BUNDLE_ROWS).cast("int").alias("_bundle"), pieces("_l").alias("_ls"), pieces("_r").alias("_rs"))), max_broadcast_grams)
    own = lambda c, n: F.pmod(F.xxhash64(c), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = (lrows.join(groups, "rank").withColumn("_lpiece", own(left_id, F.col("_ls"))).withColumn("_rpiece", every("_rs"))
             .unionByName(rrows.join(groups, "rank").withColumn("_rpiece", own(right_id, F.col("_rs"))).withColumn("_lpiece", every("_ls")),
                          allowMissingColumns=True))
    return dealt.drop("_ls", "_rs").repartition(shuffle_partitions(lrows), *GROUP)


def _near_places(left: dict, right: dict, threshold: float, by_size: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (left, right) of one gram's rows that pass the position and bitmap filters, block by block.

    Both half bitmaps are first compared as one word, which leaves few pairs to look at again.
    With ``by_size``, the right record is never the smaller one.
    """
    differ, overlap = (1 - threshold) / (1 + threshold), threshold / (1 + threshold)
    lall, rall = (side["_half0"] ^ side["_half1"] for side in (left, right))
    step = BLOCK_PAIRS // min(len(rall), BLOCK_ROWS)
    for start in range(0, len(lall), step):
        rows = slice(start, start + step)
        n = left["_n"][rows]
        wanted = np.minimum(right["_rest"], left["_rest"][rows].max()) >= overlap * (n.min() + right["_n"]) - 1e-6
        if by_size:
            wanted &= right["_n"] >= n.min()
        places = np.flatnonzero(wanted)
        for first in range(0, len(places), BLOCK_ROWS):
            cols = places[first:first + BLOCK_ROWS]
            limit = np.minimum(differ * (n.max() + right["_n"][cols]) + 1e-6, 64).astype(np.uint8)
            i, j = np.nonzero(np.bitwise_count(lall[rows, None] ^ rall[cols]) <= limit)
            if len(i):
                i, j = i + start, cols[j]
                both = left["_n"][i] + right["_n"][j]
                bits = sum(np.bitwise_count(left[h][i] ^ right[h][j]).astype(np.int64) for h in ("_half0", "_half1"))
                near = (bits <= differ * both + 1e-6) & (np.minimum(left["_rest"][i], right["_rest"][j]) >= overlap * both - 1e-6)
                if by_size:
                    near &= right["_n"][j] >= left["_n"][i]
                if near.any():
                    yield i[near], j[near]


def _near_pairs(dealt: DataFrame, left_id: str, right_id: str, threshold: float, each_once: bool) -> DataFrame:
    """(left id, right id) of the pairs in the groups of ``_in_groups`` that pass the filters; pairs may repeat."""
    # bits of signed numbers would be counted without their sign
    numbers = {"_n": np.int32, "_rest": np.int32, "_half0": np.uint64, "_half1": np.uint64}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("rank", "ascending"), ("_n", "ascending")])
        sides = []
        for id_col in (left_id, right_id):
            side = rows.filter(pc.is_valid(rows[id_col])).combine_chunks()
            ranks, starts = np.unique(side["rank"].to_numpy(), return_index=True)
            ends = np.append(starts[1:], side.num_rows)
            sides.append((side[id_col], {c: side[c].to_numpy().view(t) for c, t in numbers.items()}, dict(zip(ranks.tolist(), zip(starts.tolist(), ends.tolist())))))
        (lids, left, lplaces), (rids, right, rplaces) = sides
        def found(pairs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            i, j = map(np.concatenate, zip(*pairs, strict=True))
            yield from pa.table({left_id: lids.take(pa.array(i)), right_id: rids.take(pa.array(j))}).combine_chunks().to_batches()

        pairs, n = [], 0
        for rank in lplaces.keys() & rplaces.keys():
            (l0, l1), (r0, r1) = lplaces[rank], rplaces[rank]
            for i, j in _near_places({c: v[l0:l1] for c, v in left.items()}, {c: v[r0:r1] for c, v in right.items()}, threshold, each_once):
                pairs.append((i + l0, j + r0))
                n += len(i)
                if n >= BATCH_PAIRS:
                    yield from found(pairs)
                    pairs, n = [], 0
        if n:
            yield from found(pairs)

    schema = dealt.select(left_id, right_id).schema
    return dealt.groupBy(*GROUP).applyInArrow(compare, schema)


def similar_ids(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                left_grams: str, right_grams: str, max_distance: float,
                max_broadcast_grams: int = 1_000_000, each_once: bool = False) -> DataFrame:
    """Exact (left id, right id, distance) with Jaccard distance below ``max_distance``.

    Records are replicated to the groups of their prefix grams (Vernica, Carey
    and Li, SIGMOD 2010) with a bitmap of all their grams.  Candidates share a
    prefix gram and pass two filters that never drop a qualifying pair: the
    position filter (Xiao et al., WWW 2008), by which at the first gram two records
    share, min(|A| - i, |B| - j) grams from there on must reach the overlap that
    similarity t requires, t/(1+t) (|A| + |B|); and the bitmap filter, which counts
    differing bits.  Both run on whole blocks of records of one gram, so a pair
    costs about as much as comparing two numbers.  A pair survives when any shared
    prefix gram passes, and the first shared one always does for a qualifying pair.
    The few survivors are de-duplicated and measured on their whole gram sets.
    The inputs must not share column names; records without grams take no part.
    With ``each_once``, for a table joined with itself, only pairs with left id < right id are formed.
    """
    if not 0.0 < max_distance <= 1.0:
        raise ValueError("max_distance must lie in (0, 1]")
    lq = left.filter(F.size(left_grams) > 0)
    rq = right.filter(F.size(right_grams) > 0)
    threshold = 0.0 if max_distance >= 1.0 else 1.0 - max_distance
    ranks = gram_ranks(lq, rq, left_grams, right_grams, max_broadcast_grams)
    lids = materialize(gram_ids(lq, left_id, left_grams, ranks))
    rids = lids.withColumnRenamed(left_id, right_id) if each_once else materialize(gram_ids(rq, right_id, right_grams, ranks))
    dealt = _in_groups(_prefix(lids, left_id, threshold), _prefix(rids, right_id, threshold), left_id, right_id, max_broadcast_grams)
    found = _near_pairs(dealt, left_id, right_id, threshold, each_once)
    if each_once:
        found = found.filter(F.col(left_id) != F.col(right_id)).select(
            F.least(left_id, right_id).alias(left_id), F.greatest(left_id, right_id).alias(right_id))
    return _measured(found.distinct(), lids, rids, left_id, right_id, max_distance)


def least_shared(total: Column, max_distance: float) -> Column:
    """The fewest grams that two sets of ``total`` grams together must share to be closer than ``max_distance``.

    Counts around the limit go through the formula of ``jaccard_distance``, so both agree on every pair.
    """
    similarity = 1.0 - max_distance
    guess = F.floor(total * F.lit(similarity / (1 + similarity))).cast("int")
    close = lambda n: F.lit(1.0) - n.cast("double") / (total - n).cast("double") < F.lit(max_distance)
    return F.coalesce(*[F.when(close(n), n) for n in (guess, guess + 1)], guess + 2)


def _measured(found: DataFrame, lids: DataFrame, rids: DataFrame, left_id: str, right_id: str, max_distance: float) -> DataFrame:
    """The candidate pairs closer than ``max_distance``, measured exactly on their integer gram arrays.

    Both tests belong to the join, in this order: first the whole bitmaps, which show most pairs to be too
    far apart, then the arrays, intersected once.  A filter on the distance would run before the bitmaps.
    """
    def grams(ids: DataFrame, id_col: str, tag: str) -> DataFrame:
        return ids.select(F.col(id_col).alias(f"_{tag}id"), F.size("_ids").alias(f"_{tag}n"), F.col("_ids").alias(f"_{tag}g"), *_bitmap(tag))

    near = _bitmaps_near(max(0.0, 1.0 - max_distance))
    close = F.size(F.array_intersect("_lg", "_rg")) >= least_shared(F.col("_ln") + F.col("_rn"), max_distance)
    return (found.join(grams(lids, left_id, "l"), F.col(left_id) == F.col("_lid"))
            .join(grams(rids, right_id, "r"), (F.col(right_id) == F.col("_rid")) & near & close)
            .select(left_id, right_id, jaccard_distance(F.col("_lg"), F.col("_rg")).alias("distance")))


def similarity_join(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                    left_grams: str, right_grams: str, max_distance: float,
                    max_broadcast_grams: int = 1_000_000) -> DataFrame:
    """The pairs of ``similar_ids`` with the columns of both rows."""
    found = similar_ids(left, right, left_id, right_id, left_grams, right_grams, max_distance, max_broadcast_grams)
    return found.join(left, left_id).join(right, right_id)


MERSENNE_31 = (1 << 31) - 1


def _band_keys(hashes, bands: int, rows: int, seed: int):
    rng = np.random.default_rng(seed)
    k = bands * rows
    a = rng.integers(1, MERSENNE_31, size=k, dtype=np.int64)
    b = rng.integers(0, MERSENNE_31, size=k, dtype=np.int64)
    out = []
    for h in hashes:
        x = np.asarray(h, dtype=np.int64) % MERSENNE_31
        sig = ((a[:, None] * x[None, :] + b[:, None]) % MERSENNE_31).min(axis=1).reshape(bands, rows)
        key = np.zeros(bands, dtype=np.uint64)
        for j in range(rows):
            key = key * np.uint64(1000003) ^ sig[:, j].astype(np.uint64)
        out.append(key.view(np.int64).tolist())
    return out


def minhash_bands(grams: Column, bands: int, rows: int, seed: int) -> Column:
    """Band keys of a MinHash signature of ``bands * rows`` minima.

    Spark hashes every gram once (xxhash64); minimum i is then the smallest
    (a_i * h + b_i) mod (2^31 - 1) over the record's gram hashes, with seeded
    a_i, b_i (a universal hash family), computed for a whole Arrow batch with
    numpy.  Band j combines minima j*rows .. j*rows + rows - 1 into one key.
    """
    from pyspark.sql.types import ArrayType, LongType

    @F.pandas_udf(ArrayType(LongType()))
    def _bands(h: pd.Series) -> pd.Series:
        return pd.Series(_band_keys(h, bands, rows, seed))

    return _bands(F.transform(grams, lambda g: F.xxhash64(g)))


def lsh_similarity_join(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                        left_grams: str, right_grams: str, max_distance: float,
                        bands: int = 10, rows: int = 3, seed: int = 2027) -> DataFrame:
    """Approximate pairs from banded MinHash LSH, measured exactly, kept below ``max_distance``.

    Two records become candidates when any of ``bands`` band keys agree; a
    pair with Jaccard similarity s does so with probability 1 - (1 - s^rows)^bands
    (Broder 1997; Indyk and Motwani 1998), about 0.9 at s = 0.6 with the
    defaults and near 0 for unrelated records.  Candidates whose bitmaps show
    that they are too far apart are dropped where the join finds them.  Every returned pair and
    distance is exact; the same seed gives the same rows.
    """
    lq = left.filter(F.size(left_grams) > 0)
    rq = right.filter(F.size(right_grams) > 0)
    ranks = gram_ranks(lq, rq, left_grams, right_grams)
    lids, rids = materialize(gram_ids(lq, left_id, left_grams, ranks)), materialize(gram_ids(rq, right_id, right_grams, ranks))

    def banded(df: DataFrame, ids: DataFrame, id_col: str, grams: str, tag: str) -> DataFrame:
        keys = df.select(id_col, minhash_bands(F.col(grams), bands, rows, seed).alias("_keys"))
        return (ids.select(id_col, F.size("_ids").alias(f"_{tag}n"), *_bitmap(tag)).join(keys, id_col)
                .select("*", F.posexplode("_keys").alias("_band", "_key")).drop("_keys")
                .repartition(shuffle_partitions(df), "_band", "_key"))

    cand = (banded(lq, lids, left_id, left_grams, "l").join(banded(rq, rids, right_id, right_grams, "r"), ["_band", "_key"])
            .filter(_bitmaps_near(max(0.0, 1.0 - max_distance))).select(left_id, right_id).distinct())
    return _measured(cand, lids, rids, left_id, right_id, max_distance).join(lq, left_id).join(rq, right_id)


def shared_word_matches(right: DataFrame, right_words: str, left_names: DataFrame, name_col: str,
                        left_words: str, out: str = "matches", sep: str = "|") -> DataFrame:
    """For each distinct right key, the sorted distinct left names sharing a word.

    ``right`` holds one row per distinct right key with its word array;
    ``left_names`` one row per distinct left name with its word array.  The
    join runs on (word) between distinct (key, word) and (name, word) pairs.
    """
    key_cols = [c for c in right.columns if c != right_words]
    rw = right.select(*key_cols, F.explode(F.array_distinct(right_words)).alias("_w")).distinct()
    lw = left_names.select(name_col, F.explode(F.array_distinct(left_words)).alias("_w")).distinct()
    pairs = rw.join(lw, "_w").select(*key_cols, name_col).distinct()
    return pairs.groupBy(*key_cols).agg(F.array_join(F.array_sort(F.collect_list(name_col)), sep).alias(out))
