"""Ranked search, phrase counts and shards against plain computations of the same results."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import phrases, ranked_search, sharding

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ---------------------------------------------------------------- ranked search

def plain_search(docs, items, top):
    found = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    sizes = [sum(c.values()) for _, c in found]
    n_docs, n_all = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for _, c in found for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, terms in wanted.items():
        scores = []
        for (doc, counts), n in zip(found, sizes, strict=True):
            score = 0
            for t in terms & counts.keys():
                m = 100 - 50 + 50 * n * n_docs // n_all
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, i + 1, None if none else doc, -score) for i, (score, none, doc) in enumerate(sorted(scores)[:top])]
    return Counter(out)


@pytest.mark.parametrize("bucket", [4096, 7])
def test_search_equals_scoring_all_documents(spark, odd_docs, small_docs, bucket, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    docs = small_docs.select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    docs = docs.union(small_docs.limit(40).select(F.col("doc_id") + 1000, "text"))  # copies, so ties
    texts = [r[0] for r in small_docs.orderBy("doc_id").select("text").limit(25).collect()]
    items = [(i, " ".join((t or "").split()[:30])) for i, t in enumerate(texts)]
    items += [(1, "the river bank"), (50, None), (51, "..."), (52, "MIT license Étude"), (None, "another fox"), (53, "word")]
    got = ranked_search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), top=9)
    assert Counter(map(tuple, got.collect())) == plain_search([tuple(r) for r in docs.collect()], items, 9)


def test_search_in_blocks_of_items(spark, small_docs, monkeypatch):
    items = small_docs.select(F.col("doc_id").alias("item_id"), F.substring("text", 1, 60).alias("text")).limit(12)
    whole = Counter(map(tuple, ranked_search.search_documents(small_docs, items, top=3).collect()))
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 5)
    assert Counter(map(tuple, ranked_search.search_documents(small_docs, items, top=3).collect())) == whole


def test_search_without_documents_or_items(odd_docs, no_docs):
    items = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.search_documents(no_docs, items).isEmpty()
    assert ranked_search.search_documents(odd_docs, items.where("false")).isEmpty()


def test_long_texts_are_cut_between_terms_only(monkeypatch):
    text = ("Alpha beta-gamma " * 50).encode()
    whole = [w for part in ranked_search.text_terms(text) for w in part]
    monkeypatch.setattr(ranked_search, "PART", 7)
    assert [w for part in ranked_search.text_terms(text) for w in part] == whole
    assert len(whole) == 150


# ---------------------------------------------------------------- phrases

def plain_collocations(docs, least, top):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        rows = []
        for p, a in candidates.items():
            if p in longer and 100 * longer[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return Counter(out)


@pytest.mark.parametrize(("least", "top", "chunk", "entries"), [(30, 2000, 2_000_000, 2_000_000), (3, 40, 3000, 500)])
def test_collocations_equal_plain_counts(odd_docs, small_docs, least, top, chunk, entries, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(phrases, "SHARD_ENTRIES", entries)
    docs = small_docs.select("text", "lang").union(odd_docs.select("text", "lang"))
    got = Counter(map(tuple, phrases.collocations(docs, least, top).collect()))
    want = plain_collocations([tuple(r) for r in docs.collect()], least, top)
    assert got == want
    assert len(want) > 10


def test_no_texts_have_no_collocations(no_docs, odd_docs):
    assert phrases.collocations(no_docs).isEmpty()
    assert phrases.collocations(odd_docs.where("doc_id in (3, 4)")).isEmpty()


@pytest.mark.parametrize(("n", "bits"), [(2, 9), (2, 32), (3, 17), (3, 31), (4, 16), (4, 32)])
def test_filters_give_back_every_phrase_and_count(n, bits):
    rng = np.random.default_rng(n * bits)
    words = [rng.integers(1, 1 << bits, 5000, dtype=np.uint64) for _ in range(n)]
    packing = phrases.Packing(n, bits)
    left, right, counts = packing.tally(*packing.permute(*packing.pack(words)), rng.integers(1, 2000, 5000))
    data = phrases.write_filter(left, right, counts, packing.left_bits, packing.right_bits)
    back = phrases.read_filter(data, packing.left_bits, packing.right_bits)
    assert all(np.array_equal(x, y) for x, y in zip(back, (left, right, counts), strict=True))
    rows = packing.unpack(*packing.restore(*back[:2]))
    assert {tuple(r) for r in rows.tolist()} == set(zip(*(w.tolist() for w in words), strict=True))


def test_an_empty_filter():
    none = np.zeros(0, np.uint64)
    assert [len(x) for x in phrases.read_filter(phrases.write_filter(none, none, none.astype(int), 16, 16), 16, 16)] == [0, 0, 0]


# ---------------------------------------------------------------- shards

def check_places(rows, docs, shards):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert set(slots) <= set(range(shards))
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    return [size[i] for i in range(shards)]


def test_shards_hold_equal_bytes_and_every_row_once(small_docs):
    docs = [tuple(r) for r in small_docs.select("doc_id", "text").collect()]
    sizes = check_places(sharding.kd_shards(small_docs, shards=7).collect(), docs, 7)
    assert max(sizes) - min(sizes) <= 2 * max(len((t or "").encode()) + 16 for _, t in docs)


def test_equal_rows_are_parted_and_odd_rows_kept(spark, odd_docs):
    docs = odd_docs.union(odd_docs.where("doc_id = 1").select(
        "doc_id", "text", "lang", "source", "size", "words", "score").crossJoin(spark.range(900)).drop("id"))
    rows = sharding.kd_shards(docs.where("doc_id is null or doc_id <> 9"), shards=5).collect()
    sizes = check_places(rows, [tuple(r) for r in docs.where("doc_id is null or doc_id <> 9").select("doc_id", "text").collect()], 5)
    assert max(sizes) - min(sizes) <= 400


def test_a_cut_keeps_neighbours_in_metadata_together(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('x', 84) as text", "concat('site', id % 4) as source", "'en' as lang")
    found = sharding.kd_shards(docs, ["source", "lang"], shards=4).join(docs, "doc_id")
    purest = found.groupBy("shard", "source").count().groupBy("shard").agg(F.max("count").alias("n")).agg(F.min("n")).first()[0]
    assert purest >= 990


def test_target_bytes_set_the_number_of_shards(small_docs, no_docs):
    total = small_docs.agg(F.sum(sharding.stored_bytes(F.col("text")))).first()[0]
    found = sharding.kd_shards(small_docs, target_bytes=-(-total // 3))
    assert found.agg(F.max("shard")).first()[0] == 2
    assert sharding.kd_shards(no_docs, shards=4).isEmpty()
    with pytest.raises(ValueError):
        sharding.kd_shards(small_docs)
