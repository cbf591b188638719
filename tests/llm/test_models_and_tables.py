"""Trained operators on held-out rows, and the URL and vector operators against plain Python."""

import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import jobs, language, quality, storage, url_reputation, vector_join
from ledgerline.llm.linking import hash_share
from ledgerline.llm.words import WordMemo
from tests.llm.test_text_operators import groups_by_links, smallest


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark, tables):
    rows = jobs.predicted_languages(spark, tables).collect()
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = [r for r in rows if r.held_out and lang[r.doc_id]]
    assert len(held) > 100 and np.mean([r.lang_pred == lang[r.doc_id] for r in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark, odd_docs, no_docs):
    model = language.train_languages(odd_docs)
    got = language.predict_languages(odd_docs, model)
    assert set(got.columns) == {*odd_docs.columns, "lang_pred"} and got.count() == odd_docs.count()
    for r in got.collect():
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    nothing = language.train_languages(no_docs)
    assert {r.lang_pred for r in language.predict_languages(odd_docs, nothing).collect()} == {"und"}
    assert language.predict_languages(no_docs, model).count() == 0


def test_forward_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba"]
    lattice = language.Lattice(pieces)
    chance = np.append(np.arange(1, 8) / 28, 0)[:, None]

    def total(rest):
        return 1.0 if not rest else sum(chance[i, 0] * total(rest[len(p):]) for i, p in enumerate(pieces) if rest.startswith(p))

    word = b" ababa"
    found = lattice.find(np.frombuffer(word, np.uint8).reshape(1, -1))
    assert language.forward(found, chance)[0, -1, 0] == pytest.approx(total(word))
    assert language.backward(found, chance)[0, 0, 0] == pytest.approx(total(word))


@pytest.mark.parametrize("word", [b"a", b"abab", b"ab" * 30 + b"a", b"aba" * 400])
def test_word_chances_sum_all_segmentations_at_any_length(word):
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba", b"abaabaabaabaabaaba"]
    chance = np.vstack([np.arange(1, 17).reshape(8, 2) / [64, 72], np.zeros((1, 2))])
    whole, sums = b" " + word, [(1, 1)]
    for end in range(1, len(whole) + 1):
        ends = [i for i, p in enumerate(pieces) if whole[:end].endswith(p)]
        sums.append(tuple(sum(Fraction(chance[i, k]) * sums[end - len(pieces[i])][k] for i in ends) for k in (0, 1)))
    want = [math.log(x.numerator) - math.log(x.denominator) for x in sums[-1]]
    got = language.log_chances([b"b", word, b"ba"], language.Lattice(pieces), chance)[1]
    assert got == pytest.approx(want, rel=1e-9)


def test_a_tiny_share_of_rows_is_still_drawn(spark):
    rows = spark.range(20_000_000)
    assert 5 <= rows.where(hash_share(1e-6, "id")).count() <= 50
    assert rows.limit(7).where(hash_share(3.0, "id")).count() == 7


def test_remembered_words_stay_within_their_bytes():
    memo = WordMemo(lambda words: [w.ljust(8, b".") for w in words], most_bytes=20_000)
    most = 0
    for i in range(100):
        texts = [[b"%d" % (i * 7 + k), b"same"] for k in range(20)] + [[]]
        assert memo.joined(texts) == [b"".join(w.ljust(8, b".") for w in t) for t in texts]
        most = max(most, memo.size)
    assert 20_000 < most < 25_000


def test_quality_of_labelled_documents(spark, tables):
    rows = {r.doc_id: r for r in jobs.quality_verdicts(spark, tables).collect()}
    labels = spark.read.parquet(f"{tables}/labels.parquet").collect()
    judged = [(r.quality, rows[r.doc_id].kept) for r in labels if not rows[r.doc_id].base_failed]
    assert np.mean([kept for good, kept in judged if good]) > 0.97
    assert np.mean([kept for good, kept in judged if not good]) < 0.3


def test_quality_of_documents_whose_labels_were_not_learned(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality(docs, labels.where("doc_id % 3 <> 0"))
    rows = {r.doc_id: r for r in quality.judge_quality(docs.where("doc_id % 3 = 0"), model).collect()}
    judged = [(r.quality, rows[r.doc_id].kept) for r in labels.where("doc_id % 3 = 0").collect() if r.doc_id in rows and not rows[r.doc_id].base_failed]
    assert len(judged) > 50
    assert np.mean([kept for good, kept in judged if good]) > 0.95
    assert np.mean([kept for good, kept in judged if not good]) < 0.3


def test_n_grams_of_characters():
    # each character counts as one, whatever its bytes
    words, grams = quality.hashed_features("äß語".encode())
    assert len(words) == 1 and len(grams) == 1
    assert len(quality.hashed_features("語x".encode())[1]) == 0 and len(quality.hashed_features(b"\xff\xfe\xfd\xfc")[1]) > 0


def test_quality_model_on_unseen_texts():
    rng = np.random.default_rng(0)
    words = [w.encode() for w in "river stone walk light over under green cloud table window".split()]
    good = [b" ".join(rng.choice(words, 40)) for _ in range(200)]
    bad = [b"$$ ".join(rng.choice(words, 40)) for _ in range(200)]
    model = quality.fit_model(good[:150] + bad[:150], np.array([1] * 150 + [0] * 150))
    assert min(map(model.good, good[150:])) > 0.5 > max(map(model.good, bad[150:]))


PAGES = [(1, "http://www.Example.com/en/1"), (2, "https://example.com/en/2?x"), (3, "http://sub.example.com/en/"),
         (4, "http://a.net/es/4"), (5, "http://a.net/de/5"), (5, "http://a.net/de/5"), (6, None), (7, "no scheme"),
         (8, "x://HOST#frag"), (9, "http://notexample.com/en/"), (10, "http://bad.org/1"), (None, "http://bad.org/2"),
         (11, "http://a.com"), (12, "http://q.com/a://b/c")]


def test_domains_are_registered_below_public_suffixes(spark):
    hosts = ["a.co.uk", "x.b.co.uk", "co.uk", "www.example.com", "com", "", "a.b.github.io", "10.0.0.1"]
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    suffix = lambda given: [r[0] for r in rows.select(url_reputation.public_suffix(F.col("host"), given)).collect()]
    assert suffix(None) == ["co.uk", "co.uk", "uk", "com", "com", "", "io", "1"]
    assert suffix(["github.io", "com"]) == ["uk", "uk", "uk", "com", "com", "", "github.io", "1"]
    # the many bad pages of one domain don't touch its neighbour below co.uk
    bad = [("bad.co.uk", True)] * 60 + [("good.co.uk", False)] * 60 + [("c.de", False)] * 5
    found = {r.host: r for r in url_reputation.host_reputations(spark.createDataFrame(bad, "host string, is_bad boolean")).collect()}
    assert found["bad.co.uk"].blocked and not found["good.co.uk"].blocked and found["good.co.uk"].bad_rate < 0.3


@pytest.mark.parametrize("uri", ["/a/b", "file:/a/b", "file:///a/b"])
def test_local_addresses(uri):
    system, path = storage.locate(uri)
    assert (system.type_name, path) == ("local", "/a/b")


@pytest.mark.parametrize(("uri", "known"), [
    ("s3a://bucket/a b", "s3://bucket/a b"), ("s3n://bucket/a", "s3://bucket/a"), ("s3://bucket/a", "s3://bucket/a"),
    ("hdfs://name:8020/a", "hdfs://name:8020/a"), ("gs://bucket/a", "gs://bucket/a"), ("/plain", "/plain")])
def test_object_stores_are_known_by_both_names(uri, known):
    assert storage.arrow_address(uri) == known


def test_url_rules_and_reputation(spark):
    pages = spark.createDataFrame([(*r, "x") for r in PAGES], "page_id long, url string, host string")
    labels = spark.createDataFrame([(10, True), (10, False), (5, False), (99, True)], "page_id long, is_bad boolean")
    got = {(r.page_id, r.host, r.path): (r.rule, r.verdict) for r in url_reputation.judge_urls(pages, labels).collect()}
    assert got[1, "www.example.com", "/en/1"] == ("www.example.com/en/", "allow")
    assert got[2, "example.com", "/en/2"] == got[3, "sub.example.com", "/en/"] == ("example.com/en/", "block")
    assert got[4, "a.net", "/es/4"] == ("net/es/", "block") and got[5, "a.net", "/de/5"][0] is None
    assert got[6, "", ""][0] is got[7, "", ""][0] is got[8, "host", ""][0] is got[11, "a.com", ""][0] is None
    assert got[9, "notexample.com", "/en/"] == ("com/", "allow") and got[12, "q.com", "/a://b/c"][0] == "com/"
    assert url_reputation.judge_urls(pages, labels).count() == len(PAGES)
    assert url_reputation.judge_urls(pages.where("false"), labels).count() == 0


def test_bad_hosts_are_blocked_and_thin_evidence_is_not(spark):
    rows = [("bad.org", i % 10 > 0) for i in range(100)] + [("once.org", True)] + [
        (f"good{i}.org", j == 0) for i in range(40) for j in range(20)]
    got = {r.host: r for r in url_reputation.host_reputations(spark.createDataFrame(rows, "host string, is_bad boolean")).collect()}
    assert got["bad.org"].blocked and not got["once.org"].blocked and not got["good1.org"].blocked
    assert 0.05 < got["once.org"].bad_rate < 1


@pytest.mark.parametrize("source", ["made", "small", "none"])
def test_vector_links_against_all_pairs(spark, tables, source):
    rng = np.random.default_rng(2)
    if source == "small":
        df = spark.read.parquet(f"{tables}/embeddings.parquet")
    else:
        made = [(i, (v + rng.normal(0, 0.25, 6) * (i % 3)).tolist()) for i, v in enumerate(np.repeat(rng.normal(size=(25, 6)), 8, axis=0))]
        made += [(500, None), (501, []), (502, [0.0] * 6), (503, [1.0, float("nan")] + [0.0] * 4), (504, [1.0, None]),
                 (505, [float("inf")] * 6), (506, [1e-30] + [0.0] * 5), (507, [3e30] + [0.0] * 5), (7, made[7][1]), (None, made[3][1])]
        df = spark.createDataFrame([(*r, "x") for r in made], "vec_id long, embedding array<double>, links string").where(
            "true" if source == "made" else "false")
    rows = df.collect()
    units = []
    for r in rows:
        v = np.array([np.nan if x is None else x for x in r.embedding or []], dtype=float)
        units.append(v / np.linalg.norm(v) if len(v) and np.isfinite(v).all() and v.any() else None)
    linked = lambda i, j: units[i] is not None and units[j] is not None and units[i] @ units[j] >= 0.9
    root = groups_by_links(len(rows), linked)
    members = defaultdict(list)
    for r, g in zip(rows, root, strict=True):
        members[g].append(r.vec_id)
    want = Counter((r.vec_id, sum(linked(i, j) for j in range(len(rows)) if j != i), smallest(members[root[i]]))
                   for i, r in enumerate(rows))
    got = vector_join.near_vectors(df).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == want


def test_intervals_that_are_apart_are_skipped_without_loss():
    rng = np.random.default_rng(4)
    raw = np.repeat(rng.normal(size=(300, 8)), 5, axis=0) + rng.normal(0, 0.05, (1500, 8))
    units = raw / np.linalg.norm(raw, axis=1, keepdims=True)
    places = units @ vector_join.leading_axes(units, 3)
    order = np.lexsort(np.floor(places / 0.45).T[::-1])
    block = vector_join.Block(order, np.ones(1500, int), units[order], places[order])
    pairs = set()
    vector_join.join_intervals(block, block, 0.9, lambda i, j: pairs.update(zip(i.tolist(), j.tolist())))
    assert pairs == set(zip(*map(np.ndarray.tolist, np.nonzero(units[order] @ units[order].T >= 0.9))))
