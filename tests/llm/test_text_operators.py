"""Operators on documents against plain Python that compares or counts everything."""

import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash

from ledgerline.llm import license_scan, line_dedup, packing, quality, simhash, source_mix, token_files
from ledgerline.llm.tokenizing import default_tokenizer

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["odd", "small", "none"])
def docs(request, odd_docs, small_docs, no_docs):
    return {"odd": odd_docs, "small": small_docs, "none": no_docs}[request.param]


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def groups_by_links(n, linked):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(n)]


def smallest(ids):
    known = [x for x in ids if x is not None]
    return min(known) if known else None


def test_license_phrases(docs):
    want = []
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").translate(UPPER))
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        want.append((r.doc_id, len(words), len(at), min(at, default=None), max(at, default=None),
                     ",".join(sorted({x for _, x in places}))))
    got = license_scan.scan_licenses(docs)
    assert rows_of(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(want, key=repr)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
               for r in got.collect())


def test_license_blocks_against_all_pairs(docs):
    step = max(len(re.findall(r"[0-9A-Za-z]+", t)) for ts in license_scan.TEMPLATES.values() for t in ts)
    want = set()
    sets = license_scan._template_words(license_scan.TEMPLATES)
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").lower())
        for block in range(len(words) // step + 1):
            own = set(words[block * step:(block + 2) * step])
            want |= {(r.doc_id, block, label, round(len(own & set(ws)) / len(ws), 9)) for label, ws in sets
                     if len(own & set(ws)) / len(ws) >= 0.6}
    got = license_scan.template_matches(docs, threshold=0.6).collect()
    assert {(r.doc_id, r.block, r.label, round(r.score, 9)) for r in got} == want


def test_license_notice_over_line_breaks(spark):
    text = "word " * 100 + "Licensed\nunder CC\nBY-NC\n4.0" + " word" * 100
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.base_labels, row.score) == ("cc-by-nc", "", 1.0)


def test_token_files_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    files = token_files.write_tokens(docs, token_files.token_folder(docs))
    want = Counter()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want[r.doc_id, len(ids), crc32(ids.tobytes())] += 1
    got = token_files.read_token_digests(files, at_once=1000).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda x: (x is not None, x or 0))


def test_any_token_directly(spark, tmp_path):
    rng = np.random.default_rng(5)
    ids = (2 ** rng.uniform(0, 32, 5000)).astype("<u4")
    ids[:3] = [0, 255, 2 ** 32 - 1]
    parts = token_files.encode_parts([3, None], [4000, 1000], ids)
    import struct
    path = tmp_path / "x.tokens"
    path.write_bytes(struct.pack(f"<4sII{len(parts)}Q", b"DACT", 1, len(parts), *map(len, parts)) + b"".join(parts))
    file = token_files.TokenFile(str(path))
    assert [file.token(i) for i in range(5000)] == ids.tolist()
    assert np.array_equal(file.tokens(700, 4400), ids[700:4400])
    assert file.documents()[0] == [3, None] and file.documents()[1].tolist() == [0, 4000, 5000]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(docs):
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    root = groups_by_links(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    members = defaultdict(list)
    for r, g in zip(rows, root, strict=True):
        members[g].append(r.doc_id)
    want = Counter((r.doc_id, p, smallest(members[g])) for r, p, g in zip(rows, prints, root, strict=True))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.bits % 2 ** 64, r.component_id) for r in got) == want


def test_one_document_of_each_group_stays(docs):
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    root = groups_by_links(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = simhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns and got.count() == len(set(root))
    assert {(r.doc_id, r.text) for r in got.collect()} <= {(r.doc_id, r.text) for r in rows}


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_close_fingerprints_in_dense_and_sparse_groups(spark, radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2 ** 63, 40).tolist()
    values = {c ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, radius + 4), replace=False))
              for c in centres * 25}
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "bits long")
    from ledgerline.llm.linking import components
    got = {r.node: r.component for r in components(simhash.close_fingerprints(df, radius), "a", "b").collect()}
    root = groups_by_links(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= radius)
    found = defaultdict(set)
    for v, g in zip(values, root, strict=True):
        found[g].add(got.get(v, v))
    assert all(len(x) == 1 for x in found.values()) and len({min(x) for x in found.values()}) == len(found)


def test_components_of_a_long_chain(spark):
    from ledgerline.llm.linking import components
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 1000L, 1001L"))
    got = components(links, "a", "b").collect()
    assert len(got) == 303 and len({r.component for r in got}) == 2


def test_mix_meets_targets(docs):
    rows = source_mix.mix_sources(docs).collect()
    assert rows_of(source_mix.mix_sources(docs), "doc_id", "taken", "size") == sorted(
        [(r.doc_id, r.taken, r["size"]) for r in rows], key=repr)
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:  # share, cap, and share again what lies above
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} if over else share
        left -= sum(3 * sizes[s] for s in over)
        open_ = open_ - over if over else set()
    taken = Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5001 for s in sizes)


def test_mixed_documents_hold_what_the_mix_takes(small_docs):
    taken = {r.doc_id: r.taken for r in source_mix.mix_sources(small_docs).collect()}
    mixed = source_mix.mixed_documents(small_docs)
    assert mixed.columns == small_docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words == Counter(taken)


def test_mixed_documents_of_odd_rows(odd_docs, no_docs):
    assert source_mix.mixed_documents(odd_docs).columns == odd_docs.columns
    assert source_mix.mixed_documents(odd_docs).count() > 0 and source_mix.mixed_documents(no_docs).count() == 0


def test_packing_places_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = Counter()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            want[r.doc_id, piece, at, len(part), crc32(part.tobytes())] += 1
    rows = packing.pack_documents(docs).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    if rows:
        lengths = np.array([r.length for r in rows])
        assert len(sequences) <= packing.best_fit(lengths, 2048).max() + 1


def test_packing_bound_is_sound():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.integers(1, 21, rng.integers(1, 8))
        n = packing.best_fit(lengths, 20).max() + 1
        assert packing.least_sequences(lengths, 20) <= fewest(sorted(lengths.tolist(), reverse=True), 20) <= n


def fewest(lengths, capacity, rooms=()):
    """The least number of sequences by trying every way."""
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    ways = [fewest(rest, capacity, (*rooms[:i], r - first, *rooms[i + 1:])) for i, r in enumerate(rooms) if r >= first]
    return min([*ways, fewest(rest, capacity, (*rooms, capacity - first))])


@pytest.mark.parametrize("min_docs", [2, 10])
def test_common_lines(docs, min_docs):
    strip = "\x20\x09\x0a\x0b\x0c\x0d"
    held = Counter()
    rows = docs.collect()
    key = lambda line: line.strip(strip).translate(UPPER)
    for r in rows:
        held.update({key(x) for x in (r.text or "").split("\n")} - {""})
    want = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if held[key(x)] < min_docs]
        want.append((r.doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_dedup.drop_common_lines(docs, min_docs)
    assert rows_of(got, "doc_id", "n_lines", "n_dropped", "text") == sorted(want, key=repr)
    assert set(docs.columns) < set(got.columns)


def test_ten_shards_are_loaded_once_each(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 20)
    lines = [f"line {i}" for i in range(200)]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i in range(3)], "doc_id long, text string")
    index = line_dedup.index_lines(docs, 3)
    loaded = Counter()
    read = line_dedup.read_whole
    monkeypatch.setattr(line_dedup, "read_whole", lambda uri: loaded.update([uri]) or read(uri))
    for _ in range(5):
        assert index.documents([x.encode() for x in lines] + [b"other"]).tolist() == [3] * 200 + [0]
    assert len(loaded) == 10 and set(loaded.values()) == {1}
    assert [r.n_dropped for r in line_dedup.drop_common_lines(docs, 3).collect()] == [200] * 3


def test_perfect_hash_and_shards():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2 ** 63, 50_000).astype(np.uint64))
    at = line_dedup.PerfectHash.build(keys).find(keys)
    assert np.array_equal(np.sort(at), np.arange(len(keys)))
    first = np.concatenate([keys[:1000], keys[:2]])  # two lines share their first word of hash with others
    second, counts = rng.integers(0, 2 ** 63, 1002).astype(np.uint64), rng.integers(10, 99, 1002)
    shard = line_dedup.LineShard.load(line_dedup.LineShard.build(first, second, counts).save())
    assert np.array_equal(shard.documents(first, second), counts)
    assert not shard.documents(first, second + np.uint64(1)).any()
    assert not shard.documents(keys[2000:], keys[2000:]).any()


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts(docs):
    model = quality.fit_model([], np.array([], dtype=int))
    got = quality.judge_quality(docs, model).collect()
    want = Counter((r.doc_id, *plain_counts(r.text)) for r in docs.collect())
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and r.kept == (not r.base_failed)
