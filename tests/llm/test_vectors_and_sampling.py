"""Vector codes, near fingerprints and target sampling against brute force, on rows the tests build."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from leadscope.llm import fingerprints, target_sampling, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, equal ones, near copies, a very long one."""
    rng = random.Random(11)
    words = ["".join(rng.choice("aeioust") for _ in range(rng.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base = prose(300)
    near = []
    for n in range(60):
        edited = base.split()
        edited[rng.randrange(300)] = words[n]
        near.append(" ".join(edited))
    odd = [None, "", " \n\x0b", "a", "A b", "a  B", "é É\xa0ß\x85x \x1c!", "-- ..", "x" * 70_000, prose(30_000), "a1-b2_C3"]
    return odd + [base, base.upper(), base] + near + [prose(rng.randint(1, 120)) for _ in range(90)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "xx", "clash", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rank string, range int").repartition(5)


def plain_simhash(text):
    words = SPACED.findall((text or "").translate(LOWER))
    runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, differing):
    root = list(range(len(values)))

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= differing:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [find(n) for n in range(len(values))]


def test_near_fingerprints(docs, texts):
    prints = [plain_simhash(t) for t in texts]
    expected = plain_components(prints, 3)
    got = {r.doc_id: r for r in fingerprints.near_duplicates(docs).collect()}
    assert {n: (r.fingerprint % 2**64, r.component_id) for n, r in got.items()} == {
        n: (prints[n], expected[n]) for n in range(len(texts))
    }
    assert len(set(expected[14:74])) < 30  # the near copies do hang together


@pytest.mark.parametrize("large", [3, 40, 10_000])
def test_large_groups_are_dealt_again(spark, monkeypatch, large):
    monkeypatch.setattr(fingerprints, "LARGE_GROUP", large)
    rng = random.Random(large)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {0, 2**64 - 1} | {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) % 2**64 for c in centres for _ in range(25)}
    values = sorted(values)
    prints = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprints.near_links(prints).collect()]
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert [find(v) for v in values] == [values[n] for n in plain_components(values, 3)]


def test_gray_ranks_follow_single_bit_steps():
    codes = np.arange(1 << 12, dtype=np.uint64)
    walk = codes ^ (codes >> np.uint64(1))
    assert (fingerprints.gray_rank(walk) == codes).all()


def plain_codes(vectors):
    whole = {i: v for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(whole)
    rows = np.array([[math.floor(4096 * x) for x in whole[i]] for i in ids]).reshape(len(ids), 8, -1)
    books = rows[:16].swapaxes(0, 1).copy()
    for last in [False] * 6 + [True]:
        apart = ((rows[:, :, None] - books[None]) ** 2).sum(-1)
        near = apart.argmin(-1)
        for part, entry in np.ndindex(*books.shape[:2]) if not last else ():
            own = rows[near[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    return books, {i: (bytes(near[k].astype(np.uint8)), int(apart[k].min(-1).sum())) for k, i in enumerate(ids)}


@pytest.mark.parametrize("rows", [0, 5, 1500])
def test_vector_codes(spark, monkeypatch, rows):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 16 * 400)
    rng = np.random.default_rng(rows)
    centres = rng.normal(size=(9, 16))
    made = (centres[rng.integers(0, 9, rows)] + rng.normal(size=(rows, 16)) * 0.1).astype(np.float32)
    made[rows // 2 : rows * 3 // 4] = made[:1]  # one vector very often
    vectors = [(1000 + n, v) for n, v in enumerate(made.tolist())]
    vectors += [(1, None), (2, [None] * 16), (3, [math.nan] * 16), (4, [math.inf] + [0.0] * 15), (5, [])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(3)
    books, codes = vector_codes.compress_vectors(df)
    got = {r.vec_id: (bytes(r.codes), r.error) for r in codes.collect()}
    if rows:
        expected_books, expected = plain_codes(vectors)
        assert (books == expected_books).all() and got == expected
    else:
        assert books.size == 0 and got == {}


def test_cover_trees_cover_and_keep_apart():
    rng = np.random.default_rng(3)
    points = np.floor(rng.normal(size=(2000, 4)) * 4096)
    forest = vector_codes.cover_trees(points, np.array([0, 900]))
    assert (forest.points == points[forest.row]).all()
    for start, end, radius, child, children in zip(*forest[2:]):
        apart = np.sqrt(np.square(forest.points[start:end] - forest.points[start]).sum(axis=1))
        assert apart.max() == radius
        if children:
            below, reach = slice(child, child + children), 2 ** (math.ceil(math.log2(radius)) - 1)
            centres = forest.points[forest.start[below]]
            gaps = np.sqrt(np.square(centres[:, None] - centres).sum(axis=2))[np.triu_indices(children, 1)]
            assert forest.start[below][0] == start and forest.end[below][-1] == end
            assert (gaps > reach).all() and (forest.radius[below] <= reach).all()


def plain_sample(texts, target):
    def features(text):
        words = PLAIN.findall((text or "").translate(LOWER))
        return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)

    source, aimed = Counter(), Counter()
    for t in texts:
        source.update(features(t)[0])
    for t in target:
        aimed.update(features(t)[0])
    total, goal = source.total(), aimed.total()
    rows = []
    for n, t in enumerate(texts):
        own, words = features(t)
        gains = [math.floor(1000 * math.log((aimed[b] + 1) * (total + 10_000) / ((source[b] + 1) * (goal + 10_000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{n}".encode()).hexdigest()[:8], 16)
        rows.append((n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= 20))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: 25 * len(able) // 100])}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in rows}


def test_sample_like_target(spark, docs, texts):
    target = [texts[11], texts[40], None, "é É\xa0ß\x85x", ""]
    df = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in target_sampling.sample_like(docs, df).collect()}
    assert got == plain_sample(texts, target)
    assert target_sampling.sample_like(docs.limit(0), df).count() == 0
    assert target_sampling.sample_like(docs, df.limit(0)).count() == len(texts)


def test_joined_checksums():
    rng = random.Random(2)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(n)) for n in (0, 1, 2, 63, 64, 65, 4095, 4096, 70_001)]
    one, two = (np.array([zlib.crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1))
    joined = target_sampling.joined_crc32(one, two, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]
