"""Exact and near duplicates against brute force on made-up texts."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from churnspark.llm import components, simhash
from churnspark.llm.exact_copies import copy_groups, without_copies

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None, "x") for i, t in rows], SCHEMA)


ODD = [(1, "a b"), (2, "a b"), (3, None), (4, ""), (5, "A b"), (5, "A b"), (None, "a b"), (None, "lone"), (6, "a b ")]


def test_copy_groups_keep_the_largest_id(spark):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in copy_groups(frame(spark, ODD), salts=3).collect()}
    assert got == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True),
                   (5, 5, 2, True), (None, None, 1, True), (6, 6, 1, True)}


def test_different_texts_with_one_digest_fail_the_job(spark):
    weak = lambda text: F.lit("same")
    with pytest.raises(PySparkException, match="share a digest"):
        copy_groups(frame(spark, ODD), digest=weak).collect()


def test_without_copies_returns_each_text_once(spark):
    kept = without_copies(frame(spark, ODD))
    assert kept.columns == frame(spark, ODD).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "lone"), (2, "a b"), (4, ""), (5, "A b"), (6, "a b ")]
    assert without_copies(frame(spark, [])).count() == 0


def plain_simhash(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace(
        "\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_its_definition():
    for text in [None, "", " \n", "One", "É one\tTWO three", "a b c d", "x y z " * 40]:
        assert simhash.simhash(text) % 2**64 == plain_simhash(text)


def brute_components(ids, codes, reach):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[:n]:
            if bin(codes[a] ^ codes[b]).count("1") <= reach:
                x, y = sorted([find(a), find(b)])
                root[y] = x
    return {i: find(i) for i in ids}


def test_close_links_find_every_chain(spark):
    rng = random.Random(5)
    codes = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # chains of codes that differ in up to 6 bits
        code = rng.choice(codes)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            code ^= 1 << bit
        codes.append(code)
    codes = sorted(set(codes))
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    links = simhash.close_links(spark.createDataFrame([(c,) for c in signed], "fingerprint bigint"))
    stars = {r.a: r.b for r in components.smallest_reachable(links).collect()}
    want = brute_components(signed, dict(zip(signed, codes)), 4)
    assert {c: stars.get(c, c) for c in signed} == want


def test_tree_search_links_a_long_run_like_brute_force():
    rng = np.random.default_rng(1)
    near = np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 64, (900, 3)).astype(np.uint64)).sum(axis=1, dtype=np.uint64)
    codes = np.unique(np.r_[near, rng.integers(0, 2**63, 900).astype(np.uint64)])
    links = simhash.spanning_links(codes, 4)
    assert (np.bitwise_count(links[:, 0] ^ links[:, 1]) <= 4).all() and len(links) < len(codes)
    place = {int(c): i for i, c in enumerate(codes)}
    root = list(range(len(codes)))
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in links.tolist():
        root[find(place[a])] = find(place[b])
    close = np.argwhere(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4)
    assert all(find(i) == find(j) for i, j in close.tolist())


def test_near_groups_and_survivors(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(400)]
    rows = [(10, " ".join(base)), (4, " ".join([*base, "end"])), (7, "other words only here"), (8, None), (9, ""),
            (None, " ".join(base)), (7, "other words only here")]
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_groups(frame(spark, rows)).collect())
    assert got == [(0, 4), (4, 4), (7, 7), (7, 7), (8, 8), (9, 8), (10, 4)]
    kept = simhash.without_near_copies(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 7, 8]
    assert simhash.near_groups(frame(spark, [])).count() == 0


def test_near_copies_keep_every_text_without_an_id_or_with_a_repeated_one(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(300)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2] + " end"), (3, texts[2]), (5, texts[3]), (5, texts[4]),
            (5, texts[4] + " end"), (None, texts[5]), (None, texts[5])]
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in simhash.without_near_copies(frame(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted(
        [(None, texts[0]), (None, texts[1]), (3, texts[2]), (5, texts[3]), (5, texts[4]), (None, texts[5])], key=str)
