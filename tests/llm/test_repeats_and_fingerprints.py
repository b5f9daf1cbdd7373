"""Runs of repeated words and SimHash groups against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from vitrine.llm import periodic_runs, simhash

SCHEMA = "doc_id bigint, text string, id string, code string, runs string, label string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z", None) for i, t in rows], SCHEMA).repartition(5)


def plain_runs(words):
    """Every stretch that repeats its smallest period, by comparing all words at all distances."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def repetitive(draw, length, vocabulary):
    words = draw.choices([f"w{k}" for k in range(vocabulary)], k=length)
    for _ in range(draw.randrange(3)):
        period, start, size = draw.randrange(1, 12), draw.randrange(length), draw.randrange(80)
        for k in range(start + period, min(length, start + size)):
            words[k] = words[k - period]
    return words


def test_runs_match_brute_force():
    draw = random.Random(3)
    for _ in range(1500):
        words = repetitive(draw, draw.randrange(1, 120), draw.choice((1, 2, 3, 8)))
        numbers = np.unique(words, return_inverse=True)[1] + 1
        assert [tuple(r) for r in periodic_runs.find_runs(numbers).tolist()] == plain_runs(words)


def test_convolution_counts_squared_differences():
    draw = np.random.default_rng(2)
    blocks, windows = draw.integers(1, 2**31, (3, 8), np.uint64), draw.integers(1, 2**31, (3, 16), np.uint64)
    windows[1, 5:13] = blocks[1]
    found = periodic_runs.squared_differences(blocks, windows)
    for row in range(3):
        for shift in range(8):
            pairs = zip(blocks[row].tolist(), windows[row, shift:].tolist())
            assert found[row, shift] == sum((a - b) ** 2 for a, b in pairs) % int(periodic_runs.PRIME)
    assert found[1, 5] == 0


def test_texts_lose_their_repeats(spark):
    draw = random.Random(4)
    texts = [" ".join(repetitive(draw, 200, 4)) for _ in range(20)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "b " * 9), (90, None), (91, ""), (92, " \n"), (93, "once more"),
            (94, "x\ty \n" * 50_000)]
    found = periodic_runs.collapse_repeats(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text in dict(rows).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 100_000, 2)]
        row = by_id[i]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert row.strongest == best
    assert periodic_runs.collapse_repeats(docs(spark, [])).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, radius):
    """The smallest id that each id reaches over pairs of close codes; ``codes`` maps ids to numbers."""
    label = {i: i for i in codes}
    for a in codes:
        for b in codes:
            if label[a] != label[b] and (codes[a] ^ codes[b]).bit_count() <= radius:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_fingerprints_and_groups_match_brute_force(spark):
    draw = random.Random(6)
    rows = []
    for size in (2, 4, 30, 200, 2000):
        base = draw.choices([f"w{k}É" for k in range(900)], k=size)
        for _ in range(12):
            changed = list(base)
            for _ in range(draw.choice((0, 1, 1, 3))):
                changed[draw.randrange(size)] = "New"
            rows.append("  ".join(changed))
    rows = [(i + 5, t) for i, t in enumerate([*rows, None, "", "\n", rows[0]])]
    found = simhash.near_duplicates(docs(spark, rows)).collect()
    codes = {i: plain_fingerprint(t) for i, t in rows}
    label = plain_groups(codes, 4)
    assert sorted(map(tuple, found)) == [(i, f"{codes[i]:016x}", label[i]) for i, _ in rows]
    assert len(set(label.values())) < len(rows) - 10
    assert simhash.near_duplicates(docs(spark, [])).count() == 0
    odd = simhash.near_duplicates(docs(spark, [(None, "a b"), (4, "A b"), (4, "other"), (None, "alone here")])).collect()
    assert sorted(str(r.component_id) for r in odd) == ["4", "4", "4", "None"]


@pytest.mark.parametrize("tree_size", [7, 40, 100_000])
def test_links_do_not_depend_on_how_shards_are_divided(spark, tree_size):
    """Chains and dense groups of codes, next to ones that are just too far away."""
    draw = random.Random(7)
    codes = {draw.getrandbits(64) for _ in range(60)}
    for _ in range(6):
        code = draw.getrandbits(64)
        for _ in range(40):
            codes.add(code)
            code ^= sum(1 << b for b in draw.sample(range(64 if draw.random() < 0.5 else 12), draw.choice((1, 3, 4, 5))))
    signed = {c - (1 << 64) if c >> 63 else c: c for c in codes}
    table = spark.createDataFrame([(c,) for c in signed], "code bigint")
    found = {r.id: r.label for r in simhash.link_codes(table, 4, tree_size).collect()}
    assert {c: found.get(c, c) for c in signed} == plain_groups(signed, 4)


@pytest.mark.parametrize("codes", [10, 10**9, 10**12])
def test_linked_codes_share_a_shard(codes):
    masks = simhash.shard_masks(4, codes)
    draw = random.Random(8)
    for _ in range(500):
        changed = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not changed & m for m in masks)
