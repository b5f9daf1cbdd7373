"""Near and exact duplicates against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from vitrine.llm import exact_dedup, graph, jaccard_join

SCHEMA = "doc_id bigint, text string, source string, id string, digest string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], SCHEMA)


def varied_texts():
    """Families of texts with a few changed words, long and short ones, and odd rows."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(4000)]
    rows = []
    for size in (3, 4, 5, 30, 80, 300, 3000):
        for _ in range(3):
            base = draw.choices(words, k=size)
            for _ in range(7):
                changed = list(base)
                for _ in range(draw.choice((0, 1, 1, 2, 5))):
                    changed[draw.randrange(size)] = draw.choice(words)
                rows.append("  ".join(changed).upper() if draw.random() < 0.2 else " ".join(changed))
    draw.shuffle(rows)
    return [(i + 10, t) for i, t in enumerate([*rows, None, "", " \t\n", "é ü", "É ü", "same", "same"])]


def brute_force(rows, n, percent):
    """(id, set size, smallest id reached) of every row; ids may repeat, with the same text or another."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()})
    label = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and label[a] != label[b] and 100 * len(x & y) >= percent * len(x | y):
                label = [label[b] if k == label[a] else k for k in label]
    smallest = {k: min(i for (i, _), other in zip(rows, label) if other == k) for k in label}
    return sorted((i, len(x), smallest[k]) for (i, _), x, k in zip(rows, sets, label))


@pytest.mark.parametrize(("n", "percent", "block"), [(4, 85, 2048), (5, 80, 3)])
def test_near_duplicates_match_brute_force(spark, n, percent, block):
    rows = varied_texts()
    found = jaccard_join.near_duplicates(docs(spark, rows), n=n, percent=percent, block=block).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, n, percent)


@pytest.mark.parametrize("block", [2, 2048])
def test_repeated_rows_and_ids_do_not_link_near_misses(spark, block):
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join([*words[:k], "new", *words[k + 1 :]]) for k in range(5, 95, 9)]
    misses = [" ".join([*words[:30], *[f"x{k}{j}" for j in range(9)], *words[39:]]) for k in range(6)]  # 81% alike
    rows = [(9, " ".join(words)), *[(20 + k, t) for k, t in enumerate(misses)], (9, " ".join(words)), (21, misses[1])]
    assert len({label for *_, label in brute_force(rows, 4, 85)}) == 7
    for extra in ([], [(20, misses[3]), (9, misses[0]), (9, "other words of the same id")], [(50 + k, t) for k, t in enumerate(texts)]):
        found = jaccard_join.near_duplicates(docs(spark, rows + extra), n=4, percent=85, block=block).collect()
        assert sorted(map(tuple, found)) == brute_force(rows + extra, 4, 85)


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    assert jaccard_join.near_duplicates(docs(spark, [])).count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "other words")]
    found = jaccard_join.near_duplicates(docs(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3)]


def test_components_do_not_depend_on_the_way_taken(spark):
    chain = [(k, k + 1) for k in range(1, 60)] + [(100, 200), (200, 150)]
    links = spark.createDataFrame(chain, "a bigint, b bigint").repartition(7)
    expected = {(k, 1) for k in range(1, 61)} | {(100, 100), (150, 100), (200, 100)}
    assert {tuple(r) for r in graph.components(links).collect()} == expected
    assert {tuple(r) for r in graph.components(links, one_task=0).collect()} == expected


def test_copy_groups_match_brute_force(spark):
    rows = [*varied_texts(), (5, "a  b"), (4, "a\tb"), (4, "a\nb"), (None, "a b"), (None, "alone"), (7, " a b")]
    found = exact_dedup.copy_groups(docs(spark, rows)).collect()
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest(), []).append(i)
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_copies(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "id", "digest"]
    assert kept.count() == len(groups)
    assert exact_dedup.copy_groups(docs(spark, [])).count() == 0
