"""Exact and near copies against brute force over small made-up documents."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from loupe.llm.components import connected_components
from loupe.llm.exact_copies import exact_copies, without_copies
from loupe.llm.near_copies import near_copies, without_near_copies
from tests.llm.helpers import documents, odd_documents, sentence


def fold(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def test_exact_copies_match_grouping_by_folded_text(spark):
    rows = odd_documents()
    groups = defaultdict(list)
    for row in rows:
        groups[fold(row[1])].append(row[0])
    expected = []
    for doc_id, text, *_ in rows:
        ids = groups[fold(text)]
        keep = max((value for value in ids if value is not None), default=None)
        expected.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(fold(text).encode()).hexdigest()))
    assert sorted(map(str, expected)) == sorted(str(tuple(row)) for row in exact_copies(documents(spark)).collect())


def test_one_row_of_each_text_stays_whole(spark):
    docs = documents(spark, clashing=True)
    kept = without_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [row["text"] for row in kept.collect()]
    named = [fold(row[1]) for row in odd_documents() if row[0] is not None]
    found = [fold(text) for text in texts]
    assert set(found) == {fold(row[1]) for row in odd_documents()}
    assert all(found.count(text) == 1 for text in set(named) - {fold(odd_documents()[6][1])})


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    return {tuple(words[at:at + width]) for at in range(max(1, len(words) - width + 1))} if words else set()


def linked_by_brute_force(rows, width, percent):
    sets = [shingle_set(text, width) for _, text, *_ in rows]
    roots = list(range(len(rows)))

    def root(at):
        while roots[at] != at:
            at = roots[at]
        return at

    for one in range(len(rows)):
        for other in range(one):
            if sets[one] and 100 * len(sets[one] & sets[other]) >= percent * len(sets[one] | sets[other]):
                roots[root(one)] = root(other)
    ids = defaultdict(list)
    for at, row in enumerate(rows):
        ids[root(at)].append(row[0])
    return sorted(str((row[0], len(sets[at]), min((value for value in ids[root(at)] if value is not None), default=None))) for at, row in enumerate(rows))


def edited_copies(seed):
    """Chains of texts of which each differs from an earlier one in a few words, at similarities around the threshold."""
    rng = random.Random(seed)
    rows = odd_documents(seed)
    for number in range(300):
        words = (rng.choice(rows[:40])[1] if number < 60 else rng.choice(rows[-40:])[1] or "x").split() or ["x"]
        for _ in range(rng.randint(0, 1 + len(words) // 60)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        rows.append((1000 + number, " ".join(words), "en", "s0", 0))
    return rows


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_comparing_all_pairs(spark, width, percent):
    rows = edited_copies(width)
    found = near_copies(documents(spark, rows), width, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert linked_by_brute_force(rows, width, percent) == sorted(str(tuple(row)) for row in found)


def test_tiles_cut_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("loupe.llm.near_copies.BLOCK_HASHES", 500)
    rows = edited_copies(9)
    found = near_copies(documents(spark, rows), 3, 90).select("doc_id", "n_shingles", "component_id").collect()
    assert linked_by_brute_force(rows, 3, 90) == sorted(str(tuple(row)) for row in found)


def test_smallest_id_of_each_group_stays(spark):
    docs = documents(spark, edited_copies(3), clashing=True)
    kept = without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    expected = near_copies(docs).where("doc_id IS NULL OR component_id = doc_id").count()
    assert kept.count() == expected < docs.count()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(at, at + 1) for at in range(100)] + [(200, 201 + at) for at in range(50)] + [(300, 300)]
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {at: 0 for at in range(101)} | {200 + at: 200 for at in range(51)}


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, [])
    assert exact_copies(empty).count() == near_copies(empty).count() == without_copies(spark, empty, "").count() == 0
    assert without_near_copies(spark, empty, "").count() == 0
