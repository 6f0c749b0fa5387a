"""Sharding, fill-in-the-middle and lexical search on small invented rows: against brute force and round trips."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from placewise.llm import lexical_search, middle_filling, sharding

# Texts made up for the tests.
ODD = [None, "", " \n ", "one", "ONE", "a b", "a  b ", "x" * 40_000, "Él dijo: ¡hola! \x00\t日本語 😀 ", "keeps <M> a mark", "one"]


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, f"clash{i}") for i, t in enumerate(texts)], "doc_id long, text string, shard string")


def some_texts(seed, n=300):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(80)]
    return ODD + [" ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200, 4000]))) for _ in range(n)] + ["the hot copy"] * 200


def test_shards_keep_copies_together_and_are_even(spark):
    texts = some_texts(1)
    rows = sharding.shard_documents(rows_of(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, homes, loads = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        assert r.text == texts[r.doc_id] and r.size == len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        homes[r.text or ""].add(r.shard)
        loads[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    # With every group placed alone, each shard is what the plain greedy rule gives.
    groups = Counter()
    for t in texts:
        groups[t or ""] += len((t or "").encode()) + 8
    plain = [0] * 5
    for size in sorted(groups.values(), reverse=True):
        plain[plain.index(min(plain))] += size
    assert sorted(loads.values()) == sorted(plain)


def test_bundled_groups_stay_even_and_slots_ignore_storage(spark, monkeypatch):
    monkeypatch.setattr(sharding, "UNITS", 64)
    docs = rows_of(spark, some_texts(2))
    first, again = (sharding.shard_documents(d, shards=3).select("doc_id", "shard", "slot").collect() for d in (docs, docs.repartition(7)))
    assert sorted(first) == sorted(again)
    loads = Counter()
    for r in sharding.shard_documents(docs, shards=3).collect():
        loads[r.shard] += r.size
    assert max(loads.values()) - min(loads.values()) <= sum(loads.values()) / 3 / 16


def test_shards_are_written_one_folder_each(spark, tmp_path):
    sharding.write_shards(sharding.shard_documents(rows_of(spark, some_texts(3, 20)), shards=2), str(tmp_path / "out"))
    assert {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()} == {"shard=0", "shard=1"}


def middles(doc_id, text):
    """The transformed text, its form and its cuts, stated plainly."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return text, len(units), "plain", None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


def test_middles_match_a_plain_version_and_are_restored(spark, monkeypatch):
    monkeypatch.setattr(middle_filling, "PIECE_BYTES", 300)
    texts = ODD * 8 + some_texts(4, 60)
    pieces = middle_filling.middle_pieces(rows_of(spark, texts).repartition(5))
    want = {i: middles(i, t) for i, t in enumerate(texts)}
    assert {(r.doc_id, r.form, r.text) for r in middle_filling.joined_texts(pieces).collect()} == {(i, w[2], w[0]) for i, w in want.items()}
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in middle_filling.middle_digests(pieces).collect()}
    assert got == {i: (*w[1:], sha(w[0]), sha(texts[i])) for i, w in want.items()}
    assert {w[2] for w in want.values()} == {"plain", "spm", "psm"}


def test_repeated_and_unnamed_rows_keep_a_result_each(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (7, "e f"), (None, "g h"), (None, None)], "doc_id long, text string")
    got = middle_filling.middle_digests(middle_filling.middle_pieces(docs)).collect()
    assert sorted(r.restored_sha256 for r in got) == sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect())


def best_matches(texts, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [Counter(terms(t)) for t in texts]
    N, L = sum(bool(c) for c in counts), sum(c.total() for c in counts)
    df = Counter(t for c in counts for t in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in enumerate(counts):
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * (25 + 75 * c.total() * N // L)))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("cells, block", [(1 << 21, 1 << 24), (500, 200)])
def test_search_matches_brute_force(spark, monkeypatch, cells, block):
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    texts, rng = some_texts(5, 150), random.Random(6)
    items = [(i, " ".join(rng.choices(rng.choice(texts[12:160]).split(), k=12))) for i in range(12)]
    items += [(50, None), (51, "absent"), (52, "Él, ONE x; the HOT copy")]
    got = lexical_search.rank_documents(rows_of(spark, texts).repartition(6), spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert {tuple(r) for r in got.collect()} == best_matches(texts, items, 4)


def test_terms_do_not_depend_on_the_window():
    text = "Ab, c1é ÉÉ " * 500 + "z" * 999
    assert sum(lexical_search.term_counts(text.encode(), 7), Counter()) == Counter(next(lexical_search.term_counts(text.encode())))


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert sharding.shard_documents(docs).collect() == []
    assert middle_filling.middle_digests(middle_filling.middle_pieces(docs)).collect() == []
    assert lexical_search.rank_documents(docs, some).collect() == lexical_search.rank_documents(docs, items).collect() == []
    assert lexical_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), items).collect() == []
