"""Text operators on small invented rows: against brute force, libraries and round trips, with odd rows."""

import bisect
import hashlib
import io
import os
import random
import zipfile

import numpy as np
import pytest

from placewise.llm import fingerprints, line_dedup, main_text, near_duplicates, packing, pieces, toxicity, url_filter, vector_search, warc
from placewise.llm.components import connected_components

# Texts made up for the tests.
ODD = ["", None, " \n ", "one", "a b", "a  b", "x" * 50_000, "Él dijo: ¡hola! \x00\t日本語 😀", "A B c d e f g h"]


def random_text(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def docs_of(spark, texts, extra=True):
    rows = [(i, t, f"clash{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string" if extra else "doc_id long, text string, lang string")


def shingles(text, width):
    words = (text or "").lower().split()
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = ["", None, "one", "ONE", "two words", "two words"]
    for _ in range(12):
        base = random_text(rng, 60).split()
        texts.append(" ".join(base))
        for edits in (0, 2, 5, 9):
            copy = list(base)
            for i in rng.sample(range(60), edits):
                copy[i] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    for width in (2, 5):
        got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs_of(spark, texts), width=width).collect()}
        sets, part = [shingles(t, width) for t in texts], list(range(len(texts)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    old, new = max(part[i], part[j]), min(part[i], part[j])
                    part = [new if p == old else p for p in part]
        assert got == {i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)}


def test_large_bands_make_only_pairs_worth_comparing(spark):
    near, far = [0] * near_duplicates.SKETCH_WORDS, [-1] * near_duplicates.SKETCH_WORDS
    alone = [(900, 100, 2, near, [7]), (901, 100, 3, far, [7]), (902, 10, 4, near, [7])]
    members = [(u, 100, 1, near, [7, 8]) for u in range(800)] + alone
    bands = spark.createDataFrame(members, "u long, size long, component long, bits array<long>, keys array<long>")
    pairs = near_duplicates.band_pairs(bands, 80, 0)
    found = {(r.u, r.v) for r in pairs.collect()}
    # The leader is one of the 800 alike members: only the one of equal size and sketch outside their component is compared.
    assert len(found) == 1 and {u for u, _ in found} == {900}
    joins = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("component" in line and "bit_count" in line for line in joins)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketch_fills_every_bin_and_follows_similarity():
    rng = np.random.default_rng(1)
    assert all((near_duplicates.fast_sketch(rng.integers(0, 2**63, n).astype(np.uint64), 150) != 2**64 - 1).all() for n in (1, 2, 40, 5000))
    items = rng.integers(0, 2**63, 1200).astype(np.uint64)
    same = [np.mean(near_duplicates.fast_sketch(items[k : k + 900], 150) == near_duplicates.fast_sketch(items[k + 100 : k + 1000], 150)) for k in range(0, 200, 10)]
    assert abs(np.mean(same) - 0.8) < 0.05


def test_bit_sketches_pass_similar_sets():
    rng = np.random.default_rng(4)
    for n in (5, 40, 1000):  # 80 % alike
        for _ in range(200):
            items = rng.integers(0, 2**63, 10 * n).astype(np.uint64)
            a, b = (near_duplicates.bit_sketch(x).view(np.uint8) for x in (items[: 9 * n], items[n:]))
            assert np.unpackbits(a ^ b).sum() <= near_duplicates.most_unlike_bits(80)
    a, b = (near_duplicates.bit_sketch(x).view(np.uint8) for x in (items[:1000], items[1000:2000]))
    assert np.unpackbits(a ^ b).sum() > near_duplicates.most_unlike_bits(80)


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def test_packing_places_every_piece_without_gaps(spark):
    rng = random.Random(2)
    counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, 2049), 400)}
    places, used, rooms = packing.plan_packing(counts), {}, {}
    for size, first, n, sequence, offset in places:
        used.setdefault(size, []).extend(range(first, first + n))
        for k in range(n):
            rooms.setdefault(sequence + k, []).append((offset, size))
    assert {s: sorted(v) for s, v in used.items()} == {s: list(range(n)) for s, n in counts.items()}
    for inside in rooms.values():
        at = 0
        for offset, size in sorted(inside):
            assert offset == at
            at += size
        assert at <= 2048
    free = []  # best fit, longest first, piece by piece
    for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        at = bisect.bisect_left(free, size)
        bisect.insort(free, (free.pop(at) if at < len(free) else 2048) - size)
    assert len(rooms) <= 1.002 * len(free)


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + ["a\x1cb c", "It's 12 <|endoftext|>"]
    rows = packing.token_pieces(docs_of(spark, texts), path, with_ids=True).orderBy("id", "start").collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.id == i]
        assert sum((list(r.ids) for r in own), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 2048 for r in own[:-1])
    assert packing.pack_documents(docs_of(spark, texts)).count() == len(rows)


def test_pieces_match_the_library_and_round_trip(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, texts = SentencePieceProcessor(model_file=path), ODD + ["    def f(x):\n        return 1", "▁a ▁"]
    tokens = pieces.encode_texts(docs_of(spark, texts), path)
    assert {r.id: list(r.ids) for r in tokens.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    decoded = {r.id: r.text for r in pieces.decode_texts(tokens, path).collect()}
    assert decoded == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    both = {r.id: (list(r.ids), r.text) for r in pieces.round_trip(docs_of(spark, texts), path).collect()}
    assert both == {i: (library.encode(t or ""), decoded[i]) for i, t in enumerate(texts)}


def test_fingerprints_pair_each_text_with_the_next(spark):
    rng = random.Random(3)
    texts = ODD + [random_text(rng, 400) for _ in range(20)]
    got = {r.id: r for r in fingerprints.fingerprint_documents(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        n = len(text) // 3
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - n] + following[:n]).encode()).hexdigest()
        if i > len(ODD):
            assert got[i].near_edited > 0.4 > 0.2 > got[i].near_next
    assert fingerprints.edit_distance(list("kitten"), list("sitting")) == 3


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))] + [[0.5] * 8] * 6 + [None, [1.0, None], [float("nan")] * 8, [float("inf")] * 8]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    from pyspark.sql import functions as F

    got = {tuple(r) for r in vector_search.exact_top_k(df, F.col("vec_id") % 50 == 0).collect()}
    known = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors[:306])}
    want = set()
    for q in range(0, 306, 50):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://a/é\n", "same"), (2, None, "same"), (3, "http://b/", None), (9, "http://c/", ""), (7, "x", "<p>é</p>" * 9000)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, package_bytes=100)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(spark, path).collect()}
    assert got[5] == ("revisit", 2, 4, None) and got[9] == ("revisit", 3, 0, None)
    assert got[2][3] == b"same" and got[3][3] == b"" and bytes(got[7][3]).decode() == pages[4][2]


def test_zip64_directories():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(66_000):
            package.writestr(zipfile.ZipInfo(f"f{i}"), str(i))
    data = out.getvalue()
    members = warc.stored_members(lambda at, n: data[at : at + n], len(data))
    at, n = members["f65999"]
    assert len(members) == 66_000 and data[at : at + n] == b"65999"


def test_main_text_drops_the_frame(spark):
    page = '<title>t</title><nav>menu</nav><div class="cookie-notice">ok?</div><div>Site name</div><div><p>Text {n} &amp;  more<br>here<p>Next <b>{n}</b>!</div><footer>f</footer>'
    article = '<div>Site name</div><article><h1>H</h1><p>Same</p><aside>x</aside><div class="comments">c</div></article>'
    rows = [(1, "http://a.com/x/1", page.replace("{n}", "1")), (2, "http://a.com/x/2", page.replace("{n}", "2")), (3, "http://b.com/1", article),
            (4, "http://b.com/2", article), (5, None, None), (6, "http://c.com", "plain")]
    got = {r.id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[3] == got[4] == "H\nSame" and got[5] == "" and got[6] == "plain"
    assert main_text.main_text(main_text.page_lines(rows[0][2]), main_text.page_lines(rows[1][2])) == "Text 1 & more here\nNext 1!"
    assert main_text.common_lines(list("abcbdab"), list("bdcaba")) and len(main_text.common_lines(list("abcbdab"), list("bdcaba"))) == 4


def test_toxic_words_raise_the_score(spark):
    rng = random.Random(6)
    texts = [random_text(rng, 30) + (" Vile, zorg!" if i % 4 == 0 else "") for i in range(400)] + ["", None]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(400, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs_of(spark, texts), labels).collect()
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 4 == 0 and r.doc_id < 400) for r in got)
    assert {r.score for r in toxicity.score_toxicity(docs_of(spark, texts), labels.limit(0)).collect()} == {0.0}


def test_nearest_examples_are_exact():
    rng = random.Random(7)
    terms = {f"t{i}": rng.uniform(1, 4) for i in range(30)}
    examples = [(i, i % 2, {t: rng.randint(1, 3) for t in rng.sample(sorted(terms), rng.randint(1, 5))}) for i in range(700)]
    index = toxicity.ExampleIndex(terms, examples)
    query = {"t1": 2, "t7": 1, "t9": 1}
    rows, cosines = index.nearest(query, 25)

    def dense(counts):
        out = np.zeros(len(terms))
        where, weights = index.vector(counts)
        out[where] = weights
        return out

    best = sorted((float(dense(query) @ dense(c)) for _, _, c in examples), reverse=True)[:25]
    assert np.allclose(cosines, best) and len(set(rows)) == 25


def test_url_rules_and_parts(spark):
    urls = ["http://WWW.Example.com/en/1?q", "https://x.example.com/en/", "http://notexample.com/en/", "http://a.net/es/1", "http://a.org/1", "no host", None, ""] * 4
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][2:] == ("com/", "allow") and got[3][2:] == ("net/es/", "block")
    assert got[4][2] is None and got[6][:3] == got[7][:3] == ("", "", None) and all(v[3] in ("allow", "block") for v in got.values())


def test_repeated_passages_leave_later_documents(spark):
    rng = random.Random(8)
    passage = [random_text(rng, 8) for _ in range(30)]
    texts = ["\n".join([random_text(rng, 6) for _ in range(3)] + passage + [random_text(rng, 6)]) for _ in range(4)] + [None, "", "\n\n", "alone"]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs_of(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].id == "clash0"
    for i in (1, 2, 3):
        left = got[i].text.split("\n")
        assert got[i].removed_lines >= 15 and len(left) + got[i].removed_lines == 34
        assert [x for x in left if x not in passage] == [x for x in texts[i].split("\n") if x not in passage]
    assert [got[i].text for i in range(4, 8)] == texts[4:]


def test_short_passages_leave_whatever_surrounds_them(spark):
    rng = random.Random(9)
    passages = [[random_text(rng, 30) for _ in range(n)] for n in (2, 3, 4) * 8]
    own = [[random_text(rng, 6) for _ in range(rng.randint(0, 3))] for _ in range(4 * len(passages))]
    first = [own[4 * i] + p + own[4 * i + 1] for i, p in enumerate(passages)]
    later = [own[4 * i + 2] + p[:1] + [""] + p[1:] + own[4 * i + 3] for i, p in enumerate(passages)]
    runs = [["same"] * 5, ["same"] * 3, ["x", passages[0][0], "y"]]
    texts = ["\n".join(x) for x in first + later + runs]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs_of(spark, texts)).collect()}
    n = len(passages)
    for i, passage in enumerate(passages):
        assert got[i] == (texts[i], 0)
        assert got[n + i] == ("\n".join(own[4 * i + 2] + own[4 * i + 3]), len(passage) + 1)
    assert [got[2 * n + i] for i in range(3)] == [("same\nsame", 3), ("", 3), (texts[-1], 0)]


def test_partners_unlike_their_template_are_linked(spark):
    rng = random.Random(11)
    template, texts = random_text(rng, 400).split(), []
    for _ in range(150):  # partners: 0.83 alike, and 0.75 to 0.79 like the template and each other pair's
        base = list(template)
        for i in rng.sample(range(400), 44):
            base[i] = random_text(rng, 1)
        for _ in range(2):
            copy = list(base)
            for i in rng.sample(range(400), 17):
                copy[i] = random_text(rng, 1)
            texts.append(" ".join(copy))
    texts.append(" ".join(template))
    sets, part = [shingles(t, 1) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    assert len(set(part)) > 100
    got = {r.id: r.component_id for r in near_duplicates.near_duplicates(docs_of(spark, texts), width=1).collect()}
    assert got == dict(enumerate(part))


def test_turns_read_only_the_bands_that_may_add_a_link(spark, monkeypatch):
    rng, turns, band_pairs = random.Random(13), [], near_duplicates.band_pairs
    template = random_text(rng, 200).split()
    texts = [" ".join(random_text(rng, 1) if rng.random() < 0.13 else word for word in template) for _ in range(60)]

    def spy(members, percent, turn):
        turns.append(members.select("component", "keys").collect())
        return band_pairs(members, percent, turn)

    monkeypatch.setattr(near_duplicates, "band_pairs", spy)
    near_duplicates.near_duplicates(docs_of(spark, texts), width=1).collect()
    components = {}
    for row in turns[0]:
        for key in row["keys"]:
            components.setdefault(key, set()).add(row["component"])
    assert components and all(len(found) > 1 for found in components.values())


def test_fingerprints_tell_the_ends_of_repetitive_texts_apart():
    rng = random.Random(12)
    checked = 0
    for _ in range(40):
        line, start = random_text(rng, 12), random_text(rng, 100)
        text = start + line * 60
        other = text[: len(text) // 2] + random_text(rng, len(text) // 12)
        size, *lists = fingerprints.fingerprint(text.encode()).split(":")
        assert len(lists[0]) == 2 * len(fingerprints._chunks(np.frombuffer(text.encode(), np.uint8), int(size))[0])
        if len(lists[0]) > 4 * fingerprints.CHUNKS:
            checked += 1
            assert fingerprints.likeness(":".join([size, *lists]), fingerprints.fingerprint(other.encode())) < 0.8
    assert checked


def test_copied_pages_keep_their_text(spark):
    frame, teaser = "<div>Site name</div>", "<article>Read this too</article>"
    body = "<p>" + " ".join(f"word{i}" for i in range(20)) + "</p>"
    other = "<p>" + " ".join(f"other{i}" for i in range(20)) + "</p>"
    pages = [("http://a.com/1", frame + body), ("http://a.com/2", frame + body), ("http://a.com/3", ""), ("http://a.com/4", frame + body), ("http://a.com/5", frame + other),
             ("http://b.com/1", frame + body), ("http://b.com/2", frame + body), (None, body), (None, body),
             ("http://c.com/1", frame + teaser + body), ("http://c.com/2", frame + teaser + other), ("http://d.com/1", frame + teaser + body)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string").coalesce(1)
    got = {r.id: r.text for r in main_text.extract_main_text(rows).collect()}
    text, other = body[3:-4], other[3:-4]
    assert [got[i] for i in range(5)] == [text, text, "", text, other]
    assert [got[i] for i in range(5, 9)] == ["Site name\n" + text] * 2 + [text] * 2
    assert [got[i] for i in range(9, 12)] == ["Read this too\n" + text, "Read this too\n" + other, "Read this too\n" + text]


def test_main_text_keeps_what_only_resembles_a_frame(spark):
    article = ('<article><h1>H</h1><section id="related-work"><p>Earlier <span class="share-price">12</span> and <math><mi>x</mi></math></p></section>'
               '<div class="comments-list">c</div><div class="ad">a</div></article>')
    pages = [("http://a.com/1", article), ("http://b.com/1", "<article>Teaser</article><p>Short text.</p>"),
             ("http://c.com/1", "<p>One.</p><p>Two.</p>"), ("http://c.com/2", "<p>One.</p><p>Two.</p><p>" + "Three. " * 30 + "</p>")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string").coalesce(1)
    got = {r.id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert got == {0: "H\nEarlier 12 and x", 1: "Teaser\nShort text.", 2: "One.\nTwo.", 3: ("Three. " * 30).strip()}
    assert main_text.extract_main_text(rows.limit(0)).collect() == []


def test_repetitive_texts_resemble_their_edited_forms():
    rng = random.Random(13)
    scores = []
    for words in (3, 12, 40) * 8:
        text = (random_text(rng, words) + " ") * (3000 // words)
        n = len(text) // 3
        edited = text[: len(text) - n] + random_text(rng, 3000)[:n]
        scores.append(fingerprints.likeness(*(fingerprints.fingerprint(t.encode()) for t in (text, edited))))
    assert min(scores) > 0.25 and 0.55 < np.median(scores) < 0.75


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(14)
    for _ in range(200):
        a, b = (rng.choices("abc", k=rng.randint(0, 12)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert fingerprints.edit_distance(a, b) == row[-1]


def test_copies_of_toxic_examples_name_them_as_evidence(spark):
    rng = random.Random(15)
    texts = [random_text(rng, 40) for _ in range(300)]
    known = [i for i in range(300) if not toxicity.zlib.crc32(str(i).encode()) % 4 == 2]
    toxic = known[:5]
    texts += [texts[i] for i in toxic] + [texts[i] + " end" for i in toxic] + ["", None]
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs_of(spark, texts), labels).collect()}
    for n, i in enumerate(toxic * 2, 300):
        assert got[n].predicted == 1 and got[n].evidence[0] == i
    assert not any(got[i].predicted for i in [*range(300), 310, 311] if i not in toxic)


def test_toxic_words_stand_out_in_documents_of_one_template(spark):
    rng = random.Random(16)
    template = random_text(rng, 40)
    texts = [f"{template} {random_text(rng, 1)}" + " vile zorg" * (i % 4 == 0) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs_of(spark, texts), labels).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in got)


def test_short_idioms_stay_and_long_passages_go(spark):
    rng = random.Random(17)
    idiom, passage = ["except:", "pass"], [random_text(rng, 3) for _ in range(6)]
    texts = ["\n".join([random_text(rng, 4), *part, random_text(rng, 4)]) for part in (idiom, idiom, passage, passage)]
    rows = docs_of(spark, texts).withColumnRenamed("id", "removed_lines")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(rows, least_chars=60).collect()}
    assert [got[i].removed_lines for i in range(4)] == [0, 0, 0, 6] and [got[i].text for i in range(3)] == texts[:3]
    assert got[3].text.split("\n") == texts[3].split("\n")[::7]
    assert line_dedup.remove_repeated_lines(rows.limit(0), least_chars=60).collect() == []


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(18)
    for _ in range(3):
        texts = [[rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(0, 9))] for _ in range(40)]
        first, want = {}, {}
        for n, lines in enumerate(texts):
            gone = set()
            for i, pair in enumerate(zip(lines, lines[1:])):
                doc, at = first.setdefault(pair, (n, i))
                if doc != n or i > at + 1:
                    gone |= {i, i + 1}
            want[n] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
        got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs_of(spark, ["\n".join(x) for x in texts])).collect()}
        assert got == want


def test_packing_forgets_the_words_of_a_task():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = packing.pd.DataFrame({"id": [1, 2], "text": ["some words", "more words"]})
    assert sum(len(df) for df in packing._pieces(path, 2048, 0, False)([docs])) == 2
    assert set(packing.word_ids(path).places) == {"some", "more", "words"}  # the next packing task needs them again
    list(toxicity._term_rows([]))
    assert not packing.word_ids(path).places
