"""The corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from tablefit.llm import decontamination, html_text, jaccard_join, phrase_dedup, recurring, retrieval_packing, suffix_dedup, token_cache, token_store, vector_search
from tablefit.llm.language_id import fit_languages, identify_language
from tablefit.llm.quality import fit_quality, isotonic, measure_texts, score_quality
from tablefit.llm.related_shards import TermWeights
from tablefit.llm.retrieval_packing import InvertedIndex, pack_documents
from tablefit.llm.token_cache import CachedTokenizer
from tablefit.session import new_run_dir

DOCS = "doc_id long, text string, gram long, spans string"


def corpus(spark, texts):
    """Made-up documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x")], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, near copies, exact copies, repeats, empty, null and long ones."""
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared, base = prose(40), prose(120).split(" ")
    made = [f"{prose(draw.randint(1, 60))}\n{shared}\t{prose(draw.randint(0, 30))}" for _ in range(12)]
    for _ in range(12):
        near = list(base)
        for _ in range(draw.randint(0, 6)):
            near[draw.randrange(len(near))] = draw.choice(words)
        made.append(" ".join(near))
    return [*made, made[3], made[3], None, "", "  ", "a", "a", "One two three", "one TWO three", "ab " * 200, "ab " * 300, prose(9000)]


def removed(units, length, repeats):
    gone = [False] * len(units)
    for k in range(len(units) - length + 1):
        if repeats(tuple(units[k : k + length])):
            gone[k : k + length] = [True] * length
    return gone


@pytest.mark.parametrize(("crowd", "sample"), [(20_000, 64), (3, 64), (20_000, 1), (3, 1)])
def test_repeated_strings_are_cut_as_by_brute_force(spark, texts, crowd, sample, monkeypatch):
    monkeypatch.setattr(recurring, "_SAMPLE", sample)
    monkeypatch.setattr(recurring, "_SEEN", 8 if sample > 1 else 3)
    raw = [(t or "").encode() for t in texts]
    seen = Counter(tuple(b[k : k + 60]) for b in raw for k in range(len(b) - 59))
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeated_strings(corpus(spark, texts), 60, 12, crowd).collect()}
    assert len(got) == len(texts)
    for i, b in enumerate(raw):
        gone = removed(b, 60, lambda w: seen[w] > 1)
        assert bytes(got[i]["kept"]) == bytes(c for c, g in zip(b, gone, strict=True) if not g)
        assert got[i]["n_spans"] == sum(g and not p for g, p in zip(gone, [False, *gone], strict=False))


@pytest.mark.parametrize(("crowd", "sample"), [(20_000, 64), (3, 64), (20_000, 1), (3, 1)])
def test_repeated_passages_are_cut_as_by_brute_force(spark, texts, crowd, sample, monkeypatch):
    monkeypatch.setattr(recurring, "_SAMPLE", sample)
    monkeypatch.setattr(recurring, "_SEEN", 8 if sample > 1 else 3)
    split = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in texts]
    first = {}
    for i, w in enumerate(split):
        for k in range(len(w) - 11):
            first.setdefault(tuple(w[k : k + 12]), i)
    got = {r["doc_id"]: r for r in phrase_dedup.remove_repeated_passages(corpus(spark, texts), 12, 4, crowd).collect()}
    for i, w in enumerate(split):
        gone = removed(w, 12, lambda p, i=i: first[p] < i)
        assert (got[i]["n_words"], bytes(got[i]["kept"])) == (len(w), b" ".join(a for a, g in zip(w, gone, strict=True) if not g))


@pytest.mark.parametrize("block", [20_000, 4])
def test_similar_documents_link_as_by_brute_force(spark, texts, block):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_similar_documents(corpus(spark, texts), 4, 0.8, block).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_every_pair_of_near_copies_links(spark):
    # Made-up texts: 60 unlike ones, then each again with one word changed.
    draw = random.Random(12)
    first = [[str(draw.randrange(10**6)) for _ in range(100)] for _ in range(60)]
    again = [[*words[:50], "changed", *words[51:]] for words in first]
    got = jaccard_join.link_similar_documents(corpus(spark, map(" ".join, first + again)), 4, 0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (97, i % 60) for i in range(120)}


def test_deep_shallow_sort_orders_suffixes_within_groups():
    draw = np.random.default_rng(1)
    rows = draw.integers(97, 99, (400, 70), dtype=np.uint8)
    rows[::3, :64] = 97
    groups = np.sort(draw.integers(0, 5, 400))
    order, common = suffix_dedup.deep_shallow_sort(groups, rows)
    keys = [(groups[i], rows[i].tobytes()) for i in order]
    assert keys == sorted(keys)
    for i in range(1, 400):
        a, b = keys[i - 1], keys[i]
        assert common[i] == -1 if a[0] != b[0] else a[1][: common[i]] == b[1][: common[i]] and (common[i] >= 70 or a[1][common[i]] != b[1][common[i]])


def test_edit_distance_and_leaks(spark):
    assert decontamination.best_match("kitten", "the sitting cat") == (2, 10)
    item = "the quick brown fox jumps over the lazy dog while seven grey wolves sleep near the old mill"
    docs = corpus(spark, [f"Before. {item} After", item.replace("seven", "sevan").upper(), item[:40], None, ""])
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    for block in (4_000_000, 50):
        found = decontamination.find_benchmark_leaks(docs, items, block_chars=block).collect()
        assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(0, 7, 0), (1, 7, 1)]


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(4)
    made = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((600, 16)) + np.arange(600)[:, None] % 7)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0, 2.0]), (605, made[0][1])]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 50 = 0")
    found = vector_search.nearest_vectors(table, asked, 5, shard_rows=200, query_rows=5).collect()
    vectors, hits = np.array([v for _, v in [*made, odd[-1]]]), 0
    ids = np.array([*range(600), 605])
    for q in range(0, 600, 50):
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, apart))] if i != q][:5]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        hits += len({r["vec_id"] for r in own} & set(best))
    assert hits >= 0.95 * 60


def test_perfect_hash_gives_each_key_a_slot_and_rejects_others():
    keys = token_store.document_keys(np.sort(np.append(np.arange(0, 9000, 3), [3, 3])))
    slots = token_store.PerfectHash.build(keys).slots(keys)
    assert sorted(slots) == list(range(len(keys)))


def test_stored_ids_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "test-tokens")
    token_store.write_tokens(corpus(spark, texts), folder, path)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in token_store.read_tokens(spark, folder).orderBy("doc_id").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], ids) == (start, [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0])
        start += len(ids)
    shard = spark.read.parquet(f"{folder}/manifest").first()
    strangers = token_store.document_keys(np.arange(10**6, 10**6 + 500))
    assert (token_store.TokenShard(shard["path"], shard["width"]).find(strangers)[0] == -1).all()


@pytest.mark.parametrize(("name", "spaces"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_cached_ids_are_the_tokenizers(name, spaces):
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(5)
    cached, tokenizer = CachedTokenizer(path, spaces), Tokenizer.from_file(path)
    parts = ["a", "the", "Σ", "é", " ", "  ", "\n", "\t", " ~", "'s", "!", "12", "<|endoftext|>", "\0", "\1", "漢字", ".", "\r\n", "\x1c", "İ", " of", ". "]
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(made, cached.encode(made), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_that_differ_in_case_are_encoded_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cached, tokenizer = CachedTokenizer(path, False), Tokenizer.from_file(path)
    made = ["Street, and Été. street,", "STREET, AND été. x2", "And street, ÉTÉ. X2"]
    assert [ids.tolist() for ids in cached.encode(made)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in made]
    assert len(cached._numbers) == 4


def test_latin_words_skip_the_patterns_of_the_file():
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(8)
    cached, tokenizer = CachedTokenizer(path, False), Tokenizer.from_file(path)
    letters = [c for c in map(chr, range(256)) if c.isalpha()]
    # Words made up for the test, with every letter of Latin-1.
    made = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 9))) + draw.choice(["", ".", ","]) for _ in range(400)) for _ in range(20)]
    assert cached._letters.usable
    for text, ids in zip(made, cached.encode(made), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_index_drops_used_documents_and_ranks_the_others_as_before(monkeypatch):
    draw = np.random.default_rng(9)
    docs = [np.minimum(draw.zipf(1.3, draw.integers(5, 900)), 3000).astype(np.uint32) for _ in range(300)]
    weights = TermWeights.of(np.array([np.bincount(d, minlength=3001) > 0 for d in docs]).sum(axis=0), 300, sum(map(len, docs)))
    order = draw.permutation(300)

    def ranked(index: InvertedIndex) -> list[list[int]]:
        return [list(index.nearest(docs[order[n]], ~np.isin(np.arange(300), order[: n + 1]))) for n in range(0, 300, 7)]

    dropping = InvertedIndex(docs, weights)
    found = ranked(dropping)
    assert len(dropping._left) < 30
    monkeypatch.setattr(retrieval_packing, "_LEFT", 0)
    assert found == ranked(InvertedIndex(docs, weights))


def test_long_documents_are_ranked_by_all_their_terms():
    draw = np.random.default_rng(7)
    docs = [np.minimum(draw.zipf(1.3, draw.integers(5, 900)), 3000).astype(np.uint32) for _ in range(300)]
    counts = np.array([np.bincount(d, minlength=3001) for d in docs])
    held, sizes = (counts > 0).sum(axis=0), counts.sum(axis=1, keepdims=True)
    weights = np.log1p((300 - held + 0.5) / (held + 0.5)) * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * sizes / sizes.mean()))
    index = InvertedIndex(docs, TermWeights.of(held, 300, sizes.sum()))
    for seed in np.argsort(-(counts > 0).sum(axis=1))[:20]:
        unused = np.arange(300) != seed
        scores = weights[:, counts[seed] > 0].sum(axis=1) * unused
        assert np.allclose(scores[list(index.nearest(docs[seed], unused))], np.sort(scores[scores > 0])[::-1], rtol=1e-5)


@pytest.mark.parametrize(("name", "spaces"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_full_cache_keeps_the_first_words(monkeypatch, name, spaces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    monkeypatch.setattr(token_cache, "_CACHED", 300)
    monkeypatch.setattr(token_cache, "_KEPT", 100)
    cached, tokenizer = CachedTokenizer(path, spaces), Tokenizer.from_file(path)
    # Words made up for the test; ~ and marks take the rarer ways of encoding.
    made = [" ".join(f"w{i * 50 + j}{'~.'[: j % 3]}" for j in range(50)) + " the end" for i in range(40)]
    cached.encode(made[:1])
    first = dict(cached._numbers)
    for text in made + made[::-1]:
        assert cached.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(cached._numbers) <= 300 + 60
    assert first.items() <= cached._numbers.items()


def test_postings_of_a_shard_take_little_memory():
    made = np.random.default_rng(0)
    docs = [(made.zipf(1.3, 1000) % 49_000).astype("<u2") for _ in range(500)]
    tracemalloc.start()
    TermWeights(np.ones(49_000), 1000.0).postings(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * 500_000


def test_packed_pieces_cover_every_id_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(corpus(spark, texts).where("doc_id IS NOT NULL").coalesce(1), path, window=64, shard_tokens=3000).collect()
    encode, by_doc, by_sequence = Tokenizer.from_file(path).encode, {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    for i, text in enumerate(texts):
        assert [x for _, ids in sorted(by_doc[i]) for x in ids] == [*encode(text or "", add_special_tokens=False).ids, 2]
    fills = []
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        fills.append(ends[-1])
    assert sorted(fills)[1:] == [64] * (len(fills) - 1)


def test_related_documents_meet_wherever_they_lie_in_the_input(spark):
    # Made-up documents of 40 topics in turn, so that no 30 neighbours in the input share one.
    draw = random.Random(9)
    topics = [["".join(draw.choice("abcdefghiklmnoprstu") for _ in range(7)) for _ in range(12)] for _ in range(40)]
    docs = corpus(spark, [" ".join(draw.choices(topics[i % 40], k=30)) for i in range(800)]).where("doc_id IS NOT NULL")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    windows = {}
    for p in pack_documents(docs.coalesce(1).sortWithinPartitions("doc_id"), path, window=512, shard_tokens=3000).collect():
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["doc_id"] % 40))
    beside = [a[1] == b[1] for w in windows.values() for a, b in zip(sorted(w), sorted(w)[1:], strict=False)]
    assert np.mean(beside) > 0.6


def test_page_text(spark):
    # A made-up page with the parts that are not its article.
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='ad'>Buy it now, really.</div><article><h1>News &amp; views</h1><p><b>First  part<br>goes\non.<p>Second &lt;part&gt;.</p>"
        "<div class='comments'><p>Nice article, thanks!</p></div></article><aside>More</aside><footer>&copy; us</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    assert got == {1: "News & views\nFirst part goes on.\nSecond <part>.", 2: "", 3: ""}


LONG = "Seven grey wolves sleep near the old mill while the river runs on and nobody in the village says a word about it all night long."


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        # Made-up pages without an element for the article.
        (f"<div><a href=/>Home</a></div><div><a href=/n>News</a></div><h1>River town keeps its old mill open</h1><p>{LONG}</p>", ["River town keeps its old mill open", LONG]),
        (f"<p>{LONG}</p><p>That is all.</p><div><a href=/i>Imprint</a></div>", [LONG, "That is all."]),
        (f"<h1>Mill</h1><p>In short:</p><ul><li><a href=/1>One</a></li><li><a href=/2>Two</a></li></ul><p>{LONG}</p>", ["Mill", "In short:", LONG]),
        # With one, its lists of links belong to it, and text outside does not.
        (f"<div>Mill News</div><article><p>See:</p><ul><li><a href=/1>One</a></li></ul><p>{LONG}</p></article><div>All rights reserved</div>", ["See:", "One", LONG]),
        # A part is set aside for its whole name only.
        (f'<article><p class="share-price">{LONG}</p><div class="share buttons">Tell a friend</div><div class="commentList"><p>Nice!</p></div></article>', [LONG]),
        (f"<article><div class=article-header><h2>Mill</h2></div><p title=it's>{LONG}</p><svg/><button-bar></button-bar><p>Done.</p></article>", ["Mill", LONG, "Done."]),
        (f"<article><svg><text>x</text></svg><noscript>y</noscript><p>{LONG}<script>'<p>'</script></p><!-- <p>z</p> --></article>", [LONG]),
        (f'<article><p>{LONG}</p><form class="x"><p>Your mail</p></form><p data-id="nav">1 &lt; 2</p></article><script>never closed <p>', [LONG, "1 < 2"]),
    ],
)
def test_article_text_is_kept_and_the_rest_goes(page, wanted):
    assert html_text.main_text(page, html_text.train_tree(html_text.labelled_blocks())) == "\n".join(wanted)


def test_the_tree_tells_blocks_of_pages_it_has_not_seen():
    rows = html_text.labelled_blocks(200)
    learned = len(html_text.labelled_blocks(100))
    tree = html_text.train_tree(rows[:learned])
    right = [html_text._keeps(tree, r[:-1]) == r[-1] for r in rows[learned:]]
    assert np.mean(right) > 0.95


@pytest.mark.parametrize("part", ["<p title=\"a>x</p>", "<a b=\"x\" ", "<a b='x\" ", "<!", "<button>x", "<svg ", "<!-- ", "<div>", "<style", "= '"])
def test_broken_markup_is_read_once(part):
    page, start = (part * (1_000_000 // len(part)))[:1_000_000], time.process_time()
    html_text.text_blocks(page)
    assert time.process_time() - start < 5


def test_language_of_held_out_and_odd_texts(spark):
    # Made-up sentences in two invented languages.
    draw = random.Random(3)
    say = lambda parts: " ".join("".join(draw.choice(parts) for _ in range(3)) for _ in range(12))
    rows = [(i, say(["ka", "lo", "mi"]) if i % 2 else say(["sch", "en", "ü"]), ("x", "y")[i % 2]) for i in range(80)]
    docs = spark.createDataFrame(rows + [(90, None, "x"), (91, "12 !?", None), (92, "", "y"), (93, "😀 🎉🎉", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_language(docs, fit_languages(docs.where("doc_id < 40"))).collect()}
    assert [found[i]["lang_pred"] for i in (90, 91, 92, 93)] == ["und"] * 4
    assert all(found[i]["lang_pred"] == ("x", "y")[i % 2] for i in range(40, 80))
    with pytest.raises(ValueError, match="no labelled text"):
        fit_languages(docs.where("lang IS NULL"))


def test_quality_of_held_out_texts(spark):
    assert isotonic(np.array([1.0, 3.0, 2.0, 4.0]), np.ones(4)).tolist() == [1.0, 2.5, 2.5, 4.0]
    # Made-up texts: plain sentences are good, shouted symbols are not.
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() if i % 3 else f"{word().upper()}!!" for _ in range(30)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    measured = measure_texts(docs)
    model = fit_quality(measured.join(docs.where("doc_id < 200").select("doc_id", "quality"), "doc_id"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(measured, model).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))


def test_empty_tables(spark):
    docs, path = corpus(spark, []).where("false"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (
        suffix_dedup.remove_repeated_strings(docs),
        phrase_dedup.remove_repeated_passages(docs),
        jaccard_join.link_similar_documents(docs),
        decontamination.find_benchmark_leaks(docs, docs.selectExpr("doc_id AS item_id", "text")),
        pack_documents(docs, path),
    ):
        assert found.count() == 0
