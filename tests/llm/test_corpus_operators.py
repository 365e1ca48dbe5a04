"""Corpus operators against brute force, on small texts made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstar.llm import decontaminate, license_scan, near_copies, packing, page_text, quality, shards, token_store, top_k, toxicity
from tripstar.llm.samples import labelled_sample
from tripstar.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word(r):
    return "".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6)))


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, a null, an empty and a long one, an exact copy and a near copy."""
    r = random.Random(5)
    made = {i: " ".join(word(r) for _ in range(r.randint(1, 120))) for i in range(30)}
    made |= {30: None, 31: "", 32: " \n ", 33: " ".join(word(r) for _ in range(3000)), 34: "  two  spaces \n\n here ' s <|endoftext|>"}
    base = [word(r) for _ in range(200)]
    return made | {35: " ".join(base), 36: " ".join(base), 37: " ".join(base[:100] + ["changed"] + base[101:])}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "src") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").cache()


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(TOKENIZER)
    return {i: [*t.encode(x or "", add_special_tokens=False).ids, 0] for i, x in texts.items()}


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_packing_places_every_token_once(docs, ids):
    rows = packing.pack_documents(docs, TOKENIZER, length=512).collect()
    sequences, pieces = {}, {}
    for r in rows:
        assert crc(ids[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for at in sequences.values():
        end = 0
        for offset, length in sorted(at):
            assert offset == end
            end += length
        assert end <= 512
    for i, at in pieces.items():
        assert sum(n for *_, n in at) == len(ids[i]) and [p for p, *_ in sorted(at)] == list(range(len(at)))
        assert all(n == 512 for p, _, n in at if p) and pieces.keys() == ids.keys()


def test_token_files_round_trip(spark, docs, ids):
    path = scratch_path(spark, "tokens-test")
    token_store.write_token_table(docs, TOKENIZER, path)
    start = 0
    for r in token_store.token_index(spark, path).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), crc(ids[r.doc_id]))
        start += r.n_tokens


def test_a_new_shard_takes_rows_only_into_itself(docs, texts):
    old = {r.doc_id: r for r in shards.assign_shards(docs, 4).collect()}
    new = {r.doc_id: r.shard for r in shards.assign_shards(docs, 5).collect()}
    assert all(new[i] == r.grown_shard and new[i] in (r.shard, 4) for i, r in old.items())
    assert all(r.size == len((texts[i] or "").encode()) + 1 for i, r in old.items())
    for s in range(4):
        slots = sorted(r.slot for r in old.values() if r.shard == s)
        assert slots == list(range(len(slots)))


def test_near_copies_form_one_class(docs):
    classes = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert {i for i, c in classes.items() if c != i} == {31, 32, 36, 37}
    assert classes[36] == classes[37] == 35 and classes[31] == classes[32] == 30


def test_near_copies_in_a_large_group_equal_brute_force(spark):
    """Texts made up for the test: copies of one text, each with three to five words changed."""
    r, n, words = random.Random(3), 2000, 300
    changed = [r.sample(range(words), r.randint(3, 5)) for _ in range(n)]
    rows = [(i, " ".join(f"new{i}x{w}" if w in c else f"w{w}" for w in range(words))) for i, c in enumerate(changed)]
    kept = np.array([[not any(s <= w < s + 5 for w in c) for s in range(words - 4)] for c in changed], np.float32)
    both = kept @ kept.T
    alike = both / (2 * (words - 4) - both) >= 0.8
    want = np.arange(n)
    while (new := np.where(alike, want, n).min(axis=1)).tolist() != want.tolist():
        want = new
    got = {x.doc_id: x.class_id for x in near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(want.tolist()))


def test_near_copies_without_an_id_or_with_a_shared_one(spark):
    rows = [(None, "alone and unnamed"), (None, "also unnamed but another text"), (7, "one text of seven"), (7, "quite another one"), (8, "twice"), (None, "twice"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.class_id, r.class_size) for r in near_copies.near_copies(docs).collect())
    assert got == {(None, None, 1): 3, (7, 7, 1): 2, (8, 8, 2): 1, (None, 8, 2): 1}
    assert Counter(map(tuple, near_copies.one_of_each(docs).collect())) == Counter(rows) - Counter([(None, "twice")])


def test_leaks_are_found_with_small_changes(spark, docs, texts):
    item = texts[33][2000:2200]
    changed = item[:50] + "x" + item[51:120] + item[122:]
    bench = spark.createDataFrame([(1, item), (2, changed), (3, None), (4, ""), (5, "z" * 80)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found.keys() == {(33, 1), (33, 2)} and found[33, 1] == 0 and 0 < found[33, 2] <= 4
    assert decontaminate.without_leaks(docs, bench).count() == docs.count() - 1


def test_short_items_are_found_as_whole_words(spark, monkeypatch):
    rows = [(1, "Say: What is the capital\nof France?"), (2, "somewhat is the capital of france"), (3, "what is the capital of frances"), (4, None), (5, "c++ or c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, "what is the capital of france"), (2, "c++"), (3, "C"), (None, "or")], "item_id long, text string")
    for chars in (8_000_000, 5):
        monkeypatch.setattr(decontaminate, "ITEM_CHARS_A_PASS", chars)
        found = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_leaks(docs, bench).collect()}
        assert found == {(1, 1, 0), (5, 2, 0), (5, 3, 0)}
        assert {r.doc_id for r in decontaminate.without_leaks(docs, bench).collect()} == {2, 3, 4}


def test_columns_of_any_name_are_kept(spark, docs):
    """Extra columns named like those that the operators add on the way."""
    names = ["_site", "_rate", "_shift", "_evidence", "evidence", "probability", "_key", "key", "label", "host", "template", "_host", "id", "v", "p"]
    more = docs.withColumns({n: F.lit(i) for i, n in enumerate(names)})
    labels = spark.createDataFrame([(i, int(i != 3), int(i == 3)) for i in range(30)] * 3, "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, "no such text")], "item_id long, text string")
    for kept in (quality.good_documents(more, labels), toxicity.without_toxic(more, labels), near_copies.one_of_each(more), decontaminate.without_leaks(more, bench)):
        rows = kept.collect()
        assert kept.columns == more.columns and rows and all(list(r)[4:] == list(range(len(names))) for r in rows)
    assert quality.score_quality(more, labels).count() == more.count()
    pages = more.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example").alias("url"), F.col("text").alias("html"), *names)
    assert page_text.extract_text(pages).count() == more.count()


def test_a_repeated_id_gives_one_labelled_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (2, None), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (4, 1), (3, None)], "doc_id long, toxic int")
    assert sorted(map(tuple, labelled_sample(docs, labels, "toxic", 10).collect())) == [("", 0), ("a", 1)]


def test_top_k_of_large_components(spark):
    rows = [(i, [2e5 * i, -1e5]) for i in range(5)] + [(7, [1e30, 1.0])]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 3, k=2).collect()
    assert [(r.vec_id, r.score) for r in got] == [(4, 1024**2 * (12 * 4 * 10**10 + 10**10)), (2, 1024**2 * (6 * 4 * 10**10 + 10**10))]


def test_licence_phrases(spark):
    rows = [(1, "The MIT License; mit license"), (2, None), (3, "mit x license"), (4, "GNU General Public License, APACHE LICENSE")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 3, "mit")
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels) == (0, 0, None, "")
    assert found[3].n_base == 0 and found[4].base_labels == "apache,gpl"


def test_licence_notices_are_matched_in_order(spark):
    notice = next(t.text for t in license_scan.NOTICES if t.label == "gpl")
    words = notice.split()
    pairs = [" ".join(words[i:i + 2]) for i in range(len(words) - 1)]
    rows = [
        (1, "free software " * 20), (2, notice), (3, "free software " * 9 + notice), (4, notice.replace("software", "software and more")),
        (5, " x ".join(reversed(pairs))), (6, "free software " * 5000)]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    notices = {i: r.score for i, r in found.items() if i not in (2, 3, 4)}
    assert notices == {1: 0.0, 5: 0.0, 6: 0.0} and found[1].labels == ""
    assert found[2].score == found[3].score == 1.0 and found[4].labels == "gpl"


def test_top_k_with_ties_and_unsound_vectors(spark):
    r = random.Random(3)
    rows = [(i, [r.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(3)]) for i in range(200)]
    odd = [(900, None), (901, [0.1, None, 0.2]), (902, [float("nan"), 0.0, 0.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(tuple(x) for x in top_k.top_k(df, F.col("vec_id") % 50 == 0, k=7).collect())
    want = []
    for q, a in rows[::50]:
        score = {i: sum(int(1024 * x) * int(1024 * y) for x, y in zip(a, b)) for i, b in rows if i != q}
        want += [(q, n + 1, i, score[i]) for n, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:7])]
    assert got == want


def test_page_text_leaves_out_template(spark):
    menu = "<div class='x'>Same words on every page</div>"
    page = "<html><head><title>t</title></head><body>{}<nav>menu</nav><div><p>Own text {} &amp;\n more<p>b<b>ol</b>d</div><footer>f</footer></body></html>"
    rows = [(i, "http://a.example/x", page.format(menu, "w" * (i + 1))) for i in range(8)] + [(8, None, None), (9, "http://b.example", "")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Own text {'w' * (i + 1)} & more bold" for i in range(8)} | {8: "", 9: ""}


def test_names_of_elements_do_not_hide_an_article():
    read = lambda html: page_text.PageReader().read(html).text()
    assert read('<article class="post comments-open"><p>Own text</p><div class="comments">side</div></article>') == "Own text"
    assert read('<div class="content has-sidebar"><p>Own text</p></div><div class="sidebar">side</div>') == "Own text"
    assert read('<div class="sidebar widget">side<article class="related"><p>Own text</p></article></div>') == "Own text"
    assert read('<p>Own <span class="ad">side</span>text</p>') == "Own text"
    around = page_text.PageReader().read('<div class="ad"><p>a</p><p>b</p></div><p>Own text</p>').surroundings()
    assert around[0] == page_text.PageReader().read("<p>Own text</p>").surroundings()[0]


def test_models_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    known, held = labels.filter("doc_id % 3 != 0"), labels.filter("doc_id % 3 = 0")
    good = quality.score_quality(docs, known).join(held, "doc_id").select("keep", "quality").collect()
    toxic = toxicity.score_toxicity(docs, known).join(held, "doc_id").select("is_toxic", "toxic").collect()
    assert sum(r.keep == bool(r.quality) for r in good) > 0.95 * len(good)
    assert sum(r.is_toxic == bool(r.toxic) for r in toxic) > 0.92 * len(toxic)
    assert Counter(r.is_toxic for r in toxic if not r.toxic)[True] <= 2
