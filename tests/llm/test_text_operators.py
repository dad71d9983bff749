"""The text operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pushlens.llm import near_duplicates as near
from pushlens.llm import shared_passages
from pushlens.llm.byte_pairs import encoder
from pushlens.llm.curriculum import mix_sources, training_order
from pushlens.llm.exact_copies import exact_copies
from pushlens.llm.line_templates import without_recurring_lines
from pushlens.llm.near_duplicates import near_duplicates, one_of_each_group
from pushlens.llm.outliers import quality_verdicts, without_outliers
from pushlens.llm.packing import best_fit, pack_documents, pack_histogram
from pushlens.llm.shared_passages import without_shared_passages
from pushlens.llm.sifting import perhaps_among, surely_not_among
from pushlens.llm.site_templates import Page, main_texts
from pushlens.llm.storage import stored
from pushlens.llm.token_counts import count_tokens
from pushlens.llm.wavelet import WaveletMatrix, count_token, read_documents, write_token_shards

SCHEMA = "doc_id bigint, text string, lang string, source string, size string"
WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("an", "e", "ilo", "ora", "umé", "'s")]


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", ".\n", "  ", " 7 "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: prose, copies, edited copies, odd texts, nulls, repeated rows; `size` is an extra column."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(30, 400)) for _ in range(60)]
    texts += [texts[0]] * 30 + [texts[1].upper(), texts[1].replace("an ", "xx ", 1), texts[2] + " tail", texts[3][40:400]]
    texts += [None, "", " \n ", "one", "one two", "a <|endoftext|> b", "日本語 テキスト 🎉🎉", "x" * 5000, "ab " * 3000, "   y"]
    out = [(i, text, ["en", "de", None][i % 3], ["web", "books", "wiki", None][i % 4], "extra") for i, text in enumerate(texts)]
    return out + [out[5], (None, texts[4], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def ordered(found) -> list[tuple]:
    return sorted((tuple(r) for r in found), key=repr)


def test_token_counts_equal_the_library(docs, rows, empty, library):
    want = [(i, len((t or "").encode()), len(ids_of(library, t))) for i, t, *_ in rows]
    assert ordered(count_tokens(docs, ["doc_id"]).collect()) == ordered(want)
    assert count_tokens(empty, ["doc_id"]).count() == 0


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(docs, rows, empty, library):
    size, want = 64, []
    for i, text, *_ in rows:
        ids = np.array([*ids_of(library, text), 2], "<u4")
        cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    found = pack_documents(docs, ["doc_id"], size).collect()
    assert ordered(r[:5] for r in found) == ordered(want)
    filled: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= size
    assert pack_documents(empty, ["doc_id"], size).count() == 0


def test_packing_uses_up_the_histogram_in_about_as_few_sequences_as_best_fit():
    rng = np.random.default_rng(3)
    for n in (1, 30, 3000):
        histogram = np.bincount(np.minimum(256, 1 + rng.exponential(90, n).astype(int)), minlength=257)
        packed = pack_histogram(histogram)
        used = np.zeros(257, int)
        for pattern, count in packed.items():
            assert sum(pattern) <= 256
            np.add.at(used, list(pattern), count)
        assert (used == histogram).all()
        assert sum(packed.values()) <= 1.01 * sum(best_fit(histogram.copy()).values())


def test_wavelet_matrix_answers_access_rank_and_select():
    ids = np.random.default_rng(0).integers(0, 40, 3000)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.ids() == ids).all()
    assert all(matrix.access(i) == ids[i] for i in range(0, 3000, 11))
    for token in (0, 7, 39, 41):
        places = np.flatnonzero(ids == token)
        assert matrix.rank(token, 1234) == (places < 1234).sum()
        assert [matrix.select(token, k) for k in range(len(places))] == places.tolist()


def test_token_files_return_every_document_in_order(spark, docs, rows, library, tmp_path):
    write_token_shards(docs, ["doc_id"], f"{tmp_path}/ids")
    found = read_documents(spark, f"{tmp_path}/ids").orderBy("start").collect()
    want = [(i, np.array([*ids_of(library, t), 0], "<u4")) for i, t, *_ in rows]
    assert ordered((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == ordered((i, len(x), zlib.crc32(x)) for i, x in want)
    assert [r.start for r in found] == (np.cumsum([r.n_tokens for r in found]) - [r.n_tokens for r in found]).tolist()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda x: -1 if x is None else x)
    assert count_token(spark, f"{tmp_path}/ids", 0).agg(F.sum("occurrences")).first()[0] == sum(int((x == 0).sum()) for _, x in want)


def test_pre_tokens_are_encoded_like_whole_texts(library):
    from pushlens.llm.text_arrays import Block
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab'sdtrevml 1\n\t.!é日 ") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    data = [t.encode() for t in texts]
    ids, bounds = encoder().encode(Block(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [ids_of(library, t) for t in texts]


def test_exact_copies_keep_the_largest_id(docs, rows, empty):
    found = exact_copies(docs, "doc_id").collect()
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault(hashlib.sha256((text or "").encode().lower()).hexdigest(), []).append(i)
    largest = {k: max((i for i in v if i is not None), default=None) for k, v in groups.items()}
    want = [(i, largest[k], len(v), k) for k, v in groups.items() for i in v]
    assert ordered((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == ordered(want)
    assert sum(r.kept for r in found) == len(groups)
    assert exact_copies(empty, "doc_id").count() == 0


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = [(i, shingles(t, 4)) for i, t, *_ in rows if i is not None]
    roots = {i: i for i, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                roots[a] = roots[b] = min(roots[a], roots[b])
    found = near_duplicates(docs.where("doc_id IS NOT NULL"), "doc_id", size=4).collect()
    assert ordered(found) == ordered((i, len(x), roots[i]) for i, x in sets)
    assert near_duplicates(empty, "doc_id").count() == 0
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("text = 'one two'").count() == 1


def test_near_duplicates_are_found_among_many_that_share_a_template(spark):
    template, texts = [f"t{i}" for i in range(150)], []
    for pair in range(300):  # two pages of a pair agree to 85%, others to 79%
        texts += [" ".join(template + [f"p{pair}-{i}" for i in range(6)] + [f"o{pair}-{own}-{i}" for i in range(14)]) for own in (0, 1)]
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in enumerate(texts)], SCHEMA)
    found = near_duplicates(docs, "doc_id", size=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_texts_too_far_apart_are_not_compared_in_full(spark, monkeypatch):
    template, compared, confirmed = [f"t{i}" for i in range(250)], [], near.confirmed
    texts = [" ".join(template + [f"o{text}-{i}" for i in range(50)]) for text in range(150)]  # any two agree to 71%
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in enumerate(texts)], SCHEMA)

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(near, "confirmed", counted)
    assert all(r.doc_id == r.component_id for r in near_duplicates(docs, "doc_id", size=1).collect())
    assert sum(compared) < len(texts)


def test_documents_without_near_duplicates_are_not_shuffled(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame([(i * 37 % 100, prose(rng, 40), "en", "web", None) for i in range(100)], SCHEMA)
    assert one_of_each_group(docs).collect() == docs.collect()  # in the same order


def test_sifting_by_key_loses_no_match(spark):
    rows = spark.createDataFrame([(i if i % 10 else None, str(i % 3)) for i in range(1000)], "a bigint, b string")
    keys = rows.where("a % 7 = 0 OR a IS NULL")
    among, others = perhaps_among(rows, ["a", "b"], keys).collect(), surely_not_among(rows, ["a", "b"], keys).collect()
    assert ordered(among + others) == ordered(rows.collect())
    assert set(keys.collect()) <= set(among) and len(among) < keys.count() + 10


def test_shared_passages_equal_a_search_of_every_window(docs, rows, empty):
    first: dict[bytes, int] = {}
    known = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    for i, text, *_ in known:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    want = []
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49 if i is not None else 0):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        want.append((i, bytes(c for c, g in zip(data, gone, strict=True) if not g)))
    assert ordered((r.doc_id, bytes(r.kept)) for r in without_shared_passages(docs).collect()) == ordered(want)
    assert without_shared_passages(empty).count() == 0


def test_shared_passages_store_far_fewer_rows_than_there_are_shared_bytes(spark, monkeypatch):
    rng, rows = random.Random(8), []
    passages = [prose(rng, 60) for _ in range(20)]
    docs = spark.createDataFrame([(i, "".join(rng.sample(passages, 5)), "en", "web", None) for i in range(200)], SCHEMA)

    def counted(df, purpose):
        kept = stored(df, purpose)
        rows.append(kept.count())
        return kept

    monkeypatch.setattr(shared_passages, "stored", counted)
    removed = without_shared_passages(docs).agg(F.sum("n_removed")).first()[0]
    assert removed > 10 * sum(map(len, passages)) / 2 and sum(rows) < removed / 5


def test_each_source_comes_within_half_a_document_of_its_target(docs, rows, empty):
    found = mix_sources(docs, ["doc_id", "source"]).collect()
    assert len(found) == len(rows)
    for source in {r.row.source for r in found}:
        own = [r for r in found if r.row.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
        assert own[0].target <= 3 * own[0].source_size and max(r.copies for r in own) <= 3
    assert training_order(docs).columns == docs.columns
    assert mix_sources(empty, ["doc_id"]).count() == 0


def shared_out(sizes: dict, weights: dict) -> dict:
    """Targets that share all sizes by weight, none above three times its source."""
    targets: dict = {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(w for s, w in weights.items() if s not in targets)
        above = {s: 3.0 * sizes[s] for s, w in weights.items() if s not in targets and level * w > 3 * sizes[s]}
        if not above:
            return targets | {s: level * w for s, w in weights.items() if s not in targets}
        targets |= above


def test_targets_and_places_follow_the_weights(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), "en", source, None) for i, source in
            enumerate(rng.choices(["a", "b", "c", "d", None], [1, 30, 30, 30, 3], k=600))]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), ["doc_id", "source"]).collect()
    sizes = {s: sum(len(t.split()) for _, t, _, other, _ in rows if other == s) for s in ("a", "b", "c", "d", None)}
    want = shared_out(sizes, dict(zip(sizes, [5, 2, 1, 5, 2], strict=True)))
    assert want["a"] == 3 * sizes["a"] and want["d"] < 3 * sizes["d"]
    tilts = dict(zip(sizes, [0.5, 0, -0.5, 0.5, 0], strict=True))
    for source, target in want.items():
        own = sorted((r for r in found if r.row.source == source and r.copies), key=lambda r: r.position)
        assert {r.source_size for r in own} == {sizes[source]} and all(r.target == pytest.approx(target) for r in own)
        # By the progress at which a document is due, its source has delivered its weight's share up to then.
        delivered = 0
        for r in own:
            share = (1 + tilts[source]) * r.position - tilts[source] * r.position**2
            assert share * target == pytest.approx(delivered + r.size / 2)
            delivered += r.size


def test_outliers_of_their_language_and_source_go(spark):
    rng = random.Random(3)
    usual = [" ".join(rng.choices(WORDS, k=rng.randint(60, 200))) for _ in range(300)]
    odd = [" ".join(w + "###$$$" for w in rng.choices(WORDS, k=100)) for _ in range(5)] + [" ".join("y" * 60 + str(k) for k in range(40))]
    # The same marks are usual in another source, which is judged by itself.
    marked = [" ".join(w + "###$$$" for w in rng.choices(WORDS, k=rng.randint(60, 200))) for _ in range(100)]
    rows = [(i, text, "en", "web", None) for i, text in enumerate(usual + odd)] + [(1000 + i, text, "en", "code", None) for i, text in enumerate(marked)]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == set(range(300, 306))


def test_statistics_count_whole_texts_and_clean_prose_stays(docs, rows, empty):
    found = quality_verdicts(docs).collect()
    want = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)} if len(set(runs)) < len(runs) else set()
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)))
    assert ordered((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == ordered(want)
    assert all(r.kept for r in found if r.doc_id is not None and r.doc_id < 60 and not r.base_failed)
    assert without_outliers(docs).columns == docs.columns
    assert quality_verdicts(empty).count() == 0


def test_recurring_templates_go_and_copies_stay_whole(spark, empty):
    rng = random.Random(2)
    bodies = [prose(rng, 80).replace("\n", " ") for _ in range(30)]
    rows = [(i, f"Visited {i} times since the site was opened\n{body}", "en", "web", None) for i, body in enumerate(bodies)]
    rows += [(100 + i, bodies[0], "en", "web", None) for i in range(20)] + [(200, None, None, None, None)]
    found = {r.doc_id: r.text for r in without_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = {0: rows[0][1], 200: None} | {100 + i: bodies[0] for i in range(20)}  # all lines of these recur
    assert found == dict(enumerate(bodies)) | whole
    assert without_recurring_lines(empty).count() == 0


def test_short_lines_that_only_begin_alike_stay(spark):
    texts = [f"I do not {a} {b}\n{a} {b}" for a, b in zip(WORDS[:60], WORDS[7:67], strict=True)]
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.text for r in without_recurring_lines(docs).collect()} == dict(enumerate(texts))


def test_long_lines_go_from_two_documents_on_but_not_from_copies(spark):
    rng = random.Random(6)
    notice, *bodies = [" ".join(rng.choices(WORDS, k=n)) for n in (40, 60, 60, 30, 30, 30, 30, 30, 30)]
    copy = "\n".join(bodies[2:])
    texts = [f"{notice}\n{bodies[0]}", f"{bodies[1]}\n{notice}", f"{copy}\nfirst", f"{copy}\nsecond"]
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in without_recurring_lines(docs).collect()}
    assert found == dict(enumerate([*bodies[:2], *texts[2:]]))


@pytest.mark.parametrize("others", [0, 400])
def test_other_lines_of_a_leaf_change_nothing(spark, others):
    rng = random.Random(8)
    names = rng.sample(WORDS, 24)
    # Made-up notices with two fields of letters and one of digits.
    notices = [f"This page was last changed by {a} on day {i} in the office of {b} and may be out of date" for i, (a, b) in
               enumerate(zip(names[:12], names[12:], strict=True))]
    bodies = [" ".join(rng.choices(WORDS, k=40)) for _ in notices]
    texts = [f"{notice}\n{body}" for notice, body in zip(notices, bodies, strict=True)]
    more = ["This page was " + " ".join(rng.choices(WORDS, k=17)) for _ in range(others)]
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in enumerate(texts + more)], SCHEMA)
    assert {r.doc_id: r.text for r in without_recurring_lines(docs).collect()} == dict(enumerate(bodies + more))


def test_tables_of_figures_stay(spark):
    texts = ["\n".join(f"Sum {i + k} {i * k} {k} net {i - k}" for k in range(5)) + f"\n{a} {b}" for i, (a, b) in enumerate(zip(WORDS[:15], WORDS[7:22]))]
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.text for r in without_recurring_lines(docs).collect()} == dict(enumerate(texts))


def test_short_texts_lose_boilerplate_longer_than_themselves(spark):
    notice = "All rights to this page are held by us"
    texts = [f"{notice}\n{a} {b} {a} {b}" for a, b in zip(WORDS[:12], WORDS[7:19], strict=True)]
    docs = spark.createDataFrame([(i, text, "en", "web", None) for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in without_recurring_lines(docs).collect()}
    assert found == {i: text.split("\n")[1] for i, text in enumerate(texts)}


def test_pages_lose_their_site_template(spark):
    rng = random.Random(4)
    bodies = [prose(rng, 30).replace("<", "") for _ in range(12)]
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>Menu</nav><div>Made by us</div>"
            "<h1>A &amp; B</h1><p>{}<p class='ad'>Buy</p><div class='comments'>Nice</div><footer>f</footer></body></html>")
    rows = [(i, f"https://a.example/{i}", page.format(body)) for i, body in enumerate(bodies)] + [(50, None, None), (51, "x", "")]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i, body in enumerate(bodies):
        assert found[i].text.endswith(" ".join(body.split())) and "Made by us" not in found[i].text
    assert found[50].text == found[51].text == "" and found[0].n_chars == len(found[0].text)


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><p>The text</p></body>', '<body class="sidebar"><main class="with-sidebar"><p>The text</p></main></body>',
    '<article class="post category-social"><p>The text</p></article>', '<div class="social-history"><p>The text</p></div><div class="cookie-notice">Accept</div>'])
def test_layout_classes_do_not_delete_the_text(page):
    assert Page(page).text() == "The text"


def test_icons_without_content_do_not_cut_the_text():
    page = '<article><p>One <svg class="a>b" href="#i"/> two <svg/> three <svg><title>no</title></svg> four</p></article><div>Other</div>'
    assert Page(page).text() == "One two three four Other"


@pytest.mark.parametrize("page, text", [
    ("<div><p>The story</p></div><article>Teaser</article>", "The story Teaser"),
    ("<p title=don't>One</p><p>It's two</p><p>three</p>", "One It's two three"),
    ('<p title="a>b" x=\'c>d\' y = e>One</p>< 3 <br/>4<p =x"y>5', "One < 3 4 5"),
    ('<p title="never closed>One</p>', ""), ("One <!-- never closed", "One"), ("One <p class", "One"),
])
def test_markup_is_read_as_browsers_read_it(page, text):
    assert Page(page).text() == text


@pytest.mark.parametrize("piece", ['<p a="', "<p a='b", "<!", "</", '<svg x="', "<script", "<p title=don't", "<b =\""])
def test_broken_markup_takes_linear_time(piece):
    start = time.perf_counter()
    Page(piece * (1_000_000 // len(piece))).text()
    assert time.perf_counter() - start < 20


def test_what_articles_have_in_common_stays(spark):
    page = ("<h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>Salt</li><li>{0} eggs</li></ul><table><tr><td>Year</td><td>2019</td></tr>"
            "<tr><td>Serves</td><td>{0}</td></tr></table><p>Mix well.</p><div>Made by us</div>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(6)]
    rows += [(10 + i, f"https://b.example/{i}", f"<article>{page.format(i)}</article>") for i in range(6)]
    found = main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        k + i: f"Dish {i} Ingredients Salt {i} eggs Year 2019 Serves {i} Mix well." for k in (0, 10) for i in range(6)}
    assert main_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_notices_go_from_large_sites_too(spark):
    rows = [(i, f"https://a.example/{i}", f"<body><p>Text {i}</p>{'<div>Made by us</div>' * (i < 6)}</body>") for i in range(100)]
    found = main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(100)}
