"""Corpus preparation on small made-up rows, against brute force or known answers."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexigroup.llm import benchmark_leaks, language, licenses, lines, near_texts, packing, page_text, revisits, url_filter, vectors
from lexigroup.llm.components import connected_components
from lexigroup.llm.license_texts import LICENSE_TEMPLATES

TEXTS = "doc_id long, text string"


def words(seed, n, pool=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(pool)}" for _ in range(n)]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def groups(ids, links):
    best = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
    return best


def test_components(spark):
    links = [(5, 4), (4, 9), (9, 1), (20, 21), (7, 7), (21, 30), (30, 25)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(5, 1), (4, 1), (9, 1), (1, 1), (20, 20), (21, 20), (30, 20), (25, 20)}


def test_near_texts_equal_brute_force(spark):
    base, rows = words(1, 300), []
    for i in range(60):
        text, draw = list(base), random.Random(i)
        for _ in range(i % 12):
            text[draw.randrange(300)] = f"own{i}"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, " ".join(words(i, 30 + 40 * i))) for i in range(20)]
    rows += [(200, None), (201, ""), (202, "A b"), (203, " a B\n"), (204, rows[3][1]), (205, " \t")]
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = {(i, len(s), groups(sets, links)[i]) for i, s in sets.items()}
    docs = spark.createDataFrame(rows, TEXTS)
    assert {tuple(r) for r in near_texts.near_texts(docs).collect()} == want
    assert {r["doc_id"] for r in near_texts.drop_near_copies(docs).collect()} == {i for i, _, c in want if i == c}
    assert near_texts.near_texts(docs.limit(0)).count() == 0


def test_near_texts_on_either_side_of_a_sampling_step(spark):
    """The longer of two near texts shares its sample for longer texts with a third that only quotes it."""
    long = words(1, 414, 10**6)
    texts = [" ".join(t) for t in (long, long[:-11], long[:250] + words(2, 300, 10**6))]
    got = near_texts.near_texts(spark.createDataFrame(list(enumerate(texts)), TEXTS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {0: 0, 1: 0, 2: 2}


def test_a_text_without_an_id_hides_no_equal_text(spark):
    text = words(1, 60, 10**6)
    rows = [(None, " ".join(text)), (1, " ".join(text)), (2, " ".join(text[:-3]))]
    got = near_texts.near_texts(spark.createDataFrame(rows, TEXTS).coalesce(1)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {None: None, 1: 1, 2: 1}


def test_near_copies_go_by_id_and_text(spark):
    one, other = words(1, 60, 10**6), " ".join(words(2, 60, 10**6))
    text, near, nearer = (" ".join(one[: 60 - n]) for n in (0, 3, 2))
    rows = [(1, text), (5, near), (5, other), (5, other), (5, None), (5, ""), (6, nearer), (7, other.upper()), (None, text)]
    kept = near_texts.drop_near_copies(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, text), (5, other), (5, None), (5, ""), (None, text)]))


def test_near_texts_of_a_crowded_group_equal_brute_force(spark, monkeypatch):
    """Many edited copies of one text, some of which are linked with few others or none."""
    monkeypatch.setattr(near_texts, "CROWD", 5)
    base, draw, texts = words(1, 90, 10**6), random.Random(2), []
    for _ in range(80):
        text = list(base[: draw.choice([70, 80, 90])])
        for _ in range(draw.randrange(5)):
            text[draw.randrange(8) * 8] = f"x{draw.randrange(3)}"
        texts.append(" ".join(text))
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    got = near_texts.near_texts(spark.createDataFrame(list(enumerate(texts)), TEXTS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == groups(range(len(texts)), links)


def test_lines_of_many_documents_go(spark):
    rows = [(i, f"own {i}\n Common LINE\t\n") for i in range(12)] + [(20, None), (21, "common line"), (22, "É\né")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], TEXTS + ", n_lines string")
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in lines.drop_frequent_lines(docs, 10).collect()}
    assert got[3] == ("own 3\n", 3, 1) and got[21] == ("", 1, 1) and got[20] == ("", 1, 0) and got[22] == ("É\né", 2, 0)
    kept = lines.drop_frequent_lines(docs, 10, keep_one=True).where("lower(text) like '%common%'")
    assert kept.count() == 1


def test_lines_of_earlier_batches_count(spark, tmp_path):
    """Made-up batches, each cleaned in turn, against counts over all documents so far."""
    draw, seen, path = random.Random(5), {}, str(tmp_path / "runs")
    for batch in range(3):
        rows = [(100 * batch + i, "\n".join(f"Line {draw.randrange(60)}" for _ in range(4))) for i in range(12)]
        for _, text in rows:
            for line in set(text.lower().split("\n")):
                seen[line] = seen.get(line, 0) + 1
        got = lines.drop_frequent_lines(spark.createDataFrame(rows, TEXTS), 4, batches=1, runs_path=path).collect()
        assert {r["doc_id"]: r["text"] for r in got} == {i: "\n".join(line for line in t.split("\n") if seen[line.lower()] < 4) for i, t in rows}
    with pytest.raises(ValueError):
        lines.LineRuns(spark, 5, path)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_repeated_lines_against_counting(spark, data_dir, table):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet").select("doc_id", "text").collect()
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    seen = {}
    for r in docs:
        for k in {key(line) for line in (r["text"] or "").split("\n")} - {""}:
            seen[k] = seen.get(k, 0) + 1
    expected = sorted((r["doc_id"], "\n".join(line for line in (r["text"] or "").split("\n") if seen.get(key(line), 0) < 10)) for r in docs)
    got = lines.drop_frequent_lines(spark.createDataFrame(docs, TEXTS), 10).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == expected


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(8, 16))
    data = [(centres[i % 8] + draw.normal(size=16) * 0.08 * (i % 5)).astype(float).tolist() for i in range(120)]
    data += [data[0], data[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, []]
    rows = list(enumerate(data))
    usable = {i: np.array(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = [(a, b) for a, u in usable.items() for b, v in usable.items() if a < b and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.95]
    count = {i: sum(i in pair for pair in links) for i, _ in rows}
    component = groups([i for i, _ in rows], links)
    for block in (4096, 16):
        got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95, block).collect()
        assert {tuple(r) for r in got} == {(i, count[i], component[i], component[i] == i) for i, _ in rows}


@pytest.mark.parametrize("count", [0, 3, 4000])
def test_packing_plan_uses_every_piece_once(count):
    lengths = np.random.default_rng(count).integers(1, 2049, count)
    histogram = np.bincount(lengths, minlength=2049)
    plan, used = packing.plan_packing(histogram), np.zeros(2049, int)
    for combination, uses in plan:
        assert sum(combination) <= 2048 and uses > 0
        for n in combination:
            used[n] += uses
    assert (used == histogram).all()
    if count > 1000:
        assert sum(uses for _, uses in plan) * 2048 < 1.02 * lengths.sum()


def test_packed_ids_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    letters = {c: i for i, c in enumerate("_?abcdefgh.,")}
    tokenizer = Tokenizer(models.BPE(vocab=letters, merges=[], unk_token="?"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "letters.json"))
    rows = [(1, "ab, Cd.\nz"), (2, None), (3, ""), (4, "abcdefgh " * 9), (4, "abcdefgh " * 9)]
    got = packing.pack_documents(spark.createDataFrame(rows, TEXTS), path, size=16, keep_ids=True).collect()
    for doc_id, text in rows[:4]:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in got if r["doc_id"] == doc_id), key=lambda r: r["start"])[:: 2 if doc_id == 4 else 1]
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == want
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["doc_tokens"] == len(want) for r in pieces)
    for sequence in {r["sequence_id"] for r in got}:
        end = 0
        for r in sorted((r for r in got if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 16


def test_words_are_tokenised_as_in_their_text(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a.b.", "é. É", "×. ÷. …. a…", "<|endoftext|> <|ENDOFTEXT|>.", "J\u030c. Y\u030a", "it's. we'll.x", "", None, "\n\t x\r", ".", "3.14,5a.b", "a\u00a0b. c"]
    monkeypatch.setattr(packing, "WORDS_HELD", 5)
    monkeypatch.setattr(packing, "STRETCH", 20)
    tokenizer = packing.WordTokenizer(path)
    want = [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(pa.array(texts))] == want


def test_languages_of_unseen_text(spark):
    # Two made-up languages with their own syllables.
    def text(seed, syllables):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=3)) for _ in range(60))

    one, two = ["ba", "ko", "li", "mu"], ["sch", "ein", "ur", "gt"]
    rows = [(i, text(i, one if i % 2 else two), "one" if i % 2 else "two") for i in range(40)]
    samples = language.training_samples(spark.createDataFrame(rows, TEXTS + ", lang string"))
    new = [(i, text(1000 + i, one if i % 2 else two)) for i in range(40)] + [(90, None), (91, "12 %%"), (92, "")]
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(spark.createDataFrame(new, TEXTS), samples).collect()}
    assert got == {i: "und" if i >= 90 else "one" if i % 2 else "two" for i, _ in new}
    assert {r["lang_pred"] for r in language.identify_languages(spark.createDataFrame(new, TEXTS), {}).collect()} == {"und"}


def test_leaks_with_edits_are_found(spark):
    items = [(i, " ".join(words(500 + i, 20 + 4 * i, 5000))) for i in range(12)] + [(50, "too short"), (51, None)]
    rows = [(900, None), (901, "")]
    for i in range(120):
        leaked, draw = items[i % 12][1].split(), random.Random(i)
        for _ in range(len(leaked) // 5):
            at = draw.randrange(len(leaked))
            leaked[at : at + draw.randrange(2)] = [f"new{draw.randrange(10**9)}"] * (draw.random() < 0.9)
        near = benchmark_leaks.best_substring(items[i % 12][1].split(), leaked)[0] <= len(items[i % 12][1].split()) // 5
        rows.append((i, " ".join(words(i, 50, 5000) + leaked + words(-i, 50, 5000)) if near else items[i % 12][1]))
    rows += [(200 + i, " ".join(words(7000 + i, 300, 5000))) for i in range(30)]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, TEXTS), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], leak["item_id"]) for r in found.collect() for leak in r["leaks"]}
    want = {(i, i % 12) for i in range(120)}
    assert got <= want and len(got) >= 0.95 * len(want)


def test_a_verbatim_item_is_reported_with_its_whole_span():
    # Made-up words; the junk text repeats one word of the items.
    items = [(i, " ".join(f"w{i}x{n}" for n in range(20 + i)) + " the the the") for i in range(10)]
    index = benchmark_leaks.LeakIndex(items, 0.8)
    texts = [f"before that {text} and after" for _, text in items] + [None, "", "the", "the " * 500]
    found = index.search(texts)
    assert found[10:] == [[], [], [], []]
    for (item_id, item), text, leaks in zip(items, texts, found):
        assert [(leak["item_id"], leak["edits"]) for leak in leaks] == [(item_id, 0)]
        assert text[leaks[0]["start"] : leaks[0]["end"]] == item


def test_license_spans(spark):
    text = "é Intro. Released under the\nMIT license! " + LICENSE_TEMPLATES[0][1].replace("free of charge", "free of any charge") + " end"
    rows = [(1, text), (2, None), (3, "the license of the software"), (4, "Licensed under CC BY-NC 4.0.")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, TEXTS), LICENSE_TEMPLATES).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(1, "MIT"), (1, "MIT"), (4, "CC-BY-NC-4.0")]
    first = min((r for r in got if r["doc_id"] == 1), key=lambda r: r["start"])
    assert text[first["start"] : first["end"]] == "Released under the\nMIT license"


def test_versions_and_variants_of_licences_are_told_apart():
    index = licenses.TemplateIndex(LICENSE_TEMPLATES, 0.9)
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0": gnu.format("General Public License", 3),
        "LGPL-2.1": gnu.format("Lesser General Public License", 2.1).replace("program", "library"),
        "LGPL-3.0": gnu.format("Lesser General Public License", 3), "AGPL-3.0": gnu.format("Affero General Public License", 3),
        "CC-BY-NC-4.0": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "CC-BY-NC-ND-3.0": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
    }
    for name, text in texts.items():
        assert [f["license"] for f in index.scan(f"Some words before. {text} And after.")] == [name]


def test_every_template_is_found_as_itself():
    index = licenses.TemplateIndex(LICENSE_TEMPLATES, 0.9)
    for name, text in LICENSE_TEMPLATES:
        best = max(index.scan(f"Before. {text} After."), key=lambda f: f["words"])
        assert (best["license"], best["coverage"]) == (name, 1)


def test_a_notice_without_its_first_word_is_found():
    index = licenses.TemplateIndex(LICENSE_TEMPLATES, 0.9)
    gpl = next(text for name, text in LICENSE_TEMPLATES if name == "GPL-3.0" and len(text) > 150)
    assert [(f["license"], f["start"]) for f in index.scan(gpl.split(" ", 1)[1])] == [("GPL-3.0", 0)]


def test_main_text_of_a_page():
    html = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies and so on.</div><article><h1>A &amp; B</h1><p>First   part<br>goes on
    <p>Short.<script>var x = "</p>"</script></p><ul class=share><li><a href=#>Share</a></ul>
    <section id=comments><p>Nice!</p></section></article><aside>More</aside><footer>(c)</footer>"""
    assert page_text.page_text(html) == "A & B\nFirst part goes on\nShort."
    assert page_text.page_text(None) == page_text.page_text("") == ""
    prose = "It was the first of the days that we had in the town, and all of us were at the door. " * 4
    plain = f"<body><div><a href=/>Home</a> <a href=/b>Blog</a></div><p>{prose}</p><p>So it was.</p><p>{prose}</p></body>"
    assert page_text.page_text(plain).split("\n")[1] == "So it was."


EN = "It was the first of the days that we had in the town, and all of us were at the door. " * 4
IT = "La città aveva ancora il mercato della domenica, dove i contadini vendevano frutta e verdura fino a mezzogiorno. " * 3
RU = "Весной река снова вышла из берегов, и жители посёлка несколько дней перевозили вещи на лодках. " * 3
ZH = "春天河水又漫过了堤岸，镇上的居民连续几天用小船搬运家具，直到水位慢慢退去。" * 5
MENU = "<nav><a href=/>Home</a></nav><div><a href=/a>One</a> <a href=/b>Two</a></div>"


@pytest.mark.parametrize("prose", [EN, IT, RU, ZH])
@pytest.mark.parametrize(
    "page",
    [
        "{menu}<div><p>{text}</p><p>{text}</p></div>",
        '<div class="elementor-widget">{menu}</div><div class="elementor-widget"><p>{text}</p><p>{text}</p></div>',
        '{menu}<article class="post category-social tag-ads"><p>{text}</p><p>{text}</p></article>',
        "<form>{menu}<p>{text}</p><p>{text}</p></form>",
        '{menu}<p>{text}</p><p>{text}</p><article><a href=/c><h3>Next</h3><p>All that you would want to know about the town, and the people in it.</p></a></article>',
        '{menu}<p>{text}</p><p>{text}</p><article><h3>Next</h3><p>All that you would want to know of it.</p></article>',
        '{menu}<main><p>{text}</p><p>{text}</p></main><a href=/d><div>{text}</div></a><section class="comments"><p>{text}</p></section>',
    ],
)
def test_main_text_in_many_languages_and_layouts(prose, page):
    """Made-up pages whose text is the same paragraph twice."""
    text = prose.strip()
    assert page_text.page_text(f"<body>{page.format(menu=MENU, text=text)}</body>") == f"{text}\n{text}"


def test_linked_parts_of_an_article_stay():
    page = f"<article><h1><a href=/p>A linked title that is longer than most titles are, as happens in the news</a></h1><p>{EN}</p><p><a href=/r>The report</a></p><p>{EN}"
    assert page_text.page_text(page).split("\n")[::2] == ["A linked title that is longer than most titles are, as happens in the news", "The report"]


def test_revisits_stand_for_the_latest_earlier_response(spark):
    tag = lambda v: [("ETag", v), ("Content-Length", "9")]
    rows = [
        (1, "http://www.a.org/x/?b=2&a=1#t", 10, 200, [*tag('"1"'), ("Date", "old")]), (2, "https://a.org/x?a=1&b=2", 20, 304, [("ETag", 'W/"1"'), ("Date", "new"), ("Content-Length", "0")]),
        (3, "https://a.org/x?a=1&b=2", 20, 200, tag('"2"')), (4, "https://a.org/x?a=1&b=2", 30, 304, tag('"1"')),
        (5, "https://a.org/y", 5, 304, None), (6, None, 9, 304, None), (7, "https://a.org/x?a=1&b=2", None, 304, tag('"1"')),
        (8, "https://a.org/x?a=1&b=2", 40, 304, []),
    ]
    schema = "record_id long, url string, at long, status int, headers array<struct<name:string,value:string>>"
    captures = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_seconds(at) captured_at")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r["resolution"], r["refers_to"]) for k, r in got.items()} == {
        2: ("validated", 1), 4: ("changed", None), 5: ("missing", None), 6: ("missing", None), 7: ("missing", None), 8: ("unvalidated", 3),
    }
    assert {tuple(h) for h in got[2]["headers"]} == {("Content-Length", "9"), ("ETag", 'W/"1"'), ("Date", "new")}


def test_listed_and_mined_address_rules(spark):
    # Made-up labels: everything on the casino host is bad.
    labelled = [(f"https://{'casino' if i % 4 == 0 else f'h{i}'}.net/p{i}", i % 4 == 0) for i in range(200)]
    rules = [("allow", "org", "/"), ("block", "a.org", "/x")]
    urls = ["http://B.a.ORG/x1?q", "http://ba.org/x", "http://org", "https://casino.net/new", "https://fine.net/", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean"), rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [
        ("b.a.org", "/x1", "a.org/x", "block"), ("ba.org", "/x", "org/", "allow"), ("org", "", None, "allow"),
        ("casino.net", "/new", None, "block"), ("fine.net", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_address_rules_need_the_same_examples_at_any_size(spark):
    # Made-up labels: 25 bad pages of one host among 30,000, and 25 that only four tokens together tell from the good ones.
    labelled = [(f"https://h{i}.net/p", False) for i in range(30_000)] + [(f"https://casino.net/p{i}", True) for i in range(25)]
    parts = ["a", "b", "c", "d"]
    labelled += [(f"https://x{i}.org/{'/'.join(parts)}", True) for i in range(25)]
    labelled += [(f"https://y{i}.org/{'/'.join(p for p in parts if p != parts[i % 4])}", False) for i in range(200)]
    urls = ["https://casino.net/new", "https://new.com/a/b/c/d", "https://new.com/a/b/c", "https://new.com/a/b/c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean"), [("allow", "a.com", "/")]).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {0: "block", 1: "block", 2: "allow", 3: "allow"}


def test_parameters_that_choose_content_stay_in_addresses(spark):
    urls = ["http://a.example/f?ref=dev", "https://www.a.example/f?utm_source=x&ref=main", "http://a.example:80/f/?gclid=1#top"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(revisits.canonical_url(F.col("url"))).collect()]
    assert got == ["a.example/f?ref=dev", "a.example/f?ref=main", "a.example/f"]


def test_long_names_and_few_labels(spark):
    """Made-up labels: bad pages that share 30 tokens cost no more than one; five labels prove nothing."""
    name = "/".join(f"part{i}" for i in range(30))
    labelled = [(f"https://a{i}.net/{name}/{i}", True) for i in range(25)] + [(f"https://b{i}.com/x", False) for i in range(30)]
    pages = spark.createDataFrame([(0, f"https://new.org/{name}"), (1, "https://new.org/part7"), (2, "https://new.net/x"), (3, "https://b.com/x")], "page_id long, url string")
    judge = lambda rows: {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, spark.createDataFrame(rows, "url string, bad boolean"), [("allow", "a.com", "/")]).collect()}
    assert judge(labelled) == {0: "block", 1: "block", 2: "block", 3: "allow"}
    assert judge([(f"https://c{i}.net/x", True) for i in range(5)]) == dict.fromkeys(range(4), "allow")


@pytest.mark.parametrize("odd", ["<![foo[x]]>", "<![ endif]>", "<!--" * 20_000, "<div>" * 20_000 + "</p></b>" * 5_000])
def test_no_page_stops_the_extraction(odd):
    """Made-up markup that no writer of pages means; it must end quickly."""
    text = "This is the text of the page, and it is as long as one would want it to be for a test of what is kept in the end."
    assert page_text.page_text(f"<article><p>{text}</p>{odd}</article>").startswith(text)
