"""Benchmark passages, licenses, page texts and URL rules."""

import random

import numpy as np
import pandas as pd
import pytest

from corpus_rows import no_docs, odd_docs
from tickerlake.llm.decontamination import benchmark_passages, filter_bits, in_filter, key_filter, passage_distance
from tickerlake.llm.html import main_text, page_blocks
from tickerlake.llm.licenses import CUES, NOTICES, NoticeFinder, license_notices
from tickerlake.llm.urls import judge_urls

WORDS = [f"w{i}" for i in range(400)]


def best_distance(item, passage):
    """Edit distance of ``item`` to the best part of ``passage``, by the full table."""
    before = [0] * (len(passage) + 1)
    for i, x in enumerate(item, 1):
        row = [i]
        for j, y in enumerate(passage, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return min((d, end) for end, d in enumerate(before))


def test_passage_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(500):
        item, passage = ([rng.choice([b"a", b"b", b"c"]) for _ in range(n)] for n in (rng.randint(1, 9), rng.randint(0, 20)))
        assert passage_distance(item, passage) == best_distance(item, passage)


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(7)
    items = [[rng.choice(WORDS) for _ in range(rng.randint(14, 60))] for _ in range(40)]
    docs, leaks, edited = [], set(), set()
    for i in range(400):
        text = [rng.choice(WORDS) for _ in range(rng.randint(0, 300))]
        if i % 4 == 0:
            item = list(items[i % 40])
            if i % 8 == 0:
                for place in rng.sample(range(len(item)), len(item) // 10):
                    item[place] = "changed"
            (edited if i % 8 == 0 else leaks).add((i, i % 40))
            at = rng.randint(0, len(text))
            text[at:at] = item
        if i % 50 == 0:
            text += ["w1", "w2"]
        docs.append((i, ", ".join(text).upper()))
    benchmark = spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "w1 w2")], "item_id long, text string")
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    short = {(i, 92) for i, text in docs if "W1, W2," in text + ","}
    leaks |= short
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert leaks <= pairs <= leaks | edited and len(pairs & edited) >= 0.9 * len(edited)
    assert {r.edits for r in found if (r.doc_id, r.item_id) in leaks} == {0}


def test_short_items_and_scripts_without_spaces(spark):
    """Made-up items: two of few words, and three in scripts without spaces."""
    items = {1: "Name the river", 2: "yes", 3: "\u8bf7\u95ee\u8fd9\u6761\u6cb3\u6d41\u7684\u540d\u5b57\u662f\u4ec0\u4e48"
                "\u5b83\u4ece\u54ea\u5ea7\u5c71\u91cc\u6d41\u51fa\u6765\u53c8\u6d41\u5411\u54ea\u7247\u6d77",
             4: "\u4f55\u3067\u3059\u304b", 5: "\u0e41\u0e21\u0e48\u0e19\u0e49\u0e33\u0e2a\u0e32\u0e22\u0e19\u0e35\u0e49"}
    around = "\u4eca\u5929\u5929\u6c14\u5f88\u597d"
    docs = [(1, "Yes. Please name the\nRIVER, then stop."), (2, "name this river; yes"), (3, around * 9 + items[3] + around),
            (4, around + items[3].replace("\u540d", "\u3001") + around), (5, f"({items[4]})"), (6, items[5] * 2), (7, around * 40),
            (8, (around * 30000 + "\n") + around * 30000 + items[3] + "\n" + around * 60000)]
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {
        (1, 1, 0), (3, 3, 0), (4, 3, 1), (5, 4, 0), (6, 5, 0), (8, 3, 0)}
    assert next(r.passage for r in found if r.doc_id == 1).startswith("name the\nRIVER")


def test_few_windows_pass_the_filter_of_a_large_benchmark(spark):
    rng = np.random.default_rng(5)
    held, others = (rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) for n in (400_000, 630_000))
    kept = key_filter(spark.createDataFrame(pd.DataFrame({"key": held.view(np.int64)})), filter_bits(len(held)))
    assert in_filter(kept, held).all()
    # Windows of 63 keys each.
    assert in_filter(kept, others.reshape(63, -1)).any(axis=0).mean() < 0.05


def test_no_benchmark_and_odd_documents(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(100, 130)))], "item_id long, text string")
    assert [r.doc_id for r in benchmark_passages(odd_docs, benchmark).collect()] == [7]
    assert benchmark_passages(odd_docs, benchmark.limit(0)).count() == 0
    assert benchmark_passages(no_docs, benchmark).count() == 0


def test_every_notice_is_found(spark, odd_docs):
    assert all(CUES.search(t.encode()) for texts in NOTICES.values() for t in texts)
    texts = [(name, "Some words\n" + t.replace(" of ", "\nof ") + "\nand more words") for name, ts in NOTICES.items() for t in ts]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in license_notices(docs).collect()}
    assert [found[i].license for i in range(len(texts))] == [name for name, _ in texts]
    assert all(r.similarity == 1 and not r.missing and not r.added for r in found.values())
    assert license_notices(odd_docs).count() == 0


def test_all_notices_of_a_line_are_found():
    finder = NoticeFinder(NOTICES, 0.8)
    short = [(name, texts[0]) for name, texts in NOTICES.items() if len(texts[0]) < 60]
    line = short[:8] + short[:1]
    assert [n[2] for n in finder.find(" ".join(t for _, t in line).encode())] == [name for name, _ in line]
    assert [n[2] for n in finder.find(b"Licensed under the BSD 2-Clause License.")] == ["BSD-2-Clause"]
    assert not finder.find(b"Licensed under CC BY-ND 3.0.")


def test_common_license_texts_are_told_apart(no_docs):
    finder = NoticeFinder(NOTICES, 0.8)
    opening = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided " \
              "that the following conditions are met:\n"
    kept = "1. Redistributions of source code must retain the above copyright notice, this list of conditions.\n" \
           "2. Redistributions in binary form must reproduce the above copyright notice in the documentation.\n"
    third = "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or " \
            "promote products derived from\nthis software without specific prior written permission.\n"
    later = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General " \
            "Public License\nas published by the Free Software Foundation; either version {} of the License, or (at your " \
            "option) any later version."
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby " \
          "granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    texts = {"BSD-2-Clause": opening + kept, "BSD-3-Clause": opening + kept + third, "GPL-2.0": later.format(2),
             "GPL-3.0": later.format(3), "ISC": isc}
    assert {name: [n[2] for n in finder.find(text.encode())] for name, text in texts.items()} == {n: [n] for n in texts}
    assert license_notices(no_docs).count() == 0


def test_changed_wording_is_reported(spark):
    docs = spark.createDataFrame([(1, "This work was licensed under the GNU General Public License, version 3."),
                                  (2, "A driving license is needed with permission.")], "doc_id long, text string")
    row, = license_notices(docs).collect()
    assert (row.doc_id, row.missing, row.added) == (1, ["is"], ["was"])


def test_page_blocks():
    page = """<title>t</title><nav>n</nav><header>h</header><article><header><h1>T&amp;U</h1></header>
        <p>one <b>t</b>wo<br>three<p>four</p><!-- <p>no</p> --><div class="comments"><p>c</div>
        <script>if (a < b) "</p>"</script>five <img alt="a>b"> 1 < 2 &am"""
    assert [t for _, t in page_blocks(page)] == ["T&U", "one two three", "four", "five 1 < 2 &am"]


def test_repeated_branches_go_and_articles_stay(spark):
    pages = [(i, "http://a.example/x", f"<body><div class='x{i}'>Buy {i % 3}</div><div id=main><p>Text {i}</p><p>More {i}</p>")
             for i in range(60)] + [(100, None, None), (101, "http://b.example", ""), (102, None, "<article>same</article>")]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == f"Text {i}\n\nMore {i}" for i in range(60))
    assert [(found[i].text, found[i].n_chars) for i in (100, 101, 102)] == [("", 0), ("", 0), ("same", 4)]


@pytest.mark.parametrize("url, want", [
    (None, ("", "", None, "allow")), ("a.net/", ("", "", None, "allow")), ("http://A.Net", ("a.net", "", None, "allow")),
    ("x://net/?q", ("net", "/", "net/", "block")), ("http://xnet/", ("xnet", "/", None, "allow")),
    ("http://b.ok.net/en#/", ("b.ok.net", "/en", "ok.net/e", "allow")), ("http://ok.net/d", ("ok.net", "/d", "net/", "block"))])
def test_url_rules(spark, url, want):
    rules = spark.sql("SELECT * FROM VALUES ('NET', '/', 'block'), ('ok.net', '/e', 'allow') AS r (host, path, verdict)")
    pages = spark.createDataFrame([(1, url, "h")], "page_id long, url string, host string")
    assert tuple(judge_urls(pages, rules).first())[1:] == want
    assert judge_urls(pages, rules.limit(0)).first().verdict == "allow"


def texts_of(spark, bodies):
    """The main texts of pages of one host, with made-up sentences."""
    rows = [(i, "https://made.example/page", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def article(i, plain=True):
    told = [f"Sentence {k} of story {i} tells something {i * k % 7919} else." for k in range(5)]
    body = "".join(f"<p>{t}</p>" for t in told)
    return (f"<div>{body}</div>" if plain else f"<article>{body}</article>"), "\n\n".join(told)


@pytest.mark.parametrize("pages", [3, 100, 1000])
def test_adverts_go_however_many_pages_a_host_has(spark, pages):
    stories = [article(i) for i in range(pages)]
    found = texts_of(spark, [f'{html}<div class="advert">Buy number {i} now</div>' for i, (html, _) in enumerate(stories)])
    assert found == {i: text for i, (_, text) in enumerate(stories)}


@pytest.mark.parametrize("copies, others", [(20, 0), (600, 400), (1, 0)])
def test_copies_of_a_page_keep_their_text(spark, copies, others):
    stories = [article(-1)] * copies + [article(i) for i in range(others)]
    menu = '<div class="links"><p>Home</p><p>About us</p></div>' if others else ""
    found = texts_of(spark, [menu + html for html, _ in stories])
    assert found == {i: text for i, (_, text) in enumerate(stories)}


def test_stray_quotes_in_tags(spark):
    found = texts_of(spark, ["<p title=it's>Hello world isn't it</p>", '<p title = "a > b" class=\'c>d\'>Two</p>', '<p title="open>Three</p><p>Four</p>'])
    assert found[0] == "Hello world isn't it" and found[1] == "Two" and "Four" in found[2]
