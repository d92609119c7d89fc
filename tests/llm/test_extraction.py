"""Tests for main text extraction on synthetic pages with known article text."""

import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.extraction import extract_main_text
from candlemill.llm.suffix_array import SuffixArray, coverage_mask
from tests.llm.extraction_by_hand import extract_main_texts
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    count_occurrences,
    replace_words,
    get_executed_plan,
    make_random_text,
)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "text", "shard"]}
    )


def extract_article_text(page):
    article = re.search("(?s)<article>(.*)</article>", page)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_array_is_sorted_and_covers_shared_ngrams(tokens, depth):
    suffixes = SuffixArray.of(np.array(tokens, np.int64), depth)
    ngrams = [tokens[i : i + depth] for i in range(len(tokens))]
    page_ids = np.arange(len(tokens)) // 10
    assert suffixes.order.tolist() == sorted(range(len(tokens)), key=ngrams.__getitem__)
    shared_starts = [
        i
        for i, ngram in enumerate(ngrams)
        if len(set(page_ids[[g == ngram for g in ngrams]])) > 1
    ]
    mask = coverage_mask(
        np.flatnonzero(suffixes.page_counts(page_ids) > 1), depth, len(tokens)
    )
    assert set(np.flatnonzero(mask)) == {
        i + offset for i in shared_starts for offset in range(depth)
    }


def test_extracts_articles_from_stored_pages(spark, data_folder):
    expected = Counter()
    for page in pq.read_table(f"{data_folder}/pages.parquet").to_pylist():
        text = extract_article_text(page["html"])
        expected[page["page_id"], page["url"], text, len(text)] += 1
    result = queries.html_extraction(spark, data_folder)
    assert count_occurrences(result, "page_id", "url", "text", "n_chars") == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 30_000])
def test_detects_template_by_repetition_and_keeps_duplicate_articles(
    spark, shard_bytes
):
    quotation = make_random_text(15, "quotation")
    rows = []
    expected = Counter()
    for n in range(90):
        paragraphs = [
            make_random_text(50, n % 80),
            quotation if n % 4 == 0 else make_random_text(9, -n),
        ]
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        page = f"""
            <div class=a>Home</div><div class=b>{make_random_text(12, f"advert {n % 3}")}</div>
            <div class=c>{body}<div class=d>Share this</div></div>
            <div class=e>{make_random_text(20, "imprint")} page {n}</div>"""
        rows.append((n, f"https://Site.example:80/{n}", page))
        expected[n, " ".join(paragraphs), 0] += 1
    result = extract_main_text(pages(spark, rows), shard_bytes=shard_bytes)
    assert count_occurrences(result, "page_id", "text", "n_marked_words") == expected


def test_result_is_unchanged_when_repeats_span_shards(spark):
    rows, expected = [], Counter()
    for n in range(60):
        advert = make_random_text(12, f"advert {n // 2}")
        notice = make_random_text(10, "notice") if n % 5 else ""
        rare = make_random_text(10, "rare") if n % 5 and n > 1 else "short"
        page = f"<div class=x>{n} {advert}</div><p>{make_random_text(90, n)} {notice}<p>{rare}"
        rows.append((n, "http://site.example/", page))
        expected_suffix, n_removed = (" short", 13) if rare == "short" else ("", 23)
        expected[
            n,
            make_random_text(90, n) + expected_suffix,
            n_removed + len(notice.split()),
        ] += 1
    for shard_bytes in (1 << 20, 9_000, 400):
        result = extract_main_text(pages(spark, rows), shard_bytes=shard_bytes)
        assert (
            count_occurrences(result, "page_id", "text", "n_repeated_words") == expected
        )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 20_000])
def test_removes_section_notice_and_keeps_near_duplicate_paragraphs(spark, shard_bytes):
    notice = make_random_text(14, "notice")
    story = make_random_text(150, "story")
    articles = [
        [make_random_text(40, n), notice, make_random_text(20, -n)]
        for n in range(1, 41)
    ]
    articles += [[make_random_text(60, n)] for n in range(41, 200)]
    for n in range(500):
        words = replace_words(story, n % 8, n).split()
        articles.append(
            [" ".join(words[start : start + 25]) for start in range(0, 150, 25)]
        )
    urls = [
        f"http://site.example/{'sport' if notice in article else 'news'}/x"
        for article in articles
    ]
    rows = [
        (n, urls[n], "<p>" + "<p>".join(article)) for n, article in enumerate(articles)
    ]
    expected = Counter(
        enumerate(" ".join(p for p in article if p != notice) for article in articles)
    )
    result = extract_main_text(pages(spark, rows), shard_bytes=shard_bytes)
    assert count_occurrences(result, "page_id", "text") == expected


def test_keeps_duplicate_articles_and_tables_and_detects_two_page_template(spark):
    story = make_random_text(200, "story")
    cell = make_random_text(9, "cell")
    imprint = make_random_text(80, "imprint")
    cases = [
        ("near", replace_words(story, 1, n), replace_words(story, 1, n))
        for n in range(8)
    ]
    cases += [
        ("tables", f"<p>{make_random_text(40, n)}", make_random_text(40, n))
        for n in range(8)
    ]
    cases += [("tables", f"<p>{story}<table><td>{cell}</table>", f"{story} {cell}")] * 2
    cases += [
        (
            "two",
            f"<p>{make_random_text(25, n)}<div>{imprint}</div>",
            make_random_text(25, n),
        )
        for n in range(2)
    ]
    cases += [("blank", None, "")] * 5
    rows = [
        (n, f"http://{host}.example/", page) for n, (host, page, _) in enumerate(cases)
    ]
    expected = Counter((n, text) for n, (*_, text) in enumerate(cases))
    assert (
        count_occurrences(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_extracts_most_stored_articles_without_semantic_tags(spark, data_folder):
    stored_pages = pq.read_table(f"{data_folder}/../sf0.1/pages.parquet").to_pylist()
    rows = [[page["page_id"], page["url"], page["html"]] for page in stored_pages]
    for row in rows:
        for tag, css_class in (("article", "x"), ("nav", "y"), ("footer", "z")):
            row[2] = (
                row[2]
                .replace(f"<{tag}>", f"<div class={css_class}>")
                .replace(f"/{tag}>", "/div>")
            )
    expected = Counter(
        (page["page_id"], extract_article_text(page["html"])) for page in stored_pages
    )
    exact_matches = (
        count_occurrences(extract_main_text(pages(spark, rows)), "page_id", "text")
        & expected
    )
    assert exact_matches.total() >= 0.98 * len(stored_pages)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 5_000])
def test_random_sites_match_reference(spark, shard_bytes):
    rng = random.Random(8)
    rows = []
    expected = Counter()
    for host in range(40):
        site, lines = [], [
            (make_random_text(rng.randint(3, 16), (host, n)), rng.random())
            for n in range(4)
        ]
        for n in range(rng.choice([1, 2, 3, 5, 12, 40])):
            section, length = rng.choice("aab"), rng.choice([17, 30, 90])
            story = [make_random_text(length, (host, n // 2, length))]
            story += [
                line
                for line, probability in lines[section == "a" :]
                if rng.random() < probability
            ]
            advert = make_random_text(9, (host, "advert", rng.randint(0, host % 9)))
            byline = f"{rng.choice(['Posted on'] * host + ['Seen at'] * 5)} {make_random_text(3, n)}"
            markup = f"<div class=k>{advert}</div><p>{'<p>'.join(story)}<div class=z>{byline}</div>"
            site.append((section, markup))
        for (section, markup), text in zip(site, extract_main_texts(site)):
            expected[len(rows), text] += 1
            rows.append(
                (len(rows), f"https://site{host}.example/{section}/page", markup)
            )
    result = extract_main_text(pages(spark, rows), shard_bytes=shard_bytes)
    assert count_occurrences(result, "page_id", "text") == expected


def test_keeps_article_versions_and_quotations_for_any_host_size(spark):
    story, quotation, cases = (
        make_random_text(300, "story"),
        make_random_text(15, "quotation"),
        [],
    )
    for size in (3, 4, 50):
        cases += [
            (size, "<article><p>{}<p>{}</article>", story, make_random_text(25, n))
            for n in range(size)
        ]
    for size in (290, 3_000):
        quotes = [
            quotation if n % 10 == 0 else make_random_text(9, -n) for n in range(size)
        ]
        cases += [
            (size, "<p>{}<p>{}", make_random_text(40, n), quotes[n])
            for n in range(size)
        ]
    rows = [
        (n, f"//{case[0]}.example", case[1].format(*case[2:]))
        for n, case in enumerate(cases)
    ]
    expected = Counter((n, " ".join(case[2:])) for n, case in enumerate(cases))
    assert (
        count_occurrences(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_class_or_id_alone_does_not_remove_article_text(spark):
    story = make_random_text(60, "story")
    other = make_random_text(25, "other")
    expected_by_html = {
        f'<div class="content-sidebar-wrap"><article>{story}</article><p id=sidebar>{other}': story,
        f'<main><article class="post comments-open">{story}</article></main>': story,
        f'<article>{story}<section id="social-security">{other}</section>': f"{story} {other}",
        '<p>closed at <span class="share-price">41.20</span> today': "closed at 41.20 today",
        f'<div id="top"><h1><a>Daily Site</a></h1></div><article>{story}</article>': story,
        f'<h1><a href="/2024/own">Title</a></h1><p>{story}': f"Title {story}",
        f'<form><div class="cookie-banner">{other}</div><p>{story}</form>': story,
        f'<p>{other}<div id="comments"><article>{story}</article></div>': other,
        f'<p>{story}<div class="related-posts"><article>{other}</article></div>': story,
        f'<article>Brief.</article><div class="ad-slot">{story}</div>': "Brief.",
        '<div class="ad">Buy now</div>': "",
    }
    rows = [
        (n, f"http://{n}.example/", page) for n, page in enumerate(expected_by_html)
    ]
    expected = Counter(enumerate(expected_by_html.values()))
    assert (
        count_occurrences(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_all_passes_reuse_one_shuffle_of_parsed_pages(spark, data_folder):
    result = queries.html_extraction(spark, data_folder)
    result.collect()
    final_plan = get_executed_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("MapInArrow") == 1


def test_extracts_single_pages_by_markup_and_handles_edge_cases(spark):
    long_text = make_random_text(40_000, "long")
    page_with_boilerplate = """<title>Tab</title><script>x = "<p>no</p>"</script><style>p {}</style>
        <header><h1>Site</h1></header><nav>Menu</nav><div class="cookie-notice">Accept</div>
        <div class="layout with-sidebar"><aside>Side</aside><p><a href=/>Back</a></p><p>Stray</p>
        <article><header><h1>T&amp;C</h1></header><p>Un<b>broken</b>\n <a href=x>link</a><br>&#233;
        <!-- gone --><p hidden>Gone<ul><li>one<li>two</ul><form>Sign up</form>
        <section><h2>3 comments</h2><p>First!</p></section></article></div><footer>End</footer>"""
    cases = [
        (1, "http://a.example/", page_with_boilerplate, "T&C Unbroken link é one two"),
        (2, None, None, ""),
        (None, "", "plain <![odd]> text </div></p> a < b", "plain text a < b"),
        (3, "http://b.example/", "", ""),
        (4, "http://c.example/", "<div>" * 5000 + long_text, long_text),
        *[
            (
                5,
                "http://d.example/",
                f"<nav>Menu</nav><p>{make_random_text(30, 1)}",
                make_random_text(30, 1),
            )
        ]
        * 6,
    ]
    result = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert count_occurrences(result, "page_id", "url", "text") == Counter(
        (*case[:2], case[3]) for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
