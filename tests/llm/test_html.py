"""Test main text extraction using markup and per-host boilerplate detection on synthetic pages."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.html_blocks import extract_text_blocks
from tallyhouse.llm.html_extraction import extract_main_text
from tests.llm.corpora import to_multiset, prose

SLOGAN, TERMS = prose(1, 12), prose(2, 30)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("", []),
        ("just  text < 3 &amp; more&#33;", ["just text < 3 & more!"]),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>no --><P>Ye<b>s</b>",
            ["Yes"],
        ),
        (
            '<p title="a>b">one\n\t two<br><p><b>three<p>four</div>',
            ["one two", "three", "four"],
        ),
        (
            "<nav><ul><li>a<li>b</nav><div class='top-ad'>buy</div><p>text<footer>c",
            ["text"],
        ),
        ("<p class=notice>a<p>b<ul><li class=ad>c<li>d</ul><form>e</form>", ["b", "d"]),
        (
            "<header>site</header><article><header><h1>T</h1></header>a</article>b",
            ["T", "a"],
        ),
        (
            "<h1>T</h1><div class=post-body>story</div><div id=comments><article>hm",
            ["T", "story"],
        ),
        (
            "<div class='has-sidebar shadow'>a<span hidden>b</span><aside>c</aside>d",
            ["a", "d"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=x>About</a></div><p>See <a>it</a> now",
            ["See it now"],
        ),
        ("<form><nav>a</nav><main><p>b</main>c</form>", ["b"]),
        (
            "<div>top</div><div><h1>T</h1><p>a long story</div><div>hi</div>",
            ["T", "a long story"],
        ),
        (
            "<div class='page sidebar-left'><h1>T</h1><p>story<div class=sidebar>x",
            ["T", "story"],
        ),
        (
            "<div id=header><h1>Site</h1></div><div><h2>T</h2><p>the story</div>",
            ["T", "the story"],
        ),
        (
            "<div><h1>T</h1><p>the story</div>" + "<div><p>reply</div>" * 9,
            ["T", "the story"],
        ),
        ("<article><p>a <a>good link</a><p><a>Next</a></article>", ["a good link"]),
        ("<p>a<script>never closed", ["a"]),
        ("<p>a<div class='never closed", ["a"]),
        pytest.param("<div><b>" * 50_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert extract_text_blocks(html)[0] == blocks


def extract(spark, rows, **options):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr(
        "*", "'extra' AS host", "'extra' AS text", "'extra' AS shard"
    )
    extracted_rows = extract_main_text(pages_df, **options).collect()
    assert all(row.n_chars == len(row.text) for row in extracted_rows)
    return to_multiset(row[:3] for row in extracted_rows)


def build_non_semantic_html(article):
    return f"<div>{SLOGAN}</div><div>Log in</div><div>{article}</div><div>{TERMS} {article[:5]}</div>"


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 30])
def test_removes_boilerplate_without_semantic_markup(spark, shard_bytes):
    articles = (
        [prose(100 + n, 40) for n in range(30)]
        + [prose(99, 40)] * 20
        + [prose(98, 50_000)]
    )
    cases = [
        (f"https://A.example/{n}", build_non_semantic_html(article), article)
        for n, article in enumerate(articles)
    ]
    for n, article in enumerate(articles[:10]):
        quote = [SLOGAN] * (n < 5)
        html = f"<article><p>{article}<p>{'<p>'.join([*quote, 'Follow us', TERMS])}</article>"
        cases.append((f"http://b.example:80/{n}", html, "\n".join([article, *quote])))
    cases += [("//c.example", f"<p>{TERMS}<p>{TERMS}", f"{TERMS}\n{TERMS}")] * 2
    cases += [
        (url, f"<p>{TERMS}<p>{url}", f"{TERMS}\n{url}")
        for url in (None, "no host", "none")
    ]
    cases += [("https://a.example/", None, ""), ("https://a.example/", "", "")]
    ids = [None if n % 9 == 0 else n // 2 for n in range(len(cases))]
    rows = [(page_id, url, html) for page_id, (url, html, _) in zip(ids, cases)]
    expected = [(page_id, url, text) for page_id, (url, _, text) in zip(ids, cases)]
    assert extract(spark, rows, shard_bytes=shard_bytes) == to_multiset(expected)


def test_sharded_host_uses_host_wide_ngram_frequencies(spark):
    rng = random.Random(1)
    pages = [
        [rng.choices("abc", k=rng.randint(1, 7)) for _ in range(4)] for _ in range(90)
    ]

    def get_ngrams(block):
        return [tuple(block[n : n + 3]) for n in range(max(len(block) - 2, 1))]

    doc_freq = Counter(
        ngram
        for page in pages
        for ngram in {ngram for block in page for ngram in get_ngrams(block)}
    )

    def is_content_block(block, page):
        min_freq = min(
            doc_freq[ngram] for page_block in page for ngram in get_ngrams(page_block)
        )
        frequent_starts = [
            n
            for n, ngram in enumerate(get_ngrams(block))
            if doc_freq[ngram] >= max(27, min_freq + 1)
        ]
        covered_positions = {
            pos for n in frequent_starts for pos in range(n, min(n + 3, len(block)))
        }
        return 2 * len(covered_positions) <= len(block)

    rows = [(n, "//h", "<p>".join(map(" ".join, page))) for n, page in enumerate(pages)]
    expected = [
        (
            n,
            "//h",
            "\n".join(
                " ".join(block) for block in page if is_content_block(block, page)
            ),
        )
        for n, page in enumerate(pages)
    ]
    assert any(text.count("\n") < 3 for *_, text in expected)
    assert extract(spark, rows, min_words=3, shard_bytes=4000) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_html(spark, rows):
    assert extract(spark, rows) == to_multiset(
        (page_id, url, "") for page_id, url, _ in rows
    )
