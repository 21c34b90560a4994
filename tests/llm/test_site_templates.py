"""Test main text extraction on synthetic sites, with and without semantic markup."""

import html
import random
import re
from collections import Counter

from ledgersieve.llm.site_templates import RecurrenceThreshold, extract_main_text
from tests.llm.support import (
    generate_words,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import collect_rows, values

PAGES_SCHEMA = "page_id bigint, url string, html string"


def run_extraction(spark, pages, *columns, **options) -> list:
    pages_df = create_partitioned_df(
        spark, PAGES_SCHEMA, ((i, *page) for i, page in enumerate(pages))
    )
    result_df = extract_main_text(
        with_clashing_columns(pages_df, "text", "host"), **options
    )
    return values(result_df, *columns or ["text"], by="page_id")


def test_detects_per_host_templates_from_recurrence_alone(either_session):
    rng = random.Random(11)
    articles = [" ".join(generate_words(rng, 12)) for _ in range(12)]
    slogan = (
        "The finest made-up news, now with a slogan longer than any of its stories " * 2
    )

    def render_page(page_number: int, article: str) -> str:
        optional_block = "<p>A saying.</p>" * (page_number % 3 == 0)
        return f"""<div id=n{page_number}><div>{slogan}</div></div><div>Offer {page_number % 3}</div>
            <div><p>{article}</p>{optional_block}<p>Tell a friend!</p></div>"""

    pages = [
        (f"https://A.example:80/{i}", render_page(i, article))
        for i, article in enumerate(articles)
    ]
    duplicates = [
        (f"http://b.example/{i}", render_page(1, articles[0])) for i in range(12)
    ]
    actual = run_extraction(
        either_session, pages + duplicates, "text", "template_chars"
    )
    expected = [
        article + " A saying." * (i % 3 == 0) for i, article in enumerate(articles)
    ]
    assert [text for text, _ in actual[:12]] == expected
    assert all(template_chars > len(slogan) for _, template_chars in actual[:12])
    assert set(actual[12:]) == {(f"{slogan}Offer 1 {articles[0]} Tell a friend!", 0)}


def test_removed_blocks_match_per_host_frequency_reference(either_session):
    rng, sites = random.Random(20), {}
    for host, num_pages in (("a", 2), ("b", 9), ("c", 40)):
        pool = [f"Shared line {i}" for i in range(12)]
        sites[host] = [
            [*rng.sample(pool, 2), f"Own line {i}"] for i in range(num_pages)
        ]
    pages, expected = [], []
    for host, lines_by_page in sites.items():
        counts = Counter(line for lines in lines_by_page for line in lines)
        threshold = max(3, len(lines_by_page) * 0.15)
        for lines in lines_by_page:
            article = " ".join(generate_words(rng, 30))
            leading_html = "".join(f"<div>{line}</div>" for line in lines)
            pages.append(
                (
                    f"http://{host}.example/",
                    f"{leading_html}<section><p>{article}</section>",
                )
            )
            expected.append(
                " ".join(
                    [*(line for line in lines if counts[line] < threshold), article]
                )
            )
    assert (
        run_extraction(either_session, pages, around_article=RecurrenceThreshold(3, 15))
        == expected
    )


def extract_article_text(page: str) -> str:
    article = re.search("<article>.*</article>", page, re.DOTALL)[0].replace("<b>", "")
    return " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())


def test_recurrence_extracts_articles_without_markup_on_large_hosts(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    with_host_counts_df = pages_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY parse_url(url, 'HOST')) AS n"
    )
    large_host_pages_df = with_host_counts_df.where("n >= 100")
    expected = [
        extract_article_text(page)
        for page in values(large_host_pages_df, "html", by="page_id")
    ]

    def compute_accuracy(**options) -> float:
        result_df = extract_main_text(
            large_host_pages_df, trust_markup=False, **options
        )
        return sum(
            map(str.__eq__, values(result_df, "text", by="page_id"), expected)
        ) / len(expected)

    unreachable_threshold = RecurrenceThreshold(pages=10**9, percent=100)
    assert compute_accuracy() == 1
    assert (
        compute_accuracy(
            around_article=unreachable_threshold, within_article=unreachable_threshold
        )
        == 0
    )


def test_boilerplate_keywords_in_markup_do_not_remove_main_text(spark):
    cases = {
        '<article class="post comments-open"><h2>Title</h2><p>Story.</article>': "Title Story.",
        "<form><nav>Menu</nav><article><h2>Title</h2><p>Story.</article></form>": "Title Story.",
        "<main><p>Story.</main><article><h3>Next</h3><p>A teaser, longer than that.": "Story.",
        """<article><p>One.<section id="related-work"><h2>Two</h2></section>
        <div id="binary-search"><p>Three.</div>
        <div class="google-ad">Buy</div>""": "One. Two Three.",
        '<article><pre><span class="comment"># why</span></pre><p>A <i class=ad>b</i>': "# why A b",
        "<header><h1>Site</h1></header><main><header><h1>Head</h1></header><p>Text": "Head Text",
        "<main><header><h1>Head</h1></header><article><p>Story.</article></main>": "Head Story.",
        '<article><p>Story.</article><article class="comment"><p>First!</article>': "Story.",
        '<article><p>Story.</article><div class="comment-feed"><article><p>First!': "Story.",
        '<article><p>Story.<article class="comment-card"><p>First!': "Story.",
    }
    assert run_extraction(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_handles_ties_and_duplicate_ids(spark):
    page = "<div class=my-promo><p>First</div><div class=my-promo><p>Later</div>"
    pages_df = create_partitioned_df(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a/", page)] * 2 + [(1, "http://a/", "<p>Other")],
    )
    actual = sorted(collect_rows(extract_main_text(pages_df).select("page_id", "text")))
    assert actual == [(1, "First"), (1, "First"), (1, "Other")]


def test_handles_single_pages_and_malformed_html(spark):
    page_with_boilerplate = """<!DOCTYPE html><title>Tab</title><style>p {}</style>
        <header><h1>Site</h1></header>
        <nav><a href='/?a>b'>Home</a></nav><div class="cookieNotice">Cookies</div>
        <div class="page has-sidebar"><article><header><h1>Head&shy;line</h1></header>
        <p>One &amp;amp;\n two&#33;<div class="ad">Buy</div><p>Th<b>ree<br>4 < 5
        <script>"</p>"</script>
        <p hidden>No</p><form><label>Name</label></form><!-- <p>No</p> -->
        <section id=comments><article><p>First!</p></article></section></article>
        <aside>Also</aside><div>Unmarked</div></div><footer>Legal"""
    cases = {
        page_with_boilerplate: "Head\xadline|One &amp; two!|Three|4 < 5",
        "<form><div>Menu</div><main><ul><li>a<li>b</ul></main></form>": "a|b",
        "<div><a>x</a> <a>y</a></div><h2>Title</h2><div><p>Some <a>linked</a> text</div>": (
            "Title|Some linked text"
        ),
        "<nav>Menu</nav><article></article><footer>Legal</footer>": "",
        "plain</p></div> text <b": "plain|text",
        "<div>" * 50_000 + "deep": "deep",
        "<p>" + "long " * 300_000: ("long " * 300_000).strip(),
        "<a " * 50_000: "",
        "&#" + "9" * 5000 + ";": "\N{REPLACEMENT CHARACTER}",
        "": "",
        None: "",
    }
    pages = [
        (f"http://site-{i}.example" if i % 2 else None, page)
        for i, page in enumerate(cases)
    ]
    assert run_extraction(spark, pages, block_separator="|") == list(cases.values())
