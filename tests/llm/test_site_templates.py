import time

from weft.llm import site_templates as s

ARTICLE = '<article class="post"><header><h1>Title {n}</h1></header><p>Text &amp;amp; more<br>of   <b>page {n}\n<p>Next {n}</article>'
NOTICE = "<div><p>Read our terms</p></div>"
PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/{n}">Menu {n}</a></nav>'
    '<!-- ad --><div class="ad-slot">Buy {n}</div>{body}<footer>&copy; {n}</footer></body></html>'
)


def test_main_text(spark):
    article = [(i, f"https://a.org/{i}", PAGE.replace("{body}", ARTICLE + NOTICE).replace("{n}", str(i))) for i in range(8)]
    plain = [(i, f"https://b.org/{i}", PAGE.replace("{body}", NOTICE + "<div>Only {n} &lt;</div>").replace("{n}", str(i))) for i in range(20, 28)]
    odd = [(40, None, None), (41, "x", ""), (42, "https://c.org/", "no <b>markup"), (43, "https://c.org/", "<p a='<p>x" + "<div>" * 3000 + "deep")]
    copies = [(50, "https://d.org/", "<div>same words</div>")] * 9
    rows = [(*r, 0) for r in article + plain + odd + copies]
    got = {}
    for r in s.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, main_text int")).collect():
        got.setdefault(r.page_id, []).append(r.main_text)
    assert got[3] == ["Title 3\n\nText &amp; more of page 3\n\nNext 3"]
    assert got[22] == ["Only 22 <"]
    assert got[40] == got[41] == [""]
    assert got[42] == ["no markup"]
    assert got[43][0].endswith("deep")
    assert got[50] == ["same words"] * 9
    assert s.extract_text(spark.createDataFrame([], "url string, html string")).count() == 0


def texts(spark, pages):
    """The main texts of pages of one host."""
    rows = [(i, f"https://e.org/{i}", page) for i, page in enumerate(pages)]
    found = s.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.main_text for r in sorted(found, key=lambda r: r.page_id)]


#: Made up for these tests, as are the pages.
QUOTE = "The river rose by four metres in a single night, and nobody in the village had seen anything like it before."
STORY = "Report {n} of the survey describes in detail how the water level has changed over the year at gauge {n}."


def test_shared_paragraphs_stay_without_article(spark):
    menu, notice = '<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>', "<div>Sale this week</div>"
    legal = f"<div>{'All rights in these pages are reserved by the publisher. ' * 3}</div>"
    page = "<body>{menu}<div><p>{story}</p>{quote}</div>{legal}</body>"
    pages = []
    for n in range(40):
        shared = f"<p>{QUOTE}</p><p>So it was.</p>" if n < 10 else ""
        parts = {"menu": menu + notice if n < 10 else "", "story": STORY.format(n=n), "quote": shared, "legal": legal}
        pages.append(page.format(**parts))
    got = texts(spark, pages)
    assert got[3] == f"{STORY.format(n=3)}\n\n{QUOTE}\n\nSo it was."
    assert got[30] == STORY.format(n=30)


def test_site_furniture_inside_articles(spark):
    menu = '<div class="x1"><a href="/">Home</a> <a href="/n">News</a></div>'
    page = "<body><article><h1>Report {n}</h1>{menu}<p>{story}</p>{shared}{advert}<p>{legal}</p></article></body>"
    legal = "This report is free to read because our members pay for it. Join them today and support us."
    pages = []
    for n in range(40):
        shared = f"<p>{QUOTE}</p><p>So it was.</p>" if n < 10 else ""
        advert = "<div>Boots at half price</div>" if n % 4 == 3 else ""
        pages.append(page.format(n=n, menu=menu, story=STORY.format(n=n), shared=shared, advert=advert, legal=legal))
    # Copies of one article with other adverts around it don't make its text a template.
    pages += [f"<body><div>Advert {n}</div><article><p>{QUOTE * 2}</p></article></body>" for n in range(60)]
    got = texts(spark, pages)
    assert got[3] == f"Report 3\n\n{STORY.format(n=3)}\n\n{QUOTE}\n\nSo it was."
    assert got[30] == f"Report 30\n\n{STORY.format(n=30)}"
    assert got[50] == QUOTE * 2


def test_names_of_wrappers():
    def text(page):
        return s.main_text(s.parse(page), set())

    assert text(f'<body class="has-sidebar"><article class="post tag-search"><p>{QUOTE}</article>') == QUOTE
    assert text(f'<html class="menu"><body class="sidebar"><main class="search"><p>{QUOTE}</main>') == QUOTE
    assert text(f'<div class="content no-sidebar"><p>{QUOTE}</div><div class="box sidebar">Links</div>') == QUOTE
    comments = f'<div class="comments"><article>{QUOTE}</article></div>'
    story = f"<article><p>{QUOTE}</p><p>{QUOTE}</p></article>"
    assert text(f'<div class="sidebar">{story}</div>{comments}') == f"{QUOTE}\n\n{QUOTE}"
    for name in "ad-slot", "site-footer", "related-posts", "cookie_banner", "nav__item":
        assert text(f'<p>{QUOTE}</p><div class="{name}">Other</div>') == QUOTE


def test_story_beside_teasers_in_articles():
    teaser = '<article><h3><a href="/{n}">Another report {n}</a></h3><p>Read on.</p></article>'
    story = f"<div><p>{QUOTE}</p><p>So it was.</p></div>"
    page = story + "".join(teaser.format(n=n) for n in range(5))
    assert s.main_text(s.parse(page), set()) == f"{QUOTE}\n\nSo it was."
    short = "<article><p>All trains run again since this morning.</p></article><div><a href='/'>Start</a> Imprint</div>"
    assert s.main_text(s.parse(short), set()) == "All trains run again since this morning."


def test_form_around_the_page_and_broken_attributes():
    def text(page):
        return s.main_text(s.parse(page), set())

    assert text(f"<body><form action='/'><div><p>{QUOTE}</p></div><input value=x></form>") == QUOTE
    assert text(f"<article><p>{QUOTE}</p><form>Write to us: <input></form></article>") == QUOTE
    assert text(f"<article><p title=it's>{QUOTE}</p><p class='x' title = \"a>b\">it's</p></article>") == f"{QUOTE}\n\nit's"
    assert text(f'<article><p>{QUOTE}</p><p class="notice">{QUOTE}</p><div class="notice">Closed</div></article>') == f"{QUOTE}\n\n{QUOTE}"
    for name in "comments-section", "reader-comments", "header", "site-header", "ad-container":
        assert text(f'<div><p>{QUOTE}</p></div><div class="{name}"><p>Other</p></div>') == QUOTE
    comment = f'<article class="comment"><p>{QUOTE * 3}</p></article>'
    assert text(f"<div><p>{QUOTE}</p></div>{comment}") == QUOTE
    assert text(f'<div><p>{QUOTE}</p></div><div class="comments">{comment.replace("comment", "entry")}</div>') == QUOTE


def test_near_copies_of_an_article_keep_their_text(spark):
    page = "<body><article><h1>{n} rivers</h1><p>{quote}</p><p>{story} Again and again.</p></article></body>"
    assert texts(spark, [page.format(n=n, quote=QUOTE, story=STORY.format(n=1)) for n in range(10)])[4].count(QUOTE) == 1


def test_broken_pages_take_no_time():
    for page in ("<a " * 300_000, "</b>" * 200_000, "<div>" * 50_000 + "</p>" * 50_000, "<!x" * 300_000, "<a b='" * 100_000, "<b>" * 50_000 + "<hr>" * 50_000):
        begun = time.process_time()
        s.main_text(s.parse(page), set())
        assert time.process_time() - begun < 10, page[:10]
