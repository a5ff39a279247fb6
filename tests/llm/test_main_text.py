"""Test main text extraction on synthetic HTML pages with various layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.building import generate_text, add_conflicting_columns
from tillroll.llm.main_text import extract_main_text, main_text
from tillroll.runtime.frames import create_arrow_dataframe

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 40),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in generate_text("menu", 30).split()
    )
    + "</ul>"
)
NOISE = generate_text("noise", 15)
LONG_NOISE = generate_text("remark", 400)
FLAT_HTML = "<br>".join(BLOCKS)

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>{NOISE}</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header>{NOISE}</header><nav>{MENU}</nav><!-- {NOISE} --><div>{LONG_NOISE}</div><article>{ARTICLE}</article>
        <aside>{LONG_NOISE}</aside><form>{NOISE}<input></form><footer>{NOISE}""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">{NOISE}</div><div class="post tag-cookies">{ARTICLE}
        <div class="ad-slot">{NOISE}</div></div><div id="comments"><p>{LONG_NOISE}<p>{LONG_NOISE}</div>""",
    "nameless": f"<div>{MENU}</div><div>{NOISE}</div><div>{ARTICLE}</div><div><p>{NOISE}<p>{NOISE}</div><p>{NOISE}",
    "table": f"<table><tr><td>{MENU}<td>{FLAT_HTML}<td>{NOISE}<br>{NOISE}<tr><td>{NOISE}</table>",
    "flat": f"Home<br>{MENU}{FLAT_HTML}{MENU}Imprint",
    "wrapped paragraphs": f"{MENU}<div>{''.join(f'<div><p>{block}</p></div>' for block in BLOCKS)}</div><p>{NOISE}",
    "headline apart": f"{MENU}<div><h1>{BLOCKS[0]}</h1><div><p>{'<p>'.join(BLOCKS[1:])}</div></div><p>{NOISE}",
    "interrupted": f"<div>{ARTICLE.replace('<p>Short', MENU + '<p>Short')}</div><div><p>{NOISE}<p>{NOISE}</div>",
    "teasers": f"<div>{ARTICLE}</div><article>{NOISE}</article><article>{NOISE}</article>",
    "own header": f"<article>{ARTICLE.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    "named own header": f"""<header><h1>{NOISE}</h1></header><div><header class="entry-header"><h1>{BLOCKS[0]}</h1>
        </header><p>{"<p>".join(BLOCKS[1:])}</div>""",
    "one large form": f"<form><div>{MENU}</div><div>{ARTICLE}</div><div id=footer>{NOISE}</div></form><p>{NOISE}",
    "misleading wrappers": f"""<div class="page sticky-header"><div class="sidebar-right"><div class="side">{NOISE}
        </div><article class="comments-open">{ARTICLE}<div class="comment">{LONG_NOISE}</div></article></div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_regardless_of_indentation(layout):
    assert main_text(LAYOUTS[layout]) == " ".join(BLOCKS)
    assert main_text(LAYOUTS[layout].replace("><", ">\n\n\n\n  <")) == " ".join(BLOCKS)


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><p>a &amp;lt; b&#33; &copy;\n\t<b>bo</b>ld<p>next<br>line</article>",
            "a &lt; b! © bold next line",
        ),
        ("<article><p>a<p>b<p>c<p>d<p><a href='>'>link</a></article>", "a b c d link"),
        (
            "<article><p class=notice>gone<p>1 < 2<span hidden>gone</span></div></article>",
            "1 < 2",
        ),
        (
            "<pre>x = 1 <span class=comment># one</span></pre><span class=comment>gone</span>",
            "x = 1 # one",
        ),
        (
            f"<div id=header><h1>A site</h1>{NOISE}</div><div id=comments>{LONG_NOISE}</div>",
            "",
        ),
        (
            f"<div id=header><h1>A site</h1>{LONG_NOISE}</div><article>Brief.</article>",
            "Brief.",
        ),
        (f"<div hidden>{ARTICLE}</div>", ""),
        ("plain words &amp", "plain words &"),
        ("<p>cut <![odd]>off<a href='http://", "cut off"),
        (f"<nav>{NOISE}</nav><script>never closed", ""),
        (f"<p>&#{'9' * 5_000};", "\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(html, text):
    assert main_text(html) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<div>|</div>|<p>|<article>|</a>|<a>|<![|<!--|<|&|x ".split("|")
        )
    )
)
def test_tag_soup_never_raises(parts):
    text = main_text("".join(parts))
    assert text == " ".join(text.split())


def test_handles_nulls_long_pages_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    long_html = "<article>" + "<div><b>😀" * 50_000
    pages_df = create_arrow_dataframe(
        spark,
        [(1, "<p>a"), (1, "<p>a"), (None, long_html), (2, None), (3, "")],
        "page_id INT, html STRING",
    )
    extracted_df = extract_main_text(
        add_conflicting_columns(pages_df, "text", "n_chars")
    )
    expected = [
        (None, " ".join("😀" * 50_000), 99_999),
        (1, "a", 1),
        (1, "a", 1),
        (2, "", 0),
        (3, "", 0),
    ]
    assert collect_sorted_rows(extracted_df, "page_id", "text", "n_chars") == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []
