"""Main content extraction for web pages, based on text density over line blocks.

Stripping the markup leaves a sequence of lines, with blanks in place of menus, ads and layout changes.
The total length of a sliding window of lines (a block) rises sharply where body text begins and drops to
zero where it ends (Chen Xin, "General web page text extraction based on the line-block distribution
function", 2010). The text between those two points is extracted.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tillroll.llm.batches import add_columns, vectorize, utf8
from tillroll.llm.markup import Line, strip_markup

# Lines with a higher link density are treated as menu items.
_MAX_LINK_SHARE = 0.6
# Score multipliers for headlines and article elements, used when selecting the main span.
_HEADLINE_FACTOR = 4
_ARTICLE_FACTOR = 10
_BLANK_LINE = Line("", 0, -1, False, False)


def extract_main_text(
    pages: DataFrame, block_lines: int = 3, surge_chars: int = 60
) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and its length ``n_chars``, without a shuffle.

    Extracted lines are joined with a single space. A block is a window of ``block_lines`` lines. Content starts
    where a block reaches ``surge_chars`` characters, or the page's maximum block length if that is smaller.

    Existing columns with the same names are replaced. Null, empty and boilerplate-only pages produce empty text,
    and malformed HTML is parsed on a best-effort basis. Ties between spans go to the first.
    Only ``html`` is read, so duplicate rows get the same text. Empty input returns no rows.
    """
    if block_lines < 1 or surge_chars < 1:
        raise ValueError("A block needs a line, and a surge a character")

    def extract(html: bytes) -> tuple[str, int]:
        text = main_text(html.decode(errors="replace"), block_lines, surge_chars)
        return text, len(text)

    return add_columns(
        pages, "text STRING, n_chars BIGINT", lambda: vectorize(extract), utf8("html")
    )


def main_text(html: str, block_lines: int = 3, surge_chars: int = 60) -> str:
    """Extract the main text of a single page.

    The main span is the longest, with extra weight for headlines and articles. Images and ads may split the
    content, so the result runs from the first to the last span in the same layout container (``frame``).
    """
    lines = list(_normalize_layout(strip_markup(html), block_lines))
    # Headlines and lines inside an article element count as body text regardless of length.
    lengths = [
        len(line.text) + surge_chars * (line.in_article or line.is_headline)
        for line in lines
    ]
    spans = list(_find_content_spans(lengths, block_lines, surge_chars))
    if not spans:
        return ""

    def score_span(span: slice) -> int:
        factor = (
            _HEADLINE_FACTOR if any(line.is_headline for line in lines[span]) else 1
        )
        return factor * sum(
            len(line.text) * (_ARTICLE_FACTOR if line.in_article else 1)
            for line in lines[span]
        )

    def get_frame(span: slice) -> int:
        return lines[span.stop - 1].frame

    main_frame = get_frame(max(spans, key=score_span))
    main_spans = [span for span in spans if get_frame(span) == main_frame]
    return " ".join(
        line.text
        for line in lines[main_spans[0].start : main_spans[-1].stop]
        if line.text
    )


def _normalize_layout(lines: Sequence[Line], block_lines: int) -> Iterator[Line]:
    """Blank out menu items and insert a blank block between frames, except after a headline outside an article.

    Using elements rather than source line breaks gives the same result for minified and indented pages.
    """
    prev_line = _BLANK_LINE
    for line in lines:
        if line.frame != prev_line.frame and not (
            prev_line.is_headline and not prev_line.in_article
        ):
            yield from [_BLANK_LINE] * block_lines
        is_menu_item = (
            line.link_chars > _MAX_LINK_SHARE * len(line.text) and not line.in_article
        )
        prev_line = line._replace(text="", is_headline=False) if is_menu_item else line
        yield prev_line


def _find_content_spans(
    lengths: Sequence[int], block_lines: int, surge_chars: int
) -> Iterator[slice]:
    """Yield line spans that start where the block length reaches the threshold and end where it drops to zero."""
    block_lengths = [
        sum(lengths[start : start + block_lines]) for start in range(len(lengths) + 1)
    ]
    threshold = min(surge_chars, max(block_lengths))
    span_start = None
    for index, block_length in enumerate(block_lengths):
        if span_start is None and block_length >= threshold > 0 and lengths[index]:
            span_start = index
        elif span_start is not None and block_length == 0:
            yield slice(span_start, index)
            span_start = None
