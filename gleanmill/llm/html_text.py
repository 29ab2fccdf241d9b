"""Layout-aware text extraction from web pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.llm.html_layout import MAX_PADDING, render
from gleanmill.llm.html_tree import parse_html
from gleanmill.llm.words import sanitize_text


def render_pages(
    pages_df: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Extract all visible text from each page into ``text_col``, without a shuffle.

    Block elements start new lines, and blank lines separate paragraphs and headings. List items get
    indented bullets or numbers, table cells are aligned in columns, and preformatted text keeps its
    whitespace. Scripts, styles and the title are excluded, as is content hidden by attributes,
    inline styles or simple rules in embedded style sheets. External style sheets are not fetched.

    Alignment and indentation are preserved at any width and depth. If a page would need more than
    ``max_padding`` spaces of padding, each gap is reduced to a single space and no text is lost.

    Null or empty HTML produces an empty string. All rows and columns are preserved, except that an
    existing ``text_col`` is overwritten. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract_visible_text(batch: pa.Array) -> pa.Array:
        texts = (render(parse_html(page.as_py()), max_padding) for page in batch)
        return pa.array(texts, pa.string(), size=len(batch))

    return pages_df.withColumn(text_col, extract_visible_text(sanitize_text(html_col)))
