"""Extract content from stored web pages. All transformations are row-wise, with no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions import markup, urls


def extract_absolute_links(html_col: str, url_col: str) -> Column:
    """Return a page's links as absolute URLs, preserving order and duplicates."""
    return F.transform(
        markup.link_addresses(html_col),
        lambda link: urls.resolve_url(F.col(url_col), link),
    )


def extract_http_links(html_col: str, url_col: str) -> Column:
    """Return only the HTTP and HTTPS URLs from ``extract_absolute_links``."""
    return F.filter(extract_absolute_links(html_col, url_col), urls.is_web_address)


def extract_pages(df: DataFrame, html_col: str, url_col: str) -> DataFrame:
    """Replace ``html_col`` with ``title``, ``body_text`` and ``links``. Unused ones are pruned."""
    content_cols = {
        "title": markup.page_title(html_col),
        "body_text": markup.page_text(html_col),
        "links": extract_http_links(html_col, url_col),
    }
    return df.withColumns(content_cols).drop(html_col)


def extract_table_rows(
    df: DataFrame,
    html_col: str,
    table_class: str,
    cell_cols: Sequence[str],
    position_col: str,
) -> DataFrame:
    """Explode each page into the rows of its tables with the class ``table_class``.

    Rows are numbered from 0 in ``position_col``. Only rows with exactly one ``td`` per name in
    ``cell_cols`` are kept, which excludes headers and footnotes.
    """
    rows = F.filter(
        markup.table_rows(html_col, table_class),
        lambda row: F.size(row) == len(cell_cols),
    )
    cell_texts = F.transform(rows, lambda row: F.transform(row, markup.cell_text))
    may_have_table = F.col(html_col).contains(table_class)
    return (
        df.select(
            "*",
            F.posexplode(F.when(may_have_table, cell_texts)).alias(
                position_col, "_cells"
            ),
        )
        .withColumns({name: F.col("_cells")[i] for i, name in enumerate(cell_cols)})
        .drop(html_col, "_cells")
    )
