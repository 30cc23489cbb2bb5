"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han).

Main content has a high text-to-tag ratio. Ratios are smoothed across neighbouring lines, and the
lines are clustered into dense and sparse. Regions that contain a dense line are kept in full, which
preserves an article's headings and short paragraphs. Pages are independent, so the job runs in a
single pass without a shuffle.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.llm.html_lines import WHOLE_PAGE, Line, parse_lines
from martwright.llm.tasks import Columns, map_chunks

SMOOTHING_LINES = 1.0


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each page (page_id, url, html).

    Removes menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    user comments. Character references are decoded, whitespace is collapsed, and blocks are joined
    with a single space. `smoothing` is the Gaussian kernel's standard deviation in lines.

    Pages that are null, empty or have no content yield an empty string. Long and malformed pages
    are parsed in full. Every input row produces one output row, including duplicates and rows with
    a null id or URL.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = [main_text(html or "", smoothing) for html in chunk["html"].to_pylist()]
        return chunk["page_id"], chunk["url"], texts

    typed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    return map_chunks(
        typed_pages, extract_chunk, "page_id long, url string, text string", "html"
    )


def main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main text of a single page."""
    lines = _mark_menus_as_markup(parse_lines(html))
    max_priority = max((line.standing for line in lines if line.text), default=None)
    if max_priority is None:
        return ""
    # If the page has an article or main element, treat text outside it as markup.
    char_counts = np.array(
        [len(line.text) * (line.standing == max_priority) for line in lines]
    )
    ratios = char_counts / np.maximum([line.tags for line in lines], 1)
    # Use a log scale so that one very long paragraph does not make all the others look sparse.
    smoothed = _gaussian_smooth(np.log1p(ratios), smoothing) * (ratios > 0)
    dense_mask = smoothed > _cluster_threshold(smoothed)
    content_regions = {
        line.region for line, is_dense in zip(lines, dense_mask) if is_dense
    }
    return " ".join(
        line.text for line in lines if line.text and line.region in content_regions
    )


def _mark_menus_as_markup(lines: list[Line]) -> list[Line]:
    """Clear the text of lines and regions that are mostly links, unless in an article or main."""
    link_excess: Counter[int] = Counter()
    for line in lines:
        link_excess[line.region] += 2 * line.link_chars - len(line.text)

    def is_menu(line: Line) -> bool:
        in_link_region = line.region != WHOLE_PAGE and link_excess[line.region] > 0
        return not line.standing and (
            in_link_region or 2 * line.link_chars > len(line.text)
        )

    return [line._replace(text="") if is_menu(line) else line for line in lines]


def _gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary of the optimal 2-means clustering with one centroid fixed at zero."""
    sizes = np.arange(1, len(values) + 1)
    centroids = np.cumsum(np.sort(values)[::-1]) / sizes
    return centroids[np.argmax(sizes * centroids**2)] / 2
