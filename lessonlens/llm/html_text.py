"""Extract the main text of web pages using line-block text density.

Once markup is stripped, an article is a run of long, closely spaced lines, while menus and widgets
are links or short lines separated by blank ones. Density is the sum of text lengths over a sliding
window of lines. The article starts where density rises from zero toward its first peak and ends
where density drops back to zero after the last peak.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.html_lines import Line, extract_lines
from lessonlens.llm.tables import pack_rows, unpack_rows
from lessonlens.llm.texts import map_slices, text_or_empty

# Weight of a character outside the article or main content, on pages that declare one.
_OUTSIDE_WEIGHT = 0.05

_SLICE_BYTES = 4 << 20


def extract_main_text(
    pages: DataFrame, *, window: int = 3, surge: float = 0.5
) -> DataFrame:
    """Add ``text``, the article extracted from each page's ``html``, and its length ``n_chars``.

    ``window`` is the sliding window size in lines. ``surge`` is the peak threshold as a fraction of
    the page's maximum density, so both short and long articles are detected. HTML entities are
    decoded, whitespace is collapsed, and blocks are joined with a single space.

    Each row is processed independently, without a shuffle, so duplicate rows are preserved. A null
    or empty page, or one without an article, produces an empty string. Existing ``text`` and
    ``n_chars`` columns are replaced; all other columns are preserved.
    """
    if window < 1 or not 0 < surge <= 1:
        raise ValueError("window must be positive, and surge above 0 and at most 1")

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html, window, surge) for html in batch.to_pylist()],
            pa.string(),
        )

    text = map_slices(
        extract_batch, text_or_empty("html"), "string", limit=_SLICE_BYTES
    )
    extracted = pack_rows(pages, text=text)
    return unpack_rows(
        extracted, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def extract_article(html: str, window: int = 3, surge: float = 0.5) -> str:
    """Extract the article text from a single page."""
    lines = extract_lines(html)
    if not any(line.plain_chars for line in lines):
        return ""

    weights = _line_weights(lines)
    line_numbers = _line_numbers(lines, window)
    lengths = np.zeros(line_numbers[-1] + 1)
    lengths[line_numbers] = weights
    density = np.convolve(
        lengths, np.ones(window)
    )  # density[n] covers the window ending at line n

    rising_edges, falling_edges = (
        np.flatnonzero(np.diff(density > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    peak_indices = np.flatnonzero(
        np.maximum.reduceat(density, rising_edges) >= surge * density.max()
    )
    starts = np.searchsorted(line_numbers, rising_edges)
    stops = np.searchsorted(line_numbers, falling_edges - window + 1)
    runs = [lines[start:stop] for start, stop in zip(starts, stops)]
    main_index = max(
        peak_indices, key=lambda index: weights[starts[index] : stops[index]].sum()
    )
    return " ".join(
        line.text for line in _select_article_lines(runs, peak_indices, main_index)
    )


def _select_article_lines(
    runs: Sequence[Sequence[Line]], peak_indices: Sequence[int], main_index: int
) -> Iterator[Line]:
    """Return the lines from the article's first run through its last.

    Reader comments can also produce density peaks, but their container differs in depth or classes
    from that of the run at ``main_index``. An image or a list of links can drop the density to zero
    below the headline or within a single element.
    """
    contexts = [max(run, key=lambda line: line.plain_chars).place for run in runs]
    containers = [(context.depth, context.classes) for context in contexts]
    selected = [
        index for index in peak_indices if containers[index] == containers[main_index]
    ]
    scopes = {contexts[index].scope for index in selected} - {0}
    selected += [
        index for index, context in enumerate(contexts) if context.scope in scopes
    ]
    first, last = min(selected), max(selected)
    headlines = [
        index for index in range(last + 1) if any(map(_is_headline, runs[index]))
    ]
    if headlines and (headlines[-1] == first - 1 or headlines[-1] in peak_indices):
        first = min(first, headlines[-1])
    return chain.from_iterable(runs[first : last + 1])


def _is_headline(line: Line) -> bool:
    return line.tag == "h1" and line.plain_chars > 0


def _line_weights(lines: Sequence[Line]) -> np.ndarray:
    """What each line adds to the sums. Links add nothing, but a linked headline is not blank."""
    weights = np.array([line.plain_chars or line.tag == "h1" for line in lines], float)
    for content_mask in zip(
        *((line.place.article > 0, line.place.in_content) for line in lines)
    ):
        if any(content_mask):
            return np.where(content_mask, weights, weights * _OUTSIDE_WEIGHT)
    return weights


def _line_numbers(lines: Sequence[Line], window: int) -> np.ndarray:
    """Number the lines, counting blanks and padding article boundaries with ``window`` blanks."""
    blanks = np.array([line.blanks for line in lines])
    blanks[np.diff([line.place.article for line in lines], prepend=0) != 0] = window
    return np.cumsum(np.minimum(blanks, window) + 1) - 1
