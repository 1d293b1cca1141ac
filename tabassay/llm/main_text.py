"""Extract the main text of web pages using line-block text density.

Once markup is stripped, the amount of text in a sliding window of lines rises sharply where an article begins and
drops to zero where it ends. Boilerplate such as menus, teasers and notices produces only small peaks. Pages are
processed independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tabassay.llm.batches import text_or_empty
from tabassay.llm.html_lines import Line, extract_lines


@dataclass(frozen=True)
class LineBlockSettings:
    """Settings for main text extraction over a sliding window of `window` lines.

    The density threshold is `surge_share` times the page's peak density. It is relative so that very short articles
    are found too. Lines that are mostly links have zero weight. If a page marks up an article or main section, the
    lengths of lines outside it are scaled by `outside_weight`.
    """

    window: int = 3
    surge_share: float = 0.5
    outside_weight: float = 0.02

    def extract(self, html: str) -> str:
        """Return the lines of every run of non-zero density that reaches the threshold, joined by single spaces."""
        lines = extract_lines(html, self.window)
        lengths = self._lengths(lines)
        density = self.profile(lengths)
        threshold = self.surge_share * max(density, default=0)
        main_lines = []
        for has_text, indices in groupby(
            range(len(lines)), key=lambda i: density[i] > 0
        ):
            run = list(indices)
            if has_text and any(density[i] >= threshold for i in run):
                last = next(i for i in reversed(run) if lengths[i])
                main_lines += [
                    line.text for line in lines[run[0] : last + 1] if line.text
                ]
        return " ".join(main_lines)

    def profile(self, lengths: list[float]) -> list[float]:
        """Return the text density: the rolling sum of `lengths` over the window ending at each line."""
        prefix_sums = list(accumulate(lengths, initial=0))
        return [
            prefix_sums[end] - prefix_sums[max(end - self.window, 0)]
            for end in range(1, len(prefix_sums))
        ]

    def _lengths(self, lines: list[Line]) -> list[float]:
        max_depth = max((line.depth for line in lines), default=0)

        def weighted_length(line: Line) -> float:
            if line.depth < 2 and 2 * line.link_chars > len(line.text):
                return 0
            return len(line.text) * (
                1 if line.depth == max_depth else self.outside_weight
            )

        return [weighted_length(line) for line in lines]


def extract_main_text(
    html: str = "html", settings: LineBlockSettings = LineBlockSettings()
) -> Column:
    """Extract the main text from a column of full HTML pages. Null pages and pages without body text give "".

    Malformed markup is parsed as browsers do where possible: an end tag closes any elements left open inside it, and
    an unmatched end tag is ignored.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([settings.extract(page.as_py()) for page in pages], pa.string())

    return extract(text_or_empty(html))
