"""Main-text extraction from web pages by minimum-cut labelling (Greig et al. 1989).

A logistic classifier scores each block with its log odds of being content. The score sets the capacity of the
block's edge from the source (content) or to the sink (boilerplate). Smoothness edges connect blocks that are
neighbours on the page or in the DOM, so a low-confidence block takes the label of its neighbours. The minimum cut
is the lowest-cost labelling of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from fundloom.llm.corpus import in_sample
from fundloom.llm.html_blocks import Block, extract_block_features, split_blocks
from fundloom.llm.logistic import fit_logistic

# Feature weights, as log odds of content. Markup weights are fixed; shape weights are the prior for training.
MARKUP_WEIGHTS = {
    "marked_boilerplate": -20.0,
    "marked_content": 3.0,
    "beside_content": -3.0,
}
SHAPE_WEIGHTS = {
    "bias": -4.5,
    "in_main_container": 2.5,
    "length": 1.5,
    "link_share": -9.0,
    "sentence": 0.5,
    "headline": 2.5,
    "legal_wording": -3.0,
}
# Penalties for labelling two blocks differently: one for adjacent siblings, one for siblings adjacent or not.
ADJACENCY_COST = 0.8
SIBLING_COST = 0.4

_HTML = "make_valid_utf8(coalesce(string(html), '')) AS html"
_CAPACITY_SCALE = 100
# Blocks from the same site are correlated, so the effective sample size is far below the row count.
_EFFECTIVE_BLOCKS = 50


def extract_main_text(
    pages: DataFrame, shape_weights: Mapping[str, float] = SHAPE_WEIGHTS
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and `n_chars`, without a shuffle.

    Character references are decoded, whitespace and `<br>` within a block collapse to one space, and blocks are
    joined by newlines. A null, empty or all-boilerplate page produces an empty string.
    """
    weights = {**MARKUP_WEIGHTS, **shape_weights}

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                (extract_page_text(html.as_py(), weights) for html in batch["html"]),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", _HTML
    )
    text_df = html_df.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return text_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 2000
) -> dict[str, float]:
    """Fit the shape weights on a deterministic sample of about `sample_pages` pages.

    Labels come from pages with explicit content and boilerplate markup. The fitted weights help classify pages
    without it.
    """
    schema = pa.schema(
        {"label": pa.float64(), **dict.fromkeys(SHAPE_WEIGHTS, pa.float64())}
    )

    def extract_labelled_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {
                    "label": float(features["marked_content"]),
                    **{name: float(features[name]) for name in SHAPE_WEIGHTS},
                }
                for html in batch["html"]
                for features in extract_block_features(*split_blocks(html.as_py()))
                if features["marked_content"] or features["marked_boilerplate"]
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    sample_df = pages.where(
        in_sample("page_id, url", f"{sample_pages} / {max(pages.count(), 1)}")
    ).selectExpr(_HTML)
    training_df = sample_df.mapInArrow(
        extract_labelled_blocks, ", ".join(f"{name} double" for name in schema.names)
    )
    return fit_logistic(training_df, SHAPE_WEIGHTS, _EFFECTIVE_BLOCKS)


def extract_page_text(html: str, weights: Mapping[str, float]) -> str:
    """Return the text of one page's content blocks, joined by newlines."""
    blocks, elements = split_blocks(html)
    terminal_capacities = [
        round(
            _CAPACITY_SCALE
            * sum(weights[name] * value for name, value in features.items())
        )
        for features in extract_block_features(blocks, elements)
    ]
    edges = (
        (a, b, round(_CAPACITY_SCALE * cost))
        for a, b, cost in _build_smoothness_edges(blocks)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(
            blocks, min_cut_source_side(terminal_capacities, edges)
        )
        if is_content
    )


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest source side of a minimum cut, computed with augmenting paths.

    A positive terminal capacity is an edge from the source, and a negative one is an edge to the sink. `edges` are
    undirected. If a search cannot reach the sink, the nodes it visited are on the source side and are not searched
    again.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for end in queue:
                if supply[end] < 0:
                    break
                for neighbour, capacity in residual[end].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = end
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges to each block's predecessor, weighted by inverse tree distance, and to its previous sibling."""
    last_child_by_parent = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, ADJACENCY_COST * 2 / max(block.steps, 2)
        if block.element.boilerplate:
            continue
        if block.element.parent in last_child_by_parent:
            yield last_child_by_parent[block.element.parent], index, SIBLING_COST
        last_child_by_parent[block.element.parent] = index
