"""Extract the main text of web pages using wrapper induction.

Each page is aligned with an exemplar page from its host using simple tree matching, and Spark counts how many
pages contain each exemplar block at the same position. The constant blocks and their ancestor elements form the
host's template. During extraction, a page is aligned with that template and the unmatched blocks are its
variable content. Ads and comments also vary, so elements that the markup identifies as boilerplate are removed,
and the text is taken from the region containing the article.

A host may have several layouts, identified by their top-level tag paths. In that case each layout also gets its
own exemplar and template, regardless of its share of the host's pages. A page is aligned with both templates,
so host-wide boilerplate is removed even from a page with a unique layout.

A host's pages are never collected in one place, so the input may be arbitrarily skewed by host. Input rows must
have `url` and `html` columns.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.llm.batches import Columns, with_computed_columns
from coachyard.llm.columns import pack_passthrough_columns
from coachyard.llm.dom import Node, parse_containers, parse_page
from coachyard.llm.scratch import store, materialize_result
from coachyard.llm.tree_matching import align_blocks, prune_tree

# Minimum support (page count, fraction of the host's or layout's pages) for a block to count as constant.
# Articles can share lines by chance, so blocks inside an article element have higher thresholds.
CONSTANT_SUPPORT = (2, 0.5)
CONSTANT_SUPPORT_IN_ARTICLE = (5, 0.9)

_DUPLICATE_RATIO = 0.8
_REGION_RATIO = 0.7
_LAYOUT_TAGS = frozenset(
    ("center", "div", "form", "section", "table", "tbody", "td", "tr")
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_GROUP_KEYS = ["host", "layout"]
_HOST_WIDE_LAYOUT = 0


def induce_templates(pages: DataFrame) -> DataFrame:
    """Return a JSON `template` for each `host` and `layout` with constant blocks. Layout 0 covers the whole host.

    Pages without a host are ignored, as are duplicates of the exemplar, which would make its article look constant.
    """
    pages_with_host = pages.select(_extract_host().alias("host"), "html").filter(
        "host != '' AND html != ''"
    )
    grouped_pages = _with_layout(pages_with_host).withColumn(
        "layout", F.explode(F.array(F.lit(_HOST_WIDE_LAYOUT), "layout"))
    )

    def compute_templates() -> DataFrame:
        exemplars = store(
            _map_pages(
                _select_exemplars(grouped_pages),
                _compute_outlines,
                "outline string, in_article array<boolean>",
            )
        )
        votes = _map_pages(
            grouped_pages.join(exemplars.drop("in_article"), _GROUP_KEYS),
            _find_repeated_blocks,
            "blocks array<int>",
            "outline",
        )
        # Sentinel block -1 counts all voting pages. Add 1 to both page and block counts to include the exemplar.
        support = votes.select(
            *_GROUP_KEYS, F.explode(F.array_prepend("blocks", -1)).alias("block")
        )
        support = (
            support.groupBy(*_GROUP_KEYS, "block")
            .agg((F.count("*") + 1).alias("pages"))
            .groupBy(_GROUP_KEYS)
            .agg(
                F.max("pages").alias("group_pages"),
                F.collect_list(F.struct("block", "pages")).alias("support"),
            )
        )
        constants = support.join(exemplars, _GROUP_KEYS).withColumn(
            "constants", F.filter("support", _is_constant)["block"]
        )
        constants = constants.filter(F.size("constants") > 0).select(
            *_GROUP_KEYS, "outline", "constants"
        )
        return with_computed_columns(
            constants,
            _build_templates,
            "template string",
            drop=["outline", "constants"],
            sized_by="outline",
        )

    return materialize_result(pages.sparkSession, compute_templates)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return every row with `html` replaced by the article `text`, overwriting any existing `text` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    `templates` is the output of `induce_templates` and is induced from `pages` by default. If a page's host is null
    or has no template, all its blocks count as variable content. Null html yields empty text, and duplicate rows
    yield identical text.
    """
    templates = induce_templates(pages) if templates is None else templates
    rows = pages.select(
        pack_passthrough_columns(pages, ("html", "text")),
        _extract_host().alias("host"),
        "html",
    )
    is_host_wide = F.col("layout") == _HOST_WIDE_LAYOUT
    rows = _with_layout(rows).join(templates.filter(~is_host_wide), _GROUP_KEYS, "left")
    rows = rows.join(
        templates.filter(is_host_wide).select(
            "host", F.col("template").alias("host_template")
        ),
        "host",
        "left",
    )
    return _map_pages(
        rows, _extract_main_text_batch, "text string", "template", "host_template"
    ).select("row.*", "text")


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(
            "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def _map_pages(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
    *drop_columns: str,
) -> DataFrame:
    return with_computed_columns(
        rows, compute, added_schema, drop=["html", *drop_columns], sized_by="html"
    )


def _with_layout(rows: DataFrame) -> DataFrame:
    return with_computed_columns(
        rows, _compute_layout_signatures, "layout string", sized_by="html"
    ).withColumn("layout", F.xxhash64("layout"))


def _compute_layout_signatures(batch: pa.RecordBatch) -> Columns:
    trees = (
        _remove_boilerplate(parse_containers(markup))
        for markup in batch["html"].to_pylist()
    )
    return [["\n".join(sorted(_get_layout_paths(tree))) for tree in trees]]


def _get_layout_paths(container: Node, levels: int = 2) -> set[str]:
    """Return the label paths through the first `levels` branching levels, stopping at article elements."""
    if not levels or not container.children or container.tag == "article":
        return {container.label}
    levels -= len(container.children) > 1
    return {
        f"{container.label} {path}"
        for child in container.children
        for path in _get_layout_paths(child, levels)
    }


def _select_exemplars(grouped_pages: DataFrame) -> DataFrame:
    """Select the page closest to each group's mean log size, as it is unlikely to be an error or archive page."""
    sized_pages = grouped_pages.withColumn(
        "size", F.round(F.log2(F.octet_length("html")) * 1000).cast("long")
    )
    group_stats = store(
        sized_pages.groupBy(_GROUP_KEYS).agg(
            F.expr("sum(size) DIV count(*) AS typical"), F.count("*").alias("pages")
        )
    )
    is_host_wide = F.col("layout") == _HOST_WIDE_LAYOUT
    group_stats = group_stats.join(
        group_stats.filter(is_host_wide).select(
            "host", F.col("pages").alias("host_pages")
        ),
        "host",
    )
    # Skip single-page layouts (nothing to compare) and a host's only layout (it would duplicate the host template).
    group_stats = group_stats.filter(
        is_host_wide | F.expr("pages > 1 AND pages < host_pages")
    )
    typical_sizes = store(group_stats.select(*_GROUP_KEYS, "typical"))
    sort_key = F.struct(F.abs(F.col("size") - F.col("typical")), F.xxhash64("html"))
    return (
        sized_pages.join(typical_sizes, _GROUP_KEYS)
        .groupBy(_GROUP_KEYS)
        .agg(F.min_by("html", sort_key).alias("html"))
    )


def _is_constant(support: Column) -> Column:
    def has_min_support(min_pages: int, min_fraction: float) -> Column:
        return (support["pages"] >= min_pages) & (
            support["pages"] >= min_fraction * F.col("group_pages")
        )

    in_article = F.get("in_article", support["block"])
    return F.when(in_article, has_min_support(*CONSTANT_SUPPORT_IN_ARTICLE)).when(
        ~in_article, has_min_support(*CONSTANT_SUPPORT)
    )


def _compute_outlines(batch: pa.RecordBatch) -> Columns:
    outlines, in_article_flags = [], []
    for tree in _parse_trees(batch):
        article_blocks = _get_article_blocks(tree)
        outlines.append(_to_json(tree))
        in_article_flags.append([block in article_blocks for block in tree.blocks()])
    return [outlines, in_article_flags]


def _find_repeated_blocks(batch: pa.RecordBatch) -> Columns:
    """Return the indices of the exemplar blocks repeated on each page, or null for a duplicate of the exemplar."""
    votes = []
    exemplars = map(cache(_from_json), batch["outline"].to_pylist())
    for tree, exemplar, layout in zip(
        _parse_trees(batch), exemplars, batch["layout"].to_pylist()
    ):
        repeated = {block for block, _ in align_blocks(exemplar, tree)}
        block_indices = (
            [
                index
                for index, block in enumerate(exemplar.blocks())
                if block in repeated
            ]
            if repeated
            else []
        )
        is_duplicate = (
            _is_duplicate if layout == _HOST_WIDE_LAYOUT else _is_near_duplicate
        )
        votes.append(
            None if repeated and is_duplicate(exemplar, repeated) else block_indices
        )
    return [votes]


def _is_duplicate(exemplar: Node, repeated: set[Node]) -> bool:
    """Return whether a page repeats most of the exemplar's article element, or all its text if it has no article."""
    if article_blocks := _get_article_blocks(exemplar):
        return sum(
            map(_text_length, article_blocks & repeated)
        ) > _DUPLICATE_RATIO * sum(map(_text_length, article_blocks))
    return all(block in repeated for block in exemplar.blocks())


def _is_near_duplicate(exemplar: Node, repeated: set[Node]) -> bool:
    """Return whether a page is a duplicate or, with no article element, repeats all headings and most of the text.

    A layout may contain only versions of one article, with no other pages to lower the support for its text.
    """
    heading_blocks = {
        block
        for tag in _HEADING_TAGS
        for heading in _find_outermost(exemplar, tag)
        for block in heading.blocks()
    }
    if _get_article_blocks(exemplar) or not heading_blocks:
        return _is_duplicate(exemplar, repeated)
    return heading_blocks <= repeated and sum(
        map(_text_length, repeated)
    ) > _DUPLICATE_RATIO * _text_length(exemplar)


def _get_article_blocks(tree: Node) -> set[Node]:
    return {
        block
        for article in _find_outermost(tree, "article")
        for block in article.blocks()
    }


def _build_templates(batch: pa.RecordBatch) -> Columns:
    templates = []
    for exemplar, constant_indices in zip(
        map(_from_json, batch["outline"].to_pylist()), batch["constants"].to_pylist()
    ):
        blocks = list(exemplar.blocks())
        templates.append(
            _to_json(
                prune_tree(
                    exemplar, {blocks[index] for index in constant_indices}.__contains__
                )
            )
        )
    return [templates]


def _extract_main_text_batch(batch: pa.RecordBatch) -> Columns:
    texts, parse_template = [], cache(_from_json)
    for tree, *serialized_templates in zip(
        _parse_trees(batch),
        batch["template"].to_pylist(),
        batch["host_template"].to_pylist(),
    ):
        templates = [
            parse_template(template) for template in serialized_templates if template
        ]
        content_tree = _remove_template_blocks(tree, templates) if templates else tree
        texts.append(
            "\n".join(
                block.label
                for region in _regions(content_tree)
                for block in region.blocks()
            )
        )
    return [texts]


def _remove_template_blocks(tree: Node, templates: list[Node]) -> Node:
    constant_blocks = {
        block for template in templates for _, block in align_blocks(template, tree)
    }
    return prune_tree(tree, lambda block: block not in constant_blocks)


def _parse_trees(batch: pa.RecordBatch) -> Iterator[Node]:
    return (
        _remove_boilerplate(parse_page(markup)) for markup in batch["html"].to_pylist()
    )


def _remove_boilerplate(node: Node) -> Node:
    content_children = (child for child in node.children if not child.is_furniture)
    node.children = [
        _remove_boilerplate(child) if child.tag else child for child in content_children
    ]
    return node


def _regions(tree: Node) -> list[Node]:
    """Find the content regions from semantic tags, falling back to the innermost container with most of the text."""
    if articles := _find_outermost(tree, "article"):
        max_length = max(map(_text_length, articles))
        if 4 * max_length >= _text_length(tree) or any(
            _find_outermost(article, "h1") for article in articles
        ):
            return [
                article
                for article in articles
                if 4 * _text_length(article) >= max_length
                or _find_outermost(article, "h1")
            ]
    if main_elements := _find_outermost(tree, "main"):
        return main_elements
    region = prune_tree(tree, lambda block: not block.is_link)
    while region.children:
        container = max(region.children, key=_text_length)
        if container.tag not in _LAYOUT_TAGS or _text_length(
            container
        ) < _REGION_RATIO * _text_length(region):
            break
        # Stop if descending into the container would drop sibling paragraphs or the only headline.
        drops_headline = _find_outermost(region, "h1") and not _find_outermost(
            container, "h1"
        )
        if drops_headline or any(child.tag == "p" for child in region.children):
            break
        region = container
    return [region]


def _find_outermost(node: Node, tag: str) -> list[Node]:
    return (
        [node]
        if node.tag == tag
        else [
            element
            for child in node.children
            for element in _find_outermost(child, tag)
        ]
    )


def _text_length(node: Node) -> int:
    return sum(len(block.label) for block in node.blocks())


def _to_json(tree: Node) -> str:
    """Serialize a tree to JSON, encoding elements as `[label, *children]` and blocks as their text."""
    return json.dumps(
        tree,
        default=lambda node: [node.label, *node.children] if node.tag else node.label,
    )


def _from_json(text: str) -> Node:
    def build_node(value: list | str) -> Node:
        if isinstance(value, str):
            return Node("", value)
        element = Node(value[0].partition(".")[0], value[0])
        element.children = [build_node(child) for child in value[1:]]
        return element

    return build_node(json.loads(text))
