"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. A node whose layout and text are the same on all pages
is template, and one where they vary is content; entropy measures both. Ads and comments also vary,
so boilerplate hints in the markup and the amount of text in a branch are considered too. A notice
that shares a node with the article's paragraphs is detected because it appears on nearly all of
that node's pages.

The tree is a table with one row per node, built by aggregation, so no task holds a whole site in
memory. Pages with the same nodes share a layout, and each layout is pruned once.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm import tasks
from starwright.llm.branch_importance import Branch, prune
from starwright.llm.page_tree import Block, Page
from starwright.llm.urls import extract_host
from starwright.llm.words import as_bytes
from starwright.operators.joins import skew_join
from starwright.runtime import scratch

# Smoothing: content entropy assumes this many extra pages with different text, so that text shared
# by only two or three pages isn't classified as template.
_UNSEEN_PAGES = 2
# Minimum fraction and number of a node's pages that a block must appear on to count as template.
_FIXED_SHARE, _FIXED_PAGES = 0.9, 8

_NODE_TYPE = pa.struct({"key": pa.int64(), "parent": pa.int32(), "role": pa.int8()})
# A feature is a node's style if `chars` is 0, and one of its text blocks otherwise.
_FEATURE_TYPE = pa.struct(
    {name: pa.int64() for name in ("key", "value", "chars", "link_chars")}
)
_OUTLINE_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_BLOCK_TYPE = pa.struct({"node": pa.int32(), "value": pa.int64(), "text": pa.string()})
_CONTENT_TYPE = pa.struct({"layout": pa.int64(), "blocks": pa.list_(_BLOCK_TYPE)})


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _hash_block(page: Page, block: Block) -> int:
    """Hash a block's text, seeded by its node key so the same text differs between nodes."""
    return _hash(block.text, page.nodes[block.node].key)


def _parse_pages(hosts: pa.Array, markups: pa.Array) -> Iterator[tuple[int, Page]]:
    """Yield (layout hash, parsed page) pairs. A page without a host is treated as its own site."""
    for host, markup in zip(as_bytes(hosts), as_bytes(markups), strict=True):
        site = host.decode(errors="replace") or xxhash.xxh3_64_hexdigest(markup)
        page = Page(site, markup.decode("utf-8-sig", errors="replace"))
        yield _hash(str([node.key for node in page.nodes])), page


def _extract_outlines(hosts: pa.Array, markups: pa.Array) -> pa.Array:
    rows = []
    for layout, page in _parse_pages(hosts, markups):
        chars, link_chars = Counter(), Counter()
        for block in page.blocks:
            feature = page.nodes[block.node].key, _hash_block(page, block)
            chars[feature] += len(block.text)
            link_chars[feature] += block.link_chars
        style_features = [
            (node.key, ~_hash(" ".join(node.style)), 0, 0) for node in page.nodes
        ]
        text_features = [
            (*feature, size, link_chars[feature]) for feature, size in chars.items()
        ]
        nodes = [(node.key, node.parent, int(node.role)) for node in page.nodes]
        rows.append((layout, nodes, style_features + text_features))
    return pa.array(rows, _OUTLINE_TYPE)


def _extract_contents(hosts: pa.Array, markups: pa.Array) -> pa.Array:
    rows = [
        (
            layout,
            [
                (block.node, _hash_block(page, block), block.text)
                for block in page.blocks
            ],
        )
        for layout, page in _parse_pages(hosts, markups)
    ]
    return pa.array(rows, _CONTENT_TYPE)


def extract_page_outlines(pages: DataFrame) -> DataFrame:
    """Return the `layout`, `nodes` and hashed `features` of each distinct page per host."""
    outline_udf = tasks.make_arrow_udf(
        pages.sparkSession, _extract_outlines, _OUTLINE_TYPE
    )
    return pages.select(
        F.inline(F.array(outline_udf(extract_host(F.col("url")), "html")))
    ).distinct()


def _count_features(outlines: DataFrame) -> DataFrame:
    """Aggregate the page count `n` and character totals per node `key` and feature `value`."""
    by_feature = outlines.select(F.inline("features")).groupBy("key", "value")
    return by_feature.agg(
        F.count("*").alias("n"),
        *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
    )


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Return one row per node `key` of each site, with importance scores from 0 to 1.

    For a node on m pages, `style_importance` is the base-m entropy of its child sequences. A text
    block on n of those pages has entropy log n in the same base, and `content_importance` is 1
    minus the character-weighted mean of that entropy.
    """
    n = F.col("n")
    chars = F.col("chars")
    is_style = F.col("chars") == 0
    n_pages = F.sum(F.when(is_style, n))
    style_entropy = F.log(n_pages) - F.sum(F.when(is_style, n * F.log(n))) / n_pages
    text_entropy = F.sum(chars * F.log(n)) / F.greatest(F.sum(chars), F.lit(1))
    importances = {
        "style_importance": F.when(
            n_pages > 1, style_entropy / F.log(n_pages)
        ).otherwise(1.0),
        "content_importance": 1 - text_entropy / F.log(n_pages + _UNSEEN_PAGES),
    }
    return (
        _count_features(outlines)
        .groupBy("key")
        .agg(
            n_pages.alias("pages"),
            F.count_if(is_style).alias("styles"),
            *(F.round(value, 6).alias(name) for name, value in importances.items()),
            *((F.sum(name) / n_pages).alias(name) for name in ("chars", "link_chars")),
        )
    )


def _find_template_blocks(outlines: DataFrame, tree: DataFrame) -> DataFrame:
    """Return the template block hashes (`fixed`) of each node `key` whose text mostly varies.

    Template blocks appear on nearly all of a node's pages, so the list is bounded by roughly one
    page's block count. Nodes where they make up most of the text are omitted, because those pages
    are duplicates of one article.
    """
    frequent = _count_features(outlines).filter(
        (F.col("n") >= _FIXED_PAGES) & (F.col("chars") > 0)
    )
    nodes = tree.filter(F.col("pages") >= _FIXED_PAGES)
    with_totals = skew_join(
        frequent, nodes.selectExpr("key", "pages", "chars * pages as total"), ["key"]
    )
    by_node = with_totals.filter(F.col("n") >= _FIXED_SHARE * F.col("pages")).groupBy(
        "key", "total"
    )
    templates = by_node.agg(
        F.collect_list("value").alias("fixed"), F.sum("chars").alias("chars")
    )
    return templates.filter("2 * chars < total").select("key", "fixed")


def _prune_layouts(
    outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return each `layout` with a per-node `keep` mask and its template block hashes (`fixed`)."""
    layouts = outlines.select("layout", "nodes").distinct()
    nodes = layouts.select("layout", F.posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    scored = skew_join(
        nodes, tree.join(_find_template_blocks(outlines, tree), "key", "left"), ["key"]
    )
    branch = F.struct(*scored.drop("layout", "pos", "key", "fixed").columns).alias(
        "branch"
    )
    sorted_branches = F.sort_array(F.collect_list(F.struct("pos", branch)))["branch"]

    def compute_keep_masks(trees: pa.Array) -> pa.Array:
        branch_lists = ([Branch(**node) for node in tree.as_py()] for tree in trees)
        return pa.array(
            [prune(branches, min_importance) for branches in branch_lists],
            pa.list_(pa.bool_()),
        )

    keep_udf = tasks.make_arrow_udf(
        outlines.sparkSession, compute_keep_masks, pa.list_(pa.bool_())
    )
    template_blocks = F.flatten(F.collect_list("fixed"))
    trees = scored.groupBy("layout").agg(
        sorted_branches.alias("branches"), template_blocks.alias("fixed")
    )
    return trees.select("layout", keep_udf("branches").alias("keep"), "fixed")


def extract_main_text(pages: DataFrame, min_importance: float = 0.3) -> DataFrame:
    """Add or replace a `text` column with the main text extracted from each row's `html`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with a blank line. Pages are parsed in full, however long or malformed. Null or empty
    `html` yields empty text. A page whose `url` is null or has no host is scored on its own markup
    alone. Duplicate pages count once in the tree and get the same result. If two containers tie for
    the main text, both are kept. Empty input yields empty output.

    Pages are parsed twice to avoid materializing their text between steps.
    """
    spark = pages.sparkSession
    content_col, layout_col, keep_col, template_col = (
        tasks.temp_column_name() for _ in range(4)
    )
    with scratch.create_temp_folder(spark) as temp_dir:
        outlines = tasks.materialize_and_clean_shuffles(
            extract_page_outlines(pages), temp_dir
        )
        tree = tasks.materialize_and_clean_shuffles(
            build_style_tree(outlines), temp_dir
        )
        pruned = _prune_layouts(outlines, tree, min_importance)
        layouts = tasks.materialize_and_clean_shuffles(pruned).toDF(
            layout_col, keep_col, template_col
        )
    parse_udf = tasks.make_arrow_udf(spark, _extract_contents, _CONTENT_TYPE)
    parsed = tasks.with_struct_fields(
        pages,
        F.struct(parse_udf(extract_host(F.col("url")), "html").alias(content_col)),
    )
    joined = skew_join(
        parsed.withColumn(layout_col, F.col(content_col).layout),
        layouts,
        [layout_col],
        "left",
    )
    blocks = F.filter(
        F.col(content_col).blocks,
        lambda block: F.get(keep_col, block.node)
        & ~F.array_contains(template_col, block.value),
    )
    extracted = joined.withColumn("text", F.array_join(blocks.text, "\n\n"))
    return extracted.drop(content_col, layout_col, keep_col, template_col)
