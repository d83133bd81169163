"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The pages of each host are merged into one tree. Nodes with the same layout and text across pages
are part of the template; nodes that vary carry content. The merge aggregates by node rather than by
host, so a host with most of the pages does not cause data skew.
"""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from acquaint.llm.expressions import (
    ascii_lower,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from acquaint.llm.html_outline import hash_text, outline_of
from acquaint.llm.page_pruning import NodeImportance, PruningConfig, flag_boilerplate
from acquaint.llm.skew import join_results
from acquaint.llm.tasks import prepare_workers, iter_text_chunks
from acquaint.llm.urls import HOST_AND_PATH_PATTERN
from acquaint.plans.joins import fan_out
from acquaint.plans.lineage import Workspace, spool
from acquaint.plans.sizes import MeasuredTable, measure

# Occurrence kinds emitted per page and node: its presence, its child layout and each text block.
PRESENCE, STYLE, BLOCK = range(3)
OCCURRENCE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "kind": pa.int8(),
        "value": pa.int64(),
        "page": pa.int64(),
        "chars": pa.int32(),
        "host": pa.string(),
        "parent": pa.int64(),
        "label": pa.string(),
    }
)


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return one row per layout ``node`` shared by multiple ``(url, html)`` pages of a ``host``.

    Each row has the node's ``parent`` and ``label``, its number of ``pages``, the ``mean_chars`` of
    its own text, and its number of distinct child layouts (``styles``). Importance scores range
    from 0 to 1: ``presentation`` is the entropy of the styles, and ``content`` is one minus the
    mean entropy of its text blocks' distribution over pages.

    Pages that differ only in explicitly marked boilerplate are deduplicated, so that a repeated
    article is not mistaken for a template. Pages without a host or text are ignored.
    """
    prepare_workers(pages.sparkSession)
    pages_with_host = pages.select(_extract_host(), sanitize_text("html")).where(
        "host != ''"
    )
    metadata_cols = ["host", "parent", "label"]
    page_counts_df = (
        pages_with_host.mapInArrow(
            _extract_occurrences, from_arrow_schema(OCCURRENCE_SCHEMA)
        )
        .groupBy("node", *metadata_cols, "kind", "value", "page")
        .agg(F.expr("max(chars) AS chars"))
        .groupBy("node", *metadata_cols, "kind", "value")
        .agg(F.expr("count(*) AS n"), F.expr("avg(chars) AS chars"))
    )
    agg_exprs = {
        "pages": f"max(n) FILTER (WHERE kind = {PRESENCE})",
        "mean_chars": f"max(chars) FILTER (WHERE kind = {PRESENCE})",
        "styles": f"count_if(kind = {STYLE})",
        "styled": f"sum(n) FILTER (WHERE kind = {STYLE})",
        "style_mass": f"sum(n * ln(n)) FILTER (WHERE kind = {STYLE})",
        "block_entropy": f"avg(ln(n)) FILTER (WHERE kind = {BLOCK})",
    }
    # Only PRESENCE rows have the metadata columns set, so a node has two rows until the last groupBy.
    nodes_df = (
        page_counts_df.groupBy("node", *metadata_cols)
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()))
        .groupBy("node")
        .agg(*(F.max(name).alias(name) for name in [*metadata_cols, *agg_exprs]))
    )
    return nodes_df.where("pages > 1").selectExpr(
        *("host", "node", "parent", "label", "pages", "styles"),
        "least(greatest(ln(styled) - style_mass / styled, 0) / ln(pages), 1) AS presentation",
        "round(1 - nvl(block_entropy, 0) / ln(pages), 9) AS content",
        "mean_chars",
    )


def extract_main_text(
    pages: DataFrame, tree: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Add a ``text`` column from the full ``html``, pruning low-importance branches of ``tree``.

    Scripts, styles and markup are removed, character references are decoded, and whitespace within
    and between the remaining blocks is collapsed to one space. If nodes tie on weight, the first is
    chosen as the main text.

    Null or empty ``html`` gives empty text. A page not covered by the tree, such as one with a null
    ``url``, is pruned using only its links and markup. Duplicate rows get the same text, and empty
    input gives empty output. Other columns are preserved, but an existing ``text`` is overwritten.

    A small tree is broadcast to avoid shuffling pages. A large tree is joined to the pages' nodes.
    """
    prepare_workers(pages.sparkSession)
    importances = measure(tree.select("node", *NodeImportance._fields), spool)
    nodes_col = unique_column_name(pages, "nodes")
    if importances.is_small:
        broadcast_rows = importances.frame.toArrow()
        pages = pages.withColumn(
            nodes_col, F.array().cast(f"array<{_get_row_type(importances)}>")
        )
    else:
        broadcast_rows = importances.frame.limit(0).toArrow()
        pages = join_results(
            pages, _page_key(), _collect_nodes_by_page(pages, importances), nodes_col
        )
    broadcast_index = pages.sparkSession.sparkContext.broadcast(
        _StyleTreeIndex(broadcast_rows)
    )

    @F.arrow_udf("string")
    def main_text(
        hosts: pa.Array, html_docs: pa.Array, joined_nodes: pa.Array
    ) -> pa.Array:
        texts = []
        for host, html, page_nodes in zip(hosts.to_pylist(), html_docs, joined_nodes):
            index = (
                _StyleTreeIndex(pa.Table.from_struct_array(page_nodes.values))
                if page_nodes.values
                else broadcast_index.value
            )
            outline = outline_of(host, html.as_py())
            texts.append(
                pruning.main_text(outline, index.of(node.key for node in outline.nodes))
            )
        return pa.array(texts, pa.string())

    text_col = main_text(_extract_host(), sanitize_text("html"), nodes_col).alias(
        "text"
    )
    return with_struct_fields(pages, F.struct(text_col)).drop(nodes_col)


class _StyleTreeIndex:
    """Style tree rows stored as column arrays, sorted by node key for binary search."""

    def __init__(self, rows: pa.Table):
        self._nodes, *self._figures = (
            column.to_numpy() for column in rows.sort_by("node").columns
        )

    def of(self, keys: Iterable[int]) -> Mapping[int, NodeImportance]:
        """Look up the importance of each node in ``keys`` that is present in the index."""
        if not len(self._nodes):
            return {}
        row_indices = self._nodes.searchsorted(list(keys)) % len(self._nodes)
        metrics = (column[row_indices].tolist() for column in self._figures)
        return dict(
            zip(self._nodes[row_indices].tolist(), map(NodeImportance, *metrics))
        )


def _extract_host() -> Column:
    return ascii_lower(
        F.regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, 1)
    ).alias("host")


def _page_key() -> Column:
    return F.unhex(F.sha1(F.concat_ws("/", _extract_host(), sanitize_text("html"))))


def _get_row_type(table: MeasuredTable) -> str:
    return table.frame.schema.simpleString()


def _collect_nodes_by_page(
    pages: DataFrame, importances: MeasuredTable
) -> MeasuredTable:
    """Collect the style tree rows that match the nodes of each distinct page."""

    @F.arrow_udf("array<long>")
    def node_keys(hosts: pa.Array, html_docs: pa.Array) -> pa.Array:
        outlines = map(outline_of, hosts.to_pylist(), html_docs.to_pylist())
        keys = [[node.key for node in outline.nodes] for outline in outlines]
        return pa.array(keys, pa.list_(pa.int64()))

    node_col = F.explode(node_keys(_extract_host(), sanitize_text("html"))).alias(
        "node"
    )
    with Workspace() as workspace:
        page_nodes_df = spool(
            pages.select(_page_key().alias("key"), "url", "html").select(
                "key", node_col
            )
        )
        matched_df = fan_out(page_nodes_df.distinct(), importances, ["node"])
        node_list_col = F.collect_list(F.struct(*importances.frame.columns)).alias(
            "value"
        )
        return measure(matched_df.groupBy("key").agg(node_list_col), workspace.keep)


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, html_docs in iter_text_chunks(batch["html"]):
            pages = zip(batch["host"][row_slice].to_pylist(), html_docs)
            if occurrences := [
                occurrence
                for page in pages
                for occurrence in _extract_page_occurrences(*page)
            ]:
                yield pa.record_batch(list(zip(*occurrences)), schema=OCCURRENCE_SCHEMA)


def _extract_page_occurrences(host: str, html: str) -> Iterator[tuple]:
    nodes, blocks = outline_of(host, html)
    if not blocks:
        return
    is_boilerplate = flag_boilerplate(nodes)
    empty_metadata = (0, None, None, None)
    page_hash = hash_text(
        " ".join(text for node, text in blocks if not is_boilerplate[node])
    )
    for node in nodes:
        parent_key = nodes[node.parent].key if node.parent >= 0 else None
        yield node.key, PRESENCE, 0, page_hash, node.chars, host, parent_key, node.label
        yield node.key, STYLE, hash_text(
            " ".join(node.children)
        ), page_hash, *empty_metadata
    for node, text in dict.fromkeys(blocks):
        yield nodes[node].key, BLOCK, hash_text(text), page_hash, *empty_metadata
