"""Extract the main text of web pages by inferring each host's template from all its pages.

A token is an element or a text block, together with its path. Tokens with the same occurrence count
on every page of a host form an equivalence class, and classes that are frequent, ordered and nested
belong to the template (Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003).
Each occurrence vector is stored as a hash that is aggregated incrementally across pages, so a
host's pages never have to be collected in a single task.

A host with several layouts also gets one template per layout, inferred from that layout's pages
alone. A site section therefore keeps its template regardless of the size of the rest of the host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.llm.html_pages import Page, Template, hash_layout, extract_page_text
from castmill.llm.tables import materialize_lookup
from castmill.operators.frames import with_tags
from castmill.runtime import materialize

# Sizes are null for text blocks, whose characters are counted in their slot.
_TOKEN_ARROW_TYPE = pa.struct(
    [("token", pa.int64()), ("parent", pa.int64())]
    + [(name, pa.int32()) for name in ("count", "chars", "prose")]
)
_TOKENS_SCHEMA = (
    "array<struct<token: long, parent: long, count: int, chars: int, prose: int>>"
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    ``templates`` are inferred from ``pages`` by default; a page's layout template extends its host
    template. A page whose host has no template, or whose URL has no host, is extracted using only
    its own markup. Null HTML yields empty text, duplicate rows yield identical results, and other
    columns are ignored.
    """
    if templates is None:
        templates = infer_templates(pages)

    @F.arrow_udf("long")
    def hash_layouts(markups: pa.Array, hosts: pa.Array) -> pa.Array:
        rows = ((markup.as_py(), host.as_py()) for markup, host in zip(markups, hosts))
        layouts = (
            hash_layout(Page(markup, host)) if markup else None for markup, host in rows
        )
        return pa.array(layouts, pa.int64())

    @F.arrow_udf("string")
    def extract_texts(
        markups: pa.Array,
        hosts: pa.Array,
        layouts: pa.Array,
        host_tokens: pa.Array,
        layout_tokens: pa.Array,
    ) -> pa.Array:
        texts, template_cache = [], {}
        for i, (host, layout) in enumerate(zip(hosts.to_pylist(), layouts.to_pylist())):
            if (host, layout) not in template_cache:
                host_template = _tokens_to_template(host_tokens[i])
                template_cache[host, layout] = {
                    **host_template,
                    **_tokens_to_template(layout_tokens[i]),
                }, host_template
            page = Page(markups[i].as_py() or "", host or 0)
            texts.append(extract_page_text(page, *template_cache[host, layout]))
        return pa.array(texts, pa.string())

    templates = materialize(templates)
    host_templates = templates.filter("scope = host").selectExpr(
        "host", "template AS shared"
    )
    layout_templates = templates.filter("scope != host")
    multi_layout_hosts = materialize_lookup(
        with_tags(layout_templates.select("host").distinct(), is_varied=True)
    )
    layout_templates = layout_templates.selectExpr("scope AS layout", "template AS own")
    text = extract_texts(_valid_utf8_html(), "host", "layout", "shared", "own")
    return (
        pages.select("page_id", "url", "html", _hash_host())
        .join(multi_layout_hosts, "host", "left")
        .withColumn(
            "layout",
            hash_layouts(F.when(F.col("is_varied"), _valid_utf8_html()), "host"),
        )
        .join(materialize_lookup(host_templates, 4 * F.size("shared")), "host", "left")
        .join(materialize_lookup(layout_templates, 4 * F.size("own")), "layout", "left")
        .select("page_id", "url", text.alias("text"))
    )


def infer_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_support: float = 0.05,
    static_text_pages: int = 20,
) -> DataFrame:
    """Infer a ``template`` per ``host`` and ``scope``: each ``token`` with its average sizes.

    A scope is the host hash, or a layout hash if the host has several layouts. A class is frequent
    if it occurs in at least ``min_pages`` and ``min_support`` of the scope's distinct pages, which
    by default also limits a template to twenty times the mean page size. A class must include
    markup, so a line quoted by many articles remains content. Its text is static if the text's
    element is in the same class and on no other page of the host, or if the text appears on at
    least ``static_text_pages`` pages.
    """
    occurrences = _count_token_occurrences(pages, min_pages)
    tokens = materialize(
        occurrences.groupBy("host", "scope", "token", "parent")
        .agg(
            F.bit_xor(F.xxhash64("scope", "page", "count")).alias("class"),
            F.count("*").alias("pages"),
            *(
                (F.sum(name) / F.sum("count")).alias(name)
                for name in ("chars", "prose")
            ),
        )
        .filter(F.col("pages") >= min_pages)
    )
    scope_page_counts = tokens.filter("token = host").select(
        "scope", F.col("pages").alias("scope_pages")
    )
    frequent_tokens = materialize(
        tokens.join(scope_page_counts, "scope").filter(
            F.col("pages") >= min_support * F.col("scope_pages")
        )
    )
    parent_classes = frequent_tokens.selectExpr(
        "scope", "token AS parent", "class AS parent_class"
    )
    parent_page_counts = tokens.filter("scope = host").selectExpr(
        "token AS parent", "pages AS parent_pages"
    )
    members = materialize(
        frequent_tokens.join(parent_classes, ["scope", "parent"], "left").join(
            parent_page_counts, "parent", "left"
        )
    )

    is_static = F.expr("parent_class = class AND parent_pages = pages")
    is_static |= F.col("pages") >= static_text_pages
    return (
        members.join(_filter_nested_classes(members), "class", "semi")
        .join(_filter_ordered_classes(members, occurrences), "class", "semi")
        .filter(F.col("chars").isNotNull() | is_static)
        .groupBy("host", "scope")
        .agg(F.collect_list(F.struct("token", "chars", "prose")).alias("template"))
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8("html")


def _hash_host() -> Column:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
    hostname = F.regexp_extract(F.lower("url"), host_pattern, 1)
    return F.when(hostname != "", F.xxhash64(hostname)).alias("host")


def _tokens_to_template(tokens: pa.ListScalar) -> Template:
    return {
        entry["token"]: (entry["chars"], entry["prose"])
        for entry in tokens.as_py() or ()
    }


def _iter_page_tokens(page: Page) -> Iterator[tuple]:
    for element in page.elements.values():
        yield element.token, element.parent and element.parent.token, element.count, element.chars, element.prose
    block_counts = Counter((block.token, block.element.token) for block in page.blocks)
    for (token, parent), count in block_counts.items():
        yield token, parent, count, None, None


def _count_token_occurrences(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return each token's ``count`` and first ``position`` in each distinct ``page``.

    Tokens are emitted for the host ``scope``, and also for the layout if it qualifies for a template.
    """

    @F.arrow_udf(f"struct<layout: long, tokens: {_TOKENS_SCHEMA}>")
    def tokenize_pages(markups: pa.Array, hosts: pa.Array) -> pa.Array:
        parsed = (
            Page(markup.as_py(), host.as_py()) for markup, host in zip(markups, hosts)
        )
        result_type = pa.struct(
            [("layout", pa.int64()), ("tokens", pa.list_(_TOKEN_ARROW_TYPE))]
        )
        return pa.array(
            ((hash_layout(page), list(_iter_page_tokens(page))) for page in parsed),
            result_type,
        )

    distinct_pages = materialize(
        pages.select("html", _hash_host())
        .dropna()
        .select("host", tokenize_pages(_valid_utf8_html(), "host").alias("parsed"))
        .select("host", "parsed.*")
        .withColumn("page", F.xxhash64("tokens"))
        .dropDuplicates(["page"])
    )
    layout_counts = distinct_pages.groupBy("host", "layout").count()
    multi_layout_hosts = layout_counts.groupBy("host").count().filter("count > 1")
    eligible_layouts = layout_counts.filter(F.col("count") >= min_pages).join(
        multi_layout_hosts, "host", "semi"
    )
    return (
        distinct_pages.join(
            materialize_lookup(
                eligible_layouts.selectExpr("layout", "layout AS section")
            ),
            "layout",
            "left",
        )
        .withColumn("scope", F.explode(F.array("host", "section")))
        .filter("scope IS NOT NULL")
        .select(
            "host", "scope", "page", F.posexplode("tokens").alias("position", "own")
        )
        .select("host", "scope", "page", "position", "own.*")
    )


def _filter_nested_classes(members: DataFrame) -> DataFrame:
    """Keep the classes with at most one parent class, which together form a tree."""
    outer_class = F.nullif(F.col("parent_class"), F.col("class"))
    is_nested = F.min(outer_class).eqNullSafe(F.max(outer_class)) | F.bool_or(
        F.col("parent").isNull()
    )
    return (
        members.groupBy("class").agg(is_nested.alias("is_nested")).filter("is_nested")
    )


def _filter_ordered_classes(members: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Keep the classes with elements that appear in the same order on at least 90% of pages."""
    elements = materialize_lookup(
        members.filter("chars IS NOT NULL").select("scope", "token", "class")
    )
    token_order = F.sort_array(F.collect_list(F.struct("position", "token"))).token
    return (
        occurrences.join(elements, ["scope", "token"])
        .groupBy("class", "page")
        .agg(F.xxhash64(token_order).alias("order"))
        .groupBy("class", "order")
        .count()
        .groupBy("class")
        .agg((F.max("count") >= 0.9 * F.sum("count")).alias("is_ordered"))
        .filter("is_ordered")
    )
