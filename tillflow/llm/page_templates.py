"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Follows Arasu and Garcia-Molina (2003). A token's *occurrence vector* holds its count on each page
of a host. Tokens rendered by the same part of a template have the same vector and form an
equivalence class.

1. Tokenize each page into block elements and text blocks, each with its role.
2. Group tokens by occurrence vector. Vectors are aggregated into fingerprints so that large hosts
   do not cause task skew.
3. Keep the valid classes: those that appear on enough pages, include markup and have a consistent
   token order. A paragraph quoted by many articles has no markup of its own, so it is excluded.
4. Nest the valid classes into a template: each must lie inside an element of another valid class.
5. Treat content not matched by the template as slots, and extract the article from them.

A host may render its sections with different *layouts*, identified by their outer containers. Each
layout gets its own template, falling back to the host-level one if it has too few distinct pages.
"""

from collections import defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.html_tokens import CONTAINERS, Element, Page
from tillflow.llm.page_slots import TemplateToken, extract_article_text
from tillflow.llm.tables import join_skewed_aggregate, stage
from tillflow.llm.tasks import (
    with_derived_columns,
    map_blocks,
    sanitize_text,
    unique_column_name,
)
from tillflow.storage.filesystem import OwnPath
from tillflow.storage.scratch import create_scratch_folder

_TOKEN_FIELDS = """host string, layout long, page long, role long, parent long, is_element boolean,
    is_box boolean, position int, times int, chars long, link_chars long"""

_HOST = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

# A class averaging at least this many occurrences per page is a repeated part of the template.
_REPETITION_THRESHOLD = 1.5

# Maximum container depth in a layout fingerprint. A container without siblings adds no depth.
_LAYOUT_DEPTH = 2
# Sentinel layout ID that covers all pages of a host.
_ANY_LAYOUT = -1

_TEMPLATE_KEYS = "host", "layout"


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url.cast("string"), _HOST, 1)), F.lit(""))


def _layout(page: Page) -> int:
    """Fingerprint the roles of the page's outer containers, ignoring the article's content."""
    roles, stack = set(), [(page.root, 0)]
    while stack:
        container, depth = stack.pop()
        roles.add(container.role)
        depth += len(container.children) > 1
        if depth <= _LAYOUT_DEPTH and container.tag != "article":
            stack += (
                (child, depth)
                for child in container.children
                if child.tag in CONTAINERS
            )
    return xxhash.xxh3_64_intdigest(str(sorted(roles)).encode()) >> 1


def _compute_layouts(pages: pa.Array) -> list:
    return [[_layout(Page(html)) for html in pages.to_pylist()]]


def _tokenize_pages(hosts: pa.Array, pages: pa.Array) -> list:
    """Emit one row per page and role. Pages are identified by their content hash."""
    rows = []
    for host, html in zip(hosts.to_pylist(), pages.to_pylist()):
        page_id = xxhash.xxh3_64_intdigest(html.encode()) >> 1
        tokens_by_role = defaultdict(list)
        page = Page(html)
        layout = _layout(page)
        for token in page.tokens:
            tokens_by_role[token.role].append(token)
        for position, (role, role_tokens) in enumerate(tokens_by_role.items()):
            first, count = role_tokens[0], len(role_tokens)
            key_fields = (
                host,
                layout,
                page_id,
                role,
                first.parent.role if first.parent else None,
            )
            if isinstance(first, Element):
                is_container = first.tag in CONTAINERS or first.tag == "li"
                rows.append((*key_fields, True, is_container, position, count, 0, 0))
            else:
                char_counts = count * len(first.text), count * first.link_chars
                rows.append((*key_fields, False, False, position, count, *char_counts))
    return list(zip(*rows)) or [()] * 11


def _with_host_level_tokens(tokens: DataFrame, scratch_dir: OwnPath) -> DataFrame:
    """Append a copy of the tokens of multi-layout hosts under ``_ANY_LAYOUT``."""
    is_mixed = (F.min("layout") < F.max("layout")).alias("is_mixed")
    multi_layout_hosts = (
        tokens.filter("parent IS NULL").groupBy("host").agg(is_mixed).filter("is_mixed")
    )
    host_tokens = join_skewed_aggregate(
        tokens, multi_layout_hosts, "host", "left_semi"
    ).withColumn("layout", F.lit(_ANY_LAYOUT))
    return tokens.unionByName(stage(host_tokens, scratch_dir))


def _frequent_tokens(tokens: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return tokens found on enough pages of their layout, with occurrence vector fingerprints."""
    vectors = tokens.groupBy(
        *_TEMPLATE_KEYS, "role", "parent", "is_element", "is_box"
    ).agg(
        F.count("*").alias("pages"),
        F.sum("times").alias("times"),
        F.sum(F.xxhash64("page", "times").cast("decimal(28)")).alias("vector"),
        (F.min("page") < F.max("page")).alias("on_different_pages"),
    )
    page_counts = (
        tokens.filter("parent IS NULL")
        .groupBy(*_TEMPLATE_KEYS)
        .agg(F.count("*").alias("all_pages"))
    )
    repeated = vectors.filter(
        F.col("on_different_pages") & (F.col("pages") >= min_pages)
    )
    frequent = repeated.join(page_counts.hint("rebalance"), [*_TEMPLATE_KEYS])
    return frequent.filter(F.col("pages") >= min_share * F.col("all_pages"))


def _valid_classes(tokens: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the tokens of classes with markup and a consistent order, flagging record classes."""
    members = tokens.join(
        frequent.select(*_TEMPLATE_KEYS, "role", "vector"), [*_TEMPLATE_KEYS, "role"]
    )
    ordered_roles = F.sort_array(F.collect_set(F.struct("position", "role")))["role"]
    page_orders = members.groupBy(*_TEMPLATE_KEYS, "vector", "page").agg(
        F.xxhash64(ordered_roles).alias("order")
    )
    is_ordered = F.min("order") == F.max("order")
    order_checks = page_orders.groupBy(*_TEMPLATE_KEYS, "vector").agg(
        is_ordered.alias("is_ordered")
    )
    is_repeated = F.max(F.col("times") / F.col("pages")) >= _REPETITION_THRESHOLD
    classes = frequent.groupBy(*_TEMPLATE_KEYS, "vector").agg(
        F.bool_or("is_element").alias("has_markup"),
        (is_repeated & F.bool_or("is_box") & (F.count("*") > 1)).alias("is_record"),
    )
    valid_classes = classes.join(order_checks, [*_TEMPLATE_KEYS, "vector"]).filter(
        "has_markup AND is_ordered"
    )
    return frequent.join(valid_classes, [*_TEMPLATE_KEYS, "vector"])


def _with_slot_stats(tokens: DataFrame, class_tokens: DataFrame) -> DataFrame:
    """Add the average non-link length and the link density of each element's variable text."""
    slot_tokens = tokens.filter(~F.col("is_element")).join(
        class_tokens, [*_TEMPLATE_KEYS, "role"], "left_anti"
    )
    slot_stats = slot_tokens.groupBy(
        *_TEMPLATE_KEYS, F.col("parent").alias("role")
    ).agg(F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    chars = F.zeroifnull("chars")
    link_chars = F.zeroifnull("link_chars")
    return class_tokens.join(slot_stats, [*_TEMPLATE_KEYS, "role"], "left").withColumns(
        {
            "slot_chars": (chars - link_chars) / F.col("pages"),
            "link_share": link_chars / F.greatest(chars, F.lit(1)),
        }
    )


def _build_template(tokens: list[dict]) -> list[dict]:
    """Build a template top-down, one class at a time, then add its static text blocks.

    A text block is static if its element always contains it and appears on most pages that have the
    parent element. This keeps a quote block from one widely copied article out of the template.
    """
    pending, attached = defaultdict(dict), {}
    for token in tokens:
        if token["is_element"]:
            pending[token["class"]][token["role"]] = token

    def can_attach(members: dict) -> bool:
        return {token["parent"] for token in members.values()} - {
            None
        } <= members.keys() | attached.keys()

    while ready := [
        class_id for class_id, members in pending.items() if can_attach(members)
    ]:
        for class_id in ready:
            attached |= pending.pop(class_id)

    def is_static(text: dict) -> bool:
        element = attached[text["parent"]]
        parent = attached.get(element["parent"], element)
        return text["pages"] == element["pages"] > parent["pages"] / 2

    texts = (
        token
        for token in tokens
        if not token["is_element"] and token["parent"] in attached
    )
    return [*attached.values(), *filter(is_static, texts)]


def _build_templates(hosts: pa.Array) -> list:
    return [[_build_template(tokens.as_py()) for tokens in hosts]]


def deduce_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.05,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Infer a ``template`` per ``host`` and ``layout``: its classes' tokens, outermost class first.

    A class must appear on ``min_pages`` pages and ``min_share`` of its layout's pages. This caps a
    template at ``1 / min_share`` times the tokens of an average page, regardless of host size. A
    host with multiple layouts also gets a host-level template under layout -1.
    """
    host_pages = pages.select(
        extract_host(F.col(url_column)), sanitize_text(html_column)
    ).toDF("host", "html")
    with create_scratch_folder(pages.sparkSession, "templates") as scratch_dir:
        tokens = map_blocks(
            host_pages.filter("host IS NOT NULL"), _tokenize_pages, _TOKEN_FIELDS
        )
        tokens = _with_host_level_tokens(stage(tokens, scratch_dir), scratch_dir)
        frequent = stage(_frequent_tokens(tokens, min_pages, min_share), scratch_dir)
        class_tokens = _with_slot_stats(
            tokens, stage(_valid_classes(tokens, frequent), scratch_dir)
        )
        class_id = F.xxhash64("vector").alias("class")
        token = F.struct(
            class_id, "role", "parent", "is_element", "pages", *TemplateToken._fields
        )
        grouped_tokens = class_tokens.groupBy(*_TEMPLATE_KEYS).agg(
            F.sort_array(F.collect_list(token)).alias("template")
        )
        template_ddl = (
            f"template {grouped_tokens.schema['template'].dataType.simpleString()}"
        )
        return stage(
            with_derived_columns(
                grouped_tokens, [F.col("template")], _build_templates, template_ddl
            )
        )


def _extract_articles(
    hosts: pa.Array,
    layouts: pa.Array,
    own: pa.Array,
    host_wide: pa.Array,
    pages: pa.Array,
) -> list:
    template_cache, texts = {}, []
    for row, key in enumerate(zip(hosts.to_pylist(), layouts.to_pylist())):
        if key not in template_cache:
            template_cache[key] = [
                {
                    token["role"]: TemplateToken(*map(token.get, TemplateToken._fields))
                    for token in templates[row].as_py() or ()
                }
                for templates in (own, host_wide)
            ]
        texts.append(
            extract_article_text(Page(pages[row].as_py()), *template_cache[key])
        )
    return [texts]


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add or overwrite a ``text`` column with each page's article, one text block per line.

    By default, ``templates`` are inferred from ``pages`` with :func:`deduce_templates`.

    Null or empty HTML yields an empty string. Pages are never truncated. If a page has no host, or
    its host has too few distinct pages for a template, all of its text is treated as slots and only
    its own markup is used. Ties between containers go to the first. Duplicate rows are preserved,
    and an empty input yields an empty result.
    """
    if templates is None:
        templates = deduce_templates(
            pages, url_column=url_column, html_column=html_column
        )
    temp_cols = host_col, layout_col, layout_template_col, host_template_col = [
        unique_column_name() for _ in range(4)
    ]
    joined = pages.withColumn(host_col, extract_host(F.col(url_column)))
    joined = with_derived_columns(
        joined, [sanitize_text(html_column)], _compute_layouts, f"{layout_col} long"
    )
    template_lookup = templates.select(*_TEMPLATE_KEYS, "template")
    host_templates = (
        template_lookup.filter(F.col("layout") == _ANY_LAYOUT)
        .drop("layout")
        .toDF(host_col, host_template_col)
    )
    joined = joined.join(
        template_lookup.toDF(host_col, layout_col, layout_template_col),
        [host_col, layout_col],
        "left",
    )
    joined = joined.join(host_templates, host_col, "left")
    input_cols = *map(F.col, temp_cols), sanitize_text(html_column)
    return with_derived_columns(
        joined, input_cols, _extract_articles, "text string"
    ).drop(*temp_cols)
