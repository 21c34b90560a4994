"""Extract the main text of web pages by detecting and removing site templates.

Each block's subtree is hashed together with the page's host, and Spark counts the hashes. A host's
template consists of subtrees that recur on many of its pages, plus its *slots*: DOM paths that
almost always contain a recurring subtree, such as a rotating ad. The main content is located in
what remains. Within that content, only subtrees repeated on nearly every page count as template.

Frequency alone cannot detect boilerplate on hosts with few pages, identify user comments, or
recognize a duplicated article as content. Markup heuristics (``page_roles``) handle those cases.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgersieve.functions.sql import named
from ledgersieve.llm.batches import map_texts
from ledgersieve.llm.html_tree import BLOCK_BREAK, Element, Page
from ledgersieve.llm.page_roles import (
    Markup,
    find_densest_content,
    is_link_list,
    is_prose,
    kind_of,
    with_descendants,
)
from ledgersieve.sizing import get_max_broadcast_rows, stage_for_join
from ledgersieve.storage import materialize

_HOST = r"lower(regexp_extract(coalesce(url, ''), '^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)'))"

# A slot is template if at least this percentage of its subtrees recur there on another page.
_SLOT_PERCENT = 80


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and percentage of a host's distinct pages that must contain a subtree."""

    pages: int
    percent: int

    @property
    def condition(self) -> str:
        return f"(pages >= {self.pages} AND 100 * pages >= {self.percent} * host_pages)"


def extract_main_text(
    pages: DataFrame,
    *,
    around_article: RecurrenceThreshold = RecurrenceThreshold(pages=3, percent=1),
    within_article: RecurrenceThreshold = RecurrenceThreshold(pages=8, percent=80),
    trust_markup: bool = True,
    block_separator: str = " ",
) -> DataFrame:
    """Return page_id, url, text and template_chars for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order. ``template_chars`` counts the characters removed as template. If
    ``trust_markup`` is false, tags, roles and names are not used to mark content or boilerplate.

    Null html yields empty text, and there is no limit on page length or depth. Ties between content
    candidates go to the first one. Pages are deduplicated before counting, so duplicates are not
    mistaken for a template. Pages without a host have no template. Duplicate rows and ids each
    produce a result, extra columns are ignored, and empty input returns an empty result.
    """
    with_host = pages.select(
        "page_id", "url", F.expr(_HOST).alias("host"), F.col("html").alias("text")
    )
    with_host = with_host.withColumn("source", F.xxhash64("host", "text"))
    schema = "host string, source bigint, page bigint, subtrees array<bigint>, slots array<bigint>"
    page_hashes = materialize(
        map_texts(with_host.where("host != ''"), _hash_subtrees, schema)
    )
    templates = materialize(
        _detect_templates(page_hashes, around_article, within_article)
    )

    shared_templates = {}
    if templates.count() <= get_max_broadcast_rows(pages.sparkSession):
        shared_templates = dict(templates.collect())
        with_host = with_host.withColumn(
            "own", F.lit(None).cast("map<bigint, boolean>")
        )
    else:
        # Materialize so Spark can split join partitions skewed by heavily duplicated pages.
        templates_by_page = materialize(
            page_hashes.dropDuplicates(["source"])
            .selectExpr("source", "explode(array_union(subtrees, slots)) AS part")
            .join(templates, "part")
            .groupBy("source")
            .agg(
                F.expr("map_from_entries(collect_list(struct(part, site_wide))) AS own")
            )
        )
        with_host = with_host.join(templates_by_page, "source", "left")

    def extract_row(
        html: str | None, host: str, page_templates: list | None
    ) -> tuple[str, int]:
        page = Page(html or "", host)
        markup = Markup.of(page) if trust_markup else Markup()
        return _extract_page_text(
            page,
            markup,
            dict(page_templates) if page_templates else shared_templates,
            block_separator,
        )

    def extract_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        columns = (rows[name].to_pylist() for name in ("text", "host", "own"))
        texts, template_chars = zip(*map(extract_row, *columns))
        result = rows.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        return result.append_column(
            "template_chars", pa.array(template_chars, pa.int64())
        )

    passthrough_ddl = with_host.select("page_id", "url").schema.toDDL()
    return map_texts(
        with_host.drop("source"),
        extract_batch,
        f"{passthrough_ddl}, text string, template_chars bigint",
    )


def _hash_block_paths(page: Page) -> dict[int, int]:
    """Map each distinct text block's digest to the DOM path hash of its first occurrence."""
    root, *descendants = page.elements
    path_hashes, slots = {root: page.seed}, {}
    for element in descendants:
        if element.chars and element.block is element:
            kind = kind_of(element.tag, element.attributes)
            path_hashes[element] = (
                xxh3_64_intdigest(kind, ~path_hashes[element.parent.block] % (1 << 64))
                >> 1
            )
            slots.setdefault(element.digest, path_hashes[element])
    return slots


def _hash_subtrees(rows: pa.RecordBatch) -> pa.RecordBatch:
    digests = []
    slot_maps = []
    list_type = pa.list_(pa.int64())
    for html, host in zip(rows["text"].to_pylist(), rows["host"].to_pylist()):
        page = Page(html or "", host)
        digests.append(page.elements[0].digest)
        slot_maps.append(_hash_block_paths(page))
    return (
        rows.select(["host", "source"])
        .append_column("page", pa.array(digests, pa.int64()))
        .append_column(
            "subtrees", pa.array([list(slots) for slots in slot_maps], list_type)
        )
        .append_column(
            "slots", pa.array([list(slots.values()) for slots in slot_maps], list_type)
        )
    )


def _detect_templates(
    page_hashes: DataFrame,
    around_article: RecurrenceThreshold,
    within_article: RecurrenceThreshold,
) -> DataFrame:
    """Return template subtree and slot hashes, flagging those to remove even inside an article."""
    distinct_pages = page_hashes.dropDuplicates(["page"])
    host_counts = stage_for_join(
        distinct_pages.groupBy("host").agg(*named(host_pages="count(*)"))
    )
    hash_counts = (
        distinct_pages.selectExpr(
            "host", "inline(arrays_zip(subtrees, slots)) AS (subtree, slot)"
        )
        .groupBy("host", "subtree", "slot")
        .agg(*named(pages="count(*)"))
        .selectExpr(
            "host", "pages", "stack(2, subtree, false, slot, true) AS (part, is_slot)"
        )
        .groupBy("host", "part", "is_slot")
        .agg(*named(pages="sum(pages)", repeats="sum(IF(pages > 1, pages, 0))"))
    )
    return (
        hash_counts.where(
            F.col("pages") >= min(around_article.pages, within_article.pages)
        )
        .where(f"NOT is_slot OR 100 * repeats >= {_SLOT_PERCENT} * pages")
        .join(host_counts, "host")
        .where(f"{around_article.condition} OR {within_article.condition}")
        .selectExpr("part", f"{within_article.condition} AND NOT is_slot AS site_wide")
    )


def _extract_page_text(
    page: Page, markup: Markup, templates: dict[int, bool], separator: str
) -> tuple[str, int]:
    """Return the page's main text and the number of characters removed as template."""
    slots = _hash_block_paths(page)
    blocks = [element for element in page.elements if element.digest in slots]
    recurring = {block for block in blocks if block.digest in templates}
    site_wide = {block for block in recurring if templates[block.digest]}
    slot_blocks = {block for block in blocks if slots[block.digest] in templates}

    content = markup_content = markup.content(page, recurring)
    if not markup_content:
        known_boilerplate = markup.furniture | with_descendants(
            page, site_wide | slot_blocks
        )
        suspected_boilerplate = with_descendants(page, recurring | markup.suspects)
        content = find_densest_content(page, known_boilerplate, suspected_boilerplate)
        # On sites with duplicated articles, the article slot itself can look like template.
        content = content or find_densest_content(
            page, markup.furniture | site_wide, suspected_boilerplate
        )
    content_and_ancestors = _with_ancestors(content)
    # Keep the article's paragraphs even if the same article appears across the whole site.
    if content <= site_wide:
        site_wide = set()

    in_content = set()
    removed = set()
    template_chars = 0
    output_runs = [""] * len(page.runs) if markup_content else page.runs.copy()
    for element in page.elements:
        span = slice(element.first, element.end)
        if element.parent in removed:
            removed.add(element)
            continue
        if element.parent in in_content:
            in_content.add(element)
        elif element in content:
            in_content.add(element)
            output_runs[span] = page.runs[span]
        if element in content_and_ancestors:
            continue
        is_suspect = element in markup.suspects
        if element in in_content:
            is_template = element in site_wide or (is_suspect and element in recurring)
            is_boilerplate = is_suspect and (
                element.has_article or not is_prose(element)
            )
        else:
            is_template = element in recurring or element in slot_blocks
            is_boilerplate = is_suspect or is_link_list(element)
        if is_template or is_boilerplate or element in markup.furniture:
            template_chars += element.chars * is_template
            removed.add(element)
            output_runs[span] = [""] * (element.end - element.first)
    texts = (
        " ".join(block.split()) for block in "".join(output_runs).split(BLOCK_BREAK)
    )
    return separator.join(filter(None, texts)), template_chars


def _with_ancestors(elements: set[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
