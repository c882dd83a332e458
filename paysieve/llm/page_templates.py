"""Extract articles by inferring each host's page template (based on Arasu and Garcia-Molina, 2003).

1. A token's occurrence vector holds its count on each page of its host. Tokens from the same part of a
   template have the same vector, and so form an equivalence class. Each vector is fingerprinted as a
   sum of page hashes, which allows partial aggregation even for the largest host.
2. A frequent class is valid to the extent that its tokens have the same order on all pages and its text is inside
   its own elements. Each class is nested in the class of its enclosing element. Together they form the template.
3. Non-template text fills the template's slots. Each page votes for the slot with the most prose. The article
   is the content of the host's top-ranked slot, even on a page where an advert is longer, plus related
   slots with prose: those in the same <main>, and anonymous sibling divs with several paragraphs.

A page that matches no template, for example on a host with very few pages, falls back to its own vote.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import TextBatch, arrow_type, map_texts
from paysieve.llm.expressions import host_name
from paysieve.llm.joins import skew_join
from paysieve.llm.page_tokens import PARAGRAPH_TAGS, Node, PageParser
from paysieve.operators.joins import join_lookup
from paysieve.scratch import Workspace, materialize, materialize_with_metrics

# A host's tokens are broadcast if they fit within its share of this budget. Other hosts use a shuffle join.
_BROADCAST_TOKENS = 1_000_000
# Weight multiplier for prose that the page marks up as an article or as main content.
_CONTENT_WEIGHT = 3
# An article slot must win the vote on at least this fraction of the pages that contain it.
_MAJORITY_THRESHOLD = 0.5
_ELEMENT = -1
_OUTLINE_SCHEMA = (
    "tokens array<bigint>, parents array<int>, slots array<int>, weights array<bigint>"
)
_OBSERVATION_SCHEMA = "host string, token bigint, parent_class bigint, is_text boolean, follows bigint, votes bigint"


class Outline(NamedTuple):
    """A page's structure without its text: the token, parent index, slot index and prose weight of each node."""

    tokens: list[int]
    parents: list[int]
    slots: list[int]
    weights: list[int]

    @classmethod
    def of(cls, nodes: list[Node]) -> Outline:
        block_counts = Counter(node.container for node in nodes if node.text)

        def find_slot(block: Node) -> int:
            """Return the block's container, treating an anonymous div that wraps a single block as a paragraph."""
            container = nodes[block.container]
            is_paragraph = (
                container.tag == "div"
                and container.is_anonymous
                and block_counts[block.container] == 1
            )
            return (
                nodes[container.parent].container if is_paragraph else block.container
            )

        return cls(
            [node.token for node in nodes],
            [node.parent for node in nodes],
            [find_slot(node) if node.text else _ELEMENT for node in nodes],
            [
                (
                    0
                    if node.is_furniture
                    else node.unlinked_chars * _CONTENT_WEIGHT**node.in_content
                )
                for node in nodes
            ],
        )

    def vote(self, fixed: Collection[int]) -> int | None:
        """Return the token of the first container with the most prose outside `fixed`, or None if there is no prose."""
        weight_by_slot = defaultdict(int)
        for token, slot, weight in zip(self.tokens, self.slots, self.weights):
            if weight and token not in fixed:
                weight_by_slot[slot] += weight
        return (
            self.tokens[max(weight_by_slot, key=weight_by_slot.get)]
            if weight_by_slot
            else None
        )


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, inferring templates from `pages` if none are given.

    Blocks are joined with line breaks, character references are decoded and whitespace is collapsed. Null or
    empty `html`, or a page without prose, gives empty text. A page without a `url` falls back to its own vote.
    Duplicate rows are preserved, and text shared by many articles is kept unless it is part of the template.
    """
    templates = deduce_templates(pages) if templates is None else templates
    relevant_tokens = templates.filter(
        F.col("is_text") | (F.col("article_share") >= _MAJORITY_THRESHOLD)
    )
    pages_with_host = pages.select(
        "page_id", "url", "html", host_name("url").alias("host")
    )
    pages_with_host = _with_host_tokens(
        pages_with_host,
        relevant_tokens,
        F.when(~F.col("is_text"), F.col("article_share")),
    )
    return pages_with_host.select(
        "page_id",
        "url",
        map_texts(_extract_article_batch, "string", "html", "host", "known").alias(
            "text"
        ),
    )


def deduce_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Infer each `host`'s template from the tokens that occur on at least `min_pages` and `min_share` of its pages.

    Each `token` has its `class`, the enclosing `parent_class`, an `is_text` flag, and an `article_share`:
    the fraction of pages containing the token on which it holds the most prose. Duplicate pages are
    counted once.
    """
    outline = map_texts(
        partial(_build_outlines, arrow_type(_OUTLINE_SCHEMA)), _OUTLINE_SCHEMA, "html"
    ).alias("outline")
    pages_with_host = pages.select(host_name("url").alias("host"), "html").filter(
        F.isnotnull("host")
    )
    with Workspace(pages.sparkSession) as workspace:
        distinct_outlines = (
            pages_with_host.select("host", outline)
            .select("host", "outline.*")
            .distinct()
        )
        outlines, totals = materialize_with_metrics(
            distinct_outlines, pages=F.count("*")
        )
        hosts = materialize(
            outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
        )
        tokens = materialize(
            equivalence_classes(outlines).filter(F.col("pages") >= min_pages)
        )
        is_frequent = F.col("pages") >= F.col("host_pages") * min_share
        tokens = join_lookup(tokens, hosts, ["host"], spread="token").filter(
            is_frequent
        )
        tokens = materialize(
            tokens.withColumn(
                "host_share", F.col("host_pages") / max(totals["pages"], 1)
            )
        )

        collect_observations = partial(
            _collect_token_observations, pa.schema(arrow_type(_OBSERVATION_SCHEMA))
        )
        observations = _with_host_tokens(outlines, tokens, F.col("class")).mapInArrow(
            collect_observations, _OBSERVATION_SCHEMA
        )
        token_stats = observations.groupBy(
            "host", "token", "parent_class", "is_text"
        ).agg(
            (F.min("follows") == F.max("follows")).alias("is_ordered"),
            F.sum("votes").alias("votes"),
        )
        valid_tokens = token_stats.filter("is_ordered").join(tokens, ["host", "token"])
        article_share = (F.col("votes") / F.col("pages")).alias("article_share")
        return workspace.keep(
            valid_tokens.select(
                "host",
                "host_share",
                "token",
                "class",
                "parent_class",
                "is_text",
                article_share,
            )
        )


def equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Return the `pages` count and `class` per `host` and `token`. Equal occurrence vectors share a class."""
    hashed = outlines.withColumn("page_hash", F.hash("tokens"))
    occurrences = hashed.select(
        "host", F.explode("tokens").alias("token"), "page_hash", F.lit(0).alias("pages")
    )
    distinct_page_tokens = outlines.select(
        "host", F.explode(F.array_distinct("tokens")), F.lit(0), F.lit(1)
    )
    by_token = occurrences.union(distinct_page_tokens).groupBy("host", "token")
    return by_token.agg(
        F.sum("pages").alias("pages"),
        F.xxhash64(F.sum("pages"), F.sum("page_hash")).alias("class"),
    )


def _with_host_tokens(df: DataFrame, tokens: DataFrame, value: Column) -> DataFrame:
    """Add a `known` column that maps each token of the row's host to `value`.

    The tokens are all frequent, so each map holds only a few pages' worth of them.
    """
    token_map = F.map_from_entries(F.collect_list(F.struct("token", value))).alias(
        "known"
    )
    by_host = materialize(tokens.groupBy("host", "host_share").agg(token_map))
    return skew_join(
        df, by_host, "host", F.size("known") <= F.col("host_share") * _BROADCAST_TOKENS
    )


def _iter_host_token_maps(hosts: pa.Array, known: pa.Array) -> Iterator[dict]:
    """Yield each row's `known` map as a dict, caching the conversion per host."""
    cache = {}
    for row, host in enumerate(hosts.to_pylist()):
        if host not in cache:
            cache[host] = dict(known[row].as_py() or ())
        yield cache[host]


def _build_outlines(result_type: pa.DataType, batch: TextBatch) -> pa.Array:
    return pa.array(
        map(Outline.of, map(PageParser().read, batch.strings().to_pylist())),
        result_type,
    )


def _collect_token_observations(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct placements of frequent tokens in each batch of pages, with their vote counts."""
    for batch in batches:
        votes = Counter()
        columns = (
            map(lambda values: values.tolist(), batch[name].to_numpy(False))
            for name in Outline._fields
        )
        class_maps = _iter_host_token_maps(batch["host"], batch["known"])
        for host, class_by_token, outline in zip(
            batch["host"].to_pylist(), class_maps, map(Outline, *columns)
        ):
            placements = _find_token_placements(outline, class_by_token)
            winner = outline.vote(fixed=placements)
            for token, placement in placements.items():
                votes[host, token, *placement] += token == winner
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, (*key, n))) for key, n in votes.items()], schema
        )


def _find_token_placements(
    outline: Outline, class_by_token: Mapping[int, int]
) -> dict[int, tuple]:
    """Map each properly nested frequent token to (parent_class, is_text, follows).

    `follows` is the previous token with the same class and parent. The parent of a frequent token is always frequent.
    """
    placements = {}
    class_paths = {None: ()}
    previous_tokens = {}
    for token, parent, slot in zip(outline.tokens, outline.parents, outline.slots):
        parent = outline.tokens[parent] if parent >= 0 else None
        if token in class_by_token and token not in class_paths:
            token_class = class_by_token[token]
            parent_path = class_paths[parent]
            is_text = slot != _ELEMENT
            class_paths[token] = (
                parent_path[: parent_path.index(token_class) + 1]
                if token_class in parent_path
                else (*parent_path, token_class)
            )
            if token_class in parent_path or not is_text:
                placements[token] = (
                    (None, *class_paths[token])[-2],
                    is_text,
                    previous_tokens.get((token_class, parent), 0),
                )
                previous_tokens[token_class, parent] = token
    return placements


def _extract_article_batch(
    batch: TextBatch, hosts: pa.Array, known: pa.Array
) -> pa.Array:
    pages = map(PageParser().read, batch.strings().to_pylist())
    return pa.array(
        map(_extract_article_text, pages, _iter_host_token_maps(hosts, known)),
        pa.string(),
    )


def _extract_article_text(
    nodes: list[Node], template: Mapping[int, float | None]
) -> str:
    """Extract a page's article. `template` maps candidate slots to their article share, and template text to None."""
    if not any(template.values()):
        # The host's pages all have the same text, or there are too few to infer a template.
        template = {}
    candidate_slots = [node.token for node in nodes if template.get(node.token)]
    outline = Outline.of(nodes)
    roots = _find_content_roots(
        nodes,
        (
            max(candidate_slots, key=template.get)
            if candidate_slots
            else outline.vote(fixed=template)
        ),
    )
    content_indices = roots | _find_continuation_blocks(
        nodes, outline, roots, fixed=template
    )
    blocks = []
    headline = None
    for index, node in enumerate(nodes[1:], 1):
        parent = nodes[node.parent]
        if node.parent in content_indices:
            content_indices.add(index)
        if not node.text or node.token in template:
            continue
        if (
            index in content_indices
            and not node.is_furniture
            and (node.unlinked_chars or parent.tag in PARAGRAPH_TAGS)
        ):
            blocks.append(node.text)
            headline = None if parent.tag == "h1" else headline
        elif (
            parent.tag == "h1"
            and not blocks
            and node.unlinked_chars
            and (template or not node.is_furniture)
        ):
            headline = node.text
    return "\n".join([headline, *blocks] if headline and content_indices else blocks)


def _find_content_roots(nodes: list[Node], slot_token: int | None) -> set[int]:
    """Return the indices of a slot's elements, or their enclosing <article>, and of any headings between them."""
    enclosing_article = {-1: None}
    for index, node in enumerate(nodes):
        enclosing_article[index] = (
            index if node.tag == "article" else enclosing_article[node.parent]
        )
    matches = [index for index, node in enumerate(nodes) if node.token == slot_token]
    if not matches:
        return set()
    between_matches = (
        index
        for index in range(matches[0], matches[-1])
        if nodes[index].container == nodes[matches[0]].parent
    )
    return {*between_matches, *(enclosing_article[index] or index for index in matches)}


def _find_continuation_blocks(
    nodes: list[Node], outline: Outline, roots: set[int], fixed: Collection[int]
) -> set[int]:
    """Return the block indices of prose slots that share a <main> with a root or continue it as an anonymous div."""
    enclosing_main = {-1: None}
    prose_block_counts = Counter()
    for index, (node, slot, weight) in enumerate(
        zip(nodes, outline.slots, outline.weights)
    ):
        enclosing_main[index] = (
            index if node.tag == "main" else enclosing_main[node.parent]
        )
        if weight and node.token not in fixed:
            prose_block_counts[slot] += 1
    main_indices = {enclosing_main[index] for index in roots} - {None}
    anonymous_div_parents = {
        index: node.parent
        for index, node in enumerate(nodes)
        if node.tag == "div" and node.is_anonymous
    }
    root_parents = {
        anonymous_div_parents[index]
        for index in roots
        if index in anonymous_div_parents
    }
    slots = {
        slot for slot in prose_block_counts if enclosing_main[slot] in main_indices
    }
    slots |= {
        slot
        for slot, n_blocks in prose_block_counts.items()
        if n_blocks > 1 and anonymous_div_parents.get(slot) in root_parents
    }
    return {index for index, slot in enumerate(outline.slots) if slot in slots}
