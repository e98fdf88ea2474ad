"""Extract the main text of web pages by inferring the templates shared by each host's pages.

A token's occurrence vector holds its count on each page of its host. Tokens generated by the same
part of a template have equal vectors and form an equivalence class. A class is valid if its
tokens are consistently ordered and it nests within the gaps of the others (Arasu and Garcia-Molina,
"Extracting Structured Data from Web Pages", 2003). The valid classes make up the template, and the
containers it generates once per page are its slots. The slot with the most prose on most pages is
the article slot, and its non-template content is extracted.

A host may have any number of layouts. Its pages start as a single group. Pages that fill no article
slot are then regrouped by the tags missing from the template, and each group gets its own
template, until no new groups remain.

Vectors are compared by fingerprints that support partial aggregation, so a host's pages never have
to be shuffled to one partition.
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from modelcensus.functions.values import named, null_if_empty
from modelcensus.llm.articles import (
    TEXT,
    PageOutline,
    Template,
    extract_article_text,
    find_candidate_slots,
    build_outline,
    prose_weight_by_slot,
)
from modelcensus.llm.batches import slices
from modelcensus.llm.frames import broadcast_if_small, map_text_batches, sanitize_text
from modelcensus.llm.markup import parse_page
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import top_n_per_group
from modelcensus.sources.scratch import materialize

# Minimum support for a template token, as a count and as a fraction of the layout's pages. The
# fraction caps a template at five times the token count of the layout's average page. Less
# frequent tags are used to identify additional layouts.
MIN_PAGES = 3
MIN_SHARE = 0.2

# Noise tolerance: the fraction of its pages on which a token may be misplaced or repeated.
TOLERANCE = 0.1

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

LAYOUT_KEYS = ["host", "layout"]
HOST_WIDE_LAYOUT = 0

OUTLINE_TYPE = pa.struct(
    {
        "tokens": pa.list_(pa.int64()),
        "kinds": pa.list_(pa.int8()),
        "weights": pa.list_(pa.float32()),
        "counts": pa.list_(pa.int32()),
        "slots": pa.list_(pa.int64()),
    }
)
TEMPLATE_STATS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.int64(),
        "token": pa.int64(),
        "inside": pa.int64(),
    }
    | {"misplaced": pa.bool_(), "richest": pa.bool_(), "pages": pa.int64()}
)


def deduce_templates(
    pages: DataFrame, *, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer page templates, returning one row per ``host``, ``layout`` and template ``token``.

    ``vector`` identifies the token's class, ``position`` orders it within that class, and
    ``inside`` is the parent class. See ``Template`` for ``printed``, ``records`` and ``articles``.
    ``step`` is the iteration that found the layout, and ``marks`` flags the token that
    distinguished its pages. Pages with identical token sequences are deduplicated.
    """
    return _deduce_layout_templates(_build_outlines(pages), min_pages, min_share)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return page_id, url and the article ``text`` (one line per block) for each input row.

    ``templates`` are inferred from ``pages`` by default. Pages with a null url or no template for
    their host fall back to their own structure. Null html or a page without an article yields
    empty text. Ties in prose weight go to the first slot. Duplicate rows are preserved, other
    columns are ignored, and empty input yields empty output.
    """
    outlines = _build_outlines(pages)
    templates = (
        _deduce_layout_templates(outlines, MIN_PAGES, MIN_SHARE)
        if templates is None
        else templates
    )
    token_lists = [
        collect_list(when(col(field), col("token"))) for field in Template._fields
    ]
    by_layout = templates.groupBy(LAYOUT_KEYS).agg(
        to_json(array(*token_lists)).alias("template")
    )
    df = pages.select(
        "page_id", "url", _url_host(), _html_hash(), sanitize_text("html")
    )
    layout = lit(HOST_WIDE_LAYOUT).cast("long")
    if not templates.where(col("layout") != layout).isEmpty():
        page_layouts = broadcast_if_small(_choose_layouts(outlines, templates))
        df = lookup_join(df, page_layouts, ["host", "source"])
        layout = coalesce("layout", layout)
    df = df.withColumn("layout", layout)
    df = lookup_join(df, broadcast_if_small(materialize(by_layout)), LAYOUT_KEYS)
    return df.mapInArrow(
        _extract_articles, df.select("page_id", "url").schema.add("text", "string")
    )


def _url_host() -> Column:
    return null_if_empty(
        lower(regexp_extract(make_valid_utf8("url"), HOST_PATTERN, 1))
    ).alias("host")


def _html_hash() -> Column:
    return xxhash64("html").alias("source")


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Build page outlines and filled slots. ``counts`` is nonzero only at first occurrences."""

    def parse_outline(html: str) -> tuple:
        outline = build_outline(page := parse_page(html))
        counts = Counter(outline.tokens)
        return (
            *outline,
            [counts.pop(token, 0) for token in outline.tokens],
            find_candidate_slots(page, outline),
        )

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(parse_outline, texts.to_pylist())), OUTLINE_TYPE)

    df = pages.select(_url_host(), _html_hash(), *named(text="html")).where(
        "host IS NOT NULL"
    )
    df = df.select(
        "host", "source", map_text_batches(parse_batch, OUTLINE_TYPE).alias("outline")
    )
    page_hash = xxhash64("outline.tokens").alias("page")
    return materialize(df.select("host", "source", page_hash, "outline.*"))


def _deduce_layout_templates(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Infer every layout's template. Each iteration processes all untried groups together."""
    pending = top_n_per_group(outlines.drop("source"), ["host", "page"], ["page"], 1)
    initial_cols = named(
        layout=lit(HOST_WIDE_LAYOUT).cast("long"), mark=lit(None).cast("long")
    )
    pending = materialize(pending.select("*", *initial_cols))
    results, tried_groups = [], []
    while True:
        tokens = _find_shared_tokens(pending, min_pages, min_share)
        templates = _build_templates(pending, tokens.where("frequent"))
        results.append(materialize(templates.withColumn("step", lit(len(results)))))
        tried_groups.append(
            pending.groupBy(LAYOUT_KEYS)
            .agg(_group_fingerprint())
            .select("host", "members")
        )
        slots = pending.select("host", "page", explode("slots").alias("token"))
        article_slots = (
            broadcast_if_small(results[-1]).where("articles").select("host", "token")
        )
        matched_pages = lookup_join(
            slots, article_slots, ["host", "token"], "semi"
        ).select("host", "page")
        matched_pages = broadcast_if_small(materialize(matched_pages))
        pending = materialize(
            lookup_join(pending, matched_pages, ["host", "page"], "anti")
        )
        if not pending.isEmpty():
            pending = _regroup(
                pending, tokens, reduce(DataFrame.union, tried_groups), min_pages
            )
        if pending.isEmpty():
            return reduce(DataFrame.union, results)


def _group_fingerprint() -> Column:
    """Return an order-independent fingerprint of a group's pages."""
    return bit_xor("page").alias("members")


def _regroup(
    pages: DataFrame, tokens: DataFrame, tried_groups: DataFrame, min_pages: int
) -> DataFrame:
    """Split each group by ``mark``, each page's highest-support tag missing from the template.

    Subgroups that are too small or were already tried are merged into one group per host.
    """

    def filter_new_groups(df: DataFrame) -> DataFrame:
        groups = df.groupBy(LAYOUT_KEYS).agg(
            _group_fingerprint(), count("*").alias("size")
        )
        groups = groups.where(col("size") >= min_pages).join(
            tried_groups, ["host", "members"], "anti"
        )
        df = lookup_join(
            df, broadcast_if_small(materialize(groups)), LAYOUT_KEYS, "inner"
        )
        return materialize(
            df.withColumn("layout", col("members")).select(pages.columns)
        )

    rare_tags = broadcast_if_small(tokens).where("NOT frequent AND NOT printed")
    page_tokens = pages.select(
        *LAYOUT_KEYS, "page", explode(array_distinct("tokens")).alias("token")
    )
    page_tokens = lookup_join(
        page_tokens,
        rare_tags.select(*LAYOUT_KEYS, "token", "support"),
        [*LAYOUT_KEYS, "token"],
        "inner",
    )
    marker = max_by("token", struct("support", "token")).alias("mark")
    marked = lookup_join(
        pages.drop("mark"),
        page_tokens.groupBy("host", "page").agg(marker),
        ["host", "page"],
    )
    regrouped = filter_new_groups(
        materialize(marked.withColumn("layout", xxhash64("layout", "mark")))
    )
    remaining = lookup_join(
        pages, regrouped.select("host", "page"), ["host", "page"], "anti"
    )
    host_wide_cols = {"layout": lit(HOST_WIDE_LAYOUT), "mark": lit(None).cast("long")}
    return regrouped.union(filter_new_groups(remaining.withColumns(host_wide_cols)))


def _find_shared_tokens(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each layout's class tokens, dropping tagless classes, which are just shared text."""
    token = posexplode(arrays_zip("tokens", "kinds", "counts")).alias("position", "at")
    occurrences = outlines.select(*LAYOUT_KEYS, "mark", "page", token).where(
        "at.counts > 0"
    )
    tokens = occurrences.groupBy(*LAYOUT_KEYS, *named(token="at.tokens")).agg(
        *named(
            support=count("*"),
            vector=bit_xor(xxhash64("page", "at.counts")),
            position=avg("position"),
            printed=F.max("at.kinds") == TEXT,
            records=count_if(col("at.counts") > 1) > TOLERANCE * count("*"),
            marks=bool_or(col("mark").eqNullSafe(col("at.tokens"))),
        )
    )
    tokens = tokens.where(col("support") >= min_pages)
    tokens = lookup_join(tokens, outlines.groupBy(LAYOUT_KEYS).count(), LAYOUT_KEYS)
    tokens = tokens.withColumn("frequent", col("support") >= min_share * col("count"))
    has_tag = bool_or(~col("printed")).over(Window.partitionBy(*LAYOUT_KEYS, "vector"))
    return materialize(tokens.withColumn("has_tag", has_tag).where("has_tag"))


def _build_templates(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each layout's valid classes, with their nesting and article slots."""
    members = struct("position", "token", "vector", "printed", "records")
    classes_json = to_json(sort_array(collect_list(members))).alias("classes")
    by_layout = broadcast_if_small(
        materialize(classes.groupBy(LAYOUT_KEYS).agg(classes_json))
    )
    joined = lookup_join(
        outlines.select(*LAYOUT_KEYS, *PageOutline._fields),
        by_layout,
        LAYOUT_KEYS,
        "inner",
    )
    partial_stats = joined.mapInArrow(
        _collect_template_stats, from_arrow_schema(TEMPLATE_STATS_SCHEMA)
    )

    def page_fraction(flag: str) -> Column:
        return F.sum(col("pages") * col(flag).cast("int")) / F.sum("pages")

    page_counts = partial_stats.groupBy(TEMPLATE_STATS_SCHEMA.names[:-1]).agg(
        F.sum("pages").alias("pages")
    )
    token_stats = page_counts.groupBy(*LAYOUT_KEYS, "token").agg(
        *named(
            inside=max_by("inside", struct("pages", "inside")),
            is_valid=page_fraction("misplaced") <= TOLERANCE,
            articles=page_fraction("richest") > 0.5,
        )
    )
    # If their class is invalid, an element's opening and closing tags form their own valid class.
    vector = when(col("is_valid"), col("vector")).otherwise(F.abs("token"))
    tokens = classes.join(token_stats, [*LAYOUT_KEYS, "token"]).where(
        "is_valid OR NOT printed"
    )
    columns = ["token", "vector", "position", "inside", "marks", *Template._fields]
    return tokens.withColumn("vector", vector).select(*LAYOUT_KEYS, *columns)


def _choose_layouts(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``layout`` of each ``source`` that doesn't use the host-wide template.

    Prefer the first layout whose article slot the page fills, falling back to the last layout
    whose marker token it contains.
    """
    token = explode(array_distinct("tokens")).alias("token")
    page_tokens = outlines.select("host", "source", "slots", token)
    page_tokens = page_tokens.withColumn(
        "filled", array_contains("slots", col("token"))
    ).drop("slots")
    layout_tokens = templates.where("articles OR marks")
    layout_tokens = materialize(
        layout_tokens.select(*LAYOUT_KEYS, "step", "token", "articles", "marks")
    )
    page_tokens = lookup_join(
        page_tokens, broadcast_if_small(layout_tokens), ["host", "token"], "inner"
    )
    match_flags = named(
        fits=bool_or(col("articles") & col("filled")), marked=bool_or("marks")
    )
    candidates = (
        page_tokens.groupBy(*LAYOUT_KEYS, "step", "source")
        .agg(*match_flags)
        .where("fits OR marked")
    )
    priority = when(col("fits"), -col("step")).otherwise(col("step"))
    best_layout = max_by("layout", struct("fits", priority, "marked", "layout")).alias(
        "layout"
    )
    page_layouts = candidates.groupBy("host", "source").agg(best_layout)
    return materialize(page_layouts.where(col("layout") != HOST_WIDE_LAYOUT))


def _collect_template_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's pages by class order, class nesting and the slot with the most prose."""

    @lru_cache(maxsize=256)
    def parse_classes(classes_json: str) -> tuple[dict[int, tuple[int, int]], Template]:
        members = json.loads(classes_json)
        token_index = {
            member["token"]: (member["vector"], rank)
            for rank, member in enumerate(members)
        }
        text_tokens = frozenset(
            member["token"] for member in members if member["printed"]
        )
        record_tokens = frozenset(
            member["token"] for member in members if member["records"]
        )
        return token_index, Template(text_tokens, record_tokens)

    for batch in slices(batches, "classes"):
        page_counts = Counter()
        columns = (
            batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
        )
        for host, layout, *outline, classes_json in zip(*columns, strict=True):
            token_index, template = parse_classes(classes_json)
            outline = PageOutline(*(column.tolist() for column in outline))
            slot_weights = prose_weight_by_slot(outline, template)
            token_order = tuple(
                token for token in dict.fromkeys(outline.tokens) if token in token_index
            )
            page_counts[
                host,
                layout,
                classes_json,
                token_order,
                max(slot_weights, key=slot_weights.get),
            ] += 1
        rows = [
            (
                host,
                layout,
                token,
                parent_class,
                misplaced,
                token == top_slot,
                page_count,
            )
            for (
                host,
                layout,
                classes_json,
                token_order,
                top_slot,
            ), page_count in page_counts.items()
            for token, parent_class, misplaced in nest_classes(
                token_order, parse_classes(classes_json)[0]
            )
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(TEMPLATE_STATS_SCHEMA))
        )


def nest_classes(
    tokens: tuple[int, ...], token_index: dict[int, tuple[int, int]]
) -> Iterator[tuple[int, int | None, bool]]:
    """Yield each of a page's tokens with its parent class and whether it is misplaced.

    ``token_index`` maps each token to its class and rank. A token is misplaced if it is out of
    order within its class, or if its class spans more than one gap of another class.
    """
    ranks_by_class = defaultdict(list)
    for token in tokens:
        ranks_by_class[token_index[token][0]].append(token_index[token][1])
    in_order = {
        rank
        for ranks in ranks_by_class.values()
        for rank in _longest_increasing_subsequence(ranks)
    }
    stack = [None]
    parents = {}
    crossing_classes = set()
    for vector, rank in map(token_index.get, tokens):
        if rank not in in_order:
            continue
        if vector not in parents:
            parents[vector] = stack[-1]
            stack.append(vector)
        elif vector in stack:
            del stack[stack.index(vector) + 1 :]
        else:
            crossing_classes.add(vector)
    for token in tokens:
        vector, rank = token_index[token]
        yield token, parents[vector], vector in crossing_classes or rank not in in_order


def _longest_increasing_subsequence(ranks: list[int]) -> Iterator[int]:
    """Yield a longest increasing subsequence in reverse order."""
    tails, predecessors = [], {}
    for rank in ranks:
        length = bisect_left(tails, rank)
        predecessors[rank] = tails[length - 1] if length else None
        tails[length : length + 1] = [rank]
    rank = tails[-1]
    while rank is not None:
        yield rank
        rank = predecessors[rank]


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=256)
    def parse_template(template_json: str | None) -> Template:
        return Template(*map(frozenset, json.loads(template_json or "[]")))

    for batch in slices(batches, "html"):
        pairs = zip(
            batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True
        )
        texts = [
            extract_article_text(parse_page(html), parse_template(template))
            for html, template in pairs
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
