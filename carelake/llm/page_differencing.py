"""Main text extraction by page diffing: lines shared with the pages at the nearest URLs are treated as site template."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from carelake.llm.batches import (
    arrow_schema,
    map_slices,
    owners,
    to_strings,
    to_utf8_bytes,
    with_computed_columns,
    with_joined_columns,
)
from carelake.llm.markup import CHROME, PROSE, UNMARKED, parse_page
from carelake.llm.ordering import with_exclusive_prefix_sums
from carelake.sources.workspace import broadcast_if_small, materialise

# Articles quote each other, so lines marked as article prose are removed only if this many comparison pages all have them.
COMPARISON_PAGES = 6

# The initial search for comparison pages covers this many pages and near-duplicate runs on either side in URL order.
_NEIGHBOR_RADIUS = 8
_PAGES_PER_BLOCK = 128

# Minimum fraction of shared text for a neighbour to be a near duplicate, keyed by whether the headlines match.
# The same threshold must also be met after excluding text that is common to the host.
_NEAR_DUPLICATE_THRESHOLDS = {True: 0.5, False: 0.95}

# Differences smaller than this, such as an advert or a timestamp, don't distinguish pages with the same headline.
_SNIPPET_BYTES = 128

_URL_PATTERN = (
    r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_LINE_DTYPE = np.dtype([("hash", "<u8"), ("length", "<u2"), ("kind", "u1")])
_OCCURRENCES_SCHEMA = (
    "host string, pages_before long, headline long, line long, kind int"
)
_RUN_STARTS_SCHEMA = "pages_before long, runs int"
_PAGE_DIFF_SCHEMA = (
    "key binary, shared array<int>, search struct<host string, path string, pages_before long, headline long, "
    "sketch binary, common array<long>, matches array<binary>, first_seen long, last_seen long>"
)


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``: the non-template lines, joined by newlines.

    Each page is aligned by longest common subsequence with a comparison page, the page on the same host with
    the nearest ``url`` path, and the shared lines are removed. The search skips any number of near duplicates:
    each run of consecutive near duplicates is represented by one page, and a page with too few comparison pages
    in nearby runs falls back to all other runs on its host. Lines common to the host are not evidence of
    duplication, so a short article in a large template is still diffed.
    Diffing can't detect boilerplate that varies between pages, such as adverts and comments, so ``use_markup``
    also removes lines marked as page chrome, and requires more evidence to remove lines marked as article prose.

    Null or empty html yields empty text. A page with no URL, or the only page on its host, has no comparison page
    and is filtered by markup alone. Distance ties are broken by URL order, and duplicate rows get the same text.
    Only line hashes are compared, in fixed-size blocks of pages, so a large host doesn't become a hot key.
    """
    packed = pages.select(
        struct("*").dropFields("html").alias("row"), "html", col("url").cast("string")
    )
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    with_url_parts = packed.select(
        "row", "html", lower(host).alias("host"), path.alias("path")
    )

    def parse_batch(html: pa.Array, hosts: pa.Array) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor()
        return zip(
            *(
                _build_page_sketch(*page, use_markup, compressor)
                for page in zip(to_strings(html), to_utf8_bytes(hosts))
            )
        )

    parsed = with_computed_columns(
        with_url_parts,
        ["html", "host"],
        parse_batch,
        "key binary, headline long, sketch binary, lines binary",
    )
    # Deduplicate pages with the same host and lines so they are diffed only once.
    distinct_pages = parsed.filter(col("host") != "").groupBy("key", "host", "sketch")
    distinct_pages = distinct_pages.agg(
        F.min("path").alias("path"),
        F.min("headline").alias("headline"),
        lit(1).alias("pages"),
    )
    sorted_pages, (n_pages,) = with_exclusive_prefix_sums(
        distinct_pages, ["host", "path", "key"], ["pages"]
    )
    diffs = _diff_pages(_with_common_lines(sorted_pages.drop("pages")), n_pages)

    with_diffs = with_joined_columns(
        parsed.select("row", "key", "lines"), col("key"), diffs
    )
    extracted = with_computed_columns(
        with_diffs, ["lines", "shared"], _extract_content_lines, "text string"
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in ("html", "text")
    )
    return extracted.select(*passthrough_columns, "text")


def _build_page_sketch(
    html: str, host: bytes, use_markup: bool, compressor: zstandard.ZstdCompressor
) -> tuple:
    """Return a page's key, headline hash, sketch (one record per line) and compressed non-chrome lines."""
    page = parse_page(html)
    kinds = page.kinds if use_markup else [UNMARKED] * len(page.lines)
    lines = [line.encode() for line in page.lines]
    records = [
        (xxh3_64_intdigest(line), min(len(line), 0xFFFF), kind)
        for line, kind in zip(lines, kinds)
    ]
    sketch = np.array(records, _LINE_DTYPE).tobytes()
    headline_hash = (
        xxh3_64_intdigest(page.headline.encode()) >> 1 if page.headline else None
    )
    candidate_text = b"\n".join(
        line for line, kind in zip(lines, kinds) if kind != CHROME
    )
    return (
        xxh3_128_digest(host + b"/" + sketch),
        headline_hash,
        sketch,
        compressor.compress(candidate_text),
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence (LCS), in ascending order.

    Uses Hirschberg's algorithm for linear memory, storing each DP table row as one integer (Hyyrö's bit vectors).
    """

    def compute_lcs_lengths(rows: Sequence[int], columns: Sequence[int]) -> np.ndarray:
        """Return the LCS length of ``rows`` with each prefix of ``columns``."""
        masks: dict[int, int] = dict.fromkeys(rows, 0)
        for i, value in enumerate(columns):
            if value in masks:
                masks[value] |= 1 << i
        row = full_mask = (1 << len(columns)) - 1
        for value in rows:
            matched = row & masks[value]
            row = ((row + matched) | (row - matched)) & full_mask
        increments = np.frombuffer(
            ((row ^ full_mask) << 1).to_bytes(len(columns) // 8 + 1, "little"), np.uint8
        )
        return np.cumsum(
            np.unpackbits(increments, count=len(columns) + 1, bitorder="little")
        )

    def align(indices: list[int], target: Sequence[int]) -> list[int]:
        common_values = {left[i] for i in indices}.intersection(target)
        indices, target = [j for j in indices if left[j] in common_values], [
            value for value in target if value in common_values
        ]
        values = [left[i] for i in indices]
        mid = len(indices) // 2
        if mid == 0 or values == target:
            return indices
        split = np.argmax(
            compute_lcs_lengths(values[:mid], target)
            + compute_lcs_lengths(values[mid:][::-1], target[::-1])[::-1]
        )
        return align(indices[:mid], target[:split]) + align(
            indices[mid:], target[split:]
        )

    return align(list(range(len(left))), right)


def _with_common_lines(pages: DataFrame) -> DataFrame:
    """Add ``common``, the hashes of each page's lines that are common to its host, or null if there are none.

    Frequency is counted by headline rather than by page, so duplicates of an article don't make its text common.
    If there are few headlines, or most pages share one, only a page's most frequent lines count. A common line must
    appear on at least three pages, and lines marked as article prose must appear under most headlines.
    """
    headlines_by_host = pages.groupBy("host", "headline").count().groupBy("host")
    majority_headline = when(
        2 * F.max("count") > F.sum("count"), max_by(struct("headline"), "count")
    )
    host_stats = headlines_by_host.agg(
        count("*").alias("host_headlines"), majority_headline.alias("usual")
    )
    lines = map_slices(
        pages.select("sketch", "host", "pages_before", "headline"),
        _explode_line_occurrences,
        _OCCURRENCES_SCHEMA,
        "sketch",
    )
    min_kind = F.min("kind").alias("kind")
    line_counts = lines.groupBy("host", "line", "headline").agg(
        count("*").alias("pages"), min_kind
    )
    line_counts = line_counts.groupBy("host", "line").agg(
        F.sum("pages").alias("pages"), count("*").alias("headlines"), min_kind
    )
    has_many_headlines = col("headlines") > COMPARISON_PAGES
    has_most_headlines = 2 * col("headlines") > col("host_headlines")
    line_counts = line_counts.filter(col("pages") > 2).join(host_stats, "host")
    line_counts = materialise(
        line_counts.filter(
            (col("kind") != PROSE) | (has_many_headlines & has_most_headlines)
        ).drop("kind")
    )
    if line_counts.isEmpty():
        return pages.withColumn("common", lit(None).cast("array<long>"))

    is_majority_headline = col("usual").eqNullSafe(struct("headline"))
    is_unmarked = col("kind") == UNMARKED
    is_common = has_many_headlines & (is_unmarked | has_most_headlines)
    is_likely_common = is_unmarked & (has_most_headlines | is_majority_headline)
    line_stats = struct(
        "line", "pages", is_common.alias("sure"), is_likely_common.alias("likely")
    )
    repeated_lines = lines.join(line_counts, ["host", "line"]).groupBy("pages_before")
    repeated_lines = repeated_lines.agg(
        collect_list(line_stats).alias("facts"), F.max("pages").alias("widest")
    )
    common_lines = F.filter(
        "facts",
        lambda stats: stats["sure"]
        | (stats["likely"] & (stats["pages"] == col("widest"))),
    )
    return pages.join(
        materialise(
            repeated_lines.select("pages_before", common_lines["line"].alias("common"))
        ),
        "pages_before",
        "left",
    )


def _explode_line_occurrences(sketches: pa.Array, *details: pa.Array) -> list:
    """Emit one row per distinct line per page. Chrome lines are kept only as a frequency baseline for unmarked lines."""
    pages = [np.frombuffer(sketch, _LINE_DTYPE) for sketch in to_utf8_bytes(sketches)]
    pages = [
        lines if UNMARKED in lines["kind"] else lines[lines["kind"] != CHROME]
        for lines in pages
    ]
    pages = [lines[np.unique(lines["hash"], return_index=True)[1]] for lines in pages]
    lines, page_indices = np.concatenate(pages), owners(
        np.array([len(lines) for lines in pages])
    )
    return [
        *(column.take(page_indices) for column in details),
        lines["hash"].astype(np.int64),
        lines["kind"].astype(np.int32),
    ]


def _diff_pages(pages: DataFrame, n_pages: int) -> DataFrame:
    """Return the ``key`` of each page with lines to remove, and the indices of those ``shared`` lines."""
    run_starts = _find_run_starts(pages, n_pages)
    position = col("pages_before")
    neighbor_range = least(position - _NEIGHBOR_RADIUS, "first_served"), greatest(
        position + _NEIGHBOR_RADIUS, "last_served"
    )
    blocks = _in_blocks(pages.join(run_starts, "pages_before", "left"), *neighbor_range)
    schema = arrow_schema(_PAGE_DIFF_SCHEMA)
    diffs = materialise(
        blocks.applyInArrow(
            lambda block: pa.Table.from_pylist(_diff_block(block), schema),
            _PAGE_DIFF_SCHEMA,
        )
    )
    unresolved_pages = diffs.filter(col("search").isNotNull()).select("key", "search.*")
    if unresolved_pages.isEmpty():
        return diffs.drop("search")
    same_host_pages = pages.join(
        broadcast_if_small(unresolved_pages.select("host").distinct()),
        "host",
        "left_semi",
    )
    fallback_diffs = _diff_against_host_runs(
        unresolved_pages, same_host_pages.join(run_starts, "pages_before", "left_semi")
    )
    return diffs.join(fallback_diffs, "key", "left").select(
        "key", coalesce("further", "shared").alias("shared")
    )


def _in_blocks(
    pages: DataFrame, first_position: Column, last_position: Column
) -> GroupedData:
    """Replicate each page to every block overlapping ``[first_position, last_position]`` and group by block."""
    block_ids = sequence(
        floor(first_position / _PAGES_PER_BLOCK),
        floor(last_position / _PAGES_PER_BLOCK),
    )
    return pages.withColumn("block", explode(block_ids)).groupBy("block")


def _find_run_starts(pages: DataFrame, n_pages: int) -> DataFrame:
    """Return the start position of each near-duplicate run, and the range of positions whose search radius includes it."""
    position = col("pages_before")
    run_index = col("runs_before")
    start_positions = _in_blocks(
        pages.drop("key", "path"), position, position + 1
    ).applyInArrow(_find_run_starts_in_block, _RUN_STARTS_SCHEMA)
    run_starts, _ = with_exclusive_prefix_sums(
        materialise(start_positions), ["pages_before"], ["runs"]
    )
    lower_bounds = run_starts.select(
        (run_index + _NEIGHBOR_RADIUS).alias("runs_before"),
        position.alias("first_served"),
    )
    upper_bounds = run_starts.select(
        (run_index - _NEIGHBOR_RADIUS - 1).alias("runs_before"),
        (position - 1).alias("last_served"),
    )
    ranges = run_starts.join(lower_bounds, "runs_before", "left").join(
        upper_bounds, "runs_before", "left"
    )
    return ranges.drop("runs", "runs_before").fillna(
        {"first_served": 0, "last_served": n_pages - 1}
    )


def _find_run_starts_in_block(block: pa.Table) -> pa.Table:
    """Find the pages that start a run. A run continues while consecutive pages are mutual near duplicates."""
    run_starts = []
    for previous, page in pairwise([None, *block.sort_by("pages_before").to_pylist()]):
        if page["pages_before"] // _PAGES_PER_BLOCK == page["block"]:
            if (
                not previous
                or previous["host"] != page["host"]
                or _match_shared_lines(page, previous)
                or _match_shared_lines(previous, page)
            ):
                run_starts.append({"pages_before": page["pages_before"], "runs": 1})
    return pa.Table.from_pylist(
        run_starts, pa.schema([("pages_before", pa.int64()), ("runs", pa.int32())])
    )


def _diff_block(block: pa.Table) -> list[dict]:
    """Diff the pages in a block. Pages and run starts replicated from other blocks are used only for comparison."""
    pages = block.sort_by("pages_before").to_pylist()
    run_starts = []
    diffs = []
    for page in pages:
        if page["first_served"] is not None:
            run_starts.append(page)
        page["run"] = len(run_starts) - 1
    for i, page in enumerate(pages):
        if page["pages_before"] // _PAGES_PER_BLOCK == page[
            "block"
        ] and _content_length(_unpack_line_records(page)):
            nearby_pages, nearby_runs = (
                [
                    other
                    for other in candidates[
                        max(index - _NEIGHBOR_RADIUS, 0) : index + _NEIGHBOR_RADIUS + 1
                    ]
                    if other["host"] == page["host"]
                ]
                for candidates, index in ((pages, i), (run_starts, page["run"]))
            )
            diffs.append(_diff_page(page, nearby_pages, nearby_runs))
    return [diff for diff in diffs if diff["shared"] or diff["search"]]


def _diff_page(page: dict, nearby_pages: list[dict], nearby_runs: list[dict]) -> dict:
    """Return the lines to remove from a page, plus its ``search`` state if it needs a wider search for comparison pages."""
    covered_runs = {other["run"] for other in nearby_pages}
    candidates = [other for other in nearby_pages if other is not page] + [
        start for start in nearby_runs if start["run"] not in covered_runs
    ]
    candidates.sort(key=lambda other: _distance(page, other))

    def iter_matches() -> Iterator[bytes]:
        return filter(None, (_match_shared_lines(page, other) for other in candidates))

    shared, is_resolved = _find_template_lines(page, iter_matches())
    search_state = None
    if not is_resolved and _NEIGHBOR_RADIUS in (
        page["run"] - nearby_runs[0]["run"],
        nearby_runs[-1]["run"] - page["run"],
    ):
        searched_range = {
            "first_seen": nearby_runs[0]["pages_before"],
            "last_seen": nearby_runs[-1]["pages_before"],
        }
        search_state = page | searched_range | {"matches": list(iter_matches())}
    return {"key": page["key"], "shared": shared, "search": search_state}


def _diff_against_host_runs(
    unresolved_pages: DataFrame, run_starts: DataFrame
) -> DataFrame:
    """Diff unresolved pages against all remaining runs on their hosts, returning the lines to remove as ``further``."""
    candidates = run_starts.select(
        "host", struct("path", "pages_before", "headline", "sketch").alias("other")
    )
    pairs = unresolved_pages.select(
        "key", "host", struct("*").dropFields("matches").alias("page")
    ).join(candidates, "host")
    pairs = pairs.filter(
        ~col("other.pages_before").between(
            col("page.first_seen"), col("page.last_seen")
        )
    )

    def compare_pairs(pages: pa.Array, candidates: pa.Array) -> Iterator[tuple]:
        return zip(
            *(
                (_distance(*pair), _match_shared_lines(*pair))
                for pair in zip(pages.to_pylist(), candidates.to_pylist())
            )
        )

    def resolve_template_lines(
        sketches: pa.Array, matches: pa.Array
    ) -> list[list[list[int]]]:
        return [
            [
                _find_template_lines({"sketch": sketch}, page_matches)[0]
                for sketch, page_matches in zip(
                    to_utf8_bytes(sketches), matches.to_pylist()
                )
            ]
        ]

    comparisons = with_computed_columns(
        pairs,
        ["page", "other"],
        compare_pairs,
        "distance array<long>, match binary",
        limit=None,
    )
    rank = (
        row_number().over(Window.partitionBy("key").orderBy("distance")).alias("rank")
    )
    nearest_matches = (
        comparisons.dropna(subset="match")
        .select("key", rank, "match")
        .filter(col("rank") <= COMPARISON_PAGES)
    )
    page_matches = nearest_matches.groupBy("key").agg(
        sort_array(collect_list(struct("rank", "match"))).alias("found")
    )
    matched_pages = unresolved_pages.join(page_matches, "key").select(
        "key", "sketch", concat("matches", "found.match").alias("matches")
    )
    return with_computed_columns(
        matched_pages,
        ["sketch", "matches"],
        resolve_template_lines,
        "further array<int>",
    ).select("key", "further")


def _unpack_line_records(page: dict) -> np.ndarray:
    return np.frombuffer(page["sketch"], _LINE_DTYPE)


def _content_length(lines: np.ndarray) -> int:
    return int(lines["length"][lines["kind"] != CHROME].sum())


def _distance(page: dict, other: dict) -> list[int]:
    offset = other["pages_before"] - page["pages_before"]
    return [-len(commonprefix([page["path"], other["path"]])), abs(offset), offset]


def _match_shared_lines(page: dict, other: dict) -> bytes | None:
    """Return a boolean mask of the lines ``page`` shares with ``other``, or None if ``other`` is a near duplicate."""
    lines = _unpack_line_records(page)
    shared = np.zeros(len(lines), bool)
    shared[
        longest_common_subsequence(
            lines["hash"].tolist(), _unpack_line_records(other)["hash"].tolist()
        )
    ] = True
    return None if _is_near_duplicate(page, other, shared) else shared.tobytes()


def _is_near_duplicate(page: dict, other: dict, shared: np.ndarray) -> bool:
    lines = _unpack_line_records(page)
    same_headline = page["headline"] == other["headline"]
    threshold = _NEAR_DUPLICATE_THRESHOLDS[
        same_headline and page["headline"] is not None
    ]
    if _content_length(lines[shared]) < threshold * _content_length(lines):
        return False
    if not page["common"] or (
        same_headline and _content_length(lines[~shared]) < _SNIPPET_BYTES
    ):
        return True
    is_distinctive = ~np.isin(lines["hash"].astype(np.int64), page["common"])
    return _content_length(
        lines[shared & is_distinctive]
    ) >= threshold * _content_length(lines[is_distinctive])


def _find_template_lines(
    page: dict, matches: Iterable[bytes]
) -> tuple[list[int], bool]:
    """Return the template lines' indices among the non-chrome lines, and whether there were enough comparison pages."""
    kinds = _unpack_line_records(page)["kind"]
    is_template = np.zeros(len(kinds), bool)
    candidate_prose = kinds == PROSE
    is_resolved = False
    for n_compared, match in enumerate(matches, 1):
        shared = np.frombuffer(match, bool)
        if n_compared == 1:
            is_template = shared & (kinds != PROSE)
        candidate_prose &= shared
        if is_resolved := n_compared == COMPARISON_PAGES or not candidate_prose.any():
            is_template |= candidate_prose
            break
    return np.flatnonzero(is_template[kinds != CHROME]).tolist(), is_resolved


def _extract_content_lines(packed: pa.Array, shared: pa.Array) -> list[list[str]]:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = []
    for compressed_lines, template_indices in zip(
        to_utf8_bytes(packed), shared.to_pylist()
    ):
        template_indices = set(template_indices or ())
        indexed_lines = enumerate(decompress(compressed_lines).decode().split("\n"))
        texts.append(
            "\n".join(line for i, line in indexed_lines if i not in template_indices)
        )
    return [texts]
