"""Reconstruct paginated downloads from the results feed's response log.

Retries are deduplicated to one page per offset before aggregation, so a download's row never holds more data than the
document built from it.
"""

from pyspark.sql import DataFrame

from lapwright.domain import RACE_KEY
from lapwright.functions.parsing import integer
from lapwright.functions.sql import array, is_in, named_columns, record
from lapwright.operators.frames import first_per_key
from lapwright.sources.documents import (
    FIRST_RACE,
    RACES_PATH,
    flatten_arrays,
    length,
    parse_bodies,
)

LATEST_RESPONSE_ORDER = ["fetched_at DESC", "page_id DESC"]
HAS_RACE = f"(http_status <=> 200 AND {length(RACES_PATH)} > 0)"


def parse_pages(responses: DataFrame, schema: str) -> DataFrame:
    """Add the parsed ``doc``, its pagination fields, and a ``usable`` flag marking responses that are valid pages."""
    pagination_exprs = {
        f"body_{field}": integer(f"doc.MRData.{field}", "BIGINT")
        for field in ("offset", "limit", "total")
    }
    return parse_bodies(responses, schema).selectExpr(
        "*",
        *(f"{sql} AS {name}" for name, sql in pagination_exprs.items()),
        " AND ".join([HAS_RACE, *(f"{name} IS NOT NULL" for name in pagination_exprs)])
        + " AS usable",
    )


def collect_pages_by_race(responses: DataFrame, dataset: str, schema: str) -> DataFrame:
    """Return one row per requested race, with ``pages`` holding the latest usable page per offset, sorted by offset."""
    page_expr = record(
        {
            "page_offset": "bigint(page_offset)",
            "fetched_at": "fetched_at",
            "page_id": "page_id",
            "next_offset": "try_add(body_offset, body_limit)",
            "total": "body_total",
            "race": FIRST_RACE,
        }
    )
    pages = parse_pages(
        responses.filter(is_in("dataset", [dataset])), schema
    ).selectExpr(
        *RACE_KEY,
        "circuit_id",
        "page_offset",
        "fetched_at",
        "page_id",
        f"if(usable, {page_expr}, NULL) AS page",
    )
    latest_pages = first_per_key(
        pages, [*RACE_KEY, "page_offset"], ["page IS NULL", *LATEST_RESPONSE_ORDER]
    )
    return latest_pages.groupBy(*RACE_KEY).agg(
        *named_columns(
            circuit_id="min(circuit_id)", pages="sort_array(collect_list(page))"
        )
    )


def merge_page_lists(*page_lists: str) -> str:
    """Build SQL that merges nullable ``pages`` arrays, keeping the latest page per offset, sorted by offset."""
    latest_pages_expr = "filter(sorted, (page, at) -> NOT page.page_offset <=> get(sorted, at + 1).page_offset)"
    return f"transform(array(sort_array({flatten_arrays(array(page_lists))})), sorted -> {latest_pages_expr})[0]"


def follow_pagination(pages: str) -> str:
    """Build SQL that traverses ``pages`` from offset 0 as a client would, following each page's next offset.

    The result is a struct of the ``visited`` offsets, the ``next_offset`` to request, and the ``ending``: 'finished'
    once the first page's total is reached, 'stalled' if a page doesn't advance, or 'interrupted' if a page is missing.
    The traversal only moves forward, so a single pass in offset order is enough.
    """
    initial_state = record(
        {
            "visited": "CAST(array() AS ARRAY<BIGINT>)",
            "next_offset": "0L",
            "ending": "'interrupted'",
        }
    )
    next_state = record(
        {
            "visited": "array_append(so_far.visited, page.page_offset)",
            "next_offset": "greatest(page.next_offset, page.page_offset)",
            "ending": f"""CASE
                WHEN page.next_offset >= {pages}[0].total THEN 'finished'
                WHEN page.next_offset <= page.page_offset THEN 'stalled'
                ELSE 'interrupted'
            END""",
        }
    )
    is_next_page = (
        "so_far.ending = 'interrupted' AND page.page_offset = so_far.next_offset"
    )
    return f"aggregate({pages}, {initial_state}, (so_far, page) -> if({is_next_page}, {next_state}, so_far))"


def with_pagination_state(downloads: DataFrame) -> DataFrame:
    """Add each download's ``ending`` and ``next_offset``, and filter ``pages`` to those visited during pagination."""
    return downloads.selectExpr(
        "*", f"{follow_pagination('pages')} AS walk"
    ).selectExpr(
        "* EXCEPT (pages, walk)",
        "walk.ending",
        "walk.next_offset",
        "filter(pages, page -> array_contains(walk.visited, page.page_offset)) AS pages",
    )
