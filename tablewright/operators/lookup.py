"""Catalog lookups: stored search responses and throttled remote fetches.

Responses of the drink-catalog search service are kept as a table of
``(search_kind, search_term, fetched_at, status, body)``. Jobs read the
latest successful response per term from that table; new terms are fetched
by ``fetch_responses``, which calls a user-supplied function on the
executors, a bounded number of calls at a time, and returns rows ready to be
appended to the store. Spark may rerun a task, so responses are always
persisted before use rather than fetched inside the job that reads them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.nested import array_length, first_element_field
from tablewright.sources.schemas import LOOKUP_BODY

NAME_SEARCH = "s"
LETTER_LISTING = "f"

# A fetch function takes a search term and returns (HTTP status, body text or None).
Fetch = Callable[[str], tuple[int, str | None]]


def latest_responses(lookups: DataFrame, kind: str, ok_status: int = 200) -> DataFrame:
    """The latest successful response per search term of ``kind``.

    Returns ``search_term, fetched_at, drinks`` with ``drinks`` parsed from
    the body (null when the service found nothing). Rows alike in term and
    fetch time are copies, so ties do not matter.
    """
    ok = lookups.filter((F.col("search_kind") == kind) & (F.col("status") == ok_status))
    latest = ok.groupBy("search_term").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("body", "fetched_at").alias("body"),
    )
    return latest.select(
        "search_term", "fetched_at", F.from_json("body", LOOKUP_BODY)["drinks"].alias("drinks")
    )


def hit_count(drinks: Column) -> Column:
    """Number of catalog entries in a response, 0 when it found nothing."""
    return array_length(drinks).cast("long")


def first_hit(drinks: Column, field: str) -> Column:
    return first_element_field(drinks, field)


def letter_listing(lookups: DataFrame) -> DataFrame:
    """One row per drink in the latest listing of each first letter."""
    latest = latest_responses(lookups, LETTER_LISTING)
    return latest.select(F.col("search_term").alias("letter"), F.explode("drinks").alias("d")).select(
        "letter", F.col("d.idDrink").alias("idDrink"), F.col("d.strDrink").alias("strDrink"),
        F.col("d.strGlass").alias("strGlass"),
    )


def terms_to_fetch(terms: DataFrame, term_col: str, lookups: DataFrame, kind: str = NAME_SEARCH) -> DataFrame:
    """Distinct non-null terms with no successful stored response of ``kind``."""
    have = lookups.filter((F.col("search_kind") == kind) & (F.col("status") == 200)).select(
        F.col("search_term").alias(term_col)
    )
    return terms.select(term_col).filter(F.col(term_col).isNotNull()).distinct().join(have, term_col, "left_anti")


def fetch_responses(
    terms: DataFrame,
    term_col: str,
    fetch: Fetch,
    kind: str = NAME_SEARCH,
    parallel_calls: int = 1,
    delay_seconds: float = 1.0,
) -> DataFrame:
    """Call ``fetch`` once per row of ``terms`` and return response rows.

    The terms are spread over ``parallel_calls`` tasks and every task waits
    ``delay_seconds`` between calls, so the service sees at most
    ``parallel_calls / delay_seconds`` calls per second. ``fetch`` must be
    picklable (a module-level function or a callable object). Failed calls
    are returned with their status and a null body so they can be retried.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for term in batch[term_col]:
                status, body = fetch(term)
                out.append((kind, term, datetime.now(), int(status), body))
                if delay_seconds:
                    time.sleep(delay_seconds)
            yield pd.DataFrame(out, columns=["search_kind", "search_term", "fetched_at", "status", "body"])

    schema = "search_kind string, search_term string, fetched_at timestamp_ntz, status bigint, body string"
    spread = terms.select(term_col).repartition(max(1, parallel_calls), term_col)
    return spread.mapInPandas(run, schema)


class HttpSearch:
    """A picklable fetch function for a JSON search endpoint.

    ``url_template`` holds ``{term}``, which is URL-quoted per call.
    """

    def __init__(self, url_template: str, timeout: float = 10.0):
        self.url_template = url_template
        self.timeout = timeout

    def __call__(self, term: str) -> tuple[int, str | None]:
        from http.client import HTTPException
        from urllib.error import HTTPError
        from urllib.parse import quote
        from urllib.request import urlopen

        try:
            with urlopen(self.url_template.format(term=quote(term)), timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except HTTPError as err:
            return err.code, None
        except (OSError, HTTPException):  # no connection, or it broke off or timed out
            return 503, None
