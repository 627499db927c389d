"""Parse raw catalog page responses into typed listings.

Pages are parsed and cleaned in the tasks that read them. Deduplication runs afterwards, so it
shuffles the much smaller parsed rows rather than the response bodies.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstats.functions import listing_text
from shelfstats.functions.page_json import (
    LISTING_FIELD_TYPES,
    parse_listings_strict,
    is_complete_json,
    parse_listings_lenient,
)
from shelfstats.sources import schemas
from shelfstats.sources.sizes import repartition_if_small

LISTING_KEY = schemas.PAGE_POSITION.names
PAGE_KEY = LISTING_KEY[:-1]
# Sentinel ``pos`` for a page-level row.
WHOLE_PAGE = -1
# Reject reason for a page that arrives after its run has closed.
LATE = "late"
# Numeric fields, in validation order.
NUMERIC_FIELDS = (
    "itemid",
    "price",
    "itemsoldcntshow",
    "discount",
    "ratingscore",
    "review",
)

_FIELDS = [key.lower() for key in LISTING_FIELD_TYPES]
_ANSWER = StructType(
    [schemas.RESPONSES[name] for name in ("status", "content_type", "body")]
)
_WITH_NULLS = {"ignoreNullFields": "false"}


def list_runs(responses: DataFrame) -> list[int]:
    """Return the distinct collection run IDs in ascending order. There is about one run per day."""
    return responses.agg(F.sort_array(F.collect_set("batch_id"))).first()[0]


def _parse_pages(responses: DataFrame) -> DataFrame:
    """Add each page's ``outcome`` and, when the outcome is ``ok``, its ``listings`` array."""
    envelope_null_checks = [
        F.col(name).isNull() for name in (*PAGE_KEY, "run_date", "term")
    ]
    failure_reason = (
        F.when(F.greatest(*envelope_null_checks), "bad_envelope")
        .when(F.col("status").isNull(), "request_error")
        .when(F.col("status") != 200, "http_error")
        .when(F.col("content_type").startswith("text/html"), "html")
    )
    body = F.col("body")
    is_pending = F.col("outcome").isNull()
    needs_fallback = is_pending & F.col("listings").isNull()
    parse_outcome = F.when(F.col("listings").isNull(), "missing_items").otherwise("ok")
    return (
        repartition_if_small(responses)
        .withColumn("outcome", failure_reason)
        .withColumn("listings", F.when(is_pending, parse_listings_strict(body)))
        .withColumn(
            "outcome",
            F.when(needs_fallback & ~is_complete_json(body), "bad_json").otherwise(
                F.col("outcome")
            ),
        )
        .withColumn(
            "listings",
            F.when(needs_fallback, parse_listings_lenient(body)).otherwise(
                F.col("listings")
            ),
        )
        .withColumn("outcome", F.coalesce("outcome", parse_outcome))
    )


def with_page_outcome(responses: DataFrame) -> DataFrame:
    """Classify pages like :func:`classify_responses`, without deduplicating. Supports streaming input."""
    n_listings = F.coalesce(F.array_size("listings"), F.lit(0)).alias("n_listings")
    return _parse_pages(responses).select(
        *PAGE_KEY, "run_date", "term", "outcome", n_listings
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per page with its listing count and the first matching ``outcome``.

    ``bad_envelope``: the page's identifying metadata is incomplete. ``request_error``: no response was received.
    ``http_error``: the status is not 200. ``html``: a rate-limit page. ``bad_json``: the body is
    malformed. ``missing_items``: the body has no listings array. Otherwise ``ok``.
    """
    return with_page_outcome(responses).distinct()


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses whose outcome is ``ok``, with their original columns."""
    # Filter with explode: predicate pushdown would repeat the parse for every reference to its result.
    usable_filter = F.explode(F.when(F.col("outcome") == "ok", F.array(F.lit(True))))
    return (
        _parse_pages(responses)
        .withColumn("is_usable", usable_filter)
        .select(*responses.columns)
    )


def tag_listings(listings: DataFrame) -> DataFrame:
    """Use the run date as each listing's ``date`` and the search term as its ``category``."""
    return listings.withColumnsRenamed({"run_date": "date", "term": "category"})


def original_response_json() -> Column:
    """Serialize the response's status, content type and body as JSON."""
    return F.to_json(F.struct(*_ANSWER.names), _WITH_NULLS)


def with_original_response(rejected_df: DataFrame) -> DataFrame:
    """Parse a ``payload`` produced by :func:`original_response_json` back into the response columns."""
    return rejected_df.withColumn("answer", F.from_json("payload", _ANSWER)).select(
        *rejected_df.columns, "answer.*"
    )


def response_checksum() -> Column:
    """Return a hash that distinguishes different responses for the same page."""
    return F.xxhash64(
        "run_date", "term", F.col("status").cast("int"), "content_type", "body"
    )


def _explode_pages(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode pages into one row per listing, with one ``WHOLE_PAGE`` row for each page without listings."""
    page_cols = [
        *PAGE_KEY,
        "run_date",
        "term",
        "outcome",
        "failed_response",
        *passthrough_cols,
    ]
    listing_cols = [
        F.col("listing")[key].alias(key.lower()) for key in LISTING_FIELD_TYPES
    ]
    return (
        _parse_pages(responses)
        .withColumn(
            "failed_response",
            F.when(F.col("outcome") != "ok", original_response_json()),
        )
        .select(*page_cols, F.posexplode_outer("listings").alias("pos", "listing"))
        .select(
            *page_cols, F.coalesce("pos", F.lit(WHOLE_PAGE)).alias("pos"), *listing_cols
        )
        .transform(tag_listings)
    )


def extract_listings(responses: DataFrame) -> DataFrame:
    """Return one row per listing on a usable page, with its raw display values."""
    listings = _explode_pages(responses).filter(F.col("pos") != WHOLE_PAGE)
    return listings.select(*LISTING_KEY, *schemas.LISTING.names).distinct()


def _parse_value_columns(sold_mode: str) -> dict[str, Column]:
    return {
        "itemid": listing_text.parse_integer(F.col("itemid")),
        "price": listing_text.parse_decimal(F.col("price")),
        "itemsoldcntshow": listing_text.parse_sold_count(
            F.col("itemsoldcntshow"), sold_mode
        ),
        "discount": listing_text.parse_discount(F.col("discount")),
        "ratingscore": listing_text.parse_rating(F.col("ratingscore")),
        "review": listing_text.parse_review_count(F.col("review")),
    }


def read_values(raw: DataFrame, sold_mode: str = "compat") -> DataFrame:
    """Parse the six numeric fields, preserving the raw values in the ``shown`` struct.

    Fields that fail to parse become null and are listed in ``bad_columns``.
    """

    def is_invalid(name: str) -> Column:
        if name in ("price", "ratingscore"):
            return F.col(name).isNull() & ~listing_text.is_missing_decimal(
                F.col("shown")[name]
            )
        return F.col(name).isNull()

    invalid_name_arrays = (
        F.when(is_invalid(name), F.lit([name])).otherwise(F.array())
        for name in NUMERIC_FIELDS
    )
    typed_df = raw.withColumns(
        {**_parse_value_columns(sold_mode), "shown": F.struct(*_FIELDS)}
    )
    return typed_df.withColumn("bad_columns", F.concat(*invalid_name_arrays))


def normalize_listings(
    raw: DataFrame, sold_mode: str = "compat", on_error: str = "flag"
) -> DataFrame:
    """Typed listings, each ``seq`` once. ``reject_reason`` names a row's first unreadable column.

    With ``on_error="fail"`` the listings are checked at once, and the first unreadable value raises
    :class:`UnreadableListingError`.
    """
    if on_error not in ("flag", "fail"):
        raise ValueError(f"on_error must be 'flag' or 'fail', not {on_error!r}")
    listings = read_values(raw, sold_mode)
    if on_error == "fail":
        validate_listings(listings)
    return (
        with_reject_details(listings)
        .select(*schemas.OBSERVATIONS.names, "reject_reason")
        .distinct()
    )


class ListingParseError(ValueError):
    """Raised when a numeric field of a listing cannot be parsed."""


def validate_listings(listings: DataFrame) -> None:
    """Raise :class:`ListingParseError` for the invalid row with the lowest ``seq`` in :func:`read_values` output."""
    invalid_df = listings.filter(F.size("bad_columns") > 0).select(
        "seq", "bad_columns", "shown"
    )
    if row := invalid_df.orderBy("seq").first():
        column = row.bad_columns[0]
        raise ListingParseError(
            f"Row {row.seq}: cannot read {column} from {row.shown[column]!r}"
        )


def with_reject_details(listings: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the original content, ``payload``, to rows of :func:`read_values`."""
    reason = F.get("bad_columns", 0)
    payload = F.when(reason.isNotNull(), F.to_json("shown", _WITH_NULLS))
    return listings.withColumns({"reject_reason": reason, "payload": payload}).drop(
        "shown", "bad_columns"
    )


def read_pages(responses: DataFrame, sold_mode: str = "compat") -> DataFrame:
    """Parse and deduplicate all page content in a single pass over the response bodies.

    Returns one typed row per listing and one ``WHOLE_PAGE`` row for each failed or empty page.
    Use :func:`accepted_listings` and :func:`get_rejected_content` to split the result.
    """
    return _extract_page_content(responses, sold_mode).distinct()


def read_delivery(
    responses: DataFrame, sold_mode: str = "compat", last_run: int | None = None
) -> DataFrame:
    """Parse pages like :func:`read_pages`, adding each page's ``checksum`` and delivery count, ``n_copies``.

    Pages from runs up to and including ``last_run`` are not parsed. They are rejected as ``late`` with no payload.
    """
    is_closed = F.col("batch_id") <= F.lit(last_run)

    def replace_if_closed(name: str, replacement: str | None = None) -> Column:
        return F.when(is_closed, replacement).otherwise(F.col(name))

    checksummed_df = responses.withColumns(
        {"checksum": response_checksum(), "body": replace_if_closed("body")}
    )
    content = _extract_page_content(checksummed_df, sold_mode, "checksum")
    content = content.withColumns(
        {
            "reject_reason": replace_if_closed("reject_reason", LATE),
            "payload": replace_if_closed("payload"),
        }
    )
    return content.groupBy(*content.columns).agg(F.count("*").alias("n_copies"))


def _extract_page_content(
    responses: DataFrame, sold_mode: str, *passthrough_cols: str
) -> DataFrame:
    is_listing = F.col("pos") != WHOLE_PAGE
    failure_reason = F.nullif(F.col("outcome"), F.lit("ok"))
    return (
        _explode_pages(responses, *passthrough_cols)
        .transform(read_values, sold_mode)
        .transform(with_reject_details)
        .select(
            *LISTING_KEY,
            *schemas.LISTING.names,
            F.when(is_listing, F.col("reject_reason"))
            .otherwise(failure_reason)
            .alias("reject_reason"),
            F.when(is_listing, F.col("payload"))
            .otherwise(F.col("failed_response"))
            .alias("payload"),
            *passthrough_cols,
        )
    )


def accepted_listings(content: DataFrame) -> DataFrame:
    """Return the valid listings from :func:`read_pages` output."""
    accepted_df = content.filter(
        (F.col("pos") != WHOLE_PAGE) & F.col("reject_reason").isNull()
    )
    return accepted_df.select(*LISTING_KEY, *schemas.LISTING.names)


def get_rejected_content(content: DataFrame) -> DataFrame:
    """Return the failed pages and invalid listings from :func:`read_pages` output."""
    return content.filter(F.col("reject_reason").isNotNull()).select(
        *LISTING_KEY,
        F.col("date").alias("run_date"),
        F.col("category").alias("term"),
        F.col("reject_reason").alias("reason"),
        "payload",
    )


def compare_sold_parse_modes(raw: DataFrame) -> DataFrame:
    """Parse each listing's sold count in both ``scaled`` and ``compat`` modes and flag mismatches."""
    sold_text = F.col("sold_text")
    return (
        raw.select("seq", F.col("itemsoldcntshow").alias("sold_text"))
        .distinct()
        .withColumn("sold_scaled", listing_text.parse_sold_count(sold_text, "scaled"))
        .withColumn("sold_compat", listing_text.parse_sold_count(sold_text, "compat"))
        .withColumn("differs", ~F.col("sold_scaled").eqNullSafe(F.col("sold_compat")))
    )


def delivery_verdicts(listings: DataFrame) -> DataFrame:
    """Count the invalid values in :func:`read_values` output per date and category."""
    invalid_counts = [
        F.count_if(F.array_contains("bad_columns", name)).alias(f"bad_{name}")
        for name in NUMERIC_FIELDS
    ]
    return (
        listings.groupBy("date", "category")
        .agg(
            F.count("*").alias("n_listings"),
            *invalid_counts,
            F.count_if(F.size("bad_columns") > 0).alias("n_rejected"),
        )
        .withColumn("accepted", F.col("n_rejected") == 0)
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
