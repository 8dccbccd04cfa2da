"""Read and write WARC archives that deduplicate payloads using revisit records.

Only headers are shuffled by payload digest. Payloads go directly from the scan to the archive, or
are shuffled by page id if there are too many revisits to broadcast, so a frequent payload does not
cause partition skew.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.llm.inputs import deduplicate_by_id, utf8
from verandah.llm.warc_files import BLANK_LINE, read_records, write_records
from verandah.operators.joins import enrich, salted_join
from verandah.operators.ranking import top_per_key
from verandah.sources.scratch import materialize_as_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_deduplicated(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to archives in a new directory.

    Among identical payloads of at least `min_bytes`, the smallest page id is written as a response
    and the rest as revisits. Smaller payloads, including empty ones, are always responses. Headers
    are regenerated and dated `captured_at` (default: now). A missing URL defaults to
    `urn:page:<id>`, and line breaks, tabs and spaces in URLs are percent-encoded.
    """
    captures = deduplicate_by_id(pages, "page_id", "html", "url").select(
        F.col("page_id").cast("long"),
        _target_uri().alias("uri"),
        utf8("html").alias("payload"),
        F.sha2(utf8("html"), 256).alias("digest"),
    )
    headers = materialize_as_table(
        captures.filter(F.length("payload") >= min_bytes).drop("payload")
    )
    originals = (
        headers.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "uri")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    revisits = enrich(headers, originals, ["digest"], "inner").filter(
        "page_id > original.page_id"
    )
    enriched = enrich(captures, revisits.select("page_id", "original"), ["page_id"])
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_records(enriched.select(_build_warc_record(warc_date)), output_dir)


def read_captures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory of archives, without resolving revisits.

    Columns: `page_id` (null in other tools' archives), `record_id`, `record_type`, `url`, `digest`
    (prefixed with its algorithm) and, for responses, `payload` and `payload_bytes`. The job fails
    if a payload does not match its declared SHA-256 digest.
    """
    headers = F.col("headers")
    payload = F.col("payload")
    is_response = headers["warc-type"] == "response"
    expected = headers["warc-payload-digest"]
    actual = F.concat(F.lit("sha256:"), F.sha2(payload, 256))
    is_corrupt = (
        is_response & expected.rlike("^sha256:[0-9a-f]{64}$") & (expected != actual)
    )
    digest_error = F.raise_error(
        F.concat_ws(" ", F.lit("wrong digest in"), headers["warc-record-id"])
    )
    digest = F.when(is_corrupt, digest_error).otherwise(
        F.coalesce(expected, F.when(is_response, actual))
    )
    records = read_records(spark, input_dir).filter(
        headers["warc-type"].isin("response", "revisit")
    )
    return records.select(
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        digest.alias("digest"),
        F.when(is_response, F.length(payload).cast("long")).alias("payload_bytes"),
        F.when(is_response, payload).alias("payload"),
    )


def resolve_revisits(captures: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Join revisits to responses on digest to fill in the payload size and, optionally, payload.

    Adds `refers_to` and `refers_to_record`, the page id and record id of the matching response. If
    several match, the one with the smallest ids is used. Both columns are null for responses and
    for unmatched revisits, which also have a null size.
    """
    payload_cols = ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    materialized = materialize_as_table(
        captures if with_payloads else captures.drop("payload")
    )
    responses = materialized.filter("record_type = 'response'")
    originals = top_per_key(
        responses, ["digest"], ["page_id", "record_id"], 1, "rank"
    ).selectExpr(
        "digest", *payload_cols, "page_id AS refers_to", "record_id AS refers_to_record"
    )
    revisits = materialized.filter("record_type = 'revisit'").drop(*payload_cols)
    resolved = salted_join(revisits, originals, ["digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _target_uri() -> Column:
    uri = F.coalesce(
        F.nullif("url", F.lit("")), F.format_string("urn:page:%s", "page_id")
    )
    for char in "\t\n\r ":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _record_id(page_id_col: str, warc_date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record."""
    name_hash = F.md5(F.concat_ws(" ", page_id_col, "digest", F.lit(warc_date)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_warc_record(warc_date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", warc_date),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original.page_id", warc_date)),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    sep = F.lit(BLANK_LINE)
    return F.concat(
        warc_header.cast("binary"), sep, http_header.cast("binary"), body, sep
    ).alias("record")
