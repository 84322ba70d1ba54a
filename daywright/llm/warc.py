"""A content-addressed web archive that stores deduplicated payloads separately from headers.

A record is a row with binary ``header`` and ``payload`` columns. The header is everything before
the payload in a WARC file, including the HTTP header. An archive is a directory with two tables:

* ``payloads`` holds each distinct payload, keyed and bucketed by its SHA-256 address;
* ``headers`` holds every record's exact header bytes and the address of its payload.

Reads join the two tables without shuffling the payloads, and verify each against its address.
"""

import json
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.errors import TableNotFound, TargetExists
from daywright.llm.support.buckets import read_buckets, write_buckets
from daywright.llm.support.frames import (
    join_lookup,
    save,
    slice_count,
    get_shuffle_partitions,
)
from daywright.sources.files import Folder

_MANIFEST_FILE = "_archive.json"
_PAYLOAD_SCHEMA = "address binary, payload binary, slices bigint"
_HEADER_SCHEMA = "address binary, header binary, slice bigint"

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def address_of(payload: Column) -> Column:
    """Return the SHA-256 digest used as the payload's content address."""
    return F.unhex(F.sha2(payload, 256))


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_chunks, ""), _SPARK_BASE32, _RFC_BASE32)


def header_field(header: Column, name: str) -> Column:
    """Extract a WARC field value from a binary header, or null if the field is missing."""
    warc_header = F.substring_index(header.cast("string"), _CRLF * 2, 1)
    values = F.regexp_extract_all(
        warc_header, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)"), 1
    )
    return F.get(values, 0)


def _header_block(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header from the start line, the non-null fields and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat(F.concat_ws(_CRLF, F.lit(start_line), *lines), F.lit(_CRLF * 2))


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the URL to prevent header injection."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _record_id(page: Column) -> Column:
    """Derive a deterministic UUID from the page and its payload, stable across task retries."""
    digest = F.md5(F.concat(F.to_json(page).cast("binary"), F.col("address")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def build_page_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a WARC 1.1 record dated ``captured_at`` per row of ``page_id``, ``url`` and ``html``.

    The payload is the full HTML in UTF-8, or empty if null. Among pages with identical payloads,
    the one with the highest id gets a ``response`` record and the rest get ``revisit`` records that
    refer to it. A null id ranks lowest and is omitted from the header. Rows tied for the highest id
    are all responses, and duplicate rows produce identical records. A null URL becomes
    ``about:blank``. Other columns are ignored, and empty input produces no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page, payload = F.col("page"), F.col("payload")
    hashed_df = pages.select(
        F.struct("page_id", _target_uri(F.col("url")).alias("uri")).alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("address", address_of(payload))
    payload_groups = hashed_df.groupBy("address").agg(
        F.max(page).alias("original"), F.count("*").alias("n")
    )
    duplicates = save(payload_groups.filter("n > 1").drop("n"), "repeated-payloads")

    original = F.col("original")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(page.page_id)
    http_header = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length(payload),
        },
    )
    warc_header = _header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page),
            "WARC-Date": date,
            "WARC-Target-URI": page.uri,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(payload)),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, original.uri),
            "Page-ID": page.page_id,
            "Refers-To-Page-ID": F.when(is_revisit, original.page_id),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.length(http_header)
            + F.when(is_revisit, 0).otherwise(F.length(payload)),
        },
    )
    header = F.concat(warc_header, http_header).cast("binary")
    return join_lookup(hashed_df, duplicates, "address").select(
        header.alias("header"), payload
    )


def write_archive(records: DataFrame, path: str, records_per_slice: int = 200) -> None:
    """Atomically write ``records`` to a new archive at ``path``.

    Payloads with the same address are compared byte by byte, and the write fails on a hash
    collision. Null payloads are stored as empty. When more than ``records_per_slice`` records share
    a payload, they are salted into slices to avoid join skew on read.
    """
    spark = records.sparkSession
    n_buckets = get_shuffle_partitions(records.sparkSession)
    folder = Folder(spark, path)
    if folder.has_file(_MANIFEST_FILE):
        raise TargetExists(f"there is already an archive at {path}")
    filled_df = records.select(
        "header", F.coalesce("payload", F.lit(b"")).alias("payload")
    )
    hashed_df = filled_df.withColumn("address", address_of(F.col("payload")))
    collision_error = F.raise_error("different payloads have the same SHA-256 digest")
    deduplicated_df = hashed_df.groupBy("address").agg(
        F.collect_set(F.col("payload").cast("string")).alias("forms"),
        slice_count(F.count("*"), records_per_slice).alias("slices"),
    )
    unique_payload = F.when(
        F.size("forms") == 1, F.col("forms")[0].cast("binary")
    ).otherwise(collision_error)

    with folder.staging("tables-") as tables_dir:
        tables_path = f"{folder.path}/{tables_dir}"
        payloads = deduplicated_df.select(
            "address", unique_payload.alias("payload"), "slices"
        )
        write_buckets(payloads, f"{tables_path}/payloads", "address", n_buckets)
        stored_df = spark.read.schema(_PAYLOAD_SCHEMA).parquet(
            f"{tables_path}/payloads"
        )
        hot_keys = save(
            stored_df.select("address", "slices").filter("slices > 1"),
            "popular-payloads",
        )
        salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "slices").alias(
            "slice"
        )
        headers = join_lookup(hashed_df.drop("payload"), hot_keys, "address")
        headers.select("address", "header", salt).write.parquet(
            f"{tables_path}/headers"
        )
        folder.create_text(
            _MANIFEST_FILE, json.dumps({"tables": tables_dir, "buckets": n_buckets})
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every stored ``header`` and ``payload``, along with the serialized WARC ``record``.

    Revisit rows include the full payload, although their ``record`` omits it. The read fails if a
    payload is missing or its digest does not match its address.
    """
    folder = Folder(spark, path)
    if not folder.has_file(_MANIFEST_FILE):
        raise TableNotFound(f"there is no archive at {path}")
    manifest = json.loads(folder.read_text(_MANIFEST_FILE))
    tables_path = f"{folder.path}/{manifest['tables']}"
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{tables_path}/headers")
    payloads = read_buckets(
        spark,
        f"{tables_path}/payloads",
        _PAYLOAD_SCHEMA,
        "address",
        manifest["buckets"],
    )

    salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    replicas = payloads.filter("slices > 1").withColumn("slice", salts).hint("merge")
    unsalted_df = headers.filter("slice IS NULL").join(
        payloads.hint("merge"), "address", "left"
    )
    salted_df = headers.filter("slice IS NOT NULL").join(
        replicas, ["address", "slice"], "left"
    )

    header = F.col("header")
    payload = F.col("payload")
    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    )
    verified = F.when(address_of(payload) == F.col("address"), payload).otherwise(
        integrity_error
    )
    body = F.when(header_field(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(
        payload
    )
    return (
        unsalted_df.unionByName(salted_df)
        .select(header, verified.alias("payload"))
        .withColumn("record", F.concat(header, body, F.lit(_CRLF.encode() * 2)))
    )
