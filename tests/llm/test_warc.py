import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daywright.errors import TableNotFound, TargetExists
from daywright.llm import warc
from daywright.llm.warc_files import read_warc_files, split_records, write_warc_files
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import table
from tests.stops import fail_first_attempt, stopped_before_publishing

PAGE_SCHEMA = "page_id long, url string, html string, payload string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
# These pages are synthetic test data, including the header injection attempt.
ROWS = [
    (1, "http://a.example/1", "<p>é</p>", "not the payload"),
    (9, "http://a.example/9", "<p>é</p>"),
    (9, "http://a.example/9", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (2, "http://a.example/x y\r\nWARC-Type: revisit", "WARC/1.1\r\n\r\n\0" * 200_000),
    (3, "http://a.example/3", None),
    (4, "http://a.example/4", ""),
]


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1" and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


@pytest.fixture(scope="module")
def records(spark):
    return warc.build_page_records(table(spark, ROWS, PAGE_SCHEMA), NOON)


def test_records_round_trip_despite_task_retries(spark, records, tmp_path):
    warc.write_archive(fail_first_attempt(records), str(tmp_path), records_per_slice=2)
    archive_df = warc.read_archive(spark, str(tmp_path))
    assert collect_sorted_rows(archive_df.drop("record")) == collect_sorted_rows(
        records
    )
    assert spark.read.parquet(f"{tmp_path}/*/payloads").count() == 3

    record_refs, page_by_record_id = [], {}
    for _, payload, record in collect_sorted_rows(archive_df):
        fields, body = parse_record(record)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert fields["WARC-Date"] == "2024-05-01T12:00:00Z"
        assert body == (payload if fields["WARC-Type"] == "response" else b"")
        page_by_record_id[fields["WARC-Record-ID"]] = fields.get("Page-ID", "")
        record_refs.append((fields.get("Page-ID", ""), fields.get("WARC-Refers-To")))
    page_refs = sorted(
        (page_id, page_by_record_id.get(refers_to, ""))
        for page_id, refers_to in record_refs
    )
    assert page_refs == [
        ("", "9"),
        ("1", "9"),
        ("2", ""),
        ("3", "4"),
        ("4", ""),
        ("9", ""),
        ("9", ""),
    ]


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    def make_record(fields, block):
        header = b"WARC/1.0\r\n%b\r\ncontent-length:  %d" % (fields, len(block))
        return b"\r\n\r\n".join([header, block, b""])

    image = bytes(range(256)) + b"\r\n\r\n"
    http_content_type = b"Content-Type: application/http"
    originals = [
        make_record(b"WARC-Type: resource\r\nX-Odd: \xff", image),
        make_record(
            b"WARC-Type: response\r\n" + http_content_type,
            b"HTTP/1.0 200 OK\r\n\r\n" + image,
        ),
        make_record(
            b"WARC-Type: revisit\r\n" + http_content_type,
            b"HTTP/1.0 304 Same\r\n\r\nnote",
        ),
    ]
    (tmp_path / "one.warc").write_bytes(originals[0])
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, originals[1:])))
    warc.write_archive(
        read_warc_files(spark, f"{tmp_path}/*.warc*"), f"{tmp_path}/archive"
    )
    assert spark.read.parquet(f"{tmp_path}/archive/*/payloads").count() == 2
    write_warc_files(warc.read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/out")
    output_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("out/part-*"))
    assert output_bytes == b"".join(sorted(originals, key=output_bytes.index))
    for malformed in (originals[0][:-9], b"not a record"):
        with pytest.raises(ValueError, match="WARC"):
            list(split_records(io.BytesIO(malformed)))


def test_skewed_payload_reads_are_spread_across_partitions(
    spark, no_broadcasts, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages = spark.range(3000).selectExpr(
        "id page_id", "'u' url", "string(greatest(id, 1500)) html"
    )
    warc.write_archive(
        warc.build_page_records(pages), str(tmp_path), records_per_slice=50
    )
    archive_df = warc.read_archive(spark, str(tmp_path))
    assert "Bucketed: true" in get_physical_plan(archive_df)
    partition_ids = (
        archive_df.select(F.spark_partition_id().alias("task"), "payload")
        .toPandas()
        .task
    )
    assert len(partition_ids) == 3000 and partition_ids.value_counts().max() < 600


def test_read_detects_corrupt_payload(spark, records, tmp_path):
    warc.write_archive(records, str(tmp_path))
    for file in tmp_path.glob("*/payloads/*.parquet"):
        payload_table = pq.read_table(file)
        corrupt_payloads = pa.array([b"x"] * len(payload_table), pa.binary())
        pq.write_table(payload_table.set_column(1, "payload", corrupt_payloads), file)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_write_rejects_payload_hash_collisions(records, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "address_of", lambda payload: F.substring(payload, 1, 0))
    with pytest.raises(Exception, match="same SHA-256"):
        warc.write_archive(records, str(tmp_path))


def test_archive_is_published_atomically_and_only_once_even_if_empty(spark, tmp_path):
    empty_df = warc.build_page_records(table(spark, [], PAGE_SCHEMA))
    with stopped_before_publishing():
        warc.write_archive(empty_df, str(tmp_path))
    with pytest.raises(TableNotFound):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(empty_df, str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(TargetExists):
        warc.write_archive(empty_df, str(tmp_path))
    assert not spark.catalog.listTables(pattern="daywright_buckets*")
