import base64
import gzip
import hashlib
import io
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import datasource

from hostmetrics.llm.warc import http_payloads
from hostmetrics.llm.warc.pages import archive_pages, read_page_records, restore_pages
from hostmetrics.llm.warc.predicates import evaluate
from hostmetrics.llm.warc.records import encode_record, scan_range, scan_records
from hostmetrics.llm.warc.source import WarcWriter, read_warc, write_warc
from tests.llm.corpora import make_random_text, with_conflicting_columns
from tests.support import make_table, values

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    long_text = make_random_text(1, 300_000)
    rows = [
        (1, "u1", warc_like_text),
        (9, "u9", warc_like_text),
        (9, "u9", warc_like_text),
        (None, "u", warc_like_text),
    ]
    rows += [(2, None, None), (3, "a\r\nb", ""), (4, "ü4", long_text)]
    archive_pages(
        with_conflicting_columns(make_table(spark, rows, PAGES_SCHEMA)), str(tmp_path)
    )

    records_df = read_page_records(spark, f"file://{tmp_path}")
    expected = [
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            len((html or "").encode()),
            digest(html),
        )
        for (page_id, _, html), refers_to in zip(
            rows, (9, None, None, 9, 3, None, None)
        )
    ]
    columns = "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
    assert sorted(values(records_df, *columns), key=str) == sorted(expected, key=str)
    restored = values(restore_pages(spark, str(tmp_path)), "page_id", "url", "html")
    assert sorted(restored, key=str) == sorted(
        [*rows[:4], (2, None, ""), (3, "a%0D%0Ab", ""), rows[6]], key=str
    )
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(warc_like_text.encode())
            for file in tmp_path.iterdir()
        )
        == 2
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_table(
        spark,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGES_SCHEMA,
    )
    archive_pages(pages_df, str(tmp_path), min_revisit_bytes=4)
    assert values(
        read_page_records(spark, str(tmp_path)).where("record_type = 'revisit'"),
        "page_id",
    ) == [3]


def test_archives_empty_input_in_separate_session_and_thread(spark, tmp_path):
    def archive_empty_input(session) -> int:
        archive_pages(
            session.sql("SELECT 1 AS page_id, '' AS url, '' AS html LIMIT 0"),
            f"{tmp_path}/new",
        )
        return read_page_records(session, f"{tmp_path}/new").count()

    with ThreadPoolExecutor() as pool:
        assert pool.submit(archive_empty_input, spark.newSession()).result() == 0


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    # Corrupt the end of this record's compressed block so that any attempt to decode it fails.
    corrupt_record = encode_record(
        {"WARC-Type": "resource", "Language": "de"},
        make_random_text(2, 9000).encode(),
        6,
    )
    corrupt_record = corrupt_record[:-900] + b"\xff" * 900
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record
        + encode_record({"WARC-Type": "metadata", "Language": "en"}, b"ok", 6)
    )
    records_df = read_warc(
        spark, str(tmp_path), header_columns={"language": "Language"}
    )
    assert values(records_df.where("record_type != 'resource'"), "payload") == [b"ok"]
    assert values(
        records_df.where("language LIKE 'e%' AND length(payload) = 2"), "payload"
    ) == [b"ok"]
    assert values(read_warc(spark, str(tmp_path), payloads=False), "record_type") == [
        "resource",
        "metadata",
    ]
    with pytest.raises(Exception, match=r"a\.warc\.gz is damaged"):
        records_df.collect()


def test_rolled_files_are_packed_into_partitions_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    records_df = spark.range(200, numPartitions=1).selectExpr(
        "'resource' AS record_type", "binary(string(id)) AS payload"
    )
    write_warc(records_df, str(tmp_path), level=None, file_bytes=100)
    (tmp_path / "_lost-attempt.warc").write_bytes(b"WARC/1.1\r\nContent-")
    result_df = read_warc(spark, str(tmp_path))
    assert sorted(map(int, values(result_df, "payload"))) == list(range(200))
    n_files, n_partitions = (
        result_df.selectExpr("path", "spark_partition_id() AS task")
        .toPandas()
        .nunique()
    )
    assert n_files == 100 and 1 < n_partitions < n_files


THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: one\r\n\ttwo\r\nNote: three\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    b"WARC/1.0\nWARC-Type: resource\nContent-Length: 70000\n\n"
    + random.Random(0).randbytes(70_000)
    + b"\n\n",
    b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
]
ARCHIVE_LAYOUTS = {
    "plain": b"".join(THIRD_PARTY_RECORDS),
    "a member per record": b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    "one member": gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
}


@pytest.mark.parametrize("layout", ARCHIVE_LAYOUTS)
def test_reads_third_party_archives(layout):
    records = scan_records(io.BytesIO(ARCHIVE_LAYOUTS[layout]))
    actual = [
        (headers.get("note"), read_block())
        for headers, read_block in records
        if headers["warc-type"] != "resource"
    ]
    assert actual == [("one two, three", b"abc"), (None, b"hi")]
    with pytest.raises(EOFError):
        list(scan_records(io.BytesIO(ARCHIVE_LAYOUTS[layout][:5000])))


def read_blocks_by_range(archive: bytes, split_bytes: int) -> list[list[bytes]]:
    ranges = [
        (start, min(start + split_bytes, len(archive)))
        for start in range(0, len(archive), split_bytes)
    ]
    return [
        [read_block() for _, read_block in scan_range(io.BytesIO(archive), *bounds)]
        for bounds in ranges
    ]


@pytest.mark.parametrize("layout", ARCHIVE_LAYOUTS)
@pytest.mark.parametrize("step", [37, 9000, 10**6])
def test_range_scans_return_each_record_exactly_once(layout, step):
    expected = [
        read_block()
        for _, read_block in scan_records(io.BytesIO(ARCHIVE_LAYOUTS[layout]))
    ]
    assert sum(read_blocks_by_range(ARCHIVE_LAYOUTS[layout], step), []) == expected


def test_file_can_be_split_at_any_byte_offset():
    blocks = [b"", b"one", b"\x1f\x8b\x08", b"two"]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, 0) for block in blocks
    )
    assert list(filter(None, read_blocks_by_range(archive, 1))) == [
        [block] for block in blocks
    ]


@pytest.mark.parametrize("level", [None, 0, 6])
def test_split_inside_nested_archive_ignores_nested_records(level):
    nested_archive = b"".join(
        encode_record({"WARC-Type": "resource"}, random.Random(n).randbytes(900), 6)
        for n in range(400)
    )
    blocks = [b"before", nested_archive, b"between", nested_archive]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )
    assert sum(read_blocks_by_range(archive, 50_000), []) == blocks


def test_large_file_is_split_across_partitions(spark, tmp_path):
    records_df = spark.range(900, numPartitions=1).selectExpr(
        "'resource' AS record_type", "binary(string(id)) AS payload"
    )
    write_warc(records_df, str(tmp_path))
    (file,) = tmp_path.iterdir()
    result_df = read_warc(spark, str(tmp_path), split_bytes=file.stat().st_size // 9)
    rows = result_df.selectExpr(
        "int(string(payload)) AS number", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(rows["number"]) == list(range(900))
    assert rows["task"].value_counts().max() <= 110


PAGE = "<p>“Grüße”</p>"
GZIPPED_PAGE = gzip.compress(PAGE.encode())
CHUNKED_BODY = b"5;x=y\r\n%b\r\n%X\r\n%b\r\n0\r\nExpires: never\r\n\r\n" % (
    GZIPPED_PAGE[:5],
    len(GZIPPED_PAGE) - 5,
    GZIPPED_PAGE[5:],
)
HTTP_ENCODING_CASES = {
    "no HTTP": (None, PAGE.encode() + b"\xff", PAGE + "\ufffd"),
    "chunks of gzip": (
        "Content-Encoding: GZIP\r\nTransfer-Encoding: chunked",
        CHUNKED_BODY,
        PAGE,
    ),
    "chunks already joined": ("Transfer-Encoding: chunked", PAGE.encode(), PAGE),
    "deflate": (
        "Content-Encoding: identity, deflate",
        zlib.compress(PAGE.encode()),
        PAGE,
    ),
    "bare deflate": (
        "Content-Encoding: deflate",
        zlib.compress(PAGE.encode())[2:-4],
        PAGE,
    ),
    "cut short": ("Content-Encoding: gzip", GZIPPED_PAGE[:-8], PAGE),
    "empty": ("Content-Encoding: br", b"", ""),
    "not gzip": ("Content-Encoding: gzip", b"<p>", None),
    "unknown compression": ("Content-Encoding: br", GZIPPED_PAGE, None),
    "charset in the header": (
        'Content-Type: text/html; charset="ISO-8859-1"',
        PAGE.encode("cp1252"),
        PAGE,
    ),
    "charset in the page": (
        "Content-Type: a/b; charset=hex",
        b"<meta charset=koi8-r>\xc4",
        "<meta charset=koi8-r>д",
    ),
    "byte order mark": (
        "Content-Type: text/html; charset=ascii",
        PAGE.encode("utf-16"),
        PAGE,
    ),
    "half a surrogate pair": ("Content-Type: text/html; charset=utf-7", b"+2AA-", "?"),
}


@pytest.mark.parametrize("transfer", HTTP_ENCODING_CASES)
def test_decodes_payloads_by_http_encoding_and_charset(transfer):
    http_headers, payload, expected = HTTP_ENCODING_CASES[transfer]
    assert (
        http_payloads.payload_text(
            http_headers and f"HTTP/1.1 200 OK\r\n{http_headers}", payload
        )
        == expected
    )


def test_decompression_bomb_raises_with_record_id_unless_filtered_out(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip"
    for record_id, size in {
        "fine": 3,
        "bomb": http_payloads.MAX_INFLATED_BYTES + 1,
    }.items():
        warc_headers = {
            "WARC-Record-ID": record_id,
            "Content-Type": "application/http; msgtype=response",
        }
        record = encode_record(
            warc_headers,
            http_headers + b"\r\n\r\n" + gzip.compress(b"a" * size, 1),
            None,
        )
        (tmp_path / f"{record_id}.warc").write_bytes(record)
    records_df = read_warc(spark, str(tmp_path), payloads=False, texts=True)
    with pytest.raises(
        Exception, match=r"record bomb of .*bomb\.warc inflates to more than"
    ):
        records_df.collect()
    assert values(records_df.where("record_id != 'bomb'"), "text") == ["aaa"]


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    records_df = spark.sql("SELECT binary('x') AS payload")
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.archives.link./shared", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://archives/")
    try:
        write_warc(records_df, "/shared/a b%20#c")
        assert values(read_warc(spark, "/shared/a b%20#c"), "payload") == [b"x"]
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    assert len(list(tmp_path.glob("a b%20#c/*"))) == 1


@pytest.mark.parametrize(
    ("location", "reason"),
    [("/some/disk", "names no file system"), ("ftp://a/b", "can't open")],
)
def test_writer_rejects_missing_or_unsupported_scheme(location, reason):
    with pytest.raises(ValueError, match=reason):
        WarcWriter(location, None, 100)


def test_failed_write_leaves_no_uncommitted_files(spark, tmp_path):
    payload_expr = (
        "binary(if(id = 39999, raise_error('disk on fire'), string(id))) AS payload"
    )
    with pytest.raises(Exception, match="disk on fire"):
        write_warc(
            spark.range(40_000, numPartitions=2).selectExpr(payload_expr), str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_reads_crawl_archive_as_text(spark, tmp_path):
    warc_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }
    http_cases = [case for case in HTTP_ENCODING_CASES.values() if case[0]]
    blocks = [
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
        for http_headers, payload, _ in http_cases
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(encode_record(warc_headers, block, 6) for block in blocks)
    )
    (tmp_path / "empty.warc.gz").touch()
    assert values(
        read_warc(spark, str(tmp_path), payloads=False, texts=True), "text"
    ) == [text for *_, text in http_cases]


def test_pushed_down_predicates_follow_sql_null_semantics():
    equal_filter = datasource.EqualTo(("x",), "a")
    in_filter = datasource.In(("x",), ("a", None))
    predicates = (
        equal_filter,
        datasource.Not(equal_filter),
        datasource.Not(in_filter),
        datasource.EqualNullSafe(("x",), None),
    )
    results = [
        [evaluate(predicate, {"x": value}) for predicate in predicates]
        for value in ("a", "b", None)
    ]
    assert results == [
        [True, False, False, False],
        [False, True, None, False],
        [None, None, None, True],
    ]
