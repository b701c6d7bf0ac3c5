import random
import struct

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import random_text
from tillflow.llm.queries import ARCHIVED_PAGES_SQL, read_table, warc_round_trip
from tillflow.llm.warc import read_archives, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes = b"hello", **overrides: str | None) -> bytes:
    """Build a synthetic WARC record. Keyword arguments override header fields; None omits a field."""
    fields = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:test:1>",
        "WARC_Date": "2024-01-01T00:00:00Z",
        "WARC_Target_URI": "http://example.org/",
        "Content_Length": len(block),
    } | overrides
    header = "".join(
        f"{name.replace('_', '-')}: {value}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def make_skippable_frame(magic_variant: int, content: bytes) -> bytes:
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


def make_edge_case_pages() -> list[tuple]:
    long_text = random_text(random.Random(1), 400)
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    htmls = [
        None,
        "",
        long_text,
        long_text,
        long_text,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        fake_record,
        "y" * 3_000_000,
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é",
    ]
    return [
        (page_id, urls[page_id % 4], html)
        for page_id, html in enumerate(htmls, start=-2)
    ]


@pytest.mark.parametrize(
    "pages",
    [None, make_edge_case_pages(), make_edge_case_pages()[:1], []],
    ids="sample odd one none".split(),
)
def test_round_trip_matches_reference_sql(spark, medium, tmp_path, pages):
    pages_df = (
        read_table(spark, medium, "pages")
        if pages is None
        else spark.createDataFrame(pages, PAGE_SCHEMA)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = (
        duckdb.connect()
        .register("pages", pages_df.toArrow())
        .sql(ARCHIVED_PAGES_SQL)
        .fetchall()
    )
    assert sorted(
        map(tuple, warc_round_trip(spark, str(tmp_path)).collect())
    ) == sorted(expected)


def test_written_archives_conform_to_warc_zstd_format(spark, tmp_path):
    rows = make_edge_case_pages()
    output_dir = tmp_path / "a b%20"
    pages = spark.createDataFrame([*rows, *rows[:4], (None, None, "x")], PAGE_SCHEMA)
    pages = pages.selectExpr("*", "1 AS payload", "2 AS content")
    write_archives(pages, str(output_dir))
    records = read_archives(spark, str(output_dir)).collect()
    assert sorted(int(row.headers["page-id"]) for row in records) == [
        row[0] for row in rows
    ]
    assert sorted(
        read_archives(spark, str(output_dir), stream_from=0).collect()
    ) == sorted(records)
    for row in records:
        data = (output_dir / row.archive.rpartition("/")[2]).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        record_bytes = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            data[row.offset :]
        )
        assert magic == 0x184D2A5D
        assert (
            dictionary.dict_id()
            == zstandard.get_frame_parameters(data[row.offset :]).dict_id
        )
        assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
            row.payload + b"\r\n\r\n"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(output_dir))


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2000,
        [
            make_warc_record(random_text(random.Random(n), 30).encode())
            for n in range(100)
        ],
    )
    dict_compressed_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(
        make_warc_record()
    )
    compress = zstandard.ZstdCompressor(
        write_checksum=True, write_content_size=False
    ).compress
    valid_frame = compress(make_warc_record())
    # All but the first four files are intentionally corrupted.
    files = {
        "plain": (
            valid_frame + make_skippable_frame(3, b"note") + valid_frame,
            [None, None],
        ),
        "raw_dictionary": (
            make_skippable_frame(13, dictionary.as_bytes()) + dict_compressed_frame,
            [None],
        ),
        "folded": (compress(make_warc_record(Note="first\r\n\tsecond")), [None]),
        "bare_line_ends": (
            compress(
                make_warc_record(
                    b"HTTP/1.0 200 OK\n\nhello", Content_Type="application/http"
                )
            ),
            [None],
        ),
        "no_dictionary": (dict_compressed_frame, ["ictionary"]),
        "late_dictionary": (
            valid_frame + make_skippable_frame(13, dictionary.as_bytes()),
            [None, "must come first"],
        ),
        "cut_off": (valid_frame + valid_frame[:-9], [None, "ends within"]),
        "checksum": (valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]), ["checksum"]),
        "garbage": (valid_frame + b"garbage", [None, "no Zstandard frame"]),
        "too_long": (
            compress(make_warc_record(Content_Length="6")) + valid_frame,
            ["declared length", None],
        ),
        "too_short": (
            compress(make_warc_record(Content_Length="4")),
            ["declared length"],
        ),
        "two_in_a_frame": (compress(make_warc_record() * 2), ["declared length"]),
        "no_date": (compress(make_warc_record(WARC_Date=None)), ["warc-date"]),
        "no_version": (compress(b"HTTP/1.1 200 OK\r\n\r\n"), ["version"]),
        "digest": (
            compress(make_warc_record(WARC_Payload_Digest="sha1:" + "A" * 32)),
            ["digest"],
        ),
        "bomb": (compress(make_warc_record(bytes(2_000_000))), ["more than"]),
    }
    for name, (data, _) in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    rows = (
        read_archives(spark, str(tmp_path), strict=False, max_record_bytes=1_000_000)
        .orderBy("offset")
        .collect()
    )
    for name, (_, expected_errors) in files.items():
        archive_rows = [
            row for row in rows if row.archive.endswith(f"/{name}.warc.zst")
        ]
        for row, expected_error in zip(archive_rows, expected_errors, strict=True):
            assert (
                expected_error in (row.problem or "")
                if expected_error
                else row.payload == b"hello"
            ), name
    with pytest.raises(PythonException, match=r"warc\.zst, byte \d+"):
        read_archives(spark, str(tmp_path)).collect()
