"""Read and write Zstandard-compressed WARC 1.1 web archives.

A ``.warc.zst`` file may start with a skippable frame containing an optionally compressed dictionary. Each record is
then one frame, compressed with that dictionary, so small pages compress well and can still be fetched by offset.
"""

import base64
import hashlib
import io
import itertools
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.rows import deduplicate_by_id, sanitize_utf8, checkpoint_to_storage
from tillflow.operators.joins import lookup_join
from tillflow.sources.folders import Folder

REVISIT_THRESHOLD_BYTES = 1000
MAX_RECORD_BYTES = 512 << 20
STREAMING_THRESHOLD_BYTES = 64 << 20
RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "headers map<string, string>, payload binary, problem string"
)

# Zstandard magic numbers: skippable frames allow any low four bits, and the dictionary frame uses this specific value.
_SKIPPABLE = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_MAX_DICTIONARY_BYTES = 16 << 20
_DICTIONARY_BYTES = 32 << 10
_TRAINING_RECORDS = 256
_TRAINING_BYTES = 1 << 20
# Headers that the WARC standard requires on every record, and the additional ones for each record type.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = REVISIT_THRESHOLD_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row of ``pages`` to a new ``folder``, one archive per task.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response record and the others
    become revisit records referring to it. The id is stored in the ``Page-ID`` header. A null or empty URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored.

    Each archive is written to a temporary file and renamed when complete, and a retried task overwrites it, so readers
    never see partial output from lost executors. The folder must be on a file system that Arrow can write to.
    """
    target = Folder(pages.sparkSession, folder)
    if target.glob("*"):
        raise FileExistsError(f"{folder} is not empty.")
    target.make()
    location = target.qualified()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(
        pages.select("page_id", sanitize_utf8("url").alias("url"), payload), "page_id"
    )
    pages = pages.withColumn("content", sha2("payload", 256))
    duplicates = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = duplicates.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    records = lookup_join(
        pages, checkpoint_to_storage(duplicates.drop("pages"), "originals"), "content"
    ).drop("content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 64]
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        serialized = (
            _serialize_record(date=date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        _write_archive(
            serialized, location, f"part-{TaskContext.get().partitionId():05}.warc.zst"
        )
        yield from ()

    records.mapInArrow(write_partition, "nothing boolean").write.format("noop").mode(
        "append"
    ).save()


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    stream_from: int = STREAMING_THRESHOLD_BYTES,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files under ``folder``, returning one ``RECORD_SCHEMA`` row per record.

    ``offset`` is the byte offset of the record's frame, ``headers`` holds its headers keyed by lowercase name, and
    ``payload`` is its block without any HTTP header. Frame checksums, the version line, required headers, the declared
    length, the end marker and SHA-1 payload digests are all validated. A failure raises if ``strict``; otherwise it
    produces a row with the error in ``problem``. Reading continues after a malformed record, but a corrupt frame skips
    the rest of its file.

    Spark reads the files, except that those above ``stream_from`` bytes are streamed through Arrow to bound memory.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
        .load(folder)
    )
    small_files = files.where(col("length") <= stream_from).select("path", "content")
    large_files = files.where(col("length") > stream_from).select(
        "path", lit(None).cast("binary")
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, content in (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        ):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_input_stream(path)
            ) as stream:
                for record in _iter_records(stream, max_record_bytes):
                    if strict and "problem" in record:
                        raise ValueError(
                            f"{path}, byte {record['offset']}: {record['problem']}"
                        )
                    yield record | {"archive": path}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = read_records(batches)
        while batch := _take_batch(
            rows, lambda row: len(row.get("payload", b"")), 4096, 8 << 20
        ):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return small_files.union(large_files).mapInArrow(read_partition, schema)


def _take_batch(
    items: Iterator, size_fn: Callable[..., int], max_items: int, byte_budget: int
) -> list:
    """Consume items until the batch has ``max_items`` or its total size reaches ``byte_budget``."""
    batch = []
    for item in items:
        batch.append(item)
        byte_budget -= size_fn(item)
        if byte_budget <= 0 or len(batch) == max_items:
            break
    return batch


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path, with unescaped special characters, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _open_input_stream(path: str) -> BinaryIO:
    fs, fs_path = _resolve_path(path)
    return fs.open_input_stream(fs_path, compression=None, buffer_size=1 << 20)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page/{page_id}/{date}').urn}>"


def _serialize_record(
    page_id: int, url: str, payload: bytes, original: int | None, date: str
) -> bytes:
    is_revisit = original not in (None, page_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
        or "about:blank",
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        **(
            {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _record_id(original, date),
            }
            if is_revisit
            else {}
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _write_archive(records: Iterable[bytes], folder: str, filename: str) -> None:
    """Stream ``records`` to one file, with a dictionary trained on the first batch. Empty input writes no file."""
    records = iter(records)
    samples = _take_batch(records, len, _TRAINING_RECORDS, _TRAINING_BYTES)
    if not samples:
        return
    # Dictionary training needs a minimum number of samples, so repeat them for very small archives.
    training_samples = [sample[:_DICTIONARY_BYTES] for sample in samples] * -(
        -16 // len(samples)
    )
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, training_samples, k=256, d=8, f=16
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )

    fs, base_path = _resolve_path(folder)
    temp_path = f"{base_path}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(
            struct.pack("<II", _DICTIONARY_FRAME, len(compressed_dict))
            + compressed_dict
        )
        for record in itertools.chain(samples, records):
            stream.write(compressor.compress(record))
    fs.move(temp_path, f"{base_path}/{filename}")


class _FrameReader:
    """Reads a Zstandard stream frame by frame, using the lengths declared in each frame."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream, self._max_bytes = stream, max_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self.offset = self._position = 0

    def __iter__(self) -> Iterator[bytes]:
        """Yield the decompressed content of each data frame, setting ``offset`` to the start of that frame."""
        while magic := self._stream.read(4):
            self.offset, self._position = self._position, self._position + 4
            magic_number = int.from_bytes(magic, "little")
            if magic == zstandard.FRAME_HEADER:
                yield self._decompress(self._data_frame(), self._max_bytes)
            elif magic_number & ~0xF != _SKIPPABLE:
                raise ValueError("no Zstandard frame starts here")
            else:
                content = self._read(
                    int.from_bytes(self._read(4), "little"), _MAX_DICTIONARY_BYTES
                )
                if magic_number == _DICTIONARY_FRAME:
                    self._load_dictionary(content)

    def _load_dictionary(self, content: bytes) -> None:
        if self.offset:
            raise ValueError("a dictionary frame must come first")
        if content.startswith(zstandard.FRAME_HEADER):
            content = self._decompress(content, _MAX_DICTIONARY_BYTES)
        self._decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(content)
        )

    def _data_frame(self) -> bytes:
        frame = bytearray(zstandard.FRAME_HEADER + self._read(1))
        frame += self._read(zstandard.frame_header_size(frame) - len(frame))
        has_checksum = zstandard.get_frame_parameters(frame).has_checksum
        is_last = False
        while not is_last:
            frame += self._read(3)
            block_header = int.from_bytes(frame[-3:], "little")
            is_last = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            frame += self._read(
                1 if is_rle_block else block_header >> 3,
                2 * self._max_bytes - len(frame),
            )
        return bytes(frame + self._read(4 * has_checksum))

    def _decompress(self, frame: bytes, limit: int) -> bytes:
        content = io.BytesIO()
        for chunk in self._decompressor.read_to_iter(frame):
            if content.tell() + len(chunk) > limit:
                raise ValueError(f"a frame holds more than {limit} bytes")
            content.write(chunk)
        return content.getvalue()

    def _read(self, size: int, limit: int = 18) -> bytes:
        if size > limit:
            raise ValueError("a frame is larger than allowed")
        data = self._stream.read(size)
        if len(data) < size:
            raise ValueError("the file ends within a frame")
        self._position += size
        return data


def _iter_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    reader = _FrameReader(stream, max_record_bytes)
    try:
        for frame in reader:
            try:
                yield _parse_record(frame) | {"offset": reader.offset}
            except ValueError as error:
                yield {"offset": reader.offset, "problem": str(error)}
    except (ValueError, zstandard.ZstdError) as error:
        yield {"offset": reader.offset, "problem": str(error)}


def _parse_record(frame: bytes) -> dict:
    """Parse and validate ``frame``, which must contain exactly one WARC record."""
    header_bytes, _, body = frame.partition(b"\r\n\r\n")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the version line is missing")
    if not all(":" in line for line in lines):
        raise ValueError("a header line has no colon")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, value in (line.split(":", 1) for line in lines)
    }
    record_type = headers.get("warc-type")
    if missing := [
        name
        for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(record_type, ())
        if not headers.get(name)
    ]:
        raise ValueError(f"the field {missing[0]} is missing")
    length = headers["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or body[int(length) :] != b"\r\n\r\n":
        raise ValueError("the block does not have the declared length")

    payload = body[:-4]
    if headers.get("content-type", "").startswith("application/http"):
        payload = b"".join(re.split(rb"\r?\n\r?\n", payload, maxsplit=1)[1:])
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    has_full_payload = (
        record_type != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if has_full_payload and algorithm.lower() == "sha1":
        if (
            digest.upper() != _payload_digest(payload)
            and digest.lower() != hashlib.sha1(payload).hexdigest()
        ):
            raise ValueError("the payload does not match its digest")
    return {
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
    }
