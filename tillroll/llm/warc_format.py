"""Read and write WARC 1.1 records and IIPC Zstandard-compressed WARC archives. Runs on executors.

An archive starts with a skippable frame containing the compression dictionary. Each record is a separate
frame, which allows random access by offset while compressing almost as well as a single stream.
"""

import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

# Skippable frames start with one of sixteen magic numbers and their size. This one marks the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = "<II"

# Approximate bytes of training data per byte of dictionary. Training fails if there are too few samples.
_TRAINING_RATIO = 50
_SAMPLE_BYTES = 8 << 10
_MIN_SAMPLES = 16
_MIN_DICTIONARY_BYTES = 1 << 10
_READ_BYTES = 8 << 10


def skippable_header(magic: int, size: int) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, size)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``headers`` whose value is None."""
    header_lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(header_lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers, keyed by lowercase name, and its content block."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(headers["content-length"]) :] != b"\r\n\r\n"
    ):
        raise ValueError("A frame does not hold exactly one WARC record")
    return headers, body[:-4]


def compress_archive(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> bytes:
    """Compress one or more records into an archive, training a dictionary of up to ``dictionary_bytes`` on them."""
    dictionary = _train_dictionary(records, dictionary_bytes, level)
    payload = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join(
        [
            skippable_header(DICTIONARY_MAGIC, len(payload)),
            payload,
            *map(compressor.compress, records),
        ]
    )


def _train_dictionary(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    total_bytes = sum(map(len, records))
    dict_size = max(
        min(dictionary_bytes, total_bytes // _TRAINING_RATIO), _MIN_DICTIONARY_BYTES
    )
    sample_offsets = [
        (record, start)
        for record in records
        for start in range(0, len(record), _SAMPLE_BYTES)
    ]
    stride = max(total_bytes // (dict_size * _TRAINING_RATIO), 1)
    samples = [
        record[start : start + _SAMPLE_BYTES]
        for record, start in sample_offsets[::stride]
    ]
    return zstandard.train_dictionary(
        dict_size, samples * -(-_MIN_SAMPLES // len(samples)), k=200, d=8, level=level
    )


def read_archive(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed size and bytes. Raises if the archive is corrupt or truncated."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
        if magic & ~0xF != SKIPPABLE_MAGIC:
            record, size = _read_frame(decompressor, archive, offset)
            yield offset, size, record
            offset += size
            continue
        offset += struct.calcsize(_SKIPPABLE_HEADER) + size
        if magic == DICTIONARY_MAGIC:
            payload = archive[offset - size : offset]
            dict_data = (
                _read_frame(decompressor, payload, 0)[0]
                if payload.startswith(zstandard.FRAME_HEADER)
                else payload
            )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dict_data)
            )


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, archive: bytes, start: int
) -> tuple[bytes, int]:
    decoder = decompressor.decompressobj()
    parts = []
    end = start
    while not decoder.eof:
        if not (chunk := archive[end : end + _READ_BYTES]):
            raise ValueError("The archive ends inside a frame")
        parts.append(decoder.decompress(chunk))
        end += len(chunk)
    return b"".join(parts), end - len(decoder.unused_data) - start
