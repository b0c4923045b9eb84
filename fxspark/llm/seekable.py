"""The seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to
individual frames.
"""

from collections.abc import Sequence
from io import SEEK_END
from itertools import accumulate
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO, NamedTuple

import zstandard

from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<II4x"
_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


class Frame(NamedTuple):
    """A frame's file offset, compressed size and decompressed size, in bytes."""

    offset: int
    stored_bytes: int
    content_bytes: int


def build_seek_table(sizes: Sequence[tuple[int, int]]) -> bytes:
    """Build the trailing seek table from each frame's (compressed, decompressed) sizes."""
    entries = b"".join(pack(_ENTRY, *entry) for entry in sizes)
    body = entries + pack(_FOOTER, len(sizes), 0, _SEEKABLE_MAGIC)
    return pack(_HEADER, _SKIPPABLE_MAGIC, len(body)) + body


def list_frames(file: BinaryIO) -> list[Frame]:
    """Read a file's seek table. Raises `ValueError` if it is missing or does not match the file."""
    footer_offset = file.seek(max(file.seek(0, SEEK_END) - calcsize(_FOOTER), 0))
    num_frames, flags, magic = unpack(_FOOTER, file.read().ljust(calcsize(_FOOTER)))
    entry_format = _ENTRY_WITH_CHECKSUM if flags & _CHECKSUM_FLAG else _ENTRY
    entries_offset = footer_offset - num_frames * calcsize(entry_format)
    if magic != _SEEKABLE_MAGIC or entries_offset < calcsize(_HEADER):
        raise ValueError("the file does not end in a seek table")
    file.seek(entries_offset)
    sizes = list(
        iter_unpack(entry_format, file.read(num_frames * calcsize(entry_format)))
    )
    offsets = list(
        accumulate((compressed_size for compressed_size, _ in sizes), initial=0)
    )
    if offsets[-1] != entries_offset - calcsize(_HEADER):
        raise ValueError("the seek table does not match the file")
    return [Frame(offset, *entry) for offset, entry in zip(offsets, sizes)]


def read_frame(file: BinaryIO, frame: Frame) -> bytes:
    """Read and decompress one frame. Corruption is detected by the frame's own checksum."""
    file.seek(frame.offset)
    compressed = file.read(frame.stored_bytes)
    return zstandard.ZstdDecompressor().decompress(
        compressed, max_output_size=frame.content_bytes
    )
