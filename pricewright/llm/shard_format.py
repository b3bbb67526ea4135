"""Binary file format for token shards. Both byte order and bit order are little-endian.

=================  ====================================================================================
blocks             ``block_ids`` token ids each, ``width`` bits per id. Last block padded to a multiple
                   of 8 ids.
block offsets      int64: start byte of each block, followed by the end byte of the last block.
document ids       int64, sorted ascending.
document offsets   int64: position of each document's first token, followed by the total token count.
footer             int64 ``width``, ``block_ids``, token count and document count, then ``MAGIC``.
=================  ====================================================================================
"""

import struct
from typing import BinaryIO

import numpy as np

from pricewright.llm.arrays import lengths_to_offsets

MAGIC = b"PWTOKEN1"
IDS_PER_BLOCK = 4096

_FOOTER_FORMAT = "<4q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)

# A group of eight ids is byte-aligned at any bit width, so every group uses the same eight shifts.
_PACK_GROUP_SIZE = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store ids in ``[0, vocabulary_size)``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ``token_ids`` into ``bit_width`` bits each (at most 32), zero-padded to a multiple of eight ids."""
    if (
        len(token_ids)
        and not 0 <= int(token_ids.min()) <= int(token_ids.max()) < 2**bit_width
    ):
        raise ValueError(f"An id does not fit into {bit_width} bits")
    groups = np.pad(token_ids, (0, -len(token_ids) % _PACK_GROUP_SIZE)).reshape(
        -1, _PACK_GROUP_SIZE
    )
    packed = np.zeros((len(groups), bit_width + 8), np.uint8)
    for lane in range(_PACK_GROUP_SIZE):
        byte, bit = divmod(lane * bit_width, 8)
        packed[:, byte : byte + 8].view("<u8")[:, 0] |= (
            groups[:, lane].astype(np.uint64) << bit
        )
    return packed[:, :bit_width].tobytes()


def unpack_bits(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack the output of :func:`pack_bits`. The result includes the padding."""
    packed = np.pad(
        np.frombuffer(data, np.uint8).reshape(-1, bit_width), ((0, 0), (0, 8))
    )
    groups = np.empty((len(packed), _PACK_GROUP_SIZE), "<u4")
    for lane in range(_PACK_GROUP_SIZE):
        byte, bit = divmod(lane * bit_width, 8)
        groups[:, lane] = (packed[:, byte : byte + 8].view("<u8")[:, 0] >> bit) & (
            2**bit_width - 1
        )
    return groups.ravel()


class ShardWriter:
    """Streaming shard writer that buffers only the document index and the last partial block."""

    def __init__(self, stream: BinaryIO, bit_width: int):
        self._stream, self._width = stream, bit_width
        self._held = np.empty(0, np.uint32)
        self.doc_ids: list[int] = []
        self._lengths: list[int] = []
        self.n_ids = 0

    def add(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append a batch of documents, given their lengths and concatenated ``token_ids``."""
        self.doc_ids += doc_ids.tolist()
        self._lengths += lengths.tolist()
        self.n_ids += len(token_ids)
        token_ids = np.concatenate([self._held, token_ids.astype(np.uint32)])
        aligned_length = len(token_ids) - len(token_ids) % IDS_PER_BLOCK
        self._stream.write(pack_bits(token_ids[:aligned_length], self._width))
        self._held = token_ids[aligned_length:].copy()

    def finish(self) -> None:
        """Flush the last block, then write the index and the footer."""
        self._stream.write(pack_bits(self._held, self._width))
        block_starts = np.append(np.arange(0, self.n_ids, IDS_PER_BLOCK), self.n_ids)
        for section in (
            -(-block_starts // _PACK_GROUP_SIZE) * self._width,
            self.doc_ids,
            lengths_to_offsets(self._lengths),
        ):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        self._stream.write(
            struct.pack(
                _FOOTER_FORMAT,
                self._width,
                IDS_PER_BLOCK,
                self.n_ids,
                len(self.doc_ids),
                MAGIC,
            )
        )


class ShardReader:
    """Random-access reader for a shard in any seekable file. A training loop can use it without a Spark session."""

    def __init__(self, file: BinaryIO):
        self._file = file
        index_end = file.seek(0, 2) - _FOOTER_BYTES
        if index_end < 0 or not (
            footer := self._read(index_end, _FOOTER_BYTES)
        ).endswith(MAGIC):
            raise ValueError("The file is no complete token shard")
        self.width, self._block_ids, self.n_ids, n_docs, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        section_ends = np.cumsum(
            [-(-self.n_ids // self._block_ids) + 1, n_docs, n_docs + 1]
        )
        index = np.frombuffer(
            self._read(index_end - 8 * section_ends[-1], 8 * section_ends[-1]), "<i8"
        )
        self._block_offsets, self.doc_ids, self.doc_bounds = np.split(
            index, section_ends[:-1]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"The shard has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        start_byte, end_byte = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ]
        return unpack_bits(self._read(start_byte, end_byte - start_byte), self.width)[
            offset : offset + stop - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        doc_index = self.doc_ids.searchsorted(doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.doc_bounds[doc_index : doc_index + 2])

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(size))
