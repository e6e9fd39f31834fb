"""A file format for token ids, bit-packed to the minimum width that fits the vocabulary.

All numbers are little-endian. File layout::

    blocks           ids of whole documents, ``width`` bits each, least significant bit first;
                     each block is zero-padded to a multiple of eight ids
    block table      per block: index of its first id, byte offset
    document table   per document: doc_id, index of its first id, whether doc_id is null
    trailer          counts of ids, blocks and documents, width, magic bytes

Eight ids take exactly ``width`` bytes, so any id can be located with the block table and one
division, and a range of any length can be unpacked with eight strided array operations.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"PACKIDS1"
TRAILER = struct.Struct("<QQQQ8s")
BLOCK_ENTRY_DTYPE = np.dtype([("first", "<i8"), ("offset", "<i8")])
DOCUMENT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("first", "<i8"), ("unnamed", "?")])
IDS_PER_GROUP = 8
MAX_BIT_WIDTH = 32


def bit_width(max_id: int) -> int:
    """Return the minimum number of bits needed to store every id up to ``max_id``."""
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, zero-padded to a multiple of eight ids."""
    if not 1 <= width <= MAX_BIT_WIDTH or int(ids.max(initial=0)) >> width:
        raise ValueError(f"cannot store these ids in {width} bits")
    packed = np.zeros((-(-len(ids) // IDS_PER_GROUP), width), np.uint8)
    for lane in range(IDS_PER_GROUP):
        first_byte, shift = divmod(lane * width, 8)
        shifted = ids[lane::IDS_PER_GROUP].astype("<u8") << np.uint64(shift)
        as_bytes = shifted.view(np.uint8).reshape(-1, 8)
        for byte in range(-(-(shift + width) // 8)):
            packed[: len(shifted), first_byte + byte] |= as_bytes[:, byte]
    return packed.tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """Unpack ids in whole groups of eight, including any padding."""
    n_groups = len(data) // width
    padded = data + bytes(width + 8)
    ids = np.empty((n_groups, IDS_PER_GROUP), "<u4")
    for lane in range(IDS_PER_GROUP):
        first_byte, shift = divmod(lane * width, 8)
        words = np.ndarray(n_groups, "<u8", padded, first_byte, (width,))
        ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return ids.ravel()


class PackedWriter:
    """Writer that appends blocks to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: pa.NativeFile, width: int):
        self._stream = stream
        self._width = width
        self._blocks: list[tuple[int, int]] = []
        self._documents: list[bytes] = []
        self.n_ids = self.n_documents = self.n_bytes = 0

    def add_block(
        self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append a block in which document ``i`` has tokens ``ids[offsets[i] : offsets[i + 1]]``."""
        entries = np.empty(len(doc_ids), DOCUMENT_ENTRY_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
        entries["first"] = self.n_ids + offsets[:-1]
        entries["unnamed"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents.append(entries.tobytes())
        self._blocks.append((self.n_ids, self.n_bytes))
        self.n_bytes += self._stream.write(pack(ids, self._width))
        self.n_ids += len(ids)
        self.n_documents += len(doc_ids)

    def finish(self) -> None:
        """Write the block table, document table and trailer."""
        self._stream.write(np.array(self._blocks, BLOCK_ENTRY_DTYPE).tobytes())
        self._stream.write(b"".join(self._documents))
        counts = self.n_ids, len(self._blocks), self.n_documents
        self._stream.write(TRAILER.pack(*counts, self._width, MAGIC))


class PackedReader:
    """Random-access reader that holds only the block and document tables in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - TRAILER.size
        trailer = file.read_at(TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.n_ids, n_blocks, n_documents, self.width, _ = TRAILER.unpack(trailer)
        size = (
            n_blocks * BLOCK_ENTRY_DTYPE.itemsize
            + n_documents * DOCUMENT_ENTRY_DTYPE.itemsize
        )
        tables = file.read_at(size, trailer_offset - size)
        blocks = np.frombuffer(tables, BLOCK_ENTRY_DTYPE, n_blocks)
        documents = np.frombuffer(
            tables, DOCUMENT_ENTRY_DTYPE, n_documents, blocks.nbytes
        )
        self._block_offsets = blocks["offset"]
        self._block_starts = np.append(blocks["first"], self.n_ids)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["unnamed"].copy()
        )
        self.doc_starts = np.append(documents["first"], self.n_ids)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the bytes needed."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"ids {start} to {stop} are not among the file's {self.n_ids}"
            )
        chunks = [np.zeros(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = int(min(stop, self._block_starts[block + 1]) - start)
            group, n_skipped = divmod(
                int(start - self._block_starts[block]), IDS_PER_GROUP
            )
            size = -(-(n_skipped + count) // IDS_PER_GROUP) * self.width
            data = self._file.read_at(
                size, int(self._block_offsets[block]) + group * self.width
            )
            chunks.append(unpack(data, self.width)[n_skipped : n_skipped + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at zero-based position ``doc_index``."""
        return self.ids(self.doc_starts[doc_index], self.doc_starts[doc_index + 1])

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's doc_ids, token ids and document offsets.

        Offsets are token positions within the whole file; the last one marks the end of the block.
        """
        doc_bounds = np.searchsorted(self.doc_starts, self._block_starts)
        for start, stop in zip(doc_bounds[:-1], doc_bounds[1:]):
            offsets = self.doc_starts[start : stop + 1]
            yield self.doc_ids[start:stop], self.ids(offsets[0], offsets[-1]), offsets
