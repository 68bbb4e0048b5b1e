"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each incoming piece goes into the fullest open sequence that has room. The number of open sequences is
bounded, and the fullest is closed when another is needed (Csirik and Johnson, "Bounded Space
On-Line Bin Packing: Best Is Better than First", 2001). Pieces are hash-partitioned into independent lanes.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweek.errors import ValidationError
from cellweek.llm.batches import iter_texts
from cellweek.llm.documents import text_or_empty
from cellweek.llm.tokenizer import ByteBpe

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
MAX_OPEN_BINS = 256

# Each lane is processed in hash buckets (waves), each sorted longest first, so that short pieces fill the
# gaps left by long ones. This needs about 1.5% fewer sequences than a random order.
WAVE_DOCUMENTS = 1024
WAVES_PER_LANE = 4

_PIECE_COLUMNS = "doc_id long, copy int, piece int, start long, length long, ids binary"
_PIECES_PER_BATCH = 512


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Track up to ``limit`` open bins. Bit ``n`` of the ``spaces`` bitmask is set if a bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces = self.open = self.started = 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, free_space: int) -> int:
        self.open -= 1
        if len(self.by_space[free_space]) == 1:
            self.spaces ^= 1 << free_space
        return self.by_space[free_space].pop()

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin; return the bin id and the item's offset in it."""
        if fit_mask := self.spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self.started
            self.started += 1
        if remaining := free_space - length:
            if self.open == self.limit:
                self._take(_lowest_bit(self.spaces))
            self.open += 1
            self.spaces |= 1 << remaining
            self.by_space[remaining].append(bin_id)
        return bin_id, self.capacity - free_space


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize each text, append the separator, and split it into pieces only if it exceeds ``capacity``.

    Returns doc_id, ``copy``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    A long text's first piece holds the remainder and all later pieces are full. Null and empty texts yield
    only the separator, and null doc_ids stay null. Duplicate rows are each processed; ``copy`` numbers them
    within an input partition so that they hash differently. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if capacity < 1:
        raise ValidationError("a sequence must hold at least one token")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PIECE_COLUMNS))

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        copy_counts = Counter()
        for batch in batches:
            rows = zip(
                batch["doc_id"].to_pylist(),
                batch["identity"].to_pylist(),
                iter_texts(batch["text"]),
            )
            for doc_id, doc_hash, text in rows:
                token_ids = np.append(tokenizer.encode(text), separator_id).astype(
                    "<u4"
                )
                for piece_index, end in enumerate(
                    reversed(range(len(token_ids), 0, -capacity))
                ):
                    start = max(0, end - capacity)
                    yield doc_id, copy_counts[
                        doc_hash
                    ], piece_index, start, end - start, token_ids[start:end].tobytes()
                copy_counts[doc_hash] += 1

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_pieces(batches), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.withColumn("identity", xxhash64("doc_id", "text")).mapInArrow(
        tokenize_batches, _PIECE_COLUMNS
    )


def assign_to_sequences(
    pieces: DataFrame,
    document_count: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    wave_documents: int = WAVE_DOCUMENTS,
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding each piece's ``sequence_id`` and ``offset`` in that sequence.

    ``document_count`` determines the number of lanes. Rows are partitioned by a hash of all columns in one
    shuffle, so the layout does not depend on input order. Drop ``ids`` first if only the layout is needed.
    """
    if open_bins < 1:
        raise ValidationError("at least one sequence must be open")
    pieces = pieces.drop("sequence_id", "offset")
    input_columns = pieces.columns

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = bins = None
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            assignments = np.empty((2, len(batch)), np.int64)
            for i, (lane, length) in enumerate(
                zip(batch["lane"].to_pylist(), rows["length"].to_pylist())
            ):
                if not 0 < length <= capacity:
                    raise ValueError(
                        f"a piece of {length} tokens cannot go into sequences of {capacity}"
                    )
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                assignments[:, i] = lane << 32 | bin_id, offset
            yield pa.record_batch(
                [*rows.columns, *assignments],
                names=[*input_columns, "sequence_id", "offset"],
            )

    row_hash = xxhash64("row")
    wave = pmod(row_hash, max(1, ceil(document_count / wave_documents)))
    with_lanes = pieces.select(struct("*").alias("row")).withColumn(
        "lane", floor(wave / WAVES_PER_LANE)
    )
    sorted_pieces = with_lanes.repartition("lane").sortWithinPartitions(
        "lane", wave, desc("row.length"), row_hash
    )
    return sorted_pieces.mapInArrow(
        pack_partition, f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each ``tokenize_and_split`` piece, with its token ids, to a sequence of at most ``capacity`` tokens."""
    return assign_to_sequences(
        tokenize_and_split(docs, tokenizer, capacity), docs.count(), capacity, open_bins
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for masking."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
