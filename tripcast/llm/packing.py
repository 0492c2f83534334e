"""Best-fit packing of tokenised documents into training sequences.

Documents longer than a sequence are cut; everything else stays whole. The
packing is planned on the number of pieces per length, which is bounded by
the sequence length however many documents there are, and then applied to
the pieces by their rank among those of equal length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.batches import store, text_slices
from tripcast.llm.words import load_words

END_ID = 1
PIECES_PER_RANKING = 50_000


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of each document.

    Every document ends with id 1, so a null or empty text is one piece of one
    id. ``start`` counts the document's ids before the piece.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], "<i4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_words(tokenizer_path)
        for part, texts in text_slices(batches):
            rows, piece, start, length, found = [], [], [], [], []
            for row, ids in enumerate(words.encode(texts)):
                found += [ids, end]
                size = len(ids) // 4 + 1
                for number, at in enumerate(range(0, size, capacity)):
                    rows.append(row)
                    piece.append(number)
                    start.append(at)
                    length.append(min(capacity, size - at))
            borders = np.cumsum([0, *length], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(borders), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), ids],
                names=["doc_id", "piece", "start", "length", "ids"],
            )
        words.parts.clear()
        words.words.clear()

    columns = f"doc_id {kind}, piece int, start long, length long, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, columns)


class BinPlan:
    """Which bin and place the pieces of each length get, by their rank.

    Pieces above a third of the capacity are matched first: each with the
    largest other that fits beside it, so at most two share a bin. The
    smaller ones follow from long to short, each into the fullest bin that
    still takes it. Bins with equal room are kept together as number ranges,
    so the work depends on the lengths that occur, not on how many pieces
    there are.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.bins = 0
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first bin, bins)
        self.rooms: list[int] = []
        self.placed: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, ...]] = []
        large = {n: c for n, c in counts.items() if 3 * n > capacity}
        self._match(large)
        for length in sorted(set(counts) - set(large), reverse=True):
            self._fit(length, counts[length])
        columns = ["length", "rank", "per_bin", "bin", "offset"]
        self.table = pd.DataFrame(self.rows, columns=columns, dtype="int64").sort_values(["length", "rank"])

    def _put(self, length: int, count: int, per_bin: int, first_bin: int, offset: int) -> None:
        self.rows.append((length, self.placed[length], per_bin, first_bin, offset))
        self.placed[length] += count

    def _open(self, room: int, first_bin: int, bins: int) -> None:
        if room and bins:
            if not self.room[room]:
                bisect.insort(self.rooms, room)
            self.room[room].append((first_bin, bins))

    def _match(self, left: dict[int, int]) -> None:
        lengths = sorted(left)
        while lengths:
            length = lengths[-1]
            partner = bisect.bisect_right(lengths, self.capacity - length) - 1
            if partner >= 0 and lengths[partner] == length and left[length] == 1:
                partner -= 1  # the last of its length goes with the next shorter
            if partner < 0:  # nothing fits beside it
                bins = left[length]
                self._put(length, bins, 1, self.bins, 0)
                room = self.capacity - length
            elif lengths[partner] == length:
                bins = left[length] // 2
                self._put(length, 2 * bins, 2, self.bins, 0)
                room = self.capacity - 2 * length
                left[length] -= bins
            else:
                other = lengths[partner]
                bins = min(left[length], left[other])
                self._put(length, bins, 1, self.bins, 0)
                self._put(other, bins, 1, self.bins, length)
                room = self.capacity - length - other
                left[other] -= bins
                if not left[other]:
                    lengths.pop(partner)
            left[length] -= bins
            if not left[length]:
                lengths.remove(length)
            self._open(room, self.bins, bins)
            self.bins += bins

    def _fit(self, length: int, count: int) -> None:
        while count:
            at = bisect.bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                first, bins = self.room[room].pop()
                if not self.room[room]:
                    self.rooms.pop(at)
            else:
                room = self.capacity
                first, bins = self.bins, -(-count // (room // length))
                self.bins += bins
            per_bin = min(room // length, count)
            used = min(bins, count // per_bin)
            self._put(length, used * per_bin, per_bin, first, self.capacity - room)
            count -= used * per_bin
            self._open(room - per_bin * length, first, used)
            self._open(room, first + used, bins - used)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of pieces given their length and rank."""
        wide = 1 << 44
        table = self.table
        row = np.searchsorted(table["length"].to_numpy() * wide + table["rank"].to_numpy(), length * wide + rank, side="right") - 1
        first, per_bin, number, offset = (table[c].to_numpy()[row] for c in ("rank", "per_bin", "bin", "offset"))
        return number + (rank - first) // per_bin, offset + (rank - first) % per_bin * length


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """The pieces of all documents with their ``ids``, ``sequence_id`` and ``offset``.

    The ``ids`` of a sequence's pieces, in the order of ``offset``, are the
    sequence. It holds at most ``capacity`` ids and is filled without gaps from
    offset 0. Repeated rows are packed once each; an empty table gives no
    rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    cut = cut_documents(docs, tokenizer_path, capacity)
    cut = store(cut.withColumns({"ids_key": F.xxhash64("ids"), "number": F.monotonically_increasing_id()}))
    pieces = cut.drop("ids")  # places are found on narrow rows; the ids are shuffled once, to meet them
    groups = 1 + pieces.count() // PIECES_PER_RANKING
    identity = ["doc_id", "piece", "ids_key"]
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64(*identity), F.lit(groups)))
    sizes = store(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = BinPlan(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        number, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": number, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy(*identity, "start")
    ranked = pieces.withColumn("row", F.row_number().over(within) - 1).join(before, ["length", "part"])
    placed = ranked.select("number", place("length", F.col("row") + F.col("before")).alias("at"))
    return cut.join(placed, "number").select("doc_id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where all documents lie in sequences of 4096 ids, with a checksum of each piece's ids.

    The vocabulary defaults to the lower-case word BPE in ``TOKENIZER_DIR``.
    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(own.astype("<i4", copy=False)) for own in ids], dtype="int64")

    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")
