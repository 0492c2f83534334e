"""SentencePiece encoding by vectorised merge rounds, and decoding.

A text is cut into words that no piece can cross, and all distinct words of
a slice are merged together (see ``merges``).
"""

from __future__ import annotations

import codecs
import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.batches import Memo, int_lists, text_slices
from tripcast.llm.merges import PairMerger, cut_words

SPACE = "▁"


def _each_bad_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each_bad_byte", _each_bad_byte)


class PieceCodec:
    """Encodes and decodes with the pieces of one BPE model with byte fallback.

    The model must not normalise text beyond writing spaces as ``▁`` and
    putting one in front, and no piece may continue after a space.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.size = size
        self.byte_ids = np.zeros(256, np.int32)
        self.output: list[bytes] = []
        symbols: dict[str, int] = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.output.append(bytes([value]))
            elif model.is_control(i):
                self.output.append(b"")
            elif model.is_unknown(i):
                self.output.append(" ⁇ ".encode())
            else:
                symbols[piece] = i
                self.output.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in piece.lstrip(SPACE) for piece in symbols):
            raise ValueError("the model has pieces that cross words")
        self.control = {i for i in range(size) if model.is_control(i)}
        self.spaced = {i for piece, i in symbols.items() if piece.startswith(SPACE)}
        self.symbols = symbols
        scores = {piece: model.get_score(i) for piece, i in symbols.items()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for piece, i in symbols.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = (ranks[scores[piece]], i)
        self.merger = PairMerger(pairs)
        newline_inside = any("\n" in piece for piece in symbols)
        self.words = re.compile(" +[^ ]*" if newline_inside else " +[^ \n]*|\n[^ \n]*")
        points = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                points[ord(piece)] = i
        self.points = points
        self.memo = Memo(self._encode_words)

    def _symbol(self, part: str) -> int | None:
        """A piece's id; for a character that is no piece, a number above all ids."""
        return self.symbols.get(part, self.size + ord(part) if len(part) == 1 else None)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        text = "".join(words).replace(" ", SPACE)
        symbols = self.points[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        flat, count = self.merger.merge(symbols, np.fromiter(map(len, words), np.int64, len(words)))
        cut = cut_words(flat, count)
        owner = np.repeat(np.arange(len(words)), count)
        for w in np.unique(owner[flat >= self.size]).tolist():
            cut[w] = self._with_bytes(np.frombuffer(cut[w], np.int32))
        return cut

    def _with_bytes(self, ids: np.ndarray) -> bytes:
        """Characters without a piece become one id per UTF-8 byte."""
        parts = []
        for i in ids.tolist():
            known = i < self.size
            parts.append(np.array([i], np.int32) if known else self.byte_ids[list(chr(i - self.size).encode())])
        return np.concatenate(parts).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin or end ids."""
        words = [self.words.findall(f" {t}".replace(SPACE, " ")) if t else [] for t in texts]
        found = self.memo.cover(itertools.chain.from_iterable(words))
        return [np.frombuffer(b"".join(map(found.__getitem__, own)), np.int32) for own in words]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that form no character become U+FFFD."""
        runs = [ids]
        if not self.control.isdisjoint(ids):  # bytes on both sides of a begin or end id stay apart
            runs = [list(run) for own, run in itertools.groupby(ids, self.control.__contains__) if not own]
        text = "".join(b"".join(map(self.output.__getitem__, run)).decode("utf-8", "each_bad_byte") for run in runs)
        first = next((i for i in ids if self.output[i]), None)
        return text[1:] if first in self.spaced else text


@functools.lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python process."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids array<int>``: each document's SentencePiece ids.

    With ``decode``, ``decoded`` holds the text that the ids stand for. One row
    per input row, repeated rows included. A null or empty text has no ids;
    columns other than ``doc_id`` and ``text`` are ignored. The model file must
    exist at ``model_path`` on every executor.
    """
    names = ["doc_id", "ids", "decoded"][: 2 + decode]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_path)
        for part, texts in text_slices(batches):
            ids = codec.encode([t.decode() for t in texts])
            columns = [part.column(0), int_lists(ids)]
            if decode:
                columns.append(pa.array([codec.decode(own.tolist()) for own in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)
        codec.memo.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = [f"doc_id {kind}", "ids array<int>", "decoded string"][: 2 + decode]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(columns))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text``: what the ``ids`` of each row stand for.

    Begin and end ids stand for nothing; null ids give an empty text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_path)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def piece_round_trip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    ``decoded_sha256`` equals the digest of the text itself wherever the round
    trip is exact. The model defaults to the 32k BPE file in ``TOKENIZER_DIR``.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_pieces(docs, model_path, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
