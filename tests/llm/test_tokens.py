"""SentencePiece ids, word ids, packing and edit-aware counts against the libraries themselves."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripcast.llm.packing import BinPlan, pack_documents, packed_documents
from tripcast.llm.pieces import decode_pieces, encode_pieces, load_codec
from tripcast.llm.token_counts import CountTree, count_tokens, load_encoding, recount_tokens
from tripcast.llm.words import load_words

PARTS = ["a", "the", "'s", " ", "   ", "\n", "é", "É", "12", ".", ",", "ing", "\t", "\xa0", "日本", "ΑΣ", "<|endoftext|>", "</s>", "▁", "\x00", "aaaaa", "_"]


def mixtures(count: int) -> list[str]:
    draw = random.Random(7)
    return ["", "a" * 3001, *("".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(count))]


def test_pieces_equal_the_library(tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    library, codec, texts = sentencepiece.SentencePieceProcessor(model_file=path), load_codec(path), mixtures(800)
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)
    draw = random.Random(8)
    for ids in [[], *(draw.choices(range(400), k=9) for _ in range(300))]:
        assert codec.decode(ids) == library.decode(ids)


def test_pieces_of_odd_documents(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    encoded = encode_pieces(odd_docs, path)
    texts = sorted((r["doc_id"] or -1, r["text"] or "") for r in odd_docs.collect())
    assert sorted((r["doc_id"] or -1, r["text"]) for r in decode_pieces(encoded, path).collect()) == texts
    assert encode_pieces(odd_docs.limit(0), path).count() == 0


def test_word_ids_equal_the_library(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library, texts = Tokenizer.from_file(path), mixtures(800)
    own = [np.frombuffer(ids, "<i4").tolist() for ids in load_words(path).encode([t.encode() for t in texts])]
    assert own == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_bins_are_gapless_and_nearly_full():
    draw = random.Random(9)
    for capacity, size in [(6, 30), (10, 200), (100, 3000)]:
        lengths = np.array(sorted(draw.randint(1, capacity) for _ in range(size)))
        counts = Counter(lengths.tolist())
        rank = np.concatenate([np.arange(n) for _, n in sorted(counts.items())])
        plan = BinPlan(dict(counts), capacity)
        filled = defaultdict(int)
        for number, offset, length in sorted(zip(*plan.place(lengths, rank), lengths)):
            assert filled[number] == offset
            filled[number] += length
        assert max(filled.values()) <= capacity
        assert len(filled) == plan.bins <= 1.1 * lengths.sum() / capacity + 1


def test_the_last_large_piece_of_a_length_finds_a_partner():
    assert BinPlan({2000: 1, 1400: 1}, 4096).bins == 1
    assert BinPlan({2000: 3, 1900: 2, 1400: 1}, 4096).bins == 3
    assert BinPlan({2000: 1}, 4096).bins == 1


def test_packing_keeps_every_token_of_odd_documents(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    expected = []
    for row in odd_docs.collect():
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            part = ids[at : at + 4096]
            expected.append((row["doc_id"] or -1, at // 4096, at, len(part), part))
    packed = pack_documents(odd_docs, path).collect()
    assert sorted((r["doc_id"] or -1, *r[1:5]) for r in packed) == sorted(expected)
    filled = defaultdict(int)
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled[row["sequence_id"]] == row["offset"]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 4096
    assert pack_documents(odd_docs.limit(0), path).count() == 0


def test_checksums_are_those_of_the_packed_ids(spark, odd_docs, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(r["doc_id"] or -1, r["piece"], zlib.crc32(np.array(r["ids"], "<i4").tobytes())) for r in pack_documents(odd_docs, path).collect()]
    found = packed_documents(spark, str(tmp_path), path).collect()
    assert sorted((r["doc_id"] or -1, r["piece"], r["ids_crc32"]) for r in found) == sorted(expected)


def test_counts_after_random_edits(tokenizer_dir, monkeypatch):
    monkeypatch.setattr("tripcast.llm.token_counts.LEAF_CHARACTERS", 8)
    encoding, draw = load_encoding(f"{tokenizer_dir}/byte_bpe_50k.tiktoken"), random.Random(10)
    for text in mixtures(300):
        tree = CountTree.of(text, encoding)
        for _ in range(4):
            start = draw.randint(0, len(text))
            end = draw.randint(start, min(len(text), start + 9))
            new = "".join(draw.choices(PARTS, k=draw.randint(0, 5)))
            expected = text[:start] + new + text[end:]
            text, _ = tree.edit(text, start, end, new, encoding)
            assert text == expected
            assert tree.tokens[1] == len(encoding.encode_ordinary(text))


def test_an_edit_encodes_only_its_surroundings(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    edit = F.struct(F.lit(5).alias("start"), F.lit(9).alias("end"), F.lit(None).cast("string").alias("replacement"))
    edits = F.when(F.col("doc_id") != 0, F.array(edit))
    before = count_tokens(odd_docs.withColumn("edits", edits), path)
    encoding = load_encoding(path)
    for row in recount_tokens(before, path).collect():
        assert row["n_tokens"] == len(encoding.encode_ordinary(row["text"]))
        assert row["encoded_chars"] <= 1100
    assert count_tokens(odd_docs.limit(0), path).count() == 0
