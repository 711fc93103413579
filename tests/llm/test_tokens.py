"""Token ids, counts, files and packing against the tokenizers library on whole texts."""

import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.llm import jobs
from sparkfit.llm.bin_completion import best_fit, bins_in, complete_bins, least_bins
from sparkfit.llm.packing import cut_documents, pack_sequences
from sparkfit.llm.token_counts import add_token_counts
from sparkfit.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from sparkfit.llm.tokens import PartCache, encode_text, load_tokenizer, part_text, split_parts

TEXTS = [
    None, "", " ", "  a", "a  b", "a\n  b", "a \n\n b ", "a   ", "x<|endoftext|> y  <|endoftext|>", "a\x1cb \x1c c",
    "don't  can't 's", "été́ ́ x", "日本 語  1234 12,5", "\ttab \t x", "same text", "same text", "long words " * 3000,
]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def ids_of(tokenizer, text):
    return load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 % len(TEXTS), t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def test_ids_equal_the_library(tokenizer):
    for text in TEXTS:
        assert np.frombuffer(encode_text(tokenizer, text), "<u4").tolist() == ids_of(tokenizer, text)


def test_latin_letters_equal_the_library(tokenizer):
    letters = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()]
    text = " ".join(["x", *letters, *(f"a{c}b{c}" for c in letters)])
    assert np.frombuffer(encode_text(tokenizer, text), "<u4").tolist() == ids_of(tokenizer, text)


def test_marks_behind_every_letter_equal_the_library(tokenizer):
    letters = [chr(c) for c in range(0x41, 0x30000) if chr(c).isalpha()]
    for first in range(0, len(letters), 20_000):
        text = " ".join(letter + end for letter, end in zip(letters[first : first + 20_000], itertools.cycle([",", "!#", "."])))
        assert np.frombuffer(encode_text(tokenizer, text), "<u4").tolist() == ids_of(tokenizer, text)


def test_full_cache_changes_nothing():
    cache = PartCache(lambda part: [part_text(part)], limit=3)
    texts = ["a b, c d. a b,", "e f g h", "a, b c d", "a b c d"] * 3
    assert ["".join(sum(sum(map(list, cache.values(t)), []), [])) for t in texts] == texts


def test_slices_cover_the_text():
    text = TEXTS[-1]
    slices = list(split_parts(text, 100))
    assert len(slices) > 100
    assert " ".join(p for parts in slices for p in parts)[1:] == text


def test_counts_equal_the_library(documents, tokenizer):
    counted = add_token_counts(documents, tokenizer).collect()
    assert len(counted) == len(TEXTS)
    assert all(r.n_tokens == len(ids_of(tokenizer, r.text)) for r in counted)
    assert add_token_counts(documents.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("ids", [[2], [5, 5, 5, 9], list(range(70_000)) * 2 + [3] * 9])
def test_packed_ids_come_back(ids):
    ids = np.array(ids)
    assert (unpack_ids(*pack_ids(ids), len(ids)) == ids).all()


def test_token_files_round_trip(spark, documents, tokenizer, scratch):
    write_token_files(documents, f"{scratch}/tokens", tokenizer, end_id=2)
    rows = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/tokens").collect()}
    start = 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in documents.collect()):
        ids = [*ids_of(tokenizer, text), 2]
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        assert (rows[doc_id].start, rows[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)
    write_token_files(documents.limit(0), f"{scratch}/none", tokenizer, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("n, scale", [(0, 1), (1, 5), (30, 20), (500, 20), (500, 60), (20_000, 30)])
def test_plans_hold_every_piece_once(n, scale):
    lengths = np.random.default_rng(n).geometric(1 / scale, n).clip(1, 100)
    counts = np.bincount(lengths, minlength=101)
    plan = complete_bins(counts, steps=300)
    placed = np.zeros(101, int)
    for pieces, times in plan:
        assert sum(pieces) <= 100
        np.add.at(placed, list(pieces), times)
    assert (placed == counts).all()
    assert least_bins(counts) <= bins_in(plan) <= bins_in(best_fit(counts))


def test_search_beats_best_fit():
    counts = np.bincount([6, 5, 4, 3, 3, 3], minlength=13)  # 6+3+3 and 5+4+3; best fit needs three bins
    assert bins_in(best_fit(counts)) == 3
    assert bins_in(complete_bins(counts)) == 2


def test_search_finds_the_smallest_plan():
    counts = np.bincount([1124, 812, 812, 424, 336, 308, 280], minlength=2049)  # 1124+336+308+280 and 812+812+424
    assert bins_in(complete_bins(counts)) == 2


def fewest_bins(lengths, capacity):
    """By trying all ways to put each piece into an open or a new bin."""
    states = {()}
    for length in sorted(lengths, reverse=True):
        states = {
            tuple(sorted(r for r in [*rooms[:i], rooms[i] - length, *rooms[i + 1 :]] if r < capacity))
            for used in states for rooms in [(*used, capacity)] for i in range(len(rooms)) if rooms[i] >= length
        }
    return min(map(len, states))


@pytest.mark.parametrize("seed", range(60))
def test_small_plans_are_smallest(seed):
    lengths = np.random.default_rng(seed).integers(4, 24, 9).tolist()
    assert bins_in(complete_bins(np.bincount(lengths, minlength=41))) == fewest_bins(lengths, 40)


def test_packed_pieces_fill_sequences_without_gaps(documents, tokenizer):
    pieces = cut_documents(documents, tokenizer, end_id=0, capacity=64)
    packed = pack_sequences(pieces, capacity=64).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    by_document, by_sequence = {}, {}
    for r in packed:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in texts.items():
        own = sorted(by_document[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*ids_of(tokenizer, text), 0]
        assert all(r.length == 64 for r in own[1:]) and own[0].start == 0
    for rows in by_sequence.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert pack_sequences(pieces.limit(0), capacity=64).count() == 0


def test_jobs_cover_all_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    folder = os.environ["TOKENIZER_DIR"]
    counts = jobs.token_counts(spark, tables).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == {
        d: len(ids_of(f"{folder}/byte_bpe_50k.json", t)) for d, t in texts.items()
    }
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    stored = {r.doc_id: r.ids_crc32 for r in jobs.token_files(spark, tables).collect()}
    assert stored == {d: crc([*ids_of(f"{folder}/word_bpe_49k.json", t), 2]) for d, t in texts.items()}
    packed = jobs.packed_sequences(spark, tables)
    ids = sum(len(ids_of(f"{folder}/byte_bpe_50k.json", t)) + 1 for t in texts.values())
    total, sequences = packed.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert total == ids and sequences <= -(-ids // 2048) + 2
