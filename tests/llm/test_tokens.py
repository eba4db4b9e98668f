"""Token ids, token files and packing against the tokenizer itself and exact round trips."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from energy_ledger.llm.packing import _fillings, pack, pack_documents
from energy_ledger.llm.token_codes import DirectCodes, document_digests, read_segments, write_token_codes
from energy_ledger.llm.tokenizing import text_encoder

# Invented texts with odd characters, case, punctuation and white space.
TEXTS = [
    "It's I'll L'été. ÉTÉ,, a.b..c 'S", "<|endoftext|>x y", "x<|startoftext|>. ΣΑΣ İstanbul ́a  \xa0 b\x85c\x1cd", "", " \n ",
    "中文。 12.5, ½ x², ﬁ ß. ÷ a÷b ×.", "a" * 3000, "don't. we've, '.", "word " * 5000, None,
]


def tokenizer(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    encoder, texts = text_encoder(tokenizer(name)), [t or "" for t in TEXTS]
    for _ in range(2):  # the second time from known words
        ids, starts = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[starts[i] : starts[i + 1]].tolist() == encoder.full.encode(text, add_special_tokens=False).ids


def test_any_token_is_read_without_the_others():
    ids = np.random.default_rng(1).integers(0, 70_000, 5_000)
    ids[:3_000] %= 300
    codes = DirectCodes.from_rows(DirectCodes.of(ids).rows())
    assert len(codes.levels) == 3 and [codes[i] for i in range(len(codes))] == ids.tolist()
    for a, b in ((0, 5_000), (13, 13), (7, 1_900), (2_047, 4_999)):
        assert codes.slice(a, b).tolist() == ids[a:b].tolist()
    assert len(DirectCodes.of(np.array([]))) == 0


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, start string, row int")


def digest(text, end):
    ids = text_encoder(tokenizer()).full.encode(text or "", add_special_tokens=False).ids + [end]
    return len(ids), zlib.crc32(np.array(ids, "<u4"))


def test_token_files_keep_order_and_ids(spark, scratch_dir):
    rows = [(7 * i % 10, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, "again", None, None), (None, "no id", None, None)]
    for name, some in (("some", rows), ("none", [])):
        path = os.path.join(scratch_dir, name)
        write_token_codes(documents(spark, some), tokenizer(), path, end_id=2)
        found = sorted(document_digests(read_segments(spark, path)).collect(), key=lambda r: r.start)
        ids = [-1 if r.doc_id is None else r.doc_id for r in found]
        assert ids == sorted(-1 if r[0] is None else r[0] for r in some)
        assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
        assert sorted((r.n_tokens, r.ids_crc32) for r in found) == sorted(digest(r[1], 2) for r in some)


def test_packing_is_gapless_and_whole(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1], "x", 1), (None, "no id", None, None)]
    found = pack_documents(documents(spark, rows), tokenizer(), sequence_tokens=64).collect()
    room = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == room.get(r.sequence_id, 0) and r.start == 64 * r.piece
        room[r.sequence_id] = r.offset + r.length
    assert max(room.values()) <= 64 and sum(room.values()) == sum(digest(r[1], 0)[0] for r in rows)
    assert pack_documents(documents(spark, []), tokenizer()).count() == 0


def test_bin_completion_beats_best_fit():
    lengths = np.array([6, 5, 5, 4, 4, 4, 3, 3, 3, 3])  # 40 in bins of 10: four are enough
    number, offset = pack(lengths, 10)
    assert len(set(number)) == 4 and np.bincount(number, lengths).max() == 10
    assert all(offset[i] == sum(lengths[j] for j in range(10) if number[j] == number[i] and offset[j] < offset[i]) for i in range(10))


def test_bin_completion_reaches_the_end_of_many_bins():
    lengths = np.repeat([4, 3], [24_000, 48_000])  # one 4 and two 3 fill a bin of 10
    number, _ = pack(lengths, 10)
    assert len(set(number)) == 24_000 and np.bincount(number, lengths).max() == 10


@pytest.mark.parametrize("lengths", [[1025] * 60 + [1] * 1022, [2047] * 5 + [2] * 1022 + [1] * 2048, [1500] * 9 + [3] * 700 + [2] * 700 + [1] * 900])
def test_bins_of_very_many_pieces(lengths):
    lengths = np.array(lengths)
    number, offset = pack(lengths, 2048)
    best = max(-(-lengths.sum() // 2048), np.count_nonzero(lengths > 1024))
    assert len(set(number)) == best and np.bincount(number, lengths).max() <= 2048


def test_fillings_are_those_that_nothing_improves():
    rng = random.Random(7)
    for _ in range(200):
        counts = dict(Counter(rng.choices(range(1, 12), k=rng.randrange(1, 8))))
        capacity, pieces = 12, sorted(Counter(counts).elements(), reverse=True)
        subsets = {c for n in range(len(pieces)) for c in combinations(pieces[1:], n) if sum(c) + pieces[0] <= capacity}

        def improved(chosen):
            # A piece left out fits in, or takes the place of smaller ones.
            room = capacity - pieces[0] - sum(chosen)
            left = Counter(pieces[1:]) - Counter(chosen)
            return any(sum(part) < p <= sum(part) + room for p in left for n in range(len(chosen) + 1) for part in combinations(chosen, n))

        want = sorted((pieces[0], *c) for c in subsets if not improved(c))
        assert sorted(map(tuple, _fillings(counts, capacity, 1000))) == want
