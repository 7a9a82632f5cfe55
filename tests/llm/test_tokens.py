import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from martlake.llm import bpe, packing
from tests.llm.tables import ODD_TEXTS, documents, text

FOLDER = os.environ["TOKENIZER_DIR"]
MULTI = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
ENGLISH = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_perfect_hash_is_minimal_and_rejects_other_keys():
    keys = [str(i).encode() for i in range(5000)]
    table = bpe.PerfectHash(keys)
    assert sorted(table.find(k) for k in keys) == list(range(5000))
    assert table.find(b"other") == -1 and bpe.PerfectHash([]).find(b"x") == -1


def test_encoding_equals_the_library_and_round_trips(spark):
    rows = [(i, t, i) for i, t in enumerate([*ODD_TEXTS, text(300, 1)])]
    df = documents(spark, rows, "doc_id long, text string, ids long")  # the clashing column is replaced
    out = bpe.decode_ids(bpe.encode_texts(df, MULTI), MULTI).collect()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(MULTI), special_tokens={})
    assert len(out) == len(rows)
    for row in out:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert bpe.encode_texts(df.limit(0), MULTI).count() == 0


def test_pieces_hold_every_token_once(spark):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, text(6000, 2), *(text(100 + 37 * i % 900, i) for i in range(60))])]
    rows += [(3, "x"), (None, "x")]
    out = packing.pack_documents(documents(spark, rows), ENGLISH).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = sorted(
        (doc_id or -1, start, zlib.crc32(np.array(ids[start : start + 2048], "<u4").tobytes()))
        for doc_id, t in rows for ids in [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]] for start in range(0, len(ids), 2048))
    assert sorted((r["doc_id"] or -1, r["start"], r["ids_crc32"]) for r in out) == expected
    sequences = {}
    for r in out:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_documents(documents(spark, []), ENGLISH).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_first_fit_equals_a_plain_search(seed):
    lengths = np.random.default_rng(seed).integers(1, 100, 200)
    sequences, offsets = packing.first_fit_decreasing(lengths, 100)
    bins: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, used in enumerate(bins) if used + lengths[i] <= 100), len(bins))
        bins += [0] * (at == len(bins))
        assert (sequences[i], offsets[i]) == (at, bins[at])
        bins[at] += lengths[i]
