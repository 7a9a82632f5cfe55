"""Tokens of two tokenizers aligned by the bytes that they cover."""

import functools
import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from martlake.llm.token_alignment import BytePairTokens, PieceTokens, align_texts, alignment_statistics, packed, token_groups, unpacked
from tests.llm.tables import ODD_TEXTS, documents, text


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def sides(folder):
    return BytePairTokens(os.path.join(folder, "byte_bpe_50k.tiktoken")), PieceTokens(os.path.join(folder, "piece_bpe_32k.model"))


@functools.cache
def tokenizers(folder: str) -> tuple:
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    ranks = BytePairTokens(os.path.join(folder, "byte_bpe_50k.tiktoken")).ranks
    return first, {i: t for t, i in ranks.items()}, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain_groups(folder: str, value: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of one text, cut at every byte where tokens of both end."""
    first, ranks, second = tokenizers(folder)
    ids_a, ids_b = first.encode(f" {value or ''}", add_special_tokens=False).ids, second.encode(value or "")
    bytes_a = [ranks[i] for i in ids_a]
    bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not value or not b"".join(bytes_a) == b"".join(bytes_b) == f" {value}".encode():
        return []
    ends_a, ends_b = np.cumsum([len(b) for b in bytes_a]), np.cumsum([len(b) for b in bytes_b])
    out, before = [], 0
    for cut in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
        out.append(([i for i, e in zip(ids_a, ends_a) if before < e <= cut], [i for i, e in zip(ids_b, ends_b) if before < e <= cut]))
        before = cut
    return out


def written(groups: list) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


TEXTS = [*ODD_TEXTS, "a ▁ b", "<|endoftext|> </s> <0x41>", "The cat sat.\nThe cat ran!  twice", "The cat sat.", "The cat sat.", *(text(40, i) for i in range(8)), "日本語のテキスト 漢字"]


@pytest.mark.parametrize("frequent", [1_000_000, 200, 1])
def test_statistics_equal_a_plain_count(spark, folder, sides, frequent):
    rows = [*enumerate(TEXTS), (None, "The cat"), (3, "x")]
    out = alignment_statistics(documents(spark, rows), *sides, frequent_pairs=frequent).collect()
    groups = [plain_groups(folder, t) for _, t in rows]
    links = [Counter((a, b) for ga, gb in g for a in ga for b in gb) for g in groups]
    counts, best = Counter(pair for own in links for pair in own), defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    expected = []
    for (doc, _), own, group in zip(rows, links, groups, strict=True):
        digest = hashlib.sha256(written(group).encode()).hexdigest() if group else ""
        expected.append((doc, sum(len(a) for a, _ in group), sum(len(b) for _, b in group), len(group), own.total(),
                         sum(n for (a, b), n in own.items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in own.items()), digest))
    assert sorted(map(tuple, out), key=repr) == sorted(expected, key=repr)


def test_groups_of_texts_and_clashing_columns(spark, folder, sides):
    rows = documents(spark, list(enumerate(TEXTS))).selectExpr("doc_id", "text", "1 as Groups", "2 as pair")
    out = align_texts(rows, *sides)
    assert out.columns == ["doc_id", "text", "pair", "groups"]
    assert [r["groups"] for r in out.orderBy("doc_id").collect()] == [written(plain_groups(folder, t)) for t in TEXTS]
    assert alignment_statistics(documents(spark, []), *sides).count() == 0 and align_texts(documents(spark, []), *sides).count() == 0


def test_long_chains_of_overlaps_are_one_group():
    a, b = token_groups(np.array([1, *[2] * 5000, 1, 3]), np.array([*[2] * 5001, 1, 2]))
    assert set(a[:-1]) == set(b[:-2]) == {0} and a[-1] == b[-1] == 1
    values = np.array([3, 3, 900, 2**40])
    assert unpacked(packed(values)).tolist() == values.tolist() and unpacked(packed(values[:0])).tolist() == []
