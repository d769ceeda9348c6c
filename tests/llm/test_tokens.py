"""Token counts and alignments against encoding every text whole."""

from __future__ import annotations

import glob
import hashlib
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from labelforge.llm import token_alignment
from labelforge.llm.stretches import TokenMemory
from labelforge.llm.token_alignment import Fragment, align_tokens, join, token_groups
from labelforge.llm.token_counts import count_tokens
from tests.llm.helpers import ODD_TEXTS, documents, prose

SPECIAL = "<|endoftext|>"
# Made up to hold what splitting rules treat specially.
TRICKY = [
    " leading and trailing ",
    "two  spaces,   three.\n\n new line \t tab",
    f"special {SPECIAL} strings{SPECIAL}{SPECIAL} in  {SPECIAL}text",
    "it's we'll they've I'd 'tis o'clock 123 4five6 $5.00",
    "wide　space and fixed space  em space",
    "Ünï cödé ẞ 漢字 かな text 漢字 😀 👍🏽 emoji",
    "has ▁ a piece mark",
    "\x00 control \x1f characters \x85 here",
    "<s> </s> <0x41> <unk>",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def files():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as tokens, open(tokenizer_path("piece_bpe_32k.model"), "rb") as pieces:
        return tokens.read(), pieces.read()


def long_text(seed: int, size: int) -> str:
    draw = random.Random(seed)
    parts = [*TRICKY, " ", "  ", "\n", "'s", SPECIAL, *prose(seed, 300)]
    return "".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(size))


@pytest.mark.parametrize("seed", range(3))
def test_counts_equal_those_of_whole_texts(spark, files, seed):
    texts = [*ODD_TEXTS, *TRICKY, *(long_text(10 * seed + i, 400) for i in range(5)), "x" * 3000, " " * 2000, "ab " + "漢" * 2000 + " c"]
    tokenizer = Tokenizer.from_str(files[0])
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    got = count_tokens(documents(spark, texts), files[0], chunk=160 + 40 * seed, overlap=40)
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got.collect()} == want


def test_counts_of_repeated_rows_null_ids_and_an_empty_table(spark, files):
    docs = documents(spark, ["one two", "three " * 100]).selectExpr("cast(null as long) doc_id", "text", "doc_id n_tokens")
    got = count_tokens(docs.union(docs), files[0], chunk=100, overlap=30)
    assert sorted(r.n_tokens for r in got.collect()) == [2, 2, 101, 101]
    assert count_tokens(docs.where("false"), files[0]).collect() == []


def expected_alignment(texts, files):
    """Groups, linked pairs and counts by walking over both token lists of each text."""
    left, right = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    left.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    rows = {}
    for i, text in enumerate(texts):
        raw = (" " + (text or "")).encode()
        a = [(t, bytes(byte_of[c] for c in left.id_to_token(t))) for t in left.encode(raw.decode(), add_special_tokens=False).ids]
        b = [(t, bytes([int(right.id_to_piece(t)[3:5], 16)]) if right.is_byte(t) else right.id_to_piece(t).replace("▁", " ").encode()) for t in right.encode(text or "")]
        if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            rows[i] = ([], [], [], [])
            continue
        groups, links, x, y, end_x, end_y, group = [], [], 0, 0, len(a[0][1]), len(b[0][1]), ([a[0][0]], [b[0][0]])
        while True:
            links.append((a[x][0], b[y][0]))
            next_x, next_y = end_x <= end_y, end_y <= end_x
            if end_x == end_y:
                groups.append(group)
                group = ([], [])
            if next_x:
                x += 1
            if next_y:
                y += 1
            if x == len(a) or y == len(b):
                break
            if next_x:
                end_x += len(a[x][1])
                group[0].append(a[x][0])
            if next_y:
                end_y += len(b[y][1])
                group[1].append(b[y][0])
        rows[i] = (a, b, groups, links)
    count = Counter(pair for _, _, _, links in rows.values() for pair in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    out = {}
    for i, (a, b, groups, links) in rows.items():
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        best = sum(count[link] == most[link[1]] for link in links)
        out[i] = (len(a), len(b), len(groups), len(links), best, sum(count[link] for link in links), text)
    return out


@pytest.mark.parametrize("chunk", [1 << 20, 150])
def test_alignment_equals_walking_over_whole_texts(spark, files, chunk):
    texts = [*ODD_TEXTS, *TRICKY, *(long_text(i, 150).replace("▁", "") for i in range(4)), long_text(9, 100) + " ▁", "y" * 700, "a " * 3000]
    want = expected_alignment(texts, files)
    docs = documents(spark, texts)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *files, chunk=chunk).collect()}
    assert got == {i: (*w[:-1], hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "") for i, w in want.items()}
    if chunk > 1000:
        assert {r.doc_id: r.groups for r in token_groups(docs, *files).collect()} == {i: w[-1] for i, w in want.items()}


def test_alignment_of_repeated_rows_null_ids_and_an_empty_table(spark, files):
    docs = documents(spark, ["one two", "three " * 100]).selectExpr("cast(null as long) doc_id", "text", "doc_id n_a", "doc_id slice")
    got = align_tokens(docs.union(docs), *files, chunk=100).collect()
    want = expected_alignment(["one two", "three " * 100] * 2, files)
    assert sorted(tuple(r[1:7]) for r in got) == sorted(w[:6] for w in want.values())
    assert align_tokens(docs.where("false"), *files).collect() == []


def test_counts_of_pairs_stay_rows_until_they_reach_their_slice(spark, files, capsys):
    align_tokens(documents(spark, ["one two"]), *files).explain()
    plan = capsys.readouterr().out
    assert "CoGroups" in plan and "collect_list" not in plan


def test_fragments_join_in_any_grouping():
    draw = random.Random(3)
    for _ in range(200):
        parts = [Fragment(b"p%d" % i, *((b"s%d" % i, i) if draw.random() < 0.5 else (None, -1))) for i in range(7)]

        def reduce(parts):
            if len(parts) == 1:
                return parts[0], []
            middle = draw.randrange(1, len(parts))
            (left, before), (right, after) = reduce(parts[:middle]), reduce(parts[middle:])
            whole, closed = join(left, right)
            return whole, sorted([*before, *after, *([closed] if closed else [])])

        assert reduce(parts) == reduce(parts)


def test_slices_are_written_in_row_groups_of_bounded_size(spark, files, tmp_path, monkeypatch):
    paths = iter([str(tmp_path / "short"), str(tmp_path / "long")])
    monkeypatch.setattr(token_alignment, "fresh_dir", lambda *_: next(paths))
    monkeypatch.setitem(token_alignment.SLICE_FILES, "parquet.block.size", 100)
    docs = documents(spark, ["word " * 250_000] * 3).coalesce(1)  # each text is a slice
    assert align_tokens(docs, *files, chunk=4 << 20).count() == 3
    (file,) = glob.glob(str(tmp_path / "short" / "*.parquet"))
    groups = pq.ParquetFile(file).metadata
    assert groups.num_rows == groups.num_row_groups == 3


def test_a_tokenizer_never_gets_many_stretches_at_once():
    calls = []
    memory = TokenMemory(lambda texts: calls.append(len(texts)) or [[len(text)] for text in texts], {})
    stretches = [b" %d" % i for i in range(10_000)]
    assert memory.ids(stretches) == [len(s).to_bytes(4, "little") for s in stretches]
    assert sum(calls) == 10_000 and max(calls) <= 4096
