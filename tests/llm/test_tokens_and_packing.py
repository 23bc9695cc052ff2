"""Token counts and packed sequences against the tokenizer library and exhaustive search."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import tokens
from tablewright.llm.packing import best_fit, fewest_sequences, join_sequences, pack_documents, pack_lengths
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.tokens import PieceEncoder

COUNTING = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PACKING = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("path", [COUNTING, PACKING])
def test_remembered_pieces_give_the_library_ids(path):
    library = Tokenizer.from_file(path)
    rnd = random.Random(1)
    marks = [" ", "  ", "\n", "\t", "\r\n", " ", "\x1c", "\x85", "'s", "'LL", "!?", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "12", "½"]
    letters = ["a", "B", "É", "é", "İ", "ß", "Σ", "σς", "中文", "ǅ", "ŉ", "the", "Toxic", "🙂", "ª", "​", "x" * 300]
    texts = ["", " ", *("".join(rnd.choice(marks if rnd.random() < 0.5 else letters) for _ in range(n % 40)) for n in range(3000))]
    with open(path, encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    for _ in range(2):  # unknown pieces, then known ones
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert found == [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]


def test_long_pieces_are_not_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 200_000)
    library = Tokenizer.from_file(COUNTING)
    with open(COUNTING, encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    rnd = random.Random(2)
    for _ in range(30):  # whole passages without a space, and short words
        texts = ["".join(chr(rnd.randint(0x4E00, 0x9FFF)) for _ in range(rnd.choice([3, 60, 400]))) + " 中文" for _ in range(80)]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert found == [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        assert encoder.held <= 200_000 and max(map(len, encoder.known), default=0) <= tokens.LONGEST_REMEMBERED


def test_counts_equal_the_library(spark, docs, no_docs, rows):
    library = Tokenizer.from_file(COUNTING)
    got = Counter(tuple(r) for r in count_tokens(spark, docs, COUNTING).collect())
    texts = [(r[0], r[1] or "") for r in rows]
    assert got == Counter((i, len(t.encode()), len(library.encode(t, add_special_tokens=False))) for i, t in texts)
    assert count_tokens(spark, no_docs, COUNTING).count() == 0


def fewest(items: list[int], capacity: int) -> int:
    """Fewest sequences for a few pieces, by trying everything."""
    best = len(items)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= items[k]:
                place(k + 1, [*rooms[:i], room - items[k], *rooms[i + 1 :]])
        place(k + 1, [*rooms, capacity - items[k]])

    place(0, [])
    return best


def test_search_finds_optimal_packings():
    rnd = random.Random(2)
    for _ in range(150):
        items = [rnd.randint(1, 20) for _ in range(rnd.randint(1, 8))]
        solution = pack_lengths(Counter(items), 20)
        assert solution.total() == fewest(items, 20) >= fewest_sequences(Counter(items), 20)
        assert sorted(x for f, n in solution.items() for x in f * n) == sorted(items)


def test_search_improves_on_best_fit():
    pieces = Counter([6, 5, 5, 4, 4, 3, 3])  # (6, 4), (5, 5), (4, 3, 3)
    assert pack_lengths(pieces, 10).total() == 3 <= best_fit(pieces, 10).total()


def test_packed_sequences_hold_every_token_once(spark, docs, no_docs, rows):
    library = Tokenizer.from_file(PACKING)
    packed = pack_documents(spark, docs, PACKING, capacity=256, with_ids=True)
    got = packed.collect()
    want = Counter()
    for r in rows:
        ids = np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            want[r[0], piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.ids))
    joined = {r.sequence_id: r.ids for r in join_sequences(packed).collect()}
    for k, parts in sequences.items():
        ids = []
        for offset, part in sorted(parts):
            assert offset == len(ids)
            ids += part
        assert len(ids) <= 256 and joined[k] == ids
    assert pack_documents(spark, no_docs, PACKING).count() == 0
