"""Token ids of whole texts, with the merges of repeated words done once.

The tokenizers of the ``tokenizers`` library that this module serves cut a text at white space before
they merge, so a text's ids are the ids of its pieces in order.  Each Python worker remembers the pieces
it has met.  New pieces made of Latin letters and trailing ASCII punctuation, nearly all of them, are
merged by ``tiktoken`` over the same merge list; every other piece goes to the library itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from sys import getsizeof

from pyspark.sql import SparkSession

from tablewright.llm.common import worker_store
from tablewright.shipping import ship_by_value

ship_by_value(__name__)

# A worker remembers pieces of up to so many characters, until they and their ids take about so many bytes.
LONGEST_REMEMBERED = 64
MAX_REMEMBERED_BYTES = 150 << 20
# What Python needs for an entry besides the text and the ids themselves.
_ENTRY_BYTES = 100
BATCH_BYTES = 1 << 20

_PIECES = re.compile(r"\s*\S+|\s+")
# Python counts these as white space, the tokenizers don't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
# Latin letters but for the dotted capital I, then punctuation other than an apostrophe.
_PLAIN = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-įıĲ-ɏ]+)([!-&(-/:-@\\[-`{-~]*)")


def ship_tokenizer(spark: SparkSession, path: str):
    """Broadcast the tokenizer file at ``path`` (a few MB), so executors need no copy of their own."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast((os.path.basename(path), f.read()))


def piece_encoder(shipped) -> PieceEncoder:
    """The worker's encoder for a file shipped by :func:`ship_tokenizer`."""
    store = worker_store("encoders")
    name, text = shipped.value
    key = (name, hash(text))
    if key not in store:
        store[key] = PieceEncoder(text)
    return store[key]


class PieceEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, without begin, end or added special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.keeps_space = spec["normalizer"] is None
        self.merges, self.ids_by_rank, self.end = _merge_table(spec)
        self.known: dict[str, bytes] = {}
        self.held = 0  # bytes, about

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        cut = [self._pieces(t) for t in texts]
        known = self.known
        new = self._merged(set().union(*cut).difference(known))
        known.update(new)
        found = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        for piece, ids in new.items():
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
            else:
                self.held += getsizeof(piece) + getsizeof(ids) + _ENTRY_BYTES
        if self.held > MAX_REMEMBERED_BYTES:
            known.clear()
            self.held = 0
        return found

    def _pieces(self, text: str) -> list[str]:
        if _NOT_SPACE.search(text):
            return [text]
        return _PIECES.findall(text) if self.keeps_space else text.split()

    def _merged(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece."""
        import numpy as np

        merge, end = self.merges._core_bpe.encode_single_piece, self.end
        rest, plain, ranks, ends = [], [], [], []
        for piece in pieces:
            found = _PLAIN.fullmatch(piece)
            if not found:
                rest.append(piece)
                continue
            space, word, marks = found.groups()
            ranks += merge((space + word if self.keeps_space else word.lower()).encode() + end)
            if marks:
                ranks += merge(marks.encode() + end)
            plain.append(piece)
            ends.append(4 * len(ranks))
        ids = self.ids_by_rank[ranks].tobytes() if ranks else b""
        merged = {p: ids[a:b] for p, a, b in zip(plain, [0, *ends], ends, strict=False)}
        for piece, found in zip(rest, self.library.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            merged[piece] = np.array(found.ids, "<u4").tobytes()
        return merged


def _merge_table(spec: dict):
    """``tiktoken`` merges equal to the file's, ids by their rank, and the byte that marks a word's end.

    Files store bytes as printable characters.  Where tokens at a word's end carry a suffix, a byte that
    UTF-8 never uses stands for it, and joining it to the last byte comes before all other merges.
    """
    import numpy as np
    import tiktoken

    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    suffix = spec["model"]["end_of_word_suffix"] or ""
    end = b"\xff" if suffix else b""

    def raw(token: str) -> bytes:
        last = suffix and token.endswith(suffix)
        return bytes(byte_of[c] for c in (token.removesuffix(suffix) if last else token)) + (end if last else b"")

    order = [bytes([b]) for b in range(256)] + [bytes([b]) + end for b in range(256) if end]
    merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
    order += [raw("".join(pair)) for pair in merges]
    special = {t["content"] for t in spec["added_tokens"]}
    ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding(
        "merges", pat_str="(?s).+", mergeable_ranks={t: r for r, t in enumerate(order)}, special_tokens={}
    )
    return encoding, np.array([ids.get(t, 0) for t in order], "<u4"), end


def by_bytes(texts: Iterable[str | None], limit: int = BATCH_BYTES) -> Iterable[list[str]]:
    """Cut ``texts`` (NULL: empty) into lists of about ``limit`` characters, so one call's memory is bounded."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
