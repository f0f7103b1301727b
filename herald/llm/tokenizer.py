"""Byte-pair encoding by an automaton, for vocabularies with word ends.

Merging pairs step by step costs time for every word. The merges can instead be
compiled into an automaton that reads tokens: after a token, only those tokens
may follow that no merge would have joined to it. Exactly one path through the
automaton spells a given word, and its arc labels are the word's tokens.

The automaton grows by one gadget per merge, in their order. The gadget of
``a + b -> ab`` adds the arc ``ab`` and closes the way from any arc that still
ends in ``a`` to any arc that still begins with ``b`` when that merge is due. An
arc is therefore kept with its edges: what it begins and ends with, and during
which merges. The transition table is filled from the edges where it is used,
since most of its token pairs never occur in text.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Entries kept of each table that is filled while encoding; a full one starts anew.
TABLE_ENTRIES = 500_000
_END = "\n"  # no byte symbol
_ODD_SPACES = regex.compile("[\x1c-\x1f]")
_WHITE = regex.compile(r"\p{White_Space}+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the rest for characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Automaton:
    """Encoder and decoder for one vocabulary file in the ``tokenizers`` JSON format.

    Made for byte-level BPE with an end-of-word suffix, lower-casing and one
    pattern that picks words out of the text.
    """

    def __init__(self, path_or_json: str):
        text = path_or_json
        if not text.lstrip().startswith("{"):
            with open(path_or_json, encoding="utf-8") as file:
                text = file.read()
        spec = json.loads(text)
        model = spec["model"]
        self.end: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.labels = {i: token for token, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels.update({i: token for token, i in self.special.items()})
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._bytes = _byte_symbols()
        self._table: dict[int, bool] = {}
        self._pieces: dict[str, tuple[bytes, str]] = {}
        self._compile([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])

    def _compile(self, merges: list[tuple[str, str]]) -> None:
        ids, last = self.ids, len(merges)
        #: The merge that joins two tokens.
        self._due = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        #: For each token what it begins and ends with: (token, from merge, until merge).
        begins = {i: [(i, -1, last)] for i in ids.values()}
        ends = {i: [(i, -1, last)] for i in ids.values()}
        arcs = {s for b in self._bytes for s in (b, b + self.end)}
        for rank, (a, b) in enumerate(merges):
            left, right, joined = ids[a], ids[b], ids[a + b]
            # Several merges may spell one token; its arc comes from the one that can happen.
            if a + b in arcs or not (a in arcs and b in arcs and self._apart(ends[left], begins[right], rank)):
                continue
            arcs.add(a + b)
            begins[joined] = [(joined, rank, last), (left, begins[left][0][1], rank), *begins[left][1:]]
            ends[joined] = [(joined, rank, last), (right, ends[right][0][1], rank), *ends[right][1:]]
        self._begins, self._ends = begins, ends
        #: A tree of the arcs' symbols, with each arc's token under "". A word's end is the symbol _END.
        self._tree: dict = {}
        #: For each token its length in symbols, and the longest token that it begins with.
        self._length, self._shorter = {}, {}
        for token in sorted(arcs & ids.keys(), key=len):
            final = token.endswith(self.end) and token != self.end
            symbols = token[: -len(self.end)] + _END if final else token
            node, best = self._tree, -1
            for symbol in symbols:
                best = node.get("", best)
                node = node.setdefault(symbol, {})
            self._shorter[ids[token]], self._length[ids[token]] = best, len(symbols)
            node[""] = ids[token]

    def _apart(self, ends: list[tuple[int, int, int]], begins: list[tuple[int, int, int]], before: int) -> bool:
        """Whether no merge earlier than ``before`` joins an end on the left to a beginning on the right."""
        for x, x_from, x_until in ends:
            for y, y_from, y_until in begins:
                due = self._due.get((x, y))
                # Merges run from the left, so a token that its own merge takes at the same time is gone
                # on the left side and still there on the right side.
                if due is not None and due < before and x_from < due < x_until and y_from < due <= y_until:
                    return False
        return True

    def follows(self, before: int, after: int) -> bool:
        """Whether the automaton has a way from one arc to the other."""
        return self._apart(self._ends[before], self._begins[after], len(self._due) + 1)

    def _longest(self, symbols: str) -> int:
        node, best = self._tree, -1
        for symbol in symbols:
            node = node.get(symbol)
            if node is None:
                break
            best = node.get("", best)
        return best

    def word(self, word: str) -> list[int]:
        """Token ids of one word, given as the vocabulary's byte symbols.

        Takes the longest arc that may follow. A word has one complete path and each
        of its prefixes one state, so a place that led nowhere is never tried again.
        """
        symbols = word + _END
        length, shorter, table = self._length, self._shorter, self._table
        path: list[int] = []
        dead: set[int] = set()
        at, token = 0, self._longest(symbols)
        while True:
            while token >= 0:
                end = at + length[token]
                if end not in dead:
                    if not path:
                        break
                    pair = path[-1] << 20 | token
                    allowed = table.get(pair)
                    if allowed is None:
                        if len(table) >= TABLE_ENTRIES:
                            table.clear()
                        allowed = table[pair] = self.follows(path[-1], token)
                    if allowed:
                        break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                if end == len(symbols):
                    return path
                at, token = end, self._longest(symbols[end:])
            else:
                dead.add(at)
                token = path.pop()
                at -= length[token]
                token = shorter[token]

    def _piece(self, piece: str) -> tuple[bytes, str]:
        """Token ids and labels of a text without white space."""
        if piece.isascii() and piece.isalpha():
            found = self.word(piece.lower())
        else:
            found = []
            for word in self._words.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()):
                found += self.word(word if word.isascii() and word.isprintable() else "".join([self._bytes[b] for b in word.encode()]))
        return array("i", found).tobytes(), " ".join([self.labels[i] for i in found])

    def _plain(self, text: str) -> list[tuple[bytes, str]]:
        pieces = _WHITE.split(text) if _ODD_SPACES.search(text) else text.split()
        known = self._pieces
        out = list(map(known.get, pieces))
        for at in [i for i, found in enumerate(out) if found is None]:
            piece = pieces[at]
            # An earlier miss in this text may have been the same piece.
            out[at] = found = known.get(piece) or self._piece(piece)
            if len(piece) < 100:
                if len(known) >= TABLE_ENTRIES:
                    known.clear()
                known[piece] = found
        return out

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """Token ids of a text and their labels joined by spaces."""
        parts: list[tuple[bytes, str]] = []
        if self._special and "<|" in text:
            for i, part in enumerate(self._special.split(text)):
                parts += [(np.int32(self.special[part]).tobytes(), part)] if i % 2 else self._plain(part)
        else:
            parts = self._plain(text)
        return np.frombuffer(b"".join([p[0] for p in parts]), np.int32), " ".join([p[1] for p in parts if p[1]])

    def decode(self, ids) -> str:
        """The labels of the arcs taken, joined by spaces."""
        return " ".join([self.labels[int(i)] for i in ids])


_loaded: dict[int, Automaton] = {}


def _encode(spec, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _loaded.get(spec.value[0])
        if automaton is None:
            _loaded.clear()
            automaton = _loaded[spec.value[0]] = Automaton(spec.value[1])
        # Encoding makes no reference cycles, and a collection would walk through all tables each time.
        gc.disable()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            # Texts differ in length a thousandfold; a few at a time keep the output small.
            for first in range(0, len(batch), 500):
                ids, labels = [], []
                for text in texts[first : first + 500].to_pylist():
                    found, label = automaton.encode(text or "")
                    ids.append(found)
                    labels.append(label)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
                columns = [c[first : first + 500] for c in batch.columns[:-1]] + [lists]
                names = [str(i) for i in range(len(columns) + decoded)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(labels, pa.string())] * decoded, names)
        gc.enable()
    return run


def encode_documents(documents: DataFrame, vocabulary: str | None = None, keep: tuple[str, ...] = ("doc_id",),
                     decoded: bool = False) -> DataFrame:
    """Every document's ``keep`` columns with ``token_ids`` and, if asked for, the ``decoded`` text.

    ``vocabulary`` is a file that the driver can read; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names. A null or
    empty text has no tokens and decodes to an empty text. Decoding joins the
    tokens' own strings by spaces, as for any vocabulary file without a decoder.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = documents.sparkSession.sparkContext.broadcast((hash(text), text))
    chosen = documents.select(*keep, "text")
    fields = [*chosen.schema.fields[:-1], StructField("token_ids", ArrayType(IntegerType()))]
    if decoded:
        fields.append(StructField("decoded", StringType()))
    return chosen.mapInArrow(_encode(spec, decoded), StructType(fields))
