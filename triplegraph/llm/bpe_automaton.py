"""Byte-pair encoding with an automaton compiled from the merge list.

The automaton reads tokens.  It starts with one state and an arc for every
single symbol; each merge (a, b), in order of rank, adds a gadget: after a, the
arc b is removed, and wherever an arc a is followed by b, an arc for the merged
token is added that leads where b led.  When all merges are in, the paths that
spell a word are exactly one: its byte-pair encoding.

A state differs from another only in the arcs that merges removed, and these
follow from how the tokens were merged.  So a state isn't stored as a row of
arcs: per token the tables hold the tokens at its right edge (which of
them a removal applies to when the token is read last) and at its left edge
(whose removal also removes the token), each with the rank up to which it
counts.  ``TokenAutomaton.follows`` looks an arc up in these tables and keeps the
answer.  The labels of the arcs are compiled into a second table, which a word is
read through byte by byte, to find the tokens that may come next.

Texts are split into words as the tokenizer file says (its special strings
first, then normal form C, lower case and the split pattern).  A word is encoded
along the one path that spells it.  Decoding emits the arc labels, joined by spaces, as the tokenizers
library does for files without a decoder.

Characters that are newer than Python's Unicode tables count as unassigned.

Defined cases: a null or empty text has no tokens and decodes to an empty text;
no text is cut, whatever its length.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

# Encodings of distinct words, and of words with their punctuation, that a
# worker keeps, none longer than LONGEST_KEPT; it starts afresh when full.
WORDS_KEPT = 150_000
LONGEST_KEPT = 100
ARCS_KEPT = 150_000

# What ends a word in the label table: a byte that UTF-8 never uses.
WORD_END = b"\xff"
NO_TOKEN = -1
# Bytes that mostly decide which token comes next.
WINDOW = 6

# Tokens that a task gathers before it returns them.
TOKENS_RETURNED = 1_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class TokenAutomaton:
    """Transition tables compiled from the vocabulary and merges of a tokenizer file."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.removed: dict[tuple[int, int], int] = {}
        never = len(merges)
        # Edge tables: (token, rank before which a removal still applies).
        self.right = {i: ((i, never),) for i in vocabulary.values()}
        self.left = {i: ((i, never),) for i in vocabulary.values()}
        built = set()
        for rank, (a, b) in enumerate(merges):
            first, second, merged = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if merged in built:
                raise ValueError(f"two merges build the token {a + b!r}")
            built.add(merged)
            self.removed[first, second] = rank
            self.right[merged] = ((merged, never), *((t, min(r, rank)) for t, r in self.right[second]))
            # The gadget removes the arc before it adds the merged one, so at
            # the left edge a removal of the same rank counts too ("aaa").
            self.left[merged] = ((merged, never), *((t, min(r, rank + 1)) for t, r in self.left[first]))
        self.arcs: dict[int, bool] = {}
        self._compile_labels(vocabulary, word_end)

    def _compile_labels(self, vocabulary: dict[str, int], word_end: str) -> None:
        """Tables that read the arc labels byte by byte.

        A state is a prefix of labels, numbered so that state + byte is the key of
        a transition.  ``longest`` names the longest token that a state's bytes
        begin with, ``shorter`` the next shorter one of a token.
        """
        values = {character: byte for byte, character in enumerate(byte_characters())}
        self.moves: dict[int, int] = {}
        self.size = {}
        before, spelled = {}, {}
        for label, token in vocabulary.items():
            symbols = bytes(values[c] for c in label.removesuffix(word_end))
            self.size[token] = len(symbols)
            path = [0]
            for symbol in symbols + WORD_END * label.endswith(word_end):
                path.append(self.moves.setdefault(path[-1] + symbol, (len(self.moves) + 1) * 256))
            spelled[path[-1]] = token
            before[token] = path[len(symbols) - 1]
        self.longest = array("i", [NO_TOKEN])
        for key, state in self.moves.items():
            self.longest.append(spelled.get(state, self.longest[key // 256]))
        self.shorter = {token: self.longest[state // 256] for token, state in before.items()}
        self.windows: dict[bytes, int] = {}

    def follows(self, last: int, token: int) -> bool:
        """Is there an arc for ``token`` in the state that ``last`` leads to?"""
        removed = self.removed.get
        known = not any(
            (rank := removed((a, b))) is not None and rank < until_a and rank < until_b
            for a, until_a in self.right[last]
            for b, until_b in self.left[token]
        )
        if len(self.arcs) >= ARCS_KEPT:
            self.arcs.clear()
        self.arcs[last << 32 | token] = known
        return known

    def read(self, word: bytes, start: int) -> int:
        """The longest token that the rest of a word begins with.

        Kept for the next ``WINDOW`` bytes, if no later byte can change it."""
        moves, state = self.moves, 0
        for place in range(start, len(word)):
            following = moves.get(state + word[place])
            if following is None:
                break
            state = following
        token = self.longest[state // 256]
        # A token without the mark of the word's end can't be the last one.
        if following is None and place == len(word) - 1 and self.size.get(token) == place - start:
            token = self.shorter[token]
        if place - start < WINDOW:
            if len(self.windows) >= ARCS_KEPT:
                self.windows.clear()
            self.windows[word[start : start + WINDOW]] = token
        return token

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one word.

        Follows the longest arc and steps back when it leads nowhere.  Each
        prefix has one path only, so a position left once needs no second visit.
        """
        arcs, size, shorter, windows, end = self.arcs, self.size, self.shorter, self.windows, len(word)
        word += WORD_END
        tokens: list[int] = []
        dead: set[int] = set()
        start, last, token = 0, NO_TOKEN, None
        while start < end:
            if token is None:
                token = windows.get(word[start : start + WINDOW])
                if token is None:
                    token = self.read(word, start)
            while token != NO_TOKEN:
                if not dead or start + size[token] not in dead:
                    if last == NO_TOKEN:
                        break
                    known = arcs.get(last << 32 | token)
                    if self.follows(last, token) if known is None else known:
                        break
                token = shorter[token]
            if token != NO_TOKEN:
                tokens.append(token)
                start += size[token]
                last, token = token, None
            else:
                dead.add(start)
                token = tokens.pop()
                start -= size[token]
                last, token = tokens[-1] if tokens else NO_TOKEN, shorter[token]
        return tokens


class Tokenizer:
    """Splits texts as a tokenizer file says and encodes the words."""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_strings = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.labels = {i: t for t, i in (model["vocab"] | special).items()}
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_pieces: dict[str, tuple[int, ...]] = {}

    def encode_word(self, word: str) -> tuple[int, ...]:
        tokens = self.known.get(word)
        if tokens is None:
            if len(self.known) >= WORDS_KEPT:
                self.known.clear()
            tokens = tuple(self.automaton.encode(word.encode("utf-8")))
            if len(word) <= LONGEST_KEPT:
                self.known[word] = tokens
        return tokens

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of a part of a text that no word or special string crosses."""
        tokens: list[int] = []
        for part in self.special_strings.split(piece) if self.special_strings.search(piece) else (piece,):
            if part in self.special:
                tokens.append(self.special[part])
                continue
            # Lower case by single characters: a final sigma stays a plain one.
            plain = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words = self.words.findall(plain)
            if part is piece and len(words) == 1:
                return self.encode_word(words[0])
            for word in words:
                tokens += self.encode_word(word)
        return tuple(tokens)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text."""
        tokens: list[int] = []
        known = self.known_pieces
        for piece in (text or "").replace("\n", " ").split(" "):
            found = known.get(piece)
            if found is None:
                found = self.encode_piece(piece)
                if len(known) >= WORDS_KEPT:
                    known.clear()
                if len(piece) <= LONGEST_KEPT:
                    known[piece] = found
            tokens += found
        return tokens

    def decode(self, tokens) -> str:
        """The arc labels of a token sequence, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, tokens))


def read_tokenizer(path: str) -> Tokenizer:
    """Compile a tokenizer file, in the layout of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        return Tokenizer(json.load(file))


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _shared(spark: SparkSession, path: str | None):
    """The compiled tables for all tasks; their size is that of the vocabulary."""
    return spark.sparkContext.broadcast(read_tokenizer(path or default_tokenizer_path()))


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every row of ``documents`` (doc_id, text).

    Columns: doc_id, n_tokens, token_ids.
    """
    tokenizer = _shared(documents.sparkSession, path)

    def returned(ids, tokens):
        ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        arrays = [pa.array(ids, pa.int64()), pa.array(np.diff(ends), pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(tokens))]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "token_ids"])

    def encode(batches):
        # Texts are taken out of a batch one by one, so that it isn't held twice.
        for batch in batches:
            ids, tokens, size = [], [], 0
            for doc_id, text in zip(*batch.columns):
                ids.append(doc_id.as_py())
                tokens.append(np.array(tokenizer.value.encode(text.as_py()), dtype=np.int32))
                size += len(tokens[-1])
                if size >= TOKENS_RETURNED:
                    yield returned(ids, tokens)
                    ids, tokens, size = [], [], 0
            if ids:
                yield returned(ids, tokens)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>")


def decode_tokens(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Decode the column token_ids; columns doc_id and decoded."""
    tokenizer = _shared(encoded.sparkSession, path)

    @F.pandas_udf("string")
    def decode(token_ids: pd.Series) -> pd.Series:
        return pd.Series([tokenizer.value.decode(t) for t in token_ids], dtype=object)

    return encoded.select("doc_id", decode("token_ids").alias("decoded"))


def encoding_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every row of ``documents`` (doc_id, text) and digest both.

    The token sequences stay inside the task that made them.  Columns: doc_id,
    n_tokens, ids_sha256 (decimal ids joined by spaces), decoded_sha256.
    """
    tokenizer = _shared(documents.sparkSession, path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(text: pd.Series) -> pd.DataFrame:
        rows = []
        for whole in text:
            tokens = tokenizer.value.encode(whole)
            ids = " ".join(map(str, tokens)).encode()
            decoded = tokenizer.value.decode(tokens).encode("utf-8")
            rows.append((len(tokens), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digest("text").alias("digest")).select("doc_id", "digest.*")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded, as digests of both results."""
    return encoding_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
