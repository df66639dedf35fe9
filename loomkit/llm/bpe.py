"""Byte-level BPE encoding and decoding as Spark columns.

A tokenizer file (the JSON format of the ``tokenizers`` library) gives the
vocabulary and the merge order.  A worker gathers the distinct words of a block
of texts and walks the trie of these words depth first.  The encoding of a trie
node's prefix is the encoding of a shorter prefix on the same path and one last
token; with these last-token states a prefix that many words share is encoded
once, however many words continue it.

Ids travel packed: one binary value per text, four bytes per id (little-endian
unsigned), a fifth of the size of an integer array on the way to and from
Python.  ``length(ids) / 4`` is the number of tokens.

Defined results: a null text encodes to no ids, as an empty one does; ids
decode to text with U+FFFD for bytes that are no valid UTF-8.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from string import punctuation

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.tables import read_table, spread_small_scan

# How byte-level BPE cuts text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space and a further blank after it: ASCII white space, then all of Unicode's.
ODD_ASCII = [" " + c for c in " \t\n\v\f\r"]
ODD_ANY = [" " + chr(c) for c in range(0x3001) if chr(c).isspace()]

# Beyond this number a worker forgets the words that do not occur again at once,
# which bounds its memory (about 120 MB) and changes no result.
MAX_CACHED_WORDS = 600_000

# Characters of text whose new words are encoded in one walk.
BLOCK_CHARACTERS = 4_000_000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable
    Latin-1 characters for themselves, the rest shifted past U+0100 in order."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@contextmanager
def _no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles, which takes a fifth of the
    time where millions of words without any are held for a moment."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class Bpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        symbols = _byte_of_symbol()
        vocab = spec["model"]["vocab"]
        as_bytes = {text: bytes(map(symbols.__getitem__, text)) for text in vocab}
        self.token_bytes = {i: as_bytes[text] for text, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes.update({i: text.encode() for text, i in self.special.items()})

        # merge_rank[left, right]: when two neighbours merge.  formed[token]:
        # when the token itself arises, and from which parts.
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.formed: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.ids = {data: i for i, data in self.token_bytes.items() if len(data) == 1}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (vocab[left], vocab[right])
            token = vocab[left + right]
            self.merge_rank[pair] = rank
            if token not in self.formed and not self._crossed(*pair, rank):
                self.formed[token] = rank
                self.parts[token] = pair
                self.ids[self.token_bytes[token]] = token
        # An automaton over the tokens' beginnings: a node is the longest one that
        # a text ends in, as (node after each next byte, tokens ending here, bytes).
        # Nodes and what they hold are found when first needed.
        self._beginnings = {data[:n] for data in self.ids for n in range(len(data) + 1)}
        self._nodes: dict[bytes, tuple[dict, list, bytes]] = {b"": ({}, [], b"")}
        self._packed = {i: i.to_bytes(4, "little") for i in self.token_bytes}
        self._sizes = {i: len(data) for i, data in self.token_bytes.items()}

        self._words = regex.compile(WORD_PATTERN)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._word_starts = regex.compile(r" (?=\S)")
        self._forget_fits()
        self._chunks: dict[str, bytes] = {}

    def _crossed(self, left: int, right: int, before: int) -> bool:
        """Whether, in the text of two neighbouring tokens, some merge earlier
        than ``before`` joins bytes across their border.

        Goes back in time along the border: at each moment it lies between a
        tail of the left token and a head of the right one.  They would merge
        if their rank comes before the step that took either into a larger
        part; of equal ranks the leftmost merges first.
        """
        left_until, right_until = before, before
        rank_of, formed, parts = self.merge_rank.get, self.formed.get, self.parts
        while True:
            rank = rank_of((left, right))
            if rank is not None and rank < left_until and (rank < right_until or rank == right_until != before):
                return True
            left_at, right_at = formed(left, -1), formed(right, -1)
            if left_at < 0 and right_at < 0:
                return False
            if right_at >= left_at:
                right_until, right = right_at, parts[right][0]
            else:
                left_until, left = left_at, parts[left][1]

    def _forget_fits(self) -> None:
        """Start anew with which tokens can follow each other."""
        self._n_fits = 0
        self._fits: dict[int, dict[int, bool]] = {}
        for _, endings, data in self._nodes.values():
            endings[:] = self._ending(data)

    def _ending(self, data: bytes) -> list[tuple[int, int, dict[int, bool]]]:
        """The tokens that ``data`` ends in, longest first: length, token, and for
        tokens before it whether it can follow them."""
        found = [(n, self.ids[data[-n:]]) for n in range(len(data), 0, -1) if data[-n:] in self.ids]
        return [(n, token, self._fits.setdefault(token, {})) for n, token in found]

    def _step(self, node: tuple[dict, list, bytes], byte: int) -> tuple[dict, list, bytes]:
        """The node after one more byte."""
        data = node[2] + bytes([byte])
        while data not in self._beginnings:
            data = data[1:]
        if data not in self._nodes:
            self._nodes[data] = ({}, self._ending(data), data)
        to = node[0][byte] = self._nodes[data]
        return to

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Packed ids of distinct words.

        Sorted words visit their trie depth first: ``last`` holds the last token
        of every prefix on the path to the current node, and a word keeps what it
        shares with the one before it.  Its tokens are read from its end, each
        from where the one after it starts.
        """
        encoded = {}
        packed, sizes, latest = self._packed, self._sizes, len(self.merge_rank)
        nodes, last, before = [self._nodes[b""]], [-1], b""
        for word in sorted(words):
            depth = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                depth += 1
            del nodes[depth + 1 :], last[depth + 1 :]
            node, end = nodes[-1], depth
            for byte in word[depth:]:
                end += 1
                node = node[0].get(byte) or self._step(node, byte)
                # The longest token ending here that the encoding of what
                # stands before it can be followed by; there is exactly one.
                for length, token, fits in node[1]:
                    if length < end:
                        left = last[-length]
                        fit = fits.get(left)
                        if fit is None:
                            fit = fits[left] = not self._crossed(left, token, latest)
                            self._n_fits += 1
                        if not fit:
                            continue
                    nodes.append(node)
                    last.append(token)
                    break
                else:
                    raise ValueError(f"the vocabulary has no token for the byte {byte}")
            ids, end = [], len(word)
            while end:
                ids.append(packed[last[end]])
                end -= sizes[last[end]]
            encoded[word] = b"".join(ids[::-1])
            before = word
        return encoded

    def _cut(self, text: str) -> list[str]:
        """The text in chunks that can be encoded one by one: cut at every
        space before a character that is no white space, since a word starts
        there whatever precedes it.  The spaces cut at are left out; two spaces
        mark the first chunk, which has none before it."""
        if text.endswith(" ") or any(pair in text for pair in (ODD_ASCII if text.isascii() else ODD_ANY)):
            chunks = self._word_starts.split(text)
        else:
            chunks = text.split(" ")
        chunks[0] = "  " + chunks[0]
        return chunks

    def _words_of(self, chunk: str) -> list[str]:
        """The words of a chunk, with the space before it."""
        words, space = [], " "
        for line in chunk.split("\n"):
            letters = line.rstrip(punctuation)
            if not letters.isalpha():
                return self._words.findall(chunk[2:] if chunk.startswith("  ") else " " + chunk)
            words.append(space + letters)
            if len(letters) < len(line):
                words.append(line[len(letters) :])
            words.append("\n")
            space = ""
        # Plain words, perhaps with punctuation and more of them on the next lines.
        return words[:-1]

    def _learn(self, new: list[str]) -> None:
        """Encode new chunks and keep their ids."""
        single, several = {}, {}
        for chunk in new:
            if chunk.isalpha():
                single[chunk] = (" " + chunk).encode()
            else:
                several[chunk] = [w.encode() for w in self._words_of(chunk)]
        encoded = self.encode_words(set(single.values()).union(*several.values()))
        for chunk, word in single.items():
            self._chunks[chunk] = encoded[word]
        for chunk, words in several.items():
            self._chunks[chunk] = b"".join([encoded[w] for w in words])

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of texts that name no special token."""
        if self._n_fits > 2 * MAX_CACHED_WORDS:
            self._forget_fits()
        with _no_cycle_search():
            cut = [self._cut(text) for text in texts]
            distinct = set().union(*cut)
            if len(self._chunks) > MAX_CACHED_WORDS:
                # What occurs again here is mostly common; the rest was seen once.
                self._chunks = {chunk: self._chunks[chunk] for chunk in distinct if chunk in self._chunks}
            self._learn([chunk for chunk in distinct if chunk not in self._chunks])
        for chunks in cut:
            yield b"".join(map(self._chunks.__getitem__, chunks))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text; the names of special tokens in a text
        become their ids."""
        first = 0
        while first < len(texts):
            end, size = first, 0
            while end < len(texts) and (size < BLOCK_CHARACTERS or end == first):
                size += len(texts[end])
                end += 1
            block = texts[first:end]
            if any(name in text for name in self.special for text in block):
                parts = [self._specials.split(text) for text in block]
                plain = self._encode_block([part for found in parts for part in found[::2]])
                for found in parts:
                    yield b"".join(
                        self._packed[self.special[part]] if i % 2 else next(plain) for i, part in enumerate(found)
                    )
            else:
                yield from self._encode_block(block)
            first = end

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        data = b"".join(map(self.token_bytes.__getitem__, memoryview(ids).cast("I").tolist()))
        return data.decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load_bpe(definition: bytes) -> Bpe:
    """The encoder of a tokenizer file's content, kept by each worker."""
    return Bpe(definition)


class BpeColumns:
    """Column functions for one tokenizer file, read once on the driver and
    sent to the workers (a file of fixed size, 1.5 MB here)."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or tokenizer_path(), "rb") as file:
            definition = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            bpe = load_bpe(definition.value)
            return pa.array(bpe.encode([t or "" for t in texts.to_pylist()]), pa.binary())

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            bpe = load_bpe(definition.value)
            return pa.array([bpe.decode(i or b"") for i in ids.to_pylist()], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Packed ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The texts of packed ids."""
        return self._decode(ids)


def token_round_trip(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every document's packed ``ids`` and the text they decode to, as
    ``(doc_id, ids, decoded)``."""
    bpe = BpeColumns(documents.sparkSession, tokenizer)
    encoded = documents.select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decode("ids").alias("decoded"))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every
    document, to compare tokenizer versions without storing their output."""
    coded = token_round_trip(spread_small_scan(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
