"""Tokenise whole texts inside tasks with a byte-level BPE of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_ENTRIES = 1_000_000
#: Texts to encode at once: words that they share are looked up once.
ENCODED_ROWS = 2000

#: Byte-level BPE never joins a space to what stands before it, except in a run of white space.
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_SPACE_RUN = re.compile(r"\s\s")
#: Marks that form a piece of their own behind letters. An apostrophe may belong to the letters after it.
_MARKS = ".,;:!?)"
#: Byte-level BPE spells printable bytes as themselves and numbers the others from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_ALPHABET = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_ALPHABET[32])


def _spelled(piece: str) -> str:
    """The piece's UTF-8 bytes in the alphabet of byte-level BPE."""
    if piece.isascii() and piece.isprintable():
        return piece.replace(" ", _SPACE)
    return piece.encode().decode("latin-1").translate(_ALPHABET)

_ENCODERS: dict[int, Encoder] = {}


class Encoder:
    """Encodes texts word by word and remembers the ids of words, so common ones are encoded once.

    Arrow splits texts and numbers their different words; only those are looked
    up one by one. The memory is emptied when it reaches ``CACHE_ENTRIES`` words. Strings of
    special tokens in a text are ordinary text. Only byte-level BPE with its
    standard way of splitting texts is supported.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        rules = json.loads(model)
        splitter = rules["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter.get("use_regex", True):
            raise ValueError("the tokenizer isn't a byte-level BPE with the standard split")
        self._tokenizer = Tokenizer.from_str(model)
        self._tokenizer.encode_special_tokens = True
        # Pieces reach the tokenizer split and in its alphabet, which leaves it only the merging to do.
        self._splitter = self._tokenizer.pre_tokenizer
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence([])
        self._merges = self._tokenizer.model
        #: Whether merging is all: no normaliser, and no added tokens that texts can contain.
        self._merges_only = not rules.get("normalizer") and all(token["special"] for token in rules.get("added_tokens", ()))
        self._type = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self._type)
        self._known: dict[str, bytes] = {}

    def _pieces(self, word: str) -> list[str]:
        """The parts of a word that the tokenizer encodes on their own."""
        letters = word.rstrip(_MARKS)
        if letters.removeprefix(" ").isalpha():
            return [letters, word[len(letters) :]] if len(letters) < len(word) else [word]
        return [word[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(word)]

    def _ids(self, piece: str) -> list[int]:
        if self._merges_only:
            return [token.id for token in self._merges.tokenize(_spelled(piece))]
        return self._tokenizer.encode(_spelled(piece), add_special_tokens=False).ids

    def _learn(self, word: str) -> bytes:
        pieces = self._pieces(word)
        for piece in pieces:
            if piece not in self._known:
                self._known[piece] = array(self._type, self._ids(piece)).tobytes()
        if len(pieces) != 1:
            self._known[word] = b"".join([self._known[piece] for piece in pieces])
        return self._known[word]

    def _looked_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word, learned where they aren't known."""
        return [self._learn(word) if ids is None else ids for word, ids in zip(words, map(self._known.get, words))]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if len(self._known) > CACHE_ENTRIES:
            self._known.clear()
        marked, odd = [], {}
        for number, text in enumerate(texts):
            text = text or ""
            if "\x00" in text:
                odd[number], text = _BEFORE_SPACE.split(text), ""
            # Without runs of white space, plain string methods can part words from spaces and lines from line ends.
            elif not text.startswith(" ") and not _SPACE_RUN.search(text):
                text = text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00")
            else:
                text = _BEFORE_SPACE.sub("\x00", text)
            marked.append(text)
        split = pc.split_pattern(pa.array(marked, pa.large_string()), "\x00")
        words = split.values.dictionary_encode()
        known = pa.array(self._looked_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        # The values of a binary column lie next to each other, so those of a text's words are its ids.
        _, ends, ids = known.take(words.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()] // self.dtype.itemsize
        ids = np.frombuffer(ids or b"", self.dtype)
        found = [ids[start:end] for start, end in zip(ends[:-1], ends[1:])]
        for number, parts in odd.items():
            found[number] = np.frombuffer(b"".join(self._looked_up(parts)), self.dtype)
        return found


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send the tokenizer file's content to the executors; its size depends on the vocabulary only.

    ``path`` defaults to the byte-level BPE in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def task_encoder(model: Broadcast) -> Encoder:
    """This worker's encoder for a shared tokenizer, kept for later tasks."""
    key = hash(model.value)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(model.value)
    return _ENCODERS[key]
