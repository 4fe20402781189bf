"""Tokenizer files as encoders that run inside tasks."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

import numpy as np

GPT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file, read once on the driver; tasks need no local copy of it."""

    kind: str
    data: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as f:
            return cls(os.path.splitext(path)[1], f.read())

    @property
    def digest(self) -> str:
        return hashlib.sha256(self.data).hexdigest()


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-ins of byte-level BPE files, by character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _fast_byte_bpe(spec: dict):
    """The same encoding by tiktoken, six times as fast, or None where it could differ.

    It is the same if the file does plain byte-level BPE whose merges are in the
    order of their ids, with no step before or after that changes the text.
    """
    import tiktoken

    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    if (model.get("type") != "BPE" or spec.get("normalizer") or spec.get("truncation") or spec.get("padding")
            or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True)
            or model.get("dropout") or model.get("ignore_merges") or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)):
        return None
    special = {t["content"]: t["id"] for t in added}
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(set(merged)) or len(merged) + 256 != len([t for t in vocab if t not in special]):
        return None
    alphabet = _byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=GPT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts, without added begin or end tokens.

    Strings of special tokens inside a text are treated as the file's library
    treats them by default.  Null texts count as empty.
    """

    def __init__(self, kind: str, data: bytes):
        self.pieces = self.exact = self.fast = None
        if kind == ".model":
            import sentencepiece

            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        else:
            from tokenizers import Tokenizer

            self.exact = Tokenizer.from_str(data.decode())
            self.exact.no_truncation()
            self.exact.no_padding()
            self.fast = _fast_byte_bpe(json.loads(data))

    def ids(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        if self.pieces:
            return np.array(self.pieces.encode(text), np.uint32)
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # a run of white space too long for its pattern engine
                pass
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


_LOADED: dict[str, Encoder] = {}


class SharedTokenizer:
    """A tokenizer broadcast to the tasks (a file of a few MB); each Python worker loads it once."""

    def __init__(self, spark, path: str):
        file = TokenizerFile.read(path)
        self.digest = file.digest
        self._shared = spark.sparkContext.broadcast((file.kind, file.data))

    def encoder(self) -> Encoder:
        if self.digest not in _LOADED:
            _LOADED[self.digest] = Encoder(*self._shared.value)
        return _LOADED[self.digest]
