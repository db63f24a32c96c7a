"""Fast encoders that give the same ids as a tokenizer definition (JSON) of two common BPE kinds."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable

#: The split pattern of byte-level BPE.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encode = Callable[[str], list[int]]


def load_tokenizer(definition: str):
    """The library's own tokenizer, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranks(model: dict) -> dict[bytes, int]:
    """Token bytes to id; a word-end mark becomes a zero byte."""
    alphabet, mark = _byte_alphabet(), model["end_of_word_suffix"] or ""
    ranks = {}
    for token, i in model["vocab"].items():
        ended = bool(mark) and token.endswith(mark)
        body = token[:-len(mark)] if ended else token
        if all(c in alphabet for c in body):
            ranks[bytes(alphabet[c] for c in body) + b"\0" * ended] = i
    return ranks


def encoder(definition: str) -> Encode:
    """Function from a text to its ids, equal to the library's without added special tokens.

    Byte-level BPE without normaliser, and lower-casing BPE with word ends, run on
    compiled rank tables. Any other definition, and the rare texts whose
    lower-casing depends on context, go to the library itself.
    """
    import tiktoken

    library = []  # seldom needed and large, so loaded at first use

    def slow(text: str) -> list[int]:
        library[:] = library or [load_tokenizer(definition)]
        return library[0].encode(text, add_special_tokens=False).ids

    parsed = json.loads(definition)
    model, before = parsed["model"], parsed["pre_tokenizer"] or {}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    if model.get("byte_fallback") or model.get("continuing_subword_prefix") or model.get("dropout"):
        return slow
    if not parsed["normalizer"] and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]:
        ranks = {k: i for k, i in _ranks(model).items() if i not in special.values()}
        fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: (fast.encode(text, allowed_special="all") if any(s in text for s in special)
                             else fast.encode_ordinary(text))
    steps = [n.get("type") for n in (parsed["normalizer"] or {}).get("normalizers", [])]
    splits = [p for p in before.get("pretokenizers", []) if p["type"] == "Split"]
    if steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not model["end_of_word_suffix"]:
        return slow
    import regex

    words = regex.compile(splits[0]["pattern"]["Regex"])
    ranks = {k: i for k, i in _ranks(model).items() if i not in special.values()}
    ranks[b"\0"] = max(ranks.values()) + len(special) + 1  # always merged with the byte before it
    fast = tiktoken.Encoding("word-end", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    odd = re.compile("|".join(["\0", "Σ", *map(re.escape, special)]))

    def encode(text: str) -> list[int]:
        if odd.search(text):
            return slow(text)
        found = words.findall(text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower())
        return fast.encode_ordinary("\0".join(found) + "\0") if found else []

    return encode
