"""Token ids and token counts from tokenizer files, inside Spark tasks.

``.json`` files belong to the ``tokenizers`` library and ``.model`` files to
``sentencepiece``. Both are read on the worker, once per process, from a path
that every node can open.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np

# How byte-level BPE files cut a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose token counts a worker remembers at a time.
REMEMBERED_WORDS = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether ids follow from the vocabulary's order alone: bytes first, then merges as they were learnt."""
    model, cut = settings["model"], settings.get("pre_tokenizer") or {}
    if (model.get("type"), cut.get("type"), settings.get("normalizer")) != ("BPE", "ByteLevel", None):
        return False
    if cut.get("add_prefix_space") or not cut.get("use_regex", True) or model.get("ignore_merges"):
        return False
    if any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")):
        return False
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in settings["added_tokens"]):
        return False
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    return all(model["vocab"][m.replace(" ", "")] == 256 + i for i, m in enumerate(merges))


@lru_cache(maxsize=4)
def id_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, without added begin or end tokens.

    Plain byte-level vocabularies run on ``tiktoken``, which gives the same ids
    several times faster; every other file runs on its own library, and so does
    a text that ``tiktoken`` cannot cut, such as one with a million spaces in a row. Strings of
    special tokens inside a text become those tokens, as the library does by default.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.asarray(model.encode(text), np.uint32)
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    if _is_plain_byte_level(settings):
        import tiktoken

        byte = _byte_letters()
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in settings["model"]["vocab"].items()
                 if token not in special}
        encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return _library_ids(path, text)
        return encode
    return lambda text: _library_ids(path, text)


def _library_ids(path: str, text: str) -> np.ndarray:
    return np.asarray(_json_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def _json_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def token_counter(path: str, by_word: bool) -> Callable[[Sequence[str]], list[int]]:
    """A function from texts to their token counts.

    ``by_word`` holds for vocabularies that never join or count white space:
    a text then has the tokens of its words, and a word met before is not
    encoded again.
    """
    if not by_word:
        encode = id_encoder(path)
        return lambda texts: [len(encode(text)) for text in texts]
    tokenizer = _json_tokenizer(path)
    known: dict[bytes, int] = {}

    def count(texts: Sequence[str]) -> list[int]:
        words = [text.encode().split() for text in texts]
        new = list(set().union(*words).difference(known))
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list(set().union(*words))
        for i in range(0, len(new), 10_000):
            part = new[i:i + 10_000]
            found = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            known.update(zip(part, map(len, found), strict=True))
        return [sum(map(known.__getitem__, w)) for w in words]
    return count
