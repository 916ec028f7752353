"""Encodes texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

# Token ids are packed into one binary value as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# The pattern byte-level BPE uses to split a text into words before applying merges.
_PRETOKENIZER_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def get_vocabulary_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def encode_text(text: Column, vocabulary_path: str) -> Column:
    """Encode a text as token ids without adding special tokens. Null is treated as empty.

    The vocabulary is read on the driver and shipped to the executors with the UDF.
    """
    tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            yield pa.array(
                (encoder.encode(value.as_py() or "") for value in batch), pa.binary()
            )

    return encode(F.make_valid_utf8(text))


class Encoder:
    """Produces the same ids as ``tokenizers``, several times faster for plain byte-level BPE.

    Such a vocabulary is fully described by its token ranks, so ``tiktoken`` can do the encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._general = Tokenizer.from_str(tokenizer_json)
        self._general.no_truncation()
        self._general.no_padding()
        self._ranked = _to_tiktoken_encoding(json.loads(tokenizer_json))

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of the full text."""
        if self._ranked:
            # tiktoken's regex fails on a million consecutive spaces; fall back to tokenizers.
            with suppress(ValueError):
                return self._ranked.encode_to_numpy(
                    text, allowed_special="all"
                ).tobytes()
        return array(
            "I", self._general.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert plain byte-level BPE with ids in merge order to ``tiktoken``, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None

    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    if merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ) or not vocab.keys() >= set(alphabet):
        return None
    # Printable bytes map to themselves; the rest map to consecutive code points from U+0100.
    unprintable = (byte for byte in range(256) if chr(byte) not in alphabet)
    unicode_to_byte = dict(enumerate(unprintable, 0x100))
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): vocab[token]
        for token in alphabet + merged_tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )
