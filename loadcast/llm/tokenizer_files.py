"""Tokenizer definitions in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON text, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`.

    The definition is read on the driver and broadcast, so executors do not need the file.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a tokenizer, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    return Path(path).read_text(encoding="utf-8")


def is_plain_byte_bpe(config: dict) -> bool:
    """Return whether this is a standard byte-level BPE with the default regex and no normalizer."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, model_options))
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            any(map(token.get, added_token_options)) for token in config["added_tokens"]
        )
    )
