"""Tokenizer JSON loading and the pipeline stages that run before the BPE merges.

Normalization and pre-tokenization are delegated to the ``tokenizers`` library, because their results depend on the
version of its Unicode tables. The merges are implemented in this package; see ``vocabulary``.
"""

import json
import os
import re
from pathlib import Path

from tokenizers import Regex, Tokenizer, pre_tokenizers

from kithwork.llm.tokens.chunks import PUNCTUATION
from kithwork.llm.tokens.vocabulary import Vocabulary

# Definitions are broadcast to executors, so their size is capped.
MAX_DEFINITION_BYTES = 64 << 20

# The two supported pre-tokenizer patterns: one attaches a space to the next piece, the other drops all whitespace.
LEADING_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_SPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_PRE_TOKENIZERS = {
    LEADING_SPACE_PATTERN: [_BYTE_LEVEL | {"use_regex": True}],
    DROP_SPACE_PATTERN: [
        {
            "type": "Split",
            "pattern": {"Regex": DROP_SPACE_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def read_tokenizer_definition(tokenizer: str, base_dir: str | None = None) -> str:
    """Read and validate a tokenizer JSON file and return its contents. The file only needs to exist on the driver.

    Relative paths are resolved against ``base_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    Raises ``ValueError`` if this package cannot reproduce the tokenizer's ids exactly.
    """
    path = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES} bytes")
    definition = path.read_text(encoding="utf-8")
    _validate_tokenizer_config(json.loads(definition))
    return definition


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _get_pre_tokenizer_pattern(config: dict) -> str | None:
    steps = _steps(config["pre_tokenizer"], "pretokenizers")
    for pattern, expected_steps in _PRE_TOKENIZERS.items():
        if len(steps) == len(expected_steps) and all(
            step | fields == step for step, fields in zip(steps, expected_steps)
        ):
            return pattern
    return None


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    unsupported_by_component = {
        "model": model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "pre-tokenizer": _get_pre_tokenizer_pattern(config) is None,
        "normalizer": any(
            step not in _NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        ),
        "added token": any(
            re.search(rf"\s|[A-Za-z][{PUNCTUATION}]", added_token["content"])
            or any(
                added_token[option] for option in ("single_word", "lstrip", "rstrip")
            )
            or (added_token["normalized"] and config["normalizer"])
            for added_token in config["added_tokens"]
        ),
    }
    for component, is_unsupported in unsupported_by_component.items():
        if is_unsupported:
            raise ValueError(
                f"this tokenizer has a kind of {component} that is not supported"
            )


def to_byte_string(text: str) -> str:
    """Return the UTF-8 bytes of ``text`` as a Latin-1 string, the format ``Vocabulary`` expects."""
    return text if text.isascii() else text.encode().decode("latin-1")


class BytePairTokenizer:
    """BPE pipeline: added tokens, ``normalize``, ``pieces`` (pre-tokenization with offsets) and ``vocabulary``."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.vocabulary = Vocabulary(config["model"])
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )
        self.pieces = pre_tokenizers.Split(
            Regex(_get_pre_tokenizer_pattern(config)), "removed", invert=True
        ).pre_tokenize_str
        empty_vocab_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        normalizer = Tokenizer.from_str(json.dumps(empty_vocab_config)).normalizer
        self.normalize = normalizer.normalize_str if normalizer else str

    def split_added(self, text: str) -> list[str]:
        """Split into alternating plain text and added tokens, starting and ending with (possibly empty) plain text."""
        return self._added_pattern.split(text)

    def encode(self, text: str) -> list[int]:
        ids = []
        for index, part in enumerate(self.split_added(text)):
            if index % 2:
                ids.append(self.added[part])
            else:
                for piece, _ in self.pieces(self.normalize(part)):
                    ids += self.vocabulary.encode(to_byte_string(piece))
        return ids

    def token_bytes(self) -> list[bytes]:
        """Return the decoded bytes for each id. End-of-word tokens get a trailing space, and unused ids are empty."""
        vocabulary = self.vocabulary
        bytes_by_id = {
            token_id: byte_string.encode("latin-1")
            + b" " * (token_id in vocabulary.word_ends)
            for token_id, byte_string in vocabulary.spellings.items()
        } | {token_id: content.encode() for content, token_id in self.added.items()}
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
