"""Encoding chunks with the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Regex, Tokenizer, pre_tokenizers

from kithwork.llm.batches import pack_binary
from kithwork.llm.tokens.encoding import ID_TYPE, pack_ids
from kithwork.llm.tokens.tokenizer import to_byte_string
from kithwork.llm.tokens.vocabulary import byte_alphabet

# No chunk can hold this, since a new one would start at its space.
_CHUNK_TERMINATOR = "\x7f "
_BYTE_TRANSLATION_TABLE = {byte: byte for byte in range(256)} | {
    byte: code for code, byte in byte_alphabet().items()
}


def _build_plain_word_pattern(tokenizer: Tokenizer) -> re.Pattern:
    """Matches chunks that are sure to reach the tokenizer's model unchanged and in one piece.

    The library is asked which characters are letters, because its Unicode tables may differ from Python's.
    """
    find_letters = pre_tokenizers.Split(
        Regex(r"\p{L}+"), "removed", invert=True
    ).pre_tokenize_str
    letters = "".join(
        f"{run[0]}-{run[-1]}"
        for run, _ in find_letters("".join(map(chr, range(0xD800))))
    )
    word = re.compile(f" ?[{letters}]+")
    keeps_words = (
        tokenizer.normalizer is None
        and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        and not any(
            word.fullmatch(added.content)
            for added in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return word if keeps_words else re.compile("(?!)")


class HuggingFaceEncoder:
    """Gives the packed ids of each chunk, for a definition that ``read_definition`` accepts.

    Preparing a short text costs the library more than merging it, so a plain word goes straight to its model.
    """

    def __init__(self, definition: str):
        # A task has one core, but the library would start a thread for each of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([_CHUNK_TERMINATOR])
        self._word = _build_plain_word_pattern(tokenizer)

    def __call__(self, chunks: list[str]) -> list[bytes]:
        is_word = list(map(bool, map(self._word.fullmatch, chunks)))
        others = self._encode_together(
            [chunk for chunk, plain in zip(chunks, is_word) if not plain]
        )
        merge = self._tokenizer.model.tokenize
        return [
            (
                pack_ids(
                    [
                        token.id
                        for token in merge(
                            to_byte_string(chunk).translate(_BYTE_TRANSLATION_TABLE)
                        )
                    ]
                )
                if plain
                else next(others)
            )
            for chunk, plain in zip(chunks, is_word)
        ]

    def _encode_together(
        self, chunks: list[str], at_once: int = 256
    ) -> Iterator[bytes]:
        """A call costs more than a chunk does, so many chunks go in each, kept apart by a token of their own."""
        chunk_end = self._tokenizer.token_to_id(_CHUNK_TERMINATOR)
        for first in range(0, len(chunks), at_once):
            text = (
                _CHUNK_TERMINATOR.join(chunks[first : first + at_once])
                + _CHUNK_TERMINATOR
            )
            ids = np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            )
            ends = np.flatnonzero(ids == chunk_end)
            offsets = np.append(0, ends - np.arange(len(ends)))
            yield from pack_binary(np.delete(ids, ends), offsets).to_numpy(
                zero_copy_only=False
            )
