"""Byte-pair encoding by dynamic programming over the prefixes of a word.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that the
pair's concatenated text encodes to the same two tokens. Each prefix therefore has exactly one valid last token: the
token that is a suffix of it and is compatible with the last token of the remaining prefix (van Antwerpen and
Neubeck, 2024). A single pass finds all of them in time linear in the word length.

Bytes are represented as Latin-1 strings, one character per byte, because the Aho-Corasick automaton searches strings.
"""

import math

import ahocorasick

# Sentinel for the last token of the empty prefix. Any token may follow it.
START_TOKEN = -1

_MAX_CACHED_PAIRS = 600_000


def byte_alphabet() -> dict[int, int]:
    """Map the code points of a byte-level vocabulary back to the unprintable bytes they represent.

    Printable bytes represent themselves, and the rest are assigned consecutive code points from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 0x100))


class Vocabulary:
    """The tokens and merges of a byte-level BPE model, built from the ``model`` section of a tokenizer JSON file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = byte_alphabet()
        self.marks_word_ends = bool(word_suffix)
        self.word_ends = {
            token
            for text, token in vocab.items()
            if word_suffix and text.endswith(word_suffix)
        }
        self.spellings = {
            token: text.removesuffix(word_suffix).translate(alphabet)
            for text, token in vocab.items()
        }
        self._count = max(vocab.values()) + 1
        self._sizes = [
            len(self.spellings.get(token, "")) for token in range(self._count)
        ]
        self._made_at = [-1] * self._count
        self._parts: dict[int, tuple[int, int]] = {}
        self._ranks: dict[tuple[int, int], int] = {}
        self._verdicts: dict[int, bool] = {}
        self._word = ""
        self._tables = ([START_TOKEN], [START_TOKEN])

        reachable = {token for token, size in enumerate(self._sizes) if size == 1}
        if len(reachable) != 256 * (1 + self.marks_word_ends):
            raise ValueError("the vocabulary must have a token for every single byte")
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_merge(
                rank, (vocab[left], vocab[right]), vocab[left + right], reachable
            )
        if any(
            self._made_at[part] > rank
            for pair, rank in self._ranks.items()
            for part in pair
        ):
            raise ValueError(
                "every merge must come after the merges that make its two parts"
            )
        self._inner = self._automaton(reachable - self.word_ends)
        self._closing = self._automaton(reachable & self.word_ends)

    def _add_merge(
        self, rank: int, pair: tuple[int, int], token: int, reachable: set[int]
    ) -> None:
        """Register a merge. Its token becomes reachable only if earlier merges can leave the pair adjacent."""
        if reachable.issuperset(pair) and self.compatible(*pair):
            self._made_at[token], self._parts[token] = rank, pair
            reachable.add(token)
        self._ranks[pair] = rank

    def _automaton(self, tokens: set[int]) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton that yields the tokens ending at each position of a word, longest first."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in sorted(tokens):
            automaton.add_word(self.spellings[token], token)
        automaton.make_automaton()
        return automaton

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated text of two tokens yields the same two tokens.

        Their merges are undone in descending rank order. At each step, the pair at the boundary must not have a
        merge that ranks before the one just undone. Merges of equal rank apply from left to right.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._parts[left][1]
            elif self._made_at[right] >= 0:
                rank_limit = self._made_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def last_tokens(self, word: str) -> tuple[list[int], list[int]]:
        """Return the last token of each prefix of ``word`` as two lists indexed by length: mid-word and word-final.

        Results for the prefix shared with the previous word are reused. The lists are only valid until the next call.
        """
        num_reused = 1
        for byte, prev_byte in zip(word, self._word):
            if byte != prev_byte:
                break
            num_reused += 1
        self._word, (inner_tokens, final_tokens) = word, self._tables
        del inner_tokens[num_reused:], final_tokens[num_reused:]
        self._choose(self._inner, word, inner_tokens, inner_tokens)
        if not self.marks_word_ends:
            return inner_tokens, inner_tokens
        self._choose(self._closing, word, inner_tokens, final_tokens)
        return inner_tokens, final_tokens

    def _choose(
        self,
        automaton: ahocorasick.Automaton,
        word: str,
        prev_tokens: list[int],
        output: list[int],
    ) -> None:
        sizes = self._sizes
        pair_cache = self._verdicts
        vocab_size = self._count
        next_end = len(output) - 1
        for end, token in automaton.iter(word):
            if end == next_end:
                prev_token = prev_tokens[end + 1 - sizes[token]]
                is_compatible = pair_cache.get(
                    pair_key := prev_token * vocab_size + token
                )
                if is_compatible is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = (
                        prev_token == START_TOKEN or self.compatible(prev_token, token)
                    )
                if is_compatible:
                    output.append(token)
                    next_end += 1

    def encode(self, word: str) -> list[int]:
        """Return the token ids of ``word`` by backtracking through the last token of each prefix."""
        inner_tokens, final_tokens = self.last_tokens(word)
        ids = [final_tokens[-1]]
        end = len(word) - self._sizes[final_tokens[-1]]
        while end:
            ids.append(inner_tokens[end])
            end -= self._sizes[inner_tokens[end]]
        ids.reverse()
        return ids

    def prefix_counts(self, word: str) -> list[int]:
        """Return the token count of each prefix of ``word`` when encoded as a standalone word, indexed by length."""
        inner_tokens, final_tokens = self.last_tokens(word)
        sizes, counts = self._sizes, [0]
        for token in inner_tokens[1:]:
            counts.append(counts[-sizes[token]] + 1)
        if final_tokens is inner_tokens:
            return counts
        return [
            0,
            *[
                counts[end - sizes[token]] + 1
                for end, token in enumerate(final_tokens[1:], 1)
            ],
        ]
