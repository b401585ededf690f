"""Encode texts as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import re
from itertools import pairwise
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docketry.llm.arrays import get_bytes_and_offsets

ID_BYTES = 4
MAX_CACHED_WORDS = 600_000

_LATIN_LETTERS = "".join(
    chr(point) for point in range(ord("A"), 0x100) if chr(point).isalpha()
)
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]{{1,64}})([!#$%&*,.:;?]{{0,8}})")
_PROBE_TEXT = (
    f"It's  a\tTest,\n\nof {_LATIN_LETTERS}?! Words; 12 ñandú... (and) x$%& y#* so: on "
)


class TextEncoder:
    """Wraps a tokenizer to encode texts as little-endian uint32 token IDs.

    If the tokenizer drops whitespace and splits letters from punctuation, a word's IDs do not
    depend on context. Each distinct word is then encoded once and cached, which is several times
    faster. A probe text detects this case; other tokenizers encode each text in full.
    """

    def __init__(
        self, tokenizer_json: str, remembered_words: int = MAX_CACHED_WORDS
    ) -> None:
        self._remembered_words = remembered_words
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._subwords = self._tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in _LATIN_LETTERS
        }
        self._stems: dict[str, bytes] = {}
        self._endings: dict[str, bytes] = {}
        self.goes_by_word = b"".join(
            map(self._word, _PROBE_TEXT.split())
        ) == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs, without special tokens. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self.goes_by_word:
            return [self._whole(text.as_py()) for text in texts]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_word_ids = pa.array(
            map(self._word, dict_encoded.dictionary.to_numpy(False)), pa.large_binary()
        )
        ids, bounds = get_bytes_and_offsets(
            distinct_word_ids.take(dict_encoded.indices)
        )
        return [
            ids[a:b].tobytes()
            for a, b in pairwise(bounds[words.offsets.to_numpy()].tolist())
        ]

    def _whole(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _word(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return self._whole(word)
        letters, punctuation = match.groups()
        normalized = letters.translate(self._spelling)
        ids = self._stems.get(normalized)
        if ids is None:
            if len(self._stems) + len(self._endings) >= self._remembered_words:
                self._stems, self._endings = {}, {}
            ids = self._stems[normalized] = pack_token_ids(
                [token.id for token in self._subwords(normalized)]
            )
        if punctuation not in self._endings:
            self._endings[punctuation] = self._whole(punctuation)
        return ids + self._endings[punctuation]

    def _as_model_input(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer is not None else letter
        if pre_tokenizer is None:
            return text
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))


def pack_token_ids(ids: list[int]) -> bytes:
    """Serialize token IDs as little-endian uint32 values."""
    return pack(f"<{len(ids)}I", *ids)
