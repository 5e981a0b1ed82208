"""Token ids for a batch of texts, asking the tokenizer only once about each distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from remitlake.llm.batches import Tokens, encode_tokens, flatten_text_bytes

_IDS = pa.large_list(pa.uint32())
_CHUNKS_PER_CALL = 4_096
_MAX_REMEMBERED_BYTES = 48 << 20
_STOPS = ".,!?"
# A run of Latin, Greek or Cyrillic letters, which every version of Unicode takes for one.
_PLAIN_WORD = r"^ ?[^\PL\x{0530}-\x{10FFFF}]+$"


def supports_word_splitting(definition: str) -> bool:
    """Whether a tokenizer is sure to start afresh at the white space or stop that ends a word.

    That holds for byte-level BPE with its standard pattern, if nothing rewrites the text first.
    """
    settings = json.loads(definition)
    splitter = settings.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not settings.get("normalizer")
        and not any(map(_crosses_word_boundary, settings.get("added_tokens", ())))
    )


def _crosses_word_boundary(added_token: dict) -> bool:
    content = added_token["content"]
    is_cut = any(character.isspace() or character in _STOPS for character in content)
    return is_cut or content.isalpha() or added_token["rstrip"]


class Encoder:
    """Gives the same ids as the tokenizer does on whole texts, without adding special tokens.

    With ``by_word``, which needs `splits_at_spaces`, it remembers a bounded number of words.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        # A task has one core, however many the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the offsets of the texts in them."""
        if not self._by_word:
            ids = self._ask(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        if self._known.nbytes + self._known_ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        chunks = _split_into_chunks(texts)
        places = (
            pc.index_in(chunks.distinct, self._known).fill_null(-1).to_numpy().copy()
        )
        is_plain = np.asarray(pc.match_substring_regex(chunks.distinct, _PLAIN_WORD))
        for suits, ask in ((is_plain, self._merge), (~is_plain, self._ask)):
            rows = np.flatnonzero(suits & (places < 0))
            places[rows] = len(self._known) + np.arange(len(rows))
            new = chunks.distinct.take(rows)
            self._known = pa.concat_arrays([self._known, new])
            self._known_ids = pa.concat_arrays([self._known_ids, ask(new)])
        ids = self._known_ids.take(places).take(chunks.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[chunks.offsets]

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], _IDS
        )

    def _ask(self, texts: pa.Array) -> pa.LargeListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        return _to_list_array(
            encoding.ids
            for start in range(0, len(strings), _CHUNKS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                strings[start : start + _CHUNKS_PER_CALL], add_special_tokens=False
            )
        )

    def _merge(self, words: pa.Array) -> pa.LargeListArray:
        """`_ask`, for words that the tokenizer would not split: its model alone is much faster."""
        data, offsets = flatten_text_bytes(words)
        spelled = _byte_alphabet()[data].tobytes().decode("utf-16-le")
        spellings = (spelled[start:stop] for start, stop in pairwise(offsets.tolist()))
        merged = map(self._tokenizer.model.tokenize, spellings)
        return _to_list_array([token.id for token in tokens] for tokens in merged)


def _to_list_array(lists: Iterable[list[int]]) -> pa.LargeListArray:
    ids, offsets = [], [0]
    for some in lists:
        ids += some
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.array(offsets), np.array(ids, np.uint32))


def _byte_alphabet() -> np.ndarray:
    """How byte-level BPE spells each byte: as itself if visible, else by the next from U+0100."""
    spare = count(0x100)
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return np.array(
        [byte if is_visible[byte] else next(spare) for byte in range(256)], "<u2"
    )


def _split_into_chunks(texts: pa.Array) -> Tokens:
    """Cut texts where a space or line feed follows anything but white space, or a stop a to z."""
    data, offsets = flatten_text_bytes(texts)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, second_last, third_last = (
        data.take(spaces - back, mode="clip") for back in (1, 2, 3)
    )
    # White space beyond ASCII is two bytes from 0xC2, or three from 0xE1 to 0xE3.
    may_follow_space = (
        (last <= ord(" "))
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces[~may_follow_space]] = True
    stops = np.concatenate([np.flatnonzero(data == stop) for stop in _STOPS.encode()])
    before_stop = data.take(stops - 1, mode="clip")
    is_cut[stops[(before_stop >= ord("a")) & (before_stop <= ord("z"))]] = True
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    chunks = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return encode_tokens(chunks, np.searchsorted(cuts, offsets))
