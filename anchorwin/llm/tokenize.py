"""Token ids of whole texts, with the ids of repeated words looked up."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
CHARS_AT_ONCE = 1_000_000
REMEMBERED_WORDS = 600_000  # of each kind; about 170 bytes a word


class TextEncoder:
    """Encode texts with a tokenizer file of the ``tokenizers`` library.

    For tokenizers that never join what a single space between two words
    parts, as byte-level and word-end BPE. The text is cut at such spaces and
    each different word is encoded once; the ids equal those of the whole
    text. They come as little-endian unsigned 32-bit integers in bytes,
    followed by ``end_id``.

    Words of two texts or more are remembered apart from those met once, so
    rare words, most of a large corpus's vocabulary, don't push them out.
    """

    def __init__(self, path: str, end_id: int, remember: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end = array("I", [end_id]).tobytes()
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.met_once: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; the new words of many texts go to the tokenizer in one call."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size > CHARS_AT_ONCE:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        yield from self._encode_together(waiting)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        cut, fresh, again = [], set(), set()
        for text in texts:
            words = text.split(" ")
            new = set(words[1:]).difference(self.known)
            if not all(w and not w[0].isspace() and not w[-1].isspace() for w in (words[0], *new)):
                words = WORD_BREAK.split(text)  # some space stands beside another
                new = set(words[1:]).difference(self.known)
            again |= fresh & new
            fresh |= new
            cut.append(words)
        once = fresh.difference(self.met_once)
        self.known.update((w, self.met_once.pop(w)) for w in fresh.difference(once))
        codes = self._encoded([*(" " + w for w in once), *(words[0] for words in cut)])
        learnt = dict(zip(once, codes))
        self.known.update(learnt)
        for first, words in zip(codes[len(once):], cut):
            yield b"".join([first, *map(self.known.__getitem__, words[1:]), self.end])
        for w in once.difference(again):
            del self.known[w]
            self.met_once[w] = learnt[w]
        if len(self.met_once) > self.remember:
            self.met_once = {}
        if len(self.known) > self.remember:
            self.known, self.met_once = {}, self.known


@functools.lru_cache(maxsize=1)
def text_encoder(path: str, end_id: int, remember: int = REMEMBERED_WORDS) -> TextEncoder:
    """The encoder of this Python process; later tasks go on with the words that it knows."""
    return TextEncoder(path, end_id, remember)
