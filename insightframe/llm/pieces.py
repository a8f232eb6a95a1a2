"""Exact token ids of whole texts from the ids of their distinct pieces.

A text is cut where no token can span: then each distinct piece needs the tokenizer once a
task, and the text's ids are its pieces' ids in a row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

MAX_PIECES = 1_000_000  # distinct pieces a worker remembers; beyond, it starts afresh
BATCH_BYTES = 1 << 20


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizers file, read once on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    import numpy as np

    return np.asarray(ids, dtype="<u4").tobytes()


def text_batches(texts: Iterable[bytes | None], max_bytes: int = BATCH_BYTES) -> Iterator[list[tuple[int, bytes]]]:
    """Lists of (row, text) of about ``max_bytes`` each; NULL counts as empty.

    A text longer than that is cut before ASCII white space, so its row comes several times in
    order; one without white space stays whole.
    """
    batch, size = [], 0
    for row, text in enumerate(texts):
        text = text or b""
        start = 0
        while True:
            end = len(text)
            if end - start > max_bytes:
                cut = re.compile(rb"[ \t-\r]").search(text, start + max_bytes)
                end = cut.start() if cut else end
            part = text[start:end]
            batch.append((row, part))
            size += len(part)
            start = end
            if size >= max_bytes:
                yield batch
                batch, size = [], 0
            if start >= len(text):
                break
    if batch:
        yield batch


class Words(dict):
    """What ``compute`` returns for each word, computed once for all new words of a batch.

    For tokenizers that treat white space only as a separator: words are what lies between
    ASCII white space.
    """

    def __init__(self, compute: Callable[[list[bytes]], Iterable], most: int = MAX_PIECES):
        super().__init__()
        self.compute = compute
        self.most = most  # words remembered at a time

    def of(self, texts: list[bytes]) -> list[Iterator]:
        split = [text.split() for text in texts]
        new = set().union(*split) - self.keys()
        if len(self) + len(new) > self.most:
            self.clear()
            new = set().union(*split)
        new = list(new)
        self.update(zip(new, self.compute(new), strict=True))
        return [map(self.__getitem__, words) for words in split]


def byte_alphabet() -> dict[str, int]:
    """The bytes that a byte-level vocabulary's characters stand for: it writes visible Latin-1 bytes as
    themselves and the others as the characters from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelEncoder:
    """Ids of whole texts for byte-level tokenizers whose merges are numbered in their order.

    Such a vocabulary gives the same ids in tiktoken, which merges several times as fast. Texts that
    hold a special token's string, or a run of white space too long for its pattern, go to
    the tokenizer itself.
    """

    #: how byte-level tokenizers split a text before merging
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    LONG_RUN = 10_000

    def __init__(self, definition: str):
        import tiktoken

        self.tokenizer = load_tokenizer(definition)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = byte_alphabet()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in self.special}
        self.merger = tiktoken.Encoding("byte level", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.long_run = re.compile(r"\s{%d}" % self.LONG_RUN)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(x in text for x in self.special) or (len(text) >= self.LONG_RUN and self.long_run.search(text)):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return packed(self.merger.encode_ordinary(text))


class WordEncoder:
    """Ids of single words for lower-casing byte-level tokenizers that mark the ends of words.

    Printable ASCII words are merged by tiktoken, several times as fast, with a zero byte as the
    mark: its merges with single bytes have the lowest ranks, so they come first. Other words, and
    those that hold a special token's string, go to the tokenizer itself.
    """

    #: how the tokenizer splits a lower-case ASCII word before merging
    PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
    END = "</w>"

    def __init__(self, definition: str):
        import tiktoken

        self.tokenizer = load_tokenizer(definition)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = byte_alphabet()
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in self.special:
                ends = token.endswith(self.END)
                ranks[bytes(map(byte_of.__getitem__, token.removesuffix(self.END))) + b"\0" * ends] = i
        self.line_end = ranks[b"\n"]  # no word holds one, so it can part them
        self.merger = tiktoken.Encoding("word ends", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers."""
        import numpy as np

        together = "\n".join(words)
        special = [x for x in self.special if x in together]
        plain = [w.isascii() and w.isprintable() and not (special and any(x in w for x in special)) for w in words]
        lines = "\n".join(w for w, p in zip(words, plain, strict=True) if p).lower()
        ids = np.array(self.merger.encode_ordinary(self.PATTERN.sub("\\g<0>\0", lines)), "<u4")
        ends = 4 * np.flatnonzero(ids == self.line_end)
        flat = ids.tobytes()
        merged = iter([flat[a:b] for a, b in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(flat)], strict=True)])
        others = [w for w, p in zip(words, plain, strict=True) if not p]
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [next(merged) if p else packed(next(rest).ids) for p in plain]
