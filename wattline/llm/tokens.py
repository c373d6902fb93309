"""Token ids of whole texts by a public tokenizer file.

Byte-pair merges never cross the white space between two words, so a text's
ids are those of its words, each taken with the space before it. Words repeat,
so each worker remembers the ids of the words it met lately and hands only new
ones to the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

REMEMBERED = 500_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# A gap wider than one space, a space at the start or white space at the end.
_SPACE = r"[\s\v\x00\x1c-\x1f\x{85}\p{Z}]"
_WIDE_GAP = rf"^ |{_SPACE} |{_SPACE}\z|\x00"
# A space, then letters and marks, also over single line breaks. No byte-level
# merge joins letters with marks or breaks, so such words need no further split.
# The apostrophe is left out: it may open a contraction.
_PLAIN = re.compile(r" [A-Za-z]+[!-&(-/:-@\[-`{-~]*(?:\n[A-Za-z]+[!-&(-/:-@\[-`{-~]*)*")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _parts(pieces: list[str], size: int = 256) -> Iterator[list[str]]:
    return (pieces[at:at + size] for at in range(0, len(pieces), size))


def _cut(got: dict[str, bytes], part: list[str], ids: np.ndarray, at: list[int]) -> None:
    raw = ids.tobytes()
    got.update(zip(part, [raw[low:high] for low, high in pairwise(at)]))


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    `spaced`: the tokenizer joins a word with the single space before it (byte
    level); otherwise it drops white space.
    """

    def __init__(self, path: str, spaced: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaced = spaced
        # takes each word as it stands, in the alphabet of the byte-level vocabulary
        self.words = Tokenizer(self.tokenizer.model) if spaced else self.tokenizer
        if spaced:
            self.words.pre_tokenizer = CharDelimiterSplit("\0")
        # the tokens that open a word (byte level) or close one
        self.edge = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.edge[i] = token.startswith("\u0120") if spaced else token.endswith("</w>")
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _cuttable(self, texts: list[str]) -> list[bool]:
        """Whether single spaces alone part each text's words; other texts are
        encoded as a whole."""
        if not self.spaced:
            return [True] * len(texts)
        wide = pc.match_substring_regex(pa.array(texts, pa.large_string()), _WIDE_GAP)
        return [not w for w in wide.to_pylist()]

    def _words(self, texts: list[str]) -> pa.ListArray:
        """The words of each text, each with the space before it if that counts."""
        column = pa.array(texts, pa.large_string())
        if self.spaced:
            return pc.split_pattern(pc.replace_substring(column, " ", "\0 "), "\0")
        return pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of distinct pieces. Most go to the tokenizer many at a time, as
        one text, and are told apart by the tokens at their edges."""
        got: dict[str, bytes] = {}
        if self.spaced:
            opened = [p for p in pieces if p[:1] == " "]
            for part in _parts(list(filter(_PLAIN.fullmatch, opened))):
                text = "\0".join(part).replace(" ", "\u0120").replace("\n", "\u010a")
                self._cut_opened(got, part, self._ids(self.words, text))
            for part in _parts([p for p in opened if p not in got]):
                self._cut_opened(got, part, self._ids(self.tokenizer, "".join(part)))
        else:  # letters, marks, or letters with marks after them
            stems = [p.rstrip(MARKS) for p in pieces]
            plain = [p for p, stem in zip(pieces, stems) if p and (not stem or stem.isalpha())]
            for part in _parts(plain):
                self._cut_closed(got, part, self._ids(self.tokenizer, " ".join(part)))
        if len(got) < len(pieces):
            other = [p for p in pieces if p not in got]
            got.update(zip(other, self._whole(other)))
        return got

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _cut_opened(self, got: dict[str, bytes], part: list[str], ids: np.ndarray) -> None:
        """Cut joined ids before each token that opens a word; words whose
        number does not come out are left to be encoded one by one."""
        cuts = np.flatnonzero(self.edge[ids])
        if len(cuts) == len(part):
            _cut(got, part, ids, [*(4 * cuts).tolist(), 4 * len(ids)])

    def _cut_closed(self, got: dict[str, bytes], part: list[str], ids: np.ndarray) -> None:
        """The same after each token that closes a word or the marks behind it."""
        cuts = np.flatnonzero(self.edge[ids])
        ends = np.cumsum([1 + (p[-1] in MARKS and p[0] not in MARKS) for p in part])
        if ends[-1] == len(cuts):
            _cut(got, part, ids, [0, *(4 * cuts[ends - 1] + 4).tolist()])

    def _remembered(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; only those not met lately are encoded."""
        recent, older = self.recent, self.older
        new = [w for w in words if w not in recent]
        recent.update((w, older[w]) for w in new if w in older)
        recent.update(self._encode_new([w for w in new if w not in older]))
        if len(recent) > REMEMBERED:
            self.recent, self.older = {}, recent
        return list(map(recent.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens."""
        cuttable = self._cuttable(texts)
        words = self._words(list(compress(texts, cuttable)))
        coded = words.flatten().dictionary_encode()
        table = self._remembered(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        starts, at = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        # each word's ids are copied from the table to their place in the run
        n = sizes[at]
        ends = np.cumsum(n)
        place = np.repeat(starts[at] - (ends - n), n)
        place += np.arange(len(place))
        ids = np.frombuffer(b"".join(table), "<u4")[place].tobytes()
        bounds = 4 * np.concatenate([[0], ends])[words.offsets.to_numpy()]
        cut = (ids[low:high] for low, high in pairwise(bounds.tolist()))
        return [next(cut) if plain else self._whole([t])[0] for t, plain in zip(texts, cuttable)]


@lru_cache(maxsize=4)
def encoder(path: str, spaced: bool) -> Encoder:
    """One encoder for each tokenizer and worker process."""
    return Encoder(path, spaced)


def runs(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a column text into runs of about `size` bytes of text.

    Taking a text apart needs many times its size, and a worker process keeps
    the most memory it ever needed, so long runs would burden all later work.
    """
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = min(int(np.searchsorted(ends, before + size)) + 1, len(ends))
        yield batch.slice(at, to - at)
        at = to
