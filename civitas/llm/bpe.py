"""Byte-pair encoding of whole texts, and back, from a tokenizer's vocabulary and merges.

Array operations over the bytes of a group of texts cut them into words, and each different word is looked
up once. A word not seen before is cut into parts: at first its bytes. Contiguous arrays hold
where parts begin and the rank of joining each part with the next. Scan for the least rank of a
word, delete that boundary, look up the ranks beside it, and again until nothing joins. All new
words of a group of texts go through these steps together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from civitas.llm.texts import TextGroup, text_groups
from civitas.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Kinds of signs.
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Signs that count as white space.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: No sign from here on is a letter or a number.
WRITING = 0x40000
#: After an apostrophe that begins a word, these end it.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
#: Most words that a Python process remembers; then it forgets the rarer half.
REMEMBERED = 400_000
#: Longer words aren't remembered.
SHORT = 64
NONE = np.iinfo(np.int32).max


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and lengths, joined."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


@cache
def sign_kinds() -> np.ndarray:
    """The kind of each sign below ``WRITING``, and then that of all others.

    Letters and numbers are those that the tokenizer's own library takes for such, as editions of Unicode differ.
    """
    kinds = np.full(WRITING + 1, OTHER, np.uint8)
    signs = "".join(chr(i) for i in range(WRITING) if not 0xD800 <= i < 0xE000)
    for kind, name in ((LETTER, "L"), (NUMBER, "N")):
        for run, _ in Split(Regex(rf"\p{{{name}}}+"), "removed", invert=True).pre_tokenize_str(signs):
            kinds[ord(run[0]) : ord(run[-1]) + 1] = kind
    kinds[SPACES] = SPACE
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the sign that each byte of UTF-8 belongs to."""
    kinds = sign_kinds()
    found = kinds[:256][data]
    leads = np.flatnonzero(data >= 0xC0)
    for size in (2, 3, 4):
        at = leads[data[leads] >> (7 - size) == (2 << size) - 2]
        signs = (data[at] & (0x7F >> size)).astype(np.int32)
        for i in range(1, size):
            signs = (signs << 6) | (data[at + i] & 0x3F)
        of_sign = kinds[np.minimum(signs, WRITING)]
        for i in range(size):
            found[at + i] = of_sign
    return found


def word_bounds(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the words of ``data``, texts in UTF-8, begin, and where the last one ends; none crosses ``edges``.

    A word is a run of letters, of numbers or of other signs, with the space before it, or a contraction's
    ending, or white space. White space before a word leaves its last sign out, which is a word by itself unless it is
    that word's space.
    """
    size, kind = len(data), _byte_kinds(data)
    edge = np.zeros(size + 1, bool)
    edge[edges] = edge[size] = True
    begins = edge.copy()
    begins[1:size] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:size]) + 1
    last = after - 1
    while (inside := (data[last] & 0xC0) == 0x80).any():
        last = last - inside
    begins[last] = True
    begins[after[data[last] == ord(" ")]] = False
    apostrophes = np.flatnonzero(begins[:size] & (data == ord("'")))
    for ending in ENDINGS:
        at = apostrophes
        for i, letter in enumerate(ending, 1):
            at = at[~edge[at + i]]
            at = at[data[at + i] == letter]
        begins[at + 1] = False
        begins[at + 1 + len(ending)] = True
    return np.flatnonzero(begins)


def _byte_of_sign() -> dict[str, int]:
    """The printable sign that stands for each byte in a vocabulary file.

    Printable Latin-1 signs stand for themselves, the other bytes for the signs from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tokens as bytes, and the pairs of tokens that join, sorted, with rank and result."""

    token_bytes: np.ndarray
    token_starts: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    joined: np.ndarray
    #: Strings that are one token each wherever they stand in a text.
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read the JSON file of a byte-level BPE tokenizer."""
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids, sign = data["model"]["vocab"], _byte_of_sign()
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        tokens = {i: bytes(sign[c] for c in text) for text, i in ids.items() if text not in special}
        tokens |= {i: text.encode() for text, i in special.items()}
        size = max(tokens) + 1
        lengths = [len(tokens.get(i, b"")) for i in range(size)]
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        return cls(
            np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8),
            np.concatenate([[0], np.cumsum(lengths)]),
            np.array([i for _, i in sorted((b, ids[c]) for c, b in sign.items())], np.int64),
            pairs[order], order.astype(np.int32), np.array([ids[a + b] for a, b in merges], np.int64)[order], special,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes of each token."""
        return np.diff(self.token_starts)

    def digest(self) -> bytes:
        """Equal for equal vocabularies."""
        arrays = (self.token_bytes, self.token_starts, self.byte_ids, self.pairs, self.ranks, self.joined)
        return hashlib.sha256(b"".join([*(a.tobytes() for a in arrays), repr(sorted(self.special.items())).encode()])).digest()

    def join_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of joining each two tokens, ``NONE`` if they don't join, and the joined token."""
        pairs = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NONE), self.joined[at]

    def encode_words(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all ``words`` in a row, and how many each word has; none is empty."""
        lengths = pc.binary_length(words).to_numpy()
        parts = self.byte_ids[next(text_groups(words, NONE)).data]
        # The slot of each part in the result stays, whatever is deleted before it.
        slots, word = np.arange(len(parts)), np.repeat(np.arange(len(words)), lengths)
        result, alive = parts.copy(), np.ones(len(parts), bool)
        ranks, joined = self._adjacent(parts, word)
        while len(parts):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(ranks, starts)
            n_parts = np.diff(np.append(starts, len(parts)))
            going = np.repeat(least < NONE, n_parts)
            chosen = np.flatnonzero(going & (ranks == np.repeat(least, n_parts)))
            if not len(chosen):
                break
            # Of equal pairs that overlap, as in "aaa", the first, third ... are joined.
            run = np.flatnonzero(np.diff(chosen, prepend=-2) > 1)
            chosen = chosen[(np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))) % 2 == 0]
            parts[chosen] = result[slots[chosen]] = joined[chosen]
            alive[slots[chosen + 1]] = False
            going[chosen + 1] = False
            stale = np.zeros(len(parts), bool)
            stale[chosen] = True
            stale[np.maximum(chosen - 1, 0)] = True
            parts, slots, word, ranks, joined, stale = (x[going] for x in (parts, slots, word, ranks, joined, stale))
            # The part before a joined one may have lost its place; look one further back, too.
            stale[:-1] |= stale[1:]
            at = np.flatnonzero(stale)
            ranks[at], joined[at] = self._adjacent(parts, word, at)
        return result[alive], np.add.reduceat(alive, np.cumsum(lengths) - lengths, dtype=np.int64)

    def _adjacent(self, parts: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of joining the parts ``at`` (all by default) with the next one of the same word."""
        at = np.arange(len(parts)) if at is None else at
        after = np.minimum(at + 1, len(parts) - 1)
        ranks, joined = self.join_ranks(parts[at], parts[after])
        ranks[(word[at] != word[after]) | (at == after)] = NONE
        return ranks, joined

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        starts = self.token_starts[ids]
        return gather(self.token_bytes, starts, self.token_starts[ids + 1] - starts).tobytes()


class Encoder:
    """Encodes groups of texts; remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = [text.encode() for text in vocabulary.special]
        self.find_special = re.compile(b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))).finditer
        #: Remembered words, special tokens first; word i has tokens[starts[i]:starts[i + 1]] and was in uses[i] groups lately.
        self.words = pa.array(self.special, pa.large_binary())
        self.tokens = np.array(list(vocabulary.special.values()), np.int64)
        self.starts = np.arange(len(self.special) + 1)
        self.uses = np.zeros(len(self.special), np.int64)

    def _word_bounds(self, group: TextGroup) -> np.ndarray:
        """Where words begin, and where the last one ends; special tokens are words."""
        data = group.data.tobytes()
        data.decode()  # Raises an error if this isn't UTF-8.
        if not any(s in data for s in self.special):
            return word_bounds(group.data, group.bounds)
        found = [m.span() for a, b in zip(group.bounds[:-1].tolist(), group.bounds[1:].tolist()) for m in self.find_special(data, a, b)]
        special = np.array(found, np.int64).reshape(-1, 2)
        bounds = word_bounds(group.data, np.concatenate([group.bounds, special.ravel()]))
        # Only the first place in a special token begins a word.
        within = np.searchsorted(special[:, 0], bounds) - 1
        return bounds[bounds >= np.append(special[:, 1], 0)[within]]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The number of each of these different words; learns those that are new."""
        found = pc.index_in(words, value_set=self.words)
        numbers = found.fill_null(-1).to_numpy().astype(np.int64)
        if found.null_count:
            new = words.filter(found.is_null())
            tokens, lengths = self.vocabulary.encode_words(new)
            numbers[numbers < 0] = np.arange(len(self.words), len(self.words) + len(new))
            self.words = pa.concat_arrays([self.words, new])
            self.tokens = np.concatenate([self.tokens, tokens])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.uses[numbers] += 1
        return numbers

    def _forget(self) -> None:
        """Forget long words, and when there are too many, the rarer ones."""
        keep = pc.binary_length(self.words).to_numpy() <= SHORT
        if len(keep) > REMEMBERED:
            keep[np.argpartition(self.uses, -REMEMBERED // 2)[: -REMEMBERED // 2]] = False
            self.uses //= 2
        keep[: len(self.special)] = True
        if not keep.all():
            lengths = np.diff(self.starts)[keep]
            self.tokens = gather(self.tokens, self.starts[:-1][keep], lengths)
            self.starts = np.concatenate([[0], np.cumsum(lengths)])
            self.words, self.uses = self.words.filter(pa.array(keep)), self.uses[keep]

    def encode(self, group: TextGroup) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the texts in a row, and where each text's begin; one entry more than texts."""
        places = self._word_bounds(group)
        words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(group.data)]).dictionary_encode()
        numbers = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self.starts[numbers]
        lengths = self.starts[numbers + 1] - starts
        tokens = gather(self.tokens, starts, lengths)
        self._forget()
        return tokens, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(places, group.bounds)]


#: The encoder that this process used last, by its vocabulary's digest.
_KEPT: dict[bytes, Encoder] = {}


def kept_encoder(vocabulary: Vocabulary) -> Encoder:
    """An encoder that stays in this process, so that a task knows the words of the tasks before it."""
    digest = vocabulary.digest()
    if digest not in _KEPT:
        _KEPT.clear()
        _KEPT[digest] = Encoder(vocabulary)
    return _KEPT[digest]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, digests: bool = False) -> DataFrame:
    """Encode the whole ``text`` of every row of ``documents`` (``doc_id``, ``text``) and decode it again.

    Returns one row for each row: ``doc_id``, ``n_tokens``, ``ids`` (unsigned 32-bit integers,
    least byte first) and ``decoded``, or with ``digests`` the SHA-256 of both instead. Strings
    of special tokens in a text become those tokens. A null text is empty and has no tokens;
    repeated rows are encoded alike.
    """
    schema = "doc_id long, n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for group in text_groups(batch.column("text")):
                tokens, bounds = encoder.encode(group)
                ids = [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                packed = [x.astype("<u4").tobytes() for x in ids]
                decoded = [vocabulary.decode(x) for x in ids]
                out = {"doc_id": batch.column("doc_id").slice(group.first, len(group)), "n_tokens": pa.array(np.diff(bounds))}
                if digests:
                    digest = lambda values: pa.array([hashlib.sha256(x).hexdigest() for x in values], pa.string())
                    out |= {"ids_sha256": digest(packed), "decoded_sha256": digest(decoded)}
                else:
                    out |= {"ids": pa.array(packed, pa.binary()), "decoded": pa.array([x.decode(errors="replace") for x in decoded], pa.string())}
                yield pa.RecordBatch.from_pydict(out)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def default_vocabulary() -> Vocabulary:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def run_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the tokens of every document below ``root`` and of the text they decode to."""
    return encode_documents(read_table(spark, root, "documents"), default_vocabulary(), digests=True)
