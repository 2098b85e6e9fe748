"""Packing tokenized documents into training sequences as vector bin packing.

A sequence has three limits at once: tokens, segments, and tokens that bear
loss.  An open sequence repeatedly takes the waiting piece whose demand has the
largest dot product with the room that is left, so pieces go where the limits
they press on are still loose.  When nothing fits whole, the gap is filled by
cutting a piece, where cutting is allowed.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

#: Characters whose words need no Unicode normalization; anything else goes through the whole tokenizer.
_PLAIN = regex.compile(r"[!-~¡-¬®-ÿ]*")
#: The split pattern of the tokenizer file.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordIds(dict):
    """Token ids of words as 32-bit integers in bytes, encoded when first asked for.

    The tokenizer never joins text across white space, so a text's ids are those
    of its words in a row.  Texts that spell out a token added to the vocabulary,
    such as an end mark, go through the whole tokenizer.  Words met again stay cached; ``limit`` bounds the
    words held, and the cache only saves time.
    """

    def __init__(self, path: str, limit: int = 400_000) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._whole = Tokenizer.from_file(path)
        self._added = [token.content for token in self._whole.get_added_tokens_decoder().values()]
        self._model, self._bytes = self._whole.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self._limit, self._older = limit, {}

    def __missing__(self, word: str) -> bytes:
        found = self._older.get(word)
        if found is None:
            found = self._encode(word)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[word] = found
        return found

    def _encode(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word):
            return array("I", self._whole.encode(word, add_special_tokens=False).ids).tobytes()
        lower = word.lower()
        if not lower.isalpha():
            pieces = _PIECES.findall(lower)
            if pieces != [lower]:
                return b"".join([self[piece] for piece in pieces])
        elif lower != word:
            return self[lower]
        if not lower.isascii():
            lower = self._bytes.pre_tokenize_str(lower)[0][0]
        return array("I", [token.id for token in self._model.tokenize(lower)]).tobytes()

    def text(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class Packer:
    """Fills sequences from pieces given one after the other.

    A piece is (key, start, tokens, loss tokens).  ``window`` pieces wait at most,
    which bounds memory and work; what is left at the end is packed by ``finish``.
    Finished sequences come as lists of (key, start, length).
    """

    def __init__(self, tokens: int = 4096, segments: int = 64, loss_tokens: int | None = None, cut: bool = True, window: int = 512) -> None:
        self.limits = np.array([tokens, segments, tokens if loss_tokens is None else loss_tokens], float)
        self.cut, self.window = cut, window
        self._keys: list[tuple] = []
        self._demand = np.zeros((0, 3))

    def add(self, pieces: list[tuple]) -> Iterator[list[tuple]]:
        """Take pieces (key, start, tokens, loss tokens); ones over a limit are an error unless they can be cut."""
        for at in range(0, len(pieces), self.window):
            some = pieces[at : at + self.window]
            self._keys += [(key, start) for key, start, _, _ in some]
            self._demand = np.vstack([self._demand, [(tokens, 1, loss) for _, _, tokens, loss in some]])
            while len(self._keys) > self.window:
                yield from self._sequence()

    def finish(self) -> Iterator[list[tuple]]:
        while self._keys:
            yield from self._sequence()

    def _sequence(self) -> Iterator[list[tuple]]:
        room, taken, demand = self.limits.copy(), [], self._demand
        waiting = np.ones(len(demand), bool)
        while room[0] >= 1 and room[1] >= 1 and waiting.any():
            fits = waiting & (demand <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, (demand / self.limits) @ (room / self.limits), -1)))
                part = demand[best].copy()
                waiting[best] = False
            elif self.cut:
                best = int(np.argmax(np.where(waiting, demand[:, 0], -1)))
                share = min(room[0] / demand[best, 0], room[2] / max(demand[best, 2], 1), 1)
                length = int(demand[best, 0] * share + 1e-6)
                if length < 1:
                    break
                part = np.array([length, 1, min(room[2], np.ceil(demand[best, 2] * length / demand[best, 0]))])
                demand[best] -= (part[0], 0, part[2])
            elif not taken:
                raise ValueError("an example exceeds the limits of a sequence")
            else:
                break
            key, start = self._keys[best]
            taken.append((key, start, int(part[0])))
            self._keys[best] = (key, start + int(part[0]))
            room -= part
        self._keys = [key for key, left in zip(self._keys, waiting, strict=True) if left]
        self._demand = demand[waiting]
        yield from self._unpadded(taken) if self.cut and room[0] >= 1 else [taken]

    @staticmethod
    def _unpadded(taken: list[tuple]) -> Iterator[list[tuple]]:
        """Cut a part-filled sequence into ones of a power of two, which need no padding."""
        left = sum(length for _, _, length in taken)
        while left:
            size, sequence = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                key, start, length = taken.pop(0)
                if length > size:
                    taken.insert(0, (key, start + size, length - size))
                sequence.append((key, start, min(length, size)))
                size -= sequence[-1][2]
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_file: str, tokens: int = 4096, segments: int = 64, end_id: int = 2) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``tokens`` ids.

    Every document's ids are followed by ``end_id``; a null or empty text has
    that one only.  All its tokens bear loss.  Stretches of a full sequence are
    split off first and the rest is packed.  Each task packs its own rows in
    reading order, so no text or id is shuffled, and only the last sequences of
    a task are shorter than ``tokens``; their lengths are powers of two.
    Rows are packed one by one: repeated ids or null ids are separate documents.
    """

    def pack(batches):
        ids, packer = WordIds(tokenizer_file), Packer(tokens, segments)
        texts: dict[int, tuple] = {}
        sequence = TaskContext.get().partitionId() << 33
        number = 0

        def rows(sequences):
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for key, start, length in pieces:
                    doc, encoded, left = texts[key]
                    out.append((doc, start, length, zlib.crc32(encoded[4 * start : 4 * (start + length)]), len(encoded) // 4, sequence, offset))
                    offset += length
                    if left == length:
                        del texts[key]
                    else:
                        texts[key] = (doc, encoded, left - length)
                sequence += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*out, strict=True) if out else [[]] * 7)], names)

        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                full, rest = [], []
                for doc, text in zip(*(batch.column(i).slice(at, 256).to_pylist() for i in (0, 1)), strict=True):
                    encoded = ids.text(text or "") + end
                    size = len(encoded) // 4
                    texts[number] = (doc, encoded, size)
                    full += [[(number, start, tokens)] for start in range(0, size - tokens + 1, tokens)]
                    if size % tokens:
                        rest.append((number, size - size % tokens, size % tokens, size % tokens))
                    number += 1
                yield rows([*full, *packer.add(rest)])
        yield rows(packer.finish())

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, schema)


def pack_documents_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The documents table packed into 4096-token sequences; TOKENIZER_DIR names the tokenizer folder."""
    return pack_documents(spark.read.parquet(f"{corpus_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
