"""SentencePiece byte-pair encoding and decoding of whole texts.

The encoding of a text ends with one definite token, and so does that of each of its prefixes. An automaton reports all
vocabulary pieces that end at each letter; the right one is the only piece that is compatible with the last token before
it, meaning that their two texts joined are encoded as just these two. The prefix table of last tokens gives the ids
backwards. Where no piece of the vocabulary can reach over the joint between two letters, as between a word and the next
space, a text falls into parts that are encoded one by one, and a part that returns is looked up.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.buffers import Texts, text_chunks
from rillet.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words and piece pairs remembered by a task; beyond that it starts afresh.
MEMORY = 400_000



def _short_strings(data: np.ndarray, size: int) -> np.ndarray:
    """A 22-bit hash of the ``size`` bytes at each place."""
    value = np.zeros(max(len(data) - size + 1, 0), np.uint32)
    for k in range(size):
        value = value << np.uint32(8) | data[k : k + len(value)]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(10)


class PieceCodec:
    """Encodes and decodes like the model: for BPE models that keep white space and add one space in front."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("  A　 b ") != f"{SPACE * 3}A　{SPACE}b{SPACE}":
            raise ValueError("the model must leave texts as they are, but for a space in front")
        size = library.get_piece_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        self.pieces = {library.id_to_piece(i): i for i in range(size) if not special[i]}
        # Strings of up to four bytes that stand in pieces, by a hash: pieces of two and three bytes whole, and all parts
        # of four bytes of longer ones. If none of them lies over a joint, no piece does.
        self.reaches = np.zeros((5, 1 << 22), bool)
        for piece in self.pieces:
            letters = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            width = min(len(letters), 4)
            if width > 1:
                self.reaches[width, _short_strings(letters, width)] = True
        self.score = {piece: library.get_score(i) for piece, i in self.pieces.items()}
        self.texts = {i: piece for piece, i in self.pieces.items()}
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.unknown = library.unk_id()

        self.halves: dict[str, tuple[str, str] | None] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            *_, before, last = [[piece], *self._steps(piece)]
            if last == [piece]:  # others never stand in an encoding
                self.automaton.add_word(piece, (i, len(piece)))
                self.halves[piece] = tuple(before) if len(piece) > 1 else None
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.words: dict[bytes, bytes] = {}
        self.older_words: dict[bytes, bytes] = {}

        self.surface = [piece.replace(SPACE, " ").encode() for piece in (library.id_to_piece(i) for i in range(size))]
        for i in range(size):
            if library.is_control(i):
                self.surface[i] = b""
            elif library.is_unknown(i):
                self.surface[i] = library.decode([i]).encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self.byte_ids = frozenset(self.bytes.values())

    def _steps(self, text: str) -> Iterator[list[str]]:
        """The definition of the encoding: join the best-scored neighbours, the first of equals, until none are in the vocabulary."""
        parts = list(text)
        yield list(parts)
        while len(parts) > 1:
            best, at = max((self.score.get(parts[k] + parts[k + 1], -np.inf), -k) for k in range(len(parts) - 1))
            if best == -np.inf:
                break
            parts[-at : -at + 2] = [parts[-at] + parts[-at + 1]]
            yield list(parts)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two pieces stay apart: at no time did the parts that met between them join before a part grew.

        Goes back in time: of the two parts that meet, the one joined last is split, and the joint of the halves that
        then met must not have come before that join.
        """
        a, b, score, halves = self.texts[left], self.texts[right], self.score, self.halves
        if a + b in score:
            return False
        while True:
            split_a, split_b = halves[a], halves[b]
            if split_a is None and split_b is None:
                return True
            if split_b is None or (split_a is not None and score[a] < score[b]):
                if score.get(split_a[1] + b, -np.inf) > score[a]:
                    return False
                a = split_a[1]
            else:
                if score.get(a + split_b[0], -np.inf) >= score[b]:
                    return False
                b = split_b[0]

    def _joints(self, data: np.ndarray) -> np.ndarray:
        """The bytes before which no piece can reach."""
        joined = np.zeros(len(data) + 4, bool)  # place i: the joint before byte i
        for size in (2, 3, 4):
            found = np.flatnonzero(self.reaches[size, _short_strings(data, size)])
            for k in range(1, size):
                joined[found + k] = True
        return ~joined[: len(data)] & ((data & 0xC0) != 0x80)

    def encode_word(self, word: str) -> list[int]:
        """Ids of a short text, from its table of last tokens; -1 stands for a letter that no piece has."""
        last, length = [-1] * (len(word) + 1), [1] * (len(word) + 1)
        compatible, test = self.compatible, self._compatible
        if len(compatible) > MEMORY:
            compatible.clear()
        done = -1
        for end, (piece, size) in self.automaton.iter(word):
            if end == done:  # only one piece fits
                continue
            previous = last[end + 1 - size]
            if previous >= 0:
                pair = previous << 32 | piece
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = test(previous, piece)
                if not fits:
                    continue
            done = end
            last[end + 1], length[end + 1] = piece, size
        ids, at = [], len(word)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids.extend(self.bytes.get(value, self.unknown) for value in reversed(word[at - 1].encode()))
            at -= length[at]
        return ids[::-1]

    def encode(self, texts: Texts) -> list[bytes]:
        """Ids of every text with begin and end ids, as little-endian unsigned 32-bit integers."""
        if SPACE.encode() in texts.data.tobytes():  # the model takes this letter for a space
            column = pc.replace_substring(pc.fill_null(texts.rows.column("text"), ""), SPACE, " ")
            texts = Texts(pa.RecordBatch.from_arrays([column], names=["text"]))
        filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        data = np.insert(texts.data, filled, 32)
        offsets = texts.offsets + np.searchsorted(filled, texts.offsets)
        cuts = self._joints(data)
        cuts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cuts)
        bounds = np.append(starts, len(data)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()

        if len(self.words) > MEMORY // 2:  # words that return are carried over, others forgotten
            self.words, self.older_words = {}, self.words
        encoded, known, older = [], self.words, self.older_words
        for word in words.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = older.get(word)
                if ids is None:
                    ids = array("I", self.encode_word(word.decode().replace(" ", SPACE))).tobytes()
                known[word] = ids
            encoded.append(ids)
        sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
        pool = np.frombuffer(b"".join(encoded), "<u4")
        place = words.indices.to_numpy()
        counts = sizes[place]
        stops = np.cumsum(counts)
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[place] - (stops - counts), counts) + np.arange(stops[-1] if len(stops) else 0)].tobytes()
        at = 4 * np.append(0, stops)[np.searchsorted(starts, offsets)]
        begin, end = np.array([self.begin], "<u4").tobytes(), np.array([self.end], "<u4").tobytes()
        return [begin + ids[a:b] + end for a, b in zip(at.tolist(), at[1:].tolist())]

    def forget(self) -> None:
        """Drop the remembered parts and pairs, which a waiting worker should not hold."""
        self.words, self.older_words, self.compatible = {}, {}, {}

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; byte pieces that don't form a letter become replacement characters."""
        packed_ids = np.frombuffer(packed, "<u4")
        inner = packed_ids[1:-1]
        ids, surface = packed_ids.tolist(), self.surface
        first = next((i for i in ids if surface[i] or i in self.byte_ids), None)
        try:
            # A begin or end id inside ends a letter's bytes too early.
            text = self._decode_broken(ids) if np.isin(inner, (self.begin, self.end)).any() else b"".join([surface[i] for i in ids]).decode()
        except UnicodeDecodeError:
            text = self._decode_broken(ids)
        return text[1:] if first is not None and first not in self.byte_ids and surface[first][:1] == b" " and first != self.unknown else text

    def _decode_broken(self, ids: list[int]) -> str:
        out, run = [], b""
        for i in [*ids, None]:
            if i in self.byte_ids:
                run += self.surface[i]
                continue
            while run:
                for size in range(1, 5):
                    try:
                        out.append(run[:size].decode())
                        break
                    except UnicodeDecodeError:
                        continue
                else:
                    out.append("�")
                    size = 1
                run = run[size:]
            if i is not None:
                out.append(self.surface[i].decode())
        return "".join(out)


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _extended(df: DataFrame, name: str, kind: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + f", {name} {kind}"


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents with ``token_ids``: ids with begin and end id, packed as little-endian unsigned 32-bit integers.

    Null texts count as empty and have just the two ids. Texts of any length are encoded whole. Repeated rows are encoded alike, an empty table gives an empty
    result, and a column ``token_ids`` of the input is replaced.
    """
    docs = docs.drop("token_ids")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, pa.array(codec.encode(texts), pa.binary())], names=[*texts.rows.schema.names, "token_ids"])
        codec.forget()

    return docs.mapInArrow(encode, _extended(docs, "token_ids", "binary"))


def decode_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """The rows with ``decoded``: the text of their ``token_ids``. Null ids give a null text; a column ``decoded`` is replaced."""
    docs = docs.drop("decoded")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for chunk in text_chunks(batches, "token_ids"):
            texts = [None if ids is None else codec.decode(ids) for ids in chunk.rows.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns, pa.array(texts, pa.string())], names=[*chunk.rows.schema.names, "decoded"])

    return docs.mapInArrow(decode, _extended(docs, "decoded", "string"))


def read_model(folder: str | None = None) -> bytes:
    """The model file of a tokenizer folder, by default the one that ``TOKENIZER_DIR`` names. It is read once and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    model = read_model(tokenizer_dir)
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text"), model)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
