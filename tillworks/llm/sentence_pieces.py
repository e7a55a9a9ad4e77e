"""Encode text to SentencePiece token ids and decode them, matching the library's output exactly.

The library is only used to load the model; tokenization is done by ``prefix_table``. Supports the
BPE models used by language models: with byte fallback and without normalisation.
Encoding and decoding are row-wise and require no shuffle.
"""

import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillworks.llm.corpus import use_small_batches, text_or_empty
from tillworks.llm.prefix_table import PrefixTable

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Limits of the per-task word cache: maximum number of entries and maximum word length.
REMEMBERED_WORDS = 1 << 17
MAX_CACHED_WORD_LENGTH = 48

# A task emits an output batch once it has buffered this many token ids.
ID_BATCH_SIZE = 1 << 18

# Decoding with ``surrogateescape`` produces one of these for each invalid UTF-8 byte.
SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")

# Used to detect unsupported models, which encode this text differently.
PROBE_TEXT = "  The ﬁrst\tunbelievably  internationalised ① tokenizers\n\U000e0001 "


class Vocabulary(NamedTuple):
    """Model data needed for encoding and decoding. Pieces use plain spaces, not ``SPACE_MARK``."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Executors do not need access to the file. Raises ``ValueError`` for an unsupported model type.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=model_path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    ids, surfaces = {}, []
    for i in range(model.vocab_size()):
        if model.is_byte(i):
            surfaces.append(bytes([byte_ids.index(i)]))
        elif model.is_control(i) or model.is_unknown(i):
            surfaces.append(model.decode([i]).encode())
        else:
            piece = model.id_to_piece(i).replace(SPACE_MARK, " ")
            surfaces.append(piece.encode())
            ids[piece] = i
    ranks = {piece: -model.get_score(i) for piece, i in ids.items()}
    vocabulary = Vocabulary(
        ids, ranks, byte_ids, surfaces, model.bos_id(), model.eos_id()
    )
    spans_words = any(" " in piece.lstrip(" ") for piece in ids)
    if spans_words or list(
        array("i", _build_encoder(vocabulary)(PROBE_TEXT))
    ) != model.encode(PROBE_TEXT):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and no normalisation"
        )
    return vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_begin: bool = False,
    add_end: bool = True,
) -> DataFrame:
    """Add a ``token_ids`` column. Null or empty text yields only the requested BOS/EOS ids."""

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary, add_begin, add_end)

    use_small_batches(docs.sparkSession)
    return docs.withColumn("token_ids", encode_udf(F.make_valid_utf8(text_or_empty())))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Control ids, null ids and null lists decode to the empty string. Each invalid UTF-8 byte is
    replaced with U+FFFD. An out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_decoder(vocabulary), batches)

    use_small_batches(rows.sparkSession)
    return rows.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_begin: bool = False,
    add_end: bool = True,
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = _build_decoder(vocabulary)
        for ids in _encode_batches(batches, vocabulary, add_begin, add_end):
            yield pa.StructArray.from_arrays([ids, decode_batch(ids)], ["ids", "text"])

    use_small_batches(docs.sparkSession)
    result = round_trip_udf(F.make_valid_utf8(text_or_empty()))
    return docs.withColumns({"token_ids": result.ids, "decoded": result.text})


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, add_begin: bool, add_end: bool
) -> Iterator[pa.Array]:
    """Yield each text's token ids in small output batches, regardless of Spark's batch size."""
    encode_text = _build_encoder(vocabulary)
    for texts in batches:
        ids, offsets = array("i"), [0]
        for n_encoded, text in enumerate(texts, start=1):
            ids.extend([vocabulary.begin_id] * add_begin)
            ids.frombytes(encode_text(text.as_py()))
            ids.extend([vocabulary.end_id] * add_end)
            offsets.append(len(ids))
            if len(ids) >= ID_BATCH_SIZE or n_encoded == len(texts):
                yield pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))
                ids, offsets = array("i"), [0]


class _WordIdCache(dict[str, bytes]):
    """Lazily populated cache of token ids by word. A cache hit runs no Python code."""

    def __init__(self, encode_word: Callable[[str], bytes]):
        self._encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self._encode_word(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                # Evict the newest quarter of the entries, since frequent words are cached early.
                for _ in range(len(self) // 4):
                    self.popitem()
            self[word] = ids
        return ids


def _build_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """Build a function that encodes text to token ids, packed as 32-bit integers."""
    table = PrefixTable(vocabulary.ranks)
    packed_ids = {
        piece: array("i", [i]).tobytes() for piece, i in vocabulary.ids.items()
    }

    def encode_as_bytes(character: str) -> bytes:
        return array(
            "i", [vocabulary.byte_ids[byte] for byte in character.encode()]
        ).tobytes()

    def encode_word(word: str) -> bytes:
        return b"".join(
            [
                packed_ids.get(piece) or encode_as_bytes(piece)
                for piece in table.split(word)
            ]
        )

    encode_word_cached = _WordIdCache(encode_word).__getitem__
    find_words = build_word_pattern(vocabulary.ids).findall

    def encode_text(text: str) -> bytes:
        words = find_words(" " + text.replace(SPACE_MARK, " ")) if text else []
        return b"".join(map(encode_word_cached, words))

    return encode_text


def build_word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Build a pre-tokenization regex that splits text into words that encode independently.

    No piece can span a split: none has a space after a non-space character, and none mixes the
    *alphabet* with other characters. The alphabet is the most frequent character plus all those
    transitively connected to it through shared pieces. Separating words from adjacent punctuation
    and line breaks greatly improves the cache hit rate.
    """
    char_sets = {frozenset(piece.lstrip(" ")) for piece in pieces}
    char_counts = Counter(character for chars in char_sets for character in chars)
    alphabet, connected = set(), {
        max(sorted(char_counts), key=char_counts.get, default="e")
    }
    while len(connected) > len(alphabet):
        alphabet = connected
        connected = alphabet.union(
            *(chars for chars in char_sets if not alphabet.isdisjoint(chars))
        )
    letters = re.escape("".join(sorted(alphabet)))
    return re.compile(f" *+(?:[{letters}]+|[^ {letters}]+)| +")


def _build_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes a batch of token id lists to strings."""
    surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
    is_control = np.array([not surface for surface in vocabulary.surfaces])
    word_start_ids = {i for piece, i in vocabulary.ids.items() if piece.startswith(" ")}

    def decode_segment(ids: np.ndarray) -> str:
        # A newly built binary array stores its values contiguously in its last buffer.
        raw_bytes = surfaces.take(ids).buffers()[-1].to_pybytes() if len(ids) else b""
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return SURROGATE_ESCAPE.sub("�", raw_bytes.decode(errors="surrogateescape"))

    def decode_ids(values: pa.Array) -> str:
        ids = values.cast(pa.uint32()).to_numpy()
        control_mask = is_control[ids]
        # Split at control ids so that bytes on either side cannot combine into one character.
        text = "".join(map(decode_segment, np.split(ids, np.flatnonzero(control_mask))))
        # Strip the space that the encoder prepended to the first word.
        return (
            text[1:] if text and ids[control_mask.argmin()] in word_start_ids else text
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = [
            decode_ids(ids.values.drop_null()) if ids.is_valid else ""
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    return decode_batch
