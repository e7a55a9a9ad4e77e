"""Test encoding and decoding against sentencepiece, and the prefix table against reference BPE."""

import hashlib
import math
import os
import random
from array import array
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows, collect_rows
from tests.landing import table
from tests.llm.corpora import documents, read_corpus_rows, add_conflicting_columns
from tillworks.llm import queries, sentence_pieces
from tillworks.llm.prefix_table import PrefixTable


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary():
    return sentence_pieces.load_vocabulary()


def reference_bpe_merge(text, ranks):
    parts = list(text)
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        merge_index = min(candidates)[1]
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return parts


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 6), min_size=4
    ),
    st.text("aabbc", min_size=5, max_size=40),
)
def test_prefix_table_matches_reference_bpe_including_tied_ranks(ranks, text):
    assert PrefixTable(ranks).split(text) == reference_bpe_merge(text, ranks)


def test_digests_match_sentencepiece(session, corpus, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_eos=True)
        texts = (" ".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = [
        build_expected_row(*row)
        for row in read_corpus_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_digests(session, corpus), expected)


def test_encode_matches_sentencepiece_for_all_pieces_and_repeated_spaces(
    spark, library, vocabulary
):
    rng = random.Random(3)
    pieces = list(vocabulary.ids)
    edge_cases = [
        " ",
        "  ",
        "▁",
        "\n",
        "\r\n",
        "\x00",
        "�",
        "\U0010ffff",
        "<s>",
        "<0x41>",
    ]
    texts = [
        *pieces,
        *(f"a{' ' * n}{suffix}" for n in range(70) for suffix in ("", "b", "7")),
    ]
    texts += [char * n for char in "a-=*." for n in range(1, 70)]
    texts += [
        "".join(rng.choices(pieces[:3000] + edge_cases * 90, k=12))
        for _ in range(5_000)
    ]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))
    encoded_df = sentence_pieces.encode(docs, vocabulary, add_begin=True, add_end=False)
    actual = [ids for (ids,) in collect_rows(encoded_df.select("token_ids"))]
    assert actual == library.encode(texts, add_bos=True)


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, library, vocabulary):
    rng = random.Random(4)
    candidate_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        500,
        *library.encode("①😀\U000e0001"),
        3 + 0x20,
        3 + 0xED,
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=math.ceil(i / 500)) for i in range(4_000)
    ]
    tokens_df = table(
        spark,
        "token_ids array<int>",
        [(ids,) for ids in [*id_sequences, None, [None, 264]]],
    )
    decoded_df = sentence_pieces.decode(tokens_df, vocabulary).select("decoded")
    assert collect_rows(decoded_df) == [
        (text,) for text in [*map(library.decode, id_sequences), "", "a"]
    ]


def test_word_split_is_cached_regardless_of_punctuation(
    library, vocabulary, monkeypatch
):
    split_calls = []
    original_split = PrefixTable.split
    monkeypatch.setattr(
        PrefixTable,
        "split",
        lambda self, w: split_calls.append(w) or original_split(self, w),
    )
    text = "harbour, harbour. harbour!\n harbour? harbour"
    assert list(
        array("i", sentence_pieces._build_encoder(vocabulary)(text))
    ) == library.encode(text)
    assert [word for word in split_calls if "harbour" in word] == [" harbour"]


def test_word_pattern_does_not_split_pieces_mixing_letters_and_punctuation():
    pattern = sentence_pieces.build_word_pattern(
        [" ab", "ba", "ac", "c-", "-]", "!?", "  "]
    )
    assert pattern.findall("  ab-]c!?ba !  ") == ["  ab-]c", "!?", "ba", " !", "  "]


def test_word_cache_eviction_does_not_change_token_ids(
    library, vocabulary, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_WORDS", 8)
    text = " ".join(random.Random(5).choices(list(vocabulary.ids)[500:540], k=500))
    assert list(
        array("i", sentence_pieces._build_encoder(vocabulary)(text))
    ) == library.encode(text)
