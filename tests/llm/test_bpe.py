import os
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from millrace.llm import bpe, queries
from millrace.llm.ragged import RaggedArray
from millrace.sources.tables import create_local_dataframe, read_dataset
from tests.llm.support import create_documents_df, add_conflicting_columns
from tests.support import multiset, get_executed_plan, rows, get_sample_data_dir

EDGE_CASE_FRAGMENTS = [
    *"'stdm aé1٣!\n\t\x00\x1c\x85\xa0😀中",
    *("re", "ll", "  ", "<|", "|>", "<|endoftext|>", "a" * 90, "=" * 70),
]


def get_expected_token_ids(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_edge_case_texts_match_reference_ids_and_round_trip(tokenizer, library):
    rng = Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(10)))
        for _ in range(4000)
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == get_expected_token_ids(library, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_across_unicode_planes(tokenizer, library):
    code_points = [cp for cp in range(0, 0x110000, 37) if not 0xD800 <= cp < 0xE000]
    texts = [f"a{chr(cp)}'s 1{chr(cp)}  {chr(cp)}!" for cp in code_points]
    assert tokenizer.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == get_expected_token_ids(library, texts)


def test_encoding_matches_reference_for_very_long_fragments(tokenizer, library):
    texts = ["".join(Random(2).choices("aeinrst", k=30_000)), "-" * 10_001]
    assert tokenizer.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == get_expected_token_ids(library, texts)


def test_splits_words_at_byte_pairs_absent_from_vocabulary(tokenizer, library):
    fragments = tokenizer.fragments(RaggedArray.of_bytes(pa.array(["to iraqzone"])))
    assert fragments.to_binary().to_pylist() == [b"to", b" iraq", b"zone"]
    assert not any("qz" in token for token in library.get_vocab())


def test_decoding_matches_reference_for_random_ids(tokenizer, library):
    rng = Random(3)
    ids = [
        rng.choices([*range(300), 50256, 60000], k=rng.randrange(7))
        for _ in range(3000)
    ]
    decoded = tokenizer.decode(RaggedArray.of_lists(pa.array(ids)))
    assert decoded.to_pylist() == library.decode_batch(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer):
    long_text = "many words " * 50_000
    docs_df = create_documents_df(
        spark, [(1, "hi"), (1, "hi"), (None, None), (2, ""), (3, long_text)]
    )
    decoded_df = bpe.decode(
        bpe.encode(add_conflicting_columns(docs_df, "ids", "content"), tokenizer),
        tokenizer,
    )
    assert rows(decoded_df, "doc_id", "text") == multiset(
        (1, "hi"), (1, "hi"), (None, ""), (2, ""), (3, long_text)
    )
    assert rows(decoded_df, "content") == {("content",): 5}
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert bpe.round_trip(create_documents_df(spark, []), tokenizer).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark, tokenizer):
    encoded_df = create_local_dataframe(
        spark, [(None,), ([None, -1, 64, 10**6],)], "ids array<int>"
    )
    assert rows(bpe.decode(encoded_df, tokenizer)) == multiset(("",), ("a",))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_sample_data_digests_match_reference(spark, library):
    sample_dir = get_sample_data_dir("sf0.001")
    doc_ids, texts = zip(
        *read_dataset(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert rows(queries.bpe_round_trip(spark, sample_dir)) == multiset(
        *(
            (doc_id, len(tokens), digest(",".join(map(str, tokens))), digest(text))
            for doc_id, text, tokens in zip(
                doc_ids, texts, get_expected_token_ids(library, texts)
            )
        )
    )
