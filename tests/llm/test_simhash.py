import re
from functools import reduce
from itertools import combinations
from operator import xor
from random import Random

import pytest
from xxhash import xxh64_intdigest

from millrace.llm import queries, simhash
from millrace.session import ScratchTables, default_settings
from millrace.sources.tables import create_local_dataframe, read_dataset
from tests.llm.support import create_documents_df, random_text, add_conflicting_columns
from tests.support import (
    multiset,
    get_executed_plan,
    rows,
    get_sample_data_dir,
    count_shuffled_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(docs, max_distance):
    fingerprints = [reference_simhash(text) for _, text in docs]
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= max_distance:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        member_ids = {
            other_id
            for (other_id, _), fp in zip(docs, fingerprints)
            if fp in groups[fingerprint]
        }
        yield doc_id, fingerprint, min(member_ids - {None}, default=None)


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "two Words", "a b c d", "É é\xa0x\x0by\x1cz w", "a a a a a b"],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(1, 256), (2, 8), (3, 40), (5, 256)]
)
def test_hamming_edges_match_brute_force_with_oversized_buckets(
    spark, max_distance, bucket_rows
):
    rng = Random(max_distance)
    values = {
        reduce(
            xor,
            (1 << bit for bit in rng.sample(bit_positions, rng.randrange(5))),
            base_value,
        )
        for base_value in (0, 2**64 - 1, rng.getrandbits(64))
        for bit_positions in (range(64), range(12), range(54, 64))
        for _ in range(50)
    }
    signed = sorted((value + 2**63) % 2**64 - 2**63 for value in values)
    expected = {
        (high, low)
        for low, high in combinations(signed, 2)
        if ((high ^ low) % 2**64).bit_count() <= max_distance
    }
    df = create_local_dataframe(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    with ScratchTables() as scratch:
        edges_df = simhash.find_hamming_edges(df, max_distance, scratch, bucket_rows)
        assert not re.search("NestedLoop|Cartesian", get_executed_plan(edges_df))
        assert set(rows(edges_df)) == expected


def test_groups_match_brute_force_for_transitive_duplicates_and_edge_cases(spark):
    rng = Random(4)
    words = random_text(rng, 400).split()
    overlapping_docs = [
        (200 - offset, " ".join(words[offset : offset + 300]))
        for offset in range(0, 100)
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "Twice"),
        (3, "Twice"),
        (None, "only without id"),
    ]
    docs = [*overlapping_docs, *edge_cases, (4, random_text(rng, 20_000))]
    groups_df = simhash.near_duplicate_groups(
        add_conflicting_columns(create_documents_df(spark, docs), "fingerprint")
    )

    actual = multiset(
        *((doc_id, fp % 2**64, group) for doc_id, fp, group in groups_df.collect())
    )
    assert actual == multiset(*brute_force_groups(docs, 2))
    assert len({group for _, _, group in actual}) < len({fp for _, fp, _ in actual}) / 2


def test_deduplication_keeps_one_full_row_per_group_with_one_shuffle_per_side(spark):
    docs = [
        (2, "same text"),
        (1, "SAME text"),
        (None, "same text"),
        (1, "another"),
        (1, "another"),
    ]
    docs += [(None, "no id"), (None, "No id"), (7, None), (6, "")]
    df = add_conflicting_columns(
        create_documents_df(spark, docs), "identity", "copy", "fingerprint"
    )
    df = add_conflicting_columns(df, "packed", "priority", "_bits", "_block", "a.b")
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_executed_plan(deduped_df).count("Exchange hashpartitioning(identity")
            == 2
        )
    actual = rows(deduped_df)
    assert actual <= rows(df)
    assert multiset(
        *((row[0], row[1].lower()) for row in actual.elements())
    ) == multiset((1, "same text"), (1, "another"), (None, "no id"), (6, ""))


def test_deduplication_keeps_unique_texts_without_shuffling_them(spark):
    rng = Random(5)
    docs = [(doc_id, random_text(rng, 30)) for doc_id in range(2000)]
    duplicates = [(2000 + doc_id, text) for doc_id, text in docs[:50]]
    deduped_df = simhash.drop_near_duplicates(
        create_documents_df(spark, docs + duplicates)
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 50 <= count_shuffled_rows(deduped_df, "text") < 70
    assert rows(deduped_df) == multiset(*docs)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_groups_match_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.001")
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = (
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in brute_force_groups(docs, 2)
    )
    assert rows(queries.simhash_groups(spark, data_dir)) == multiset(*expected)
