import random
from itertools import combinations

import pytest

from bloomtide.llm import near_duplicates
from bloomtide.llm.near_duplicates import (
    group_near_duplicates,
    deduplicate_groups,
    num_trees_for_recall,
)
from bloomtide.llm.reports import near_duplicate_report
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    edge_case_rows,
    generate_words,
    text,
    split_words,
)
from tests.support import assert_rows, load


def groups_from_all_pairs(rows):
    tokenized = [split_words(ascii_lower(content)) for _, content in rows]
    shingle_sets = [
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if (
            left_set
            and labels[left] != labels[right]
            and 3 / 4 <= len(right_set) / len(left_set) <= 4 / 3
        ):
            overlap = len(left_set & right_set)
            if 100 * overlap >= 75 * (len(left_set) + len(right_set) - overlap):
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        member_ids = [
            row[0]
            for row, other in zip(rows, labels, strict=True)
            if other == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def assert_matches_all_pairs(spark, rows):
    groups_df = group_near_duplicates(make_documents(spark, rows))
    assert_rows(
        groups_df.select("doc_id", "n_shingles", "component_id", "kept"),
        groups_from_all_pairs(rows),
    )
    return groups_df


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rows = edge_case_rows()
    for i in range(1, 41):
        words = generate_words(("edge", i), 104)
        rows += [
            (10 * i, " ".join(words)),
            (10 * i + 1, " ".join(words[: 78 + i % 2]).upper()),
        ]
    chain = generate_words("chain", 400)
    rows += [
        (1000 + step * 7 % 30, " ".join(chain[10 * step : 10 * step + 100]))
        for step in range(30)
    ]
    groups_df = assert_matches_all_pairs(spark, rows)
    assert_rows(
        deduplicate_groups(groups_df).select("group_key"),
        groups_df.select("group_key").distinct(),
    )


def test_branching_and_tiling_handle_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    for name, value in {
        "SMALL_NODE": 4,
        "BLOCK_SETS": 16,
        "BLOCK_SHINGLES": 2048,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng, contents = random.Random(1), []
    for i in range(150):
        words = generate_words("family", 100)
        for pos in rng.sample(range(100), rng.choice([1, 1, 2, 3, 4])):
            words[pos] = f"edit{i % 3}"
        contents.append(" ".join(words))
    for i in range(100):
        base_text = f"{text('passage', 50)} {text(('own', i), 30)}"
        contents += [base_text, f"{base_text} {text(('more', i), 22 + i % 6)}"]
    assert_matches_all_pairs(
        spark, list(enumerate(rng.sample(contents, len(contents))))
    )


def test_groups_star_cluster_without_exhaustive_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_exhaustive_tiles")
    rng = random.Random(1)
    rows = [(777, text("original", 104))]
    for doc_id in range(1000, 3000):
        words = generate_words("original", 104)
        for pos in rng.sample(range(104), 2):
            words[pos] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    assert_rows(
        group_near_duplicates(make_documents(spark, rows))
        .select("component_id")
        .distinct(),
        [(777,)],
    )


def test_higher_recall_requires_more_trees():
    assert (
        num_trees_for_recall(0.9, 75)
        < num_trees_for_recall(0.9999, 75)
        < num_trees_for_recall(0.9999, 60)
    )
    assert num_trees_for_recall(0.9999, 100) == 1


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert_matches_all_pairs(spark, rows)


def test_report_matches_all_pairs_comparison(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in load(sample_dir("sf0.01"), "documents")
    ]
    assert_rows(
        near_duplicate_report(spark, sample_dir("sf0.01")), groups_from_all_pairs(rows)
    )
